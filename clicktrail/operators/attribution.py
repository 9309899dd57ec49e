"""How much each page contributes to payments, by an absorbing Markov chain.

A walk starts at START, follows the pages of a session and ends at PAID or LOST.
Every step has the share that it has among all steps of the recorded paths that
leave the same page. A page matters as far as walks that end at PAID need it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import checkpointed
from clicktrail.operators.ordered import neighbours
from clicktrail.operators.sessions import part_of_time

RESULT = "page_id string, sessions bigint, effect double, credit double"
# The chain is solved directly: 8 bytes for each pair of pages, on the driver.
MOST_PAGES = 10_000


def paid_paths(actions: DataFrame, payment: str = "pay") -> DataFrame:
    """Visits up to each session's first payment: (session_id, page_id, action_time, seq, paid).

    ``paid`` says whether the session has a payment. Visits need a session, a page
    and a time; copies (equal seq) are one visit. Visits stay spread by session and
    hour, so that a session with a large share of them is never in one task.
    """
    at, spread = F.struct("action_time", "seq"), ["session_id", "_hour"]
    visits = (actions.where("session_id <> '' and page_id <> '' and action_time is not null")
              .select("session_id", part_of_time().alias("_hour"), "page_id", "action_time", "seq",
                      F.col("click_category_id").eqNullSafe(payment).alias("pays"))
              .repartition(*spread).dropDuplicates([*spread, "seq"]))
    visits = checkpointed(visits)
    first = visits.where("pays").groupBy("session_id").agg(F.min(at).alias("_until"))
    until = visits.select(*spread).distinct().join(first, "session_id")
    return (visits.join(until, spread, "left").where(F.col("_until").isNull() | (at <= F.col("_until")))
            .select("session_id", "page_id", "action_time", "seq", F.col("_until").isNotNull().alias("paid")))


def page_attribution(paths: DataFrame) -> DataFrame:
    """What each page contributes to payments: (page_id, sessions, effect, credit).

    ``sessions`` is the number of paths that hold the page, ``effect`` the
    probability that a walk which ends at PAID visits it, and ``credit`` the paid
    paths shared out by effect. Both are NULL if no path is paid. ``paths`` is what
    ``paid_paths`` returns; it may have up to MOST_PAGES different pages.
    """
    steps = neighbours(paths, ["session_id"], ["action_time", "seq"], "page_id", part_of_time())
    steps = steps.groupBy("page_id", "next", F.col("prev").isNull().alias("starts"), "paid").agg(F.count("*").alias("n"))
    holding = paths.select("session_id", "page_id").distinct().groupBy("page_id").agg(F.count("*").alias("sessions"))
    sessions = {row.page_id: row.sessions for row in holding.limit(MOST_PAGES + 1).collect()}
    if len(sessions) > MOST_PAGES:
        raise ValueError(f"more than {MOST_PAGES} different pages; group them first, for example by type")
    place = {page: i for i, page in enumerate(sorted(sessions))}
    between, start, paid = np.zeros((len(place), len(place))), np.zeros(len(place)), np.zeros(len(place))
    leaving = np.zeros(len(place))
    for row in steps.toLocalIterator():
        page = place[row.page_id]
        leaving[page] += row.n
        start[page] += row.n * row.starts
        if row.next is not None:
            between[page, place[row.next]] += row.n
        elif row.paid:
            paid[page] += row.n
    effect, credit = removal_effects(between, start, paid, leaving)
    return paths.sparkSession.createDataFrame(
        [(page, sessions[page], *(None if x is None else float(x[i]) for x in (effect, credit)))
         for page, i in place.items()], RESULT)


def removal_effects(between: np.ndarray, start: np.ndarray, paid: np.ndarray,
                    leaving: np.ndarray) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Effect and credit of every page, from counts of steps.

    With N the expected number of visits to each page from each page, a walk from
    START visits page v with probability (start N)[v] / N[v, v].
    """
    if not paid.any():
        return None, None
    visits = np.linalg.inv(np.eye(len(start)) - between / leaving[:, None])
    start_share, ends_paid = start / start.sum(), visits @ (paid / leaving)
    effect = start_share @ visits / visits.diagonal() * ends_paid / (start_share @ ends_paid)
    return effect, effect / effect.sum() * paid.sum()
