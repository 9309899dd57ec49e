"""Page sequences that many sessions go through in order, found by growing shorter ones.

A sequence can only be frequent if it is so without its last page, so each round
extends the frequent sequences of the round before by one page. What is left of a
session behind its earliest match goes along with each sequence, and no session
has to be put together again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.config import checkpointed
from clicktrail.operators.sessions import PART_OF_TIME, part_of_time

# Up to this many sequences of one length are sent to every task; more are joined by a shuffle.
SENT_SEQUENCES = 100_000


def frequent_sequences(visits: DataFrame, min_share: float = 0.1, unit: str = PART_OF_TIME) -> DataFrame:
    """Sequences of two or more different pages that many sessions follow: (pages, sessions, share).

    A session follows a sequence if it visits the pages in this order; other pages
    may lie between. Listed are those that at least ``min_share`` (above 0) of all
    sessions follow, whatever their length. Repeated visits change nothing, and
    without visits there are no rows.
    """
    total = visits.agg(F.count_distinct("session_id")).first()[0]
    share = F.col("sessions") / F.lit(total)
    # At most 1 / min_share times as many as an average session has pages.
    pages = (visits.select("session_id", "page_id").distinct()
             .groupBy("page_id").agg(F.count("*").alias("sessions")).where(share >= min_share))
    paths = _session_paths(visits.join(F.broadcast(pages), "page_id", "left_semi"), unit)
    followed = checkpointed(paths.select(F.array().cast("array<string>").alias("pages"), "rest"))
    found = []
    while True:
        longer = checkpointed(followed.select("pages", F.explode(F.array_distinct("rest")).alias("page"))
                              .groupBy("pages", "page").agg(F.count("*").alias("sessions"))
                              .withColumn("share", share).where(F.col("share") >= min_share))
        found.append(longer.select(F.concat("pages", F.array("page")).alias("pages"), "sessions", "share"))
        sequences = longer.count()
        if not sequences:
            return reduce(DataFrame.unionByName, found).where(F.size("pages") > 1)
        extended = longer.groupBy("pages").agg(F.collect_set("page").alias("next"))
        followed = checkpointed(_extend(
            followed, F.broadcast(extended) if sequences <= SENT_SEQUENCES else extended))


def _extend(followed: DataFrame, extended: DataFrame) -> DataFrame:
    """Each session's sequences one page longer, with what is left of the session behind them.

    A page that is not frequent behind a sequence is not so behind a longer one either.
    """
    behind = F.slice("rest", F.array_position("rest", F.col("page")).cast("int") + 1, F.size("rest"))
    return (followed.join(extended, "pages")
            .select("pages", F.filter("rest", lambda page: F.array_contains("next", page)).alias("rest"))
            .select("pages", "rest", F.explode(F.array_distinct("rest")).alias("page"))
            .select(F.concat("pages", F.array("page")).alias("pages"),
                    F.array_remove(behind, F.col("page")).alias("rest"))
            .where(F.size("rest") > 0))


def _session_paths(visits: DataFrame, unit: str) -> DataFrame:
    """The pages of each session in order, as far as they can matter: one array ``rest`` per session."""
    visit = F.struct("action_time", "seq", "page_id")
    parts = (visits.groupBy("session_id", part_of_time(unit).alias("part"))
             .agg(F.sort_array(F.collect_set(visit)).alias("visits"))
             .select("session_id", "part", _telling_start(F.col("visits.page_id")).alias("pages")))
    return (parts.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("part", "pages"))).alias("parts"))
            .select(_telling_start(F.flatten("parts.pages")).alias("rest")))


def _telling_start(path: Column) -> Column:
    """The start of a path that holds every sequence of different pages the whole path holds.

    Once all n pages of a path have come up, and all of them again, n times over,
    each order of them has been followed. This keeps the path of a crawler short.
    """
    none = F.array().cast("array<string>")

    def state(n: Column, seen: Column, times: Column, length: Column) -> Column:
        return F.struct(n.alias("n"), seen.alias("seen"), times.alias("times"), length.alias("length"))

    def visit(so_far: Column, page: Column) -> Column:
        seen = F.array_union(so_far["seen"], F.array(page))
        all_seen = F.size(seen) == so_far["n"]
        return F.when(so_far["times"] == so_far["n"], so_far).otherwise(
            state(so_far["n"], F.when(all_seen, none).otherwise(seen),
                  so_far["times"] + all_seen.cast("int"), so_far["length"] + 1))

    start = state(F.size(F.array_distinct(path)), none, F.lit(0), F.lit(0))
    return F.slice(path, 1, F.aggregate(path, start, visit, lambda end: end["length"]))
