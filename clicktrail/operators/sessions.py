"""Sessions: page visits, their order, and the transitions between pages.

A session is every action carrying one session id (exact text); user, date
and idle gaps play no part. Visits are ordered by (action_time, seq), where
seq is the input position, because several actions of a session often share
one second. Page ids stay text: '07' and ' 7' are not '7'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.numbers import rounded_percent
from clicktrail.operators.ordered import PART, neighbours

ORDER = ("action_time", "seq")
# Sessions are worked on in parts of one such unit of time, so that a session
# with a large share of all visits spreads over many tasks.
PART_OF_TIME = "hour"


def _non_empty(name: str):
    return F.col(name).isNotNull() & (F.col(name) != "")


def page_visits(actions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid actions of any type as visits (session_id, page_id, action_time, seq).

    A row is a visit when session_id and page_id are non-empty and action_time
    is set. Applying the rule before pairing means an invalid row can neither
    bridge two visits nor break a pair. Re-delivered rows stay.
    """
    return (actions
            .where(_non_empty("session_id") & _non_empty("page_id")
                   & F.col("action_time").isNotNull())
            .select(*extra, "session_id", "page_id", "action_time", "seq"))


def part_of_time(unit: str = PART_OF_TIME) -> Column:
    """The unit of time (hour, minute, ...) that a visit lies in."""
    return F.date_trunc(unit, "action_time")


def visits_with_neighbours(visits: DataFrame, unit: str = PART_OF_TIME) -> DataFrame:
    """Visits with prev_page and next_page of the same session (NULL at the ends)."""
    return neighbours(visits, ["session_id"], list(ORDER), "page_id", part_of_time(unit),
                      prev_name="prev_page", next_name="next_page")


def page_transitions(visits: DataFrame, unit: str = PART_OF_TIME,
                     keys: tuple[str, ...] = ("session_id",)) -> DataFrame:
    """Adjacent page pairs of every session: (session_id, seq, action_time, src, dst).

    A session of v visits gives v - 1 rows; self-pairs stay. seq and
    action_time are those of the earlier visit.
    """
    pairs = neighbours(visits, list(keys), list(ORDER), "page_id", part_of_time(unit),
                       prev_name=None, next_name="dst")
    extra = [k for k in keys if k != "session_id"]
    return (pairs.where(F.col("dst").isNotNull())
            .select(*extra, "session_id", "seq", "action_time",
                    F.col("page_id").alias("src"), "dst"))


def transition_counts(transitions: DataFrame) -> DataFrame:
    """Occurrences of each ordered page pair: (src, dst, n)."""
    return transitions.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def transition_rates(counts: DataFrame) -> DataFrame:
    """Each pair's share of all departures from its source page, as a percent."""
    departures = F.sum("n").over(Window.partitionBy("src")).cast("long")
    return (counts.withColumn("departures", departures)
            .select("src", "dst", "n", "departures",
                    rounded_percent("n", "departures").alias("pct")))


def session_paths(visits: DataFrame, unit: str = PART_OF_TIME) -> DataFrame:
    """Each session's pages as one ordered list, with size and time span.

    Lists are sorted within each part of time and then joined in order, so no
    task sorts a whole large session. The result row of a very large session is
    itself large.
    """
    entry = F.struct(*ORDER, "page_id")
    parts = (visits.groupBy("session_id", part_of_time(unit).alias(PART))
             .agg(F.array_sort(F.collect_list(entry)).alias("_v"),
                  F.count(F.lit(1)).alias("_n"),
                  F.min("action_time").alias("_first"),
                  F.max("action_time").alias("_last")))
    parts = parts.select("session_id", PART, "_n", "_first", "_last",
                         F.transform("_v", lambda x: x["page_id"]).alias("_pages"))
    return (parts.groupBy("session_id")
            .agg(F.array_sort(F.collect_list(F.struct(PART, "_pages"))).alias("_p"),
                 F.sum("_n").cast("long").alias("visits"),
                 F.min("_first").alias("first_time"),
                 F.max("_last").alias("last_time"))
            .select("session_id",
                    F.flatten(F.transform("_p", lambda x: x["_pages"])).alias("pages"),
                    "visits", "first_time", "last_time"))


def _edge_visit(visits: DataFrame, pick) -> DataFrame:
    """First or last visit of each session by (action_time, seq), by aggregation."""
    ordering = F.struct(*ORDER)
    return (visits.groupBy("session_id")
            .agg(pick("page_id", ordering).alias("page_id")))


def entry_page_counts(visits: DataFrame) -> DataFrame:
    """Sessions starting on each page: (page_id, sessions).

    min_by is a partial aggregate, so even a huge session is reduced map side.
    """
    return (_edge_visit(visits, F.min_by).groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("sessions")))


def exit_page_counts(visits: DataFrame) -> DataFrame:
    """Sessions ending on each page: (page_id, sessions)."""
    return (_edge_visit(visits, F.max_by).groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("sessions")))


def page_visit_counts(visits: DataFrame) -> DataFrame:
    """Visits, distinct sessions and departures per page.

    departures = visits minus the sessions whose last visit is on the page,
    which equals the transitions leaving it, without pairing visits.
    """
    per_page = visits.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("session_id").alias("sessions"))
    exits = exit_page_counts(visits).withColumnRenamed("sessions", "_exits")
    return (per_page.join(exits, "page_id", "left")
            .select("page_id", "visits", "sessions",
                    (F.col("visits") - F.coalesce("_exits", F.lit(0))).alias("departures")))


def session_action_counts(actions: DataFrame) -> DataFrame:
    """Size and span of each session, with counts by exact action type."""
    kind = F.col("click_category_id")

    def of(t: str):
        return F.count(F.when(kind == t, F.lit(1))).alias(f"{t}es" if t == "search" else f"{t}s")

    return (actions.where(_non_empty("session_id"))
            .groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("actions"),
                 of("search"), of("click"), of("order"), of("pay"),
                 F.min("action_time").alias("first_time"),
                 F.max("action_time").alias("last_time"),
                 F.count_distinct("user_id").alias("users")))


def user_session_counts(actions: DataFrame) -> DataFrame:
    """Actions, distinct sessions and time span per user."""
    session = F.when(_non_empty("session_id"), F.col("session_id"))
    return (actions.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.count_distinct(session).alias("sessions"),
                 F.min("action_time").alias("first_time"),
                 F.max("action_time").alias("last_time")))
