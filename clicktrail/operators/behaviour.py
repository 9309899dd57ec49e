"""How users behave over time: pauses, returns, unpaid orders, searches that pay,
and how far sessions get along a funnel.

Re-delivered copies of an action never change these reports. A user or session
with a large share of all actions is reduced to units of time, or to one row per
product or step, before anything is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import checkpointed
from clicktrail.functions.numbers import parse_bigint, rounded_percent
from clicktrail.operators.ordered import ordered_row_number
from clicktrail.operators.orders import product_events
from clicktrail.operators.quality import fold_keywords
from clicktrail.operators.sessions import part_of_time


def idle_sessions(actions: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Sessions rebuilt from pauses: (user_id, first_time, last_time, actions, recorded_ids).

    An action more than ``pause_minutes`` after the user's previous one starts a
    new session. Actions in the same ``pause_minutes`` of the clock always belong
    together, so only one row for each such slot is put in order. Actions are counted
    per slot and recorded id at first; all else works on these counts.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    slot = F.floor(F.timestamp_diff("SECOND", epoch, F.col("action_time")) / (60 * pause_minutes))
    rows = (actions.where("user_id is not null and action_time is not null")
            .select("user_id", slot.alias("slot"), "action_time", "seq",
                    F.when(F.col("session_id") != "", F.col("session_id")).alias("session_id")))
    # Nearly all actions differ: counting them before they are dealt out would only fill memory.
    counts = checkpointed(rows.repartition("user_id", "slot").groupBy("user_id", "slot", "session_id").agg(
        F.min("action_time").alias("first"), F.max("action_time").alias("last"), F.count_distinct("seq").alias("n")))
    slots = counts.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    along = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last").over(along)
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    starts = (slots.withColumn("_start", F.when(before.isNull() | (F.col("first") > before + pause),
                                                F.col("first")))
              .select("user_id", "slot", F.max("_start").over(along).alias("first_time")))
    return (counts.join(starts, ["user_id", "slot"]).groupBy("user_id", "first_time")
            .agg(F.max("last").alias("last_time"), F.sum("n").alias("actions"),
                 F.count_distinct("session_id").alias("recorded_ids")))


def user_retention(actions: DataFrame) -> DataFrame:
    """Users of each first week who act again in later weeks.

    Returns (cohort_week, weeks_later, cohort_users, users, share); weeks start
    on Monday and follow action_time.
    """
    week = F.trunc(F.to_date("action_time"), "week")
    weeks = (actions.where("user_id is not null and action_time is not null")
             .groupBy("user_id").agg(F.collect_set(week).alias("weeks")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("users")))
    # All users of a cohort act in its first week, and never more later.
    everyone = F.max("users").over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_users", everyone)
            .select("cohort_week", "weeks_later", "cohort_users", "users",
                    (F.col("users") / F.col("cohort_users")).alias("share")))


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Products whose latest order a user has not paid since: (user_id, product_id, ordered_at)."""
    at = F.struct("action_time", "seq")
    latest = (product_events(actions).groupBy("user_id", "product_id")
              .agg(F.max(F.when(~F.col("paid"), at)).alias("ordered"),
                   F.max(F.when(F.col("paid"), at)).alias("paid")))
    return (latest.where("ordered is not null and (paid is null or ordered > paid)")
            .select("user_id", "product_id", F.col("ordered.action_time").alias("ordered_at")))


def bought_together(actions: DataFrame) -> DataFrame:
    """Products paid for in the same session: (product_a, product_b, baskets, lift).

    A basket is the set of products that a session pays for. ``baskets`` hold
    both products; ``lift`` is how many times more that is than if they were
    bought independently.
    """
    product = F.explode(F.split("pay_product_ids", ",", -1))
    paid = checkpointed(actions.where("session_id <> ''").select("session_id", product.alias("id"))
                        .select("session_id", parse_bigint(F.trim("id")).alias("product"))
                        .where("product is not null").distinct())
    other = paid.select("session_id", F.col("product").alias("product_b"))
    pairs = (paid.withColumnRenamed("product", "product_a").join(other, "session_id")
             .where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count("*").alias("baskets")))
    sizes = paid.groupBy("product").agg(F.count("*").alias("n"))
    everything = paid.select("session_id").distinct().count()
    return (pairs.join(sizes.toDF("product_a", "_a"), "product_a").join(sizes.toDF("product_b", "_b"), "product_b")
            .select("product_a", "product_b", "baskets",
                    (F.col("baskets") * F.lit(everything) / (F.col("_a") * F.col("_b"))).alias("lift")))


def search_payments(actions: DataFrame) -> DataFrame:
    """Payments credited to the last search before them in their session.

    Returns (keyword, searches, payments) per folded keyword; payments without an
    earlier search are under a NULL keyword. Each hour of a session is put in
    order by itself, after the last search of the hours before.
    """
    rows = (actions.where("session_id <> '' and action_time is not null")
            .select("session_id", part_of_time().alias("hour"), "action_time", "seq",
                    "search_keyword", (F.col("click_category_id").eqNullSafe("pay")).alias("pays"))
            .where("pays or search_keyword is not null").dropDuplicates(["seq"]))
    folded = fold_keywords(actions.select("search_keyword").distinct())
    rows = checkpointed(rows.join(folded, "search_keyword", "left").drop("search_keyword")
                        .where("pays or keyword is not null"))
    last = (rows.where("keyword is not null").groupBy("session_id", "hour")
            .agg(F.max_by("keyword", F.struct("action_time", "seq")).alias("last")))
    hours = rows.select("session_id", "hour").distinct().join(last, ["session_id", "hour"], "left")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("session_id", "hour", F.last("last", ignorenulls=True).over(
        earlier.partitionBy("session_id").orderBy("hour")).alias("keyword")).where("keyword is not null")
    ordered = (rows.withColumn("carried", F.lit(False))
               .unionByName(carried.withColumn("carried", F.lit(True)), allowMissingColumns=True))
    search = F.last("keyword", ignorenulls=True).over(
        earlier.partitionBy("session_id", "hour").orderBy(F.desc("carried"), "action_time", "seq"))
    events = ordered.withColumn("_search", search).where("not carried").select(F.inline(F.array_compact(F.array(
        F.when(F.col("keyword").isNotNull(), F.struct("keyword", F.lit(1).alias("searches"),
                                                      F.lit(0).alias("payments"))),
        F.when(F.col("pays"), F.struct(F.col("_search").alias("keyword"), F.lit(0).alias("searches"),
                                       F.lit(1).alias("payments")))))))
    return events.groupBy("keyword").agg(F.sum("searches").alias("searches"),
                                         F.sum("payments").alias("payments"))


def session_path_parts(visits: DataFrame, length: int = 100) -> DataFrame:
    """Session paths in numbered rows of ``length`` visits: (session_id, part, pages)."""
    order = [F.col("action_time"), F.col("seq"), F.col("page_id")]
    numbered = ordered_row_number(visits, ["session_id"], order,
                                  {"_hour": (part_of_time(), F.col("_hour"))}, name="_n")
    part = (F.floor((F.col("_n") - 1) / length) + 1).alias("part")
    return (numbered.groupBy("session_id", part)
            .agg(F.array_sort(F.collect_list(F.struct("_n", "page_id"))).alias("_pages"))
            .select("session_id", "part", F.col("_pages.page_id").alias("pages")))


def session_funnel(visits: DataFrame, steps: DataFrame) -> DataFrame:
    """Sessions that go through each funnel's pages in order.

    Returns (funnel_id, step, edge, n, base, pct): of the ``base`` sessions that
    reach a step's first page, ``n`` later reach its second one; other pages may
    lie between. A session is followed by its earliest visit to each page in
    turn, one row per funnel and session, stored after every page.
    """
    steps = steps.distinct()
    pages = checkpointed(steps.select("funnel_id", F.col("step").alias("place"), F.col("dst").alias("page_id"))
                         .unionByName(steps.where("step = 1").select(
                             "funnel_id", F.lit(0).cast("long").alias("place"), F.col("src").alias("page_id"))))
    visits = checkpointed(visits.join(pages.select("page_id").distinct(), "page_id", "left_semi")
                          .select("session_id", "page_id", F.struct("action_time", "seq").alias("at")))
    last = pages.agg(F.max("place")).first()[0] or 0
    counts, reached = [], None
    for place in range(last + 1):
        found = visits.join(pages.where(F.col("place") == place), "page_id")
        if reached is not None:
            found = (found.join(reached.withColumnRenamed("at", "_after"), ["funnel_id", "session_id"])
                     .where("at > _after"))
        reached = checkpointed(found.groupBy("funnel_id", "session_id").agg(F.min("at").alias("at")))
        counts.append(reached.groupBy("funnel_id").agg(F.count("*").alias("sessions"))
                      .withColumn("place", F.lit(place).cast("long")))
    sessions = counts[0]
    for more in counts[1:]:
        sessions = sessions.unionByName(more)
    n = sessions.select("funnel_id", F.col("place").alias("step"), F.col("sessions").alias("_n"))
    base = sessions.select("funnel_id", (F.col("place") + 1).alias("step"), F.col("sessions").alias("_base"))
    return (steps.join(n, ["funnel_id", "step"], "left").join(base, ["funnel_id", "step"], "left")
            .select("funnel_id", "step", F.concat("src", F.lit("_"), "dst").alias("edge"),
                    F.coalesce("_n", F.lit(0)).cast("long").alias("n"),
                    F.coalesce("_base", F.lit(0)).cast("long").alias("base"))
            .withColumn("pct", rounded_percent("n", "base")))
