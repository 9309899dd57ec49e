"""Approximate distinct counts and quantiles with mergeable sketches.

Distinct counts use HyperLogLog sketches: partial sketches are built map
side and merged, so no distinct value list is ever shuffled or held per
group. Quantiles use Spark's percentile approximation with a rank error of
1/accuracy of the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of HLL buckets: 2^14 buckets give about 0.8% relative standard error.
DEFAULT_LG_K = 14


def approx_sessions_per_page(visits: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct sessions per page."""
    return (visits.groupBy("page_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k))
                 .cast("long").alias("sessions")))


def approx_users_per_area(actions: DataFrame, areas: DataFrame, products: DataFrame,
                          lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct users clicking listed products in each area.

    Clicks meet the two small dimensions first, so there is one sketch per area
    and task instead of one for every product.
    """
    listed = products.select(F.col("product_id").alias("click_product_id")).distinct()
    clicks = (actions.where(F.col("user_id").isNotNull())
              .select("user_id", "city_id", "click_product_id")
              .join(listed, "click_product_id", "left_semi")
              .join(areas.select("city_id", "area_name").distinct(), "city_id"))
    return (clicks.groupBy("area_name")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long").alias("users")))


def session_length_quantiles(visits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row: sessions, approximate p50/p90/p99 of visits per session, exact max."""
    sizes = visits.groupBy("session_id").agg(F.count(F.lit(1)).alias("_visits"))
    q = F.percentile_approx("_visits", [0.5, 0.9, 0.99], accuracy)
    return (sizes.agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"),
                      F.max("_visits").alias("max_visits"))
            .select("sessions",
                    F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99"),
                    F.coalesce("max_visits", F.lit(0)).cast("long").alias("max_visits")))


def daily_users(actions: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """A sketch of the users active on each day: (day, users).

    Sketches of the same day can be merged, and merging one twice changes
    nothing, so those of single log days can be stored beside each other.
    """
    return (actions.where("user_id is not null and action_time is not null")
            .groupBy(F.to_date("action_time").alias("day")).agg(F.hll_sketch_agg("user_id", lg_k).alias("users")))


def active_users(daily: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated users active in the ``spans`` days up to each active day: (day, users_1, users_7, ...).

    ``daily`` holds sketches as ``daily_users`` makes them, any number for each day.
    """
    days = daily.groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    ahead = days.select("users", "day", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("later"))
    within = {n: F.hll_union_agg(F.when(F.col("later") < n, F.col("users"))) for n in spans}
    return (ahead.groupBy(F.date_add("day", F.col("later")).alias("day"))
            .agg(F.min("later").alias("later"), *[F.hll_sketch_estimate(x).alias(f"users_{n}") for n, x in within.items()])
            .where("later = 0").drop("later"))
