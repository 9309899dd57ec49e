"""Reproducible synthetic action tables of any size, generated by Spark.

Rows come from ``spark.range(sessions * actions)``; every random draw is the
first eight hex digits of an MD5 over (seed, column name, session or row
number), so the same parameters give the same rows under any partitioning,
and the table can be regenerated by any engine with MD5. Within a session
actions are one second apart, so their order survives a text round trip.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.catalog import ACTION_COLUMNS

# Action types drawn uniformly.
ACTION_TYPES = ["search", "click", "order", "pay"]

# Search words drawn on search rows.
DEFAULT_KEYWORDS = ["phone", "laptop", "shoes", "coffee", "tea", "camera", "watch",
                    "headphones", "backpack", "kettle", "lamp"]


def _draw(seed: int, name: str, key: Column, size: int) -> Column:
    """A uniform integer in [0, size) from MD5(seed:name:key)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(name), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(size))


def synthetic_actions(spark: SparkSession, sessions: int = 10, actions: int = 200,
                      seed: int = 42, day: dt.date = dt.date(2026, 3, 2),
                      users: int = 10, pages: int = 30, products: int = 10,
                      cities: int = 31, categories: int = 10000,
                      keywords: Sequence[str] = DEFAULT_KEYWORDS,
                      num_partitions: int | None = None) -> DataFrame:
    """A sessions x actions table with the 14 action columns.

    user_id, session_id and the session's start second are drawn per
    session; page, action type, product, category and city per row. Each
    variant column is filled only on its own action type.
    """
    total = sessions * actions
    rows = spark.range(0, total, numPartitions=num_partitions) if num_partitions else spark.range(total)
    session_no = F.floor(F.col("id") / actions)
    step = F.col("id") - session_no * actions
    kind = F.element_at(F.array(*[F.lit(t) for t in ACTION_TYPES]),
                        (_draw(seed, "type", F.col("id"), len(ACTION_TYPES)) + 1).cast("int"))
    words = F.array(*[F.lit(w) for w in keywords])
    # Built from text so no time zone takes part.
    start = F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    offset = _draw(seed, "start", session_no, 86400 - actions) + step
    product = _draw(seed, "product", F.col("id"), products) + 1
    category = (_draw(seed, "category", F.col("id"), categories) + 1).cast("string")

    def on(t: str, value: Column) -> Column:
        return F.when(kind == t, value)

    table = rows.select(
        F.col("id").alias("seq"),
        F.lit(day.isoformat()).cast("date").alias("date"),
        (_draw(seed, "user", session_no, users) + 1).alias("user_id"),
        F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("session"),
                          session_no.cast("string"))).alias("session_id"),
        (_draw(seed, "page", F.col("id"), pages) + 1).cast("string").alias("page_id"),
        (start + F.make_dt_interval(secs=offset)).cast("timestamp_ntz").alias("action_time"),
        on("search", F.element_at(words, (_draw(seed, "keyword", F.col("id"), len(keywords))
                                          + 1).cast("int"))).alias("search_keyword"),
        kind.alias("click_category_id"),
        on("click", product).alias("click_product_id"),
        on("order", category).alias("order_category_ids"),
        on("order", product.cast("string")).alias("order_product_ids"),
        on("pay", category).alias("pay_category_ids"),
        on("pay", product.cast("string")).alias("pay_product_ids"),
        (_draw(seed, "city", F.col("id"), cities) + 1).alias("city_id"),
    )
    return table.select(*ACTION_COLUMNS)
