"""Checks and simple profiles of the delivered action table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from clicktrail.config import checkpointed


def action_type_counts(actions: DataFrame) -> DataFrame:
    """Rows per log date and raw action type text (NULL is a value)."""
    return (actions.groupBy("date", "click_category_id")
            .agg(F.count(F.lit(1)).alias("rows")))


def clean_actions(actions: DataFrame) -> DataFrame:
    """Every delivered action once, with event_day and reason.

    event_day is the day it happened (NULL without a time), ``date`` stays the log
    day. ``reason`` says why an action is unusable: no_session, no_page or bad_time,
    the first that applies; usable ones have NULL. Action types are lower-case
    without spaces around them. Copies of an action (equal seq) are in one log day and
    happened on one day. Rows are dealt out once, by event_day and position: tasks that
    write them by day have few days each, and no day is in one task.
    """
    reason = (F.when(F.coalesce("session_id", F.lit("")) == "", "no_session")
              .when(F.coalesce("page_id", F.lit("")) == "", "no_page")
              .when(F.col("action_time").isNull(), "bad_time"))
    spread = ["event_day", "_share"]
    return (actions.withColumns({"event_day": F.to_date("action_time"), "_share": F.pmod("seq", F.lit(16))})
            .repartition(*spread).dropDuplicates([*spread, "seq"]).drop("_share")
            .withColumns({"click_category_id": F.trim(F.lower("click_category_id")), "reason": reason}))


def late_arrivals(actions: DataFrame) -> DataFrame:
    """Per log date: rows, rows about earlier days, rows without time, largest lag."""
    lag_days = F.datediff(F.col("date"), F.to_date("action_time"))
    return (actions.groupBy("date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(lag_days > 0, F.lit(1))).alias("late"),
                 F.count(F.when(F.col("action_time").isNull(), F.lit(1))).alias("no_time"),
                 F.coalesce(F.max(F.when(lag_days > 0, lag_days)), F.lit(0))
                 .cast("int").alias("max_lag_days")))


def redelivered_rows(actions: DataFrame) -> DataFrame:
    """Per log date: rows, distinct input positions, and the extra copies."""
    per_seq = actions.groupBy("date", "seq").agg(F.count(F.lit(1)).alias("_copies"))
    return (per_seq.groupBy("date")
            .agg(F.sum("_copies").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_seq"))
            .withColumn("extra", F.col("rows") - F.col("distinct_seq")))


def keyword_folder():
    """A pandas function folding keywords: Unicode NFC, lower case, trimmed,
    inner white space runs made one space; empty results become NULL.

    Spark has no built-in Unicode normalisation, so this one step runs as an
    Arrow-batched pandas function. It is built inside a function so that it
    travels to the Python workers by value, without needing this package
    installed there.
    """
    @pandas_udf(StringType())
    def fold_keyword(texts: pd.Series) -> pd.Series:
        import unicodedata

        def fold(text):
            if text is None:
                return None
            folded = " ".join(unicodedata.normalize("NFC", text).lower().split())
            return folded or None
        return texts.map(fold)
    return fold_keyword


# White space as Python's str.split() sees it among ASCII characters.
_ASCII_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f ]+"


def fold_ascii_keyword(keyword):
    """The keyword fold for pure-ASCII text with built-in functions: lower
    case, white space runs made one space, trimmed; NULL when empty. ASCII
    text is already in Unicode normal form."""
    folded = F.trim(F.regexp_replace(F.lower(keyword), _ASCII_SPACE, " "))
    return F.when(folded != "", folded)


def fold_keywords(df: DataFrame) -> DataFrame:
    """``df`` with ``keyword``, its folded search_keyword, without rows where that is empty.

    Pure-ASCII keywords are folded with built-in functions; only the others,
    which may need Unicode normalisation, go to the pandas function.
    """
    ascii_only = F.col("search_keyword").rlike("^[\\x00-\\x7f]*\\z")
    return (df.where(ascii_only)
            .withColumn("keyword", fold_ascii_keyword(F.col("search_keyword")))
            .unionByName(df.where(~ascii_only)
                         .withColumn("keyword", keyword_folder()("search_keyword")))
            .where(F.col("keyword").isNotNull()))


def top_search_keywords(actions: DataFrame, k: int = 20) -> DataFrame:
    """The k most searched folded keywords with searches and distinct sessions.

    Rows are first reduced to distinct (raw keyword, session) pairs with a
    count, then folded.
    """
    pairs = (actions.where(F.col("search_keyword").isNotNull())
             .groupBy("search_keyword", "session_id")
             .agg(F.count(F.lit(1)).alias("_rows")))
    per_keyword = (fold_keywords(pairs).groupBy("keyword")
                   .agg(F.sum("_rows").cast("long").alias("searches"),
                        F.count_distinct("session_id").alias("sessions")))
    top = per_keyword.orderBy(F.col("searches").desc(), F.col("keyword").asc()).limit(k)
    w = Window.orderBy(F.col("searches").desc(), F.col("keyword").asc())
    return top.select(F.row_number().over(w).alias("rank"), "keyword", "searches",
                      "sessions")


def traffic_alerts(actions: DataFrame, times_spread: float = 5) -> DataFrame:
    """Hours in which a type of action is far from its usual number.

    Returns (action_type, hour, actions, usual, spread). ``usual`` is the median of
    the type's counts at that hour of the day, ``spread`` the median distance from
    it, 1 at least; an hour is listed if it is more than ``times_spread`` spreads
    away. Every hour between the first and the last action counts, also without
    actions. Copies (equal seq) count once; types are lower-case without spaces
    around them, and NULL is a type.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    counts = (actions.where("action_time is not null")
              .select("seq", F.trim(F.lower("click_category_id")).alias("action_type"),
                      F.timestamp_diff("HOUR", epoch, F.col("action_time")).alias("hour"))
              .dropDuplicates(["seq"]).groupBy("action_type", "hour").agg(F.count("*").alias("actions")))
    counts = checkpointed(counts)
    first, last = counts.agg(F.min("hour"), F.max("hour")).first()
    hours = F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))
    grid = counts.select("action_type").distinct().select("action_type", F.explode(hours).alias("hour"))
    grid = (grid.withColumn("actions", F.lit(0).cast("long")).unionByName(counts)
            .groupBy("action_type", "hour").agg(F.sum("actions").alias("actions")))
    same_hour = Window.partitionBy("action_type", F.pmod("hour", F.lit(24)))
    usual = grid.withColumn("usual", F.median("actions").over(same_hour))
    distance = F.abs(F.col("actions") - F.col("usual"))
    return (usual.withColumn("spread", F.greatest(F.median(distance).over(same_hour), F.lit(1.0)))
            .where(distance > F.lit(times_spread) * F.col("spread"))
            .select("action_type", F.timestamp_add("HOUR", F.col("hour"), epoch).alias("hour"), "actions", "usual", "spread"))


def lookup_gaps(actions: DataFrame, areas: DataFrame, products: DataFrame) -> DataFrame:
    """Clicked cities and products that their table does not list exactly once.

    Returns (lookup, id, listings, clicks): clicks without a listing are lost to
    reports that look the id up, those with several are counted as often. Clicks
    without a city have the id NULL.
    """
    clicks = (actions.where("click_product_id is not null").groupBy("city_id", "click_product_id")
              .agg(F.count("*").alias("clicks")))

    def gaps(lookup: str, clicked: str, table: DataFrame, listed: str) -> DataFrame:
        listings = table.groupBy(F.col(listed).alias("id")).agg(F.count("*").alias("listings"))
        return (clicks.groupBy(F.col(clicked).alias("id")).agg(F.sum("clicks").alias("clicks"))
                .join(listings, "id", "left").fillna(0, ["listings"]).where("listings <> 1")
                .select(F.lit(lookup).alias("lookup"), "id", "listings", "clicks"))
    return gaps("city", "city_id", areas, "city_id").unionByName(
        gaps("product", "click_product_id", products, "product_id"))
