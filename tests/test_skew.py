"""Working on large groups in parts never changes a result."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktrail.operators import products as pops
from clicktrail.operators import sessions as sops
from clicktrail.operators.ordered import neighbours


def _actions(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(3000):
        # One session holds most rows, as a crawler would; many share a second.
        session = "crawler" if rnd.random() < 0.6 else f"s{rnd.randrange(40)}"
        second = rnd.randrange(400)
        rows.append((seq, session, str(rnd.randrange(1, 12)),
                     dt.datetime(2024, 1, 1) + dt.timedelta(seconds=second)))
    rows += rows[:50]  # re-delivered copies
    return spark.createDataFrame(rows, "seq bigint, session_id string, page_id string, "
                                       "action_time timestamp_ntz")


def _plain_transitions(visits):
    w = Window.partitionBy("session_id").orderBy("action_time", "seq")
    return (visits.withColumn("dst", F.lead("page_id").over(w)).where("dst IS NOT NULL")
            .select("session_id", "seq", "action_time", F.col("page_id").alias("src"), "dst"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_transitions_match_a_plain_window(spark):
    visits = sops.page_visits(_actions(spark).withColumn("city_id", F.lit(None)))
    expected = _rows(_plain_transitions(visits))
    for unit in ("second", "minute", "hour", "year"):
        assert _rows(sops.page_transitions(visits, unit)) == expected


def test_paths_match_a_plain_sort(spark):
    visits = sops.page_visits(_actions(spark))
    small = {r.session_id: list(r.pages) for r in sops.session_paths(visits, "minute").collect()}
    whole = {r.session_id: list(r.pages) for r in sops.session_paths(visits, "year").collect()}
    assert small == whole
    assert sum(len(p) for p in small.values()) == visits.count()


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_neighbours_in_groups_of_many_rows(spark, reuse):
    rows = spark.range(250_000).select(
        (F.col("id") % 2).alias("session_id"), F.col("id").alias("seq"), F.lit("extra").alias("note"),
        F.pmod(F.xxhash64("id"), F.lit(50)).cast("string").alias("page_id"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.floor(F.col("id") / 7)).alias("action_time"))
    plain = Window.partitionBy("session_id").orderBy("action_time", "seq")
    expected = rows.withColumns({"prev": F.lag("page_id").over(plain), "next": F.lead("page_id").over(plain)})
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        found = neighbours(rows, ["session_id"], ["action_time", "seq"], "page_id",
                           F.date_trunc("hour", "action_time")).select(expected.columns)
        assert found.count() == 250_000
        assert found.exceptAll(expected).isEmpty()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_product_rank_matches_a_plain_window(spark):
    rnd = random.Random(3)
    rows = sorted({(rnd.choice(["x", "y", None]), rnd.choice([None, "", f"p{rnd.randrange(500)}", "\u534e\u5317"]),
                    str(rnd.randrange(3)), rnd.randrange(5)) for _ in range(3000)}, key=str)
    df = spark.createDataFrame(rows, "area_name string, product_name string, extend_info string, "
                                     "click_num bigint")
    order = [F.col("click_num").desc(), F.col("product_name").asc_nulls_last(), "extend_info"]
    plain = df.withColumn("product_rank",
                          F.row_number().over(Window.partitionBy("area_name").orderBy(*order)))
    assert _rows(pops.product_rank(df)) == _rows(plain)
