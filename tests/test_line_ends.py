"""Patterns reach to the very end of a value, line ends included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktrail.functions.labels import seller_type
from clicktrail.operators.quality import top_search_keywords
from clicktrail.sources.action_log import scan_action_log

LINE = "\t".join(["2026-03-02", "1", "s", "2", "2026-03-02 10:00:00"])


@pytest.mark.parametrize("ending, accepted", [("", 1), ("\r", 1), ("\r\r", 0), ("\n", 0)])
def test_one_carriage_return_is_part_of_the_line_end(spark, ending, accepted):
    lines = spark.createDataFrame([(1, "f", LINE + ending)], "line_id long, file_name string, line string")
    assert scan_action_log(lines).count() == accepted


def test_keywords_lose_unicode_line_ends(spark):
    rows = spark.createDataFrame([("tea ", "a"), ("tea", "b")], "search_keyword string, session_id string")
    assert [(r.keyword, r.searches) for r in top_search_keywords(rows).collect()] == [("tea", 2)]


def test_flags_end_with_the_number(spark):
    found = spark.createDataFrame([("1",), ("1\n2",)], "flag string").select(seller_type(F.col("flag")))
    assert len({r[0] for r in found.collect()}) == 2
