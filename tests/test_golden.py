"""Small hand-built cases that pin the report semantics."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from clicktrail.functions.labels import seller_type
from clicktrail.functions.numbers import rounded_percent
from clicktrail.operators import products as pops
from clicktrail.operators import sessions as sops
from clicktrail.sources.action_log import parse_lines, reject_lines, scan_action_log

ACTION_DDL = ("seq bigint, session_id string, page_id string, action_time timestamp_ntz, "
              "city_id bigint, click_product_id bigint")


def _clicks(spark, groups):
    rows, seq = [], 0
    for (city, product), times in groups:
        for _ in range(times):
            rows.append((seq, "s", "1", dt.datetime(2024, 1, 1), city, product))
            seq += 1
    return spark.createDataFrame(rows, ACTION_DDL)


def test_hot_products_golden(spark):
    areas = spark.createDataFrame(
        [(1, "华北地区"), (2, "华北地区"), (3, "东北地区"), (4, "华东地区"), (5, "华南地区"),
         (6, "西北地区")], "city_id bigint, area_name string")
    products = spark.createDataFrame(
        [(1, "apple", "1"), (2, "pear", "0"), (3, "fig", "1"), (4, "kiwi", None),
         (5, "apple", "1"), (6, "pear", "2")],
        "product_id bigint, product_name string, extend_info string")
    clicks = _clicks(spark, [((1, 1), 2), ((2, 5), 2), ((1, 2), 3), ((1, 3), 1), ((2, 4), 1),
                             ((3, 2), 2), ((3, 6), 1), ((4, 4), 1), ((5, 1), 1), ((6, 3), 1),
                             ((99, 1), 5), ((1, 99), 5), ((1, None), 5)])
    got = [tuple(r) for r in pops.hot_products(clicks, areas, products).collect()]
    assert got == [
        ("A", "华北地区", "apple", 4, "自营", 1),
        ("A", "华北地区", "pear", 3, "第三方", 2),
        ("A", "华北地区", "fig", 1, "自营", 3),
        ("A", "东北地区", "pear", 2, "第三方", 1),
        ("A", "东北地区", "pear", 1, "第三方", 2),
        ("B", "华东地区", "kiwi", 1, "第三方", 1),
        ("C", "华南地区", "apple", 1, "自营", 1),
        ("D", "西北地区", "fig", 1, "自营", 1),
    ]


def test_duplicate_dimension_rows_multiply(spark):
    areas = spark.createDataFrame([(1, "华北地区"), (1, "华北地区")], "city_id bigint, area_name string")
    products = spark.createDataFrame([(1, "apple", "1")],
                                     "product_id bigint, product_name string, extend_info string")
    clicks = _clicks(spark, [((1, 1), 3)])
    assert pops.area_product_clicks(clicks, areas, products).first()["click_num"] == 6


def _visits(spark, sessions):
    rows, seq = [], 0
    for sid, pages in sessions.items():
        for i, page in enumerate(pages):
            rows.append((seq, sid, page, dt.datetime(2024, 1, 1, 9, 0, i), None, None))
            seq += 1
    return sops.page_visits(spark.createDataFrame(rows, ACTION_DDL))


CONVERSION_SESSIONS = {
    "s1": ["1", "3", "6", "9"], "s2": ["1", "3", "1"], "s3": ["1", "2", "3", "6"],
    "s4": ["3", "6", "3", "6"], "s5": ["1"], "s6": ["6", "6"], "s7": ["11", "3"],
}


def test_rounded_percent(spark):
    df = spark.createDataFrame([(1, 3), (1, 32), (7, 100), (23, 160), (57, 800), (5, 0)],
                               "n bigint, base bigint")
    got = [r[0] for r in df.select(rounded_percent("n", "base")).collect()]
    assert got == [33.33, 3.13, 7.0, 14.38, 7.13, None]


def test_seller_flags(spark):
    flags = ["1", "1.0", "01", " 1", "0", "1.5", "abc", None, "2", ""]
    df = spark.createDataFrame([(f,) for f in flags], "f string")
    got = [r[0] for r in df.select(seller_type("f")).collect()]
    assert got == ["自营"] * 4 + ["第三方"] * 6


def test_time_ties_follow_input_position(spark):
    rows = [(9, "s", "9", dt.datetime(2024, 1, 1), None, None),
            (1, "s", "1", dt.datetime(2024, 1, 1), None, None),
            (3, "s", "3", dt.datetime(2024, 1, 1), None, None)]
    actions = spark.createDataFrame(rows, ACTION_DDL)
    for parts in (1, 3, 7):
        pairs = sops.page_transitions(sops.page_visits(actions.repartition(parts)))
        assert sorted((r.src, r.dst) for r in pairs.collect()) == [("1", "3"), ("3", "9")]


def test_bad_lines(spark):
    # Broken log lines made up for this test.
    tab = "\t"
    good = tab.join(["2024-01-01", "7", "abc", "3", "2024-01-01 09:00:00"])
    lines = spark.createDataFrame(
        [(0, "f", ""), (1, "f", "a\tb\tc"), (2, "f", good), (3, "f", good + "\r"),
         (4, "f", tab.join(["2024-01-01", "7", "null", "3", "2024-01-01 09:00:00"])),
         (5, "f", tab.join(["2024-01-01", "7", "abc", "", "2024-01-01 09:00:00"])),
         (6, "f", tab.join(["2024-01-01", "7", "abc", "3", "2024-01-01T09:00:00"])),
         (7, "f", good + tab * 9 + tab + "extra")],
        "line_id bigint, file_name string, line string")
    accepted = scan_action_log(lines)
    assert sorted(r.line_id for r in accepted.collect()) == [2, 3, 7]
    row = accepted.where("line_id = 2").first()
    assert row.city_id is None and row.action_time == dt.datetime(2024, 1, 1, 9, 0)
    reasons = {r.line_id: r.reason for r in reject_lines(lines).collect()}
    assert reasons == {0: "blank", 1: "too_few_fields", 4: "no_session", 5: "no_page",
                       6: "bad_time"}
    assert parse_lines(lines).count() == lines.count()


def test_transitions_equal_visits_minus_sessions(spark):
    visits = _visits(spark, CONVERSION_SESSIONS)
    sessions = visits.select("session_id").distinct().count()
    assert sops.page_transitions(visits).count() == visits.count() - sessions
    assert visits.agg(F.count("*")).first()[0] == 20


def test_sql_text_report_equals_dataframe_report(spark):
    from clicktrail.plans import products, views
    from tests.conftest import data_dir
    folder = data_dir("odd")
    by_sql = [tuple(r) for r in views.hot_products_by_sql(spark, folder).collect()]
    by_frames = [tuple(r) for r in products.hot_products(spark, folder).collect()]
    assert by_sql == by_frames


def test_scan_can_fail_or_keep_bad_lines(spark):
    import pytest
    tab = "\t"
    good = tab.join(["2024-01-01", "7", "abc", "3", "2024-01-01 09:00:00"])
    # A broken line made up for this test.
    lines = spark.createDataFrame([(0, "f", good), (1, "f", "broken")],
                                  "line_id bigint, file_name string, line string")
    with pytest.raises(Exception, match="rejected log line"):
        scan_action_log(lines, on_bad="fail").collect()
    assert scan_action_log(lines.where("line_id = 0"), on_bad="fail").count() == 1
    kept = {r.line_id: r.reason for r in scan_action_log(lines, on_bad="keep").collect()}
    assert kept == {0: None, 1: "too_few_fields"}
    with pytest.raises(ValueError):
        scan_action_log(lines, on_bad="ignore")
