"""Behaviour reports on small sessions made up for these tests, worked out by hand."""

from __future__ import annotations

import datetime as dt

from clicktrail.operators import behaviour, products
from clicktrail.operators.sessions import page_visits

SCHEMA = ("seq bigint, user_id bigint, session_id string, page_id string, action_time timestamp_ntz, "
          "search_keyword string, click_category_id string, click_product_id bigint, "
          "order_product_ids string, pay_product_ids string")
START = dt.datetime(2024, 1, 7, 23, 50)  # a Sunday


def actions(spark, *rows):
    """Rows of (minutes after START, values); seq follows the order of the rows."""
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    full = []
    for seq, (minute, values) in enumerate(rows):
        at = None if minute is None else START + dt.timedelta(minutes=minute)
        row = {"seq": seq, "user_id": 1, "session_id": "s", "page_id": "1", "action_time": at} | values
        full.append(tuple(row.get(n) for n in names))
    return spark.createDataFrame(full, SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def minute(n):
    return START + dt.timedelta(minutes=n)


def test_a_pause_must_be_longer_than_the_limit(spark):
    df = actions(spark, (0, {}), (30, {"session_id": "t"}), (30, {"seq": 1, "session_id": "t"}),
                 (61, {"session_id": ""}), (70, {"session_id": None}), (None, {}), (0, {"user_id": None}))
    assert rows(behaviour.idle_sessions(df)) == [
        (1, minute(0), minute(30), 2, 2), (1, minute(61), minute(70), 2, 0)]
    assert rows(behaviour.idle_sessions(df, pause_minutes=31)) == [(1, minute(0), minute(70), 4, 2)]


def test_rebuilt_sessions_work_on_counts_of_actions(spark):
    df = actions(spark, *[(k // 10, {"session_id": str(k % 2)}) for k in range(200)])
    found = behaviour.idle_sessions(df)
    assert rows(found) == [(1, minute(0), minute(19), 200, 2)]
    # No row of an action is multiplied to count several columns.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_weeks_start_on_monday(spark):
    df = actions(spark, (0, {}), (20, {}), (20, {}), (5, {"user_id": 2}), (15, {"user_id": 3}))
    assert rows(behaviour.user_retention(df)) == [
        (dt.date(2024, 1, 1), 0, 2, 2, 1.0), (dt.date(2024, 1, 1), 1, 2, 1, 0.5),
        (dt.date(2024, 1, 8), 0, 1, 1, 1.0)]


def test_only_orders_after_the_last_payment_are_unpaid(spark):
    df = actions(spark, (0, {"order_product_ids": "5, 6,x,,7"}), (1, {"pay_product_ids": "5"}),
                 (1, {"order_product_ids": "5", "session_id": None}),
                 (2, {"order_product_ids": "8", "pay_product_ids": "8,6"}))
    assert rows(behaviour.unpaid_orders(df)) == [(1, 5, minute(1)), (1, 7, minute(0))]


def test_products_bought_together(spark):
    df = actions(spark, (0, {"pay_product_ids": "5, 6,x,,5"}), (None, {"pay_product_ids": "7"}),
                 (1, {"session_id": "t", "pay_product_ids": "6,5"}), (1, {"session_id": "u", "pay_product_ids": "+6"}),
                 (2, {"session_id": None, "pay_product_ids": "5,7"}), (2, {"session_id": "", "pay_product_ids": "5,7"}))
    assert rows(behaviour.bought_together(df)) == [(5, 6, 2, 1.0), (5, 7, 1, 1.5), (6, 7, 1, 1.0)]


def test_payments_go_to_the_search_before_them(spark):
    pay = {"click_category_id": "pay"}
    df = actions(spark, (0, pay), (1, {"search_keyword": " Hot  TEA"}), (2, {"search_keyword": "  "}),
                 (200, pay), (201, pay | {"search_keyword": "Café"}),
                 (202, {"search_keyword": "café"}), (203, pay), (203, pay | {"seq": 6}),
                 (204, pay | {"session_id": "t"}), (205, {"click_category_id": "PAY"}))
    assert rows(behaviour.search_payments(df)) == [
        ("café", 2, 1), ("hot tea", 1, 2), (None, 0, 2)]


def test_paths_are_cut_without_loss(spark):
    df = actions(spark, *[(7 * i, {"page_id": str(i)}) for i in range(25)], (0, {"session_id": "t"}))
    got = rows(behaviour.session_path_parts(page_visits(df), length=10))
    assert got == [("s", 1, [str(i) for i in range(10)]), ("s", 2, [str(i) for i in range(10, 20)]),
                   ("s", 3, [str(i) for i in range(20, 25)]), ("t", 1, ["1"])]


def test_product_actions_are_counted_by_kind(spark):
    df = actions(spark, (0, {"click_product_id": 5, "order_product_ids": "5,5, 6"}),
                 (None, {"pay_product_ids": "6,+7,7.0,", "session_id": None}), (0, {}))
    assert rows(products.product_action_counts(df)) == [(5, 1, 2, 0), (6, 0, 1, 1), (7, 0, 0, 1)]


def test_nothing_comes_from_nothing(spark):
    df = actions(spark, (None, {}))
    for report in (behaviour.idle_sessions, behaviour.user_retention, behaviour.unpaid_orders, behaviour.bought_together,
                   behaviour.search_payments):
        assert rows(report(df)) == []
