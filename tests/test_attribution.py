"""Page attribution against walks without the page. All sessions are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.operators.attribution import page_attribution, paid_paths
from clicktrail.plans.behaviour import page_attribution as attribution_of_folder
from tests.conftest import data_dir

SCHEMA = "session_id string, page_id string, action_time timestamp_ntz, seq bigint, click_category_id string"
START = dt.datetime(2024, 1, 1)


def actions(spark, sessions):
    """Sessions as lists of pages; a page ending in ! is paid on."""
    rows, seq = [], 0
    for name, pages in enumerate(sessions):
        for k, page in enumerate(pages):
            rows.append((str(name), page.strip("!"), START + dt.timedelta(minutes=25 * k), seq, "pay" if page[-1] == "!" else None))
            seq += 1
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


def chance_of_payment(steps, without=None):
    """Chance that a walk from START is paid when it must not enter one page."""
    states = sorted({a for a, _ in steps} - {without})
    total = Counter()
    for (a, _), n in steps.items():
        total[a] += n
    matrix, paid = np.eye(len(states)), np.zeros(len(states))
    for (a, b), n in steps.items():
        if a != without and b == "PAID":
            paid[states.index(a)] += n / total[a]
        elif a != without and b not in (without, "LOST"):
            matrix[states.index(a), states.index(b)] -= n / total[a]
    return np.linalg.solve(matrix, paid)[states.index("START")]


def expected(sessions):
    steps, holding, payments = Counter(), Counter(), 0
    for pages in sessions:
        paid = next((k for k, p in enumerate(pages) if p[-1] == "!"), None)
        path = [p.strip("!") for p in (pages if paid is None else pages[:paid + 1])]
        steps.update(zip(["START", *path], [*path, "LOST" if paid is None else "PAID"]))
        holding.update(set(path))
        payments += paid is not None
    whole = chance_of_payment(steps)
    effects = {p: 1 - chance_of_payment(steps, p) / whole for p in holding}
    return {p: (holding[p], e, e / sum(effects.values()) * payments) for p, e in effects.items()}


def test_equals_walks_without_the_page(spark):
    chance = random.Random(4)
    sessions = [[chance.choice("abcdef") + "!" * (chance.random() < 0.1) for _ in range(chance.randint(1, 12))]
                for _ in range(80)]
    found = {r.page_id: tuple(r)[1:] for r in page_attribution(paid_paths(actions(spark, sessions))).collect()}
    want = expected(sessions)
    assert found.keys() == want.keys()
    for page, row in found.items():
        assert row == pytest.approx(want[page], abs=1e-9)


def test_by_hand(spark):
    # Half of all walks pass b, and only those are paid; a is on every path.
    found = page_attribution(paid_paths(actions(spark, [["a", "b!", "c"], ["a", "d"]]))).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {"a": (2, 1.0, 0.5), "b": (1, 1.0, 0.5), "d": (1, 0.0, 0.0)}


def test_without_payments_and_without_rows(spark):
    found = page_attribution(paid_paths(actions(spark, [["a", "b"]]))).collect()
    assert {tuple(r) for r in found} == {("a", 1, None, None), ("b", 1, None, None)}
    assert page_attribution(paid_paths(spark.createDataFrame([], SCHEMA))).count() == 0


def test_credits_add_up_to_the_paid_sessions(spark):
    rows = attribution_of_folder(spark, data_dir("sf0.001")).collect()
    paid = paid_paths(spark.read.parquet(f"{data_dir('sf0.001')}/user_actions.parquet")).where("paid")
    assert sum(r.credit for r in rows) == pytest.approx(paid.select("session_id").distinct().count())
    assert all(-1e-9 <= r.effect <= 1 + 1e-9 for r in rows)


def test_a_session_with_most_visits_spreads_over_tasks(spark):
    df = actions(spark, [[str(k % 7) for k in range(600)], ["1", "2!"]])
    with_tasks = paid_paths(df).withColumn("task", F.spark_partition_id())
    # As with tables too large to broadcast.
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        per_task = [r["count"] for r in with_tasks.groupBy("task").count().collect()]
    finally:
        for key in conf:
            spark.conf.unset(key)
    assert sum(per_task) == 602 and max(per_task) < 300
