"""Graph measures, sketches and models checked against brute force or held-out data."""

from __future__ import annotations

from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.operators import graph, sketches
from clicktrail.operators import sessions as sops
from clicktrail.plans import inputs, sessions
from clicktrail.operators.models import area_under_roc, next_page_model, pay_propensity_model
from tests.conftest import data_dir


def _counts(spark):
    return spark.createDataFrame(
        [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "a", 1), ("b", "d", 2), ("e", "a", 1)],
        "src string, dst string, n bigint")


def test_page_rank_matches_power_iteration(spark):
    counts = _counts(spark)
    got = {r.page_id: r.rank for r in graph.page_rank(counts).collect()}
    nodes = sorted(got)
    idx = {p: i for i, p in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for r in counts.collect():
        w[idx[r.src], idx[r.dst]] += r.n
    out, n = w.sum(1), len(nodes)
    rank = np.full(n, 1 / n)
    for _ in range(2000):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        rank = 0.15 / n + 0.85 * (flow + dangling / n)
    for p in nodes:
        assert abs(got[p] - rank[idx[p]]) <= 1e-9 * rank[idx[p]]
    assert abs(sum(got.values()) - 1) < 1e-12


def test_hops_match_breadth_first_search(spark):
    counts = _counts(spark)
    got = {r.page_id: r.hops for r in graph.hops_from(counts, "e").collect()}
    edges = {}
    for r in counts.collect():
        edges.setdefault(r.src, set()).add(r.dst)
    seen, queue = {"e": 0}, deque(["e"])
    while queue:
        p = queue.popleft()
        for q in edges.get(p, ()):
            if q not in seen:
                seen[q] = seen[p] + 1
                queue.append(q)
    assert got == seen


def test_sketches_within_five_percent(spark):
    folder = data_dir("sf0.01")
    visits = sops.page_visits(inputs.actions(spark, folder))
    exact = {r.page_id: r.n for r in visits.groupBy("page_id").agg(
        F.count_distinct("session_id").alias("n")).collect()}
    approx = {r.page_id: r.sessions for r in sketches.approx_sessions_per_page(visits).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[p] - exact[p]) <= 0.05 * exact[p] for p in exact)
    row = sketches.session_length_quantiles(visits).first()
    sizes = sorted(r.c for r in visits.groupBy("session_id").agg(F.count("*").alias("c")).collect())
    s = len(sizes)
    assert row.sessions == s and row.max_visits == sizes[-1]
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [i for i, x in enumerate(sizes, start=1) if x == v]
        assert min(abs(r - q * s) for r in ranks) <= 0.01 * s + 1


def test_next_page_model_beats_the_most_common_page(spark):
    folder = data_dir("sf0.01")
    scored_all = sessions.next_page_model(spark, folder).cache()
    assert scored_all.where("NOT held_out").count() > 0
    scored = scored_all.where("held_out")
    accuracy = scored.agg(F.avg((F.col("next_page") == F.col("predicted_page"))
                                .cast("double"))).first()[0]
    common = scored.groupBy("next_page").count().orderBy(F.desc("count")).first()["count"]
    assert accuracy > common / scored.count()


@pytest.mark.parametrize("decided, low, high", [(True, 0.9, 1.0), (False, 0.4, 0.6)])
def test_pay_model_learns_only_what_early_actions_tell(spark, decided, low, high):
    # Made-up sessions of two to nine actions; either the first action decides how they end or chance does.
    size = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(8)) + 2
    ordered = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(2)) == 0
    pays = ordered if decided else F.pmod(F.xxhash64("id", F.lit(3)), F.lit(2)) == 0
    actions = (spark.range(4000).select("id", size.alias("size"), ordered.alias("ordered"), pays.alias("pays"))
               .withColumn("seq", F.explode(F.sequence(F.lit(1), "size")))
               .select(F.col("id").cast("string").alias("session_id"), F.lit("1").alias("page_id"), "seq",
                       F.timestamp_seconds("seq").cast("timestamp_ntz").alias("action_time"),
                       F.when(F.col("seq") == F.col("size"), F.when(F.col("pays"), "pay").otherwise("click"))
                       .when((F.col("seq") == 1) & F.col("ordered"), "order").otherwise("search")
                       .alias("click_category_id")))
    assert low <= area_under_roc(pay_propensity_model(actions)) <= high


def test_next_pages_never_seen_in_training_are_scored(spark):
    actions = (spark.range(400).select(F.col("id").cast("string").alias("session_id"))
               .withColumn("seq", F.explode(F.array(F.lit(1), F.lit(2))))
               .withColumn("page_id", F.concat(F.lit("p"), F.col("session_id"), F.lit("-"), F.col("seq")))
               .withColumn("action_time", F.timestamp_seconds("seq").cast("timestamp_ntz"))
               .withColumn("click_category_id", F.lit("click")))
    scored = next_page_model(actions)
    assert scored.count() == 400 and scored.where("held_out").count() > 0


def test_hops_along_a_long_chain_and_from_an_unlinked_page(spark):
    chain = spark.createDataFrame([(str(i), str(i + 1), 1) for i in range(12)], "src string, dst string, n long")
    assert {r.page_id: r.hops for r in graph.hops_from(chain, "0").collect()} == {str(i): i for i in range(13)}
    assert [tuple(r) for r in graph.hops_from(chain, "elsewhere").collect()] == [("elsewhere", 0)]


def test_users_per_area_within_five_percent(spark):
    folder = data_dir("sf0.01")
    actions, areas, products = (inputs.actions(spark, folder), inputs.areas(spark, folder),
                                inputs.products(spark, folder))
    exact = {r.area_name: r.n for r in (
        actions.where("user_id IS NOT NULL")
        .join(areas, "city_id")
        .join(products, actions["click_product_id"] == products["product_id"])
        .groupBy("area_name").agg(F.count_distinct("user_id").alias("n")).collect())}
    approx = {r.area_name: r.users
              for r in sketches.approx_users_per_area(actions, areas, products).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_report_over_generated_actions_matches_a_python_count(spark):
    from collections import Counter

    from clicktrail.operators import products as pops
    from clicktrail.sources.synthetic import synthetic_actions
    generated = synthetic_actions(spark, sessions=30, actions=50, products=12, cities=6)
    areas = spark.createDataFrame([(1, "华北地区"), (2, "华北地区"), (3, "华东地区"), (4, None),
                                   (4, "西北地区")], "city_id bigint, area_name string")
    products = spark.createDataFrame(
        [(i, f"item{i % 5}", str(i % 3)) for i in range(1, 13)] + [(3, "item3", "1")],
        "product_id bigint, product_name string, extend_info string")
    area_rows = [tuple(r) for r in areas.collect()]
    product_rows = [tuple(r) for r in products.collect()]
    counts = Counter()
    for a in generated.collect():
        for city, area in area_rows:
            if city != a.city_id:
                continue
            for pid, name, flag in product_rows:
                if pid == a.click_product_id:
                    counts[(area, name, flag)] += 1
    expected = {}
    for (area, name, flag), n in counts.items():
        expected.setdefault(area, []).append((-n, name, flag))
    want = set()
    for area, items in expected.items():
        for rank, (neg, name, flag) in enumerate(sorted(items)[:3], start=1):
            want.add((area, name, -neg, rank))
    got = {(r.area_name, r.product_name, r.click_num, r.product_rank)
           for r in pops.hot_products(generated, areas, products).collect()}
    assert got == want
