"""Properties that hold for any input: counted with Python, checked in Spark."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicktrail.functions.numbers import rounded_percent
from clicktrail.operators import sessions as sops

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

visit = st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["1", "3", "6", "9", "07"]),
                  st.integers(0, 5))


def _frame(spark, rows):
    data = [(seq, sid, page, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=sec))
            for seq, (sid, page, sec) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, session_id string, page_id string, "
                                       "action_time timestamp_ntz")


def _python_pairs(rows):
    by_session = {}
    for seq, (sid, page, sec) in enumerate(rows):
        by_session.setdefault(sid, []).append((sec, seq, page))
    pairs = {}
    for visits in by_session.values():
        visits.sort()
        for (_, _, a), (_, _, b) in zip(visits, visits[1:]):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
    return pairs


@SETTINGS
@given(rows=st.lists(visit, min_size=0, max_size=40), parts=st.integers(1, 5),
       unit=st.sampled_from(["minute", "hour", "day"]))
def test_pair_counts_equal_a_python_count(spark, rows, parts, unit):
    visits = sops.page_visits(_frame(spark, rows).repartition(parts))
    counts = sops.transition_counts(sops.page_transitions(visits, unit=unit))
    assert {(r.src, r.dst): r.n for r in counts.collect()} == _python_pairs(rows)


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1,
                      max_size=30))
def test_percent_is_half_up_at_four_places(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, base bigint")
    got = [r[0] for r in df.select(rounded_percent("n", "base")).collect()]
    for (n, base), value in zip(pairs, got):
        if base == 0:
            assert value is None
        else:
            exact = (Decimal(n) / Decimal(base)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            assert value == float(exact * 100)


def test_synthetic_table_ignores_partitioning(spark):
    from clicktrail.sources.synthetic import synthetic_actions
    one = synthetic_actions(spark, sessions=7, actions=30, num_partitions=1)
    many = synthetic_actions(spark, sessions=7, actions=30, num_partitions=7)
    assert one.count() == 210
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    rows = one.collect()
    for r in rows:
        kind = r.click_category_id
        assert (r.search_keyword is not None) == (kind == "search")
        assert (r.click_product_id is not None) == (kind == "click")
        assert (r.order_product_ids is not None) == (kind == "order")
        assert (r.pay_product_ids is not None) == (kind == "pay")
    assert len({r.session_id for r in rows}) == 7


@SETTINGS
@given(texts=st.lists(st.text(alphabet=st.characters(max_codepoint=127), max_size=12),
                      min_size=1, max_size=20))
def test_ascii_keyword_fold_matches_python(spark, texts):
    from pyspark.sql import functions as F

    from clicktrail.operators.quality import fold_ascii_keyword, keyword_folder
    df = spark.createDataFrame([(t,) for t in texts], "k string")
    got = df.select(fold_ascii_keyword(F.col("k")).alias("a"),
                    keyword_folder()("k").alias("b")).collect()
    for text, row in zip(texts, got):
        expected = " ".join(text.lower().split()) or None
        assert row.a == expected and row.b == expected
