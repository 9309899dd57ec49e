"""Frequent page sequences against a full enumeration of small made-up sessions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import permutations

import pytest

from clicktrail.operators.sequences import frequent_sequences
from clicktrail.operators.sessions import page_visits

SCHEMA = "seq bigint, session_id string, page_id string, action_time timestamp_ntz"
START = dt.datetime(2024, 1, 7, 23, 50)


def visits(spark, paths, minutes=1):
    """Visits of each session's pages, ``minutes`` apart; two in a row share their time."""
    rows = [(i * 1000 + place, f"s{i}", page, START + dt.timedelta(minutes=place // 2 * minutes))
            for i, path in enumerate(paths) for place, page in enumerate(path)]
    random.Random(5).shuffle(rows)
    return page_visits(spark.createDataFrame(rows, SCHEMA))


def follows(path, sequence):
    rest = iter(path)
    return all(page in rest for page in sequence)


def enumerated(paths, min_share):
    counts = Counter()
    for path in paths:
        pages = sorted(set(path))
        counts.update(s for n in range(2, len(pages) + 1) for s in permutations(pages, n) if follows(path, s))
    return {s: (n, n / len(paths)) for s, n in counts.items() if n / len(paths) >= min_share}


def found(df):
    rows = df.collect()
    result = {tuple(r.pages): (r.sessions, r.share) for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("min_share, minutes", [(0.1, 1), (0.3, 45)])
def test_equal_to_a_full_enumeration(spark, min_share, minutes):
    draw = random.Random(int(min_share * 10))
    paths = [draw.choices("abcde", weights=[5, 4, 3, 2, 1], k=draw.choice([1, 2, 4, 9])) for _ in range(30)]
    paths.append(draw.choices("abcde", k=400))  # a crawler
    paths.append(list("ab" * 60 + "cba"))  # two pages in turn, then a third
    assert found(frequent_sequences(visits(spark, paths), min_share)) == enumerated(paths, min_share)
    assert found(frequent_sequences(visits(spark, paths, minutes), min_share)) == enumerated(paths, min_share)


def test_exactly_the_wanted_share_is_enough(spark):
    df = visits(spark, ["ab"] + ["a"] * 9)
    assert found(frequent_sequences(df, 0.1)) == {("a", "b"): (1, 0.1)}
    assert found(frequent_sequences(df, 0.11)) == {}


def test_repeated_and_unusable_rows_change_nothing(spark):
    df = visits(spark, ["abc", "acb"])
    odd = spark.createDataFrame([(1, None, "a", START), (2, "", "a", START), (3, "s0", None, START),
                                 (4, "s0", "", START), (5, "s9", "a", None)], SCHEMA)
    again = page_visits(df.select("seq", "session_id", "page_id", "action_time").union(df.select(
        "seq", "session_id", "page_id", "action_time")).union(odd))
    assert found(frequent_sequences(again, 0.6)) == found(frequent_sequences(df, 0.6)) == {
        ("a", "b"): (2, 1.0), ("a", "c"): (2, 1.0)}


def test_no_visits_give_no_sequences(spark):
    assert frequent_sequences(page_visits(spark.createDataFrame([], SCHEMA))).collect() == []
