"""Spelling variants against a comparison of all pairs of words. All words are made up."""

from __future__ import annotations

import random

import pytest

from clicktrail.llm.spelling import _pivots, count_words, spelling_variants

SCHEMA = "word string, n long"


def edits(word: str, letters: str) -> set[str]:
    """All strings one edit away."""
    ends = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in ends if b} | {a + c + b for a, b in ends for c in letters}
    return near | {a + c + b[1:] for a, b in ends if b for c in letters} - {word}


def by_edits(counts: dict[str, int], ratio: float) -> set[tuple]:
    letters = "".join(set("".join(counts)))
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = sorted(edits(word, letters) & counts.keys() - {word}, key=lambda w: (-counts[w], w))
        forms[word] = next((w for w in near[word][:1] if counts[w] >= ratio * n), None)
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


@pytest.mark.parametrize("letters, size, longest", [("ab", 400, 9), ("aéÿz", 1500, 7), ("aaab", 200, 12), ("中文𝒳字", 900, 6)])
def test_equals_all_pairs(spark, letters, size, longest):
    chance = random.Random(size)
    counts = {"".join(chance.choices(letters, k=chance.randint(4, longest))): int(3 * 2 ** chance.uniform(0, 9))
              for _ in range(size)}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), SCHEMA)).collect()
    assert len(found) == len(counts) and {tuple(r) for r in found} == by_edits(counts, 2)


def test_chains_of_forms_end_at_the_root(spark):
    words = [("a" * k + "b" * (20 - k), 3 * 2 ** k) for k in range(21)]
    found = spelling_variants(spark.createDataFrame(words, SCHEMA)).collect()
    assert {r.root for r in found} == {"a" * 20} and sum(r.form is None for r in found) == 1


def test_pivots_are_the_cheapest_pair_apart():
    chance = random.Random(1)
    for _ in range(2000):
        cost = [chance.randint(1, 9) for _ in range(9)]
        places = sorted(chance.sample(range(9), chance.randint(3, 9)))
        a, b = _pivots(cost, places)
        assert a + 2 <= b and cost[a] + cost[b] == min(
            cost[x] + cost[y] for x in places for y in places if x + 2 <= y)


def test_counts_words_of_whole_texts(spark):
    texts = ["Größe größe GRößE x中größe", None, "", "abcd abcde" * 2, "ABCDEabcde-abcde Éclair éclair éclair", "q" * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts * 2], "text string, n int")
    assert {tuple(r) for r in count_words(docs).collect()} == {
        ("größe", 8), ("éclair", 4), ("abcde", 4)}
    assert count_words(docs.limit(0)).count() == 0


def test_odd_rows(spark):
    words = spark.createDataFrame([(None, 5), ("words", None), ("wordy", 9), ("worde", 3)], SCHEMA)
    assert {tuple(r) for r in spelling_variants(words).collect()} == {
        ("wordy", None, "wordy", 9, 1, None), ("worde", "wordy", "wordy", 3, 1, 9)}
    assert spelling_variants(words.limit(0)).count() == 0
