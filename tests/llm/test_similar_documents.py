"""Similar documents against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from clicktrail.llm import similar_documents as module
from clicktrail.llm.components import connected_components
from clicktrail.llm.similar_documents import similar_documents


def brute_force(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple]:
    sets = {}
    for key, text in texts.items():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[key] = ({tuple(found[i:i + words]) for i in range(len(found) - words + 1)}
                     or ({tuple(found)} if found else set()))
    root = {key: key for key in texts}

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(texts)
    for a in keys:
        for b in keys:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {key: (len(sets[key]), top(key)) for key in keys}


def made_up_texts(seed: int, families: int, copies: int) -> dict[int, str | None]:
    """Random words, with edited copies, in sizes from one word to a few thousand."""
    chance = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: dict[int, str | None] = {}
    for _ in range(families):
        base = chance.choices(vocabulary, k=chance.choice([1, 3, 5, 8, 12, 20, 60, 150, 600]))
        for _ in range(chance.randint(1, copies)):
            words = list(base)
            for _ in range(int(len(words) * chance.choice([0, 0.005, 0.01, 0.02, 0.04, 0.08]))):
                words[chance.randrange(len(words))] = chance.choice(vocabulary)
            if chance.random() < 0.3:
                words = words[:-1]
            texts[len(texts) * 7 + 3] = " ".join(words)
    keys = list(texts)
    texts |= {keys[0]: None, keys[1]: "", keys[2]: " \t\n", keys[3]: "Ünï code Words", keys[4]: "Ünï code wORDS"}
    return texts


def result(spark, texts: dict, words: int, percent: int) -> dict[int, tuple]:
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()],
                                 "doc_id long, text string, set_id string")
    return {r.doc_id: (r.n_shingles, r.component_id)
            for r in similar_documents(docs, words, percent).collect()}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_equals_brute_force(spark, words, percent):
    texts = made_up_texts(percent, 70, 8)
    assert result(spark, texts, words, percent) == brute_force(texts, words, percent)


def test_families_of_many_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_MEMBERS", 5)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 2000)
    texts = made_up_texts(5, 8, 60)
    assert result(spark, texts, 4, 85) == brute_force(texts, 4, 85)


def test_no_documents(spark):
    assert result(spark, {}, 4, 85) == {}


def test_similar_sets_always_share_a_signature():
    chance = np.random.default_rng(1)
    for size in [7, 8, 9, 13, 21, 40, 77, 150, 400, 1500]:
        for _ in range(60):
            base = chance.integers(0, 1 << 63, size, dtype=np.uint64)
            drop = chance.integers(0, size + 1)
            other = np.concatenate([base[drop // 8:], chance.integers(0, 1 << 63, 3, dtype=np.uint64)])
            common = len(np.intersect1d(base, other))
            if 100 * common < 85 * (len(base) + len(other) - common):
                other = np.concatenate([base[:-1], base[-1:] + np.uint64(1)]) if size > 13 else base
            values = np.concatenate([np.sort(base), np.sort(other)])
            sizes = np.array([len(base), len(other)])
            rows, found = module.signatures(np.repeat([0, 1], sizes), values, sizes, 85)
            assert np.intersect1d(found[rows == 0], found[rows == 1]).size


@pytest.mark.parametrize("percent", [80, 85])
def test_unrelated_sets_share_no_signature(percent):
    chance = np.random.default_rng(2)
    sizes = chance.integers(5, 90, 3000)
    values = chance.integers(0, 1 << 63, sizes.sum(), dtype=np.uint64)
    _, found = module.signatures(np.repeat(np.arange(len(sizes)), sizes), values, sizes, percent)
    assert len(np.unique(found)) == len(found)


def test_large_bucket_joins_what_all_pairs_would():
    chance = np.random.default_rng(3)
    n = np.sort(chance.integers(40, 90, 700))
    words = np.zeros((len(n), 2), np.uint64)
    words[350:] = chance.integers(0, 1 << 63, (350, 2), dtype=np.uint64)
    words[:350, 0] = np.uint64(1) << chance.integers(0, 64, 350).astype(np.uint64)
    marks = module._Marks(n, pa.array([row.tobytes() for row in words], pa.binary()), 85)
    i, j = np.nonzero(marks.may_link(np.arange(len(n))[:, None], np.arange(len(n)), 2))
    alike = (100 * np.minimum(n[i], n[j]) >= 85 * np.maximum(n[i], n[j]))
    expected = module._groups(len(n), i[alike], j[alike])
    found = module._groups(len(n), *module._spread(marks, 0, len(n)))
    assert 1 < len(set(expected.tolist())) < len(n)
    assert (found == expected).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (120, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {(r.node, r.root) for r in found.collect()} == (
        {(i, 0) for i in range(1, 41)} | {(100 + i, 100) for i in range(1, 30)} | {(300, 100)})
