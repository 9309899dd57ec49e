"""Text quality by logistic regression over hashed word n-grams.

Words and runs of punctuation are tokens; single tokens and pairs are hashed
into buckets. Weights are trained with follow-the-regularised-leader updates,
which keep most of them at zero. A text's score is the sparse dot product of
its n-gram counts with the weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.llm.samples import collected, labelled_sample
from clicktrail.llm.text import NOT_ALPHANUMERIC, WHITE_SPACE, byte_table, chunks, find_words, mix

_BITS = 18
_WORDS = byte_table(NOT_ALPHANUMERIC)
_MARKS = byte_table(bytes(b for b in range(256) if b not in NOT_ALPHANUMERIC) + WHITE_SPACE)


def fit_quality_model(docs: DataFrame, per_label: int = 3000, max_features: int = 2000,
                      passes: int = 3, alpha: float = 0.1, l1: float = 0.5,
                      l2: float = 1.0) -> np.ndarray:
    """Weights by bucket, learned from doc_id, text and quality (0 or 1) of ``docs``.

    About ``per_label`` rows of each label, each with up to ``max_features``
    n-grams spread over its text, are brought to the driver; scoring has no such
    limit. The last weight is the intercept. Without labels all weights are 0.
    """
    docs = docs.where("text is not null").select("doc_id", "text", "quality")
    sample = labelled_sample(docs.where("quality in (0, 1)"), "quality", "doc_id", per_label)
    rows = collected(sample.mapInArrow(partial(_features, most=max_features),
                                       "doc_id long, quality int, buckets array<int>"), "doc_id")
    examples = [(np.unique(np.array(r.buckets, np.int32), return_counts=True), r.quality)
                for r in rows]
    z, n = np.zeros((1 << _BITS) + 1), np.zeros((1 << _BITS) + 1)

    def weights(index: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[index]) * np.maximum(np.abs(z[index]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[index])) / alpha + l2)

    chance = np.random.default_rng(0)
    for _ in range(passes):
        for i in chance.permutation(len(examples)):
            (index, counts), label = examples[i]
            x = np.append(counts / np.sqrt(max(1, counts.sum())), 1.0)
            index = np.append(index, 1 << _BITS)
            w = weights(index)
            gradient = (_probability(x @ w) - label) * x
            before = np.sqrt(n[index])
            n[index] += gradient ** 2
            z[index] += gradient - (np.sqrt(n[index]) - before) / alpha * w
    return weights(slice(None)).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with quality_score, the probability that a text's quality is 1.

    ``docs`` needs text; an existing column of that name is replaced. The whole
    text counts; null and empty texts get the intercept's probability.
    """
    docs = docs.drop("quality_score")
    schema = T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())])
    return docs.mapInArrow(partial(_score, weights=weights), schema)


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every token and every pair of neighbours in a text."""
    words, marks = find_words(data, bounds, _WORDS), find_words(data, bounds, _MARKS)
    order = np.argsort(np.concatenate([words.start, marks.start]), kind="stable")
    rows = np.concatenate([words.row, marks.row])[order]
    tokens = np.concatenate([words.hash, marks.hash])[order]
    pair = rows[1:] == rows[:-1]
    pairs = mix(tokens[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:])[pair]
    values = np.concatenate([tokens, pairs]) >> np.uint64(64 - _BITS)
    return np.concatenate([rows, rows[1:][pair]]), values.astype(np.int32)


def _features(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for piece, data, bounds in chunks(batches):
        rows, buckets = _ngrams(data, bounds)
        lists = [buckets[rows == i] for i in range(piece.num_rows)]
        lists = [x[::-(-len(x) // most) or 1] for x in lists]
        yield pa.RecordBatch.from_arrays(
            [piece.column(0), piece.column(2).cast(pa.int32()), pa.array(lists, pa.list_(pa.int32()))],
            ["doc_id", "quality", "buckets"])


def _score(batches: Iterable[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for piece, data, bounds in chunks(batches):
        rows, buckets = _ngrams(data, bounds)
        sums = np.bincount(rows, weights[buckets], piece.num_rows)
        counts = np.bincount(rows, minlength=piece.num_rows)
        score = _probability(sums / np.sqrt(np.maximum(1, counts)) + weights[-1])
        yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(score)],
                                         [*piece.schema.names, "quality_score"])
