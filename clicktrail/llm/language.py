"""Language identification with averaged subword embeddings and a linear softmax.

A text's letters are read as overlapping byte n-grams, hashed into buckets. The
mean of the buckets' embeddings goes through a linear layer and a softmax. Both
are trained by stochastic gradient descent on excerpts of every length. Since
all is linear before the softmax, a fitted model is one table of class scores
by bucket, and scoring a text means averaging rows of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.llm.samples import collected, labelled_sample
from clicktrail.llm.text import NOT_ALPHANUMERIC, byte_table, chunks

UNKNOWN = "und"
ORDERS = (2, 3, 4)
_BITS = 15
_DIMENSIONS = 16
_LETTERS = byte_table(NOT_ALPHANUMERIC + b"0123456789")
_LETTERS[_LETTERS == 0] = 7
_ASCII_LETTER = np.isin(np.arange(256), np.frombuffer(
    b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


class LanguageModel(NamedTuple):
    """Languages, their scores by bucket, and the smallest probability to accept."""

    languages: list[str]
    scores: np.ndarray
    threshold: float


def fit_language_model(docs: DataFrame, per_language: int = 1000, excerpt: int = 1500,
                       epochs: int = 6, rejected: float = 0.001, seed: int = 0) -> LanguageModel:
    """Learn the values of ``lang`` from doc_id, text and lang of ``docs``.

    Training takes an excerpt of ``excerpt`` characters from about
    ``per_language`` documents of each language, which bounds what reaches the
    driver. A tenth of them is held back to calibrate: a temperature makes the
    probabilities fit, and the threshold is where ``rejected`` of the excerpts
    that were classified rightly would be lost. Without labelled text the model
    knows no language.
    """
    docs = docs.where("text is not null").select("doc_id", "text", F.col("lang").cast("string"))
    start = F.pmod(F.xxhash64("doc_id", F.lit(seed)),
                   F.greatest(F.length("text") - excerpt, F.lit(0)) + 1).cast("int") + 1
    sample = collected(labelled_sample(docs, "lang", "doc_id", per_language).select(
        "doc_id", "lang", F.substring("text", start, F.lit(excerpt)).alias("text")), "doc_id")
    languages = sorted({r.lang for r in sample})
    if not languages:
        return LanguageModel([], np.zeros((1 << _BITS, 0), np.float32), 0.0)
    grams = [_grams(r.text) for r in sample]
    truth = np.array([languages.index(r.lang) for r in sample])
    chance = np.random.default_rng(seed)
    held_back = chance.random(len(sample)) < 0.1
    scores = _train([(g, y) for g, y, h in zip(grams, truth, held_back) if not h and len(g)],
                    len(languages), epochs, chance)
    checks = [(g, y) for g, y, h in zip(grams, truth, held_back) if h and len(g)]
    if not checks:
        return LanguageModel(languages, scores, 0.0)
    logits = np.array([scores[g].mean(0) for g, _ in checks])
    right = np.array([y for _, y in checks])
    rows = np.arange(len(right))
    scale = min(2.0 ** np.arange(-3, 4, 0.5),
                key=lambda s: -np.log(_softmax(logits * s)[rows, right] + 1e-9).sum())
    sure = _softmax(logits * scale)
    sure = sure.max(1)[sure.argmax(1) == right]
    threshold = float(np.quantile(sure, rejected)) * 0.9 if len(sure) else 0.0
    return LanguageModel(languages, (scores * scale).astype(np.float32), threshold)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, lang_score and lang_accepted.

    ``docs`` needs text; existing columns of the added names are replaced. The
    score is the probability of the likeliest language over the whole text. A
    text that is null or has no letter is "und" with score 0. Accepted are the
    other texts whose score reaches the model's threshold.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_accepted")
    schema = T.StructType([*docs.schema.fields, *T.StructType.fromDDL(
        "lang_pred string, lang_score double, lang_accepted boolean").fields])
    return docs.mapInArrow(partial(_identify, model=model), schema)


def _buckets(data: np.ndarray, order: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte, as far as there are whole ones."""
    codes, n = _LETTERS[data], max(0, len(data) - order + 1)
    value = np.zeros(n, np.uint64)
    for k in range(order):
        value = value * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
    return ((value * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _BITS)).astype(np.int32)


def _grams(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return np.concatenate([_buckets(data, order) for order in ORDERS])


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


def _train(examples: list[tuple[np.ndarray, int]], n_classes: int, epochs: int,
           chance: np.random.Generator) -> np.ndarray:
    """Class scores by bucket. Each pass takes another part of each example."""
    embeddings = chance.normal(0, 0.1, (1 << _BITS, _DIMENSIONS))
    weights = np.zeros((_DIMENSIONS, n_classes))
    steps, done = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for i in chance.permutation(len(examples)):
            grams, label = examples[i]
            some = chance.choice(grams, min(len(grams), int(8 * 2 ** chance.integers(0, 8))))
            rate = 0.5 * (1 - done / steps)
            mean = embeddings[some].mean(0)
            error = _softmax(mean @ weights)
            error[label] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            np.subtract.at(embeddings, some, rate * back / len(some) * 10)
            done += 1
    return embeddings @ weights


def mean_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between bounds, over their number; 0 where there are none."""
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])
    out = np.zeros((len(bounds) - 1, *values.shape[1:]))
    if len(filled):
        sums = np.add.reduceat(values, bounds[filled], axis=0, dtype=np.float64)
        out[filled] = (sums.T / (bounds[filled + 1] - bounds[filled])).T
    return out


def _identify(batches: Iterable[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    languages = np.array([*model.languages, UNKNOWN], object)
    # Scores of one language each; the last entry is for bytes where no n-gram starts.
    tables = np.pad(model.scores, ((0, 1), (0, 0))).T.copy()
    for piece, data, bounds in chunks(batches):
        n = len(bounds) - 1
        letters = mean_by_row(_ASCII_LETTER[data].astype(np.float32), bounds) > 0
        for row in np.flatnonzero(~letters & (np.diff(bounds) > 0)):
            letters[row] = any(map(str.isalpha, data[bounds[row]:bounds[row + 1]].tobytes().decode()))
        best, score = np.full(n, len(model.languages)), np.zeros(n)
        if model.languages and letters.any():
            grams = []
            for order in ORDERS:
                buckets = np.full(len(data), -1, np.int32)
                found = _buckets(data, order)
                buckets[:len(found)] = found
                for k in range(1, order):  # n-grams that reach into the next text
                    buckets[bounds[1:][bounds[1:] >= k] - k] = -1
                grams.append(buckets)
            total = np.stack([mean_by_row(sum(table[buckets] for buckets in grams), bounds)
                              for table in tables], 1)
            sure = _softmax(total / len(ORDERS))
            best = np.where(letters, sure.argmax(1), best)
            score = np.where(letters, sure.max(1), 0.0)
        yield pa.RecordBatch.from_arrays(
            [*piece.columns, pa.array(languages[best], pa.string()), pa.array(score),
             pa.array(letters & (score >= model.threshold) & (best < len(model.languages)))],
            [*piece.schema.names, "lang_pred", "lang_score", "lang_accepted"])
