"""Spelling variants of words, found by pivotal grams.

One edit cannot touch two bigrams that don't overlap. Each word therefore picks
two such bigrams, its pivots, among its rarest; one of them stands in every word
that is one edit away, and there it is among the rarest as well or the other way
round. So pivots are looked up only in an index of rare bigrams. An edit behind a
pivot leaves everything before it in place, an edit before it everything behind,
so the two words agree on that side of the pivot, which the lookup uses as well.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import chunks, stored

GRAM_BINS = 1 << 16
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000

# Latin-1 has one byte per character: A-Z as a-z, other letters as they are, blanks for the rest.
_LETTERS = bytes(b if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0 else 0x20 for b in range(256)).lower()
_GRAM = "word string, n long, length int, letters long, place string, rank long, pivot boolean"


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """word and n: words of at least ``min_length`` letters that occur ``min_count`` times or more in text.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z becomes lower-case.
    """
    counted = docs.select("text").mapInArrow(partial(_count, min_length=min_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(words: DataFrame, ratio: float = 2) -> DataFrame:
    """Which words look like misspellings of more frequent ones.

    ``words`` needs word, each once and of at least four characters, and its
    count n. Rows without a word or count take no part. Two words are near if one
    inserted, deleted or replaced character turns one into the other. Columns:
    word; form, its most frequent near word (the smallest of equals) if that
    occurs at least ``ratio`` (above 1) times as often, else null; root, where
    forms lead to in the end, or the word itself; n; n_near, the number of near
    words; form_n, the form's count.
    """
    words = stored(words.select("word", F.col("n").cast("long")).dropna(), "words")
    grams = stored(words.mapInArrow(partial(_rare_grams, common=_gram_counts(words)), _GRAM), "grams")
    near = _near_words(grams).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, -F.col("best.less")).alias("form_n")), "forms")
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _count(batches: Iterable[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        long = {word.decode("latin-1"): n for word, n in counts.items() if len(word) >= min_length}
        counts.clear()
        return pa.RecordBatch.from_pydict({"word": pa.array(long, pa.string()), "n": pa.array(long.values(), pa.int64())})

    for piece, data, _ in chunks(batches):
        for text in piece.column("text").to_pylist():
            counts.update((text or "").encode("latin-1", "replace").translate(_LETTERS).split())
        if len(counts) > COUNTED_WORDS:
            yield counted()
    yield counted()


def _bins(word: str) -> list[int]:
    """The bin of each bigram of the word."""
    return [zlib.crc32(word[i:i + 2].encode()) % GRAM_BINS for i in range(len(word) - 1)]


def _gram_counts(words: DataFrame) -> np.ndarray:
    """How many bigrams of all words fall into each of GRAM_BINS bins."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for word in batch.column("word").to_pylist():
                counts.update(_bins(word))
        yield pa.RecordBatch.from_pydict({"bin": pa.array(counts, pa.int32()), "n": pa.array(counts.values(), pa.int64())})

    counts = np.zeros(GRAM_BINS, np.int64)
    for row in words.mapInArrow(count, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():
        counts[row["bin"]] = row["n"]
    return counts


def _pivots(cost: list[int], places: list[int]) -> tuple[int, int]:
    """The cheapest two of the ascending ``places`` that are at least two apart.

    The best pair that ends at a place extends the cheapest place before it.
    """
    best, first, waiting = None, None, 0
    for place in places:
        while places[waiting] <= place - 2:
            if first is None or cost[places[waiting]] < cost[first]:
                first = places[waiting]
            waiting += 1
        if first is not None and (best is None or cost[first] + cost[place] < cost[best[0]] + cost[best[1]]):
            best = first, place
    return best


def _rare_grams(batches: Iterable[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for the rarest three bigrams of each word, ties included, and for its two pivots.

    Each has two rows: the word up to the bigram's end, and from its start on.
    ``rank`` is the rarity of the word's last listed bigram.
    """
    for batch in batches:
        for first in range(0, len(batch), 5000):
            columns = [[] for _ in range(7)]
            part = batch.slice(first, 5000)
            for word, n in zip(part.column("word").to_pylist(), part.column("n").to_pylist()):
                bins = _bins(word)
                cost = [int(common[b]) for b in bins]
                ranks = [c * GRAM_BINS + b for c, b in zip(cost, bins)]
                rank = sorted(ranks)[2]
                places = [i for i, r in enumerate(ranks) if r <= rank]
                letters = 0
                for c in word:
                    letters |= 1 << ord(c) % 63
                for pivot, chosen in ((False, places), (True, _pivots(cost, places))):
                    for i in chosen:
                        for side in ("<" + word[:i + 2], word[i:] + ">"):
                            for column, value in zip(columns, (word, n, len(word), letters, side, rank, pivot)):
                                column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.int64(),
                                                          pa.string(), pa.int64(), pa.bool_()))],
                ["word", "n", "length", "letters", "place", "rank", "pivot"])


def _near_words(grams: DataFrame) -> DataFrame:
    """word, near, near_n: both directions of every pair that is one edit apart, each once."""
    a, b = grams.where("pivot").alias("a"), grams.where("not pivot").alias("b")
    pairs = a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.rank") <= F.col("b.rank"))
                   & (F.abs(F.col("a.length") - F.col("b.length")) <= 1)
                   & (F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2)
                   & (F.levenshtein("a.word", "b.word", 1) == 1))
    both = F.array(*[F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"),
                              F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")])
    return pairs.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def _roots(found: DataFrame) -> DataFrame:
    """word and root of each word that has a form.

    Every step doubles the number of forms followed. A form is more frequent than
    its word by a factor, so chains are short and have an end.
    """
    roots = stored(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left").select("word", "root", "next"), "roots")
        if step.where("next is not null").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
