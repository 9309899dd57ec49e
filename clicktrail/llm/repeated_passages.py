"""Removal of lines and passages that repeat within and across documents.

Of equal lines, and of equal runs of enough words wherever they begin and end,
the occurrence with the smallest (doc_id, position) stays and all later ones go.
Case, punctuation and white space do not count.

A run of n words is looked at only if its anchor, the smallest hash among the
shorter runs inside it, stands somewhere else too. Equal runs have equal
anchors, so none is missed, and most of the text never leaves its task. A line is
its own anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.llm.text import (
    NOT_ALPHANUMERIC, Words, byte_table, chunks, find_words, joinable, mix, sequence_sums)

# Anchors are marked in a table of 2 ** ANCHOR_BITS bits; a full one costs time, not results.
ANCHOR_BITS = 28
_BITMAP_BITS = 15
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                   T.StructField("end", T.LongType())]))


def remove_repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``docs`` without lines, and runs of ``min_words`` words or more, that stood before.

    ``docs`` needs doc_id and text. Before means in a document with a smaller
    doc_id or higher up in the same one. Rows with the same doc_id must have the
    same text; they are copies of one document and all keep what it keeps. A
    document without doc_id stands before all others and stays whole. Lines without
    letters and digits stay. Where scripts put no spaces between words, each
    ideograph or kana counts as a word, and so do about four letters of others.

    Returns all columns, with ``text`` shortened, and ``removed``: the (start,
    end) character offsets, in the original text, of what was cut (empty if
    nothing; a column of that name is replaced). Every document stays, if need
    be with an empty text; null stays null.
    """
    texts = docs.select("doc_id", "text")
    runs = texts.mapInArrow(
        partial(_run_rows, size=min_words, shared=_shared_anchors(texts, min_words)),
        "doc_id long, place int, line_words int, digest long")
    first = (runs.groupBy("digest")
             .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first"))
    again = runs.join(first, "digest").where(F.struct("doc_id", "place") != F.col("first"))
    # A run may overlap its own first occurrence, which stays whole.
    spared = F.when(F.col("doc_id") == F.col("first.doc_id"), F.greatest(
        F.lit(0), F.col("first.place") + min_words - F.col("place"))).otherwise(0)
    spared = F.when(F.col("line_words") == 0, spared).otherwise(0)
    is_line = F.col("line_words") > 0
    words = F.when(is_line, F.col("line_words")).otherwise(min_words)
    rank = F.dense_rank().over(Window.partitionBy("doc_id").orderBy(is_line, "place"))
    passages = (again.select("doc_id", "place", "line_words", spared.alias("spared"))
                .select("doc_id", is_line.alias("is_line"), (F.col("place") - rank).alias("next_to"),
                        (F.col("place") + F.col("spared")).alias("low"), (F.col("place") + words).alias("high"))
                .groupBy("doc_id", "is_line", "next_to").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("low", "high")))
                                       .alias("_passages")))
    docs = docs.drop("removed")
    schema = T.StructType([*docs.schema.fields, T.StructField("removed", _SPANS)])
    return docs.join(joinable(passages, "passages"), "doc_id", "left").select(*docs.columns, "_passages").mapInArrow(
        _cut, schema)


def _passage_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    return find_words(data, bounds, byte_table(NOT_ALPHANUMERIC), _unspaced_cuts(data))


def _unspaced_cuts(data: np.ndarray) -> np.ndarray:
    """Where words begin in UTF-8 text of scripts that put no spaces between them.

    Thai, Lao, Burmese and Khmer are cut before every fourth letter of their
    alphabets, so that equal passages are cut alike wherever they stand.
    """
    at = np.flatnonzero(data >= 0xE0)
    if not len(at):
        return at
    code = data[at].astype(np.int64) << 8 | data[at + 1]
    single = ((code >= 0xE380) & (code < 0xEA00)) | ((code >= 0xF0A0) & (code < 0xF0B4))
    letter = ((code >= 0xE0B8) & (code < 0xE0BC)) | ((code >= 0xE180) & (code < 0xE183)) | (code >> 1 == 0xE19E >> 1)
    after = at[single] + np.where(code[single] >= 0xF000, 4, 3)
    return np.concatenate([at[single], after, at[letter & (data[at + 2] % 4 == 0)]])


def _extreme(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``size`` values in a row."""
    reach = 1
    while 2 * reach <= size:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:len(values) - (size - reach)], values[size - reach:])


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all runs of ``size`` words, their anchors, and each place of an anchor's hash."""
    part = (size + 2) // 3
    count, inside = len(words.row) - size + 1, size - part + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    begin = np.arange(count + inside - 1)
    hashes = mix(sequence_sums(words.hash, begin, begin + part))
    least = _extreme(hashes, inside, np.minimum)
    whole = words.row[:count] == words.row[size - 1:]
    edge = np.zeros(inside - 1, np.uint64)
    around = _extreme(np.concatenate([edge, np.where(whole, least, np.uint64(0)), edge]), inside, np.maximum)
    return np.flatnonzero(whole), least[whole], hashes[around == hashes]


def _lines(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all lines, the words behind them, and the digests of the lines."""
    line = np.cumsum(data == ord("\n"))[words.start]
    opens = np.ones(len(line), bool)
    opens[1:] = (line[1:] != line[:-1]) | (words.row[1:] != words.row[:-1])
    begin = np.flatnonzero(opens)
    end = np.append(begin, len(line))[1:]
    return begin, end, mix(sequence_sums(words.hash, begin, end) + np.uint64(1))


def _anchor_rows(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for _, data, bounds in chunks(batches):
        words = _passage_words(data, bounds)
        found = np.concatenate([_anchors(words, size)[2], _lines(words, data)[2]])
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["anchor"])


def _shared_anchors(texts: DataFrame, size: int) -> np.ndarray:
    """Bits of the anchors that stand in more than one place, by their first digits."""
    bit = F.shiftrightunsigned("anchor", 64 - ANCHOR_BITS)
    rows = (texts.mapInArrow(partial(_anchor_rows, size=size), "anchor long")
            .groupBy("anchor").count().where("count > 1")
            .groupBy(F.shiftright(bit, _BITMAP_BITS).alias("part"))
            .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << _BITMAP_BITS) - 1))).alias("bits")).collect())
    shared = np.zeros((1 << ANCHOR_BITS - _BITMAP_BITS, 1 << _BITMAP_BITS - 3), np.uint8)
    for row in rows:
        shared[row.part] = np.frombuffer(row.bits, np.uint8)
    return shared.ravel()


def _is_shared(anchors: np.ndarray, shared: np.ndarray) -> np.ndarray:
    bit = anchors >> np.uint64(64 - ANCHOR_BITS)
    return shared[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0


def _run_rows(batches: Iterable[pa.RecordBatch], size: int, shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Lines, and, with 0 line_words, runs of ``size`` words; all whose anchor is shared."""
    for piece, data, bounds in chunks(batches):
        words = _passage_words(data, bounds)
        line, line_end, line_digest = _lines(words, data)
        again = _is_shared(line_digest, shared)
        run, anchor, _ = _anchors(words, size)
        run = run[_is_shared(anchor, shared)]
        begin, end = np.concatenate([line[again], run]), np.concatenate([line_end[again], run + size])
        digest = np.concatenate([line_digest[again], mix(sequence_sums(words.hash, run, run + size))])
        row, is_line = words.row[begin], np.arange(len(begin)) < np.count_nonzero(again)
        yield pa.RecordBatch.from_arrays(
            [piece.column(0).take(pa.array(row)),
             pa.array(begin - (np.cumsum(words.per_row) - words.per_row)[row], pa.int32()),
             pa.array(np.where(is_line, end - begin, 0), pa.int32()), pa.array(digest.view(np.int64))],
            ["doc_id", "place", "line_words", "digest"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the passages, given as ranges of word numbers in the last column."""
    for piece, data, bounds in chunks(batches):
        passages = piece.column(piece.num_columns - 1).to_pylist()
        at = piece.schema.get_field_index("text")
        texts, removed = piece.column(at), [[] for _ in passages]
        if any(passages):
            words, texts = _passage_words(data, bounds), texts.to_pylist()
            firsts = np.concatenate([[0], np.cumsum(words.per_row)])
            for row, ranges in enumerate(passages):
                if ranges:
                    own = slice(firsts[row], firsts[row + 1])
                    texts[row], removed[row] = _without(
                        data[bounds[row]:bounds[row + 1]].tobytes(), words.start[own] - bounds[row],
                        words.end[own] - bounds[row], _merged(ranges))
            texts = pa.array(texts, piece.column(at).type)
        columns = piece.columns[:-1]
        columns[at] = texts
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([*columns, spans], [*piece.schema.names[:-1], "removed"])


def _merged(ranges: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Sorted ranges, those that touch as one."""
    out: list[tuple[int, int]] = []
    for r in ranges:
        if out and r["low"] <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], r["high"])
        else:
            out.append((r["low"], r["high"]))
    return out


def _without(text: bytes, starts: np.ndarray, ends: np.ndarray,
             ranges: list[tuple[int, int]]) -> tuple[str, list[dict[str, int]]]:
    """The text without the ranges of words, and these in characters.

    What stands before the first word of a line goes with it. A range reaches
    up to the next word or to the line that holds it; the last line end stays
    if text before it on the same line does.
    """
    kept, spans, done, characters = [], [], 0, 0
    for low, high in ranges:
        start, end = int(starts[low]), int(starts[high]) if high < len(starts) else len(text)
        line = text.rfind(b"\n", 0, start) + 1
        opens = low == 0 or ends[low - 1] <= line
        start = max(done, line) if opens else start
        gap = text.rfind(b"\n", int(ends[high - 1]), end)
        if gap >= 0 and (high < len(starts) or not opens):
            end = gap + opens
        before = text[done:start].decode()
        inside = text[start:end].decode()
        kept.append(before)
        spans.append({"start": characters + len(before),
                      "end": characters + len(before) + len(inside)})
        characters += len(before) + len(inside)
        done = end
    return "".join(kept) + text[done:].decode(), spans
