"""Words of whole Arrow text columns as hashes, without a Python loop per word.

A column's texts lie one after another in one UTF-8 buffer. Words are found
and hashed for the whole buffer at once with numpy; a table of 256 entries
says which bytes separate words and which count as the same letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import scratch_path

# Small enough for the arrays of a chunk, some times its size each, to stay in the cache.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 62, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


class Words(NamedTuple):
    """Words in text order: the row each lies in, its byte range and its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    per_row: np.ndarray


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    The written table cuts the lineage and survives lost executors.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joinable(df: DataFrame, purpose: str, rows: int = 500_000, stored_bytes: int = 64 << 20) -> DataFrame:
    """``df``, stored, for a join with a large table.

    It is broadcast only up to ``rows`` rows and ``stored_bytes`` bytes of files.
    """
    df = stored(df, purpose)
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(df) if size <= stored_bytes and df.limit(rows + 1).count() <= rows else df


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into pieces of at most ``max_bytes`` of text (one row at least).

    Yields the piece, its text as one byte array, and the n + 1 row bounds in
    it. A null text counts as empty.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (batch.slice(first, last - first), data[bounds[first]:bounds[last]],
                   bounds[first:last + 1] - bounds[first])
            first = last


def byte_table(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """Code of each byte: 0 for separators, equal codes for A-Z and a-z."""
    table = _BYTE_CODES.copy()
    if fold_case:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[list(separators)] = 0
    return table


def _power(direction: str, n: int) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse modulo 2^64."""
    if len(_powers[direction]) < n:
        base = _BASE if direction == "up" else pow(_BASE, -1, 1 << 64)
        factors = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[direction] = np.multiply.accumulate(factors)
    return _powers[direction][:n]


def find_words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray,
               more_cuts: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes that are no separators; no word crosses a row bound or one of ``more_cuts``."""
    codes = table[data]
    inside = codes != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cuts = bounds if more_cuts is None else np.concatenate([bounds, more_cuts])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = mix(sequence_sums(codes, start, end))
    row = np.searchsorted(bounds, start, "right") - 1
    return Words(row, start, end, hashes, np.bincount(row, minlength=len(bounds) - 1))


def sequence_sums(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each range of a hash sequence; order counts, position does not."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power("up", len(hashes)), out=sums[1:])
    return (sums[end] - sums[begin]) * _power("down", len(hashes) + 1)[begin]


def sequence_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words; a shorter text is one run."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    firsts = np.cumsum(words.per_row) - words.per_row
    position = np.arange(len(words.row)) - firsts[words.row]
    left = words.per_row[words.row] - position
    whole = np.flatnonzero(left >= size)
    short = np.flatnonzero((position == 0) & (left < size))
    values = np.zeros(len(whole), np.uint64)
    for k in range(size):
        values += words.hash[whole + k] * factors[k]
    rest = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        there = left[short] > k
        rest[there] += words.hash[short[there] + k] * factors[k]
    rows = np.concatenate([words.row[whole], words.row[short]])
    values = mix(np.concatenate([values, rest]))
    if len(short):
        order = np.argsort(rows, kind="stable")
        rows, values = rows[order], values[order]
    return rows, values


def distinct_per_row(rows: np.ndarray, values: np.ndarray,
                     n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values of each row; ``rows`` must ascend."""
    values = values.copy()
    ends = np.cumsum(np.bincount(rows, minlength=n_rows))
    begin = 0
    for end in ends.tolist():
        if end - begin > 1:
            values[begin:end].sort()
        begin = end
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return rows[keep], values[keep]
