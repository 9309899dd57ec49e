"""Documents that hold passages of benchmark items, by one word automaton.

The automaton (Aho-Corasick, over words) does not hold every window of
consecutive item words: each item is cut into blocks of half a window, so that any
window holds one whole block, and only blocks are keys. Where one is found, the
words around it decide whether a whole window stands there. A document is scanned
once; each hit word is reported with its place in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.llm.text import NOT_ALPHANUMERIC, chunks, stored

# Item texts of one automaton; a task needs about 35 bytes of memory for each of them.
AUTOMATON_BYTES = 8 << 20
_ALPHABET = 63
_FOLD = bytes(0x20 if b in NOT_ALPHANUMERIC else b for b in range(256)).lower()
_WORD = re.compile("[0-9A-Za-z\x80-\U0010FFFF]+")
_HIT = T.StructType([T.StructField(name, T.LongType()) for name in ("word", "start", "end")])
_FOUND = T.StructType([T.StructField("n_words", T.LongType()),
                       T.StructField("hits", T.ArrayType(_HIT)),
                       T.StructField("items", T.ArrayType(T.StringType()))])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                       percent: int = 5) -> DataFrame:
    """``docs`` with the words that occur in benchmark items.

    ``docs`` needs text, ``benchmark`` item_id and text.
    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, A-Z as a-z. A word is hit when it lies in an occurrence of ``window``
    consecutive words of an item, or of all words of a shorter item; items
    without words are never found. Added columns (existing ones of these names
    are replaced): n_words; hits, the number of each hit word and its character
    range in the text; items, the ids found, as sorted strings, each once (an
    item without id has hits but no entry); contaminated, whether hit words
    make up at least ``percent`` of all.

    Item texts of up to AUTOMATON_BYTES go into one automaton, which every
    task holds; a larger benchmark takes one scan for each such part, of a copy
    of ``docs`` whose rows are numbered.
    """
    added = [f.name for f in _FOUND] + ["contaminated"]
    docs = docs.drop(*added)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // AUTOMATON_BYTES) or 1
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    if parts > 1:
        docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    found = []
    for number in range(parts):
        rows = benchmark.where("text is not null").where(part == number).select(
            F.col("item_id").cast("string"), "text").distinct().collect()
        items = tuple(sorted(((r[0], r[1]) for r in rows), key=str))
        columns = docs if parts == 1 else docs.select("_row", "text")
        found.append(columns.mapInArrow(partial(_scan, items=items, window=window),
                                        T.StructType([*columns.schema.fields, *_FOUND.fields])))
    result = found[0]
    if parts > 1:
        for more in found[1:]:
            result = result.unionByName(more)
        result = docs.join(result.groupBy("_row").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")),
            "_row").drop("_row")
    hit = F.size("hits")
    return result.withColumn("contaminated", (hit > 0) & (100 * hit >= percent * F.col("n_words")))


class _Items(NamedTuple):
    """Benchmark items as strings in which every word has ``width`` characters."""

    codes: dict[bytes, str]
    width: int
    ids: list[str | None]
    texts: list[str]
    blocks: ahocorasick.Automaton | None


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str | None, str], ...], window: int) -> _Items:
    """The items, and the automaton of their blocks.

    The first, second, ... character of a word come from different alphabets, so
    matches always begin with a word, and no node of the automaton has more than
    _ALPHABET children. The value of a block is its length and all its places:
    item and character there. An item shorter than a window is one block.
    """
    split = [text.encode().translate(_FOLD).split() for _, text in items]
    known = dict.fromkeys(word for words in split for word in words)
    width = next(n for n in range(1, 5) if _ALPHABET ** n >= len(known))
    for number, word in enumerate(known):
        known[word] = "".join(chr(1 + k * _ALPHABET + number // _ALPHABET ** k % _ALPHABET) for k in range(width))
    texts = ["".join([known[word] for word in words]) for words in split]
    block = (window + 1) // 2 * width
    places: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for item, text in enumerate(texts):
        if len(text) >= window * width:
            for at in range(0, len(text) - block + 1, block):
                places[text[at:at + block]].append((item, at))
        elif text:
            places[text].append((item, 0))
    automaton = ahocorasick.Automaton() if places else None
    for key, found in places.items():
        automaton.add_word(key, (len(key), found))
    if automaton:
        automaton.make_automaton()
    return _Items(known, width, [item for item, _ in items], texts, automaton)


def _found(items: _Items, words: list[bytes], window: int) -> tuple[np.ndarray, set[str]]:
    """Numbers of the words that lie in a window of an item, and these items' ids."""
    width, reach = items.width, (window - (window + 1) // 2) * items.width
    own, code = "\xff" * width, items.codes.get
    own = "".join([code(word, own) for word in words])
    marks, ids = np.zeros(len(words) + 1, np.int64), set()
    for last, (length, places) in items.blocks.iter(own):
        start = last + 1 - length
        for item, at in places:
            text, low, high = items.texts[item], 0, length
            while low > -reach and at + low > 0 < start + low and (
                    text[at + low - width:at + low] == own[start + low - width:start + low]):
                low -= width
            while high < length + reach and at + high < len(text) and (
                    text[at + high:at + high + width] == own[start + high:start + high + width]):
                high += width
            if high - low >= min(window * width, len(text)):
                marks[(start + low) // width] += 1
                marks[(start + high) // width] -= 1
                ids.add(items.ids[item])
    return np.flatnonzero(np.cumsum(marks)), ids - {None}


def _scan(batches: Iterable[pa.RecordBatch], items: tuple, window: int) -> Iterator[pa.RecordBatch]:
    benchmark = _automaton(items, window)
    hit_type = pa.list_(pa.struct([("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))
    for piece, data, bounds in chunks(batches):
        raw, ends = data.tobytes().translate(_FOLD), bounds.tolist()
        counts, hits, owners = [], [], []
        for start, end in zip(ends, ends[1:]):
            words = raw[start:end].split()
            counts.append(len(words))
            found, who = _found(benchmark, words, window) if benchmark.blocks and words else ((), ())
            hits.append(_places(data[start:end].tobytes().decode(), found) if len(found) else [])
            owners.append(sorted(who))
        yield pa.RecordBatch.from_arrays(
            [*piece.columns, pa.array(counts, pa.int64()), pa.array(hits, hit_type),
             pa.array(owners, pa.list_(pa.string()))],
            [*piece.schema.names, *_FOUND.names])


def _places(text: str, words: np.ndarray) -> list[dict[str, int]]:
    spans = [m.span() for m in _WORD.finditer(text)]
    return [{"word": w, "start": spans[w][0], "end": spans[w][1]} for w in words.tolist()]
