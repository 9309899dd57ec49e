"""Groups of documents whose word shingles are alike, by PartEnum signatures.

Two sets with Jaccard similarity of at least s and sizes up to r differ in at
most k = 2r (1 - s) / (1 + s) elements. The domain of shingle hashes is cut
into n parts of three cells each, with n > k / 2: then some part holds at most
one difference, and the sets agree on two of its three cells. A signature
hashes two cells of a part, so similar sets always share a signature. n
depends on the size band of the larger set; a smaller set also signs for the
next band if similar partners can lie there. A set signs only as many of the n
parts as the differences to its largest similar partner there call for.

Two empty cells say nothing: sets that have only these in common would all share
a signature. So they are left out, and there are some parts to spare. A set with
more such parts than that also signs in another layout, which cuts the domain anew.
Two similar sets share a signature in the first layout that suits either of them.

Sets with a signature in common are first compared by parities: each set has some
bits per element, which say whether the elements that fall on a bit are odd in
number. Sets with k differences differ in at most k bits, so this rules out
unrelated sets that merely share common phrases, and never a similar one. What
stays connected is a family. Within a family similarities are counted exactly,
block by block. From buckets and blocks alike only links that join two groups
are passed on, at most one for each member, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.components import connected_components
from clicktrail.llm.text import (
    WHITE_SPACE, byte_table, chunks, distinct_per_row, find_words, joinable, mix,
    sequence_hashes, stored)

BAND_GROWTH = 1.4
BLOCK_SHINGLES = 1 << 17
BLOCK_MEMBERS = 1024
LAYOUTS = 32
_CELLS = 3


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its shingle count and the group it belongs to.

    ``docs`` needs ``doc_id`` (unique, never null) and ``text``; other columns
    are ignored. Words are runs without white space, A-Z as a-z; a text of
    fewer than ``words`` words is one shingle. Documents link when
    100 * |A and B| >= percent * |A or B|.

    Returns doc_id, n_shingles (distinct shingles) and component_id, the
    smallest doc_id that can be reached over links. Null, empty and blank texts
    have no shingles and stand alone; equal texts always link.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(docs.mapInArrow(
        partial(_set_rows, words=words),
        "doc_id long, n_shingles long, set_id long, parities binary"), "sets")
    signatures = docs.select("text").mapInArrow(
        partial(_signature_rows, words=words, percent=percent), "signature long, set_id long")
    first = F.first("set_id").over(Window.partitionBy("signature").orderBy("set_id"))
    buckets = (signatures.withColumn("first_id", first).where("first_id <> set_id")
               .groupBy("signature").agg(F.array_sort(F.collect_set("set_id")).alias("others"),
                                         F.min("first_id").alias("first_id"))
               .select(F.array_insert("others", 1, F.col("first_id")).alias("members")).distinct())
    families = connected_components(_near(buckets, sets, percent))
    links = _links_within(docs, sets, families, words, percent)
    groups = connected_components(links).select(F.col("node").alias("set_id"), "root")
    grouped = sets.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("_group"))
    least = grouped.where("_group is not null").groupBy("_group").agg(
        F.min("doc_id").alias("_least"))
    return grouped.join(least, "_group", "left").select(
        "doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))


def _shingle_sets(data: np.ndarray, bounds: np.ndarray,
                  words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle) pairs, and size and fingerprint of each row's set."""
    found = find_words(data, bounds, byte_table(WHITE_SPACE))
    n = len(bounds) - 1
    rows, values = distinct_per_row(*sequence_hashes(found, words), n)
    sizes = np.bincount(rows, minlength=n)
    total = np.zeros(n, np.uint64)
    np.add.at(total, rows, values)
    return rows, values, sizes, mix(total + sizes.astype(np.uint64)).view(np.int64)


def _set_rows(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for piece, data, bounds in chunks(batches):
        rows, values, sizes, ids = _shingle_sets(data, bounds, words)
        yield pa.RecordBatch.from_arrays(
            [piece.column(0), pa.array(sizes, pa.int64()), pa.array(ids),
             _parities(rows, values, sizes)],
            ["doc_id", "n_shingles", "set_id", "parities"])


def _parities(rows: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Bits by the last digits of the hashes: a power of two, 1.5 to 3 per element."""
    bits = 2 ** np.ceil(np.log2(np.maximum(1.5 * sizes, 64))).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    place = ends[rows] + (values & (bits[rows] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits(np.bincount(place, minlength=ends[-1]).astype(np.uint8) & 1, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(odd)])


@cache
def _parts(low: int, high: int, percent: int) -> tuple[int, int]:
    """Number of parts for sets of ``low`` to ``high`` elements, and how many of them are spare.

    No parts: only equal sets are similar. More spare parts mean fewer sets that
    need another layout; the number chosen gives the fewest signatures in all.
    """
    differences = 2 * high * (100 - percent) // (100 + percent)
    if not differences:
        return 0, 0
    base = differences // 2 + 1

    def signed(spare: int) -> float:
        n = base + spare
        bare = n * _CELLS * (1 - (_CELLS - 1) / _CELLS / n) ** low
        suits = math.erfc((bare - spare - 0.5) / math.sqrt(2 * bare + 1e-9)) / 2
        return n / max(suits, 1e-9)

    spare = min(range(base + 8), key=signed)
    return base + spare, spare


def _bands(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest size, number of parts and spare parts of each size band."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(max(lows[-1] + 1, int(lows[-1] * BAND_GROWTH)))
    parts = [_parts(low, above - 1, percent) for low, above in pairwise(lows)]
    return np.array(lows), *np.array(parts, np.int64).reshape(-1, 2).T


def signatures(rows: np.ndarray, values: np.ndarray, sizes: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) pairs; ``rows`` ascend and say whose set each value is in."""
    out_rows, out = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    # Partners may be larger than any set here.
    lows, parts, spares = _bands(int(sizes.max(initial=0)) * 100 // percent + 1, percent)
    own = np.searchsorted(lows, sizes, "right") - 1
    for above in range(len(lows)):
        band = np.minimum(own + above, len(parts) - 1)
        signs = (sizes > 0) & (own + above < len(parts)) & (lows[band] * percent <= sizes * 100)
        if not signs.any():
            break
        partner = np.minimum(lows[band + 1] - 1, sizes * 100 // percent)
        differences = (sizes + partner) * (100 - percent) // (100 + percent)
        n = np.where(signs & (differences > 0), differences // 2 + 1 + spares[band], 0)
        in_rows, in_values = rows, values
        for layout in range(LAYOUTS):
            left = n[in_rows] > 0
            in_rows, in_values = in_rows[left], in_values[left]
            if not len(in_rows):
                break
            owner, signature, bare = _layout(in_rows, in_values, n, parts[band], band, layout)
            unsuited = np.bincount(owner, bare.any(1), len(n)) > spares[band]
            keep = ~bare
            if layout == LAYOUTS - 1:
                keep |= unsuited[owner][:, None]
            out_rows.append(np.broadcast_to(owner[:, None], keep.shape)[keep])
            out.append(signature[keep])
            n = np.where(unsuited, n, 0)
    return np.concatenate(out_rows), np.concatenate(out)


def _layout(rows: np.ndarray, values: np.ndarray, n: np.ndarray, parts: np.ndarray, band: np.ndarray,
            layout: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each signed part, its signatures, and whether the two cells of each are empty."""
    first = np.cumsum(n) - n
    spread = mix(values + np.uint64(layout + 1))
    part = ((spread >> np.uint64(32)) * parts[rows].astype(np.uint64)) >> np.uint64(32)
    here = part < n[rows]
    cell = ((spread[here] & np.uint64(0xFFFFFFFF)) * np.uint64(_CELLS)) >> np.uint64(32)
    index = (first[rows[here]] + part[here].astype(np.int64)) * _CELLS + cell.astype(np.int64)
    sums = np.zeros(int(n.sum()) * _CELLS, np.uint64)
    np.add.at(sums, index, values[here])
    counts = np.bincount(index, minlength=len(sums)).reshape(-1, _CELLS)
    sums = sums.reshape(-1, _CELLS)
    owner = np.repeat(np.arange(len(n)), n)
    place = ((np.arange(len(owner)) - first[owner]) * 64 + band[owner]) * LAYOUTS + layout
    salt = mix(place.astype(np.uint64)[:, None] * np.uint64(_CELLS)
               + np.arange(_CELLS, dtype=np.uint64))
    return owner, mix(sums.sum(1, dtype=np.uint64)[:, None] - sums + salt), counts.sum(1)[:, None] == counts


def _signature_rows(batches: Iterable[pa.RecordBatch], words: int,
                    percent: int) -> Iterator[pa.RecordBatch]:
    """Signatures of each distinct set of the task."""
    seen: set[int] = set()
    for _, data, bounds in chunks(batches):
        rows, values, sizes, ids = _shingle_sets(data, bounds, words)
        new = np.zeros(len(ids), bool)
        for i, known in enumerate(ids.tolist()):
            if known not in seen:
                seen.add(known)
                new[i] = True
        fresh = new[rows]
        rows, found = signatures(rows[fresh], values[fresh], np.where(new, sizes, 0), percent)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ids[rows])],
                                         ["signature", "set_id"])


def _near(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket whose sizes and parities allow similarity."""
    marks = sets.select("set_id", F.col("n_shingles").alias("n"), "parities").distinct()
    members = buckets.select(F.xxhash64("members").alias("bucket"), F.explode("members").alias("set_id"))
    return (members.join(marks, "set_id").repartition("bucket").sortWithinPartitions("bucket", "n")
            .select("bucket", "set_id", "n", "parities")
            .mapInArrow(partial(_near_rows, percent=percent), "a long, b long").distinct())


def _near_rows(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by bucket; the last bucket of a batch may go on in the next."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        bucket = batch.column(0).to_numpy()
        cuts = np.flatnonzero(bucket[1:] != bucket[:-1]) + 1
        if rest and len(bucket) and rest[-1].column(0)[0].as_py() != bucket[0]:
            cuts = np.concatenate([[0], cuts])
        if len(cuts):
            yield _near_links(pa.Table.from_batches([*rest, batch.slice(0, cuts[-1])]), percent)
            rest, batch = [], batch.slice(cuts[-1])
        if batch.num_rows:
            rest.append(batch)
    if rest:
        yield _near_links(pa.Table.from_batches(rest), percent)


class _Marks:
    """Sizes and parities of sets; longer parities fold to the length of shorter ones."""

    def __init__(self, n: np.ndarray, parities: pa.Array, percent: int):
        self.n, self.percent = n, percent
        starts = np.frombuffer(parities.buffers()[1], np.int32)[parities.offset:][:len(n) + 1]
        words = np.frombuffer(parities.buffers()[2], np.uint8)[starts[0]:starts[-1]].view(np.uint64)
        starts = (starts - starts[0]) // 8
        self.length = np.diff(starts)
        self.folded, self.place = {}, {}
        longer = np.zeros((0, 2 * int(self.length.max(initial=1))), np.uint64)
        for length in 2 ** np.arange(int(self.length.max(initial=1)).bit_length())[::-1]:
            own = np.flatnonzero(self.length == length)
            here = np.flatnonzero(self.length >= length)
            self.place[length] = place = np.zeros(len(n), np.int64)
            place[here] = np.arange(len(here))
            self.folded[length] = folded = np.zeros((len(here), length), np.uint64)
            folded[place[own]] = words[starts[own, None] + np.arange(length)]
            folded[place[self.length > length]] = longer[:, :length] ^ longer[:, length:]
            longer = folded

    def may_link(self, i: np.ndarray, j: np.ndarray, length: int) -> np.ndarray:
        """Whether sets i and j, with parities of ``length`` words at least, can be similar."""
        folded, place = self.folded[length], self.place[length]
        apart = sum(np.bitwise_count(folded[place[i], w] ^ folded[place[j], w]).astype(np.int32)
                    for w in range(length))
        return apart <= (self.n[i] + self.n[j]) * (100 - self.percent) // (100 + self.percent)


def _near_links(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """Compare each bucket; its members are sorted by size, so partners are close by."""
    bucket, ids, n = (rows[c].to_numpy() for c in ("bucket", "set_id", "n"))
    parities = rows["parities"].combine_chunks()
    marks = _Marks(n, parities.chunk(0) if isinstance(parities, pa.ChunkedArray) else parities, percent)
    bounds = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(ids)]])
    pairs = bounds[:-1][np.diff(bounds) == 2]
    shorter = np.minimum(marks.length[pairs], marks.length[pairs + 1])
    links = []
    for length in np.unique(shorter):
        own = pairs[shorter == length]
        own = own[marks.may_link(own, own + 1, length)]
        links.append(np.stack([ids[own], ids[own + 1]], 1))
    large = np.flatnonzero(np.diff(bounds) > 2)
    for begin, end in zip(bounds[large].tolist(), bounds[large + 1].tolist()):
        if end - begin > 256:
            first, joined = _spread(marks, begin, end)
            links.append(np.stack([ids[first], ids[joined]], 1))
            continue
        part = np.arange(begin, end)
        i, j = np.nonzero(marks.may_link(part[:, None], part, marks.length[begin:end].min()))
        label = _groups(end - begin, i[i < j], j[i < j])
        joined = np.flatnonzero(label != np.arange(end - begin))
        links.append(np.stack([ids[begin + label[joined]], ids[begin + joined]], 1))
    a, b = np.concatenate([np.zeros((0, 2), np.int64), *links]).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _spread(marks: _Marks, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a large bucket, from the first member of each group to the others.

    A group grows from its latest members, which are compared only with what no
    group holds yet. So near copies cost a few rounds, not a comparison of all pairs.
    """
    left = np.arange(begin, end)
    first, joined = [left[:0]], [left[:0]]
    while len(left):
        root, left = left[0], left[1:]
        waiting = np.array([root])
        while len(waiting) and len(left):
            part, waiting = waiting[:64], waiting[64:]
            n = marks.n[part]
            low = np.searchsorted(marks.n[left], -(-n.min() * marks.percent // 100), "left")
            high = np.searchsorted(marks.n[left], n.max() * 100 // marks.percent, "right")
            if low == high:
                continue
            length = min(marks.length[part].min(), marks.length[left[low:high]].min())
            near = low + np.flatnonzero(marks.may_link(part[:, None], left[low:high], length).any(0))
            waiting = np.concatenate([waiting, left[near]])
            first.append(np.full(len(near), root))
            joined.append(left[near])
            left = np.delete(left, near)
    return np.concatenate(first), np.concatenate(joined)


def _groups(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member that each of ``size`` members is connected with."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        for end in (a, b):
            np.minimum.at(after, label[end], least)
            np.minimum.at(after, end, least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _links_within(docs: DataFrame, sets: DataFrame, families: DataFrame, words: int,
                  percent: int) -> DataFrame:
    """Links between the sets of each family that are similar by exact count.

    A family beyond one block is compared by size class: similar sets lie in
    the same class or in neighbouring ones. Each class is cut into blocks, and
    each pair of blocks is one group.
    """
    members = families.select(F.col("node").alias("set_id"), F.col("root").alias("family"))
    members = members.unionByName(
        members.select(F.col("family").alias("set_id"), "family").distinct())
    size_class = F.floor(F.log("n") / math.log(100 / percent) + F.lit(1e-9))
    one_each = (sets.join(members, "set_id").groupBy("set_id", "family")
                .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"))
                .withColumn("class", size_class.cast("long")))
    one_each = stored(one_each, "members")
    blocks = F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_MEMBERS))
    classes = (one_each.groupBy("family", "class").agg(
        blocks.alias("blocks"), F.sum("n").alias("n"), F.count("*").alias("rows"))
        .groupBy("family").agg(
            ((F.sum("n") <= BLOCK_SHINGLES) & (F.sum("rows") <= BLOCK_MEMBERS)).alias("whole"),
            F.map_from_entries(F.collect_list(F.struct("class", "blocks"))).alias("blocks")))
    placed = one_each.join(classes, "family").select(
        "doc_id", "set_id", "family", F.expr("""
            if(whole, array(struct(0L as low, 0L as i, 0L as j)), concat(
                transform(sequence(0L, blocks[class] - 1), other -> struct(
                    2 * class as low,
                    least(other, pmod(set_id, blocks[class])) as i,
                    greatest(other, pmod(set_id, blocks[class])) as j)),
                if(blocks[class + 1] is null, array(), transform(
                    sequence(0L, blocks[class + 1] - 1), other -> struct(
                        2 * class + 1 as low, pmod(set_id, blocks[class]) as i, other as j))),
                if(blocks[class - 1] is null, array(), transform(
                    sequence(0L, blocks[class - 1] - 1), other -> struct(
                        2 * class - 1 as low, other as i, pmod(set_id, blocks[class]) as j)))))
        """).alias("places"))
    compared = (docs.join(joinable(placed, "places"), "doc_id").select("set_id", "family", "places", "text")
                .mapInArrow(partial(_member_rows, words=words),
                            "set_id long, family long, places array<struct<low: long, i: long, j: long>>,"
                            " shingles array<long>")
                .select("set_id", "family", "shingles", F.inline("places")))
    return compared.groupBy("family", "low", "i", "j").applyInArrow(
        lambda members: _links(members, percent), "a long, b long")


def _member_rows(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for piece, data, bounds in chunks(batches):
        _, values, sizes, _ = _shingle_sets(data, bounds, words)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))
        yield pa.RecordBatch.from_arrays([*piece.columns[:3], shingles],
                                         ["set_id", "family", "places", "shingles"])


def _links(members: pa.Table, percent: int) -> pa.Table:
    """A link from each set to the first one of the group it belongs to."""
    members = members.combine_chunks()
    ids = members["set_id"].to_numpy()
    lists = members["shingles"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    common = common_elements(lists.flatten().to_numpy(), sizes)
    similar = (100 + percent) * common >= percent * (sizes[:, None] + sizes)
    label = _groups(len(ids), *np.nonzero(similar))
    joined = label != np.arange(len(ids))
    return pa.table({"a": ids[label[joined]], "b": ids[joined]})


def common_elements(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Matrix of intersection sizes of sets given one after another."""
    n = len(sizes)
    order = np.argsort(values, kind="stable")
    row = np.repeat(np.arange(n), sizes)[order]
    column = np.concatenate([[0], np.cumsum(values[order][1:] != values[order][:-1])])[:len(row)]
    shared = np.bincount(column)[column] > 1 if len(row) else np.zeros(0, bool)
    row, column = row[shared], column[shared]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))[:len(row)]
    common = np.zeros((n, n), np.int64)
    common[np.arange(n), np.arange(n)] = sizes
    off = ~np.eye(n, dtype=bool)
    width = max(64, (1 << 22) // n)
    for low in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [low, low + width])
        marks = np.zeros((n, width), np.float32)
        marks[row[a:b], column[a:b] - low] = 1
        common += np.where(off, marks @ marks.T, 0).astype(np.int64)
    return common
