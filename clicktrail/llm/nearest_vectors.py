"""Approximate nearest vectors by cosine, from a forest of random-projection trees.

Each tree halves a sample of the vectors again and again by their projection on
a random direction. A query walks all trees at once: one priority queue holds
the open branches by how far the query lies on their side, and the best ones
are followed until enough leaves are found. The vectors of these leaves are
compared with the query exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.text import stored

_VECTOR = "id long, others array<long>, vector array<double>"
# Cosines that are equal to so many digits are ties.
_DIGITS = 12
_ROUNDING = 1e-11


class Forest(NamedTuple):
    """Trees of equal depth; node i of a tree has the children 2i + 1 and 2i + 2."""

    normals: np.ndarray
    offsets: np.ndarray


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, trees: int = 4,
                    leaf_rows: int = 400, probed: float = 0.3, sample_rows: int = 20_000,
                    block_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """The ``k`` nearest vectors found for every row where ``is_query`` holds.

    ``vectors`` needs vec_id and embedding; other columns may serve ``is_query``.
    Repeated rows count once; of different vectors with the same vec_id, the
    nearest counts. Rows without vec_id, null and zero vectors, vectors with a null or
    non-finite component, and those whose length is not the most frequent one
    take no part. A query is never its own neighbour.

    Returns query_id, rank (from 1), vec_id and score: the cosine in double
    precision, largest first, ties to the smaller vec_id; fewer than k rows if
    there are not as many vectors.

    The trees are fitted on about ``sample_rows`` vectors and hold all of them.
    A query looks at ``probed`` of all leaves and at 8 at least; more leaves find
    more true neighbours, and vectors with clusters need fewer than random ones.
    Equal vectors are searched once, with their k + 1 smallest ids. Large
    leaves are compared in blocks of about ``block_rows``.
    """
    proper = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull()
                                                  & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & proper & F.exists("embedding", lambda x: x != 0))
            .select("vec_id", is_query.alias("asks"),
                    F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vector")))
    length = (rows.groupBy(F.size("vector").alias("length")).count()
              .orderBy(F.desc("count"), "length").first())
    if length is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == length.length)
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    index = stored(rows.withColumn("_rank", rank).where(F.col("_rank") <= k + 1)
                   .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("others"))
                   .select(F.col("others")[0].alias("id"), "others", "vector"), "vectors")
    count = index.count()
    share = min(1.0, sample_rows / count)
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = index.where(draw).orderBy("id").limit(2 * sample_rows).select("vector").toPandas()
    forest = fit_forest(np.array(sample.vector.tolist()).reshape(-1, length.length), trees,
                        max(0, int(np.log2(max(1, count / leaf_rows)))), seed)
    leaves = forest.normals.shape[1] + 1
    blocks = -(-count // (leaves * block_rows))
    probes = max(8, round(probed * trees * leaves))
    places = index.mapInArrow(partial(_leaves, forest=forest, blocks=blocks),
                              f"leaf int, block int, {_VECTOR}")
    asked = rows.where("asks").select(
        F.col("vec_id").alias("id"), F.array("vec_id").alias("others"), "vector")
    asked = asked.mapInArrow(partial(_probes, forest=forest, probes=probes, blocks=blocks),
                             f"leaf int, block int, {_VECTOR}")
    found = asked.groupBy("leaf", "block").cogroup(places.groupBy("leaf", "block")).applyInArrow(
        lambda queries, others: _compare(queries, others, k),
        "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", _DIGITS)), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def fit_forest(sample: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
    """Split at the median of the sample along the line between two of its points."""
    sample = _unit(sample)
    depth = min(depth, int(np.log2(max(1, len(sample) // 4))))
    chance = np.random.default_rng(seed)
    normals = np.zeros((trees, (1 << depth) - 1, sample.shape[1]))
    offsets = np.zeros(normals.shape[:2])
    for tree in range(trees):
        groups = {0: np.arange(len(sample))}
        for node in range(normals.shape[1]):
            rows = groups.pop(node)
            a, b = sample[chance.choice(rows, 2)] if len(rows) else (sample[0], sample[0])
            normal = a - b if (a != b).any() else chance.normal(size=len(a))
            normals[tree, node] = normal = normal / np.linalg.norm(normal)
            along = sample[rows] @ normal
            offsets[tree, node] = middle = np.median(along) if len(rows) else 0.0
            groups[2 * node + 1], groups[2 * node + 2] = rows[along < middle], rows[along >= middle]
    return Forest(normals, offsets)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector in every tree, numbered over the whole forest."""
    trees, inner, _ = forest.normals.shape
    vectors, out = _unit(vectors), []
    for tree in range(trees):
        node = np.zeros(len(vectors), np.int64)
        while inner and node[0] < inner:
            side = np.einsum("ij,ij->i", vectors, forest.normals[tree, node]) >= forest.offsets[tree, node]
            node = 2 * node + 1 + side
        out.append(node - inner + tree * (inner + 1))
    return np.array(out).T


def search(forest: Forest, vector: np.ndarray, probes: int) -> list[int]:
    """The ``probes`` leaves of the forest that the vector is nearest to."""
    trees, inner, _ = forest.normals.shape
    margins = forest.normals @ _unit(vector[None])[0] - forest.offsets
    queue, leaves = [(-np.inf, tree, 0) for tree in range(trees)], []
    while queue and len(leaves) < probes:
        far, tree, node = heapq.heappop(queue)
        if node >= inner:
            leaves.append(node - inner + tree * (inner + 1))
            continue
        margin = margins[tree, node]
        heapq.heappush(queue, (max(far, margin), tree, 2 * node + 1))
        heapq.heappush(queue, (max(far, -margin), tree, 2 * node + 2))
    return leaves


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _placed(batch: pa.RecordBatch, row: np.ndarray, leaf: np.ndarray,
            block: np.ndarray) -> pa.RecordBatch:
    taken = batch.take(pa.array(row))
    return pa.RecordBatch.from_arrays(
        [pa.array(leaf, pa.int32()), pa.array(block, pa.int32()), *taken.columns],
        ["leaf", "block", *taken.schema.names])


def _leaves(batches: Iterable[pa.RecordBatch], forest: Forest, blocks: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            leaf = leaves_of(forest, _matrix(batch.column(2), batch.num_rows))
            row = np.repeat(np.arange(batch.num_rows), leaf.shape[1])
            yield _placed(batch, row, leaf.ravel(), batch.column(0).to_numpy()[row] % blocks)


def _probes(batches: Iterable[pa.RecordBatch], forest: Forest, probes: int,
            blocks: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 100):
            piece = batch.slice(low, 100)
            leaf = [search(forest, v, probes) for v in _matrix(piece.column(2), piece.num_rows)]
            row = np.repeat(np.arange(len(leaf)), [len(x) * blocks for x in leaf])
            yield _placed(piece, row, np.repeat(np.concatenate(leaf), blocks),
                          np.arange(len(row)) % blocks)


def _compare(queries: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """The nearest others of each query, equal vectors with all ids kept for them."""
    none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                     "score": pa.array([], pa.float64())})
    if not queries.num_rows or not others.num_rows:
        return none
    q, v = (_matrix(t["vector"].combine_chunks(), t.num_rows) for t in (queries, others))
    ids, names = queries["id"].to_numpy(), others["others"].to_pylist()
    most, out = min(len(v), k + 1), []
    for low in range(0, len(q), 256):
        near = _unit(q[low:low + 256]) @ _unit(v).T
        least = -np.partition(-near, most - 1, axis=1)[:, most - 1:most]
        for i, own in enumerate(near >= least - _ROUNDING, low):
            columns = np.flatnonzero(own)
            a, b = q[i], v[columns]
            score = (b * a).sum(1) / (np.sqrt((b * b).sum(1)) * np.sqrt((a * a).sum()))
            found = [(-round(s, _DIGITS), n, s) for s, c in zip(score.tolist(), columns.tolist())
                     for n in names[c] if n != ids[i]]
            best = {n: s for _, n, s in sorted(found, reverse=True)}
            out += [(int(ids[i]), n, best[n]) for n in list(best)[:-k - 1:-1]]
    return pa.table(dict(zip(none.schema.names, zip(*out)))).cast(none.schema) if out else none
