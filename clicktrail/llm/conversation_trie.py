"""The tree of all openings that conversations share.

Each turn becomes an id of fixed width, big-endian, so a conversation is one byte
string. Tasks put the strings of their conversations into adaptive radix trees of
limited size; where a whole number of turns has been read lies a node of the
result. The trees' nodes then meet by opening, which tells each tree what the
others know of its nodes: every opening is counted below its ancestors only by the
tree that holds its smallest conversation. So sums over subtrees add up across
trees, and an opening that very many conversations share is one row in each tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.radix_tree import Node, insert
from clicktrail.llm.text import stored

# Bytes of a turn's id: a digest of role and text, and the length of the text.
DIGEST_BYTES, LENGTH_BYTES = 16, 4
TURN_BYTES = DIGEST_BYTES + LENGTH_BYTES
# A tree is closed when it has taken this many turns.
TREE_TURNS = 200_000
# Ids that end at one node are joined in groups that span this many ids.
IDS_TOGETHER_BITS = 12

_NODE = pa.schema([
    ("tree", pa.int64()), ("place", pa.int64()), ("parent", pa.int64()), ("opening", pa.binary()), ("depth", pa.int64()),
    ("smallest", pa.int64()), ("convs", pa.int64()), ("ended", pa.list_(pa.int64())), ("bytes", pa.int64())])
_NODE_SQL = ("tree long, place long, parent long, opening binary, depth long, smallest long, convs long, "
             "ended array<long>, bytes long")
_SUMS_SQL = ("opening binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
             "n_leaves long, saved_tokens long")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening of the conversations, the empty one included.

    ``turns`` needs conv_id, turn, role and text. Turns follow each other by turn,
    null first, and then by content; repeated rows are repeated turns; a null role
    or text counts as empty; rows without conv_id take no part. ``conversations``
    may name more conv_ids, which have no turns. No conversation, no row.

    Columns: conv_id, the smallest conversation that starts so; depth, its turns;
    parent_conv_id, the conv_id of the opening one turn shorter; n_convs,
    conversations that start so; n_children, openings one turn longer; n_leaves,
    openings at or below this one that none continues; saved_tokens, bytes of text
    that need not be read again if each opening at or below this one is read once;
    ends_sha256, digest of the conversations that end here (ids ascending, joined
    by commas).

    A task holds the turn ids of one conversation (TURN_BYTES each, without the
    texts) in memory at once, so one conversation may have some ten million turns.
    """
    nodes = stored(_conversation_keys(turns, conversations).mapInArrow(_trees, _NODE_SQL), "trees")
    opening = Window.partitionBy("opening")
    known = nodes.select(
        "tree", "place", "parent", "opening", "depth", "smallest", "bytes",
        F.min("smallest").over(opening).alias("conv_id"), F.sum("convs").over(opening).alias("n_convs"),
        F.sum(F.size("ended")).over(opening).alias("n_ended"))
    sums = known.groupBy("tree").applyInArrow(_subtree_sums, _SUMS_SQL)
    same = ("conv_id", "depth", "parent_conv_id", "n_convs")
    added = ("n_children", "n_leaves", "saved_tokens")
    return (sums.unionByName(_ends(nodes), allowMissingColumns=True).groupBy("opening")
            .agg(*[F.max(c).alias(c) for c in same], *[F.sum(c).alias(c) for c in added],
                 F.coalesce(F.max("ends_sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
            .drop("opening"))


def _conversation_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id and key, the ids of its turns in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    turn_id = F.unhex(F.concat(F.substring(content, 1, 2 * DIGEST_BYTES),
                               F.lpad(F.hex(F.octet_length(text)), 2 * LENGTH_BYTES, "0")))
    rows = turns.select("conv_id", F.struct("turn", turn_id.alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list("turn"))["id"].alias("key")))


def _trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    root, taken = None, 0
    for batch in batches:
        for conv_id, key in zip(batch.column("conv_id").to_pylist(), batch.column("key")):
            root = root or Node(b"", conv_id)
            insert(root, b"".join(key.as_py()), conv_id)
            taken += len(key)
            if taken >= TREE_TURNS:
                yield from _nodes(root)
                root, taken = None, 0
    if root:
        yield from _nodes(root)


def _nodes(root: Node) -> Iterator[pa.RecordBatch]:
    """A row for each whole number of turns in the tree, parents first.

    ``opening`` is a digest of all turns so far.
    """
    rows, place = [], 0
    # Node, bytes since the last whole turn, and place, opening and depth of that.
    waiting = [(root, b"", None, b"", 0)]
    while waiting:
        node, path, parent, opening, depth = waiting.pop()
        path += node.path
        whole = len(path) - len(path) % TURN_BYTES
        for end in range(TURN_BYTES if node is not root else 0, whole + 1, TURN_BYTES):
            turn = path[max(0, end - TURN_BYTES):end]
            if turn:
                opening, depth = hashlib.blake2b(opening + turn, digest_size=DIGEST_BYTES).digest(), depth + 1
            ended = node.ended if end == len(path) else None
            rows.append((root.smallest, place, parent, opening, depth, node.smallest, node.keys, ended or [],
                         int.from_bytes(turn[DIGEST_BYTES:])))
            parent, place = place, place + 1
        waiting += [(child, path[whole:], parent, opening, depth) for child in node.children()]
        if len(rows) >= 10_000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_NODE)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _NODE.types)], schema=_NODE)


def _subtree_sums(tree: pa.Table) -> pa.Table:
    """What one tree adds to each of its openings; parents stand before their children."""
    tree = tree.sort_by("place")
    column = {name: tree.column(name).fill_null(-1).to_numpy() for name in tree.schema.names if name != "opening"}
    counted = column["smallest"] == column["conv_id"]
    leaf = counted & (column["n_ended"] == column["n_convs"])
    parent, above = column["parent"], column["parent"] >= 0
    children = np.bincount(parent[above & counted], minlength=len(parent))
    leaves = leaf.astype(np.int64).tolist()
    saved = (counted * (column["n_convs"] - 1) * column["bytes"]).tolist()
    up = parent.tolist()
    for place in range(len(up) - 1, 0, -1):
        leaves[up[place]] += leaves[place]
        saved[up[place]] += saved[place]
    return pa.table({
        "opening": tree.column("opening"), "conv_id": tree.column("conv_id"), "depth": tree.column("depth"),
        "parent_conv_id": pa.array(column["conv_id"][parent], pa.int64(), mask=~above), "n_convs": tree.column("n_convs"),
        "n_children": pa.array(children, pa.int64()), "n_leaves": pa.array(leaves, pa.int64()),
        "saved_tokens": pa.array(saved, pa.int64())})


def _ends(nodes: DataFrame) -> DataFrame:
    """opening and ends_sha256 of openings at which conversations end.

    Ids are joined in groups of limited size, whose texts are hashed one after
    another, so no task holds all conversations with the same content.
    """
    group = F.shiftright("conv_id", IDS_TOGETHER_BITS).alias("ids")
    groups = (nodes.select("opening", F.explode("ended").alias("conv_id")).groupBy("opening", group)
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("joined")))
    return (groups.repartition("opening").sortWithinPartitions("opening", "ids")
            .mapInArrow(_hashed, "opening binary, ends_sha256 string"))


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, None
    for batch in batches:
        found = []
        for opening, joined in zip(batch.column("opening").to_pylist(), batch.column("joined").to_pylist()):
            if opening == last:
                digest.update(b"," + joined.encode())
                continue
            if last is not None:
                found.append((last, digest.hexdigest()))
            last, digest = opening, hashlib.sha256(joined.encode())
        yield _ended(found)
    if last is not None:
        yield _ended([(last, digest.hexdigest())])


def _ended(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
    openings, digests = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_pydict({"opening": pa.array(openings, pa.binary()), "ends_sha256": pa.array(digests, pa.string())})
