"""Shared openings of conversations against a count of every prefix. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from clicktrail.llm import conversation_trie as module
from clicktrail.llm.radix_tree import Node, insert

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def by_prefixes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(set)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(key)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node))))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                  sum(n[:-1] == node for n in below if n), sum(n not in inner for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("tree_turns", [1, 7, 200_000])
def test_equals_a_count_of_every_prefix(spark, monkeypatch, tree_turns):
    if tree_turns < 100:  # many trees for the same openings
        monkeypatch.setattr(module, "_trees", small_trees(tree_turns))
    chance = random.Random(tree_turns)
    turns = [("user", "é"), ("bot", "yes"), ("", ""), ("user", "no"), ("us", "erno")]
    conversations = {chance.randrange(1 << 14): chance.choices(turns, k=chance.randint(0, 6)) for _ in range(300)}
    rows = [(c, k if k else None, role or None, text or None, "x") for c, t in conversations.items()
            for k, (role, text) in enumerate(t)]
    chance.shuffle(rows)
    given = spark.createDataFrame(rows, SCHEMA)
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = module.conversation_trie(given, named).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == by_prefixes(conversations)


def small_trees(turns: int):
    def trees(batches):
        from clicktrail.llm import conversation_trie
        conversation_trie.TREE_TURNS = turns
        try:
            yield from conversation_trie._trees(batches)
        finally:
            conversation_trie.TREE_TURNS = 200_000
    return trees


def test_radix_tree_holds_every_key_in_all_layouts():
    chance = random.Random(2)
    keys = [bytes(chance.choices(range(size), k=chance.randint(0, 5))) for size in (2, 20, 50, 256) for _ in range(3000)]
    root = Node(b"", 0)
    for number, key in enumerate(keys):
        insert(root, key, number)
    found, waiting = {}, [(root, b"")]
    while waiting:
        node, path = waiting.pop()
        path += node.path
        assert node.keys == len(node.ended or []) + sum(c.keys for c in node.children())
        found |= {number: path for number in node.ended or []}
        waiting += [(child, path) for child in node.children()]
    assert found == dict(enumerate(keys))


def test_odd_rows(spark):
    rows = [(None, 0, "user", "lost", ""), (5, 1, "user", "b", ""), (5, 1, "user", "b", ""), (5, None, "user", "a", ""),
            (4, 0, "user", "a", ""), (3, 0, None, "x" * 1_000_000, "")]
    found = {tuple(r)[:7] for r in module.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(3, 0, None, 3, 2, 2, 1), (3, 1, 3, 1, 0, 1, 0), (4, 1, 3, 2, 1, 1, 1), (5, 2, 4, 1, 1, 1, 0),
                     (5, 3, 5, 1, 0, 1, 0)}
    assert module.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_conversation(spark):
    rows = spark.range(300_000).selectExpr("id % 2 conv_id", "cast(id / 2 as int) turn", "'user' role", "'t' || (id div 2) text")
    found = module.conversation_trie(rows.union(rows.selectExpr("2", "turn", "role", "text").limit(0)))
    assert found.count() == 150_001 and found.where("n_convs = 2").count() == 150_001
