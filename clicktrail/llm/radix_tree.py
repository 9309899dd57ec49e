"""An adaptive radix tree over byte strings."""

from __future__ import annotations

from collections.abc import Iterator

LISTED, INDEXED = 16, 48


class Node:
    """A node and the bytes that lead to it from its parent.

    Chains without a fork are one node (path compression). The layout of the
    children grows with their number: up to LISTED, their first bytes are
    searched; up to INDEXED, a table of 256 bytes holds each child's number; more
    stand in a table of 256 by themselves.
    """

    __slots__ = ("path", "smallest", "keys", "ended", "_bytes", "_children")

    def __init__(self, path: bytes, owner: int) -> None:
        self.path = path
        self.smallest = owner
        self.keys = 0
        self.ended: list[int] | None = None
        self._bytes: bytearray | None = bytearray()
        self._children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self._bytes is None:
            return self._children[byte]
        if len(self._bytes) <= LISTED:
            at = self._bytes.find(byte)
            return self._children[at] if at >= 0 else None
        return self._children[self._bytes[byte] - 1] if self._bytes[byte] else None

    def put(self, child: Node) -> None:
        """Add ``child``, or put it in the place of the one with the same first byte."""
        byte = child.path[0]
        if self._bytes is None:
            self._children[byte] = child
        elif len(self._bytes) <= LISTED:
            at = self._bytes.find(byte)
            if at >= 0:
                self._children[at] = child
                return
            if len(self._bytes) == LISTED:
                table = bytearray(256)
                for number, first in enumerate(self._bytes, 1):
                    table[first] = number
                self._bytes = table
                self.put(child)
                return
            self._bytes.append(byte)
            self._children.append(child)
        elif self._bytes[byte]:
            self._children[self._bytes[byte] - 1] = child
        elif len(self._children) < INDEXED:
            self._children.append(child)
            self._bytes[byte] = len(self._children)
        else:
            self._children = [self._children[number - 1] if number else None for number in self._bytes]
            self._bytes = None
            self._children[byte] = child

    def children(self) -> Iterator[Node]:
        return (child for child in self._children if child)


def insert(root: Node, key: bytes, owner: int) -> None:
    """Count ``key`` at every node on its way; ``ended`` lists the owners of keys that end at a node."""
    node, at = root, 0
    while True:
        node.keys += 1
        node.smallest = min(node.smallest, owner)
        if at == len(key):
            node.ended = node.ended or []
            node.ended.append(owner)
            return
        child = node.child(key[at])
        if child is None:
            child = Node(key[at:], owner)
            node.put(child)
        elif not key.startswith(child.path, at):
            same = _common(child.path, key[at:at + len(child.path)])
            fork = Node(child.path[:same], child.smallest)
            fork.keys = child.keys
            child.path = child.path[same:]
            fork.put(child)
            node.put(fork)
            child = fork
        node, at = child, at + len(child.path)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common start of two different byte strings, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low
