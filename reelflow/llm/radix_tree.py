"""An adaptive radix tree: a byte trie whose nodes grow with their children.

A node's children lie in one of four layouts: up to 4 or 16 as a short sorted
row of key bytes, up to 48 behind an index of all 256 bytes, beyond that in a
row of 256. Runs of bytes without a branch are kept in one node's prefix.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Node:
    """A node: the bytes that lead to it from its parent, its children, and the value of a key that ends here."""

    __slots__ = ("prefix", "value", "_bytes", "_index", "_children", "size")

    def __init__(self, prefix: bytes, value: int | None = None):
        self.prefix, self.value, self.size = prefix, value, 0
        self._bytes, self._index, self._children = bytearray(), None, []

    @property
    def layout(self) -> int:
        """How many children the present layout holds: 4, 16, 48 or 256."""
        if self._bytes is not None:
            return 4 if self.size <= 4 else 16
        return 48 if self._index is not None else 256

    def child(self, byte: int) -> Node | None:
        if self._bytes is not None:
            at = self._bytes.find(byte)
            return self._children[at] if at >= 0 else None
        if self._index is not None:
            at = self._index[byte]
            return self._children[at - 1] if at else None
        return self._children[byte]

    def put(self, node: Node) -> None:
        """Add or replace the child for the first byte of the node's prefix."""
        byte = node.prefix[0]
        if self._bytes is not None:
            at = bisect_left(self._bytes, byte)
            if at < self.size and self._bytes[at] == byte:
                self._children[at] = node
                return
            if self.size < 16:
                self._bytes.insert(at, byte)
                self._children.insert(at, node)
                self.size += 1
                return
            self._index = bytearray(256)
            for place, known in enumerate(self._bytes):
                self._index[known] = place + 1
            self._bytes = None
        if self._index is not None:
            if self._index[byte]:
                self._children[self._index[byte] - 1] = node
                return
            if self.size < 48:
                self._children.append(node)
                self.size += 1
                self._index[byte] = self.size
                return
            row = [None] * 256
            for known, place in enumerate(self._index):
                if place:
                    row[known] = self._children[place - 1]
            self._children, self._index = row, None
        self.size += self._children[byte] is None
        self._children[byte] = node

    def children(self) -> Iterator[Node]:
        """All children, in the order of their bytes."""
        if self._index is not None:
            return (self._children[place - 1] for place in self._index if place)
        return (node for node in self._children if node is not None)


def _shared(a: bytes, b: bytes) -> int:
    """The length of the common start of two byte strings."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def insert(root: Node, key: bytes, value: int) -> None:
    """Put a value under a key, splitting the prefix of the node where the key branches off."""
    node = root
    while key:
        child = node.child(key[0])
        if child is None:
            node.put(Node(key, value))
            return
        same = _shared(child.prefix, key)
        if same < len(child.prefix):
            branch = Node(child.prefix[:same])
            child.prefix = child.prefix[same:]
            branch.put(child)
            node.put(branch)
            child = branch
        node, key = child, key[same:]
    node.value = value
