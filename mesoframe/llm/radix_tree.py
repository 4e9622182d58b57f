"""An adaptive radix tree over byte strings.

A node skips the bytes that all keys below it share, and finds its children by the
next byte. Its layout grows with the number of children: up to 16 lie in two short
lists, up to 48 behind an index of 256 bytes, and more in a table of 256.
"""

from __future__ import annotations

from collections.abc import Iterator


def shared_bytes(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, equal up to ``start``."""
    end = min(len(a), len(b))
    if a[start:end] == b[start:end]:
        return end
    low, high = start, end
    while high - low > 1:  # equal up to low, different before high
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class Node:
    """The keys that begin with the first ``depth`` bytes of ``key``.

    ``rows`` are the values stored under exactly these bytes.
    """

    __slots__ = ("key", "depth", "rows", "size", "index", "children")

    def __init__(self, key: bytes, depth: int):
        self.key, self.depth, self.rows = key, depth, []
        self.size, self.index, self.children = 0, bytearray(), []

    def child(self, byte: int) -> Node | None:
        if self.size <= 16:
            at = self.index.find(byte)
            return self.children[at] if at >= 0 else None
        if self.size <= 48:
            at = self.index[byte]
            return self.children[at - 1] if at else None
        return self.children[byte]

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one at ``byte``."""
        if self.child(byte) is None:
            self.size += 1
            if self.size == 17:
                index = bytearray(256)
                for at, known in enumerate(self.index):
                    index[known] = at + 1
                self.index = index
            elif self.size == 49:
                self.children = [self.children[at - 1] if at else None for at in self.index]
                self.index = bytearray()
            if self.size <= 48:
                self.children.append(node)
                if self.size <= 16:
                    self.index.append(byte)
                else:
                    self.index[byte] = self.size
                return
        if self.size <= 16:
            self.children[self.index.find(byte)] = node
        elif self.size <= 48:
            self.children[self.index[byte] - 1] = node
        else:
            self.children[byte] = node

    def below(self) -> Iterator[Node]:
        """The children, in no order."""
        return (node for node in self.children if node is not None)


def insert(root: Node, key: bytes, row) -> None:
    """Store ``row`` under ``key`` in the tree of ``root``, whose depth is 0."""
    above, node = None, root
    while True:
        shared = shared_bytes(key, node.key[: node.depth], above.depth if above else 0)
        if shared < node.depth:
            # The skipped bytes differ: a node at the place where they part.
            fork = Node(key, shared)
            fork.put(node.key[shared], node)
            above.put(key[above.depth], fork)
            node = fork
        if len(key) == node.depth:
            node.rows.append(row)
            return
        following = node.child(key[node.depth])
        if following is None:
            leaf = Node(key, len(key))
            leaf.rows.append(row)
            node.put(key[node.depth], leaf)
            return
        above, node = node, following
