"""An R-tree over group counts, joining near-equal sets of hashed shingles.

Every set is a point: its shingles fall into groups by their hash, and the
group sizes are the coordinates. Two sets share at most the sum of the smaller
coordinates, and two boxes of points at most the sum of their smaller upper
edges, so most pairs are ruled out box by box. Surviving pairs are counted
exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GROUPS = 128
LEAF = 32
FANOUT = 4


class Node(NamedTuple):
    upper: np.ndarray       # largest coordinate in each group
    smallest: int           # sizes of the sets inside
    largest: int
    members: np.ndarray | None
    children: tuple[Node, ...]


class SetJoin:
    """Groups sets that are linked by a Jaccard similarity of at least num / den."""

    def __init__(self, values: np.ndarray, starts: np.ndarray, num: int, den: int):
        """Set i is values[starts[i]:starts[i + 1]], sorted and without repeats."""
        self.values, self.starts, self.num, self.den = values, starts, num, den
        self.sizes = np.diff(starts)
        n = len(self.sizes)
        owner = np.repeat(np.arange(n), self.sizes)
        group = (values >> np.uint64(57)).astype(np.int64)
        self.points = np.bincount(owner * GROUPS + group, minlength=n * GROUPS).reshape(n, GROUPS).astype(np.int32)
        self.root = np.arange(n)

    def find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def tree(self) -> Node:
        """Packed bottom-up from sets in order of size and first coordinates."""
        order = np.lexsort((*self.points[:, :2].T, self.sizes))
        level = []
        for i in range(0, len(order), LEAF):
            own = order[i:i + LEAF]
            level.append(Node(self.points[own].max(0), self.sizes[own].min(), self.sizes[own].max(), own, ()))
        while len(level) > 1:
            level = [Node(np.max([c.upper for c in part], 0), min(c.smallest for c in part),
                          max(c.largest for c in part), None, tuple(part))
                     for part in (level[i:i + FANOUT] for i in range(0, len(level), FANOUT))]
        return level[0]

    def may_link(self, a: Node, b: Node) -> bool:
        if a.largest * self.den < b.smallest * self.num or b.largest * self.den < a.smallest * self.num:
            return False
        return np.minimum(a.upper, b.upper).sum() * (self.num + self.den) >= self.num * (a.smallest + b.smallest)

    def groups(self) -> np.ndarray:
        """For every set the number of its group of linked sets."""
        if len(self.sizes) > 1:
            top = self.tree()
            pending = [(top, top)]
            while pending:
                a, b = pending.pop()
                if not self.may_link(a, b):
                    continue
                if a.members is not None and b.members is not None:
                    self.join_leaves(a.members, b.members)
                elif a is b:
                    pending += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
                elif a.members is None:
                    pending += [(x, b) for x in a.children]
                else:
                    pending += [(a, y) for y in b.children]
        return np.array([self.find(i) for i in range(len(self.root))], np.int64)

    def join_leaves(self, a: np.ndarray, b: np.ndarray) -> None:
        roots_a, roots_b = (np.array([self.find(i) for i in x]) for x in (a, b))
        apart = roots_a[:, None] != roots_b[None, :]
        if not apart.any():
            return
        shared = np.minimum(self.points[a][:, None, :], self.points[b][None, :, :]).sum(2)
        needed = self.num * (self.sizes[a][:, None] + self.sizes[b][None, :])
        for i, j in np.argwhere(apart & (shared * (self.num + self.den) >= needed)).tolist():
            x, y = self.find(a[i]), self.find(b[j])
            if x != y and self.shared(a[i], b[j]) * (self.num + self.den) >= needed[i, j]:
                self.root[max(x, y)] = min(x, y)

    def shared(self, i: int, j: int) -> int:
        """Exact size of the intersection of two sets."""
        both = np.concatenate([self.values[self.starts[i]:self.starts[i + 1]], self.values[self.starts[j]:self.starts[j + 1]]])
        both.sort()
        return int((both[1:] == both[:-1]).sum())
