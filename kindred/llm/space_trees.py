"""Balanced trees over integer points, and nearest entries found by two trees at once.

A tree is an order of the points in which node ``k`` of level ``l`` holds places
``n * k >> l`` to ``n * (k + 1) >> l``: each node's points are halved along their
widest axis.  Nodes are numbered from 1, and the children of node i are 2 i and
2 i + 1.  Each node keeps the sum of its points and the radius of a ball around
their mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Points per leaf of a tree over vectors.
LEAF = 64
#: Floating-point numbers hold all integers up to this one.
EXACT = 2**53


@dataclass(frozen=True)
class Tree:
    """``points`` in tree order, their ``order`` before, and ``sums`` and ``radius`` by node."""

    points: np.ndarray
    order: np.ndarray
    sums: np.ndarray
    radius: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.radius).bit_length() - 2

    def span(self, nodes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last place (exclusive) of nodes of one level."""
        k = nodes - (1 << level)
        return len(self.points) * k >> level, len(self.points) * (k + 1) >> level


def grow(points: np.ndarray, leaf: int = LEAF) -> Tree:
    """The tree over ``points``, one row each, whose leaves hold ``leaf`` to 2 ``leaf`` points."""
    n = len(points)
    depth = max((n // leaf).bit_length() - 1, 0)
    order = np.arange(n)
    for level in range(depth):
        for k in range(1 << level):
            start, end = n * k >> level, n * (k + 1) >> level
            part = points[order[start:end]]
            axis = np.ptp(part, axis=0).argmax()
            middle = (n * (2 * k + 1) >> level + 1) - start
            order[start:end] = order[start:end][np.argpartition(part[:, axis], middle)]
    points = points[order]
    sums = np.zeros((2 << depth, points.shape[1]), np.int64)
    radius = np.zeros(2 << depth)
    for level in range(depth + 1):
        cuts = n * np.arange((1 << level) + 1) >> level
        size = np.diff(cuts)
        nodes = slice(1 << level, 2 << level)
        sums[nodes] = np.add.reduceat(points, cuts[:-1])
        away = points - np.repeat(sums[nodes] / size[:, None], size, axis=0)
        radius[nodes] = np.sqrt(np.maximum.reduceat(np.einsum("ij,ij->i", away, away), cuts[:-1]))
    return Tree(points, order, sums, radius)


def _firsts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]])


def _closest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each point the place of its nearest entry, the first of equally near ones.

    Distances are computed as floating-point numbers; where these can't tell the
    nearest entry for certain, integers decide.
    """
    inner = points.astype(float) @ entries.T.astype(float)
    far = np.einsum("ij,ij->i", entries, entries) - 2 * inner
    best = far.argmin(axis=1)
    largest = 4 * points.shape[1] * max(int(np.abs(points).max()), int(np.abs(entries).max())) ** 2
    if largest >= EXACT:
        near = far <= far.min(axis=1, keepdims=True) + largest * 2.0**-48
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            best[i] = ((entries - points[i]) ** 2).sum(axis=1).argmin()
    return best


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point in tree order (the first of equally near ones), and the
    sum and the number of each entry's points.

    A tree over the entries is descended together with the tree over the points.
    A pair of nodes is given up once some other entry must be nearer to all points
    of its node.  A node left with one entry goes to it whole, with its stored
    sum; what remains uncertain in a leaf is compared point by point.
    """
    known = len(entries)
    size = 1 << (known - 1).bit_length()
    places = np.minimum(np.arange(size), known - 1)  # filled up with copies of the last entry
    book = grow(entries[places], leaf=1)
    places = places[book.order]

    codes = np.empty(len(tree.points), np.int64)
    sums = np.zeros_like(entries)
    counts = np.zeros(known, np.int64)
    node = entry = np.ones(1, np.int64)
    level = entry_level = 0
    while len(node):
        start, end = tree.span(node, level)
        centre = tree.sums[node] / (end - start)[:, None]
        other = book.sums[entry] / (size >> entry_level)
        away = np.sqrt(((centre - other) ** 2).sum(axis=1))
        reach = tree.radius[node]
        firsts = _firsts(node)
        owner = np.repeat(np.arange(len(firsts)), np.diff(np.r_[firsts, len(node)]))
        if entry_level < book.depth:
            reach = reach + book.radius[entry]
            bound = np.minimum.reduceat(away + reach, firsts)[owner]
            alive = away - reach <= bound + 1e-9 * (1 + bound)
        else:
            # All points of the ball lie on the nearer side of the plane between both entries.
            lead = np.lexsort((away, node))[firsts][owner]
            apart = np.sqrt(((other - other[lead]) ** 2).sum(axis=1))
            gain = away**2 - away[lead] ** 2
            alive = gain <= 2 * reach * apart + 1e-9 * (1 + away**2)
        node, entry, owner = node[alive], entry[alive], owner[alive]
        if entry_level == book.depth:
            single = np.bincount(owner)[owner] == 1
            whole, to = node[single], places[entry[single] - size]
            start, end = tree.span(whole, level)
            for a, b, code in zip(start, end, to, strict=True):
                codes[a:b] = code
            np.add.at(sums, to, tree.sums[whole])
            np.add.at(counts, to, end - start)
            node, entry = node[~single], entry[~single]
            if level == tree.depth:
                break
        for _ in range(min(2, book.depth - entry_level)):
            node, entry = np.repeat(node, 2), np.stack([2 * entry, 2 * entry + 1], axis=1).ravel()
            entry_level += 1
        if level < tree.depth:
            node, entry = np.r_[2 * node, 2 * node + 1], np.r_[entry, entry]
            order = np.argsort(node, kind="stable")
            node, entry = node[order], entry[order]
            level += 1

    firsts = _firsts(node) if len(node) else node
    for a, b in zip(firsts, [*firsts[1:], len(node)], strict=False):
        (start,), (end,) = tree.span(node[a : a + 1], level)
        rivals = np.unique(places[entry[a:b] - size])
        points = tree.points[start:end]
        found = codes[start:end] = rivals[_closest(points, entries[rivals])]
        np.add.at(sums, found, points)
        np.add.at(counts, found, 1)
    return codes, sums, counts
