"""Self-join of 64-bit fingerprints within a few differing bits, by binary tries.

Fingerprints that differ in at most ``d`` of 64 bits agree on at least ``m - d`` of
``m`` bit blocks.  So for every choice of ``m - d`` blocks the fingerprints are
dealt out by those bits, and each share is joined with itself: a binary trie over
its fingerprints is traversed in pairs of nodes, differing bits are added up on
the way down, and a pair that exceeds the budget is dropped with all below it.

A share reports its linked groups as trees, not as pairs: at most one edge per
fingerprint, and no fingerprint has more than three, however dense the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks are added until the largest share has at most this many fingerprints.
MAX_SHARE = 200_000
MAX_BLOCKS = 8
_CHUNK = 500_000


def _masks(blocks: int, distance: int) -> list[int]:
    """One mask of the shared bits for each choice of blocks, as signed 64-bit integers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    chosen = (sum(c) for c in combinations(parts, blocks - distance))
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def _roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each node's smallest connected node, after linking a[i] with b[i]."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def trie_join(shares: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """Roots (smallest index) of linked fingerprints; only equal ``shares`` are joined.

    Both arrays are sorted by share, then fingerprint, without repeats.
    """
    n = len(prints)
    root = np.arange(n)
    starts = np.flatnonzero(np.r_[True, shares[1:] != shares[:-1]])
    ends = np.r_[starts[1:], n]
    many = ends - starts > 1
    # A pair of trie nodes is two ranges of sorted fingerprints.
    work = [np.stack([starts, ends, starts, ends])[:, many]]
    while work:
        pairs = work.pop()
        if pairs.shape[1] > _CHUNK:
            half = pairs.shape[1] // 2
            work += [pairs[:, :half], pairs[:, half:]]
            continue
        # Nodes that one group covers already need no further look.
        changes = np.r_[0, np.cumsum(root[1:] != root[:-1])]
        a, a_end, b, b_end = pairs
        linked = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (root[a] == root[b])
        a, a_end, b, b_end = pairs[:, ~linked]
        # Bits above the first one that varies inside either node are the nodes' own paths.
        varying = (prints[a] ^ prints[a_end - 1]) | (prints[b] ^ prints[b_end - 1])
        below = np.frexp((varying & ~(varying >> np.uint64(1))).astype(float))[1].astype(np.uint64)
        path = np.where(below < 64, (prints[a] ^ prints[b]) >> np.minimum(below, np.uint64(63)), 0)
        near = np.bitwise_count(path) <= distance
        leaves = near & (varying == 0)
        root = _roots(root, a[leaves], b[leaves])
        a, a_end, b, b_end, below = (x[near & ~leaves] for x in (a, a_end, b, b_end, below))
        if not len(a):
            continue
        bit = np.uint64(1) << (below - np.uint64(1))
        a_mid, b_mid = _split(prints, a, a_end, bit), _split(prints, b, b_end, bit)
        down = np.concatenate([
            np.stack([a, a_mid, b, b_mid]),
            np.stack([a_mid, a_end, b_mid, b_end]),
            np.stack([a, a_mid, b_mid, b_end]),
            np.stack([a_mid, a_end, b, b_mid])[:, a != b],
        ], axis=1)
        full = (down[0] < down[1]) & (down[2] < down[3])
        alone = (down[0] == down[2]) & (down[1] - down[0] == 1)
        work.append(down[:, full & ~alone])
    return root


def _split(prints: np.ndarray, start: np.ndarray, end: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Where the fingerprints of each trie node change from 0 to 1 at its bit."""
    low, high = start.copy(), end.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (prints[np.minimum(middle, len(prints) - 1)] & bit) != 0
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has one column, ``fingerprint``, of distinct 64-bit integers.  Two
    fingerprints are connected through edges exactly if a chain of links does so.
    """
    for blocks in range(distance + 1, MAX_BLOCKS + 1):
        masks = F.array(*(F.lit(m) for m in _masks(blocks, distance)))
        dealt = prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
            F.col("choice"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"), "fingerprint"
        )
        largest = dealt.groupBy("choice", "shared").count().agg(F.max("count")).first()[0] or 0
        if largest <= MAX_SHARE:
            break

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in range(3)])
            held.append(rows)
            if sum(x.shape[1] for x in held) >= _CHUNK:
                rows = np.concatenate(held, axis=1)
                # The last share may go on in the next batch.
                cut = np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1]))
                cut = cut[-1] + 1 if len(cut) else 0
                yield _edges(rows[:, :cut], distance)
                held = [rows[:, cut:]]
        if held:
            yield _edges(np.concatenate(held, axis=1), distance)

    return (
        dealt.repartition("choice", "shared")
        .sortWithinPartitions("choice", "shared", "fingerprint")
        .mapInArrow(join, "a long, b long")
        .distinct()
    )


def _edges(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    """The linked groups of some shares, each as a binary tree over its members."""
    choice, shared, prints = rows
    number = np.cumsum(np.r_[True, (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])])[: len(prints)]
    order = np.lexsort((prints.view(np.uint64), number))
    number, prints = number[order], prints[order]
    root = trie_join(number, prints.view(np.uint64), distance) if len(prints) else np.arange(0)
    order = np.argsort(root, kind="stable")
    prints, root = prints[order], root[order]
    start = np.flatnonzero(np.r_[True, root[1:] != root[:-1]])[: len(root)]
    first = np.repeat(start, np.diff(np.r_[start, len(root)]))
    place = np.arange(len(root)) - first
    child = place > 0
    parent = (first + (place - 1) // 2)[child]
    return pa.RecordBatch.from_arrays([pa.array(prints[child]), pa.array(prints[parent])], ["a", "b"])
