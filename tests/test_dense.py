"""Ranking factor vectors: bounds must skip most pairs and lose none that belongs in a list."""

import numpy as np
import pytest

from kindred.operators import blocks, dense
from kindred.operators.sparse import half_up


@pytest.mark.parametrize("cosine", [False, True])
def test_lists_equal_a_full_sort_and_most_pairs_are_skipped(monkeypatch, cosine):
    rng = np.random.default_rng(4)
    queries, items = rng.normal(size=(300, 10)), rng.normal(size=(9_001, 10))
    items[5_000:5_040] = items[:40]  # exact copies, so scores tie
    items[7] = 0.0
    queries[3] = 0.0
    k = rng.integers(0, 15, len(queries))
    k[5] = 2_000
    barred = np.unique(rng.integers(0, len(queries) * len(items), 40_000))
    scored = []
    products = dense._products
    monkeypatch.setattr(dense, "_products", lambda *a: (scored.append(len(a[2])), products(*a))[1])
    q, i, scores, rank = dense.best_items(queries, items, k, barred, cosine)

    every, other = np.divmod(np.arange(len(queries) * len(items)), len(items))
    full = products(queries, items, every, other, cosine)
    order = half_up(full)
    order[barred] = -np.inf
    order = np.argsort(-order.reshape(len(queries), -1), axis=1, kind="stable")
    for query, wanted in enumerate(k):
        mine = np.flatnonzero(q == query)
        mine = mine[np.argsort(rank[mine])]
        assert i[mine].tolist() == order[query, :wanted].tolist()
        assert scores[mine].tolist() == full[query * len(items) + i[mine]].tolist()
    assert sum(scored) < 0.05 * len(full)


def test_few_vectors_are_copied():
    million = 10**6
    nl, nr = blocks.block_counts(4 * million, 2 * million, 12)
    assert (nl, nr) == (62, 8)
    assert blocks.block_counts(0, 0, 8) == (1, 1)
