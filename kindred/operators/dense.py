"""Ranking dense vectors (latent factors) against each other within one task.

A score is at most the product of both vectors' lengths, so candidates are taken
from the longest to the shortest, until none of those left can enter a list.  What
remains is multiplied in single precision, which tells within a known error whether
a candidate can enter.  Only those that can are scored in double precision, position
by position, so that results do not depend on how the first product was computed.
"""

from __future__ import annotations

import numpy as np

from kindred.operators.sparse import ROUND_PLACES, half_up

#: Queries and candidates multiplied at once; the product stays in a core's cache.
QUERIES_AT_ONCE = 128
ITEMS_AT_ONCE = 4096
#: The longest candidates, whose products give each query its first bound.
FIRST_ITEMS = 1024
STEP = 10.0**-ROUND_PLACES


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _products(queries: np.ndarray, items: np.ndarray, q: np.ndarray, i: np.ndarray, cosine: bool) -> np.ndarray:
    """Scores of the pairs (q, i), each summed position by position, left to right."""
    scores = np.zeros(len(q))
    for p in range(queries.shape[1]):
        scores += queries[q, p] * items[i, p]
    if cosine:
        lengths = _lengths(queries)[q] * _lengths(items)[i]
        scores = np.where(lengths > 0, scores / np.where(lengths > 0, lengths, 1.0), 0.0)
    return scores


def _best(q: np.ndarray, i: np.ndarray, scores: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, ...]:
    """The pairs in rank order per query, cut to its ``k``, with their ranks from 0."""
    order = np.lexsort((i, -half_up(scores), q))
    q = q[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    kept = rank < k[q]
    order = order[kept]
    return q[kept], i[order], scores[order], rank[kept]


def _true_places(mask: np.ndarray) -> np.ndarray:
    """Flat positions of the few true values of ``mask``, whose size is a multiple of 8."""
    # Eight values are looked at together, as nearly all are false.
    mask = mask.reshape(-1, 8)
    some = np.flatnonzero(mask.view(np.uint64))
    row, place = np.nonzero(mask[some])
    return some[row] * 8 + place


def _first_bounds(queries: np.ndarray, items: np.ndarray, k: np.ndarray, q: np.ndarray, i: np.ndarray) -> np.ndarray:
    """The ``k``-th best product of each query with ``items``, without the pairs (q, i); -inf if there are fewer."""
    bounds = np.full(len(queries), -np.inf)
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        products = queries[start : start + QUERIES_AT_ONCE] @ items
        mine = slice(*np.searchsorted(q, [start, start + len(products)]))
        products[q[mine] - start, i[mine]] = -np.inf
        products.sort(axis=1)
        wanted = k[start : start + len(products)]
        enough = np.flatnonzero((wanted > 0) & (wanted <= products.shape[1]))
        bounds[start + enough] = products[enough, products.shape[1] - wanted[enough]]
    return bounds


def best_items(
    queries: np.ndarray, items: np.ndarray, k: np.ndarray, barred: np.ndarray, cosine: bool = False
) -> tuple[np.ndarray, ...]:
    """(query, item, score, rank): positions of each query's best ``k`` items, ranks counted from 0.

    Equal scores are ranked by the items' order.  ``barred`` holds, sorted, the
    pairs never to return as query * len(items) + item.
    """
    n_items = len(items)
    length = _lengths(items)
    longest = float(np.nanmax(length, initial=0)) or 1.0
    scale = np.where(length > 0, length, 1.0) if cosine else np.full(n_items, longest)
    place = np.argsort(-length / scale, kind="stable")
    reach = (length / scale)[place]
    # Filled up with zeros to a multiple of 8.
    small_items = np.zeros((items.shape[1], -(-n_items // 8) * 8), np.float32)
    small_items[:, :n_items] = (items / scale[:, None])[place].T
    own = _lengths(queries)
    own = np.where(own > 0, own, 1.0)
    small_queries = (queries / own[:, None]).astype(np.float32)
    step = np.full(len(queries), STEP) if cosine else STEP / (own * longest)
    # Vectors are at most 1 long now, which bounds the error of a product.
    error = (queries.shape[1] + 4) * 2.0**-23

    n_first = min(FIRST_ITEMS, n_items)
    first = np.full(n_items, n_first)
    first[place[:n_first]] = np.arange(n_first)
    q, i = np.divmod(barred, n_items)
    q, i = q[first[i] < n_first], first[i][first[i] < n_first]
    # Scores that are equal once rounded may differ by one step.
    bounds = _first_bounds(small_queries, small_items[:, :n_first], k, q, i) - 2 * error - step
    asked = np.flatnonzero(k > 0)
    asked = asked[np.argsort(bounds[asked], kind="stable")]
    found = [tuple(np.empty(0, t) for t in (np.int64, np.int64, float, np.int64))]
    for start in range(0, len(asked), QUERIES_AT_ONCE):
        mine = asked[start : start + QUERIES_AT_ONCE]
        bound, best = bounds[mine], found[0]
        for offset in range(0, n_items, ITEMS_AT_ONCE):
            if reach[offset] < bound.min():
                break
            products = small_queries[mine] @ small_items[:, offset : offset + ITEMS_AT_ONCE]
            q, i = np.divmod(_true_places(products >= bound.astype(np.float32)[:, None]), products.shape[1])
            real = i + offset < n_items
            q, i = q[real], place[i[real] + offset]
            if len(barred):
                pair = mine[q] * n_items + i
                free = barred[np.minimum(np.searchsorted(barred, pair), len(barred) - 1)] != pair
                q, i = q[free], i[free]
            if not len(q):
                continue
            scores = _products(queries[mine], items, q, i, cosine)
            best = _best(*(np.r_[old, new] for old, new in zip(best, (q, i, scores), strict=False)), k[mine])
            last = best[3] == k[mine][best[0]] - 1
            full = best[0][last]
            bound[full] = np.maximum(bound[full], (half_up(best[2][last]) - 0.5) * step[mine][full] - error)
        found.append((mine[best[0]], *best[1:]))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))
