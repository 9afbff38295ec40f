"""The blocked scorer against brute-force NumPy ranking, with many small blocks."""

import numpy as np
import pyarrow as pa
import pytest

from kindred.operators import blocks, sparse


def _brute_top_k(q, c, okeys, ks, excluded, cosine):
    scores = q @ c.T
    if cosine:
        qn = np.linalg.norm(q, axis=1)
        cn = np.linalg.norm(c, axis=1)
        denom = np.outer(qn, cn)
        scores = np.where(denom > 0, scores / np.where(denom > 0, denom, 1), 0.0)
    out = {}
    for i in range(q.shape[0]):
        cand = [j for j in range(c.shape[0]) if (i, j) not in excluded]
        cand.sort(key=lambda j: (-round(scores[i, j], 6), okeys[j]))
        out[i] = [(j, scores[i, j]) for j in cand[: ks[i]]]
    return out


@pytest.mark.parametrize("candidate_rows", [9, 1000])
@pytest.mark.parametrize("dense", [True, False])
def test_blocked_top_k_equals_brute_force(spark, dense, candidate_rows):
    rng = np.random.default_rng(5)
    nq, nc, dim = 37, 53, 6
    q = rng.integers(-2, 3, size=(nq, dim)).astype(float)
    c = rng.integers(-2, 3, size=(nc, dim)).astype(float)
    c[5] = c[7]  # an exact copy, so scores tie
    c[11] = 0.0  # a candidate with no vector
    if not dense:
        q = np.abs(q)
        c = np.abs(c)
    okeys = list(rng.permutation(nc))
    ks = [int(v) for v in rng.integers(0, 12, size=nq)]
    excluded = {(i, (i * 7) % nc) for i in range(nq)}

    keys = spark.createDataFrame([(i, ks[i]) for i in range(nq)], "lkey long, k int")
    cand_keys = spark.createDataFrame([(j, int(okeys[j])) for j in range(nc)], "rkey long, okey long")
    ex = spark.createDataFrame(sorted(excluded), "lkey long, rkey long")
    if dense:
        qv = spark.createDataFrame([(i, q[i].tolist()) for i in range(nq)], "lkey long, vec array<double>")
        cv = spark.createDataFrame(
            [(j, c[j].tolist()) for j in range(nc) if j != 11], "rkey long, vec array<double>"
        )
    else:
        qv = spark.createDataFrame(
            [(i, t, float(q[i, t])) for i in range(nq) for t in range(dim) if q[i, t] != 0],
            "lkey long, term int, weight double",
        )
        cv = spark.createDataFrame(
            [(j, t, float(c[j, t])) for j in range(nc) for t in range(dim) if c[j, t] != 0],
            "rkey long, term int, weight double",
        )
    ranked = blocks.top_k(
        blocks.Queries(keys, qv, ex),
        blocks.Candidates(cand_keys, cv),
        dense=dense,
        cosine=not dense,
        query_rows_per_block=8,
        candidate_rows_per_block=candidate_rows,
    ).collect()
    got = {}
    for r in sorted(ranked, key=lambda r: (r.lkey, r.rank)):
        got.setdefault(r.lkey, []).append((r.rkey, r.score))
    want = _brute_top_k(q, c, okeys, ks, excluded, cosine=not dense)
    for i in range(nq):
        g = got.get(i, [])
        w = want[i]
        assert [j for j, _ in g] == [j for j, _ in w], i
        assert [s for _, s in g] == pytest.approx([s for _, s in w], abs=1e-9)


def test_all_positive_pairs(spark):
    rng = np.random.default_rng(8)
    q = np.abs(rng.integers(-1, 3, size=(9, 5))).astype(float)
    c = np.abs(rng.integers(-1, 3, size=(13, 5))).astype(float)
    keys = spark.createDataFrame([(i, 0) for i in range(9)], "lkey long, k int")
    cand = spark.createDataFrame([(j, j) for j in range(13)], "rkey long, okey long")
    qv = spark.createDataFrame(
        [(i, t, float(q[i, t])) for i in range(9) for t in range(5) if q[i, t]], "lkey long, term int, weight double"
    )
    cv = spark.createDataFrame(
        [(j, t, float(c[j, t])) for j in range(13) for t in range(5) if c[j, t]], "rkey long, term int, weight double"
    )
    rows = blocks.score_blocks(
        blocks.Queries(keys, qv), blocks.Candidates(cand, cv), dense=False, cosine=False,
        all_positive=True, query_rows_per_block=2, candidate_rows_per_block=3,
    ).collect()
    got = {(r.lkey, r.rkey): r.score for r in rows}
    s = q @ c.T
    want = {(i, j): s[i, j] for i in range(9) for j in range(13) if s[i, j] > 0}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value)


def test_half_way_scores_round_away_from_zero():
    scores = np.array([0.0078125, 0.0078124, -0.0078125])
    assert sparse.half_up(scores).tolist() == [7813, 7812, -7813]


def rows_of(matrix):
    """A dense matrix as sparse rows."""
    counts = (matrix != 0).sum(axis=1)
    return sparse.Rows(np.r_[0, np.cumsum(counts)], np.nonzero(matrix)[1], matrix[matrix != 0])


@pytest.mark.parametrize("leading", [1, 100, 500])
def test_bounds_lose_no_item_and_skip_most(leading):
    rng = np.random.default_rng(leading)
    topics = rng.random((12, 300)) * (rng.random((12, 300)) < 0.05)
    items = topics[rng.integers(0, 12, 900)] * (rng.random((900, 300)) < 0.6)
    items[3] = items[700]  # an exact copy, so scores tie
    items[5] = 0.0
    queries = items[::30] + items[1::30] * 0.2
    queries[4] = 0.0
    k = rng.integers(0, 25, len(queries))
    k[:2] = 2_000
    barred = rng.random((len(queries), len(items))) < 0.01
    scored = 0
    found = {}
    for i, best, scores, n in sparse.best_items(
        rows_of(queries).unit(), rows_of(items).unit(), k, rows_of(barred.astype(float)), leading
    ):
        found[i] = list(zip(best.tolist(), np.round(scores, 9).tolist(), strict=True))
        scored += n if 0 < k[i] < 100 and queries[i].any() else 0
    excluded = {(i, j) for i, j in zip(*np.nonzero(barred), strict=True)}
    want = _brute_top_k(queries, items, range(len(items)), k, excluded, cosine=True)
    for i, best in want.items():
        assert [j for j, _ in found.get(i, [])] == [j for j, _ in best]
        assert [s for _, s in found.get(i, [])] == pytest.approx([s for _, s in best], abs=1e-8)
    if leading > 1:
        assert scored < 0.3 * len(queries) * len(items)


@pytest.mark.parametrize("part", [64, 1000])
def test_few_items_are_scored_in_full_without_topics(monkeypatch, part):
    monkeypatch.setattr(sparse, "ITEMS_AT_ONCE", part)
    monkeypatch.setattr(sparse, "QUERIES_AT_ONCE", 7)
    rng = np.random.default_rng(part)
    items = rng.random((600, 400)) * (rng.random((600, 400)) < 0.05)
    items[[20, 580]] = items[300]  # exact copies in several parts, so scores tie
    items[[0, 599]] = 0.0
    queries = (rng.random((40, 600)) < 0.02) @ items
    queries[3] = 0.0
    k = rng.integers(1, 15, len(queries))
    barred = rng.random((len(queries), len(items))) < 0.01
    found = list(sparse.best_items(rows_of(queries).unit(), rows_of(items).unit(), k, rows_of(barred.astype(float))))
    excluded = {(i, j) for i, j in zip(*np.nonzero(barred), strict=True)}
    want = _brute_top_k(queries, items, range(len(items)), k, excluded, cosine=True)
    assert {i: best.tolist() for i, best, _, _ in found} == {i: [j for j, _ in best] for i, best in want.items()}
    assert sum(n for i, _, _, n in found if queries[i].any()) < 0.2 * len(queries) * len(items)


def test_items_without_a_common_term_are_not_all_scored():
    items = np.zeros((500, 6))
    items[::2, 0] = 1.0
    items[77, 1] = 1.0
    queries = np.array([[0, 0, 0, 0, 0, 0], [0, 1, 0, 0, 0, 0], [0, 0, 0, 1, 0, 0]], float)
    barred = np.zeros((3, 500))
    barred[:, 1] = 1
    found = list(sparse.best_items(rows_of(queries), rows_of(items), np.array([4, 4, 4]), rows_of(barred)))
    assert [best.tolist() for _, best, _, _ in found] == [[0, 2, 3, 4], [77, 0, 2, 3], [0, 2, 3, 4]]
    assert max(n for *_, n in found) <= 5


def test_few_entries_are_copied():
    million = 10**6
    # Ten million profiles of 500 terms and a million items: one copy of the items for 16,000 profiles.
    nl, nr = sparse.block_counts(5_000 * million, 100 * million, 10 * million, million, 4_000)
    assert (nl, nr) == (625, 13)
    assert sparse.block_counts(0, 0, 0, 0, 8) == (1, 1)
    assert sparse.block_counts(5 * million, million // 10, 6_000, 3_000, 8) == (8, 1)


def test_positive_pairs_come_in_small_parts(monkeypatch):
    monkeypatch.setattr(sparse, "PAIRS_AT_ONCE", 200)
    n = 50
    packed = {"terms": [[1]] * 2 * n, "weights": [[1.0]] * 2 * n}
    keys = {"lkey": [*range(n), *[None] * n], "rkey": [*[None] * n, *range(n)]}
    rest = {"okey": keys["rkey"], "k": [0] * 2 * n, "excluded": [[]] * n + [None] * n}
    schema = pa.schema({
        "lkey": pa.int64(), "rkey": pa.int64(), "okey": pa.int64(), "k": pa.int32(),
        "terms": pa.list_(pa.int32()), "weights": pa.list_(pa.float64()), "excluded": pa.list_(pa.int64()),
    })
    parts = list(sparse.positive_pairs(pa.table(packed | keys | rest, schema=schema), cosine=True))
    assert sum(map(len, parts)) == n * n
    assert max(map(len, parts)) <= 200
