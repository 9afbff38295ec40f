"""Properties every ranking and model output keeps, on real tables and random inputs."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kindred.operators import blocks, content
from kindred.plans.inputs import Inputs


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Inputs(spark, f"{data_root}/sf0.001")


def test_tfidf_vectors_have_unit_norm(inputs):
    norms = (
        inputs.hybrid_content.vectors.groupBy("item_id")
        .agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("n"))
        .collect()
    )
    assert norms
    assert all(abs(r.n - 1.0) < 1e-9 for r in norms)


def test_content_lists_are_well_formed(inputs):
    reqs = inputs.requests
    ranked = content.content_top_k(reqs, inputs.hybrid_content).collect()
    k_of = {r.request_id: r.k for r in reqs.collect()}
    history = {r.request_id: set(r.history or []) for r in reqs.collect()}
    lists = {}
    for r in ranked:
        lists.setdefault(r.request_id, []).append(r)
    for rid, rows in lists.items():
        items = [r.item_id for r in rows]
        assert len(items) == len(set(items))
        assert len(items) <= k_of[rid]
        assert not set(items) & history[rid]
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))


def test_content_lists_do_not_depend_on_partitioning(inputs):
    model = inputs.hybrid_content
    base = content.content_top_k(inputs.requests, model)
    moved = content.content_top_k(inputs.requests.repartition(7, "user_id"), model)
    cols = ["request_id", "rank", "item_id", "score"]
    assert sorted(base.select(cols).collect()) == sorted(moved.select(cols).collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    nq=st.integers(1, 12),
    nc=st.integers(1, 15),
    k=st.integers(0, 6),
    seed=st.integers(0, 10_000),
    block=st.sampled_from([2, 5, 100]),
)
def test_blocked_lists_match_sorting(spark, nq, nc, k, seed, block):
    rng = np.random.default_rng(seed)
    q = rng.integers(-3, 4, size=(nq, 4)).astype(float)
    c = rng.integers(-3, 4, size=(nc, 4)).astype(float)
    keys = spark.createDataFrame([(i, k) for i in range(nq)], "lkey long, k int")
    qv = spark.createDataFrame([(i, q[i].tolist()) for i in range(nq)], "lkey long, vec array<double>")
    ck = spark.createDataFrame([(j, j) for j in range(nc)], "rkey long, okey long")
    cv = spark.createDataFrame([(j, c[j].tolist()) for j in range(nc)], "rkey long, vec array<double>")
    rows = blocks.top_k(
        blocks.Queries(keys, qv), blocks.Candidates(ck, cv), dense=True, cosine=False,
        query_rows_per_block=block, candidate_rows_per_block=block,
    ).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.lkey, r.rank)):
        got.setdefault(r.lkey, []).append(r.rkey)
    s = q @ c.T
    for i in range(nq):
        want = sorted(range(nc), key=lambda j: (-round(s[i, j], 6), j))[:k]
        assert got.get(i, []) == want
