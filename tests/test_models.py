"""Model laws and approximate answers, checked against NumPy and exact results."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.operators import cleaning, collaborative as cf
from kindred.plans import collaborative, content, curation, training
from kindred.plans.inputs import Inputs

REG = 0.1


def _normal_equation_residual(x, ys, rs):
    a = ys.T @ ys + REG * len(rs) * np.eye(ys.shape[1])
    b = ys.T @ rs
    return np.linalg.norm(a @ x - b) / max(np.linalg.norm(b), 1e-12)


def _side(rows, side, key):
    return {r[key]: np.array(r.features, dtype=float) for r in rows if r.side == side}


def test_als_indexed_obeys_user_normal_equations(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = training.als_indexed(spark, data_dir).collect()
    users = _side(rows, "user", "idx")
    items = _side(rows, "item", "idx")
    triples = training.training_triples(spark, data_dir).collect()
    assert len(users) == len({t.user_index for t in triples})
    assert len(items) == len({t.item_index for t in triples})
    by_user = {}
    for t in triples:
        by_user.setdefault(t.user_index, []).append((t.item_index, t.rating))
    worst = 0.0
    sq_err = []
    for u, pairs in by_user.items():
        ys = np.stack([items[i] for i, _ in pairs])
        rs = np.array([r for _, r in pairs])
        worst = max(worst, _normal_equation_residual(users[u], ys, rs))
        sq_err.extend((ys @ users[u] - rs) ** 2)
    assert worst < 1e-4
    mean = np.mean([t.rating for t in triples])
    baseline = np.sqrt(np.mean([(t.rating - mean) ** 2 for t in triples]))
    assert np.sqrt(np.mean(sq_err)) < baseline


def test_als_raw_ids_are_keyed_by_ids(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = training.als_raw_ids(spark, data_dir).collect()
    current = Inputs(spark, data_dir).current
    assert {r.id for r in rows if r.side == "user"} == {
        r.user_id for r in current.select("user_id").distinct().collect()
    }
    assert all(len(r.features) == 10 for r in rows)


def test_ratings_travel_before_they_are_summed(spark):
    rows = spark.createDataFrame([(1, 4.0, [1.0, 0.5])], "user_id long, _r double, _y array<double>")
    solved = cf.solve_least_squares(rows, "user_id", REG, 2)
    plan = solved._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"HashAggregate|Exchange", plan) == ["HashAggregate", "HashAggregate", "Exchange"]


def test_fold_in_solves_least_squares(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.user_id: np.array(r.features) for r in collaborative.fold_in_user_factors(spark, data_dir).collect()}
    inputs = Inputs(spark, data_dir)
    items = {r.item_id: np.array(r.features, dtype=float) for r in inputs.tables.item_factors.collect()}
    known = {r.user_id for r in inputs.tables.user_factors.select("user_id").collect()}
    by_user = {}
    for r in inputs.current.collect():
        if r.user_id not in known and r.item_id in items:
            by_user.setdefault(r.user_id, []).append((items[r.item_id], float(r.rating)))
    assert set(got) == set(by_user)
    for u, pairs in by_user.items():
        ys = np.stack([y for y, _ in pairs])
        rs = np.array([r for _, r in pairs])
        a = ys.T @ ys + REG * len(rs) * np.eye(10)
        want = np.linalg.solve(a, ys.T @ rs)
        assert np.max(np.abs(got[u] - want)) <= 1e-6 * max(np.linalg.norm(want), 1.0)


def test_sweeps_match_numpy(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = training.als_sweeps_from_start(spark, data_dir).collect()
    inputs = Inputs(spark, data_dir)
    y = {r.item_id: np.array(r.features, dtype=float) for r in inputs.tables.item_factors.collect()}
    ratings = [(r.user_id, r.item_id, float(r.rating)) for r in inputs.current.collect() if r.item_id in y]
    x = {}
    for _ in range(5):
        x = {}
        for u in {u for u, _, _ in ratings}:
            mine = [(y[i], r) for uu, i, r in ratings if uu == u]
            ys = np.stack([v for v, _ in mine])
            rs = np.array([r for _, r in mine])
            x[u] = np.linalg.solve(ys.T @ ys + REG * len(rs) * np.eye(10), ys.T @ rs)
        new_y = {}
        for i in {i for _, i, _ in ratings}:
            mine = [(x[u], r) for u, ii, r in ratings if ii == i]
            xs = np.stack([v for v, _ in mine])
            rs = np.array([r for _, r in mine])
            new_y[i] = np.linalg.solve(xs.T @ xs + REG * len(rs) * np.eye(10), xs.T @ rs)
        y = new_y
    got_users = _side(rows, "user", "id")
    got_items = _side(rows, "item", "id")
    assert set(got_users) == set(x) and set(got_items) == set(y)
    for u in x:
        assert got_users[u] == pytest.approx(x[u], rel=1e-6, abs=1e-8)
    for i in y:
        assert got_items[i] == pytest.approx(y[i], rel=1e-6, abs=1e-8)


def test_holdout_rmse_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    row = collaborative.holdout_rmse(spark, data_dir).collect()[0]
    current = Inputs(spark, data_dir).current
    train, test = cleaning.split_by_time(current, "2023-12-01 00:00:00")
    assert row.n_train == train.count()
    scored = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("item_id").distinct(), "item_id", "left_semi"
    )
    assert row.n_test == scored.count()
    assert np.isfinite(row.rmse) and row.rmse > 0


def test_approx_counts_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = curation.approx_dataset_counts(spark, data_dir).collect()[0]
    exact = curation.dataset_counts(spark, data_dir).collect()[0]
    raw = Inputs(spark, data_dir).tables.ratings
    assert approx.valid_rows == cleaning.valid_ratings(raw).count()
    for a, e in ((approx.users, exact.users), (approx.items, exact.items), (approx.pairs, exact.current_rows)):
        assert abs(a - e) <= 0.05 * e


def test_approx_neighbours_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = content.item_neighbours(spark, data_dir)
    approx = content.approx_item_neighbours(spark, data_dir)
    strong = {(r.item_id, r.neighbour_id) for r in exact.where(F.col("score") >= 0.5).collect()}
    found = {(r.item_id, r.neighbour_id): r.score for r in approx.collect()}
    assert all(item != nb for item, nb in found)
    if strong:
        assert len(strong & set(found)) >= 0.9 * len(strong)
    exact_scores = {(r.item_id, r.neighbour_id): r.score for r in exact.collect()}
    for key, score in found.items():
        if key in exact_scores:
            assert score == pytest.approx(exact_scores[key], abs=1e-6)


def test_implicit_fit_returns_all_ids(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = training.als_implicit(spark, data_dir).collect()
    counts = curation.interaction_counts(spark, data_dir)
    assert {r.id for r in rows if r.side == "item"} == {
        r.item_id for r in counts.select("item_id").distinct().collect()
    }
    assert cf.DEFAULT_RANK == len(rows[0].features)


def test_routed_als_lists_are_ranked(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = training.als_routed_top_k(spark, data_dir).collect()
    inputs = Inputs(spark, data_dir)
    raters = {r.user_id for r in inputs.current.select("user_id").distinct().collect()}
    wanted = {
        r.request_id: (r.num_recommendations if r.num_recommendations is not None else 10)
        for r in inputs.tables.routed_requests.collect()
        if r.user_id in raters and not r.use_content_based
    }
    n_items = inputs.current.select("item_id").distinct().count()
    lists = {}
    for r in rows:
        lists.setdefault(r.request_id, []).append(r)
    assert set(lists) == {q for q, n in wanted.items() if n > 0}
    for q, items in lists.items():
        items.sort(key=lambda r: r.rank)
        assert [r.rank for r in items] == list(range(1, len(items) + 1))
        assert len(items) == min(wanted[q], n_items)
        rounded = [round(r.score, 6) for r in items]
        assert rounded == sorted(rounded, reverse=True)
