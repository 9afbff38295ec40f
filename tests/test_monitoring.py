"""Audience sketches and vectors of newcomers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.operators import cleaning
from kindred.plans import monitoring, training
from kindred.plans.inputs import Inputs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audience_is_close_to_exact_counts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    valid = cleaning.valid_ratings(Inputs(spark, data_dir).tables.ratings).select(
        F.col("ingested_at").cast("date").alias("day"), "event_id", "user_id", "item_id"
    ).toPandas()
    valid["day"] = valid["day"].astype("datetime64[s]")
    rows = monitoring.active_users_by_day(spark, data_dir).collect()
    assert {np.datetime64(r.day) for r in rows} == set(valid["day"].to_numpy().astype("datetime64[D]"))
    for r in rows:
        past = valid[valid["day"] <= np.datetime64(r.day)]
        age = (np.datetime64(r.day) - past["day"].to_numpy()).astype("timedelta64[D]").astype(int)
        assert r.n_events == past["event_id"][age == 0].nunique()
        pairs = [(r[f"users_{n}d"], past["user_id"][age < n].nunique()) for n in (1, 7, 28)]
        pairs += [(r.users_total, past["user_id"].nunique()), (r.items_total, past["item_id"].nunique())]
        assert all(abs(found - exact) <= max(1, 0.05 * exact) for found, exact in pairs), (r, pairs)


def test_a_new_day_is_added_without_old_ratings(spark, data_root, tmp_path):
    ratings = Inputs(spark, f"{data_root}/sf0.001").tables.ratings
    late = F.col("ingested_at") >= F.lit("2023-07-01").cast("timestamp_ntz")
    path = f"{tmp_path}/audience"
    monitoring.store_daily_audience(ratings.where(~late), path)
    before = set(monitoring.audience_report(spark.read.parquet(path)).collect())
    monitoring.store_daily_audience(ratings.where(late), path)
    monitoring.store_daily_audience(ratings.where(late), path)
    after = set(monitoring.audience_report(spark.read.parquet(path)).collect())
    assert before < after == set(monitoring.active_users_by_day(spark, f"{data_root}/sf0.001").collect())


def test_newcomers_obey_the_implicit_equations(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    vectors = {"user": {}, "item": {}}
    for r in training.implicit_factors_for_newcomers(spark, data_dir).collect():
        vectors[r.side][r.id] = np.array(r.features)
    items = vectors["item"]
    every = sum(np.outer(y, y) for y in items.values())
    counts = {}
    inputs = Inputs(spark, data_dir)
    for r in cleaning.interaction_counts(inputs.tables.ratings).collect():
        if r.item_id in items:
            counts.setdefault(r.user_id, []).append((r.n_events, items[r.item_id]))
    assert counts.keys() == vectors["user"].keys()
    assert counts.keys() - {r.user_id for r in inputs.tables.user_factors.collect()}
    for user, rated in counts.items():
        left = every + sum(c * np.outer(y, y) for c, y in rated) + 0.1 * len(rated) * np.eye(10)
        right = sum((1 + c) * y for c, y in rated)
        np.testing.assert_allclose(left @ vectors["user"][user], right, rtol=1e-4, atol=1e-6)
    liked = np.mean([vectors["user"][u] @ y for u, rated in counts.items() for _, y in rated])
    assert liked > np.mean(np.stack([*vectors["user"].values()]) @ np.stack([*items.values()]).T)
