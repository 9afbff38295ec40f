"""Approximate neighbours against the exact lists, with many small buckets."""

import random

import pytest
from pyspark.sql import functions as F

from kindred.operators import approximate, content, text


@pytest.fixture(scope="module")
def model(spark):
    """A catalog of made-up topics, some of them much more common than others."""
    rnd = random.Random(3)
    topics = [[f"t{i}w{j}" for j in range(30)] for i in range(25)]
    rows = []
    for i in range(2_000):
        topic = topics[min(int(rnd.expovariate(0.15)), 24)]
        rows.append((i, i, " ".join(rnd.choices(topic, k=12) + rnd.choices("alder birch cedar elm fir".split(), k=4))))
    rows += [(2_000, 2_000, ""), (2_001, 2_001, "alder")]
    corpus = spark.createDataFrame(rows, "item_id long, item_index long, text string")
    return text.fit_content_model(corpus, "item_index", materialize=True)


@pytest.mark.parametrize("bucket_items", [40, 5_000])
def test_close_items_are_found(model, monkeypatch, bucket_items):
    monkeypatch.setattr(approximate, "BUCKET_ITEMS", bucket_items)
    exact = {(r.item_id, r.neighbour_id): r.score for r in content.item_neighbours(model).where("score > 0").collect()}
    found = approximate.approx_item_neighbours(model).collect()
    scores = {(r.item_id, r.neighbour_id): r.score for r in found}
    assert len(scores) == len(found)
    assert all(a != b for a, b in scores)
    close = {pair for pair, score in exact.items() if score >= 0.5}
    assert len(close) > 1_000
    assert len(close & scores.keys()) >= (0.9 if bucket_items == 40 else 1) * len(close)
    assert all(scores[p] == pytest.approx(exact[p], abs=2e-6) for p in scores.keys() & exact.keys())
    ranks = {}
    for r in found:
        ranks.setdefault(r.item_id, []).append((r.rank, -r.score))
    assert all([n for n, _ in sorted(x)] == list(range(1, len(x) + 1)) and sorted(x, key=lambda y: y[1]) == sorted(x) for x in ranks.values())


def test_buckets_needed(spark):
    near = spark.createDataFrame(
        [(1, 1, 7), (2, 1, 7), (3, 1, 8), (3, 2, 7), (4, 3, 7)], "item_id long, rank int, bucket long"
    )
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (1, 5)], "item_id long, other long")
    wanted = [approximate.buckets_needed(near, pairs, recall) for recall in (0.25, 0.5, 0.75, 1.0)]
    assert wanted == [1, 2, 3, approximate.MOST_BUCKETS]
    assert approximate.buckets_needed(near, pairs.where(F.lit(False)), 0.9) == approximate.MOST_BUCKETS
