"""Hand-sized cases with values worked out by hand or with NumPy."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from kindred.operators import cleaning, content, indexing, text
from kindred.operators.collaborative import FactorModel
from kindred.sources import schemas

BASE = dt.datetime(2023, 3, 1, 12, 0, 0)

# (seq, user_id, item_id, rating); seq orders arrival.
RATING_ROWS = [
    (1, 1, 10, 5),
    (2, 1, 2, 3),
    (3, 2, 10, 4),
    (4, 2, 30, 2),
    (5, 10, 2, 5),
    (6, 10, 40, 1),
    (7, 1, 10, 2),
    (8, 1, 50, 4),
    (9, 3, 30, 5),
    (10, None, 40, 3),
]

CATALOG_ROWS = [
    (10, "Fleet", "Space fleet comedy", None),
    (2, "Armada", "The space war and the space fleet", None),
    (30, "Hearts", "A love comedy, a love story", None),
    (40, "Front", "space war story", None),
    (50, "Blank", None, None),
    (60, "Cold", "space story", None),
]


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [
        (seq, user, item, rating, BASE, BASE + dt.timedelta(seconds=seq))
        for seq, user, item, rating in RATING_ROWS
    ]
    return spark.createDataFrame(rows, schemas.RATINGS)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(CATALOG_ROWS, schemas.ITEM_CATALOG)


@pytest.fixture(scope="module")
def item_map(ratings):
    return indexing.fit_index(cleaning.current_ratings(ratings), "item_id", "item_index")


@pytest.fixture(scope="module")
def hybrid_model(catalog, item_map):
    return text.fit_hybrid_content(catalog, item_map, stop_words=("the", "and"), min_df=2)


def test_keep_last_uses_arrival_order(ratings):
    current = {(r.user_id, r.item_id): r.rating for r in cleaning.current_ratings(ratings).collect()}
    assert current[(1, 10)] == 2
    assert len(current) == 8


def test_index_ties_compare_ids_as_text(ratings, item_map):
    current = cleaning.current_ratings(ratings)
    users = indexing.fit_index(current, "user_id", "user_index")
    order = [r.user_id for r in users.orderBy("user_index").collect()]
    assert order == [1, 10, 2, 3]
    items = [r.item_id for r in item_map.orderBy("item_index").collect()]
    assert items == [10, 2, 30, 40, 50]
    triples = indexing.encode_triples(current, users, item_map)
    assert triples.count() == 8


def test_hybrid_tfidf_weights(hybrid_model):
    vocab = {r.term: (r.df, r.idf) for r in hybrid_model.vocabulary.collect()}
    assert sorted(vocab) == ["comedy", "fleet", "space", "story", "war"]
    assert vocab["space"][0] == 3
    assert vocab["space"][1] == pytest.approx(1.405465, abs=1e-6)
    assert vocab["comedy"][1] == pytest.approx(1.693147, abs=1e-6)
    w = {(r.item_id, r.term): r.weight for r in hybrid_model.vectors.collect()}
    assert w[(10, "comedy")] == pytest.approx(0.609818, abs=1e-6)
    assert w[(10, "space")] == pytest.approx(0.506204, abs=1e-6)
    assert w[(2, "space")] == pytest.approx(0.761246, abs=1e-6)
    assert w[(40, "story")] == pytest.approx(0.609818, abs=1e-6)
    assert not any(item == 50 for item, _ in w)
    assert not any(item == 60 for item, _ in w)
    assert hybrid_model.items.count() == 5


def test_max_features_keeps_most_frequent_terms(catalog, item_map):
    model = text.fit_hybrid_content(catalog, item_map, ("the", "and"), min_df=2, max_features=2)
    assert sorted(r.term for r in model.vocabulary.collect()) == ["comedy", "space"]


HISTORY_CASES = [
    ([2], [(10, 0.664968), (40, 0.664968), (30, 0.0), (50, 0.0)]),
    ([2, 999], [(10, 0.664968), (40, 0.664968), (30, 0.0), (50, 0.0)]),
    ([2, 30], [(10, 0.775112), (40, 0.775112), (50, 0.0)]),
    ([2, 30, 30, 30], [(10, 0.619360), (40, 0.619360), (50, 0.0)]),
    ([50], [(10, 0.0), (2, 0.0), (30, 0.0), (40, 0.0)]),
    ([60], []),
    ([], []),
    (None, []),
]


def _requests(spark, histories, k=10):
    schema = T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("history", T.ArrayType(T.LongType())),
            T.StructField("k", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(
        [(i, 100 + i, h, k) for i, h in enumerate(histories)], schema
    )


def test_content_top_k_cases(spark, hybrid_model):
    reqs = _requests(spark, [h for h, _ in HISTORY_CASES])
    got = {}
    for r in content.content_top_k(reqs, hybrid_model).orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append((r.item_id, r.score))
    for i, (_, want) in enumerate(HISTORY_CASES):
        assert got.get(i, []) == [(item, pytest.approx(s, abs=1e-6)) for item, s in want], i


def test_content_top_k_respects_k(spark, hybrid_model):
    reqs = _requests(spark, [[2], [2]], k=1)
    rows = content.content_top_k(reqs, hybrid_model).collect()
    assert sorted((r.request_id, r.item_id) for r in rows) == [(0, 10), (1, 10)]
    none = content.content_top_k(_requests(spark, [[2]], k=0), hybrid_model)
    assert none.count() == 0


MERGE_CASES = [
    ([10, 2, 30], [40, 10, 50], 3, [10, 2, 30]),
    ([10, 2], [2, 40, 50], 3, [10, 2, 40]),
    ([], [40, 10], 3, [40, 10]),
    ([], [], 3, []),
    ([10], [40], 0, []),
]


def test_profiles_for_rankings_carry_no_text(spark, hybrid_model, monkeypatch):
    requests = _requests(spark, [[1, 2], [3]])
    seen = []
    mean_profiles = content.mean_profiles

    def watched(resolved, vectors, key="request_id"):
        seen.append(vectors.schema["term"].dataType)
        return mean_profiles(resolved, vectors, key)

    monkeypatch.setattr(content, "mean_profiles", watched)
    content.dot_top_k(requests, hybrid_model)
    content.content_top_k(requests, hybrid_model)
    assert seen == [T.IntegerType()] * 2


def test_tokens_keep_accents_and_fold_case(spark):
    # Made-up catalog text for the test.
    rows = [(1, "Café CAFE cafe x y_z 42 Straße ΣΟΦΟΣ")]
    corpus = spark.createDataFrame(rows, "item_id long, text string")
    tf = {r.term: r.tf for r in text.tokenize(corpus).collect()}
    assert tf["café"] == 1
    assert tf["cafe"] == 2
    assert "x" not in tf
    assert tf["y_z"] == 1
    assert tf["42"] == 1
    assert tf["straße"] == 1
    assert tf["σοφος"] == 1


def test_rejects_report_first_failed_check(spark):
    rows = [
        (1, None, None, None, None, BASE),
        (2, 5, None, 9, BASE, BASE),
        (3, 5, 6, 9, None, BASE),
        (4, 5, 6, None, None, BASE),
        (5, 5, 6, 3, BASE, BASE),
        (1, None, None, None, None, BASE),
    ]
    raw = spark.createDataFrame(rows, schemas.RATINGS)
    got = {r.event_id: r.reason for r in cleaning.rejected_ratings(raw).collect()}
    assert got == {
        1: "missing_user",
        2: "missing_item",
        3: "rating_out_of_range",
        4: "missing_rating",
    }
    assert cleaning.curated_ratings(raw).select("event_id").collect()[0].event_id == 5
