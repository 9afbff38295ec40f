"""Collaborative-filtering jobs on the published factor tables and on fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators import cleaning, collaborative as cf, hybrid
from kindred.plans import sql_fragments as Q
from kindred.plans.inputs import Inputs
from kindred.sources.workspace import work_dir

# Ratings on or after this instant form the most recent month, held out for evaluation.
HOLDOUT_START = "2023-12-01 00:00:00"
GOOD_RATING = 4


def cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, item_id, rating, prediction) for current ratings the factors cover."""
    inputs = Inputs(spark, data_dir)
    pairs = inputs.current.select("user_id", "item_id", "rating")
    return cf.predict(pairs, inputs.published_factors).select(
        "user_id", "item_id", "rating", "prediction"
    )


def cf_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, user_id, rank, item_id, score): top-k items per request by factor dot."""
    inputs = Inputs(spark, data_dir)
    reqs = inputs.requests.where(F.col("k") > 0).select("request_id", "user_id", "k")
    return cf.top_k_for(reqs, inputs.published_factors, "request_id")


def cf_top_k_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 items for every user with factors, written as a table."""
    lists = cf.top_k_all_users(Inputs(spark, data_dir).published_factors, 10)
    out = work_dir(spark, "cf_top_k_all_users")
    lists.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def cf_top_k_exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 items for every user with factors, items they rated left out."""
    inputs = Inputs(spark, data_dir)
    return cf.top_k_all_users(inputs.published_factors, 10, seen=inputs.current)


def fold_in_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, features): least-squares vectors for rating users without factors."""
    inputs = Inputs(spark, data_dir)
    model = inputs.published_factors
    newcomers = inputs.current.join(model.users.select("user_id"), "user_id", "left_anti")
    return cf.fold_in_users(newcomers, model.items)


def fold_in_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, rank, item_id, score): top-10 for folded-in users, rated items kept."""
    inputs = Inputs(spark, data_dir)
    model = inputs.published_factors
    newcomers = inputs.current.join(model.users.select("user_id"), "user_id", "left_anti")
    folded = cf.fold_in_users(newcomers, model.items)
    return cf.top_k_all_users(cf.FactorModel(users=folded, items=model.items), 10)


def holdout_rmse_given_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_test, rmse) of the published factors on the most recent month."""
    inputs = Inputs(spark, data_dir)
    _, test = cleaning.split_by_time(inputs.current, HOLDOUT_START)
    scored = cf.predict(test.select("user_id", "item_id", "rating"), inputs.published_factors)
    return cf.rmse(scored).select(F.col("n").alias("n_test"), "rmse")


def holdout_error(current: DataFrame, start: str, **settings) -> DataFrame:
    """(n_train, n_test, rmse) of ALS fitted with ``settings`` on ratings before ``start``, scored on the rest."""
    train, test = cleaning.split_by_time(current, start)
    triples = train.select(
        "user_id", "item_id", F.col("rating").cast("float").alias("rating")
    )
    model = cf.als_to_factor_model(cf.fit_als(triples, "user_id", "item_id", **settings))
    scored = cf.predict(test.select("user_id", "item_id", "rating"), model)
    n_train = train.agg(F.count("*")).scalar()
    return cf.rmse(scored).select(
        n_train.alias("n_train"), F.col("n").alias("n_test"), "rmse"
    )


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_train, n_test, rmse) of ALS fitted on older ratings, scored on the last month."""
    return holdout_error(Inputs(spark, data_dir).current, HOLDOUT_START)


def cf_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_users, precision_at_10, recall_at_10) of the published factors on the last month."""
    inputs = Inputs(spark, data_dir)
    model = inputs.published_factors
    train, test = cleaning.split_by_time(inputs.current, HOLDOUT_START)
    relevant = test.where(F.col("rating") >= GOOD_RATING).select("user_id", "item_id").join(
        model.users.select("user_id"), "user_id", "left_semi"
    )
    users = relevant.select("user_id").distinct().withColumn("k", F.lit(10))
    seen = train.select("user_id", "item_id").join(users, "user_id", "left_semi")
    lists = cf.top_k_for(users, model, "user_id", excluded=seen)
    hits = lists.join(relevant, ["user_id", "item_id"], "left_semi").groupBy("user_id").agg(
        F.count("*").alias("hits")
    )
    sizes = relevant.groupBy("user_id").agg(F.count("*").alias("n_relevant"))
    per_user = sizes.join(hits, "user_id", "left").select(
        "user_id",
        (F.coalesce(F.col("hits"), F.lit(0)) / F.lit(10.0)).alias("precision"),
        (F.coalesce(F.col("hits"), F.lit(0)) / F.col("n_relevant")).alias("recall"),
    )
    return per_user.agg(
        F.count("*").alias("n_users"),
        F.avg("precision").alias("precision_at_10"),
        F.avg("recall").alias("recall_at_10"),
    )


def popular_fallback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, recommendations): the CF list filled with the most popular items."""
    inputs = Inputs(spark, data_dir)
    reqs = inputs.requests.where(F.col("user_id").isNotNull() & (F.col("k") >= 0)).select(
        "request_id", "user_id", "k"
    )
    cf_lists = cf.top_k_for(reqs.where(F.col("k") > 0), inputs.published_factors, "request_id")
    ranking = hybrid.ranked_by_popularity(inputs.current).select("rank", "item_id")
    popular = hybrid.first_n_per_key(ranking, reqs, "request_id")
    merged = hybrid.priority_merge(
        [("cf", cf_lists), ("popular", popular)], reqs, "request_id"
    )
    lists = hybrid.collect_ranked(merged, "request_id")
    return reqs.join(lists, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("recommendations"), F.array().cast("array<bigint>")).alias(
            "recommendations"
        ),
    )


# DuckDB statements of what these jobs return, over views named after the input tables.
_DOT = Q.dot("u", "i")

FACTOR_PREDICTIONS_SQL = Q.cte(Q.VALID, Q.CURRENT) + f"""
SELECT r.user_id, r.item_id, r.rating, {_DOT} AS prediction
FROM current_ratings r JOIN user_factors u USING (user_id) JOIN item_factors i USING (item_id)"""

REQUEST_FACTOR_TOP_K_SQL = Q.cte(Q.REQUESTS) + f"""
SELECT request_id, user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
  SELECT q.request_id, q.user_id, q.k, i.item_id, {_DOT} AS score,
    row_number() OVER (PARTITION BY q.request_id ORDER BY round({_DOT}, 6) DESC, i.item_id) AS rank
  FROM reqs q JOIN user_factors u USING (user_id) CROSS JOIN item_factors i WHERE q.k > 0)
WHERE rank <= k"""

USER_FACTOR_TOP_K_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
  SELECT u.user_id, i.item_id, {_DOT} AS score,
    row_number() OVER (PARTITION BY u.user_id ORDER BY round({_DOT}, 6) DESC, i.item_id) AS rank
  FROM user_factors u CROSS JOIN item_factors i)
WHERE rank <= 10"""

UNSEEN_FACTOR_TOP_K_SQL = Q.cte(Q.VALID, Q.CURRENT) + f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
  SELECT u.user_id, i.item_id, {_DOT} AS score,
    row_number() OVER (PARTITION BY u.user_id ORDER BY round({_DOT}, 6) DESC, i.item_id) AS rank
  FROM user_factors u CROSS JOIN item_factors i
  WHERE NOT EXISTS (SELECT 1 FROM current_ratings r
                    WHERE r.user_id = u.user_id AND r.item_id = i.item_id))
WHERE rank <= 10"""

_SPLIT = [Q.VALID, Q.CURRENT,
          "test AS (SELECT * FROM current_ratings WHERE \"timestamp\" >= TIMESTAMP '2023-12-01 00:00:00')",
          "train AS (SELECT * FROM current_ratings WHERE \"timestamp\" < TIMESTAMP '2023-12-01 00:00:00')"]

HOLDOUT_ERROR_GIVEN_FACTORS_SQL = Q.cte(*_SPLIT) + f"""
SELECT count(*) AS n_test, sqrt(avg(power({_DOT} - t.rating, 2))) AS rmse
FROM test t JOIN user_factors u USING (user_id) JOIN item_factors i USING (item_id)"""

RANKING_METRICS_SQL = Q.cte(
    *_SPLIT,
    """relevant AS (SELECT user_id, item_id FROM test
  WHERE rating >= 4 AND user_id IN (SELECT user_id FROM user_factors))""",
    f"""lists AS (SELECT user_id, item_id FROM (
  SELECT u.user_id, i.item_id,
    row_number() OVER (PARTITION BY u.user_id ORDER BY round({_DOT}, 6) DESC, i.item_id) AS rank
  FROM user_factors u CROSS JOIN item_factors i
  WHERE u.user_id IN (SELECT user_id FROM relevant)
    AND NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.item_id = i.item_id))
  WHERE rank <= 10)""",
    """per_user AS (
  SELECT r.user_id, count(*) AS n_rel,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM lists l
                                   WHERE l.user_id = r.user_id AND l.item_id = r.item_id)) AS hits
  FROM relevant r GROUP BY r.user_id)""",
) + """
SELECT count(*) AS n_users, avg(hits / 10.0) AS precision_at_10, avg(hits / n_rel) AS recall_at_10
FROM per_user"""

POPULAR_FALLBACK_SQL = Q.cte(
    Q.VALID, Q.CURRENT, Q.REQUESTS,
    """valid_reqs AS (SELECT * FROM reqs WHERE user_id IS NOT NULL AND k >= 0)""",
    f"""cfl AS (SELECT request_id, item_id, rank FROM (
  SELECT q.request_id, q.k, i.item_id,
    row_number() OVER (PARTITION BY q.request_id ORDER BY round({_DOT}, 6) DESC, i.item_id) AS rank
  FROM valid_reqs q JOIN user_factors u USING (user_id) CROSS JOIN item_factors i)
  WHERE rank <= k)""",
    """pop AS (SELECT item_id, row_number() OVER (ORDER BY n DESC, item_id) AS prank
  FROM (SELECT item_id, count(*) AS n FROM current_ratings GROUP BY item_id))""",
    """merged AS (
  SELECT request_id, item_id, 0 AS src, rank AS r FROM cfl
  UNION ALL
  SELECT q.request_id, p.item_id, 1 AS src, p.prank AS r FROM valid_reqs q JOIN pop p ON p.prank <= q.k
  WHERE NOT EXISTS (SELECT 1 FROM cfl c WHERE c.request_id = q.request_id AND c.item_id = p.item_id))""",
    """ordered AS (SELECT m.*, q.k, row_number() OVER (PARTITION BY m.request_id ORDER BY src, r) AS pos
  FROM merged m JOIN valid_reqs q USING (request_id))""",
) + """
SELECT q.request_id,
  coalesce((SELECT list(o.item_id ORDER BY o.pos) FROM ordered o
            WHERE o.request_id = q.request_id AND o.pos <= o.k), []::BIGINT[]) AS recommendations
FROM valid_reqs q"""
