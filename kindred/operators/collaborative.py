"""Collaborative filtering: latent-factor training, prediction and ranking.

Factor models are plain tables ``(id, features array)`` so a published model,
a model trained here with MLlib's ALS and a model loaded from a bundle are
interchangeable.  Predictions are factor dot products computed JVM-side with
higher-order array functions; ranking every item for many users goes through
the blocked scorer in :mod:`kindred.operators.blocks`.

Least-squares solves (folding in new users, refreshing factors from a fixed
start) aggregate each user's normal equations with ordinary ``sum``
aggregates, which hold one row per user, so a heavy user is never one big
group in memory; only the resulting rank x rank systems are solved in NumPy batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.functions.vectors import as_doubles, dot
from kindred.operators import blocks
from kindred.sources.workspace import checkpoint_root, cut_lineage

DEFAULT_RANK = 10
DEFAULT_MAX_ITER = 10
DEFAULT_REG_PARAM = 0.1
DEFAULT_SEED = 42
# Fixed block counts keep a seeded fit repeatable whatever the input partitioning.
DEFAULT_BLOCKS = 10


@dataclass
class FactorModel:
    """User and item factor tables: (user_id, features) and (item_id, features)."""

    users: DataFrame
    items: DataFrame


def predict(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``prediction`` = dot(user, item) to (user_id, item_id, ...) pairs.

    Pairs whose user or item has no vector are dropped; predictions are not
    clipped to the rating scale.
    """
    users = model.users.select("user_id", F.col("features").alias("_u"))
    items = model.items.select("item_id", F.col("features").alias("_i"))
    return (
        pairs.join(users, "user_id")
        .join(items, "item_id")
        .withColumn("prediction", dot(F.col("_u"), F.col("_i")))
        .drop("_u", "_i")
    )


def rmse(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: n and the root mean squared error of ``prediction`` against ``label``."""
    err = F.col(prediction) - F.col(label).cast("double")
    return scored.agg(
        F.count("*").alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def item_candidates(items: DataFrame) -> blocks.Candidates:
    """Every item of a factor table, ties broken by item_id."""
    return blocks.Candidates(
        keys=items.select(F.col("item_id").alias("rkey"), F.col("item_id").alias("okey")),
        vectors=items.select(F.col("item_id").alias("rkey"), as_doubles(F.col("features")).alias("vec")),
    )


def top_k_for(
    queries: DataFrame,
    model: FactorModel,
    key: str,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """(key, user_id, rank, item_id, score) for queries (key, user_id, k) with user vectors.

    Order: dot rounded to 6 places descending, then item_id.  Queries whose
    user has no vector give no rows.  ``excluded`` holds (key, item_id) pairs
    never to return.
    """
    with_vec = queries.join(model.users.select("user_id", "features"), "user_id")
    q = blocks.Queries(
        keys=with_vec.select(F.col(key).alias("lkey"), "k"),
        vectors=with_vec.select(F.col(key).alias("lkey"), as_doubles(F.col("features")).alias("vec")),
        excluded=None
        if excluded is None
        else excluded.select(F.col(key).alias("lkey"), F.col("item_id").alias("rkey")),
    )
    ranked = blocks.top_k(q, item_candidates(model.items), dense=True, cosine=False)
    out = ranked.select(
        F.col("lkey").alias(key), "rank", F.col("rkey").alias("item_id"), "score"
    )
    if key == "user_id":
        return out
    return out.join(queries.select(key, "user_id"), key).select(
        key, "user_id", "rank", "item_id", "score"
    )


def top_k_all_users(model: FactorModel, k: int = 10, seen: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, item_id, score): every user's best ``k`` items, ``seen`` pairs left out."""
    users = model.users.select("user_id", F.lit(k).cast("int").alias("k"))
    excluded = None
    if seen is not None:
        excluded = seen.select("user_id", "item_id").join(
            model.users.select("user_id"), "user_id", "left_semi"
        )
    return top_k_for(users, model, "user_id", excluded)


def fit_als(
    triples: DataFrame,
    user_col: str,
    item_col: str,
    rating_col: str = "rating",
    rank: int = DEFAULT_RANK,
    max_iter: int = DEFAULT_MAX_ITER,
    reg_param: float = DEFAULT_REG_PARAM,
    seed: int = DEFAULT_SEED,
    implicit: bool = False,
    alpha: float = 1.0,
    blocks: int | None = None,
) -> ALSModel:
    """Fit MLlib ALS (no non-negativity) in ``blocks`` user and item blocks, by default one per core.

    ALS partitions and persists its rating blocks once, so the input is read a
    single time; factor lineage is checkpointed in the shared folder.
    """
    checkpoint_root(triples.sparkSession)
    blocks = blocks or max(DEFAULT_BLOCKS, triples.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        seed=seed,
        userCol=user_col,
        itemCol=item_col,
        ratingCol=rating_col,
        implicitPrefs=implicit,
        alpha=alpha,
        nonnegative=False,
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=5,
    )
    return als.fit(triples.where(F.col(rating_col).isNotNull()))


def als_factor_rows(model: ALSModel, id_name: str = "id", id_type: str = "bigint") -> DataFrame:
    """(side, <id_name>, features) rows of a fitted ALS model."""
    users = model.userFactors.select(
        F.lit("user").alias("side"), F.col("id").cast(id_type).alias(id_name), "features"
    )
    items = model.itemFactors.select(
        F.lit("item").alias("side"), F.col("id").cast(id_type).alias(id_name), "features"
    )
    return users.unionByName(items)


def als_to_factor_model(model: ALSModel) -> FactorModel:
    """Factor tables keyed by the ids ALS was fitted on."""
    return FactorModel(
        users=model.userFactors.select(F.col("id").cast("bigint").alias("user_id"), "features"),
        items=model.itemFactors.select(F.col("id").cast("bigint").alias("item_id"), "features"),
    )


def _normal_equation_sums(rows: DataFrame, key: str, rank: int) -> DataFrame:
    """Per key: n, the upper triangle of sum(y y') and sum(r y) as plain sum columns."""
    y = F.col("_y")
    r = F.col("_r")
    aggs = [F.count("*").alias("_n")]
    for p in range(rank):
        for q in range(p, rank):
            aggs.append(F.sum(y[p] * y[q]).alias(f"_a{p}_{q}"))
        aggs.append(F.sum(r * y[p]).alias(f"_b{p}"))
    # Rows travel before they are summed: a key's sums are several times as wide as one of
    # its rows, and few rows of a key lie in one partition.
    return rows.repartition(key).groupBy(key).agg(*aggs)


def solve_least_squares(
    rows: DataFrame, key: str, reg_param: float, rank: int, shared: np.ndarray | None = None
) -> DataFrame:
    """(key, features array<double>) solving (shared + sum y y' + reg * n * I) x = sum r y per key.

    ``rows`` holds (key, _r double, _y array<double>) with one row per rating;
    ``shared`` is a rank x rank matrix, by default zero.
    """
    sums = _normal_equation_sums(rows, key, rank)
    out_schema = T.StructType(
        [
            T.StructField(key, sums.schema[key].dataType),
            T.StructField("features", T.ArrayType(T.DoubleType())),
        ]
    )

    def solve(batches):
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            a = np.zeros((n, rank, rank))
            for p in range(rank):
                for q in range(p, rank):
                    v = pdf[f"_a{p}_{q}"].to_numpy(dtype=np.float64)
                    a[:, p, q] = v
                    a[:, q, p] = v
            counts = pdf["_n"].to_numpy(dtype=np.float64)
            if shared is not None:
                a += shared
            a += reg_param * counts[:, None, None] * np.eye(rank)[None, :, :]
            b = np.stack([pdf[f"_b{p}"].to_numpy(dtype=np.float64) for p in range(rank)], axis=1)
            x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
            yield pd.DataFrame({key: pdf[key].to_numpy(), "features": list(x)})

    return sums.mapInPandas(solve, out_schema)


def fold_in_users(ratings: DataFrame, items: DataFrame, reg_param: float = DEFAULT_REG_PARAM,
                  rank: int = DEFAULT_RANK) -> DataFrame:
    """(user_id, features) for the users of ``ratings`` against fixed item factors.

    Only ratings on items with factors count; ``rating`` is taken as double.
    """
    rows = ratings.join(items.select("item_id", "features"), "item_id").select(
        "user_id",
        F.col("rating").cast("double").alias("_r"),
        as_doubles(F.col("features")).alias("_y"),
    )
    return solve_least_squares(rows, "user_id", reg_param, rank)


def gram_matrix(items: DataFrame, rank: int = DEFAULT_RANK) -> np.ndarray:
    """Sum of y y' over all item vectors."""
    y = F.col("features")
    sums = [F.sum(y[p].cast("double") * y[q].cast("double")) for p in range(rank) for q in range(rank)]
    return np.array([x or 0.0 for x in items.agg(*sums).first()]).reshape(rank, rank)


def fold_in_implicit(counts: DataFrame, items: DataFrame, reg_param: float = DEFAULT_REG_PARAM,
                     rank: int = DEFAULT_RANK) -> DataFrame:
    """(user_id, features) for the users of (user_id, item_id, n_events) against fixed implicit item factors.

    A user likes all items they have events on, with confidence 1 + n, and no
    other, with confidence 1.  The part of the equations that comes from the
    latter is one matrix for all users.  Counts on items without factors are left out.
    """
    n = F.col("n_events").cast("double")
    rows = counts.join(items.select("item_id", "features"), "item_id").select(
        "user_id",
        ((1 + n) / F.sqrt(n)).alias("_r"),
        F.transform("features", lambda y: y.cast("double") * F.sqrt(n)).alias("_y"),
    )
    return solve_least_squares(rows, "user_id", reg_param, rank, gram_matrix(items, rank))


def alternating_sweeps(
    ratings: DataFrame,
    start_items: DataFrame,
    sweeps: int = 5,
    reg_param: float = DEFAULT_REG_PARAM,
    rank: int = DEFAULT_RANK,
) -> FactorModel:
    """Run ``sweeps`` exact ALS sweeps (users, then items) from fixed item vectors.

    ``ratings`` holds (user_id, item_id, rating) on items of ``start_items``.
    Every half-sweep is written to the shared checkpoint folder, so the plan
    stays short and a lost executor recomputes one step, not the whole chain.
    """
    r = cut_lineage(
        ratings.select("user_id", "item_id", F.col("rating").cast("double").alias("_r"))
    )
    items = start_items.select("item_id", as_doubles(F.col("features")).alias("features"))
    users = None
    for _ in range(sweeps):
        urows = r.join(items, "item_id").select("user_id", "_r", F.col("features").alias("_y"))
        users = cut_lineage(solve_least_squares(urows, "user_id", reg_param, rank))
        irows = r.join(users, "user_id").select("item_id", "_r", F.col("features").alias("_y"))
        items = cut_lineage(solve_least_squares(irows, "item_id", reg_param, rank))
    return FactorModel(users=users, items=items)
