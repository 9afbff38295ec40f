"""Training jobs: index maps, training triples, factor models and saved bundles.

``train_hybrid_job`` and ``train_routed_job`` read their locations and model
parameters from a JSON configuration, for example::

    {"ratings": "s3a://bucket/raw/ratings", "item_catalog": "s3a://bucket/raw/items",
     "model_versions": "s3a://bucket/registry/model_versions",
     "output": "s3a://bucket/models/hybrid",
     "als": {"rank": 10, "max_iter": 10, "reg_param": 0.1, "seed": 42},
     "content": {"min_df": 5, "max_features": 10000}}

and run with ``spark-submit -m kindred.plans.training hybrid --config conf.json``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.text import DEFAULT_STOP_WORDS
from kindred.operators import cleaning, indexing, text
from kindred.operators import collaborative as cf
from kindred.operators.registry import SERVING_STAGE
from kindred.plans import sql_fragments as Q
from kindred.plans.collaborative import holdout_error
from kindred.plans.inputs import Inputs
from kindred.sources import schemas
from kindred.sources.bundle import (
    CONTENT_TABLES, FACTOR_TABLES, Bundle, content_tables, factor_tables, load_bundle, save_bundle, stored_content,
    stored_factors,
)
from kindred.sources.model_store import ModelStore
from kindred.sources.tables import read_declared, table_path
from kindred.sources.workspace import cut_lineage, work_dir


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, user_index, n_ratings): dense user indices, most active first."""
    return Inputs(spark, data_dir).user_map


def item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_id, item_index, n_ratings): dense item indices, most rated first."""
    return Inputs(spark, data_dir).item_map


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_index, item_index, rating float) for every current rating."""
    inputs = Inputs(spark, data_dir)
    return indexing.encode_triples(inputs.current, inputs.user_map, inputs.item_map)


def als_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, idx, features): explicit ALS on dense indices."""
    inputs = Inputs(spark, data_dir)
    triples = indexing.encode_triples(inputs.current, inputs.user_map, inputs.item_map)
    model = cf.fit_als(triples, "user_index", "item_index")
    return cf.als_factor_rows(model, "idx", "int")


def raw_id_triples(current: DataFrame) -> DataFrame:
    return current.select("user_id", "item_id", F.col("rating").cast("float").alias("rating"))


def als_raw_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, id, features): explicit ALS keyed by raw ids; the model is saved for serving."""
    inputs = Inputs(spark, data_dir)
    model = cf.fit_als(raw_id_triples(inputs.current), "user_id", "item_id")
    model.write().overwrite().save(work_dir(spark, "als_raw_ids"))
    return cf.als_factor_rows(model, "id", "bigint")


def als_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, id, features): implicit-feedback ALS on per-pair event counts."""
    counts = cleaning.interaction_counts(Inputs(spark, data_dir).tables.ratings)
    triples = counts.select(
        "user_id", "item_id", F.col("n_events").cast("float").alias("rating")
    )
    model = cf.fit_als(triples, "user_id", "item_id", implicit=True)
    return cf.als_factor_rows(model, "id", "bigint")


def implicit_factors_for_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, id, features): implicit item factors learnt from known users, and a vector for every user.

    Users with published factors count as known.  The vectors are saved for serving.
    """
    inputs = Inputs(spark, data_dir)
    counts = cut_lineage(cleaning.interaction_counts(inputs.tables.ratings))
    known = counts.join(inputs.tables.user_factors.select("user_id"), "user_id", "left_semi")
    triples = known.select("user_id", "item_id", F.col("n_events").cast("float").alias("rating"))
    items = cut_lineage(cf.als_to_factor_model(cf.fit_als(triples, "user_id", "item_id", implicit=True)).items)
    store = ModelStore(spark, work_dir(spark, "implicit_factors_for_newcomers"))
    folder = store.write(factor_tables(cf.FactorModel(users=cf.fold_in_implicit(counts, items), items=items)))
    store.release(folder, [{"kind": "cf", "model_name": "implicit-als", "tables": FACTOR_TABLES}], SERVING_STAGE)
    model = stored_factors(store.load("implicit-als").tables)
    doubles = F.col("features").cast("array<double>").alias("features")
    return model.users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), doubles).unionByName(
        model.items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"), doubles)
    )


def refreshed_factors(inputs: Inputs) -> cf.FactorModel:
    """The published factors after five exact ALS sweeps over the current ratings."""
    items = inputs.tables.item_factors
    used = inputs.current.join(items.select("item_id"), "item_id", "left_semi").select(
        "user_id", "item_id", "rating"
    )
    return cf.alternating_sweeps(used, items, sweeps=5)


def als_sweeps_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, id, features): five exact ALS sweeps started from the published item factors."""
    model = refreshed_factors(Inputs(spark, data_dir))
    return model.users.select(
        F.lit("user").alias("side"), F.col("user_id").alias("id"), "features"
    ).unionByName(
        model.items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"), "features")
    )


def als_routed_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, user_id, rank, item_id, score): routed requests answered by a saved ALS model.

    Fits explicit ALS on raw ids, saves it, loads it back with ``ALSModel.load``
    and ranks every item for the users of the collaborative route, keeping each
    request's first n items (n defaults to 10).  Users unknown to the model
    get no rows.
    """
    inputs = Inputs(spark, data_dir)
    path = work_dir(spark, "als_routed_top_k")
    cf.fit_als(raw_id_triples(inputs.current), "user_id", "item_id").write().save(path)
    model = cf.als_to_factor_model(ALSModel.load(path))
    reqs = inputs.tables.routed_requests.where(
        ~F.coalesce(F.col("use_content_based"), F.lit(False)) & F.col("user_id").isNotNull()
    ).select(
        "request_id",
        "user_id",
        F.coalesce(F.col("num_recommendations"), F.lit(10)).cast("int").alias("k"),
    ).where(F.col("k") > 0)
    return cf.top_k_for(reqs, model, "request_id")


#: The name under which routed training lists its two models as one version.
ROUTED_MODELS = "routed"

DEFAULT_CONFIG = {
    "als": {"rank": 10, "max_iter": 10, "reg_param": 0.1, "seed": 42},
    "content": {"min_df": 5, "max_features": 10_000},
    "model_cf": "cf-ratings-als",
    "model_cb": "cb-item-tfidf",
    "stage": "Production",
}


def _merged(config: dict) -> dict:
    out = json.loads(json.dumps(DEFAULT_CONFIG))
    for key, value in config.items():
        if isinstance(value, dict) and isinstance(out.get(key), dict):
            out[key].update(value)
        else:
            out[key] = value
    return out


def train_hybrid_job(spark: SparkSession, config: dict) -> Bundle:
    """Index users and items, fit ALS on the indices and the content model; save the bundle.

    With ``holdout_start`` in the configuration, the metadata also tell the error
    that a model fitted on the ratings before that time makes on the later ones.
    """
    conf = _merged(config)
    als, cb = conf["als"], conf["content"]
    ratings = read_declared(spark, conf["ratings"], schemas.RATINGS)
    catalog = read_declared(spark, conf["item_catalog"], schemas.ITEM_CATALOG)
    current = cut_lineage(cleaning.current_ratings(ratings))
    user_map = indexing.fit_index(current, "user_id", "user_index")
    item_map = indexing.fit_index(current, "item_id", "item_index")
    triples = indexing.encode_triples(current, user_map, item_map)
    model = cf.fit_als(
        triples, "user_index", "item_index", rank=als["rank"], max_iter=als["max_iter"],
        reg_param=als["reg_param"], seed=als["seed"],
    )
    users = model.userFactors.join(
        user_map.select(F.col("user_index").alias("id"), "user_id"), "id"
    ).select("user_id", F.col("id").alias("user_index"), "features")
    items = model.itemFactors.join(
        item_map.select(F.col("item_index").alias("id"), "item_id"), "id"
    ).select("item_id", F.col("id").alias("item_index"), "features")
    content = text.fit_content_model(
        text.hybrid_corpus(catalog, item_map), "item_index",
        conf.get("stop_words", DEFAULT_STOP_WORDS), cb["min_df"], cb["max_features"], materialize=True,
    )
    metadata = spark.range(1).select(
        F.lit(conf["model_cf"]).alias("model_cf"),
        F.lit(conf["model_cb"]).alias("model_cb"),
        F.lit(conf["stage"]).alias("stage"),
        F.lit(als["rank"]).alias("rank"),
        F.lit(als["max_iter"]).alias("max_iter"),
        F.lit(float(als["reg_param"])).alias("reg_param"),
        F.lit(als["seed"]).alias("seed"),
        F.lit(cb["min_df"]).alias("min_df"),
        F.lit(cb["max_features"]).alias("max_features"),
    )
    if conf.get("holdout_start"):
        error = holdout_error(current, conf["holdout_start"], **als).withColumnRenamed("rmse", "als_rmse")
        metadata = cut_lineage(metadata.join(error))
    bundle = Bundle(
        user_map=user_map,
        item_map=item_map,
        factors=cf.FactorModel(users=users, items=items),
        content=content,
        metadata=metadata,
    )
    save_bundle(bundle, conf["output"])
    return bundle


def train_hybrid_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the hybrid bundle; returns (user_id, user_index, features)."""
    out = work_dir(spark, "train_hybrid_bundle")
    train_hybrid_job(
        spark,
        {
            "ratings": table_path(data_dir, "ratings"),
            "item_catalog": table_path(data_dir, "item_catalog"),
            "output": out,
        },
    )
    return load_bundle(spark, out).factors.users.select("user_id", "user_index", "features")


def write_routed_factors(store: ModelStore, current: DataFrame, als: dict) -> str:
    """First step of routed training: fit ALS on raw ids and write its factors to a new folder."""
    triples = raw_id_triples(current)
    model = cf.als_to_factor_model(cf.fit_als(triples, "user_id", "item_id", **als))
    return store.write(factor_tables(model))


def release_routed_models(store: ModelStore, folder: str, catalog: DataFrame, als: dict, cb: dict) -> int:
    """Second step: fit and write the content model beside the factors and list both as one serving version."""
    content = text.fit_routed_content(catalog, cb["min_df"], cb["max_features"], materialize=True)
    store.write(content_tables(content), folder)
    parameters = {n: als[n] for n in ("rank", "max_iter", "reg_param")} | {n: cb[n] for n in ("min_df", "max_features")}
    tables = FACTOR_TABLES + CONTENT_TABLES
    models = [{"kind": "routed", "model_name": ROUTED_MODELS, "tables": tables, **parameters}]
    return store.release(folder, models, SERVING_STAGE)[ROUTED_MODELS]


def train_routed_job(spark: SparkSession, config: dict) -> int:
    """Fit ALS on raw ids and the title-plus-description content model.

    Both are saved under ``output`` as one version with its parameters, which then
    serves.  Returns its number.  A run that stops before its end changes nothing.
    """
    conf = _merged(config)
    store = ModelStore(spark, conf["output"])
    current = cleaning.current_ratings(read_declared(spark, conf["ratings"], schemas.RATINGS))
    catalog = read_declared(spark, conf["item_catalog"], schemas.ITEM_CATALOG)
    folder = write_routed_factors(store, current, conf["als"])
    return release_routed_models(store, folder, catalog, conf["als"], conf["content"])


def load_routed_models(spark: SparkSession, path: str) -> tuple[cf.FactorModel, text.ContentModel]:
    """The factor model and the content model of the version under ``path`` that serves."""
    tables = ModelStore(spark, path).load(ROUTED_MODELS).tables
    return stored_factors(tables), stored_content(tables)


def train_routed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the routed models; returns the saved content vectors."""
    out = work_dir(spark, "train_routed_models")
    train_routed_job(
        spark,
        {
            "ratings": table_path(data_dir, "ratings"),
            "item_catalog": table_path(data_dir, "item_catalog"),
            "output": out,
        },
    )
    return load_routed_models(spark, out)[1].vectors


# DuckDB statements of what these jobs return, over views named after the input tables.
USER_INDEX_SQL = Q.cte(Q.VALID, Q.CURRENT, Q.USER_INDEX) + "SELECT * FROM user_index"

ITEM_INDEX_SQL = Q.cte(Q.VALID, Q.CURRENT, Q.ITEM_INDEX) + "SELECT * FROM item_index"

TRAINING_TRIPLES_SQL = Q.cte(Q.VALID, Q.CURRENT, Q.USER_INDEX, Q.ITEM_INDEX) + """
SELECT u.user_index, i.item_index, CAST(r.rating AS FLOAT) AS rating
FROM current_ratings r JOIN user_index u USING (user_id) JOIN item_index i USING (item_id)"""

ROUTED_CONTENT_VECTORS_SQL = Q.cte(*Q.ROUTED_MODEL) + """
SELECT item_id, term, weight FROM routed_vectors WHERE weight > 0"""


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Train and save recommender models.")
    parser.add_argument("what", choices=["hybrid", "routed"])
    parser.add_argument("--config", required=True, help="JSON file with locations and parameters")
    args = parser.parse_args(argv)
    with open(args.config, encoding="utf-8") as fh:
        config = json.load(fh)
    spark = SparkSession.builder.appName(f"kindred-train-{args.what}").getOrCreate()
    if args.what == "hybrid":
        train_hybrid_job(spark, config)
    else:
        train_routed_job(spark, config)


if __name__ == "__main__":
    main()
