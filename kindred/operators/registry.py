"""Choosing the model versions that serving loads from a model registry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERVING_STAGE = "Production"
MODEL_KINDS = ("cf", "cb")
REGISTRY_COLUMNS = [
    "kind", "model_name", "version", "created_at", "rank", "reg_param", "min_df", "max_features",
]


class NoServingModel(RuntimeError):
    """Raised when the registry holds no production model of any kind."""


def serving_models(registry: DataFrame, stage: str = SERVING_STAGE) -> DataFrame:
    """One row per kind: the candidate with the largest version, then latest, then name.

    Candidates are rows whose stage equals ``stage`` exactly and whose kind is
    'cf' or 'cb'.
    """
    candidates = registry.where(
        (F.col("stage") == F.lit(stage)) & F.col("kind").isin(*MODEL_KINDS)
    )
    order = Window.partitionBy("kind").orderBy(
        F.col("version").desc(), F.col("created_at").desc(), F.col("model_name").asc()
    )
    return (
        candidates.withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") == 1)
        .select(*REGISTRY_COLUMNS)
    )


def require_serving_models(registry: DataFrame, stage: str = SERVING_STAGE) -> DataFrame:
    """``serving_models``, failing when neither kind has a candidate."""
    chosen = serving_models(registry, stage)
    if chosen.limit(1).count() == 0:
        raise NoServingModel(f"no {stage!r} model of kind cf or cb in the registry")
    return chosen


def model_name_of(chosen: DataFrame, kind: str):
    """Scalar column: the chosen model name of ``kind`` (null when missing)."""
    return chosen.where(F.col("kind") == kind).agg(F.max("model_name")).scalar()
