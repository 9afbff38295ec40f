"""Saving and loading model bundles, including the cases that must fail."""

import tempfile

import pytest
from pyspark.sql import functions as F

from kindred.operators import registry
from kindred.plans.inputs import Inputs


def _rows(df):
    return sorted(df.collect(), key=str)


def test_registry_without_production_models_fails(spark, data_root):
    registry_rows = Inputs(spark, f"{data_root}/sf0.001").tables.model_versions
    staged = registry_rows.withColumn("stage", F.lit("Staging"))
    with pytest.raises(registry.NoServingModel):
        registry.require_serving_models(staged)
    only_cf = registry_rows.where(F.col("kind") == "cf")
    assert [r.kind for r in registry.require_serving_models(only_cf).collect()] == ["cf"]
