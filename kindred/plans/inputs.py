"""Derived inputs shared by the jobs, built lazily from one folder of tables.

Each property is a DataFrame plan; nothing runs until a job acts on it.  Plans
reused by several outputs of one job (current ratings, index maps) are built
once per ``Inputs`` so Spark can reuse their exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators import cleaning, indexing, text
from kindred.operators.collaborative import FactorModel
from kindred.sources.tables import Tables

DEFAULT_K = 10


def effective_k(col: str = "k", default: int = DEFAULT_K):
    return F.coalesce(F.col(col), F.lit(default)).cast("int")


def distinct_requests(api_requests: DataFrame) -> DataFrame:
    """One row per request_id (replays are identical copies), k defaulted to 10."""
    return (
        api_requests.dropDuplicates(["request_id"])
        .withColumn("k", effective_k())
        .select("request_id", "user_id", "history", "k", "requested_at")
    )


class Inputs:
    """Inputs and derived tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)

    @cached_property
    def current(self) -> DataFrame:
        return cleaning.current_ratings(self.tables.ratings)

    @cached_property
    def user_map(self) -> DataFrame:
        return indexing.fit_index(self.current, "user_id", "user_index")

    @cached_property
    def item_map(self) -> DataFrame:
        return indexing.fit_index(self.current, "item_id", "item_index")

    @cached_property
    def corpus(self) -> DataFrame:
        return text.hybrid_corpus(self.tables.item_catalog, self.item_map)

    @cached_property
    def hybrid_content_plan(self) -> text.ContentModel:
        """The hybrid content model as one lazy plan, for jobs that read it once."""
        return text.fit_content_model(self.corpus, "item_index")

    @cached_property
    def routed_content_plan(self) -> text.ContentModel:
        """The routed content model as one lazy plan, for jobs that read it once."""
        return text.fit_routed_content(self.tables.item_catalog)

    @cached_property
    def hybrid_content(self) -> text.ContentModel:
        return text.fit_content_model(self.corpus, "item_index", materialize=True)

    @cached_property
    def routed_content(self) -> text.ContentModel:
        return text.fit_routed_content(self.tables.item_catalog, materialize=True)

    @cached_property
    def published_factors(self) -> FactorModel:
        return FactorModel(users=self.tables.user_factors, items=self.tables.item_factors)

    @cached_property
    def requests(self) -> DataFrame:
        return distinct_requests(self.tables.api_requests)
