"""Reading input tables with declared schemas.

``read_table`` first compares the file's own schema with the declared one and
fails on a missing or differently typed column; it then reads with the declared
schema so Catalyst can prune columns and push filters into the Parquet scan.
A location may be a local path or any Hadoop URI (``s3a://``, ``gs://``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kindred.sources import schemas


class SchemaMismatch(ValueError):
    """Raised when a table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Fail unless every declared column is present with the declared type."""
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{where}: missing column {field.name!r}")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{where}: column {field.name!r} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema after checking the footer."""
    check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named input table from ``data_dir`` with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), schemas.BY_NAME[name])


class Tables:
    """The input tables of one folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.BY_NAME:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
