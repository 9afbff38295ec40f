"""A keyed table that keeps the latest row per (user, item), updated in batches.

Every write goes to a new folder and counts once the commit log names it, so a
failed write is invisible and is simply repeated.  Readers merge the parts that
no later part covers.  "Latest" is a maximum over (ingested_at, event_id), so the
order of merging does not matter: a repeated or late batch cannot change the answer.

This replaces a table format with MERGE support when none is available; the
data stays plain Parquet.  Parts that a compaction has covered stay on disk for
readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators.cleaning import CURRENT_COLUMNS, latest_per_pair

_LOG_SCHEMA = "batch long, digest long, kind string, part string"
_TABLE_SCHEMA = (
    "user_id long, item_id long, rating long, timestamp timestamp_ntz, event_id long, ingested_at timestamp_ntz"
)


class LatestRatingsTable:
    """Current ratings kept under ``root`` as parts plus a log of what they hold.

    Log rows of kind 'delta' name a batch and the part that holds it, 'base' a
    compacted part, and 'merged' a part that a base covers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def _commit(self, rows: list[tuple]) -> None:
        """Add log rows in one file, so they appear together or not at all."""
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def _write(self, rows: DataFrame) -> str:
        part = uuid.uuid4().hex
        rows.select(*CURRENT_COLUMNS).write.parquet(f"{self.root}/parts/{part}")
        return part

    def committed(self) -> list[int]:
        """Ids of all applied batches, ascending."""
        rows = self.log().where("kind = 'delta'").select("batch").distinct().collect()
        return sorted(r["batch"] for r in rows)

    def apply(self, rows: DataFrame, batches: dict[int, int | None]) -> None:
        """Merge the valid rating ``rows`` of ``batches``, a digest (or none) for each batch id.

        The rows are reduced to the latest per pair and written by as many tasks
        as the shuffle has partitions, however few batches they come from.
        """
        if batches:
            part = self._write(latest_per_pair(rows))
            self._commit([(batch, digest, "delta", part) for batch, digest in batches.items()])

    def _live_parts(self) -> list[str]:
        log = self.log()
        covered = log.where("kind = 'merged'").select("part")
        live = log.where("kind != 'merged'").select("part").distinct().join(covered, "part", "left_anti")
        return [r["part"] for r in live.collect()]

    def _merged(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], _TABLE_SCHEMA)
        rows = self.spark.read.schema(_TABLE_SCHEMA).parquet(*(f"{self.root}/parts/{part}" for part in parts))
        return latest_per_pair(rows).select(*CURRENT_COLUMNS)

    def read(self) -> DataFrame:
        """The current table: the latest row per (user, item) over all applied batches."""
        return self._merged(self._live_parts())

    def compact(self) -> None:
        """Merge all parts into one, so that readers have less to merge."""
        parts = self._live_parts()
        if len(parts) > 1:
            base = self._write(self._merged(parts))
            self._commit([(None, None, "base", base), *((None, None, "merged", part) for part in parts)])
