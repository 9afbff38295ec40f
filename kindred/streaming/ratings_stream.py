"""Streaming rating loads: the current-ratings upsert and item popularity counts.

``start_ratings_upsert`` reads rating files as a stream; every micro-batch
merges its valid rows into a :class:`LatestRatingsTable` and appends its
invalid rows to the quarantine, skipping events quarantined by earlier
batches.  ``start_popularity_counts`` keeps distinct users per item as
streaming state.  Both checkpoint their progress and resume from it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kindred.functions import ratings as R
from kindred.operators import cleaning
from kindred.sources import schemas
from kindred.sources.tables import table_path
from kindred.sources.upsert import LatestRatingsTable
from kindred.sources.workspace import work_dir
from kindred.streaming.session import start_with_state_partitions


def rating_stream(spark: SparkSession, source: str, glob: str | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RATINGS).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _earlier_rejects(spark: SparkSession, quarantine: str, batch_id: int) -> DataFrame | None:
    try:
        q = spark.read.parquet(quarantine)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return q.where(F.col("batch_id") < batch_id).select("event_id")


def start_ratings_upsert(
    spark: SparkSession,
    source: str,
    table_root: str,
    quarantine: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_trigger: int | None = None,
    compact_every: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the current-ratings table at ``table_root`` up to date from rating files."""
    table = LatestRatingsTable(spark, table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch.where(R.is_valid()), {batch_id: None})
        rejects = cleaning.rejected_ratings(batch)
        earlier = _earlier_rejects(spark, quarantine, batch_id)
        if earlier is not None:
            rejects = rejects.join(earlier, "event_id", "left_anti")
        rejects.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        if batch_id % compact_every == compact_every - 1:
            table.compact()

    writer = (
        rating_stream(spark, source, glob, files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(spark, writer)


def start_popularity_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct rating users per item as streaming state; each batch writes its updates."""
    counts = (
        rating_stream(spark, source, glob, files_per_trigger)
        .where(R.is_valid())
        .select("item_id", "user_id")
        .dropDuplicates(["item_id", "user_id"])
        .groupBy("item_id")
        .agg(F.count("*").alias("n_users"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(spark, writer)


def read_popularity(spark: SparkSession, output: str) -> DataFrame:
    """(item_id, n_users): each item's count from the latest batch that updated it."""
    updates = spark.read.parquet(output)
    latest = Window.partitionBy("item_id").orderBy(F.col("batch_id").desc())
    return (
        updates.withColumn("_n", F.row_number().over(latest))
        .where(F.col("_n") == 1)
        .select("item_id", F.col("n_users").cast("long").alias("n_users"))
    )


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.parquet(quarantine).drop("batch_id")


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a folder's rating file into a new current-ratings table and return it."""
    root = work_dir(spark, "stream_ratings_upsert")
    query = start_ratings_upsert(
        spark, table_path(data_dir, "ratings"), f"{root}/current", f"{root}/rating_rejects", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return LatestRatingsTable(spark, f"{root}/current").read()


def stream_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a folder's rating file through the popularity counter and return the counts."""
    root = work_dir(spark, "stream_popular_items")
    query = start_popularity_counts(
        spark, table_path(data_dir, "ratings"), f"{root}/counts", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return read_popularity(spark, f"{root}/counts")


def main(argv=None) -> None:
    """Load rating files until stopped: ``spark-submit -m kindred.streaming.ratings_stream ...``."""
    import argparse

    parser = argparse.ArgumentParser(description="Keep a current-ratings table up to date.")
    parser.add_argument("--source", required=True, help="folder that receives rating files")
    parser.add_argument("--table", required=True, help="current-ratings table folder")
    parser.add_argument("--rejects", required=True, help="quarantine table folder")
    parser.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    parser.add_argument("--files-per-trigger", type=int, default=None)
    parser.add_argument("--once", action="store_true", help="process what is there, then stop")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("kindred-rating-stream").getOrCreate()
    query = start_ratings_upsert(
        spark, args.source, args.table, args.rejects, args.checkpoint,
        files_per_trigger=args.files_per_trigger, available_now=args.once,
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
