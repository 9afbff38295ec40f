"""The most rated items of the last days, kept up to date as rating files arrive.

A rating counts on the day it was given if it arrived soon enough after that, which
its own two timestamps tell; so neither the order of files nor the cut into
micro-batches matters, and no clock decides what is late.  Ratings that arrived
later go to a table of their own.  Replayed deliveries are recognised by their
event_id in the stream's state, which grows with the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kindred.functions import ratings as R
from kindred.operators import cleaning
from kindred.plans import sql_fragments as Q
from kindred.sources.tables import table_path
from kindred.sources.workspace import work_dir
from kindred.streaming.ratings_stream import rating_stream
from kindred.streaming.session import start_with_state_partitions

ALLOWED_DELAY = 604_800
WINDOW_DAYS = 7


def start_trending_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, glob: str | None = None,
    files_per_trigger: int | None = None, allowed_delay: int = ALLOWED_DELAY, available_now: bool = True,
) -> list[StreamingQuery]:
    """Count punctual ratings per day and item, and collect the late ones.

    Two queries read the files under ``source``: one writes the counts of each
    micro-batch to ``output``/counts, the other late ratings to ``output``/late.
    ``allowed_delay`` is in seconds.  A batch that is run again replaces its rows.
    """
    delay = F.make_dt_interval(secs=F.lit(float(allowed_delay)))
    punctual = F.col("ingested_at") - F.col("timestamp") <= delay
    started = []
    for name, chosen in (("counts", punctual), ("late", ~punctual)):
        events = rating_stream(spark, source, glob, files_per_trigger).where(R.is_valid() & chosen).dropDuplicates(["event_id"])

        def publish(batch: DataFrame, batch_id: int, name: str = name) -> None:
            if name == "counts":
                batch = batch.groupBy(F.col("timestamp").cast("date").alias("day"), "item_id").agg(F.count("*").alias("n"))
            else:
                batch = batch.select(*cleaning.RATING_COLUMNS)
            batch.write.mode("overwrite").parquet(f"{output}/{name}/batch_id={batch_id}")

        writer = events.writeStream.foreachBatch(publish).option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        started.append(start_with_state_partitions(spark, writer))
    return started


def trending_items(counts: DataFrame, k: int = 10, n_days: int = WINDOW_DAYS) -> DataFrame:
    """(day, rank, item_id, n_ratings): the ``k`` most rated items of the ``n_days`` up to each day with ratings.

    ``counts`` holds (day, item_id, n), several rows per day and item if need be.
    """
    daily = counts.groupBy("day", "item_id").agg(F.sum("n").alias("n"))
    reported = F.explode(F.sequence("day", F.date_add("day", n_days - 1))).alias("day")
    spans = daily.select(reported, "item_id", "n").join(counts.select("day").distinct(), "day", "left_semi")
    sums = spans.groupBy("day", "item_id").agg(F.sum("n").alias("n_ratings"))
    order = Window.partitionBy("day").orderBy(F.desc("n_ratings"), "item_id")
    ranked = sums.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "item_id", "n_ratings")


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a folder's rating file through the counter and return each day's most rated items."""
    root = work_dir(spark, "stream_trending_items")
    for query in start_trending_counts(spark, table_path(data_dir, "ratings"), root, f"{root}/checkpoint"):
        query.awaitTermination()
    return trending_items(spark.read.parquet(f"{root}/counts"))


# DuckDB statement of what the job returns, over views named after the input tables.
TRENDING_ITEMS_SQL = Q.cte(
    Q.VALID,
    """punctual AS (SELECT DISTINCT ON (event_id) item_id, CAST("timestamp" AS DATE) AS day FROM valid
  WHERE ingested_at <= "timestamp" + INTERVAL 604800 SECOND ORDER BY event_id)""",
    """sums AS (SELECT d.day, p.item_id, count(*) AS n_ratings FROM (SELECT DISTINCT day FROM punctual) d
  JOIN punctual p ON p.day BETWEEN d.day - 6 AND d.day GROUP BY d.day, p.item_id)""",
    """ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY n_ratings DESC, item_id) AS INTEGER) AS rank
  FROM sums)""",
) + "SELECT day, rank, item_id, n_ratings FROM ranked WHERE rank <= 10"
