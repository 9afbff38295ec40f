"""Streaming and incremental jobs: exactly-once results across stops and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import frames
from kindred.operators import cleaning
from kindred.plans import curation
from kindred.sources import schemas
from kindred.sources.tables import read_table
from kindred.sources.upsert import LatestRatingsTable
from kindred.streaming import health, incremental, ratings_stream


def _split(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files named so that file order follows ``order_col`` buckets."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part-{p:03d}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(df.collect(), key=str)


def test_ratings_upsert_stream_in_any_file_order(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="stream-ratings-")
    raw = read_table(spark, data_dir, "ratings")
    staged = f"{root}/staged"
    # Newest arrivals first, so late files carry older rows.
    parts = _split(raw, staged, 4, F.col("ingested_at").desc())
    src = f"{root}/incoming"
    for i, p in enumerate(parts[:2]):
        spark.read.parquet(p).write.parquet(f"{src}/{i}")
    q = ratings_stream.start_ratings_upsert(
        spark, src, f"{root}/current", f"{root}/rejects", f"{root}/ckpt", files_per_trigger=1,
        compact_every=2,
    )
    q.awaitTermination()
    for i, p in enumerate(parts[2:], start=2):
        spark.read.parquet(p).write.parquet(f"{src}/{i}")
    q = ratings_stream.start_ratings_upsert(
        spark, src, f"{root}/current", f"{root}/rejects", f"{root}/ckpt", files_per_trigger=1,
        compact_every=2,
    )
    q.awaitTermination()
    table = LatestRatingsTable(spark, f"{root}/current").read()
    assert _rows(table) == _rows(cleaning.current_ratings(raw).select(*table.columns))
    rejects = ratings_stream.read_quarantine(spark, f"{root}/rejects")
    assert rejects.count() == rejects.select("event_id").distinct().count()
    assert _rows(rejects) == _rows(cleaning.rejected_ratings(raw).select(*rejects.columns))


def test_day_batches_resume_after_a_stop(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    raw = read_table(spark, data_dir, "ratings")
    table = LatestRatingsTable(spark, tempfile.mkdtemp(prefix="days-"))
    first = incremental.merge_days(raw, table, days_per_job=20, max_jobs=2)
    assert first == 40
    done = table.committed()
    rest = incremental.merge_days(raw, table, days_per_job=20)
    assert rest > 0
    log = table.log().where(F.col("kind") == "delta")
    assert log.count() == log.select("batch").distinct().count() == len(done) + rest
    # Re-applying a committed day changes nothing.
    again = cleaning.valid_ratings(raw).where(incremental.day_of_arrival() == done[0])
    table.apply(again, {done[0]: None})
    assert incremental.merge_days(raw, table) == 0
    want = curation.keep_last_rating(spark, data_dir)
    assert _rows(table.read()) == _rows(want.select(*table.read().columns))


def _feed(spark, *rows):
    """Made-up ratings of 5 given as (event_id, user_id, day of May)."""
    out = spark.createDataFrame(rows, "event_id long, user_id long, day int")
    at = F.make_timestamp_ntz(F.lit(2024), F.lit(5), F.col("day"), F.lit(12), F.lit(0), F.lit(0))
    return out.select(
        "event_id", "user_id", F.lit(7).cast("long").alias("item_id"), F.lit(5).cast("long").alias("rating"),
        at.alias("timestamp"), at.alias("ingested_at"),
    )


def test_rows_that_arrive_later_for_an_applied_day_are_merged(spark):
    table = LatestRatingsTable(spark, tempfile.mkdtemp(prefix="grown-"))
    assert incremental.merge_days(_feed(spark, (1, 1, 2), (2, 2, 3)), table, days_per_job=1) == 2
    # Days 1 and 2 are older than the compacted rows; day 2 has grown.
    grown = _feed(spark, (1, 1, 2), (2, 2, 3), (3, 3, 2), (4, 4, 1), (5, 1, 1))
    assert incremental.merge_days(grown, table, days_per_job=1) == 2
    assert {r.user_id: r.event_id for r in table.read().collect()} == {1: 1, 2: 2, 3: 3, 4: 4}


def test_a_failed_write_or_compaction_loses_nothing(spark):
    table = LatestRatingsTable(spark, tempfile.mkdtemp(prefix="crash-"))
    table.apply(_feed(spark, (1, 1, 1)), {0: None})
    table.apply(_feed(spark, (2, 2, 2)), {1: None})
    table._write(table.read())  # a compaction that stopped before its log entry
    table.compact()
    table.apply(_feed(spark, (2, 2, 2)), {1: None})  # a batch replayed after it was merged
    table.compact()
    assert sorted(r.event_id for r in table.read().collect()) == [1, 2]


def test_an_unreadable_log_is_an_error(spark):
    root = tempfile.mkdtemp(prefix="log-")
    os.mkdir(f"{root}/_log")
    with open(f"{root}/_log/part-0.parquet", "w") as fh:
        fh.write("not a Parquet file, made up for this test")
    with pytest.raises(Exception, match="part-0"):
        LatestRatingsTable(spark, root).read()


def test_ingest_rerun_replaces_output(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="ingest-")
    for _ in range(2):
        curation.ingest_ratings_job(
            spark, f"{data_dir}/ratings.parquet", f"{out}/ratings", f"{out}/rejects"
        )
    kept = spark.read.parquet(f"{out}/ratings")
    rejected = spark.read.parquet(f"{out}/rejects")
    raw = read_table(spark, data_dir, "ratings")
    assert kept.count() == kept.select("event_id").distinct().count()
    events = raw.select("event_id").distinct().count()
    assert kept.count() + rejected.count() == events
    assert kept.join(rejected, "event_id", "left_semi").count() == 0


def test_declared_schema_rejects_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="schema-")
    spark.createDataFrame([(1, "t")], "item_id long, title string").write.parquet(f"{folder}/c")
    with pytest.raises(ValueError):
        curation.ingest_catalog_job(spark, f"{folder}/c", f"{folder}/out")
    assert schemas.ITEM_CATALOG.fieldNames()[0] == "item_id"


def test_replayed_requests_count_once_across_a_restart(spark):
    root = tempfile.mkdtemp(prefix="health-")
    rows = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "request_id long, hour int")
    at = F.make_timestamp_ntz(F.lit(2024), F.lit(3), F.lit(31), F.col("hour"), F.lit(59), F.lit(59))
    rows = rows.select("request_id", at.alias("requested_at"))
    for name, ids in (("a", [1, 2]), ("b", [2, 3])):
        rows.where(F.col("request_id").isin(ids)).write.parquet(f"{root}/in/{name}")
        health.start_request_counts(
            spark, f"{root}/in", rows.schema, lambda df: df.withColumn("status", F.lit("ok")),
            f"{root}/out", f"{root}/checkpoint",
        ).awaitTermination()
    got = health.read_request_counts(spark, {"x": f"{root}/out"}).collect()
    assert {(r.hour.hour, r.hour.minute): r.n_requests for r in got} == {(1, 0): 2, (2, 0): 1}
