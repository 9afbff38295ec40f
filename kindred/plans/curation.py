"""Rating-feed curation jobs: de-duplication, validation, quarantine, reports.

``ingest_ratings`` and ``ingest_catalog`` are also command-line jobs::

    spark-submit -m kindred.plans.curation ratings --input s3a://bucket/raw/ratings \\
        --output s3a://bucket/curated/ratings --rejects s3a://bucket/curated/rating_rejects
    spark-submit -m kindred.plans.curation catalog --input ... --output ...

Outputs are written with ``overwrite``, so a rerun replaces them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators import cleaning, hybrid
from kindred.plans import sql_fragments as Q
from kindred.plans.inputs import Inputs
from kindred.sources import schemas
from kindred.sources.tables import read_declared, table_path
from kindred.sources.workspace import work_dir


def drop_replayed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with replayed deliveries removed, invalid rows kept."""
    return cleaning.drop_replays(Inputs(spark, data_dir).tables.ratings)


def keep_last_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings: the latest valid rating of each (user, item)."""
    return Inputs(spark, data_dir).current.select(*cleaning.CURRENT_COLUMNS)


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, item_id, n_events): distinct valid events per pair."""
    return cleaning.interaction_counts(Inputs(spark, data_dir).tables.ratings)


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of dataset sizes: raw, distinct and valid events, pairs, users, items, corpus."""
    t = Inputs(spark, data_dir).tables
    return cleaning.dataset_counts(t.ratings, t.item_catalog)


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact valid rows and approximate distinct users, items and pairs."""
    return cleaning.approx_dataset_counts(Inputs(spark, data_dir).tables.ratings)


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(check, n_rows) for every defect check of the feed."""
    t = Inputs(spark, data_dir).tables
    return cleaning.quality_report(t.ratings, t.item_catalog)


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, history, n_items): each user's currently rated items, sorted."""
    current = Inputs(spark, data_dir).current
    return current.groupBy("user_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("history")
    ).select("user_id", "history", F.size("history").alias("n_items"))


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rank, item_id, n_ratings): the ten most rated items."""
    return hybrid.popular_top(Inputs(spark, data_dir).current, 10)


def ingest_ratings_job(spark: SparkSession, input_path: str, output_path: str,
                       rejects_path: str) -> None:
    """Curate a raw rating feed: valid rows once per event, invalid rows quarantined.

    Every event lands in exactly one of the two outputs; both are replaced on rerun.
    """
    raw = read_declared(spark, input_path, schemas.RATINGS)
    cleaning.curated_ratings(raw).write.mode("overwrite").parquet(output_path)
    cleaning.rejected_ratings(raw).write.mode("overwrite").parquet(rejects_path)


def ingest_catalog_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the catalog unchanged as the curated catalog; null item ids are refused."""
    catalog = read_declared(spark, input_path, schemas.ITEM_CATALOG)
    checked = catalog.withColumn(
        "item_id",
        F.when(F.col("item_id").isNotNull(), F.col("item_id")).otherwise(
            F.raise_error(F.lit("item_catalog row with a null item_id"))
        ),
    )
    checked.select("item_id", "title", "description", "genres").write.mode(
        "overwrite"
    ).parquet(output_path)


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rating ingest job on a folder's feed and return the curated table."""
    out = work_dir(spark, "ingest_ratings")
    ingest_ratings_job(
        spark, table_path(data_dir, "ratings"), f"{out}/ratings", f"{out}/rating_rejects"
    )
    return spark.read.parquet(f"{out}/ratings")


def rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rating ingest job and return its quarantine table."""
    out = work_dir(spark, "rating_rejects")
    ingest_ratings_job(
        spark, table_path(data_dir, "ratings"), f"{out}/ratings", f"{out}/rating_rejects"
    )
    return spark.read.parquet(f"{out}/rating_rejects")


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog ingest job on a folder's catalog and return the curated table."""
    out = work_dir(spark, "ingest_catalog")
    ingest_catalog_job(spark, table_path(data_dir, "item_catalog"), out)
    return spark.read.parquet(out)


def compare_tables(written: DataFrame, read: DataFrame, part: str) -> DataFrame:
    """(part, rows_written, rows_read, values_read, rows_lost, rows_added) of two tables with equal columns.

    A row is lost or added if the other table has no equal row in the same part;
    null equals only null.
    """
    columns = [c for c in written.columns if c != part]
    values = sum((F.col(f"`{c}`").isNotNull().cast("long") for c in columns), F.lit(0))
    sides = written.withColumns({"_w": F.lit(1), "_r": F.lit(0)}).unionByName(
        read.withColumns({"_w": F.lit(0), "_r": F.lit(1)})
    )
    rows = sides.groupBy(part, *columns).agg(F.sum("_w").alias("_w"), F.sum("_r").alias("_r"))
    return rows.groupBy(F.col(part).alias("part")).agg(
        F.sum("_w").alias("rows_written"),
        F.sum("_r").alias("rows_read"),
        F.sum(F.col("_r") * values).alias("values_read"),
        F.sum(F.when(F.col("_r") == 0, F.col("_w")).otherwise(0)).alias("rows_lost"),
        F.sum(F.when(F.col("_w") == 0, F.col("_r")).otherwise(0)).alias("rows_added"),
    )


def roundtrip_job(spark: SparkSession, ratings_path: str, catalog_path: str, output_path: str) -> DataFrame:
    """Write the curated ratings by ingestion day and the catalog, and compare both with what is read back."""
    day = F.col("ingested_at").cast("date").cast("string")
    ratings = cleaning.curated_ratings(read_declared(spark, ratings_path, schemas.RATINGS)).withColumn("day", day)
    # Ranges keep a day in few files and split a day that is large.
    ratings.repartitionByRange("day", "event_id").write.mode("overwrite").partitionBy("day").parquet(
        f"{output_path}/ratings"
    )
    ingest_catalog_job(spark, catalog_path, f"{output_path}/item_catalog")
    stored = read_declared(spark, f"{output_path}/ratings", schemas.RATINGS)
    stored_catalog = read_declared(spark, f"{output_path}/item_catalog", schemas.ITEM_CATALOG)
    catalog = read_declared(spark, catalog_path, schemas.ITEM_CATALOG)
    whole = F.lit("all")
    by_day = compare_tables(ratings, stored.withColumn("day", F.col("day").cast("string")), "day")
    at_once = compare_tables(catalog.withColumn("day", whole), stored_catalog.withColumn("day", whole), "day")
    return by_day.select(F.lit("ratings").alias("table_name"), "*").unionByName(
        at_once.select(F.lit("item_catalog").alias("table_name"), "*")
    )


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove for a folder's ratings and catalog that storing them changes no row and no value."""
    return roundtrip_job(
        spark, table_path(data_dir, "ratings"), table_path(data_dir, "item_catalog"),
        work_dir(spark, "table_roundtrip"),
    )


# DuckDB statements of what these jobs return, over views named after the input tables.
REPLAY_FREE_RATINGS_SQL = """
SELECT DISTINCT ON (event_id) event_id, user_id, item_id, rating, "timestamp", ingested_at
FROM ratings ORDER BY event_id"""

CURRENT_RATINGS_SQL = Q.cte(Q.VALID, Q.CURRENT) + "SELECT * FROM current_ratings"

CURATED_RATINGS_SQL = Q.cte(Q.VALID) + """
SELECT DISTINCT ON (event_id) event_id, user_id, item_id, rating, "timestamp", ingested_at
FROM valid ORDER BY event_id"""

REJECTED_RATINGS_SQL = """
SELECT DISTINCT ON (event_id) event_id, user_id, item_id, rating, "timestamp", ingested_at,
  CASE WHEN user_id IS NULL THEN 'missing_user'
       WHEN item_id IS NULL THEN 'missing_item'
       WHEN rating IS NULL THEN 'missing_rating'
       WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
       WHEN "timestamp" IS NULL THEN 'missing_timestamp' END AS reason
FROM ratings
WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR "timestamp" IS NULL
   OR rating NOT BETWEEN 1 AND 5
ORDER BY event_id"""

CATALOG_AS_READ_SQL = "SELECT item_id, title, description, genres FROM item_catalog"

INTERACTION_COUNTS_SQL = Q.cte(Q.VALID) + """
SELECT user_id, item_id, count(DISTINCT event_id) AS n_events FROM valid GROUP BY user_id, item_id"""

DATASET_COUNTS_SQL = Q.cte(Q.VALID) + """
SELECT
  (SELECT count(*) FROM ratings) AS raw_rows,
  (SELECT count(DISTINCT event_id) FROM ratings) AS distinct_events,
  (SELECT count(DISTINCT event_id) FROM valid) AS valid_events,
  (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM valid)) AS current_rows,
  (SELECT count(DISTINCT user_id) FROM valid) AS users,
  (SELECT count(DISTINCT item_id) FROM valid) AS items,
  (SELECT count(*) FROM item_catalog WHERE item_id IN (SELECT item_id FROM valid)) AS corpus_items"""

QUALITY_REPORT_SQL = Q.cte(
    """events AS (SELECT DISTINCT ON (event_id) * FROM ratings ORDER BY event_id)""",
    """ok AS (SELECT * FROM events WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND rating IS NOT NULL AND "timestamp" IS NOT NULL AND rating BETWEEN 1 AND 5)""",
) + """
SELECT 'replayed' AS "check", (SELECT count(*) FROM ratings) - (SELECT count(*) FROM events) AS n_rows
UNION ALL SELECT 'missing_user', count(*) FILTER (WHERE user_id IS NULL) FROM events
UNION ALL SELECT 'missing_item', count(*) FILTER (WHERE item_id IS NULL) FROM events
UNION ALL SELECT 'missing_rating', count(*) FILTER (WHERE rating IS NULL) FROM events
UNION ALL SELECT 'missing_timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM events
UNION ALL SELECT 'rating_out_of_range',
  count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) FROM events
UNION ALL SELECT 'late',
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us("timestamp") > 86400000000) FROM ok
UNION ALL SELECT 'unknown_item',
  count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM item_catalog)) FROM ok
UNION ALL SELECT 'rerated', count(*) FROM ok o
  WHERE EXISTS (SELECT 1 FROM ok p WHERE p.user_id = o.user_id AND p.item_id = o.item_id
                AND p.event_id <> o.event_id)"""

USER_HISTORIES_SQL = Q.cte(Q.VALID, Q.CURRENT) + """
SELECT user_id, list_sort(list(item_id)) AS history, CAST(count(*) AS INTEGER) AS n_items
FROM current_ratings GROUP BY user_id"""

ITEM_POPULARITY_SQL = Q.cte(Q.VALID) + """
SELECT item_id, count(DISTINCT user_id) AS n_users FROM valid GROUP BY item_id"""

POPULAR_ITEMS_SQL = Q.cte(Q.VALID, Q.CURRENT) + """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, item_id) AS INTEGER) AS rank,
  item_id, n_ratings
FROM (SELECT item_id, count(*) AS n_ratings FROM current_ratings GROUP BY item_id)
ORDER BY n_ratings DESC, item_id LIMIT 10"""


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Curate the rating feed or the item catalog.")
    sub = parser.add_subparsers(dest="what", required=True)
    r = sub.add_parser("ratings")
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--rejects", required=True)
    c = sub.add_parser("catalog")
    c.add_argument("--input", required=True)
    c.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"kindred-ingest-{args.what}").getOrCreate()
    if args.what == "ratings":
        ingest_ratings_job(spark, args.input, args.output, args.rejects)
    else:
        ingest_catalog_job(spark, args.input, args.output)


if __name__ == "__main__":
    main()

