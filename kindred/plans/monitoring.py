"""Reports for watching the rating data and the published models over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.functions.ratings import MAX_RATING, MIN_RATING
from kindred.operators import cleaning
from kindred.operators import collaborative as cf
from kindred.plans import sql_fragments as Q
from kindred.plans.inputs import Inputs
from kindred.sources.workspace import work_dir

#: Distinct counts are estimated from sketches of 2^15 registers, with a standard error of 0.6%.
SKETCH_SIZE = 15


def model_drift(ratings: DataFrame, model: cf.FactorModel) -> DataFrame:
    """One row per calendar month of curated ``ratings``: how they and the model's error on them change.

    ``shift`` is how far the distribution of rating values moved since the
    previous month with ratings: 0 is not at all, 1 entirely.
    """
    # Timestamps have no time zone, so their dates don't depend on the session's.
    dated = ratings.withColumn("month", F.trunc(F.col("timestamp").cast("date"), "month"))
    shares = F.array(*(F.avg((F.col("rating") == r).cast("int")) for r in range(MIN_RATING, MAX_RATING + 1)))
    months = dated.groupBy("month").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"), shares.alias("shares")
    )
    miss = F.col("prediction") - F.col("rating")
    errors = cf.predict(dated.select("user_id", "item_id", "rating", "month"), model).groupBy("month").agg(
        F.count("*").alias("n_scored"), F.sqrt(F.avg(miss * miss)).alias("rmse"), F.avg(miss).alias("bias")
    )
    moved = F.zip_with("shares", F.lag("shares").over(Window.orderBy("month")), lambda a, b: F.abs(a - b))  # a row per month
    return months.join(errors, "month", "left").select(
        "month", "n_ratings", "mean_rating", F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "rmse", "bias",
        (F.aggregate(moved, F.lit(0.0), lambda total, x: total + x) / 2).alias("shift"),
    )


def monitor_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly error, coverage and rating distribution of a folder's published factor model."""
    inputs = Inputs(spark, data_dir)
    return model_drift(cleaning.curated_ratings(inputs.tables.ratings), inputs.published_factors)


def store_daily_audience(ratings: DataFrame, path: str) -> None:
    """Write each arrival day of raw ``ratings`` as one row of sketches to the table at ``path``.

    Days that are there already are replaced, all others stay, so every day is
    added from its own ratings alone.
    """
    days = cleaning.curated_ratings(ratings).groupBy(F.col("ingested_at").cast("date").alias("day")).agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users"),
        F.hll_sketch_agg("item_id", F.lit(SKETCH_SIZE)).alias("items"),
    )
    days.write.option("partitionOverwriteMode", "dynamic").partitionBy("day").mode("overwrite").parquet(path)


def audience_report(days: DataFrame) -> DataFrame:
    """Active users per day, week and four weeks, and users and items so far, from stored sketches."""
    # One row per day, so a single task orders them all.
    order = Window.orderBy(F.unix_date("day"))

    def distinct(sketch: str, n_days: int | None = None):
        first = Window.unboundedPreceding if n_days is None else 1 - n_days
        return F.hll_sketch_estimate(F.hll_union_agg(sketch).over(order.rangeBetween(first, 0)))

    return days.select(
        "day", "n_events", *(distinct("users", n).alias(f"users_{n}d") for n in (1, 7, 28)),
        distinct("users").alias("users_total"), distinct("items").alias("items_total"),
    )


def active_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate audience of each day on which a folder's ratings arrived, from stored daily sketches."""
    path = work_dir(spark, "active_users_by_day")
    store_daily_audience(Inputs(spark, data_dir).tables.ratings, path)
    return audience_report(spark.read.parquet(path))


# DuckDB statement of what the job returns, over views named after the input tables.
MODEL_DRIFT_SQL = Q.cte(
    Q.VALID,
    """events AS (SELECT DISTINCT ON (event_id) *, CAST(date_trunc('month', "timestamp") AS DATE) AS month
  FROM valid ORDER BY event_id)""",
    f"""scored AS (SELECT e.month, {Q.dot("u", "i")} - e.rating AS miss
  FROM events e JOIN user_factors u USING (user_id) JOIN item_factors i USING (item_id))""",
    "months AS (SELECT month, count(*) AS n, avg(rating) AS mean_rating FROM events GROUP BY month)",
    "ordered AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM months)",
    "grid AS (SELECT month, r FROM months, range(1, 6) t(r))",
    """shares AS (SELECT g.month, g.r, count(e.rating) / any_value(m.n) AS share
  FROM grid g JOIN months m USING (month) LEFT JOIN events e ON e.month = g.month AND e.rating = g.r GROUP BY g.month, g.r)""",
) + """
SELECT m.month, m.n AS n_ratings, m.mean_rating,
  (SELECT count(*) FROM scored s WHERE s.month = m.month) AS n_scored,
  (SELECT sqrt(avg(miss * miss)) FROM scored s WHERE s.month = m.month) AS rmse,
  (SELECT avg(miss) FROM scored s WHERE s.month = m.month) AS bias,
  (SELECT sum(abs(a.share - b.share)) / 2 FROM ordered o JOIN shares a ON a.month = o.month
     JOIN shares b ON b.month = o.before AND b.r = a.r WHERE o.month = m.month) AS shift
FROM months m"""
