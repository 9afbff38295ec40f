"""Curation of the raw rating feed.

The feed is delivered at least once: a replayed delivery is an exact copy of an
earlier row with the same ``event_id``.  Users also re-rate items, so the
"current" rating of a (user, item) pair is the one that arrived last.

All reductions here are hash aggregations with map-side partial aggregation, so
a hot key (one item holding a tenth of all rows) is combined before the shuffle
instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions import ratings as R

RATING_COLUMNS = ["event_id", "user_id", "item_id", "rating", "timestamp", "ingested_at"]
CURRENT_COLUMNS = ["user_id", "item_id", "rating", "timestamp", "event_id", "ingested_at"]


def drop_replays(raw: DataFrame) -> DataFrame:
    """One row per ``event_id``; copies of a replayed delivery are identical."""
    return raw.dropDuplicates(["event_id"]).select(*RATING_COLUMNS)


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Rows that pass every rating check (replays still included)."""
    return raw.where(R.is_valid())


def curated_ratings(raw: DataFrame) -> DataFrame:
    """Valid rows, one per ``event_id``: the curated rating table."""
    return drop_replays(valid_ratings(raw))


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """Invalid rows, one per ``event_id``, with the first check each fails."""
    with_reason = raw.withColumn("reason", R.reject_reason())
    return (
        with_reason.where(F.col("reason").isNotNull())
        .dropDuplicates(["event_id"])
        .select(*RATING_COLUMNS, "reason")
    )


def latest_per_pair(valid: DataFrame) -> DataFrame:
    """Reduce rows to the one with the latest (ingested_at, event_id) per (user, item).

    ``max`` over a struct compares fields left to right, so this is one hash
    aggregate rather than a sort-based window over every row.
    """
    best = F.max(
        F.struct(
            F.col("ingested_at"),
            F.col("event_id"),
            F.col("rating"),
            F.col("timestamp"),
        )
    ).alias("_best")
    return valid.groupBy("user_id", "item_id").agg(best).select(
        "user_id",
        "item_id",
        F.col("_best.rating").alias("rating"),
        F.col("_best.timestamp").alias("timestamp"),
        F.col("_best.event_id").alias("event_id"),
        F.col("_best.ingested_at").alias("ingested_at"),
    )


def current_ratings(raw: DataFrame) -> DataFrame:
    """The latest valid rating of every (user, item) pair: 'current ratings'."""
    return latest_per_pair(valid_ratings(raw))


def interaction_counts(raw: DataFrame) -> DataFrame:
    """Distinct valid events per (user, item): replays once, re-ratings each time."""
    events = valid_ratings(raw).select("user_id", "item_id", "event_id").distinct()
    return events.groupBy("user_id", "item_id").agg(F.count("*").alias("n_events"))


def split_by_time(current: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """(train, test): test holds ratings with timestamp on or after ``cutoff``."""
    is_test = F.col("timestamp") >= F.lit(cutoff).cast("timestamp_ntz")
    return current.where(~is_test), current.where(is_test)


def _is_late() -> Column:
    # Both columns have no time zone, so a day is 24 hours whatever the session's zone.
    return F.expr("ingested_at - timestamp > INTERVAL '1' DAY")


def _named(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("check"), value.cast("long").alias("n"))


def _long_form(df: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of counters into (check, n) rows, nulls as 0."""
    cells = [_named(n, F.coalesce(F.col(n), F.lit(0))) for n in names]
    return df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def _wide(long: DataFrame, names: list[str]) -> DataFrame:
    """Fold (check, n) rows into one row with a column per check."""
    return long.agg(
        *[F.max(F.when(F.col("check") == n, F.col("n"))).alias(n) for n in names]
    )


QUALITY_CHECKS = [
    "replayed",
    "missing_user",
    "missing_item",
    "missing_rating",
    "missing_timestamp",
    "rating_out_of_range",
    "late",
    "unknown_item",
    "rerated",
]


def quality_report(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each kind of defect in a load of the feed, all checks present.

    'replayed' counts surplus rows; every other check counts distinct events,
    and one event may count under several checks.
    """
    events = drop_replays(raw)
    per_event = events.agg(
        F.sum(F.col("user_id").isNull().cast("long")).alias("missing_user"),
        F.sum(F.col("item_id").isNull().cast("long")).alias("missing_item"),
        F.sum(F.col("rating").isNull().cast("long")).alias("missing_rating"),
        F.sum(F.col("timestamp").isNull().cast("long")).alias("missing_timestamp"),
        F.sum((F.col("rating").isNotNull() & ~R.rating_in_range()).cast("long")).alias(
            "rating_out_of_range"
        ),
        F.sum((R.is_valid() & _is_late()).cast("long")).alias("late"),
    )
    totals = raw.agg(
        F.count("*").alias("_rows"), F.count_distinct("event_id").alias("_events")
    )
    replayed = totals.select(
        F.lit("replayed").alias("check"), (F.col("_rows") - F.col("_events")).alias("n")
    )

    valid = events.where(R.is_valid())
    unknown = (
        valid.join(catalog.select("item_id"), "item_id", "left_anti")
        .agg(F.count("*").alias("unknown_item"))
    )
    rerated = (
        valid.groupBy("user_id", "item_id")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .agg(F.sum("n").alias("rerated"))
    )
    report = (
        replayed.unionByName(
            _long_form(
                per_event,
                [
                    "missing_user",
                    "missing_item",
                    "missing_rating",
                    "missing_timestamp",
                    "rating_out_of_range",
                    "late",
                ],
            )
        )
        .unionByName(_long_form(unknown, ["unknown_item"]))
        .unionByName(_long_form(rerated, ["rerated"]))
    )
    return report.select("check", F.col("n").alias("n_rows"))


DATASET_COUNTS = [
    "raw_rows",
    "distinct_events",
    "valid_events",
    "current_rows",
    "users",
    "items",
    "corpus_items",
]


def dataset_counts(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """The sizes a training job logs: raw, valid and current rows, users, items, corpus.

    Each size is its own aggregate over de-duplicated keys; the one-row results
    are stacked as (check, n) rows and folded into a single row.
    """
    events = drop_replays(raw)
    valid = events.where(R.is_valid())
    pairs = valid.groupBy("user_id", "item_id").agg(F.count("*").alias("_n"))
    item_ids = pairs.select("item_id").distinct()
    parts = [
        _long_form(raw.agg(F.count("*").alias("raw_rows")), ["raw_rows"]),
        _long_form(events.agg(F.count("*").alias("distinct_events")), ["distinct_events"]),
        _long_form(valid.agg(F.count("*").alias("valid_events")), ["valid_events"]),
        _long_form(pairs.agg(F.count("*").alias("current_rows")), ["current_rows"]),
        _long_form(pairs.select("user_id").distinct().agg(F.count("*").alias("users")), ["users"]),
        _long_form(item_ids.agg(F.count("*").alias("items")), ["items"]),
        _long_form(
            catalog.select("item_id")
            .join(item_ids, "item_id", "left_semi")
            .agg(F.count("*").alias("corpus_items")),
            ["corpus_items"],
        ),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return _wide(stacked, DATASET_COUNTS)


def approx_dataset_counts(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact valid rows and HyperLogLog++ estimates of distinct users, items and pairs."""
    valid = valid_ratings(raw)
    pair = F.xxhash64("user_id", "item_id")
    return valid.agg(
        F.count("*").alias("valid_rows"),
        F.approx_count_distinct("user_id", relative_sd).alias("users"),
        F.approx_count_distinct("item_id", relative_sd).alias("items"),
        F.approx_count_distinct(pair, relative_sd).alias("pairs"),
    )
