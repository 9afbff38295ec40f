"""Day-by-day upserts of valid ratings into the current-ratings table.

Valid rows are grouped into batches by the calendar day of ``ingested_at``
and applied in day order.  The table's commit log records every applied day with
a digest of its rows, so a restarted run resumes after the last applied day, and
a day is applied again only if rows have arrived for it since.  Pending days are
written a block at a time, which keeps a long backlog from turning into hundreds
of tiny jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators.cleaning import valid_ratings
from kindred.sources.tables import read_table
from kindred.sources.upsert import LatestRatingsTable
from kindred.sources.workspace import work_dir


def day_of_arrival():
    """Batch id of a row: the calendar day of ingested_at as yyyymmdd."""
    return F.date_format(F.col("ingested_at"), "yyyyMMdd").cast("long")


def pending_days(valid: DataFrame, table: LatestRatingsTable) -> dict[int, int]:
    """Days whose rows the table has not applied as they are now, ascending, each with its digest."""
    digest = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("event_id", "ingested_at")))
    days = valid.groupBy(day_of_arrival().alias("batch")).agg(digest.alias("digest"))
    done = table.log().where("kind = 'delta'").select("batch", "digest")
    return dict(sorted(tuple(day) for day in days.join(done, ["batch", "digest"], "left_anti").collect()))


def merge_days(
    raw: DataFrame,
    table: LatestRatingsTable,
    days_per_job: int = 92,
    compact_every: int = 2,
    max_jobs: int | None = None,
) -> int:
    """Apply every pending day of ``raw`` to ``table`` in day order; returns days applied.

    ``max_jobs`` stops after that many blocks, as an interrupted run would.
    """
    valid = valid_ratings(raw)
    pending = pending_days(valid, table)
    todo = list(pending)
    applied = 0
    for n, start in enumerate(range(0, len(todo), days_per_job)):
        if max_jobs is not None and n >= max_jobs:
            break
        block = todo[start : start + days_per_job]
        table.apply(valid.where(day_of_arrival().isin(block)), {day: pending[day] for day in block})
        applied += len(block)
        if (n + 1) % compact_every == 0:
            table.compact()
    return applied


def merge_rating_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a folder's valid ratings day by day into a new current-ratings table."""
    table = LatestRatingsTable(spark, work_dir(spark, "merge_rating_batches"))
    merge_days(read_table(spark, data_dir, "ratings"), table)
    return table.read()
