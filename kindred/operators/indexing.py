"""Dense 0-based indices for ids, most frequent first.

A global ``row_number`` would pull every id into one task, and a label list on
the driver does not scale either.  Instead the ids are range-partitioned by the
sort key, each partition is numbered locally, and partition offsets (one small
row per partition) are added back: the same idea as ``zipWithIndex``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.sources.workspace import cut_lineage

_PID = "_kindred_pid"
_POS = "_kindred_pos"


def global_positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``, numbered in parallel.

    ``order`` must be a total order (ties broken by a unique key) for the
    numbering to be deterministic.
    """
    ordered = (
        df.orderBy(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    # Pin the range partitioning so both passes below see the same rows.
    ordered = cut_lineage(ordered)
    sizes = ordered.groupBy(_PID).agg(F.count("*").alias("_n"))
    # One row per partition: a window without partitioning is bounded here.
    offsets = sizes.select(
        _PID,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col("_offset") + local))
        .drop(_PID, _POS, "_offset")
    )


def fit_index(current: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """Index the distinct values of ``id_col`` by number of rows, then id as text.

    Returns (id, index int, n_ratings).  Ties in count compare ids as decimal
    text, so 10 precedes 2.
    """
    counts = current.groupBy(id_col).agg(F.count("*").alias("n_ratings"))
    numbered = global_positions(
        counts,
        [F.col("n_ratings").desc(), F.col(id_col).cast("string").asc()],
        index_col,
    )
    return numbered.select(
        id_col, F.col(index_col).cast("int").alias(index_col), "n_ratings"
    )


def encode_triples(current: DataFrame, user_map: DataFrame, item_map: DataFrame) -> DataFrame:
    """(user_index, item_index, rating as float) for every rating with both ids mapped."""
    return (
        current.join(user_map.select("user_id", "user_index"), "user_id")
        .join(item_map.select("item_id", "item_index"), "item_id")
        .select("user_index", "item_index", F.col("rating").cast("float").alias("rating"))
    )
