"""Joins that stay balanced when a few keys hold a large share of the rows.

``salted_join`` joins a large, skewed table to a smaller table on one key.
Keys holding more rows than an average partition are "hot": their rows on the
large side are spread over several salt values and their rows on the small
side are copied once per salt value.  Only hot keys are copied, and there can
be at most as many hot keys as partitions, so the hot-key table is small by
construction and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_kindred_salt"
_SPLITS = "_kindred_splits"


def salted_join(big: DataFrame, small: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``key``, with hot keys split.

    ``spread_by`` is a column of ``big`` whose hash picks the salt of a row
    (for example the user or request id), so one hot key's rows are spread
    over ``splits`` partitions.  The partition count is the session's shuffle
    partition count, capped at four per core, and fixed so that the expansion
    after the join is spread too.
    """
    spark = big.sparkSession
    cores = spark.sparkContext.defaultParallelism
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * cores))
    per_key = big.groupBy(key).agg(F.count("*").alias("_rows"))
    average = big.agg(F.count("*")).scalar() / F.lit(parts)
    hot = per_key.where(F.col("_rows") > average).select(
        key,
        F.least(F.ceil(F.col("_rows") / average), F.lit(parts)).cast("int").alias(_SPLITS),
    )
    # At most `parts` keys can each exceed 1/parts of all rows.
    hot = F.broadcast(hot)
    big_salted = big.join(hot, key, "left").withColumn(
        _SALT,
        F.when(
            F.col(_SPLITS).isNotNull(),
            F.pmod(F.xxhash64(F.col(spread_by)), F.col(_SPLITS)),
        ).otherwise(F.lit(0)).cast("int"),
    ).drop(_SPLITS)
    small_salted = small.join(hot, key, "left").withColumn(
        _SALT,
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SPLITS), F.lit(1)) - 1)),
    ).drop(_SPLITS)
    return (
        big_salted.repartition(parts, key, _SALT)
        .join(small_salted.repartition(parts, key, _SALT), [key, _SALT])
        .drop(_SALT)
    )
