"""Looking up each row's group when a few groups may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with at least this part of all rows are broadcast: 10,000 at most.
HOT_SHARE = 1e-4


def with_group_values(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``groups`` has for their ``key``; null equals null.

    ``size`` counts each group's rows.  Large groups meet their rows by broadcast,
    which leaves none of them to a single task; all others meet theirs by a
    shuffle in which no key has more than ``HOT_SHARE`` of the rows.  Both inputs
    are read several times, so they should be stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    groups = groups.withColumnRenamed(key, "_group")
    hot = F.broadcast(groups.where(F.col(size) >= HOT_SHARE * total))
    same = rows[key].eqNullSafe(F.col("_group"))
    others = rows.join(hot.select("_group"), same, "left_anti").join(groups.where(F.col(size) < HOT_SHARE * total), same)
    return rows.join(hot, same).union(others).drop("_group")
