"""Vector expressions on array columns, evaluated inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_doubles(vec: Column) -> Column:
    return F.transform(vec, lambda x: x.cast("double"))


def dot(left: Column, right: Column) -> Column:
    """Sum of element products, taken as double and added left to right."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def rounded(score: Column, places: int = 6) -> Column:
    """Score rounded for ranking, so float noise cannot reorder tied items."""
    return F.round(score, places)
