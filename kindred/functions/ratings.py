"""Column expressions that classify raw rating rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stars a rating may carry.
MIN_RATING = 1
MAX_RATING = 5

# Reasons a raw rating is rejected, in the order they are checked.
REJECT_REASONS = (
    "missing_user",
    "missing_item",
    "missing_rating",
    "rating_out_of_range",
    "missing_timestamp",
)


def rating_in_range(rating: str = "rating") -> Column:
    return F.col(rating).between(MIN_RATING, MAX_RATING)


def is_valid() -> Column:
    """True for rows with user, item, rating and timestamp present and rating 1 to 5."""
    return (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("timestamp").isNotNull()
        & rating_in_range()
    )


def reject_reason() -> Column:
    """The first check a row fails, or null for a valid row."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("item_id").isNull(), F.lit("missing_item"))
        .when(F.col("rating").isNull(), F.lit("missing_rating"))
        .when(~rating_in_range(), F.lit("rating_out_of_range"))
        .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
    )


def arrival_order() -> Column:
    """Sort key of a rating's arrival: later ingestion wins, then the larger event id."""
    return F.struct(F.col("ingested_at"), F.col("event_id"))
