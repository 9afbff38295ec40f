"""Declared schemas of the input tables.

Jobs read with these schemas instead of trusting file footers, so a missing
or retyped column fails the job at the start rather than deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

ITEM_CATALOG = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("history", T.ArrayType(T.LongType())),
        T.StructField("k", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

ROUTED_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("num_recommendations", T.IntegerType()),
        T.StructField("use_content_based", T.BooleanType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

USER_FACTORS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

ITEM_FACTORS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

MODEL_VERSIONS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("min_df", T.IntegerType()),
        T.StructField("max_features", T.IntegerType()),
    ]
)

BY_NAME = {
    "ratings": RATINGS,
    "item_catalog": ITEM_CATALOG,
    "api_requests": API_REQUESTS,
    "routed_requests": ROUTED_REQUESTS,
    "user_factors": USER_FACTORS,
    "item_factors": ITEM_FACTORS,
    "model_versions": MODEL_VERSIONS,
}
