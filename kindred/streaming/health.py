"""Monitoring of the request streams: requests per hour, by whether they can be answered.

Each endpoint's request files are read as a stream.  A request_id counts once,
in the hour it was made, however often and however late it arrives.  Every
micro-batch writes its own counts, which a replay replaces; readers add them up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kindred.operators.collaborative import FactorModel
from kindred.operators.serving import check_routed
from kindred.plans.inputs import Inputs, distinct_requests
from kindred.plans.serving import check_requests
from kindred.sources import schemas
from kindred.sources.tables import table_path
from kindred.sources.workspace import cut_lineage, work_dir
from kindred.streaming.requests import request_stream
from kindred.streaming.session import start_with_state_partitions


def full_hour(column: str):
    """``column`` cut to the hour as stored, whatever the session's time zone."""
    at = F.col(column)
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(at), F.month(at), F.dayofmonth(at), F.hour(at), zero, zero)


def start_request_counts(
    spark: SparkSession,
    source: str,
    schema,
    check: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count request files by hour and by the ``status`` that ``check`` gives each request_id."""
    requests = request_stream(spark, source, schema, glob, files_per_trigger).dropDuplicates(["request_id"])

    def count(batch: DataFrame, batch_id: int) -> None:
        # Written out, as the check reads the batch more than once and its state must be read only once.
        rows = cut_lineage(batch)
        hours = rows.select("request_id", full_hour("requested_at").alias("hour"))
        counts = check(rows).select("request_id", "status").join(hours, "request_id").groupBy("hour", "status")
        counts.agg(F.count("*").alias("n_requests")).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = requests.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(spark, writer)


def read_request_counts(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """(endpoint, hour, status, n_requests) so far, from the output folder of each endpoint."""
    parts = [spark.read.parquet(path).withColumn("endpoint", F.lit(name)) for name, path in outputs.items()]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return counts.groupBy("endpoint", "hour", "status").agg(F.sum("n_requests").alias("n_requests"))


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both request files of a folder and return their hourly counts by status."""
    inputs = Inputs(spark, data_dir)
    root = work_dir(spark, "stream_request_health")
    users = cut_lineage(inputs.published_factors.users)
    factors = FactorModel(users=users, items=inputs.published_factors.items)
    corpus = cut_lineage(inputs.corpus.select("item_id"))
    endpoints = {
        "hybrid": ("api_requests", lambda rows: check_requests(distinct_requests(rows), corpus, factors)),
        "routed": ("routed_requests", lambda rows: check_routed(rows, factors)),
    }
    queries = [
        start_request_counts(
            spark, table_path(data_dir, table), schemas.BY_NAME[table], check, f"{root}/{name}", f"{root}/checkpoint-{name}"
        )
        for name, (table, check) in endpoints.items()
    ]
    for query in queries:
        query.awaitTermination()
    return read_request_counts(spark, {name: f"{root}/{name}" for name in endpoints})
