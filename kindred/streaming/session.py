"""Starting streaming queries with state sized for the cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_state_partitions(spark: SparkSession, writer: DataStreamWriter,
                                partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with ``partitions`` shuffle and state partitions.

    A stream fixes its state partition count in its checkpoint the first time
    it starts, from the session's shuffle partition count; each micro-batch
    then runs that many stateful tasks.  The default is the cluster's core
    count.  State is kept in RocksDB, so it may outgrow executor memory.  The
    session's own settings are restored once the query has started (the query
    keeps a copy of the configuration it started with).
    """
    wanted = partitions or spark.sparkContext.defaultParallelism
    before = {name: spark.conf.get(name) for name in (SHUFFLE_PARTITIONS, STATE_STORE)}
    spark.conf.set(SHUFFLE_PARTITIONS, str(wanted))
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
