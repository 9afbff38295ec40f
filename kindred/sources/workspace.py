"""Shared work folders for written tables and checkpoints.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system or object store
reachable by every executor).  On a cluster that setting must be present; only
a local-mode session without it gets a fresh private folder, which is what
tests and single-machine runs use.

Intermediate tables are remembered until ``remove_work_tables`` deletes them,
which a job does once its results are written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_private_roots: dict[str, str] = {}
_written: dict[str, list[str]] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if missing in local mode."""
    context = spark.sparkContext
    app = context.applicationId
    root = spark.conf.get(CHECKPOINT_CONF, None) or _private_roots.get(app)
    if not root:
        root = context.getCheckpointDir()
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; a cluster job cannot "
                "write its work tables to a machine-local folder"
            )
        root = tempfile.mkdtemp(prefix="kindred-checkpoints-")
    _private_roots[app] = root
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared root."""
    return f"{checkpoint_root(spark)}/kindred/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "cut") -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    The plan runs once; later readers start from the written files, so a lost
    executor costs a re-read rather than a recomputation of the whole chain.
    Columns computed before the write (partition ids, positions) are stored
    as data and stay consistent for every later pass.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    _written.setdefault(spark.sparkContext.applicationId, []).append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_work_tables(spark: SparkSession, keep: int = 0) -> None:
    """Delete the tables ``cut_lineage`` wrote in this session after the first ``keep``.

    Call it when nothing reads them any more: after a job's results are written,
    or with an earlier ``work_table_count`` to drop the tables of one step.
    """
    tables = _written.get(spark.sparkContext.applicationId, [])
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    while len(tables) > keep:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables.pop())
        path.getFileSystem(hadoop).delete(path, True)


def work_table_count(spark: SparkSession) -> int:
    """How many tables ``cut_lineage`` has written in this session and not deleted."""
    return len(_written.get(spark.sparkContext.applicationId, []))


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """``df`` dealt round-robin over ``minimum`` partitions (default: the cluster's cores).

    For CPU-heavy per-row work (regular expressions, Python kernels) on inputs
    that arrive in few files, so that every core has work.
    """
    return df.repartition(minimum or df.sparkSession.sparkContext.defaultParallelism)
