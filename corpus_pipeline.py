"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, data folder) and returns a DataFrame, which
is written as Parquet and read again as the documents of the next one.  All but
the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.decontamination import find_benchmark_passages
from kindred.llm.jobs import rank_file
from kindred.llm.packing import pack_documents
from kindred.llm.quality_rules import fit_quality_model, judge_quality
from kindred.llm.secrets import mask_secrets
from kindred.llm.simhash import near_duplicates
from kindred.sources.workspace import cut_lineage


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside one column with all others, whose names then clash with none."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("others"), "text")


def _together(df: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""

    def column(name: str) -> Column:
        return F.col("text") if name == "text" else F.col("others")[name].alias(name)

    return df.select(*(column(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject: short, repetitive, junk and toxic documents."""
    model = fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _together(judge_quality(_apart(docs), model).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    # Written once: another scan of the same files can number their rows differently.
    rows = cut_lineage(docs.select(F.struct("*").alias("document"), "text", place.alias("place")))
    groups = near_duplicates(rows, id_column="place")
    copies = groups.where(F.col("place.row") != F.col("component_id.row")).select(F.col("place.row").alias("row"))
    return rows.join(copies, F.col("place.row") == F.col("row"), "left_anti").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _together(find_benchmark_passages(_apart(docs), benchmark).where("n_hit = 0"), docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark, and count the characters of changed texts anew."""
    masked = _together(mask_secrets(_apart(docs)), docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, rank_file())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
