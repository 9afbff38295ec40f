"""Corpus jobs over a folder of tables, each ``job(spark, data_dir) -> DataFrame``.

Every job runs an operator of this package over its whole table and reports the
result per row, with digests in place of long texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.decontamination import find_benchmark_passages
from kindred.llm.exact_copies import find_exact_copies
from kindred.llm.fill_in_middle import rearranged_digests
from kindred.llm.hot_groups import with_group_values
from kindred.llm.main_text import extract_main_text
from kindred.llm.packing import pack_documents
from kindred.llm.quality_rules import fit_quality_model, judge_quality
from kindred.llm.repeated_passages import remove_repeated_passages
from kindred.llm.resampling import resample
from kindred.llm.secrets import scan_secrets
from kindred.llm.simhash import near_duplicates
from kindred.llm.suffix_tree_lm import score_documents
from kindred.llm.vector_codes import compress_vectors
from kindred.sources.workspace import cut_lineage

RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def packed_corpus(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), rank_file(tokenizers))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_main_text(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in every document, encoded ones included."""
    found = scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(column: str) -> Column:
        return F.concat_ws(",", F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed("base_secrets"), 256).alias("base_sha256"), listed("secrets").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document of its near-duplicate group."""
    groups = near_duplicates(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn because they read like those labelled as good."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")).withColumn(
        "kept", F.lit(True)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what stays."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items every document quotes, and how many of its words are quotes."""
    found = find_benchmark_passages(
        _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark")
    )
    items = F.array_sort(F.transform("hit_items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts and the verdict for every document."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(documents, _table(spark, data_dir, "labels"))
    return judge_quality(documents, model).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability by a model that has not seen one in seven of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scores = score_documents(documents, ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector's code, its error, the error of all vectors with its label, and a digest of the codebooks."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, books = compress_vectors(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    rows = cut_lineage(coded.select("row.vec_id", "row.label", code.alias("code"), "error"))
    labels = cut_lineage(rows.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")))
    found = with_group_values(rows, labels, "label", "n")
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    return find_exact_copies(_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, and digests of the result and of the text restored from it."""
    return rearranged_digests(_table(spark, data_dir, "documents"))
