"""Selection of documents that read like a target set, by importance resampling.

Two generative models over hashed words and word pairs are counted: one for the
target texts and one for the whole corpus.  The ratio of a document's probability
under both is its importance; adding Gumbel noise to the logarithm and taking the
largest sums draws documents without replacement, with probability in proportion
to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from kindred.llm.arrow import add_columns, text_bytes
from kindred.llm.words import lower_words
from kindred.operators.indexing import global_positions

BUCKETS = 1 << 17
SMOOTHING = 0.1


def hashed_ngrams(text: bytes) -> np.ndarray:
    """The bucket of every word and word pair of the text."""
    words = np.fromiter(map(crc32, lower_words(text)), np.int64)
    pairs = (words[:-1] * 31 + words[1:]) * 2_654_435_761 & 0xFFFFFFFF
    return np.concatenate([words, pairs]) % BUCKETS


def _count_buckets(documents: DataFrame) -> np.ndarray:
    """How often each bucket occurs in ``documents`` (text, target): all texts, and target texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, target in zip(text_bytes(batch.column("text")), batch.column("target").to_pylist(), strict=True):
                found = np.bincount(hashed_ngrams(text))
                counts[0, : len(found)] += found
                if target:
                    counts[1, : len(found)] += found
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "raw", "target"]
        )

    rows = (
        documents.select("text", "target")
        .mapInArrow(run, "bucket long, raw long, target long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()  # one row per bucket at most
    )
    counts = np.zeros((2, BUCKETS))
    counts[:, rows["bucket"].to_numpy(int)] = rows[["raw", "target"]].to_numpy(float).T
    return counts


def resample(documents: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The documents drawn: doc_id, ``log_weight`` (log ratio of the text's probabilities) and the noisy ``sample_key``.

    The target set is all documents labelled as good and not toxic, and the
    sample is as large a part of the corpus as the target set is of the labelled
    documents.  A null or empty text has weight 0.  Noise depends on id, text and
    ``seed`` alone, so a rerun draws the same rows; repeated rows are drawn together
    as far as the sample's size allows.  Without labels the sample is empty.
    """
    good = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        (F.coalesce(F.min("quality"), F.lit(0)) > F.coalesce(F.max("toxic"), F.lit(0))).alias("target")
    )
    share = good.agg(F.avg(F.col("target").cast("int"))).first()[0] or 0.0
    # Labels grow with the corpus, so they are never broadcast.
    marked = documents.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left")
    raw, target = _count_buckets(marked)
    ratio = np.log((target + SMOOTHING) / (target.sum() + SMOOTHING * BUCKETS))
    ratio -= np.log((raw + SMOOTHING) / (raw.sum() + SMOOTHING * BUCKETS))
    shared = documents.sparkSession.sparkContext.broadcast(ratio)

    def make():
        def weigh(batch: pa.RecordBatch) -> list:
            weights = []
            for text in text_bytes(batch.column("text")):
                found = hashed_ngrams(text)
                weights.append(float(shared.value[found].sum()))
            return [weights]

        return weigh

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = add_columns(
        documents.select(F.col("doc_id").cast("long"), "text", (-F.log(-F.log(uniform))).alias("noise")),
        [StructField("log_weight", DoubleType())], make,
    ).select("doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("sample_key"))
    ranked = global_positions(weighed, [F.desc("sample_key"), F.asc("doc_id")], "place")
    size = round(share * documents.count())
    return ranked.where(F.col("place") < size).drop("place")
