"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from kindred.llm.arrow import add_columns, text_bytes
from kindred.llm.components import connected_components
from kindred.llm.hamming import linked_fingerprints
from kindred.llm.words import lower_words
from kindred.sources.workspace import cut_lineage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text: each bit by majority over its shingles' hashes.

    Shingles repeat as often as they occur.  A text of fewer words is one shingle;
    one without words has fingerprint 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist(), strict=False)),
        np.uint64, len(words) - last,
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(majority.view(np.int64)[0])


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that links reach, the document
    itself included.  A null or empty text has fingerprint 0 and is linked like
    any other; equal fingerprints are one node of the join, so groups of copies
    cost nothing extra.  A null id never represents a group unless all are null.
    Other columns of ``documents`` are ignored; an empty table gives no rows.
    """

    def make():
        return lambda batch: [[simhash(t, shingle_words) for t in text_bytes(batch.column("text"))]]

    rows = documents.select(F.col(id_column).alias("id"), "text")
    prints = cut_lineage(
        add_columns(rows, [StructField("fingerprint", LongType())], make).select("id", "fingerprint")
    )
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    grouped = distinct.join(links, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )
