"""Exact de-duplication of texts that no frequent text can slow down.

Equal texts are combined three times, each time by the whole text and not by its
digest alone:

* each task combines the copies among its own rows, before anything is sent;
* what remains of a text in all tasks is dealt to ``SALTS`` groups by task, and
  each group combines its share;
* the groups' results are combined into one.

So a text that makes up a third of the corpus reaches a single task ``SALTS``
times at most.  Documents then learn the result for their text by its digest.
Should two different texts ever have one digest, the texts themselves take the
digests' place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.hot_groups import with_group_values
from kindred.sources.workspace import cut_lineage

SALTS = 256
#: ASCII white space, which doesn't count when texts are compared.
IGNORED = " \t\n\v\f\r"


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def find_exact_copies(documents: DataFrame, digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """Which of several equal documents stays, for every row of ``documents``.

    Texts are equal if they are so without ASCII white space; null counts as
    empty.  Of equal texts the one with the most characters stays, then the one
    with the smallest doc_id; null ids come last.  Among rows that repeat both,
    one stays.  Returns doc_id, keep_id (the doc_id of the row that stays),
    group_size, kept and digest (of the text without white space); other columns
    are ignored, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, IGNORED, "")
    rank = F.struct((-F.length(text)).alias("length"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    rows = documents.select(digest(bare).alias("digest"), bare.alias("bare"), rank.alias("own"))

    salted = rows.groupBy("digest", (F.spark_partition_id() % SALTS).alias("salt"), "bare").agg(
        F.min("own").alias("best"), F.count("*").alias("group_size")
    )
    texts = salted.groupBy("digest", "bare").agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
    groups = cut_lineage(texts.select("digest", "best", "group_size"))
    if not groups.groupBy("digest").count().where("count > 1").isEmpty():
        by_text = find_exact_copies(documents, digest=lambda bare: bare)
        return by_text.withColumn("digest", digest(F.col("digest")))

    # Stored with its row numbers, which another scan could deal out differently.
    named = cut_lineage(rows.select("digest", "own", F.monotonically_increasing_id().alias("row")))
    first = named.groupBy("digest").agg(F.min(F.struct("own", "row"))["row"].alias("best_row"))
    groups = cut_lineage(groups.join(first, "digest"))
    return with_group_values(named, groups, "digest", "group_size").select(
        F.col("own.doc_id").alias("doc_id"), F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best_row")).alias("kept"), "digest",
    )
