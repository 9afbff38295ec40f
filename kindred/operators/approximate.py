"""Approximate item neighbours from locality-sensitive buckets.

A few items, picked by a hash, are landmarks.  Every item joins the buckets of the
landmarks that it resembles most, and only items that share a bucket are compared,
exactly.  The number of buckets grows with the catalog, so an item meets about as
many others whatever the catalog's size; buckets that grow too large are scored in
parts.

How many buckets an item joins is measured, not guessed: a sample of items is first
compared with the whole catalog, and items join as many buckets as it takes for the
wanted share of the sample's close pairs to meet.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions.vectors import rounded
from kindred.operators import sparse
from kindred.operators.content import indexed, most_similar
from kindred.operators.text import ContentModel
from kindred.sources.workspace import cut_lineage

#: Items per landmark; up to so many items share one bucket.
BUCKET_ITEMS = 4_096
MOST_BUCKETS = 16
#: Items that are compared with all others to learn how many buckets are needed.
SAMPLE_ITEMS = 500
CLOSE_SCORE = 0.5


def _picked(items: DataFrame, n: int, seed: int) -> DataFrame:
    return items.select("item_id").orderBy(F.xxhash64("item_id", F.lit(seed)), "item_id").limit(n)


def buckets_needed(near: DataFrame, pairs: DataFrame, recall: float) -> int:
    """How many of its nearest buckets each item must join so that ``recall`` of ``pairs`` share one.

    ``near`` holds (item_id, rank, bucket) and ``pairs`` (item_id, other).
    """
    mine = near.select("item_id", "bucket", F.col("rank").alias("own"))
    theirs = near.select(F.col("item_id").alias("other"), "bucket", "rank")
    met = pairs.join(mine, "item_id").join(theirs, ["other", "bucket"]).groupBy("item_id", "other").agg(
        F.min(F.greatest("own", "rank")).alias("needed")
    )
    total = pairs.count()
    found = 0
    for row in met.groupBy("needed").count().orderBy("needed").collect():  # MOST_BUCKETS rows at most
        found += row["count"]
        if found >= recall * total:
            return row.needed
    return MOST_BUCKETS


def _buckets(model: ContentModel, n_buckets: int, recall: float) -> DataFrame:
    """(item_id, bucket) for every item with a vector."""
    landmarks = cut_lineage(_picked(model.items, n_buckets, seed=1))
    similar = most_similar(model, model.items, landmarks, MOST_BUCKETS, itself=True).where(F.col("score") > 0)
    near = cut_lineage(similar.select("item_id", "rank", F.col("other").alias("bucket")))
    sample = cut_lineage(_picked(model.items, SAMPLE_ITEMS, seed=2))
    close = most_similar(model, sample, model.items, 10).where(F.col("score") >= CLOSE_SCORE)
    needed = buckets_needed(near, cut_lineage(close.select("item_id", "other")), recall)
    return near.where(F.col("rank") <= needed).select("item_id", "bucket")


def approx_item_neighbours(model: ContentModel, k: int = 10, recall: float = 0.95) -> DataFrame:
    """(item_id, rank, neighbour_id, score): each item's ``k`` most similar items among those that share a bucket with it.

    ``recall`` is the part of the pairs with a score of ``CLOSE_SCORE`` or more
    that should be found.  Scores are exact.  Items without a common term are not
    listed, so lists may be short.  Catalogs that fit one bucket get exact lists.
    """
    packed = cut_lineage(
        sparse.pack(indexed(model.vectors, model.vocabulary, "item_id", "item_id"), "item_id").join(model.items, "item_id")
    )
    n_buckets = math.ceil(packed.count() / BUCKET_ITEMS)
    members = packed.select("item_id", F.lit(0).cast("long").alias("bucket"))
    if n_buckets > 1:
        members = cut_lineage(_buckets(model, n_buckets, recall))
    parts = members.groupBy("bucket").agg(F.ceil(F.count("*") / (2 * BUCKET_ITEMS)).cast("int").alias("parts"))
    placed = members.join(parts, "bucket").join(packed, "item_id")
    part = F.pmod(F.xxhash64("item_id"), F.col("parts")).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tasks = min(max(n_buckets, members.sparkSession.sparkContext.defaultParallelism), sparse.MOST_TASKS)

    def dealt(own: str, other: str, *columns) -> DataFrame:
        # Named anew, as both sides come from one table.
        shared = [F.col(c).alias(c) for c in ("bucket", "terms", "weights")]
        rows = placed.select(part.alias(own), copies.alias(other), *shared, *columns)
        return rows.repartition(tasks, "bucket", "lb", "rb").groupBy("bucket", "lb", "rb")

    itself = F.array("item_id").alias("excluded")
    queries = dealt("lb", "rb", F.col("item_id").alias("lkey"), F.lit(k).alias("k"), itself)
    items = dealt("rb", "lb", F.col("item_id").alias("rkey"), F.col("order_key").alias("okey"))
    found = queries.cogroup(items).applyInArrow(lambda q, c: sparse.score_block(q, c, True, False), sparse.PAIRS)
    once = found.where(F.col("score") > 0).groupBy("lkey", "rkey", "okey").agg(rounded(F.max("score")).alias("score"))
    order = Window.partitionBy("lkey").orderBy(F.desc("score"), "okey")
    return (
        once.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select(F.col("lkey").alias("item_id"), "rank", F.col("rkey").alias("neighbour_id"), "score")
    )
