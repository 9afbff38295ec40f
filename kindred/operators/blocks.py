"""Blocked scoring of many queries against many candidates.

Scoring every request (or user, or item) against every candidate item is a
matrix product.  Joining on terms or emitting one row per pair would create
O(queries x candidates) rows; instead both sides are hashed into blocks, each
(query block, candidate block) cell is scored in one Arrow-fed task with
NumPy, and only that cell's best ``k`` candidates per query leave the task.  A
final window keeps the best ``k`` per query across cells; it sees at most
``k`` rows per query and candidate block.

Shuffle volume is ``queries x candidate_blocks + candidates x query_blocks``
rows, and block sizes bound the memory of every task whatever the data size.

Rows that must not be recommended (a request's own history, a user's rated
items) travel with the query side but only to the one cell that holds the
excluded candidate, so exclusion costs one row per excluded pair.

Vectors are dense ``vec`` arrays (latent factors), ranked within a task by
:mod:`kindred.operators.dense`.  Sparse vectors
(TF-IDF), given as ``(term_index, weight)`` rows, are ranked by
:mod:`kindred.operators.sparse`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.operators import dense as dense_vectors
from kindred.operators import sparse
from kindred.operators.sparse import ROUND_PLACES

_LEFT_SCHEMA = T.StructType(
    [
        T.StructField("lb", T.IntegerType()),
        T.StructField("rb", T.IntegerType()),
        T.StructField("kind", T.ByteType()),
        T.StructField("lkey", T.LongType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("vec", T.ArrayType(T.DoubleType())),
        T.StructField("xkey", T.LongType()),
    ]
)

_RIGHT_SCHEMA = T.StructType(
    [
        T.StructField("lb", T.IntegerType()),
        T.StructField("rb", T.IntegerType()),
        T.StructField("kind", T.ByteType()),
        T.StructField("rkey", T.LongType()),
        T.StructField("okey", T.LongType()),
        T.StructField("vec", T.ArrayType(T.DoubleType())),
    ]
)

PAIR_ARROW = pa.schema(
    [
        ("lkey", pa.int64()), ("rkey", pa.int64()), ("okey", pa.int64()),
        ("score", pa.float64()), ("k", pa.int32()), ("rank", pa.int32()),
    ]
)

#: Vectors in a block of queries and of candidates, and queries that are worth a task of their own.
BLOCK_QUERIES = 65_536
BLOCK_ITEMS = 262_144
LEAST_QUERIES = 512

# Row kinds on both sides of a cell.
PRESENCE, VECTOR, EXCLUDED = 0, 1, 2


@dataclass
class Queries:
    """The query side: who gets a list, how long, and with which vector.

    ``keys``: (lkey, k) for every query, including those with empty vectors.
    ``vectors``: dense (lkey, vec array<double>) or sparse (lkey, term, weight)
    rows, one per non-zero entry.
    ``excluded``: optional (lkey, rkey) pairs never to return.
    """

    keys: DataFrame
    vectors: DataFrame
    excluded: DataFrame | None = None


@dataclass
class Candidates:
    """The candidate side: (rkey, okey) for every candidate, okey breaking score ties."""

    keys: DataFrame
    vectors: DataFrame


def _block(col: str, n: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def _fanout(n: int):
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    present = set(df.columns)
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _left_rows(q: Queries, nl: int, nr: int) -> DataFrame:
    keys = q.keys.select(
        _block("lkey", nl).alias("lb"), _fanout(nr).alias("rb"),
        F.lit(PRESENCE).cast("byte").alias("kind"), "lkey", "k",
    )
    vecs = q.vectors.select(
        _block("lkey", nl).alias("lb"), _fanout(nr).alias("rb"),
        F.lit(VECTOR).cast("byte").alias("kind"), "lkey", "vec",
    )
    rows = _typed(keys, _LEFT_SCHEMA).unionByName(_typed(vecs, _LEFT_SCHEMA))
    if q.excluded is not None:
        ex = q.excluded.select(
            _block("lkey", nl).alias("lb"), _block("rkey", nr).alias("rb"),
            F.lit(EXCLUDED).cast("byte").alias("kind"), "lkey",
            F.col("rkey").alias("xkey"),
        )
        rows = rows.unionByName(_typed(ex, _LEFT_SCHEMA))
    return rows


def _right_rows(c: Candidates, nl: int, nr: int) -> DataFrame:
    keys = c.keys.select(
        _fanout(nl).alias("lb"), _block("rkey", nr).alias("rb"),
        F.lit(PRESENCE).cast("byte").alias("kind"), "rkey", "okey",
    )
    vecs = c.vectors.select(
        _fanout(nl).alias("lb"), _block("rkey", nr).alias("rb"),
        F.lit(VECTOR).cast("byte").alias("kind"), "rkey", "vec",
    )
    return _typed(keys, _RIGHT_SCHEMA).unionByName(_typed(vecs, _RIGHT_SCHEMA))


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _dense_matrix(keys: pd.Index, rows: pa.Table, key: str) -> np.ndarray:
    """Stack dense vectors in the order of ``keys``; keys without a vector get zeros."""
    if not len(rows):
        return np.zeros((len(keys), 1))
    values = rows.column("vec").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = values.reshape(len(rows), -1)
    out = np.zeros((len(keys), vectors.shape[1]))
    pos = keys.get_indexer(_column(rows, key))
    out[pos[pos >= 0]] = vectors[pos >= 0]
    return out


def score_cell(left: pa.Table, right: pa.Table, cosine: bool) -> pa.Table:
    """Score one (query block, candidate block) cell and keep its best rows."""
    queries, vectors, excluded = (left.filter(pc.field("kind") == kind) for kind in (PRESENCE, VECTOR, EXCLUDED))
    # Candidates in tie-break order, as equal scores are ranked by position.
    items = right.filter(pc.field("kind") == PRESENCE).sort_by([("okey", "ascending"), ("rkey", "ascending")])
    lkeys, rkeys = pd.Index(_column(queries, "lkey")), pd.Index(_column(items, "rkey"))
    if not len(lkeys) or not len(rkeys):
        return PAIR_ARROW.empty_table()
    k = queries.column("k").fill_null(0).to_numpy().astype(np.int64)
    qmat = _dense_matrix(lkeys, vectors, "lkey")
    imat = _dense_matrix(rkeys, right.filter(pc.field("kind") == VECTOR), "rkey")
    width = min(qmat.shape[1], imat.shape[1])
    q, i = lkeys.get_indexer(_column(excluded, "lkey")), rkeys.get_indexer(_column(excluded, "xkey"))
    barred = np.unique((q * len(rkeys) + i)[(q >= 0) & (i >= 0)])
    k = np.minimum(k, len(rkeys))
    q, i, scores, rank = dense_vectors.best_items(qmat[:, :width], imat[:, :width], k, barred, cosine)
    values = lkeys.to_numpy()[q], rkeys.to_numpy()[i], _column(items, "okey")[i], scores, _column(queries, "k")[q], rank + 1
    return pa.table([pa.array(v).cast(f.type) for v, f in zip(values, PAIR_ARROW, strict=True)], schema=PAIR_ARROW)


def block_counts(n_queries: int, n_items: int, cores: int) -> tuple[int, int]:
    """How many blocks of queries and of candidates fit a task's memory, with work for all cores."""
    # Four tasks a core, as blocks are hashed to tasks and some tasks get several.
    spread = min(4 * cores, math.ceil(n_queries / LEAST_QUERIES))
    return max(1, math.ceil(n_queries / BLOCK_QUERIES), spread), max(1, math.ceil(n_items / BLOCK_ITEMS))


def score_blocks(
    queries: Queries,
    candidates: Candidates,
    *,
    dense: bool,
    cosine: bool,
    all_positive: bool = False,
    query_rows_per_block: int | None = None,
    candidate_rows_per_block: int | None = None,
) -> DataFrame:
    """Per-cell results (lkey, rkey, okey, score, k, rank): each query's best ``k`` per cell.

    With ``all_positive``, for sparse vectors only, every pair with a positive
    score is returned instead.
    """
    if not dense:
        return sparse.score_pairs(
            queries.keys, queries.vectors, queries.excluded, candidates.keys, candidates.vectors,
            cosine=cosine, all_positive=all_positive,
            query_rows=query_rows_per_block, item_rows=candidate_rows_per_block,
        )
    n_queries, n_items = queries.keys.count(), candidates.keys.count()
    nl, nr = block_counts(n_queries, n_items, queries.keys.sparkSession.sparkContext.defaultParallelism)
    nl = math.ceil(n_queries / query_rows_per_block) or 1 if query_rows_per_block else nl
    nr = math.ceil(n_items / candidate_rows_per_block) or 1 if candidate_rows_per_block else nr
    left, right = _left_rows(queries, nl, nr), _right_rows(candidates, nl, nr)
    # Cells are CPU-bound but small in bytes, so size-based coalescing would
    # pack them into a few tasks; an explicit partition count keeps them spread.
    parts = min(nl * nr, sparse.MOST_TASKS)
    return (
        left.repartition(parts, "lb", "rb").groupBy("lb", "rb")
        .cogroup(right.repartition(parts, "lb", "rb").groupBy("lb", "rb"))
        .applyInArrow(lambda left, right: score_cell(left, right, cosine), sparse.PAIRS)
    )


def top_k(
    queries: Queries,
    candidates: Candidates,
    *,
    dense: bool,
    cosine: bool,
    query_rows_per_block: int | None = None,
    candidate_rows_per_block: int | None = None,
) -> DataFrame:
    """(lkey, rank, rkey, okey, score): each query's best ``k`` candidates.

    Order: score rounded half up to ``ROUND_PLACES`` descending, then okey ascending.
    One window per query merges the cells' lists, which are cut by the same rule.
    """
    cells = score_blocks(
        queries, candidates, dense=dense, cosine=cosine,
        query_rows_per_block=query_rows_per_block, candidate_rows_per_block=candidate_rows_per_block,
    )
    rounded = F.signum("score") * F.floor(F.abs("score") * F.lit(10.0**ROUND_PLACES) + 0.5)
    order = Window.partitionBy("lkey").orderBy(rounded.desc(), F.col("okey").asc())
    return (
        cells.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.col("k"))
        .select("lkey", F.col("rank").cast("int").alias("rank"), "rkey", "okey", "score")
    )
