"""Ranking sparse vectors (TF-IDF) against each other.

Both sides are packed into one row per vector and hashed into blocks; each task
scores one block of queries against one block of candidates.  Blocks are as large
as a task's memory allows, and their numbers are chosen so that the fewest vector
entries are copied.

Within a task the candidates are taken in parts.  Terms that many pairs have in
common are multiplied as a matrix, for many queries at once; each other term has a
list of its candidates, so that only products that aren't zero are computed.  As
weights are never negative, single precision tells within a known share of the
score which candidates can enter a list.  Only those are scored in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kindred.sources.workspace import cut_lineage

#: Vector entries in a block of either side, and candidates in a block.
BLOCK_ENTRIES = 8_000_000
BLOCK_CANDIDATES = 524_288
#: Queries that are worth a task of their own.
LEAST_QUERIES = 64
#: Queries and candidates that are multiplied at once.
QUERIES_AT_ONCE = 256
ITEMS_AT_ONCE = 32_768
#: A term belongs in the matrix if this share of all pairs has it in common; a listed product takes as long as 512 there.
COMMON_SHARE = 1 / 512
MOST_COMMON = 2_048
#: Scored pairs that are held at once where every positive pair is returned.
PAIRS_AT_ONCE = 2_000_000
#: Scores this close may count as equal once they are rounded for ranking.
TIE_MARGIN = 2e-6
#: Rankings compare scores rounded to this many decimal places.
ROUND_PLACES = 6
#: More tasks than this take several blocks each.
MOST_TASKS = 20_000

PAIRS = "lkey long, rkey long, okey long, score double, k int, rank int"


def half_up(scores: np.ndarray) -> np.ndarray:
    """Scores in units of the last ranked decimal place, halves away from zero."""
    return np.sign(scores) * np.floor(np.abs(scores) * 10.0**ROUND_PLACES + 0.5)


@dataclass
class Rows:
    """Sparse rows: row i holds the entries from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    def lengths(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.rows, self.weights**2, minlength=len(self)))

    def unit(self) -> Rows:
        """The rows scaled to length 1; empty ones stay."""
        length = self.lengths()
        return Rows(self.starts, self.terms, self.weights / np.where(length > 0, length, 1.0)[self.rows])

    def where(self, keep: np.ndarray) -> Rows:
        counts = np.bincount(self.rows[keep], minlength=len(self))
        return Rows(np.r_[0, np.cumsum(counts)], self.terms[keep], self.weights[keep])

    def part(self, start: int, end: int) -> Rows:
        entries = slice(self.starts[start], self.starts[end])
        return Rows(self.starts[start : end + 1] - self.starts[start], self.terms[entries], self.weights[entries])

    def products(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """The products of some rows with a dense vector."""
        counts = self.starts[rows + 1] - self.starts[rows]
        entry = _spans(self.starts[rows], counts)
        row = np.repeat(np.arange(len(rows)), counts)
        return np.bincount(row, vector[self.terms[entry]] * self.weights[entry], minlength=len(rows))


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` positions from ``starts[i]`` on, for each i."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def renumbered(queries: Rows, items: Rows, leading: int | None) -> tuple[Rows, Rows, int, int]:
    """Both sides with their common terms numbered by the pairs that share them, how many terms there are and how many lead."""
    vocabulary, terms = np.unique(items.terms, return_inverse=True)
    queries = queries.where(np.isin(queries.terms, vocabulary))
    asked = np.searchsorted(vocabulary, queries.terms)
    width = len(vocabulary)
    pairs = np.bincount(terms, minlength=width).astype(float) * np.bincount(asked, minlength=width)
    number = np.empty(width, np.int64)
    number[np.argsort(-pairs, kind="stable")] = np.arange(width)
    if leading is None:
        leading = min(MOST_COMMON, int((pairs > COMMON_SHARE * len(queries) * len(items)).sum()))
    queries, items = Rows(queries.starts, number[asked], queries.weights), Rows(items.starts, number[terms], items.weights)
    return queries, items, width, min(leading, width)


class TermIndex:
    """Candidates by term: the leading terms as a matrix, each other one with a list of its candidates."""

    def __init__(self, items: Rows, width: int, leading: int, kind: type):
        rows, first = items.rows, items.terms < leading
        self.matrix = np.zeros((len(items), leading), kind)
        self.matrix[rows[first], items.terms[first]] = items.weights[first]
        order = np.flatnonzero(~first)
        order = order[np.argsort(items.terms[order], kind="stable")]
        self.items, self.weights = rows[order], items.weights[order]
        self.starts = np.searchsorted(items.terms[order], np.arange(width + 1))

    def scores(self, queries: Rows) -> Iterator[np.ndarray]:
        """For each query its scores with all candidates."""
        n_items, leading = self.matrix.shape
        rows, first = queries.rows, queries.terms < leading
        block = np.zeros((len(queries), leading), self.matrix.dtype)
        block[rows[first], queries.terms[first]] = queries.weights[first]
        rest = queries.where(~first)
        for i, scores in enumerate(block @ self.matrix.T):
            mine = slice(rest.starts[i], rest.starts[i + 1])
            starts = self.starts[rest.terms[mine]]
            counts = self.starts[rest.terms[mine] + 1] - starts
            entry = _spans(starts, counts)
            weights = self.weights[entry] * np.repeat(rest.weights[mine], counts)
            np.add(scores, np.bincount(self.items[entry], weights, minlength=n_items), out=scores, casting="same_kind")
            yield scores


def best_items(
    queries: Rows, items: Rows, k: np.ndarray | None, barred: Rows, leading: int | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """For each query its position, its best ``k`` items with their scores in rank order, and how many were scored in full.

    Equal scores are ranked by the items' order.  ``barred`` holds the positions
    of items that a query must not get.  Without ``k`` all items with a positive
    score are returned.  Weights must not be negative.
    """
    queries, items, width, leading = renumbered(queries, items, leading)
    # Sums of products that aren't negative are wrong by this share of them at most.
    error = (leading + 8) * 2.0**-23
    found = [(np.empty(0, np.int64), np.empty(0), 0)] * len(queries)
    vector = np.zeros(width)
    for offset in range(0, len(items), ITEMS_AT_ONCE):
        part = items.part(offset, min(offset + ITEMS_AT_ONCE, len(items)))
        index = TermIndex(part, width, leading, np.float64 if k is None else np.float32)
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            block = queries.part(start, min(start + QUERIES_AT_ONCE, len(queries)))
            for i, scores in enumerate(index.scores(block), start):
                best, known, n_scored = found[i]
                out = barred.terms[barred.starts[i] : barred.starts[i + 1]] - offset
                scores[out[(out >= 0) & (out < len(part))]] = -np.inf
                if k is None:
                    left = np.flatnonzero(scores > 0)
                    found[i] = np.r_[best, left + offset], np.r_[known, scores[left]], n_scored + len(left)
                    continue
                if k[i] <= 0:
                    continue
                if len(best) == k[i]:
                    # Of equal scores the earlier item's ranks first, so later ones must be better.
                    left = np.flatnonzero(scores > max(0.0, known[-1] * (1 - error) - TIE_MARGIN))
                else:
                    least = np.partition(scores, -k[i])[-k[i]] if k[i] <= len(scores) else -np.inf
                    if least > TIE_MARGIN:
                        left = np.flatnonzero(scores >= least * (1 - 2 * error) - TIE_MARGIN)
                    else:
                        # Of the items without a common term only the first can enter.
                        left = np.sort(np.r_[np.flatnonzero(scores > 0), np.flatnonzero(scores == 0)[: k[i]]])
                if not len(left):
                    continue
                mine = slice(block.starts[i - start], block.starts[i - start + 1])
                vector[block.terms[mine]] = block.weights[mine]
                best, known = np.r_[best, left + offset], np.r_[known, part.products(left, vector)]
                vector[block.terms[mine]] = 0.0
                order = np.argsort(-half_up(known), kind="stable")[: k[i]]
                found[i] = best[order], known[order], n_scored + len(left)
    for i, (best, known, n_scored) in enumerate(found):
        if len(best):
            yield i, best, known, n_scored


def _lists(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The starts of a column's lists and all their values."""
    column = table.column(name).combine_chunks()
    counts = column.value_lengths().to_numpy(zero_copy_only=False)
    return np.r_[0, np.cumsum(counts)].astype(np.int64), column.flatten().to_numpy(zero_copy_only=False)


def _rows(table: pa.Table, cosine: bool) -> Rows:
    starts, terms = _lists(table, "terms")
    rows = Rows(starts, terms, _lists(table, "weights")[1])
    return rows.unit() if cosine else rows


def score_block(queries: pa.Table, items: pa.Table, cosine: bool, all_positive: bool) -> pa.Table:
    """What ``score_pairs`` returns, for tables with its packed columns."""
    items = items.sort_by([("okey", "ascending"), ("rkey", "ascending")])
    lkey, rkey, okey, k = (
        t.column(c).to_numpy() for t, c in ((queries, "lkey"), (items, "rkey"), (items, "okey"), (queries, "k"))
    )
    starts, keys = _lists(queries, "excluded")
    order = np.argsort(rkey)
    place = order[np.minimum(np.searchsorted(rkey, keys, sorter=order), len(rkey) - 1)] if len(rkey) else keys
    barred = Rows(starts, place, np.zeros(len(keys))).where(rkey[place] == keys) if len(rkey) else Rows(starts * 0, keys[:0], keys[:0])
    found = list(best_items(_rows(queries, cosine), _rows(items, cosine), None if all_positive else k, barred))
    counts = [len(f[1]) for f in found]
    mine = np.repeat(np.array([f[0] for f in found], np.int64), counts)
    best = np.concatenate([np.empty(0, np.int64), *(f[1] for f in found)])
    scores = np.concatenate([np.empty(0), *(f[2] for f in found)])
    rank = np.concatenate([np.empty(0, np.int32), *(np.arange(1, n + 1, dtype=np.int32) for n in counts)])
    values = lkey[mine], rkey[best], okey[best], scores, k[mine].astype(np.int32), rank
    return pa.table(dict(zip(("lkey", "rkey", "okey", "score", "k", "rank"), values, strict=True)))


def positive_pairs(rows: pa.Table, cosine: bool) -> Iterator[pa.RecordBatch]:
    """All pairs with a positive score, a few queries at a time; ``rows`` holds queries, without rkey, and items."""
    queries, items = rows.filter(pc.field("rkey").is_null()), rows.filter(pc.field("rkey").is_valid())
    step = max(1, PAIRS_AT_ONCE // max(1, len(items)))
    for start in range(0, len(queries), step):
        yield from score_block(queries.slice(start, step), items, cosine, True).to_batches()


def pack(rows: DataFrame, key: str) -> DataFrame:
    """(key, terms, weights): one row per vector, entries sorted by term.

    A vector has at most one entry per vocabulary term, so each group is bounded
    by the vocabulary size.
    """
    entry = F.struct(F.col("term").cast("int").alias("t"), F.col("weight").cast("double").alias("w"))
    packed = rows.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("e"))
    return packed.select(key, F.col("e.t").alias("terms"), F.col("e.w").alias("weights"))


def _filled(name: str, kind: str):
    return F.coalesce(name, F.array().cast(f"array<{kind}>")).alias(name)


def block_counts(query_entries: int, item_entries: int, n_queries: int, n_items: int, cores: int) -> tuple[int, int]:
    """How many blocks of queries and of candidates copy the fewest entries, within memory and with work for all cores."""
    query_blocks = max(1, math.ceil(query_entries / BLOCK_ENTRIES))
    item_blocks = max(1, math.ceil(item_entries / BLOCK_ENTRIES), math.ceil(n_items / BLOCK_CANDIDATES))
    tasks = min(cores, math.ceil(n_queries / LEAST_QUERIES))
    shapes = [(max(query_blocks, math.ceil(tasks / (item_blocks * 2**i))), item_blocks * 2**i) for i in range(8)]
    return min(shapes, key=lambda s: s[0] * item_entries + s[1] * query_entries)


def _sizes(packed: DataFrame) -> tuple[int, int]:
    row = packed.agg(F.sum(F.size("terms")), F.count("*")).first()
    return row[0] or 0, row[1]


def score_pairs(
    keys: DataFrame, vectors: DataFrame, excluded: DataFrame | None, item_keys: DataFrame, item_vectors: DataFrame, *,
    cosine: bool, all_positive: bool = False, query_rows: int | None = None, item_rows: int | None = None,
) -> DataFrame:
    """(lkey, rkey, okey, score, k, rank): each query's best ``k`` of every block, or with ``all_positive`` all positive pairs.

    ``keys`` holds (lkey, k) for every query and ``item_keys`` (rkey, okey) for
    every item, also for those without a row in ``vectors`` (lkey, term, weight) or
    ``item_vectors``.  ``excluded`` holds (lkey, rkey) pairs never to return; a
    query's own fit one row.  ``query_rows`` and ``item_rows`` fix the block sizes.
    """
    barred = None if excluded is None else excluded.groupBy("lkey").agg(F.collect_set("rkey").alias("excluded"))
    left = keys.join(pack(vectors, "lkey"), "lkey", "left")
    left = left.withColumn("excluded", F.lit(None).cast("array<long>")) if barred is None else left.join(barred, "lkey", "left")
    lists = _filled("terms", "int"), _filled("weights", "double")
    k = F.coalesce("k", F.lit(0)).cast("int").alias("k")
    queries = cut_lineage(left.select("lkey", k, *lists, _filled("excluded", "long")))
    items = cut_lineage(item_keys.join(pack(item_vectors, "rkey"), "rkey", "left").select("rkey", "okey", *lists))

    (query_entries, n_queries), (item_entries, n_items) = _sizes(queries), _sizes(items)
    cores = keys.sparkSession.sparkContext.defaultParallelism
    nl, nr = block_counts(query_entries, item_entries, n_queries, n_items, cores)
    nl = math.ceil(n_queries / query_rows) or 1 if query_rows else nl
    nr = math.ceil(n_items / item_rows) or 1 if item_rows else nr

    def dealt(df: DataFrame, key: str, own: str, n: int, other: str, copies: int) -> DataFrame:
        block = F.pmod(F.xxhash64(key), F.lit(n)).cast("int").alias(own)
        return df.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def grouped(df: DataFrame) -> GroupedData:
        # More partitions than blocks, as blocks are hashed to them and should seldom meet.
        return df.repartition(min(4 * nl * nr, MOST_TASKS), "lb", "rb").groupBy("lb", "rb")

    def positive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return positive_pairs(pa.Table.from_batches(batches), cosine)

    left, right = dealt(queries, "lkey", "lb", nl, "rb", nr), dealt(items, "rkey", "rb", nr, "lb", nl)
    if all_positive:
        # One group for both sides, as only a single group can return its result in parts.
        return grouped(left.unionByName(right, allowMissingColumns=True)).applyInArrow(positive, PAIRS)
    return grouped(left).cogroup(grouped(right)).applyInArrow(lambda q, c: score_block(q, c, cosine, False), PAIRS)
