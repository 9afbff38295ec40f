"""Vectors compressed to one byte per part, by codebooks that a dual-tree Lloyd iteration learns.

Components become integers, so that results don't depend on the order of sums.
Vectors are cut into equal parts, and each part position has a codebook: entries
that move to the mean of the parts nearest to them, a fixed number of times.

Trees over the parts are built once, one for each batch of vectors and part
position, and stored with the sums of their nodes.  Each round is one pass over
the stored trees (see ``space_trees``).  A task hands on one sum per entry, so
what is shuffled doesn't depend on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from kindred.llm.arrow import slices
from kindred.llm.space_trees import Tree, grow, nearest_entries
from kindred.sources.workspace import cut_lineage

SCALE = 1_024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Integers beyond this size count as this size; it stands for a component of 16,384.
LARGEST = 2**24

_TREE_TYPES = {"points": np.int32, "order": np.int32, "sums": np.int64, "radius": np.float64}
_TREES = ArrayType(StructType([StructField(f.name, BinaryType()) for f in fields(Tree)]))


def _integers(vectors: list, width: int) -> np.ndarray:
    """The vectors' components as integers, with zeros up to ``width``."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        scaled = np.floor(np.asarray(vector, float) * SCALE)
        row[: len(vector)] = np.clip(scaled, -LARGEST, LARGEST)
    return out


def _stored(tree: Tree) -> dict[str, bytes]:
    return {name: getattr(tree, name).astype(kind).tobytes() for name, kind in _TREE_TYPES.items()}


def _loaded(tree: dict[str, bytes], width: int) -> Tree:
    values = {name: np.frombuffer(tree[name], kind) for name, kind in _TREE_TYPES.items()}
    points = values["points"].astype(np.int64).reshape(-1, width)
    return Tree(points, values["order"], values["sums"].reshape(-1, width), values["radius"])


def _with_trees(vectors: DataFrame, vector_column: str, width: int, parts: int) -> DataFrame:
    """One row per batch: its ``rows`` without the vectors, and a tree for each part position."""
    others = [f for f in vectors.schema.fields if f.name != vector_column]
    schema = StructType([StructField("rows", ArrayType(StructType(others))), StructField("trees", _TREES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(schema).types
        for batch in batches:
            for part in slices(batch):
                points = _integers(part.column(vector_column).to_pylist(), width)
                trees = [_stored(grow(p)) for p in np.split(points, parts, axis=1)]
                kept = pa.StructArray.from_arrays(
                    [part.column(f.name) for f in others], fields=list(types[0].value_type)
                )
                rows = pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept)
                yield pa.RecordBatch.from_arrays([rows.cast(types[0]), pa.array([trees], types[1])], ["rows", "trees"])

    return vectors.mapInArrow(run, schema)


def _next_codebooks(batches: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean, rounded down, of the parts nearest to it; unused ones stay."""
    parts, entries, width = books.shape
    shared = batches.sparkSession.sparkContext.broadcast(books)

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for table in tables:
            for trees in table.column("trees").to_pylist():
                for total, tree, book in zip(sums, trees, shared.value, strict=True):
                    _, added, counted = nearest_entries(_loaded(tree, width), book)
                    total += np.c_[counted, added]
        part, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "sums"],
        )

    found = batches.select("trees").mapInArrow(run, "part int, entry int, sums array<long>")
    total = F.array(*(F.sum(F.col("sums")[i]) for i in range(width + 1)))
    moved = books.copy()
    # One row per entry.
    for row in found.groupBy("part", "entry").agg(total.alias("sums")).collect():
        moved[row.part, row.entry] = np.array(row.sums[1:]) // row.sums[0]
    return moved


def _encoded(batches: DataFrame, books: np.ndarray) -> DataFrame:
    """(row, codes, error) of every vector."""
    width = books.shape[2]
    shared = batches.sparkSession.sparkContext.broadcast(books)
    schema = StructType([StructField("row", batches.schema["rows"].dataType.elementType)])
    schema = schema.add("codes", ArrayType(IntegerType())).add("error", "long")

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for i, trees in enumerate(table.column("trees").to_pylist()):
                rows = table.column("rows").slice(i, 1).flatten()
                codes = np.empty((len(rows), len(trees)), np.int32)
                error = np.zeros(len(rows), np.int64)
                for place, (stored, book) in enumerate(zip(trees, shared.value, strict=True)):
                    tree = _loaded(stored, width)
                    found = nearest_entries(tree, book)[0]
                    codes[tree.order, place] = found
                    error[tree.order] += ((tree.points - book[found]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(list(codes), pa.list_(pa.int32())), pa.array(error)], ["row", "codes", "error"]
                )

    return batches.mapInArrow(run, schema)


def compress_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as an array (part, entry, component).

    The first table has the columns ``row`` (all columns but the vector, as one
    struct, so none can clash), ``codes`` (one entry number per part) and
    ``error`` (squared distance between the vector's integers and its entries').
    Vectors that are null or hold a null, NaN or infinite component are left out.
    Shorter vectors count as if zeros followed up to the longest one, whose
    length is rounded up to a multiple of ``parts``.  The codebooks start from the
    ``entries`` vectors with the smallest ids (null ids last, vectors of one id in
    their own order); with fewer vectors they are smaller.  Repeated rows are
    coded each for itself.  Of equally near entries the first is taken.  Without
    usable vectors the table and the codebooks are empty.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector_column).isNotNull() & finite)
    longest = usable.agg(F.max(F.size(vector_column))).first()[0] or 1
    width = -(-longest // parts) * parts
    first = usable.orderBy(F.col(id_column).asc_nulls_last(), vector_column).select(vector_column).limit(entries)
    start = _integers([r[0] for r in first.collect()], width)
    books = np.stack(np.split(start, parts, axis=1))
    batches = cut_lineage(_with_trees(usable, vector_column, width, parts))
    if len(start):
        for _ in range(rounds):
            books = _next_codebooks(batches, books)
    return _encoded(batches, books), books
