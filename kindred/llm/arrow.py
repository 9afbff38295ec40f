"""Arrow-batch helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of at most about ``limit`` bytes, one row at least.

    Arrow batches are counted in rows, so a batch of long texts can be large;
    working on slices keeps the memory of a task bounded by its longest text.
    """
    if not batch.num_rows:
        return
    step = max(1, int(batch.num_rows * limit / max(limit, batch.nbytes)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The column's strings as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def add_columns(
    df: DataFrame,
    fields: list[StructField],
    make: Callable[[], Callable[[pa.RecordBatch], list]],
) -> DataFrame:
    """``df`` with new columns that Python computes from Arrow batches.

    ``make`` runs once per task and returns a function from a batch to one list
    of values per field.  All other columns pass through unchanged; an input
    column whose name equals a new column's, in either case, is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    schema = StructType(kept + fields)
    read = df.schema.names
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(StructType(fields)).types
        compute = make()
        for batch in batches:
            for part in slices(batch):
                values = [pa.array(v, t) for v, t in zip(compute(part), types, strict=True)]
                old = [part.column(read.index(n)) for n in names]
                yield pa.RecordBatch.from_arrays(old + values, names + [f.name for f in fields])

    return df.mapInArrow(run, schema)
