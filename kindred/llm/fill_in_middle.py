"""Documents rearranged so that a language model learns to fill in a missing middle.

A document is cut at two places between its units (a word with the white space
before it; white space at the end is one more).  Prefix, middle and suffix then
follow each other in another order, each after its mark, and the middle comes last.

No text is put together in memory to do so.  Documents are emitted as pieces of
whole units, keyed by document and place in the output.  They are dealt out by
document and sorted within partitions, so each document streams past in output
order.  Sorting the same partitions once more, by what the marks say about each
piece, streams the restored documents.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kindred.llm.arrow import slices, text_bytes

SEED = 42
#: Out of 100 documents this many are rearranged, and of 100 of those this many start with the suffix.
REARRANGED = 50
SUFFIX_FIRST = 80
#: A piece ends with the last unit within this many bytes, or with its first unit.
PIECE_BYTES = 8_192

#: The mark before each part, in the order of the original text.
MARKS = {b"<P>": 1, b"<M>": 2, b"<S>": 3}
_ABOUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
_PIECES = f"row long, part int, place int, piece binary, about struct<{_ABOUT}>"


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text ends."""
    data = np.frombuffer(text, np.uint8)
    space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    return np.flatnonzero(np.r_[~space[:-1] & space[1:], np.ones(min(len(data), 1), bool)]) + 1


def _characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def plan(doc_id: int | None, text: bytes, seed: int = SEED) -> tuple[dict, list[tuple[bytes, int, int]], np.ndarray]:
    """What becomes of a document: its description, its parts in output order (mark, start, end), and the ends of its units."""
    ends = unit_ends(text)
    n = len(ends)
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    one, other, chance, order = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
    about = {"doc_id": doc_id, "n": n, "form": "plain", "prefix_chars": None, "middle_chars": None}
    if not text or any(mark in text for mark in MARKS) or chance % 100 >= REARRANGED:
        return about, [], ends
    first, last = (int(ends[k - 1]) if k else 0 for k in sorted((one % (n + 1), other % (n + 1))))
    about |= {"prefix_chars": _characters(text[:first]), "middle_chars": _characters(text[first:last])}
    about["form"] = "spm" if order % 100 < SUFFIX_FIRST else "psm"
    parts = {b"<P>": (0, first), b"<M>": (first, last), b"<S>": (last, len(text))}
    marks = [b"<S>", b"<P>", b"<M>"] if about["form"] == "spm" else [b"<P>", b"<S>", b"<M>"]
    return about, [(mark, *parts[mark]) for mark in marks], ends


def _chunks(text: bytes, ends: np.ndarray, start: int, end: int) -> Iterator[bytes]:
    while start < end:
        last = int(np.searchsorted(ends, start + PIECE_BYTES, "right")) - 1
        if last < 0 or ends[last] <= start:
            last += 1
        stop = min(int(ends[last]), end)
        yield text[start:stop]
        start = stop


def _pieces(documents: DataFrame, seed: int) -> DataFrame:
    """All documents in pieces, each document in output order."""
    schema = StructType.fromDDL(_PIECES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                columns = part.column("row").to_pylist(), part.column("doc_id").to_pylist(), text_bytes(part.column("text"))
                for row, doc_id, text in zip(*columns, strict=True):
                    about, parts, ends = plan(doc_id, text, seed)
                    pieces = [b""]
                    for mark, start, end in parts or [(b"", 0, len(text))]:
                        pieces += [mark, *_chunks(text, ends, start, end)]
                    rows += [(row, 0, place, piece, None if place else about) for place, piece in enumerate(pieces)]
                yield _batch(rows, schema)

    numbered = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"
    )
    return numbered.mapInArrow(run, schema).repartition("row").sortWithinPartitions("row", "place")


def _batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    target = to_arrow_schema(schema)
    columns = zip(*rows, strict=True) if rows else [[]] * len(target)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, target.types, strict=True)], schema=target)


class _Text:
    """Collects a text like a digest does, but gives it back whole."""

    def __init__(self) -> None:
        self.parts: list[bytes] = []
        self.update = self.parts.append

    def hexdigest(self) -> str:
        return b"".join(self.parts).decode()


def _streamed(pieces: DataFrame, name: str, make: Callable, keep_pieces: bool, about: str) -> DataFrame:
    """What ``make`` gathers from each document's pieces, added to its description as ``name``.

    With ``keep_pieces`` the pieces go on too, each with the part that its mark
    names; else only the descriptions are returned.
    """
    wider = f"{about}, {name} string"
    schema = StructType.fromDDL(_PIECES.replace(_ABOUT, wider) if keep_pieces else wider)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = found = gathered = None
        part = 0

        def finished() -> list[tuple]:
            if found is None:
                return []
            full = found | {name: gathered.hexdigest()}
            return [(row, 0, 0, b"", full) if keep_pieces else tuple(full.values())]

        for batch in batches:
            rows = []
            for new_row, _, place, piece, about_row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if about_row is not None:
                    rows += finished()
                    row, found, gathered, part = new_row, about_row, make(), 1
                gathered.update(piece)
                if found["form"] != "plain" and piece in MARKS:
                    part = MARKS[piece]
                elif keep_pieces and piece:
                    rows.append((row, part, place, piece, None))
            yield _batch(rows, schema)
        yield _batch(finished(), schema)

    return pieces.mapInArrow(run, schema)


def rearrange_documents(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Every document as training text with its middle last, or as it was.

    Returns doc_id, n (units), form (``psm`` or ``spm`` by the order of prefix,
    suffix and middle, else ``plain``), prefix_chars and middle_chars (null if
    plain) and output.  The choice depends on ``seed`` and doc_id alone, so
    repeated rows give equal results.  Empty and null texts, and those that
    contain a mark, stay plain.  A null doc_id counts as an empty one; other
    columns are ignored; an empty table gives no rows.
    """
    return _streamed(_pieces(documents, seed), "output", _Text, False, _ABOUT)


def rearranged_digests(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Like ``rearrange_documents``, with the SHA-256 digest of the output and that of the text restored from it.

    The columns are output_sha256 and restored_sha256.  Texts are restored from
    marks and form alone, so equal digests of text and restored text prove that
    nothing is lost.  No text is ever held whole after it was cut.
    """
    outputs = _streamed(_pieces(documents, seed), "output_sha256", hashlib.sha256, True, _ABOUT)
    # Rows of one document are in one partition already: this sorts them there.
    original = outputs.sortWithinPartitions("row", "part", "place")
    return _streamed(original, "restored_sha256", hashlib.sha256, False, f"{_ABOUT}, output_sha256 string")
