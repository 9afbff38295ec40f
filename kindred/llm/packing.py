"""Packing of tokenised documents into training sequences of one window length.

Every document becomes token ids plus an end id.  Full windows are cut off long
documents; what is left is packed by length:

* lengths are counted in classes of ``CLASS_TOKENS``, and all combinations of at
  most three classes that fill a window are enumerated;
* non-negative least squares finds how often to use each combination so that
  together they use up the counted lengths; the solution is rounded;
* remaining pieces are cut greedily into the gaps and into further sequences.

Each task packs the documents it reads, a bounded buffer at a time, so nothing
is shuffled.  The last tokens of a task, fewer than one window, go into sequences
whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kindred.llm.arrow import slices

WINDOW = 2_048
CLASS_TOKENS = 32
BUFFER_TOKENS = 4_000_000
END_ID = 1

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Runs of white space from this length on are too long for the pattern, and are cut off before it sees them.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

Piece = tuple[int, int, int, np.ndarray]  # document id, first token, tokens of the document, ids


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file's byte strings with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def encode(coder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of ``text``, whose special tokens count as such.

    The pattern takes a run of white space as one piece, but for its last
    character if more text follows.
    """
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += coder.encode(text[start : run.start()], allowed_special="all")
        ids += coder._encode_single_piece(text[run.start() : end])
        start = end
    return ids + coder.encode(text[start:], allowed_special="all")


def combinations(parts: int) -> np.ndarray:
    """One column for each multiset of at most three positive sizes that add up to ``parts``."""
    columns = []
    for a in range(1, parts + 1):
        for b in range(a + 1):
            c = parts - a - b
            if 0 <= c <= b:
                column = np.zeros(parts + 1)
                np.add.at(column, [a, b, c], 1)
                columns.append(column[1:])
    return np.array(columns).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 300) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by accelerated projected gradient descent."""
    gram, target = a.T @ a, a.T @ b
    step = 1 / np.linalg.norm(gram, 2)
    x = ahead = np.zeros(a.shape[1])
    t = 1.0
    for _ in range(steps):
        new = np.maximum(ahead - step * (gram @ ahead - target), 0)
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


class Packer:
    """Packs pieces into sequences; ``take`` returns the rows that are complete."""

    def __init__(self, first_sequence: int, window: int = WINDOW) -> None:
        self.window = window
        self.sequence = first_sequence
        self.pieces: list[Piece] = []
        self.size = 0
        self.rows: list[tuple] = []
        self.unit = max(1, window // (WINDOW // CLASS_TOKENS))
        self.mixes = combinations(window // self.unit)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self._emit([(doc_id, start, len(ids), ids[start : start + self.window])])
        if whole < len(ids):
            self.pieces.append((doc_id, whole, len(ids), ids[whole:]))
            self.size += len(ids) - whole

    def _emit(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def _mixed(self) -> tuple[list[list[Piece]], list[Piece]]:
        """Sequences by the solved combinations, and the pieces none of them uses."""
        classes: list[list[Piece]] = [[] for _ in range(len(self.mixes) + 1)]
        for piece in self.pieces:
            classes[-(-len(piece[3]) // self.unit)].append(piece)
        counts = np.array([len(c) for c in classes[1:]], float)
        repeats = np.rint(non_negative_least_squares(self.mixes, counts)).astype(int)
        groups = []
        for mix in np.argsort(-repeats, kind="stable"):
            need = self.mixes[:, mix]
            used = np.nonzero(need)[0]
            times = min([repeats[mix], *(len(classes[u + 1]) // int(need[u]) for u in used)])
            for _ in range(times):
                groups.append([classes[u + 1].pop() for u in used for _ in range(int(need[u]))])
        return groups, [piece for c in reversed(classes) for piece in c]

    def pack(self, last: bool) -> None:
        """Turn the buffered pieces into sequences; unless ``last``, under one window stays."""
        groups, rest = self._mixed()
        gaps = sum(self.window - sum(len(p[3]) for p in g) for g in groups)
        spare = sum(len(p[3]) for p in rest)
        while gaps > spare:  # too little left to fill the gaps: take a sequence apart
            group = groups.pop()
            gaps -= self.window - sum(len(p[3]) for p in group)
            spare += sum(len(p[3]) for p in group)
            rest += group
        rest.reverse()

        def fill(group: list[Piece], size: int) -> None:
            """Lay pieces of the rest into the group until it has ``size`` tokens."""
            room = size - sum(len(p[3]) for p in group)
            while room:
                doc_id, start, total, ids = rest.pop()
                group.append((doc_id, start, total, ids[:room]))
                if len(ids) > room:
                    rest.append((doc_id, start + room, total, ids[room:]))
                room -= min(room, len(ids))
            self._emit(group)

        for group in groups:
            fill(group, self.window)
        spare -= gaps
        for _ in range(spare // self.window):
            fill([], self.window)
        spare %= self.window
        if last:
            for bit in reversed(range(spare.bit_length())):
                if spare >> bit & 1:
                    fill([], 1 << bit)
        self.pieces, self.size = rest, sum(len(p[3]) for p in rest)

    def take(self) -> pa.RecordBatch:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        types = [pa.int64()] * 6 + [pa.binary()]
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * 7
        batch = pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names
        )
        self.rows = []
        return batch


def pack_documents(documents: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most ``window`` tokens.

    ``vocabulary`` is a byte-pair vocabulary as a rank file; ``window`` is a power
    of two from 64 up.  One row per piece: doc_id, start (its place in the
    document), length, doc_tokens (the document's length with the end id),
    sequence_id, offset (its place in the sequence) and ids (unsigned 32-bit
    little-endian).  Each token lies in exactly one piece.  A null or empty text
    is the end id alone; repeated rows are packed each for itself; columns other
    than doc_id and text are ignored; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        coder = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
            special_tokens={"<|endoftext|>": len(ranks)},
        )
        packer = Packer(TaskContext.get().partitionId() << 33, window)
        for batch in batches:
            for part in slices(batch):
                for doc_id, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                    ids = encode(coder, text or "")
                    packer.add(doc_id, np.array([*ids, END_ID], "<u4"))
                if packer.size >= BUFFER_TOKENS:
                    packer.pack(last=False)
                yield packer.take()
        packer.pack(last=True)
        yield packer.take()

    return documents.select("doc_id", "text").mapInArrow(
        run,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
