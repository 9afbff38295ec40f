"""Benchmark decontamination: find passages of test items inside documents.

Documents and items are normalised alike: A-Z in lower case, words are runs of
digits, letters and non-ASCII characters.  Every window of ``WINDOW`` consecutive
item words (or the whole item, if it is shorter) goes into an Aho-Corasick
automaton, and each document is scanned once.  Hits are reported as word counts
and as character spans of the original text.

The automaton runs over word numbers, written as a fixed count of characters
per word, so a hit always starts and ends at a word.  Its memory is bounded by
``MAX_ITEM_WORDS``; a larger benchmark is split into groups that scan one after
the other, each adding its hits to those found before.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from kindred.llm.arrow import add_columns, text_bytes
from kindred.sources.workspace import cut_lineage

WINDOW = 10
MAX_ITEM_WORDS = 1_000_000
_DIGIT_BITS = 5

#: A-Z become lower case, all other ASCII characters but digits and a-z a space.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)
_WORD = re.compile(rb"[^ ]+")


class _Vocabulary(dict):
    """Words of the items as fixed-width codes; any other word has the code of none."""

    def __init__(self, words: set[bytes]) -> None:
        self.width = max(1, -(-len(words).bit_length() // _DIGIT_BITS))
        super().__init__((w, self._code(i)) for i, w in enumerate(sorted(words)))
        self.unknown = "\0" * self.width

    def _code(self, number: int) -> str:
        # Each position has an alphabet of its own, so codes match only in step.
        mask = (1 << _DIGIT_BITS) - 1
        return "".join(
            chr(1 + (p << _DIGIT_BITS) + (number >> _DIGIT_BITS * p & mask)) for p in range(self.width)
        )

    def __missing__(self, word: bytes) -> str:
        return self.unknown


class WindowScanner:
    """An automaton over the windows of some items."""

    def __init__(self, items: list[tuple[int | None, bytes]]) -> None:
        texts = [(item, text.translate(_NORMAL).split()) for item, text in items]
        self.codes = _Vocabulary({w for _, words in texts for w in words})
        windows: dict[str, tuple[int, set[int]]] = {}
        for item, words in texts:
            for i in range(max(min(len(words), 1), len(words) - WINDOW + 1)):
                window = words[i : i + WINDOW]
                key = "".join(map(self.codes.__getitem__, window))
                owners = windows.setdefault(key, (len(window), set()))[1]
                if item is not None:
                    owners.add(item)
        self.automaton = ahocorasick.Automaton()
        for key, value in windows.items():
            self.automaton.add_word(key, value)
        self.automaton.make_automaton()
        self.empty = not windows

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word ranges [start, end) inside windows, and the items they come from."""
        ranges: list[tuple[int, int]] = []
        items: set[int] = set()
        if self.empty or not words:
            return ranges, items
        coded = "".join(map(self.codes.__getitem__, words))
        for last, (length, owners) in self.automaton.iter(coded):
            end = (last + 1) // self.codes.width
            ranges.append((end - length, end))
            items |= owners
        return ranges, items


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of ranges, as sorted ranges that neither touch nor overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _characters(normal: bytes, ranges: list[tuple[int, int]]) -> list[int]:
    """Character offsets start, end, start, end... of word ranges in the original text."""
    if not ranges:
        return []
    words = [m.span() for m in _WORD.finditer(normal)]
    before = np.cumsum(np.frombuffer(normal, np.uint8) & 0xC0 != 0x80)
    flat = []
    for start, end in ranges:
        flat += [int(before[words[start][0]]) - 1, int(before[words[end - 1][1] - 1])]
    return flat


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with the benchmark passages that each text holds.

    Adds n_words, n_hit (words inside a window), hit_items (sorted ids of the
    items found) and hit_spans (character offsets, start and end in turn).
    Input columns of these names are replaced and all others stay.  A null text
    has no words and no hits; items without words are never found; an item
    without an id marks its passages but is not listed, and rows that repeat an
    item count once.  An empty benchmark finds nothing.
    """
    words = F.length("text") - F.length(F.translate("text", " ", "")) + 1
    size = benchmark.agg(F.sum(words)).first()[0] or 0
    groups = max(1, -(-size // MAX_ITEM_WORDS))
    found = documents
    for group in range(groups):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)
        items = [(r[0], (r[1] or "").encode()) for r in part.select("item_id", "text").collect()]
        found = _scan(found, items, merge=group > 0)
        if group + 1 < groups:
            found = cut_lineage(found)
    return found


def _scan(documents: DataFrame, items: list[tuple[int | None, bytes]], merge: bool) -> DataFrame:
    fields = [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("hit_items", ArrayType(LongType())),
        StructField("hit_spans", ArrayType(LongType())),
        StructField("hit_ranges", ArrayType(LongType())),
    ]
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def make():
        scanner = WindowScanner(shared.value)

        def scan(batch: pa.RecordBatch) -> list:
            rows = []
            for i, text in enumerate(text_bytes(batch.column("text"))):
                normal = text.translate(_NORMAL)
                words = normal.split()
                ranges, found = scanner.hits(words)
                if merge:
                    old = batch.column("hit_ranges")[i].as_py()
                    ranges += zip(old[::2], old[1::2], strict=True)
                    found = found | set(batch.column("hit_items")[i].as_py())
                ranges = _merged(ranges)
                rows.append((
                    len(words),
                    sum(end - start for start, end in ranges),
                    sorted(found),
                    _characters(normal, ranges),
                    [x for r in ranges for x in r],
                ))
            return [list(column) for column in zip(*rows, strict=True)]

        return scan

    return add_columns(documents, fields, make)
