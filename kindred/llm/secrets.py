"""Secret scans that look through layers of encoding.

A text is searched for credentials as it stands.  Encoded parts are then
unwrapped: percent escapes, ``\\uXXXX`` and ``\\xXX`` escapes, base64 runs, also
over several lines or behind a prefix, wide characters, and gzip, zlib or bzip2
data.  Every decoded layer goes back on a worklist and is searched and unwrapped in
turn, until no new layer appears; a layer that was already read from the same
place is not entered again.  Credentials are ASCII, so decoded bytes are read as one
character each, whatever their encoding.  Each decoded character remembers the
characters of the original text it came from, so all findings are spans there.
"""

from __future__ import annotations

import base64
import bz2
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from kindred.llm.arrow import add_columns

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})")
#: What completes an escape whose first character was itself escaped.
_ESCAPE_REST = {"%": re.compile("[0-9A-Fa-f]{2}"), "\\": re.compile("u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}")}
_LINE_BREAK = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t]*")
#: A run goes on in the next line if that holds as much again, or nothing else.
_BASE64 = re.compile(
    r"[A-Za-z0-9+/_-]{16,}(?:" + _LINE_BREAK.pattern
    + r"""(?:[A-Za-z0-9+/_-]{16,}|[A-Za-z0-9+/_-]+(?==|[\x20\t"',;)]*(?:[\r\n\\]|\Z))))*={0,2}"""
)
_URL_SAFE = str.maketrans("-_", "+/")
_COMPRESSED = re.compile(rb"\x1f\x8b\x08|BZh[1-9]1AY&SY|\x78[\x01\x5e\x9c\xda]")
#: Compressed data is read in steps of so many bytes, which bounds what one step can expand to.
_STEP = 1024
#: Expanded data is searched in pieces of about this size, each with the end of the one before.
PIECE = 1 << 24
OVERLAP = 1 << 16


@dataclass(frozen=True)
class Layer:
    """A text and, for each character, where its source starts and ends in the original.

    The original text itself has no offsets: every character is its own source.
    """

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def source(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start]), int(self.ends[end - 1])

    def offsets(self) -> tuple[np.ndarray, np.ndarray]:
        if self.starts is None:
            place = np.arange(len(self.text))
            return place, place + 1
        return self.starts, self.ends


def matches(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every credential in ``text`` as it stands."""
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    return found


def _without_escapes(layer: Layer) -> Iterator[Layer]:
    """The whole layer with its escapes resolved, if it has any.

    Where an escape yields the first character of another one, that is resolved
    too, so deeply nested escapes take one pass.
    """
    text, parts, spans, at = layer.text, [], [], 0
    while found := _ESCAPE.search(text, at):
        start, end = found.span()
        char = chr(int(found[0].lstrip("%\\ux"), 16))
        while char in _ESCAPE_REST and (more := _ESCAPE_REST[char].match(text, end)):
            char, end = chr(int(more[0].lstrip("ux"), 16)), more.end()
        parts += [text[at:start], char]
        spans.append((start, end))
        at = end
    if not spans:
        return
    first, last = np.array(spans).T
    starts, ends = layer.offsets()
    ends = ends.copy()
    ends[first] = ends[last - 1]
    # Of each escape only the first character's place stays.
    inside = np.zeros(len(text) + 1, np.int8)
    inside[first + 1] += 1
    inside[last] -= 1
    kept = np.cumsum(inside[:-1], dtype=np.int8) == 0
    yield Layer("".join([*parts, text[at:]]), starts[kept], ends[kept])


def _without_zeros(layer: Layer) -> Iterator[Layer]:
    """Decoded text of two or four bytes a character, as one character each."""
    if layer.starts is not None and "\0" in layer.text:
        kept = np.frombuffer(layer.text.encode("latin-1", "replace"), np.uint8) > 0
        yield Layer(layer.text.replace("\0", ""), layer.starts[kept], layer.ends[kept])


def _expanded(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and content of all compressed parts of ``data``; joined parts are one.

    Long content comes in overlapping pieces.  Of damaged data, what can be read counts.
    """
    at = 0
    while found := _COMPRESSED.search(data, at):
        begin = at = found.start()
        content = bytearray()
        while _COMPRESSED.match(data, at):
            opened = bz2.BZ2Decompressor() if data[at : at + 1] == b"B" else zlib.decompressobj(wbits=47)
            first = at
            try:
                while at < len(data) and not opened.eof:
                    content += opened.decompress(data[at : at + _STEP])
                    at = min(at + _STEP, len(data))
                    if len(content) > PIECE:
                        yield begin, at, bytes(content)
                        del content[:-OVERLAP]
            except (zlib.error, OSError):
                at = max(at, first + 1)
                break
            at -= len(opened.unused_data)
        if content:
            yield begin, at, bytes(content)


def _compressed_layers(layer: Layer) -> Iterator[Layer]:
    """What compressed parts of a decoded layer hold; each character comes from the whole part."""
    if layer.starts is None:
        return
    for start, end, content in _expanded(layer.text.encode("latin-1", "replace")):
        first, last = layer.source(start, end)
        yield Layer(
            content.decode("latin-1"), np.broadcast_to(np.int64(first), len(content)), np.broadcast_to(np.int64(last), len(content))
        )


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    """The bytes that base64 runs of the layer hold.

    Letters before the data, as in a path, look like a part of it, so each run is
    read from its first four characters on; one of them is in step with the data.
    """
    for match in _BASE64.finditer(layer.text):
        run = _LINE_BREAK.sub(lambda m: " " * len(m[0]), match[0].rstrip("="))
        place = match.start() + np.flatnonzero(np.frombuffer(run.encode(), np.uint8) > 32)
        digits = run.translate(_URL_SAFE).replace(" ", "")
        for skipped in range(4):
            size = (len(digits) - skipped) * 3 // 4
            used = digits[skipped : skipped + (size * 4 + 2) // 3]
            data = base64.b64decode(used + "=" * (-len(used) % 4))
            byte = np.arange(len(data))
            first, last = place[skipped + byte * 4 // 3], place[skipped + (byte * 4 + 3) // 3] + 1
            last[-1] = match.end()  # with the padding
            if layer.starts is not None:
                first, last = layer.starts[first], layer.ends[last - 1]
            yield Layer(data.decode("latin-1"), first, last)


def find_secrets(text: str) -> tuple[list[tuple[int, str, int]], list[tuple[int, str, int]]]:
    """Spans in the text as it stands, and all spans with those of decoded layers.

    Each span is (start, kind, end) in characters, ordered by start, then kind.
    """
    order = lambda span: (span[0], KINDS.index(span[1]), span[2])
    base = sorted(matches(text), key=order)
    found = set(base)
    seen = {(hash(text), 0, len(text))}
    work = [Layer(text)]
    while work:
        layer = work.pop()
        for unwrap in (_base64_layers, _without_escapes, _compressed_layers, _without_zeros):
            for new in unwrap(layer):
                if not new.text:
                    continue
                known = (hash(new.text), *new.source(0, len(new.text)))
                if known in seen:
                    continue
                seen.add(known)
                work.append(new)
                for start, kind, end in matches(new.text):
                    first, last = new.source(start, end)
                    found.add((first, kind, last))
    return base, sorted(found, key=order)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base_secrets`` and ``secrets``: arrays of (kind, start, end).

    ``base_secrets`` are those of the text as it stands and ``secrets`` adds
    those of decoded layers.  Input columns of these names are replaced and all
    others stay.  A null or empty text has none; each row is scanned alone, so
    repeated rows get equal results.
    """
    span = StructType([
        StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()),
    ])
    fields = [StructField(n, ArrayType(span)) for n in ("base_secrets", "secrets")]

    def make():
        def scan(batch: pa.RecordBatch) -> list:
            columns: tuple[list, list] = ([], [])
            for text in batch.column("text").to_pylist():
                for column, spans in zip(columns, find_secrets(text or ""), strict=True):
                    column.append([{"kind": k, "start": a, "end": b} for a, k, b in spans])
            return list(columns)

        return scan

    return add_columns(documents, fields, make)


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret of ``text`` replaced by ``mask``; overlapping spans become one.

    A text without secrets, null included, stays as it is.
    """

    def masked(text: str | None) -> str | None:
        spans = find_secrets(text or "")[1]
        if not spans:
            return text
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def make():
        return lambda batch: [[masked(t) for t in batch.column("text").to_pylist()]]

    return add_columns(documents, [documents.schema["text"]], make).select(documents.columns)
