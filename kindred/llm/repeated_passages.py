"""Removal of passages that repeat anywhere in the corpus, by merging sorted suffixes.

A byte goes if it lies in a string of ``PASSAGE`` bytes that also starts earlier:
in a document with a smaller id, or further up in the same document.

Sorting every suffix of the corpus would move each byte a hundred times.  But
equal passages select equal anchors: the position whose next ``SEED`` bytes have
the smallest hash.  So it is enough to sort the suffixes that start at anchors:

1. documents are written in blocks, and blocks exchange the hashes of their
   seeds; seeds that occur once in the corpus cannot begin a repeated passage;
2. each block sorts the remaining anchored suffixes, equal ones once, and sends
   them as front-coded runs;
3. runs are merged by loser trees that keep track of common prefixes; suffixes
   that share a seed are neighbours then, and the earliest start of each of
   their passages is known;
4. each block gets the verdicts back and cuts its repeated bytes.

Only a block's first occurrence of a suffix is sent, so a passage that very many
documents share costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.arrow import slices, text_bytes
from kindred.llm.loser_tree import front_code, merge_runs
from kindred.sources.workspace import cut_lineage

PASSAGE = 100
SEED = 32
BLOCK_BYTES = 3_000_000
HASHED_BYTES = 500_000
#: Blocks of one task, blocks whose seeds one merge task takes together, and the least number of those.
BLOCKS_PER_TASK = 8
BLOCKS_PER_MERGE = 32
MIN_MERGES = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _packed(array: np.ndarray) -> bytes:
    """The array's bytes, those of equal rank together, compressed."""
    planes = np.ascontiguousarray(array.view(np.uint8).reshape(len(array), array.itemsize).T)
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _write_blocks(documents: DataFrame) -> DataFrame:
    """Documents in blocks of about ``BLOCK_BYTES``, ordered by id inside each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int | None, bytes]] = []
        size, number = 0, TaskContext.get().partitionId() << 33

        def block() -> pa.RecordBatch:
            held.sort(key=lambda r: (r[0] is not None, r[0] or 0))
            return pa.RecordBatch.from_arrays([
                pa.array([number]),
                pa.array([[r[0] for r in held]], pa.list_(pa.int64())),
                pa.array([[len(r[1]) for r in held]], pa.list_(pa.int64())),
                pa.array([zstandard.compress(b"".join(r[1] for r in held), 3)]),
            ], ["block", "doc_ids", "lengths", "data"])

        for batch in batches:
            for part in slices(batch):
                for row in zip(part.column("doc_id").to_pylist(), text_bytes(part.column("text")), strict=True):
                    held.append(row)
                    size += len(row[1])
                    if size >= BLOCK_BYTES:
                        yield block()
                        held, size, number = [], 0, number + 1
        if held:
            yield block()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "block long, doc_ids array<long>, lengths array<long>, data binary"
    )


def anchored_windows(text: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, ...]:
    """(seed hash, anchor, first, last) for each run of passages with one anchor.

    ``text`` holds documents of the given lengths one after the other; passages
    ``first`` to ``last`` start in one document and end there.  Documents are
    hashed about ``HASHED_BYTES`` at a time, as hashes take many times their size.
    """
    parts, held, start = [], [], 0
    for i, length in enumerate(lengths):
        held.append(length)
        if sum(held) >= HASHED_BYTES or i + 1 == len(lengths):
            end = start + sum(held)
            seeds, *places = _hashed_windows(text[start:end], held)
            parts.append((seeds, *(p + start for p in places)))
            held, start = [], end
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _hashed_windows(text: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, ...]:
    n = len(text) - PASSAGE + 1
    if n < 1:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    code, step = _BYTE_CODES[text], 1
    factor = int(_MIX)
    while step < SEED:
        code = code[:-step] * np.uint64(factor) + code[step:]
        factor, step = factor * factor % (1 << 64), step * 2
    code ^= code >> np.uint64(31)
    code *= _MIX
    code ^= code >> np.uint64(32)
    low = (code & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(code), dtype=np.uint64)
    width, step = PASSAGE - SEED + 1, 1
    while step * 2 <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if width > step:
        low = np.minimum(low[: step - width], low[width - step :])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    for end in np.cumsum(lengths).tolist():
        anchor[max(0, end - PASSAGE + 1) : end] = -1
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.r_[first[1:], n] - 1
    inside = anchor[first] >= 0
    first, last = first[inside], last[inside]
    # Anchors have small hashes; another product spreads them evenly over the merge tasks.
    return code[anchor[first]] * _MIX, anchor[first], first, last


def _merge_number(seeds: np.ndarray, merges: int) -> np.ndarray:
    """The merge task of each seed; it grows with the seed, so sorted seeds stay together."""
    return ((seeds >> np.uint64(32)) * np.uint64(merges) >> np.uint64(32)).astype(np.int64)


def _opened(row: dict) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(row["data"]), np.uint8)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _seed_runs(blocks: DataFrame, merges: int) -> DataFrame:
    """The sorted distinct seeds of each block, and which of them it has more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            seeds, count = np.unique(anchored_windows(_opened(row), row["lengths"])[0], return_counts=True)
            merge = _merge_number(seeds, merges)
            for m in np.unique(merge).tolist():
                a, b = np.searchsorted(merge, [m, m + 1])
                yield pa.RecordBatch.from_arrays([
                    pa.array([m]), pa.array([row["block"]]),
                    pa.array([_packed(seeds[a:b])]), pa.array([np.packbits(count[a:b] > 1).tobytes()]),
                ], ["merge", "block", "seeds", "again"])

    return blocks.select("block", "lengths", "data").mapInArrow(
        run, "merge long, block long, seeds binary, again binary"
    )


def _repeated_seeds(runs: pa.Table) -> pa.Table:
    """For each block's run of seeds, which occur more than once in the corpus."""
    seeds = [_unpacked(x, np.uint64) for x in runs.column("seeds").to_pylist()]
    again = [
        np.unpackbits(np.frombuffer(x, np.uint8), count=len(s)).astype(bool)
        for x, s in zip(runs.column("again").to_pylist(), seeds, strict=True)
    ]
    ordered = np.sort(np.concatenate(seeds))
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    bits = [np.packbits(a | np.isin(s, shared, assume_unique=True)).tobytes() for a, s in zip(again, seeds, strict=True)]
    return pa.table({"block": runs.column("block"), "merge": runs.column("merge"), "bits": pa.array(bits, pa.binary())})


def _suffix_runs(blocks: DataFrame, merges: int) -> DataFrame:
    """Front-coded sorted runs of anchored suffixes with repeated seeds.

    A suffix is written from its anchor to the end of its last passage, then the
    bytes before the anchor and their number.  One row per block and merge task:
    the run, and (kept in the block's own row) where each suffix occurs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            text = _opened(row)
            data = text.tobytes()
            found = anchored_windows(text, row["lengths"])
            seeds = np.unique(found[0])
            merge = _merge_number(seeds, merges)
            repeated = np.zeros(len(seeds), bool)
            for part in row["repeated"] or []:
                a, b = np.searchsorted(merge, [part["merge"], part["merge"] + 1])
                repeated[a:b] = np.unpackbits(np.frombuffer(part["bits"], np.uint8), count=b - a)
            chosen = repeated[np.searchsorted(seeds, found[0])]
            seed, anchor, first, last = (x[chosen] for x in found)
            ends = np.cumsum(row["lengths"])
            by_merge: dict[int, dict[bytes, list[int]]] = {}
            for m, a, b, c in zip(_merge_number(seed, merges).tolist(), anchor.tolist(), first.tolist(), last.tolist(), strict=True):
                key = data[a : c + PASSAGE] + data[b:a] + bytes([a - b])
                by_merge.setdefault(m, {}).setdefault(key, []).append(b)
            for m, places in by_merge.items():
                keys = sorted(places)
                prefixes = front_code(keys)
                starts = np.array([places[k][0] for k in keys], np.int64)
                owners = np.searchsorted(ends, starts, side="right")
                tails = b"".join(k[p:] for k, p in zip(keys, prefixes, strict=True))
                times = np.array([len(places[k]) for k in keys], np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([m]), pa.array([row["block"]]),
                    pa.array([zstandard.compress(tails, 1)]),
                    pa.array([_packed(np.array(prefixes, np.int16))]),
                    pa.array([_packed(np.array([len(k) for k in keys], np.int16))]),
                    pa.array([_packed(starts)]),
                    pa.array([[row["doc_ids"][i] for i in owners]], pa.list_(pa.int64())),
                    pa.array([_packed(times)]),
                    pa.array([_packed(np.array([p for k in keys for p in places[k]], np.int64))]),
                ], ["merge", "block", "tails", "prefixes", "sizes", "starts", "doc_ids", "times", "places"])

    return blocks.mapInArrow(
        run,
        "merge long, block long, tails binary, prefixes binary, sizes binary, starts binary, "
        "doc_ids array<long>, times binary, places binary",
    )


def _decoded(row: dict) -> tuple[list[bytes], list[int]]:
    """The keys of a front-coded run and their prefix lengths."""
    tails = zstandard.decompress(row["tails"])
    prefixes, sizes = (_unpacked(row[c], np.int16).tolist() for c in ("prefixes", "sizes"))
    keys, key, at = [], b"", 0
    for prefix, size in zip(prefixes, sizes, strict=True):
        key = key[:prefix] + tails[at : at + size - prefix]
        at += size - prefix
        keys.append(key)
    return keys, prefixes


def _windows(key: bytes) -> list[bytes]:
    """The passages of a suffix, in the order of the text."""
    before = key[-1]
    text = key[-1 - before : -1] + key[: -1 - before]
    return [text[i : i + PASSAGE] for i in range(len(text) - PASSAGE + 1)]


def _merge(runs: pa.Table) -> pa.Table:
    """For each run, whether each passage of each suffix also starts earlier than its first place here."""
    rows = runs.to_pylist()
    starts = [_unpacked(r["starts"], np.int64).tolist() for r in rows]
    verdicts: list[list[bytes]] = [[b""] * len(s) for s in starts]

    def where(run: int, place: int) -> tuple:
        doc_id = rows[run]["doc_ids"][place]
        return doc_id is not None, doc_id or 0, rows[run]["block"], starts[run][place]

    def settle(group: list[tuple[bytes, list[tuple[int, int]]]]) -> None:
        """Suffixes of one seed: each with its occurrences, one for each block."""
        firsts = [min((where(*o), o) for o in found) for _, found in group]
        if len(group) == 1:
            (key, found), (_, first) = group[0], firsts[0]
            count = len(key) - PASSAGE
            for run, place in found:
                verdicts[run][place] = bytes([(run, place) != first]) * count
            return
        earliest: dict[bytes, tuple] = {}
        texts = [_windows(key) for key, _ in group]
        for windows, (at, _) in zip(texts, firsts, strict=True):
            for i, window in enumerate(windows):
                start = (*at[:3], at[3] + i)
                if window not in earliest or start < earliest[window]:
                    earliest[window] = start
        for windows, (at, first), (_, found) in zip(texts, firsts, group, strict=True):
            own = bytes(earliest[w] != (*at[:3], at[3] + i) for i, w in enumerate(windows))
            for run, place in found:
                verdicts[run][place] = own if (run, place) == first else b"\1" * len(windows)

    group: list[tuple[bytes, list[tuple[int, int]]]] = []
    for key, shared, run, place in merge_runs([_decoded(r) for r in rows]):
        if shared < SEED and group:
            settle(group)
            group = []
        if group and shared == len(key) == len(group[-1][0]):
            group[-1][1].append((run, place))
        else:
            group.append((key, [(run, place)]))
    if group:
        settle(group)
    return pa.table({
        "block": runs.column("block"),
        "merge": runs.column("merge"),
        "verdicts": pa.array([zstandard.compress(b"".join(v), 1) for v in verdicts], pa.binary()),
    })


def _cut(blocks: DataFrame) -> DataFrame:
    """The documents of each block without their repeated bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            text = _opened(row)
            repeated = np.zeros(len(text) + 1, np.int32)
            for part in row["found"] or []:
                verdicts = np.frombuffer(zstandard.decompress(part["verdicts"]), np.uint8)
                sizes = _unpacked(part["sizes"], np.int16).astype(np.int64) - PASSAGE
                times, places = _unpacked(part["times"], np.int32), _unpacked(part["places"], np.int64)
                first = np.cumsum(times) - times
                base = np.repeat(places[first], sizes)
                inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                repeated[(base + inner)[verdicts > 0]] = 1
                later = np.ones(len(places), bool)
                later[first] = False
                count = np.repeat(sizes, times)[later]
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                repeated[np.repeat(places[later], count) + inner] = 1
            total = np.cumsum(repeated, dtype=np.int32)[:-1]
            total[PASSAGE:] -= total[:-PASSAGE].copy()
            covered = total > 0
            out, at = [], 0
            for doc_id, length in zip(row["doc_ids"], row["lengths"], strict=True):
                own = covered[at : at + length]
                edges = np.flatnonzero(np.diff(np.r_[False, own, False].astype(np.int8)))
                kept = text[at : at + length][~own] if len(edges) else text[at : at + length]
                out.append((doc_id, length, edges.tolist(), kept.tobytes()))
                at += length
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    return blocks.mapInArrow(run, "doc_id long, n_bytes long, removed array<long>, kept binary")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, ``removed`` (byte offsets, start and end in turn) and ``kept``.

    ``kept`` is the text's UTF-8 bytes without the removed ones.  Passages never
    reach across documents.  A null text is empty; of rows with one id, or with
    none, any one counts as the earlier; other columns are ignored; an empty table
    gives no rows.
    """
    blocks = cut_lineage(_write_blocks(documents))
    count = blocks.count()
    merges = max(MIN_MERGES, -(-count // BLOCKS_PER_MERGE))
    # Compressed blocks look small to the planner, so their tasks are counted here.
    tasks = max(1, -(-count // BLOCKS_PER_TASK))
    dealt = blocks.repartition(tasks, "block")
    repeated = (
        _seed_runs(blocks, merges).repartition(merges, "merge").groupBy("merge")
        .applyInArrow(_repeated_seeds, "block long, merge long, bits binary")
        .groupBy("block").agg(F.collect_list(F.struct("merge", "bits")).alias("repeated"))
        .repartition(tasks, "block")
    )
    runs = cut_lineage(_suffix_runs(dealt.join(repeated, "block", "left"), merges))
    verdicts = (
        runs.drop("times", "places").repartition(merges, "merge").groupBy("merge")
        .applyInArrow(_merge, "block long, merge long, verdicts binary")
    )
    found = (
        runs.select("block", "merge", "sizes", "times", "places").join(verdicts, ["block", "merge"])
        .groupBy("block").agg(F.collect_list(F.struct("sizes", "times", "places", "verdicts")).alias("found"))
        .repartition(tasks, "block")
    )
    return _cut(dealt.join(found, "block", "left"))
