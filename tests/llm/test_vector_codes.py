"""Compressed vectors against a plain Lloyd iteration over all pairs."""

import math

import numpy as np
import pytest

from kindred.llm.space_trees import grow, nearest_entries
from kindred.llm.vector_codes import compress_vectors


def distances(points, book):
    return ((points[:, None, :] - book[None]) ** 2).sum(axis=2)


def plain_version(rows, parts=4, entries=256, rounds=4):
    kept = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    points = np.array([[math.floor(1024 * x) for x in v] for _, v in kept], np.int64)
    pieces = np.split(points, parts, axis=1)
    books = [p[:entries].copy() for p in pieces]
    for _ in range(rounds):
        for piece, book in zip(pieces, books, strict=True):
            near = distances(piece, book).argmin(axis=1)
            for e in np.unique(near):
                book[e] = piece[near == e].sum(axis=0) // (near == e).sum()
    far = [distances(p, b) for p, b in zip(pieces, books, strict=True)]
    codes = np.stack([f.argmin(axis=1) for f in far], axis=1)
    error = sum(f.min(axis=1) for f in far)
    return sorted(str((k[0], c.tolist(), int(e))) for k, c, e in zip(kept, codes, error, strict=True)), np.stack(books)


def check(table, **options):
    coded, books = compress_vectors(table, **options)
    rows, expected = plain_version(table.select("vec_id", "embedding").collect(), **options)
    assert books.tolist() == expected.tolist()
    assert sorted(str((r.row.vec_id, r.codes, r.error)) for r in coded.collect()) == rows


def test_all_vectors(spark, data_root):
    check(spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet"))


def test_odd_vectors(spark):
    rnd = np.random.default_rng(1)
    vectors = rnd.integers(-3, 3, (900, 8)) / 1024  # many ties and copies
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    rows += [(2_000 + i, v, 1, None) for i, v in enumerate([None, [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [-math.inf] * 8])]
    rows += [(None, [0.25] * 8, 1, "x"), (7, [9_000.0] * 8, 1, "x"), (7, [-9_000.0] * 8, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, error int, codes string").repartition(3)
    check(table)
    check(table, parts=2, entries=5, rounds=2)
    check(table.where("vec_id < 3"))
    coded, books = compress_vectors(table.limit(0))
    assert coded.count() == 0
    assert books.size == 0


@pytest.mark.parametrize("scale", [3, 1_000, 2**24])
def test_two_trees_find_the_nearest_entries(scale):
    rnd = np.random.default_rng(scale)
    for n, known, width in [(1, 1, 1), (5, 300, 2), (3_000, 7, 3), (5_000, 256, 16), (700, 1, 4)]:
        centres = rnd.integers(-scale, scale + 1, (20, width))
        points = np.clip(centres[rnd.integers(0, 20, n)] + rnd.integers(-2, 3, (n, width)), -scale, scale)
        entries = points[rnd.integers(0, n, known)] + rnd.integers(-1, 2, (known, width))
        tree = grow(points)
        codes, sums, counts = nearest_entries(tree, entries)
        far = np.stack([((points - e) ** 2).sum(axis=1) for e in entries], axis=1)
        expected = far.argmin(axis=1)
        assert codes.tolist() == expected[tree.order].tolist()
        assert counts.tolist() == np.bincount(expected, minlength=known).tolist()
        total = np.zeros_like(entries)
        np.add.at(total, expected, points)
        assert sums.tolist() == total.tolist()
