"""Quality rules: surface counts plus a trained text classifier.

Each document gets word, symbol and repetition counts and the calibrated
probabilities of two logistic regressions over hashed word and character
n-grams: one for junk (``quality`` = 0) and one for toxic text (``toxic`` = 1).
Fixed thresholds turn these into one verdict.

The classifier is fitted on a bounded sample of labelled rows
(``MAX_LABELLED_ROWS``); every document is counted and scored whole, within the
Arrow batch it arrives in, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from kindred.llm.arrow import add_columns, text_bytes
from kindred.llm.words import LOWER

MAX_LABELLED_ROWS = 6_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_JUNK_PROBABILITY = 0.5
MAX_TOXIC_PROBABILITY = 0.5

HASH_BITS = 18
SELECTED_FEATURES = 1_024
CHARACTERS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - HASH_BITS)


@dataclass(frozen=True)
class QualityModel:
    """Weights per hashed feature, and the bias and slope of each head's calibration.

    Column 0 is the junk head and column 1 the toxic head.
    """

    weights: np.ndarray
    slope: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        logits = self.weights[features].sum(axis=0) * self.slope + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


class FeatureHasher:
    """Distinct hashed n-grams of a text: characters within and across words, words, word pairs."""

    def __init__(self) -> None:
        self._last = np.zeros(1 << HASH_BITS, np.int64)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
        grams = np.zeros(max(0, len(text) - CHARACTERS + 1), np.uint64)
        for i in range(CHARACTERS):
            grams |= text[i : i + len(grams)] << np.uint64(8 * i)
        word = np.fromiter(map(crc32, words), np.uint64, len(words))
        pairs = word[:-1] * np.uint64(31) + word[1:]
        codes = np.concatenate([grams, word + np.uint64(1 << 40), pairs + np.uint64(1 << 41)])
        hashed = ((codes * _MIX) >> _SHIFT).astype(np.int64)
        order = np.arange(len(hashed))
        self._last[hashed] = order
        return hashed[self._last[hashed] == order]


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs at least twice in the text."""
    n = len(words) - 2
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    code = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pair = np.unique(code[:-1] * len(ids) + code[1:], return_inverse=True)[1]
    _, window, count = np.unique(
        pair[:-1] * len(ids) + code[2:], return_inverse=True, return_counts=True
    )
    repeated = count[window] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + n] |= repeated
    return int(covered.sum())


def surface_counts(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, their code points, markup symbols, repeated lines and repeated words."""
    letters = b"".join(words)
    continuation = np.frombuffer(letters, np.uint8) & 0xC0 == 0x80
    symbols = len(text) - len(text.translate(None, b"#*$%&|<>"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(letters) - int(continuation.sum()),
        symbols,
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def fails_counts(n_words: int, n_repeated: int) -> bool:
    """Too short, or mostly repetition."""
    return n_words < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_PERCENT * n_words


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 400) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x), np.float32)]).astype(np.float32)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(15):
        probe = x.T @ (x @ probe)
        largest = np.linalg.norm(probe)
        probe /= largest
    step = np.float32(1 / (largest / 4 / len(x) + ridge))
    w = ahead = np.zeros(x.shape[1], np.float32)
    t = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -80, 80))) - y
        new = ahead - step * (x.T @ error / np.float32(len(x)) + np.float32(ridge) * ahead)
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead = new + np.float32((t - 1) / t_new) * (new - w)
        w, t = new, t_new
    return w


def _fit_head(rows: list[np.ndarray], y: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Hashed weights, calibration slope and bias of one label.

    Features are chosen by the chi-square of their presence; two thirds of the
    rows fit the weights and the others the calibration.
    """
    size = 1 << HASH_BITS
    weights = np.zeros(size, np.float32)
    fold = np.arange(len(rows)) % 3 == 0
    if min(y[fold].sum(), y[~fold].sum(), (~y[fold]).sum(), (~y[~fold]).sum()) < 1:
        return weights, 0.0, -40.0
    counts = [
        np.bincount(np.concatenate([r for r, m in zip(rows, mask, strict=True) if m]), minlength=size)
        for mask in (~fold & y, ~fold & ~y)
    ]
    positive, negative = (~fold & y).sum(), (~fold & ~y).sum()
    share = (counts[0] + counts[1]) / (positive + negative)
    spread = share * (1 - share)
    gap = counts[0] / positive - counts[1] / negative
    chi = np.divide(gap * gap, spread, out=np.zeros(size), where=spread > 0)
    chosen = np.argsort(-chi, kind="stable")[:SELECTED_FEATURES]
    column = np.full(size, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(rows), len(chosen)), np.float32)
    for i, r in enumerate(rows):
        at = column[r]
        x[i, at[at >= 0]] = 1
    w = _fit_logistic(x[~fold], y[~fold].astype(np.float32), ridge=1e-4)
    weights[chosen] = w[:-1]
    held = (x[fold] @ w[:-1] + w[-1]).astype(np.float32)
    scale = max(float(np.abs(held).max()), 1e-6)
    # Smoothed targets keep the calibrated probabilities off 0 and 1.
    high, low = (y[fold].sum() + 1) / (y[fold].sum() + 2), 1 / ((~y[fold]).sum() + 2)
    slope, bias = _fit_logistic(held[:, None] / scale, np.where(y[fold], high, low), 1e-6, 4_000)
    slope = float(slope) / scale
    return weights, slope, float(bias) + slope * float(w[-1])


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS
) -> QualityModel:
    """Fit both heads on at most ``max_rows`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id, quality and toxic; rows with a null id or quality are
    left out and a null toxic counts as 0.  Of repeated ids one row counts.
    Documents that the surface counts reject teach nothing and are left out.  A
    head without examples of both kinds never rejects.
    """
    picked = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .select("doc_id", "quality", F.coalesce("toxic", F.lit(0)).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "quality", "toxic")
        .limit(max_rows)
        .dropDuplicates(["doc_id"])
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = FeatureHasher()
        for batch in batches:
            ids, quality, toxic, features = [], [], [], []
            for i, text in enumerate(text_bytes(batch.column("text"))):
                words = text.translate(LOWER).split()
                if not fails_counts(len(words), repeated_words(words)):
                    ids.append(batch.column("doc_id")[i].as_py())
                    quality.append(batch.column("quality")[i].as_py())
                    toxic.append(batch.column("toxic")[i].as_py())
                    features.append(hasher(words).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(quality, pa.int32()),
                 pa.array(toxic, pa.int32()), pa.array(features, pa.binary())],
                ["doc_id", "quality", "toxic", "features"],
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = sorted(
            (r["doc_id"], r["quality"], r["toxic"], r["features"])
            for b in batches for r in b.to_pylist()
        )
        rows = [np.frombuffer(r[3], np.int32) for r in sample]
        for head, y in enumerate(([r[1] == 0 for r in sample], [r[2] == 1 for r in sample])):
            weights, slope, bias = _fit_head(rows, np.array(y, bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array([head], pa.int32()), pa.array([weights.tobytes()]),
                 pa.array([slope]), pa.array([bias])],
                ["head", "weights", "slope", "bias"],
            )

    described = (
        texts.mapInArrow(describe, "doc_id long, quality int, toxic int, features binary")
        .dropDuplicates(["doc_id"])
        .repartition(1)
    )
    heads = described.mapInArrow(fit, "head int, weights binary, slope double, bias double")
    found = {r["head"]: r for r in heads.collect()}
    return QualityModel(
        np.column_stack([np.frombuffer(found[h]["weights"], np.float32) for h in (0, 1)]),
        np.array([found[h]["slope"] for h in (0, 1)]),
        np.array([found[h]["bias"] for h in (0, 1)]),
    )


def judge_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with counts, probabilities and the verdict ``kept`` for every row.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, junk_probability, toxic_probability and kept; input columns of
    these names are replaced and all others stay.  A null text counts as empty:
    no words, so it is rejected.  Repeated rows are judged alike; an empty
    table gives an empty result.
    """
    fields = [StructField(n, LongType()) for n in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    fields += [
        StructField("base_failed", BooleanType()),
        StructField("junk_probability", DoubleType()),
        StructField("toxic_probability", DoubleType()),
        StructField("kept", BooleanType()),
    ]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        hasher, scorer = FeatureHasher(), shared.value

        def judge(batch: pa.RecordBatch) -> list:
            rows = []
            for text in text_bytes(batch.column("text")):
                counts = surface_counts(text, text.split())
                junk, toxic = scorer.probabilities(hasher(text.translate(LOWER).split()))
                failed = fails_counts(counts[0], counts[4])
                kept = not failed and junk <= MAX_JUNK_PROBABILITY and toxic <= MAX_TOXIC_PROBABILITY
                rows.append((*counts, failed, float(junk), float(toxic), bool(kept)))
            return [list(column) for column in zip(*rows, strict=True)]

        return judge

    return add_columns(documents, fields, make)
