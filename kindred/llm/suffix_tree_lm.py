"""Language-model scores by a probabilistic suffix tree over words.

The model is learnt from a part of the corpus and scores every document:

* all words, and all sequences of up to ``DEPTH`` words and the next one that
  occur ``MIN_COUNT`` times, are counted, however large the corpus;
* a context becomes a state if what follows it diverges enough from what
  follows its next shorter suffix; its next-word probabilities are discounted
  and interpolated with those of that suffix, down to the single words;
* a word seen in no learning text has the probability that the discount frees.

A text is scored by the longest state that ends before each word.  All contexts
with the same last word form a branch of the tree.  Each word of a text travels
once, with the ``DEPTH`` words before it, to the task that owns the branch; that
task learns the branch and scores the texts by it.  Branches of frequent words
are split by the word before; what follows such a word is counted beforehand, as
every part of its branch needs all of it.

Words are known by 64-bit codes.  They travel as numbers, the smallest for the
most frequent, in packed arrays.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.arrow import slices, text_bytes
from kindred.llm.words import lower_words
from kindred.sources.workspace import cut_lineage

DEPTH = 3
MIN_COUNT = 2
MIN_DIVERGENCE = 0.02
NEXT_DISCOUNT = 0.75
#: So many of the most frequent words have short numbers, and their counts in memory while scoring.
COMMON_WORDS = 2_000_000
#: Tokens whose branches are learnt together.
BUCKET_TOKENS = 2_000_000
#: Bytes of numbered texts that are dealt out together, 8 for each token.
DEALT_BYTES = 16_000_000
#: Texts whose scores are added up together.
SUMMED_TEXTS = 4096
_FLUSH = 600_000
#: The end of a text, counted as a token; no word is empty.
END = b""
#: The number that stands before the first word of a text.
START = 0
_RARE = 1 << 63
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_code(word: bytes) -> int:
    """A 63-bit code, with the highest bit set."""
    return xxhash.xxh3_64_intdigest(word) | _RARE


class _WordNumbers(dict):
    """Numbers of words, looked up when first asked for; words without one have their code."""

    def __init__(self, codes: np.ndarray, numbers: np.ndarray):
        self.codes, self.numbers = codes, numbers

    def __missing__(self, word: bytes) -> int:
        if len(self) > _FLUSH:
            self.clear()
        code = word_code(word)
        at = self.codes.searchsorted(np.uint64(code))
        found = at < len(self.codes) and self.codes[at] == code
        number = self[word] = int(self.numbers[at]) if found else code
        return number


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers with equal bytes of all numbers side by side, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(planes: bytes | pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row of packed arrays for each bucket; the order within a bucket is kept."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
    ends = np.r_[cuts[1:], len(bucket)] if len(cuts) else cuts
    sorted_columns = [c[order] for c in columns.values()]
    packed = [
        pa.array([pa.compress(_planes(c[a:b]), "zstd", asbytes=True) for a, b in zip(cuts, ends, strict=True)], pa.binary())
        for c in sorted_columns
    ]
    first = [pa.array(bucket[cuts], pa.int64()), pa.array(ends - cuts, pa.int64())]
    return pa.RecordBatch.from_arrays([*first, *packed], ["bucket", "size", *columns])


def _unpacked(table: pa.Table, column: str, kind: type = np.uint64) -> np.ndarray:
    parts = zip(table.column("size").to_pylist(), table.column(column), strict=True)
    found = [_from_planes(pa.decompress(packed.as_buffer(), 8 * size, "zstd")) for size, packed in parts]
    return np.concatenate([np.empty(0, np.uint64), *found]).view(kind)


def count_words(documents: DataFrame) -> DataFrame:
    """(code, n) of all lower-cased words and of the ends of texts, counted per task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            codes = np.fromiter(map(word_code, counts), np.uint64, len(counts)).view(np.int64)
            batch = pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts.values(), pa.int64())], ["code", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in text_bytes(batch.column("text")):
                counts.update(lower_words(text))
                counts[END] += 1
                if len(counts) > _FLUSH:
                    yield flushed()
        yield flushed()

    found = documents.select("text").mapInArrow(run, "code long, n long")
    return found.groupBy("code").agg(F.sum("n").alias("n"))


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of numbered texts, the text of each and its place there."""
    texts = part.column("words").to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) // 8
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.concatenate([_from_planes(text) for text in texts]), np.repeat(np.arange(len(texts)), sizes), place


def _before(words: np.ndarray, place: np.ndarray, distance: int) -> np.ndarray:
    """The token ``distance`` places before each one, or ``START``."""
    earlier = np.r_[np.zeros(min(distance, len(words)), np.uint64), words[:-distance]]
    return np.where(place >= distance, earlier, np.uint64(START))


def _summed(first: np.ndarray, second: np.ndarray, n: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs, ordered by their second number, and how often each occurs."""
    known, number = np.unique(np.r_[first, second], return_inverse=True)
    key = number[len(first) :] * len(known) + number[: len(first)]
    if n is None:
        key, total = np.unique(key, return_counts=True)
    else:
        key, place = np.unique(key, return_inverse=True)
        total = np.bincount(place, n, len(key)).astype(np.int64)
    width = max(len(known), 1)
    return known[key % width], known[key // width], total


class Branches:
    """Which buckets own the contexts that end in a word: one, or several for a frequent word."""

    def __init__(self, counts: np.ndarray, buckets: int, complete: bool):
        self.buckets = buckets
        #: Numbers of common words are smaller; if ``complete``, no other word occurs ``MIN_COUNT`` times.
        self.common, self.complete = np.uint64(len(counts)), complete
        #: By word number; ``START`` and rare words have one part.
        self.parts = np.minimum(counts // BUCKET_TOKENS + 1, buckets)

    def n_parts(self, last: np.ndarray) -> np.ndarray:
        return self.parts[np.where(last < len(self.parts), last, np.uint64(START)).astype(np.int64)]

    def _spread(self, words: np.ndarray) -> np.ndarray:
        return ((words * _MIX) >> np.uint64(33)).astype(np.int64)

    def bucket(self, last: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return (self._spread(last) + self._spread(earlier) % self.n_parts(last)) % self.buckets

    def all_buckets(self, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The position of each word, repeated for each of its buckets, and these buckets."""
        parts = self.n_parts(last)
        at = np.repeat(np.arange(len(last)), parts)
        part = np.arange(len(at)) - np.repeat(np.cumsum(parts) - parts, parts)
        return at, (self._spread(last)[at] + part) % self.buckets


def count_pairs(numbered: DataFrame, branches: Branches) -> DataFrame:
    """Packed (last, word, n, word_n) for each bucket: pairs in learning texts that it can't count by itself.

    These are neighbouring words that occur ``MIN_COUNT`` times, if the branch of
    the first is split or the second is not a common word.  ``word_n`` is the
    count of the second alone, if it is not common.
    """
    buckets = branches.buckets

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, DEALT_BYTES):
                words, _, place = _tokens(part)
                before = _before(words, place, 1)
                asked = branches.n_parts(before) > 1
                if not branches.complete:
                    asked |= words >= branches.common
                last, word, n = _summed(before[asked], words[asked], None)
                yield _packed((word % np.uint64(buckets)).astype(np.int64), {"last": last, "word": word, "n": n})

    def count(table: pa.Table) -> pa.Table:
        last, word, n = _summed(_unpacked(table, "last"), _unpacked(table, "word"), _unpacked(table, "n", np.int64))
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[first, len(word)])
        word_n = np.repeat(np.add.reduceat(n, first), sizes)
        often = (n >= MIN_COUNT) & (last != START)
        at, bucket = branches.all_buckets(last[often])
        columns = {"last": last, "word": word, "n": n, "word_n": word_n}
        return pa.Table.from_batches([_packed(bucket, {name: c[often][at] for name, c in columns.items()})])

    found = numbered.where("learns").select("words").mapInArrow(deal, "bucket long, size long, last binary, word binary, n binary")
    schema = "bucket long, size long, last binary, word binary, n binary, word_n binary"
    return found.groupBy("bucket").applyInArrow(count, schema)


def deal_windows(numbered: DataFrame, branches: Branches) -> DataFrame:
    """Tokens with the ``DEPTH`` tokens before them, packed for the bucket of their branch.

    The first token of a text belongs to no branch.

    ``owner`` is twice the text's row, and one more if the text is learnt from.
    """
    names = [f"back{d}" for d in range(1, DEPTH + 1)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, DEALT_BYTES):
                words, text, place = _tokens(part)
                owner = part.column("row").to_numpy() * 2 + part.column("learns").to_numpy(zero_copy_only=False)
                back = [_before(words, place, d) for d in range(1, DEPTH + 1)]
                if branches.complete:
                    # A context with a word that isn't common occurs too seldom to be learnt.
                    for column in back:
                        column[column >= branches.common] = START
                later = back[0] != START
                back = [column[later] for column in back]
                # Sorted numbers take less room.
                order = np.argsort((back[0] << np.uint64(32)) + back[1])
                columns = dict(zip(names, back, strict=True)) | {"word": words[later], "owner": owner[text[later]]}
                yield _packed(branches.bucket(*back[:2])[order], {name: c[order] for name, c in columns.items()})

    fields = ", ".join(f"{name} binary" for name in [*names, "word", "owner"])
    return numbered.select("row", "learns", "words").mapInArrow(deal, f"bucket long, size long, {fields}")


def learn(
    context: np.ndarray, n: np.ndarray, total: np.ndarray, before: np.ndarray, contexts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States among ``contexts`` contexts, from the sequences that occur often enough.

    For each sequence ``context`` numbers its context, which occurs ``total``
    times, and ``before`` is the probability of its last word after the next
    shorter suffix.  Returns what each context adds to the log10 probability of a
    text, what each sequence adds, and the probability of its last word.  A state
    adds what it leaves to the shorter suffix; a known next word takes that back
    and adds its gain over the shorter suffix.
    """

    def by_context(values: np.ndarray) -> np.ndarray:
        return np.bincount(context, values, contexts)

    plain, discounted = n / total, (n - NEXT_DISCOUNT) / total
    left = 1 - by_context(discounted)
    # Kullback-Leibler divergence of the known next words, and of all others together.
    other, other_before = (np.maximum(1 - by_context(x), 1e-9) for x in (plain, before))
    divergence = by_context(plain * np.log(plain / before)) + other * np.log(other / other_before)
    state = (divergence >= MIN_DIVERGENCE) & (left < 1)
    left = np.where(state, np.maximum(left, 1e-9), 1.0)
    p = np.where(state[context], discounted + left[context] * before, before)
    return np.log10(left), np.log10(p / left[context] / before), p


def _renumbered(columns: list[np.ndarray], common: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct words of all columns in order, and the columns with the places of their words there."""
    used = np.zeros(common, bool)
    for column in columns:
        used[column[column < common]] = True
    place = np.cumsum(used) - 1
    rare = np.unique(np.concatenate([column[column >= common] for column in columns]))
    first = np.flatnonzero(used).astype(np.uint64)

    def placed(column: np.ndarray) -> np.ndarray:
        out, low = np.empty(len(column), np.int64), column < common
        out[low] = place[column[low]]
        out[~low] = len(first) + np.searchsorted(rare, column[~low])
        return out

    return np.r_[first, rare], [placed(column) for column in columns]


def score_branches(windows: pa.Table, pairs: pa.Table, counts: np.ndarray, tokens: int, discount: float) -> pa.Table:
    """Packed (row, score) for each block of texts: what the contexts of one bucket add to their log10 probabilities."""
    owner = _unpacked(windows, "owner", np.int64)
    learns = (owner & 1).astype(np.float64)
    back = [_unpacked(windows, f"back{d}") for d in range(1, DEPTH + 1)]
    columns = [*back, _unpacked(windows, "word"), _unpacked(pairs, "last"), _unpacked(pairs, "word")]
    known, (*back, word, last, follower) = _renumbered(columns, len(counts))
    del columns
    width = len(known)

    common = known < len(counts)
    word_n, total = np.zeros(width), np.bincount(back[0], learns, width)
    word_n[common] = total[common] = counts[known[common].astype(np.int64)]
    word_n[follower[~common[follower]]] = _unpacked(pairs, "word_n", np.int64)[~common[follower]]
    # A bucket may own only a part of a frequent word's branch; its pairs are given.
    key, sequence = np.unique(np.r_[back[0] * width + word, last * width + follower], return_inverse=True)
    sequence, given = sequence[: len(owner)], sequence[len(owner) :]
    n = np.bincount(sequence, learns, len(key))
    n[given] = _unpacked(pairs, "n", np.int64)
    repeated = np.flatnonzero(n >= MIN_COUNT)
    context, after = np.divmod(key[repeated], max(width, 1))
    before = (word_n[after] - discount) / max(tokens, 1)
    stays, gains, p = learn(context, n[repeated], total[context], before, width)
    gain, after = np.zeros(len(n)), np.full(len(n), np.nan)
    gain[repeated], after[repeated] = gains, p
    value = stays[back[0]] + gain[sequence]
    probability = after[sequence]

    # Longer contexts, for the windows whose shorter context occurs often enough.
    start = np.searchsorted(known, np.uint64(START))
    begins = start < width and known[start] == START
    left, context = np.arange(len(owner)), back[0]
    for earlier in back[1:]:
        inside = earlier[left] != start if begins else np.ones(len(left), bool)
        left, context = left[inside], context[inside]
        _, context = np.unique(context * width + earlier[left], return_inverse=True)
        total = np.bincount(context, learns[left])
        often = total[context] >= MIN_COUNT
        left, context = left[often], context[often]
        if not len(left):
            break
        _, first, sequence = np.unique(context * width + word[left], return_index=True, return_inverse=True)
        n = np.bincount(sequence, learns[left])
        repeated = np.flatnonzero(n >= MIN_COUNT)
        first = first[repeated]
        stays, gains, p = learn(context[first], n[repeated], total[context[first]], probability[left[first]], len(total))
        gain, after = np.zeros(len(n)), np.full(len(n), np.nan)
        gain[repeated], after[repeated] = gains, p
        value[left] += stays[context] + gain[sequence]
        probability[left] = after[sequence]

    scored = (owner >= 0) & (value != 0)
    rows, place = np.unique(owner[scored] >> 1, return_inverse=True)
    score = np.bincount(place, value[scored], len(rows)).astype(np.float64)
    return pa.Table.from_batches([_packed(rows // SUMMED_TEXTS, {"row": rows, "score": score})])


def add_scores(parts: pa.Table) -> pa.Table:
    """(row, score): the sums of what the buckets found for a block of texts."""
    rows, place = np.unique(_unpacked(parts, "row", np.int64), return_inverse=True)
    return pa.table({"row": rows, "score": np.bincount(place, _unpacked(parts, "score", np.float64), len(rows))})


def score_documents(documents: DataFrame, learning: DataFrame | Column) -> DataFrame:
    """Every row of ``documents`` scored by a model learnt from the texts of ``learning``.

    ``learning`` may also be a condition that picks rows of ``documents``; each
    text is then sent only once.

    Returns doc_id, n_tokens (words and one end), n_known (those that the
    learning texts hold), train_tokens, base_score (log10 probability by single
    words with add-one smoothing) and score (by the suffix tree).  A null or
    empty text is its end alone; repeated rows are scored each for itself; other
    columns are ignored.  Without learning texts every token is unknown and
    certain to be so: both scores are 0.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    number = F.monotonically_increasing_id()
    if isinstance(learning, Column):
        texts = documents.select(doc_id, "text", F.coalesce(learning, F.lit(False)).alias("learns"), number.alias("row"))
        learning = texts.where("learns")
    else:
        # Texts that are only learnt from have no row.
        texts = documents.select(doc_id, "text", F.lit(False).alias("learns"), number.alias("row")).union(
            learning.select(F.lit(None).cast("long"), "text", F.lit(True), F.lit(-1).cast("long"))
        )
    words = cut_lineage(count_words(learning))
    stats = words.agg(
        F.sum("n"), F.count("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    tokens, distinct, once, twice = (x or 0 for x in stats)
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
    repeated = words.where(F.col("n") >= MIN_COUNT)
    common = repeated.orderBy(F.desc("n"), "code").limit(COMMON_WORDS).toArrow()
    codes, counts = common.column("code").to_numpy().view(np.uint64), common.column("n").to_numpy()
    order = np.argsort(-counts, kind="stable")
    codes, counts = codes[order], np.r_[0, counts[order]].astype(np.int64)
    order = np.argsort(codes)
    complete = len(codes) < COMMON_WORDS
    shared = documents.sparkSession.sparkContext.broadcast((codes[order], order + 1, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *given, times = shared.value
        number = _WordNumbers(*given).__getitem__
        base = np.log10((times + 1) / (tokens + distinct + 1))
        single = np.log10(np.maximum(times - discount, 1e-9) / max(tokens, 1))
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.binary()]
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text in text_bytes(part.column("text")):
                    names = [*lower_words(text), END]
                    found = np.fromiter(map(number, names), np.uint64, len(names))
                    known = found < len(times)
                    at = found[known].astype(np.int64)
                    rows.append((
                        len(names), len(at), float(base[at].sum()), float(single[at].sum()),
                        found[~known].view(np.int64), _planes(found),
                    ))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), part.column("learns"),
                     *(pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True))],
                    ["row", "doc_id", "learns", "n_tokens", "n_known", "base_score", "score", "rare", "words"],
                )

    numbered = cut_lineage(texts.select("row", "doc_id", "learns", "text").mapInArrow(
        run, "row long, doc_id long, learns boolean, n_tokens long, n_known long, base_score double, score double, "
        "rare array<long>, words binary",
    ))
    branches = Branches(counts, (numbered.agg(F.sum("n_tokens")).first()[0] or 0) // BUCKET_TOKENS + 1, complete)

    def score(windows: pa.Table, pairs: pa.Table) -> pa.Table:
        return score_branches(windows, pairs, shared.value[-1], tokens, discount)

    by_tree = deal_windows(numbered, branches).groupBy("bucket").cogroup(
        count_pairs(numbered, branches).groupBy("bucket")
    ).applyInArrow(score, "bucket long, size long, row binary, score binary")
    by_tree = by_tree.groupBy("bucket").applyInArrow(add_scores, "row long, score double")

    parts = numbered.where("row >= 0").drop("learns", "words")
    count = F.coalesce("n", F.lit(0))
    log_word = F.log10(
        F.when(count > 0, count - discount).otherwise(discount * max(distinct, 1)) / max(tokens, 1)
    )
    looked_up = (
        parts.select("row", F.explode("rare").alias("code"))
        .join(words.where(F.col("n") <= int(counts[-1])) if len(codes) else words, "code", "left")
        .select(
            "row",
            F.lit(None).cast("long").alias("doc_id"),
            F.lit(0).cast("long").alias("n_tokens"),
            F.when(count > 0, 1).otherwise(0).cast("long").alias("n_known"),
            F.log10((count + 1) / F.lit(float(tokens + distinct + 1))).alias("base_score"),
            (log_word if tokens else F.lit(0.0)).alias("score"),
        )
    )
    nothing = [F.lit(None).cast("long").alias("doc_id"), *(F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known"))]
    by_tree = by_tree.select("row", *nothing, F.lit(0.0).alias("base_score"), "score")
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return (
        parts.drop("rare").select(looked_up.columns).union(looked_up).union(by_tree)
        .groupBy("row").agg(F.max("doc_id").alias("doc_id"), *sums)
        .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )
