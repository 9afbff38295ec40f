"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, credentials and chat calls here are made up for the tests.
"""

import base64
import bz2
import gzip
import itertools
import os
import random
import time
import urllib.parse
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from kindred.llm import decontamination, repeated_passages, secrets, suffix_tree_lm
from kindred.llm.components import connected_components
from kindred.llm.decontamination import find_benchmark_passages
from kindred.llm.jobs import rank_file
from kindred.llm.loser_tree import front_code, merge_runs
from kindred.llm.main_text import PageLines, extract_main_text, main_text, shared_lines
from kindred.llm.packing import Packer, pack_documents
from kindred.llm.quality_rules import fit_quality_model, judge_quality, repeated_words
from kindred.llm.repeated_passages import remove_repeated_passages
from kindred.llm.resampling import resample
from kindred.llm.secrets import find_secrets, mask_secrets
from kindred.llm.simhash import near_duplicates, simhash
from kindred.llm.suffix_tree_lm import score_documents
from kindred.llm.tool_calls import argument_errors, link_tool_calls

ODD_TEXTS = [None, "", " ", "one", "é ü\n\n", "same text", "same text", "long " * 30_000]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty, long and repeated rows, and extra columns named like results."""
    rows = [(i if i % 3 else None, t, "x", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, secrets int")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return {
        n: spark.read.parquet(f"{data_root}/sf0.01/{n}.parquet") for n in ("documents", "labels", "benchmark")
    }


def words(rnd, n):
    return " ".join(rnd.choice(["the", "of", "né", "tion", "er", "onble"]) + rnd.choice("abc") for _ in range(n))


def test_packing_round_trip(spark, tables, odd):
    docs = tables["documents"].select("doc_id", "text").union(odd.select(F.lit(-1) * F.col("doc_id"), "text"))
    rows = pack_documents(docs, rank_file()).collect()
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for doc_id, text in tables["documents"].select("doc_id", "text").limit(200).collect():
        joined = [i for _, ids in sorted(pieces[doc_id]) for i in ids]
        assert joined == [*coder.encode(text or "", add_special_tokens=False).ids, 1]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 2_048 or end < 2_048 and end & (end - 1) == 0
    assert pack_documents(docs.limit(0), rank_file()).count() == 0


def test_long_white_space_is_encoded_like_any_other(spark):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    million = 10**6
    texts = [" " * million, "a" + "\n" * million + "b", "x" + " " * million + " b  c ", "é" + "\t\n " * 20_000 + "\x1c d" + "\u2003" * 12_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: [] for i in range(len(texts))}
    for r in sorted(pack_documents(rows, rank_file()).collect(), key=lambda r: r.start):
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        assert found[i] == [*coder.encode(text, add_special_tokens=False).ids, 1]


def test_packer_carries_pieces_between_buffers():
    packer = Packer(0, window=64)
    rnd = random.Random(1)
    lengths = [rnd.randint(1, 200) for _ in range(300)]
    rows = []
    for i, n in enumerate(lengths):
        packer.add(i, np.arange(n, dtype="<u4"))
        if i % 50 == 49:
            packer.pack(last=i == 299)
            rows += packer.take().to_pylist()
    assert sum(r["length"] for r in rows) == sum(lengths)


def test_secrets_are_found_through_layers():
    plain = 'password = "hunter22x"'
    assert find_secrets(plain)[0] == [(0, "assign", 21)]
    wrapped = [
        urllib.parse.quote(plain, safe=""),
        urllib.parse.quote(urllib.parse.quote(plain, safe=""), safe=""),
        base64.b64encode(plain.encode()).decode(),
        base64.b64encode(base64.b64encode(plain.encode())).decode(),
        base64.b64encode(gzip.compress(plain.encode())).decode(),
        "".join(f"\\u{ord(c):04x}" for c in plain),
    ]
    for text in wrapped:
        base, found = find_secrets("é " + text + " end")
        assert not base
        assert [k for _, k, _ in found] == ["assign"]
        assert 2 <= found[0][0] < found[0][2] <= 2 + len(text)
    # The Kelvin sign is no letter k, and a failed match uses up its text.
    assert find_secrets("toKen: abcdefgh")[0] == []
    assert find_secrets("password=api_key=abcdef")[0] == [(0, "assign", 23)]


def test_every_copy_of_an_encoded_secret_is_found():
    wrapped = base64.b64encode(b'password = "hunter22x" ').decode()
    text = f"{wrapped} and {wrapped}, %41"
    found = find_secrets(text)[1]
    assert len(found) == 2
    assert found[0][2] <= len(wrapped) < len(wrapped) + 5 <= found[1][0]


def test_data_that_expands_to_itself_ends_the_scan(monkeypatch):
    monkeypatch.setattr(secrets, "_expanded", lambda data: [(0, len(data), data)])
    assert len(find_secrets(base64.b64encode(b"token: abcdefgh").decode())[1]) == 1


def _encoded(data: bytes) -> str:
    return base64.b64encode(data).decode()


# The credentials in these texts are made up for the test.
_HIDDEN = b"some words before it, password = 'hunter22x' and some words after it, to fill more than one line"


@pytest.mark.parametrize("text", [
    base64.encodebytes(_HIDDEN).decode(),
    base64.encodebytes(_HIDDEN).decode().replace("\n", "\r\n  "),
    base64.encodebytes(_HIDDEN).decode().replace("\n", "\\n"),
    base64.encodebytes(gzip.compress(_HIDDEN)).decode(),
    *(prefix + _encoded(_HIDDEN) for prefix in ("path/", "ab/", "a-", "k_", "/")),
    "path/" + _encoded(bz2.compress(_HIDDEN)),
    *(_encoded(_HIDDEN.decode().encode(code)) for code in ("utf-16", "utf-16-be", "utf-32")),
    _encoded(gzip.compress(b"nothing here") + gzip.compress(_HIDDEN)),
    _encoded(gzip.compress(_HIDDEN[:30]) + gzip.compress(_HIDDEN[30:])),
    _encoded(gzip.compress(zlib.compress(_HIDDEN))),
    _encoded(bytes(range(128, 256)) + _HIDDEN),
    _encoded(gzip.compress(_HIDDEN * 50)[:-9]),
    urllib.parse.quote(gzip.compress(_HIDDEN)),
])
def test_secrets_in_unusual_wrappings(text):
    base, found = find_secrets(f"see {text} end")
    assert not base
    assert {kind for _, kind, _ in found} == {"assign"}
    assert all(4 <= start < end <= 4 + len(text) for start, _, end in found)


def test_plain_positions_behind_a_prefix_and_a_line_break():
    lines = base64.encodebytes(_HIDDEN).decode()
    ((start, _, end),) = find_secrets("path/" + lines)[1]
    inner = _HIDDEN.index(b"password")
    assert start == 5 + inner * 4 // 3
    assert end == 5 + -(-(_HIDDEN.index(b"22x") + 3) * 4 // 3)


def test_long_expanded_data_is_read_in_overlapping_pieces(monkeypatch):
    monkeypatch.setattr(secrets, "PIECE", 5_000)
    monkeypatch.setattr(secrets, "OVERLAP", 100)
    for before in range(4_900, 5_100, 7):
        data = b" " * before + b"token: abcdefgh" + b" " * 9_000
        assert {k for _, k, _ in find_secrets(_encoded(gzip.compress(data)))[1]} == {"assign"}


def test_time_grows_with_length_on_deeply_nested_escapes():
    for sign, rest in (("%", "25"), ("\\", "u005c")):
        text = "password=" + sign + rest * 200_000 + ("41" if sign == "%" else "x41") + "bcdefgh"
        began = time.monotonic()
        assert (0, "assign", len(text)) in find_secrets(text)[1]
        assert time.monotonic() - began < 20


def test_masking_keeps_other_columns_and_rows(odd):
    masked = mask_secrets(odd)
    assert masked.columns == odd.columns
    assert sorted(map(str, masked.collect())) == sorted(map(str, odd.collect()))


def test_near_duplicates_against_all_pairs(spark, tables, odd):
    rows = near_duplicates(tables["documents"]).collect()
    prints = np.array([r.fingerprint for r in rows]).view(np.uint64)
    ids = np.array([r.doc_id for r in rows])
    label = ids.copy()
    near = [np.bitwise_count(p ^ prints) <= 4 for p in prints]
    while True:
        new = np.array([label[n].min() for n in near])
        if (new == label).all():
            break
        label = new
    assert [r.component_id for r in rows] == label.tolist()
    assert near_duplicates(odd).count() == len(ODD_TEXTS)
    assert near_duplicates(odd.limit(0)).count() == 0
    assert simhash(b"") == 0
    assert simhash(b"A b") == simhash(b"a  b\n")


def test_copies_are_dropped_when_files_are_split_anew(spark, tmp_path):
    rnd = random.Random(4)
    texts = [words(rnd, 60) for _ in range(40)]
    rows = [(i, texts[i % 40]) for i in range(80)]
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8, "doc_id").write.parquet(path)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "1k")
        kept = drop_near_duplicates(spark, spark.read.parquet(path), "")
        spark.conf.set(size, "128m")
        assert sorted(r.doc_id for r in kept.collect()) == list(range(40))
    finally:
        spark.conf.set(size, before)


def test_components_of_long_chains(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = connected_components(edges.union(spark.createDataFrame([(100, 200)], "a long, b long")))
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(1, 60)} | {(200, 100)}


def test_decontamination_against_window_search(tables, odd, monkeypatch):
    def split(text):
        return (text or "").encode().translate(decontamination._NORMAL).split()

    windows = {}
    for item, text in tables["benchmark"].collect():
        w = split(text)
        for i in range(max(min(len(w), 1), len(w) - 9)):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    one = find_benchmark_passages(tables["documents"], tables["benchmark"]).collect()
    assert sum(r.n_hit > 0 for r in one) > 0
    for r in one:
        w, hit, items = split(r.text), set(), set()
        for i in range(len(w) - 9):
            if owners := windows.get(tuple(w[i : i + 10])):
                hit |= set(range(i, i + 10))
                items |= owners
        assert (r.n_words, r.n_hit, r.hit_items) == (len(w), len(hit), sorted(items))
        quoted = [r.text[a:b] for a, b in itertools.batched(r.hit_spans, 2)]
        assert sum(len(split(q)) for q in quoted) == len(hit)
    monkeypatch.setattr(decontamination, "MAX_ITEM_WORDS", 400)
    several = find_benchmark_passages(tables["documents"], tables["benchmark"]).collect()
    assert sorted(map(str, several)) == sorted(map(str, one))
    assert find_benchmark_passages(odd, tables["benchmark"].limit(0)).where("n_hit > 0").count() == 0


def test_quality_verdicts_on_held_out_labels(tables, odd):
    labels = tables["labels"].where("doc_id % 2 = 0")
    model = fit_quality_model(tables["documents"], labels)
    judged = judge_quality(tables["documents"], model).join(tables["labels"], "doc_id").where("doc_id % 2 = 1")
    rates = {
        (r.quality, r.toxic): r.rate
        for r in judged.where("NOT base_failed").groupBy("quality", "toxic").agg(
            F.avg(F.col("kept").cast("int")).alias("rate")
        ).collect()
    }
    assert rates[1, 0] > 0.9
    assert rates.get((0, 0), 0) < 0.3
    assert not judge_quality(odd, model).where("kept").count()
    assert repeated_words(b"a b c x a b c".split()) == 6
    assert repeated_words(b"a a a a".split()) == 4
    assert judge_quality(odd, fit_quality_model(odd, tables["labels"].limit(0))).count() == len(ODD_TEXTS)


def test_repeated_passages_against_all_windows(spark, odd, monkeypatch):
    rnd = random.Random(3)
    shared = [words(rnd, 40) for _ in range(4)]
    rows = []
    for i in range(200):
        text = words(rnd, rnd.randint(0, 60))
        if rnd.random() < 0.4:
            text += rnd.choice(shared)[rnd.randint(0, 30) :] + words(rnd, 9)
        if rnd.random() < 0.3 and rows:
            text = rnd.choice(rows)[1]
            at = rnd.randint(0, len(text))
            text = text[:at] + rnd.choice(["", "X"]) + text[at + 1 :]
        if rnd.random() < 0.05:
            text = "ab" * rnd.randint(40, 300)
        rows.append((i, text))
    seen, expected = set(), {}
    for i, text in rows:
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        expected[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    rnd.shuffle(rows)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 4_000)
    monkeypatch.setattr(repeated_passages, "HASHED_BYTES", 700)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_passages(table).collect()} == expected
    assert remove_repeated_passages(odd).count() == len(ODD_TEXTS)
    assert remove_repeated_passages(odd.limit(0)).count() == 0


def test_loser_tree_merges_and_keeps_prefixes():
    rnd = random.Random(5)
    for _ in range(100):
        runs = [
            sorted({bytes(rnd.choices(b"ab", k=rnd.randint(0, 8))) for _ in range(rnd.randint(0, 12))})
            for _ in range(rnd.randint(1, 6))
        ]
        merged = list(merge_runs([(r, front_code(r)) for r in runs]))
        keys = [m[0] for m in merged]
        assert keys == sorted(k for r in runs for k in r)
        assert [m[1] for m in merged] == front_code(keys)


def test_main_text(spark):
    article = "<article><h1>A &amp; B</h1><p>one<br>two <b>three<p>four</article>"
    pages = [
        (1, "http://a.org/x/1", f"<head><title>t</title></head><nav>menu</nav>{article}<footer>f</footer>"),
        (2, "http://b.org/x/1", "<div>Site</div><div>first</div><div class='comments'>no</div><div>End</div>"),
        (3, "http://b.org/x/2", "<div>Site</div><div>second</div><script>var a='</p>'</script><div>End</div>"),
        (4, None, None),
    ]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        1: "A & B\none two three\nfour", 2: "first", 3: "second", 4: ""
    }
    assert shared_lines(list("abcbdab"), list("bdcaba")) and len(shared_lines(list("abcbdab"), list("bdcaba"))) == 4


@pytest.mark.parametrize(("html", "text"), [
    ("<div class='has-sidebar'><article><p>one</p></article><div class=sidebar>no</div></div>", "one"),
    ("<main><h2 id='related-work'>Related work</h2><p>two</main>", "Related work\ntwo"),
    ("<article>three</article><div class=comments><article>no</article></div>", "three"),
    ("<nav><article>no</article></nav><p>four", "four"),
    ("<head><title>no<body><p>five</span></section> six", "five\nsix"),
    ("<div>" * 20_000 + "seven" + "</div>" * 20_000 + "</i>" * 20_000, "seven"),
])
def test_markup_decides_what_is_furniture(html, text):
    assert main_text(PageLines.of(html), None) == text


def test_language_model_beats_single_words_on_unseen_texts(tables, odd):
    docs = tables["documents"].select("doc_id", "text")
    scores = score_documents(docs, docs.where("doc_id % 7 <> 2"))
    held = scores.where("doc_id % 7 = 2").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[1] < held[0] < 0
    assert score_documents(odd, odd).count() == len(ODD_TEXTS)
    empty = score_documents(odd, odd.limit(0)).agg(F.max("n_known"), F.min("base_score"), F.min("score")).first()
    assert tuple(empty) == (0, 0.0, 0.0)


def test_language_model_keeps_rare_sequences_of_a_large_corpus(spark):
    rnd = random.Random(7)
    rows = [(i, " ".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=5_000))) for i in range(200)]
    rows += [(200 + i, "alder birch cedar") for i in range(6)]
    learning = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    texts = spark.createDataFrame([(1, "alder birch cedar"), (2, "cedar birch alder")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_documents(texts, learning).collect()}
    assert score[1] > score[2] + 5


def test_language_model_sends_each_word_once(tables, monkeypatch):
    docs = tables["documents"].select("doc_id", "text").where("doc_id % 4 = 0")
    learns = F.col("doc_id") % 7 != 2
    whole = {r.doc_id: r.score for r in score_documents(docs, learns).collect()}
    sent = []
    deal = suffix_tree_lm.deal_windows
    monkeypatch.setattr(suffix_tree_lm, "deal_windows", lambda *a: sent.append(deal(*a)) or sent[-1])
    # Small buckets split the branches of frequent words; few common words leave the others to their codes.
    monkeypatch.setattr(suffix_tree_lm, "BUCKET_TOKENS", 5_000)
    monkeypatch.setattr(suffix_tree_lm, "COMMON_WORDS", 100)
    scores = score_documents(docs, docs.where(learns))
    split = {r.doc_id: r.score for r in scores.collect()}
    assert split == pytest.approx(whole, abs=1e-6)
    tokens = scores.agg(F.sum("n_tokens")).first()[0] + scores.first().train_tokens
    assert sent[0].agg(F.sum("size")).first()[0] == tokens - docs.count() - docs.where(learns).count()


def test_resampling_prefers_good_documents(tables, odd):
    drawn = resample(tables["documents"], tables["labels"])
    rate = tables["labels"].join(drawn.select("doc_id", F.lit(1).alias("drawn")), "doc_id", "left").groupBy(
        "quality", "toxic"
    ).agg(F.avg(F.coalesce("drawn", F.lit(0))).alias("rate"))
    rates = {(r.quality, r.toxic): r.rate for r in rate.collect()}
    assert rates[1, 0] > 0.8 > 0.3 > rates[0, 0]
    assert resample(odd, tables["labels"].limit(0)).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame([
        (1, "a", 0, "f", '{"y":1,"x":{"b":1,"a":2}}', ["b"]),
        (1, "b", 0, "f", '{"x":{}}', ["a"]),
        (1, "c", 1, "f", "no json", ["z"]),
        (2, "a", 1, "f", '{"x":{"k":1}}', None),
        (2, "b", 2, "f", '{"x":3,"q":1}', ["a"]),
        (2, None, 2, "f", "{}", None),
    ], "conv_id long, call_id string, turn long, name string, arguments string, after array<string>")
    results = spark.createDataFrame([(2, "a", 5, "r"), (2, "x", 5, "s")], "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame(
        [("f", "x", "OBJECT", True), ("f", "y", "BIGINT", False)],
        "name string, parameter string, type string, required boolean",
    )
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, schemas).collect()}
    assert {k: (r.step, r.status) for k, r in found.items()} == {
        (1, "a"): (None, "cycle"), (1, "b"): (None, "cycle"), (1, "c"): (0, "invalid"),
        (2, "a"): (0, "ok"), (2, "b"): (1, "invalid"), (2, "x"): (None, "no call"),
    }
    assert found[2, "b"].errors == ["type of x", "unknown q"]
    assert found[1, "a"].message == '{"arguments":{"x":{"a":2,"b":1},"y":1},"id":"a","name":"f"}'


def test_nested_arguments_numbers_and_allowed_values(spark):
    arguments = {
        "fits": '{"at":{"x":1,"unit":"cm"},"tags":["a"],"any":{"z":[1]}}',
        "decimal": '{"at":{"x":1.5},"tags":[]}',
        "missing": '{"at":{}}',
        "wrong": '{"at":{"x":"1","unit":"mile","q":0},"tags":[1],"it\'s":2}',
        "flat": '{"at":3}',
        "null": '{"at":null}',
        "absent": "{}",
    }
    calls = spark.createDataFrame(
        [(1, k, 0, "f", v, None) for k, v in arguments.items()],
        "conv_id long, call_id string, turn long, name string, arguments string, after array<string>",
    )
    schemas = spark.createDataFrame([
        ("f", None, "at", "OBJECT", True, None),
        ("f", ["at"], "x", "DOUBLE", True, None),
        ("f", ["at"], "unit", "STRING", False, ["cm", "m"]),
        ("f", None, "tags", "ARRAY<STRING>", False, None),
        ("f", None, "any", "OBJECT", False, None),
    ], "name string, parents array<string>, parameter string, type string, required boolean, allowed array<string>")
    assert {r.call_id: r.errors for r in argument_errors(calls, schemas).collect()} == {
        "fits": [],
        "decimal": [],
        "missing": ["missing at.x"],
        "wrong": ["type of tags", "value of at.unit", "type of at.x", "unknown it's", "unknown at.q"],
        "flat": ["type of at"],
        "null": ["type of at"],
        "absent": ["missing at"],
    }
    nothing = link_tool_calls(calls.limit(0), calls.select("conv_id", "call_id", "turn", "name").withColumnRenamed("name", "content").limit(0), schemas)
    assert nothing.count() == 0
