"""Rearranged documents against a plain version and an exact round trip."""

import hashlib
import re

import pytest

from kindred.llm import fill_in_middle
from kindred.llm.fill_in_middle import rearrange_documents, rearranged_digests

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    n = len(units)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def check(table):
    rows = table.select("doc_id", "text").collect()
    whole = [plain_version(*r) for r in rows]
    assert sorted(map(str, whole)) == sorted(str(tuple(r)) for r in rearrange_documents(table).collect())
    digests = [(*w[:5], sha(w[5]), sha(r.text)) for w, r in zip(whole, rows, strict=True)]
    assert sorted(map(str, digests)) == sorted(str(tuple(r)) for r in rearranged_digests(table).collect())
    return {w[2] for w in whole}


@pytest.mark.parametrize("piece_bytes", [1, 50, 8_192])
def test_odd_texts(spark, monkeypatch, piece_bytes):
    monkeypatch.setattr(fill_in_middle, "PIECE_BYTES", piece_bytes)
    texts = [None, "", " ", "\n\t", "one", " one", "one ", "é ü x\n\n", "a <P> b", "<M>", "< P> <S", "\x1c x \x85 y", "𝒳 𝒴 𝒵"]
    rows = [(i * 100 + j, t, 1, "x") for i, t in enumerate(texts) for j in range(9)]
    rows += [(None, "no name", 1, "x")] + [(3, "more than once", 1, "x")] * 3
    rows += [(5_000 + j, "w" * 30_000 + " long " * 5_000, 1, "x") for j in range(4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row int, form string").repartition(3)
    assert check(table) == {"plain", "psm", "spm"}
    assert rearranged_digests(table.limit(0)).count() == 0
    assert rearrange_documents(table.limit(0)).count() == 0


def test_all_documents(spark, data_root):
    assert check(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")) == {"plain", "psm", "spm"}
