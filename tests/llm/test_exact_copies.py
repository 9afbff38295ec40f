"""Exact copies against a comparison of all texts."""

import hashlib

from pyspark.sql import functions as F

from kindred.llm.exact_copies import find_exact_copies
from kindred.llm.hot_groups import with_group_values

SPACE = dict.fromkeys(b" \t\n\v\f\r")
COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "digest"]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(SPACE), []).append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for bare, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        digest = hashlib.sha256(bare.encode()).hexdigest()
        out += [(m[2], members[0][2], len(members), i == 0, digest) for i, m in enumerate(members)]
    return sorted(map(str, out))


def found(df):
    return sorted(str(tuple(r)) for r in df.select(COLUMNS).collect())


def test_the_longest_of_equal_texts_stays(spark):
    texts = [None, "", " \n", "a b", "ab", "a\tb ", "ab ", "é ü", "éü", "x" * 200_000, "x" * 200_000 + " ", "𝒳 y", "𝒳y"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "ab"), (None, "only"), (7, "é ü"), (7, "é ü")]
    rows += [(100 + i, "the same in a third of all rows") for i in range(300)]
    extra = [(i, t, "x", True, 1, "y") for i, t in rows]
    table = spark.createDataFrame(extra, "doc_id long, text string, digest string, kept boolean, own int, bare string")
    assert found(find_exact_copies(table.repartition(5))) == expected(rows)
    assert find_exact_copies(table.limit(0)).count() == 0


def test_texts_with_one_digest_stay_apart(spark):
    rows = [(i, t) for i, t in enumerate(["one", "two", "t wo", "three", None, "one"])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clash = find_exact_copies(table, digest=lambda bare: F.length(bare).cast("string"))
    assert {(r.doc_id, r.keep_id, r.group_size, r.digest) for r in clash.collect()} == {
        (0, 0, 2, "3"), (5, 0, 2, "3"), (1, 2, 2, "3"), (2, 2, 2, "3"), (3, 3, 1, "5"), (4, 4, 1, "0"),
    }


def test_all_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    assert found(find_exact_copies(documents)) == expected(documents.select("doc_id", "text").collect())


def test_group_values_reach_hot_rare_and_null_keys(spark):
    keys = [None] * 30_000 + ["hot"] * 40_000 + [str(i) for i in range(20_000)]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), F.sum("id").alias("total"))
    out = with_group_values(rows, groups, "key", "n")
    assert out.columns == ["id", "key", "n", "total"]
    sizes = {r.key: (r.rows, r.n) for r in out.groupBy("key").agg(F.count("*").alias("rows"), F.max("n").alias("n")).collect()}
    assert len(sizes) == 20_002
    assert all(a == b for a, b in sizes.values())
