"""TF-IDF content model in long form.

Items, terms and weights stay as DataFrame rows: ``(item_id, term, tf)`` from
tokenising, ``(term, term_index, df, idf)`` for the vocabulary and
``(item_id, term, weight)`` for the unit-length item vectors.  Nothing is
collected to the driver; the only bounded side is the vocabulary, whose size
is capped by ``max_features``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions.text import DEFAULT_STOP_WORDS, joined_text, terms
from kindred.sources.workspace import cut_lineage, spread

DEFAULT_MIN_DF = 5
DEFAULT_MAX_FEATURES = 10_000


@dataclass
class ContentModel:
    """A fitted TF-IDF model.

    ``items`` lists every corpus item with its tie-break key ``order_key``
    (items without vocabulary terms included); ``vectors`` holds the positive
    weights; ``vocabulary`` the selected terms with df and idf.
    """

    items: DataFrame
    vocabulary: DataFrame
    vectors: DataFrame



def hybrid_corpus(catalog: DataFrame, item_map: DataFrame) -> DataFrame:
    """Catalog items that have an item index, with description text (null as '')."""
    return catalog.join(item_map.select("item_id", "item_index"), "item_id").select(
        "item_id",
        "item_index",
        F.coalesce(F.col("description"), F.lit("")).alias("text"),
    )


def routed_corpus(catalog: DataFrame) -> DataFrame:
    """Every catalog item with text = title, a space, description (nulls as '')."""
    return catalog.select("item_id", joined_text("title", "description").alias("text"))


def tokenize(corpus: DataFrame, key: str = "item_id") -> DataFrame:
    """(key, term, tf): occurrences of each lower-cased term in each text."""
    return (
        spread(corpus.select(key, "text"))
        .select(key, F.explode(terms(F.col("text"))).alias("term"))
        .groupBy(key, "term")
        .agg(F.count("*").alias("tf"))
    )


def remove_stop_words(tokens: DataFrame, stop_words) -> DataFrame:
    words = list(stop_words or [])
    if not words:
        return tokens
    return tokens.where(~F.col("term").isin(words))


def term_statistics(tokens: DataFrame) -> DataFrame:
    """(term, df, total): texts containing the term and its total occurrences."""
    return tokens.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("total")
    )


def select_vocabulary(
    stats: DataFrame,
    n_docs: DataFrame,
    min_df: int = DEFAULT_MIN_DF,
    max_features: int = DEFAULT_MAX_FEATURES,
) -> DataFrame:
    """Terms with df >= min_df, the max_features most frequent, with smoothed idf.

    ``n_docs`` is a one-row, one-column frame holding N, used as a scalar
    subquery; idf = ln((1 + N) / (1 + df)) + 1.
    term_index numbers the kept terms in code-point order.  The ranking runs
    over at most ``max_features`` rows, so its single-partition window is bounded.
    """
    kept = (
        stats.where(F.col("df") >= min_df)
        .orderBy(F.col("total").desc(), F.col("term").asc())
        .limit(max_features)
    )
    numbered = kept.withColumn(
        "term_index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int")
    )
    n = n_docs.scalar()
    return numbered.select(
        "term",
        "term_index",
        "df",
        (F.log((1 + n) / (1 + F.col("df"))) + 1).alias("idf"),
    )


def tfidf_vectors(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(item_id, term, weight): tf * idf scaled to unit L2 norm per item.

    The vocabulary join is a broadcast of at most ``max_features`` rows.
    """
    raw = tokens.join(F.broadcast(vocabulary.select("term", "idf")), "term").select(
        "item_id", "term", (F.col("tf") * F.col("idf")).alias("w")
    )
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("item_id")))
    return raw.select("item_id", "term", (F.col("w") / norm).alias("weight")).where(
        F.col("weight") > 0
    )


def fit_content_model(
    corpus: DataFrame,
    order_key: str,
    stop_words=DEFAULT_STOP_WORDS,
    min_df: int = DEFAULT_MIN_DF,
    max_features: int = DEFAULT_MAX_FEATURES,
    materialize: bool = False,
) -> ContentModel:
    """Fit TF-IDF on ``corpus`` (item_id, <order_key>, text).

    N counts every corpus text, empty ones included.  With ``materialize`` the
    term counts, vocabulary, vectors and item list are each written once to the
    checkpoint folder, so tokenising runs a single time however often the
    model is read afterwards.
    """
    keep = cut_lineage if materialize else (lambda df: df)
    tokens = keep(remove_stop_words(tokenize(corpus), stop_words))
    items = keep(corpus.select("item_id", F.col(order_key).cast("long").alias("order_key")))
    n_docs = items.agg(F.count("*").alias("n_docs"))
    vocabulary = keep(select_vocabulary(term_statistics(tokens), n_docs, min_df, max_features))
    vectors = keep(tfidf_vectors(tokens, vocabulary))
    return ContentModel(items=items, vocabulary=vocabulary, vectors=vectors)


def fit_hybrid_content(catalog, item_map, stop_words=DEFAULT_STOP_WORDS,
                       min_df=DEFAULT_MIN_DF, max_features=DEFAULT_MAX_FEATURES,
                       materialize=False) -> ContentModel:
    """Content model of the hybrid scorer: rated catalog items, descriptions, stop words removed."""
    return fit_content_model(
        hybrid_corpus(catalog, item_map), "item_index", stop_words, min_df, max_features,
        materialize,
    )


def fit_routed_content(catalog, min_df=DEFAULT_MIN_DF,
                       max_features=DEFAULT_MAX_FEATURES, materialize=False) -> ContentModel:
    """Content model of the routed scorer: whole catalog, title + description, no stop words."""
    corpus = routed_corpus(catalog).withColumn("order_key", F.col("item_id"))
    return fit_content_model(corpus, "order_key", (), min_df, max_features, materialize)
