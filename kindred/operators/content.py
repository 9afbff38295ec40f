"""Content-based scoring against a TF-IDF model.

A request's profile is the mean TF-IDF vector of the usable items of its
history; items are ranked by cosine (hybrid scorer) or by plain dot product
(routed scorer).  Ranking runs through the blocked scorer, so items that share
no term with a profile still take part with score 0 and can fill a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.vectors import rounded
from kindred.operators import blocks
from kindred.operators.text import ContentModel
from kindred.operators.skew import salted_join
from kindred.sources.workspace import cut_lineage


def resolve_histories(requests: DataFrame, items: DataFrame) -> DataFrame:
    """(request_id, position, item_id) for history elements that are model items.

    Repeats give one row per position; unknown, null and missing elements none.
    """
    exploded = requests.select(
        "request_id", F.posexplode("history").alias("position", "item_id")
    ).where(F.col("item_id").isNotNull())
    return exploded.join(items.select("item_id"), "item_id", "left_semi").select(
        "request_id", F.col("position").cast("int").alias("position"), "item_id"
    )


def history_counts(resolved: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, item_id, n): how often each usable item occurs in a history."""
    return resolved.groupBy(key, "item_id").agg(F.count("*").alias("n"))


def mean_profiles(resolved: DataFrame, vectors: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, term, weight): mean of the history items' vectors, positive weights only.

    Repeated items count each time; items without terms count in the divisor.
    Histories are collapsed to (key, item, multiplicity) before the vector join,
    and items found in very many histories are split across partitions.
    ``term`` may be text or a number; numbers make the joined rows much smaller.
    """
    counts = history_counts(resolved, key)
    n_usable = counts.groupBy(key).agg(F.sum("n").alias("_n_usable"))
    # Vectors travel whole to the histories, so that the many (key, term) rows need no shuffle.
    # Two plain arrays take a fraction of the space of one array of structs.
    packed = vectors.groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("_entries")).select(
        "item_id", F.col("_entries.term").alias("term"), F.col("_entries.weight").alias("weight")
    )
    entries = (
        salted_join(counts, packed, "item_id", key)
        .repartition(key)
        .select(key, "n", F.inline(F.arrays_zip("term", "weight")))
    )
    sums = entries.groupBy(key, "term").agg(F.sum(F.col("weight") * F.col("n")).alias("_sum"))
    return (
        sums.join(n_usable, key)
        .select(key, "term", (F.col("_sum") / F.col("_n_usable")).alias("weight"))
        .where(F.col("weight") > 0)
    )


def indexed(long_vectors: DataFrame, vocabulary: DataFrame, key: str, alias: str) -> DataFrame:
    """(alias, term, weight) with term replaced by its vocabulary index.

    The vocabulary is capped by ``max_features``, so broadcasting it is bounded.
    """
    vocab = F.broadcast(vocabulary.select("term", F.col("term_index").alias("_ti")))
    return long_vectors.join(vocab, "term").select(
        F.col(key).alias(alias), F.col("_ti").alias("term"), "weight"
    )


def numbered_profiles(resolved: DataFrame, model: ContentModel, key: str = "request_id") -> DataFrame:
    """``mean_profiles`` of the model's vectors, with terms given by their vocabulary index."""
    return mean_profiles(resolved, indexed(model.vectors, model.vocabulary, "item_id", "item_id"), key)


def model_candidates(model: ContentModel) -> blocks.Candidates:
    """Every model item, ties broken by the model's order key."""
    return blocks.Candidates(
        keys=model.items.select(F.col("item_id").alias("rkey"), F.col("order_key").alias("okey")),
        vectors=indexed(model.vectors, model.vocabulary, "item_id", "rkey"),
    )


def profile_queries(
    keys: DataFrame,
    profiles: DataFrame,
    key: str,
    excluded: DataFrame | None = None,
) -> blocks.Queries:
    """Queries for the blocked scorer from (key, k) rows and numbered (key, term, weight) profiles."""
    return blocks.Queries(
        keys=keys.select(F.col(key).alias("lkey"), F.col("k").cast("int").alias("k")),
        vectors=profiles.select(F.col(key).alias("lkey"), "term", "weight"),
        excluded=None
        if excluded is None
        else excluded.select(F.col(key).alias("lkey"), F.col("item_id").alias("rkey")),
    )


def cosine_scores(profiles: DataFrame, model: ContentModel, key: str = "request_id") -> DataFrame:
    """(key, item_id, score): every model item with a positive cosine to a profile."""
    keys = profiles.select(key).distinct().withColumn("k", F.lit(0))
    q = profile_queries(keys, indexed(profiles, model.vocabulary, key, key), key)
    cells = blocks.score_blocks(q, model_candidates(model), dense=False, cosine=True, all_positive=True)
    return cells.select(F.col("lkey").alias(key), F.col("rkey").alias("item_id"), "score")


def similar_items(
    keys: DataFrame,
    profiles: DataFrame,
    model: ContentModel,
    key: str,
    excluded: DataFrame | None,
    cosine: bool,
    round_scores: bool,
) -> DataFrame:
    """(key, rank, item_id, score): each key's best ``k`` model items.

    ``keys`` holds (key, k) for every query that has a usable history, even when
    its profile is empty; such queries get zero-score items in tie order.
    ``profiles`` are those of :func:`numbered_profiles`.
    Order: score rounded to 6 places descending, then the model's order key.
    """
    q = profile_queries(keys, profiles, key, excluded)
    ranked = blocks.top_k(q, model_candidates(model), dense=False, cosine=cosine)
    score = rounded(F.col("score")) if round_scores else F.col("score")
    return ranked.select(
        F.col("lkey").alias(key), "rank", F.col("rkey").alias("item_id"), score.alias("score")
    )


def content_top_k(requests: DataFrame, model: ContentModel) -> DataFrame:
    """(request_id, user_id, rank, item_id, score): cosine top-k, history excluded.

    ``requests`` holds (request_id, user_id, history, k) with k already
    defaulted; requests with k <= 0 or no usable history give no rows.
    """
    wanted = requests.where(F.col("k") > 0)
    # Read for the profiles, their divisors, the keys and the exclusions.
    resolved = cut_lineage(resolve_histories(wanted, model.items))
    profiles = numbered_profiles(resolved, model)
    keys = wanted.join(resolved.select("request_id").distinct(), "request_id", "left_semi")
    excluded = resolved.select("request_id", "item_id").distinct()
    ranked = similar_items(
        keys.select("request_id", "k"), profiles, model, "request_id", excluded,
        cosine=True, round_scores=True,
    )
    return ranked.join(requests.select("request_id", "user_id"), "request_id").select(
        "request_id", "user_id", "rank", "item_id", "score"
    )


def content_top_k_for_users(current: DataFrame, model: ContentModel, k: int = 10) -> DataFrame:
    """(user_id, rank, item_id, score): cosine top-k from each user's own rated items.

    History = the model items among the user's current ratings, each once.
    """
    history = cut_lineage(
        current.select("user_id", "item_id").distinct().join(model.items.select("item_id"), "item_id", "left_semi")
    )
    profiles = numbered_profiles(history, model, "user_id")
    keys = history.select("user_id").distinct().withColumn("k", F.lit(k))
    return similar_items(
        keys, profiles, model, "user_id", history, cosine=True, round_scores=True
    )


def dot_top_k(requests: DataFrame, model: ContentModel) -> DataFrame:
    """(request_id, rank, item_id, score): unnormalised dot product top-k, nothing excluded."""
    wanted = requests.where(F.col("k") > 0)
    # Read for the profiles, their divisors, the keys and the exclusions.
    resolved = cut_lineage(resolve_histories(wanted, model.items))
    profiles = numbered_profiles(resolved, model)
    keys = wanted.join(resolved.select("request_id").distinct(), "request_id", "left_semi")
    return similar_items(
        keys.select("request_id", "k"), profiles, model, "request_id", None,
        cosine=False, round_scores=False,
    )


def uniform_scores(model: ContentModel) -> DataFrame:
    """(item_id, order_key, score): each item's weight sum, the all-ones profile score."""
    sums = model.vectors.groupBy("item_id").agg(F.sum("weight").alias("_s"))
    return model.items.join(sums, "item_id", "left").select(
        "item_id", "order_key", F.coalesce(F.col("_s"), F.lit(0.0)).alias("score")
    )


def most_similar(model: ContentModel, queries: DataFrame, candidates: DataFrame, k: int, itself: bool = False) -> DataFrame:
    """(item_id, rank, other, score): for each item of ``queries`` its ``k`` most similar ``candidates``.

    Both hold an item_id; an item counts as similar to itself only with ``itself``.
    """
    own = queries.select(F.col("item_id").alias("lkey"))
    known = candidates.select(F.col("item_id").alias("rkey"))
    asked = model.vectors.join(queries.select("item_id"), "item_id", "left_semi")
    items = model_candidates(model)
    ranked = blocks.top_k(
        blocks.Queries(
            keys=own.withColumn("k", F.lit(k)), vectors=indexed(asked, model.vocabulary, "item_id", "lkey"),
            excluded=None if itself else own.withColumn("rkey", F.col("lkey")),
        ),
        blocks.Candidates(items.keys.join(known, "rkey", "left_semi"), items.vectors.join(known, "rkey", "left_semi")),
        dense=False, cosine=True,
    )
    return ranked.select(F.col("lkey").alias("item_id"), "rank", F.col("rkey").alias("other"), "score")


def item_neighbours(model: ContentModel, k: int = 10) -> DataFrame:
    """(item_id, rank, neighbour_id, score): each model item's ``k`` most similar other items."""
    q = blocks.Queries(
        keys=model.items.select(F.col("item_id").alias("lkey"), F.lit(k).cast("int").alias("k")),
        vectors=indexed(model.vectors, model.vocabulary, "item_id", "lkey"),
        excluded=model.items.select(F.col("item_id").alias("lkey"), F.col("item_id").alias("rkey")),
    )
    ranked = blocks.top_k(q, model_candidates(model), dense=False, cosine=True)
    return ranked.select(
        F.col("lkey").alias("item_id"), "rank", F.col("rkey").alias("neighbour_id"),
        rounded(F.col("score")).alias("score"),
    )
