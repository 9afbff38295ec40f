"""Content-model jobs: corpus, tokens, vocabulary, vectors and content rankings.

Every function takes a session and a folder of input tables and returns the
result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.functions.text import DEFAULT_STOP_WORDS
from kindred.operators import approximate, content, text
from kindred.plans import sql_fragments as Q
from kindred.plans.inputs import Inputs
from kindred.sources.workspace import work_dir


def align_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hybrid corpus: catalog items with ratings, their item index and description."""
    return Inputs(spark, data_dir).corpus


def item_text_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed content text: title, a space and description for every catalog item."""
    return text.routed_corpus(Inputs(spark, data_dir).tables.item_catalog)


def tokenize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_id, term, tf) of every corpus description, stop words kept."""
    return text.tokenize(Inputs(spark, data_dir).corpus)


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, df, total) over the corpus after stop-word removal."""
    tokens = text.remove_stop_words(text.tokenize(Inputs(spark, data_dir).corpus), DEFAULT_STOP_WORDS)
    return text.term_statistics(tokens)


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, term_index, df, idf) of the hybrid content model."""
    return Inputs(spark, data_dir).hybrid_content_plan.vocabulary


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_id, term, weight): unit TF-IDF vectors of the hybrid content model."""
    return Inputs(spark, data_dir).hybrid_content_plan.vectors


def tfidf_vectors_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_id, term, weight): unit TF-IDF vectors of the routed content model."""
    return Inputs(spark, data_dir).routed_content_plan.vectors


def resolve_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, position, item_id) for request history elements that are corpus items."""
    inputs = Inputs(spark, data_dir)
    return content.resolve_histories(inputs.requests, inputs.corpus)


def mean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, term, weight): each request's mean TF-IDF profile."""
    inputs = Inputs(spark, data_dir)
    model = inputs.hybrid_content
    resolved = content.resolve_histories(inputs.requests, model.items)
    return content.mean_profiles(resolved, model.vectors)


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, item_id, score): positive cosines of profiles and corpus items."""
    inputs = Inputs(spark, data_dir)
    model = inputs.hybrid_content
    resolved = content.resolve_histories(inputs.requests, model.items)
    profiles = content.mean_profiles(resolved, model.vectors)
    return content.cosine_scores(profiles, model)


def content_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, user_id, rank, item_id, score): cosine top-k per request, history excluded."""
    inputs = Inputs(spark, data_dir)
    return content.content_top_k(inputs.requests, inputs.hybrid_content)


def content_top_k_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content top-10 for every rating user from their own rated items, written as a table."""
    inputs = Inputs(spark, data_dir)
    lists = content.content_top_k_for_users(inputs.current, inputs.hybrid_content, 10)
    out = work_dir(spark, "content_top_k_all_users")
    lists.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dot_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, rank, item_id, score): routed dot-product top-k per request."""
    inputs = Inputs(spark, data_dir)
    return content.dot_top_k(inputs.requests, inputs.routed_content)


def uniform_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(rank, item_id, score): the routed content list every user gets, first ``k``."""
    scores = content.uniform_scores(Inputs(spark, data_dir).routed_content_plan)
    top = scores.orderBy(F.round("score", 6).desc(), F.col("item_id").asc()).limit(k)
    # At most k rows remain, so the final numbering window is bounded.
    order = Window.orderBy(F.round("score", 6).desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "item_id", "score")


def item_neighbours(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """(item_id, rank, neighbour_id, score): ten most similar corpus items, written for serving.

    A table at ``output`` is replaced; without it the result goes to a new work folder.
    """
    model = Inputs(spark, data_dir).hybrid_content
    out = output or work_dir(spark, "item_neighbours")
    content.item_neighbours(model, 10).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# DuckDB statements of what these jobs return, over views named after the input tables.
HYBRID = Q.HYBRID_MODEL

CORPUS_SQL = Q.cte(Q.VALID, Q.CURRENT, Q.ITEM_INDEX, Q.CORPUS) + "SELECT * FROM corpus"

ROUTED_TEXT_SQL = Q.cte(Q.ROUTED_CORPUS) + "SELECT item_id, text FROM routed_corpus"

CORPUS_TOKENS_SQL = Q.cte(*HYBRID[:5]) + "SELECT * FROM all_tokens"

TERM_STATISTICS_SQL = Q.cte(*HYBRID[:6]) + """
SELECT term, count(*) AS df, sum(tf) AS total FROM tokens GROUP BY term"""

VOCABULARY_SQL = Q.cte(*HYBRID) + "SELECT term, term_index, df, idf FROM vocab"

TFIDF_VECTORS_SQL = Q.cte(*HYBRID) + "SELECT item_id, term, weight FROM vectors WHERE weight > 0"

ROUTED_TFIDF_VECTORS_SQL = Q.cte(*Q.ROUTED_MODEL) + """
SELECT item_id, term, weight FROM routed_vectors WHERE weight > 0"""

_PROFILES = [*HYBRID, Q.REQUESTS, Q.resolved("resolved", "corpus"),
             Q.profiles("profiles", "resolved", "vectors")]

RESOLVED_HISTORIES_SQL = Q.cte(*_PROFILES[:-1]) + "SELECT * FROM resolved"

MEAN_PROFILES_SQL = Q.cte(*_PROFILES) + "SELECT request_id, term, weight FROM profiles"

_COSINE = _PROFILES + [
    """pnorm AS (SELECT request_id, sqrt(sum(weight * weight)) AS nrm FROM profiles GROUP BY 1)""",
    """inorm AS (SELECT item_id, sqrt(sum(weight * weight)) AS nrm FROM vectors GROUP BY 1)""",
    """cos AS (
  SELECT p.request_id, v.item_id, sum(p.weight * v.weight) / any_value(pn.nrm * inn.nrm) AS score
  FROM profiles p JOIN vectors v USING (term) JOIN pnorm pn USING (request_id)
    JOIN inorm inn USING (item_id)
  GROUP BY p.request_id, v.item_id)""",
]

COSINE_SCORES_SQL = Q.cte(*_COSINE) + "SELECT request_id, item_id, score FROM cos WHERE score > 0"

CONTENT_TOP_K_SQL = Q.cte(*_COSINE, """cand AS (
  SELECT q.request_id, q.user_id, q.k, c.item_id, c.item_index
  FROM reqs q JOIN profiles_n u USING (request_id) CROSS JOIN corpus c
  WHERE q.k > 0 AND NOT EXISTS (
    SELECT 1 FROM resolved r WHERE r.request_id = q.request_id AND r.item_id = c.item_id))""",
    """ranked AS (
  SELECT cand.*, round(coalesce(cos.score, 0), 6) AS score,
    row_number() OVER (PARTITION BY cand.request_id
      ORDER BY round(coalesce(cos.score, 0), 6) DESC, cand.item_index) AS rank
  FROM cand LEFT JOIN cos USING (request_id, item_id))""") + """
SELECT request_id, user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM ranked WHERE rank <= k"""

CONTENT_TOP_K_ALL_USERS_SQL = Q.cte(
    *HYBRID,
    """hist AS (SELECT DISTINCT r.user_id, r.item_id FROM current_ratings r
  WHERE r.item_id IN (SELECT item_id FROM corpus))""",
    """hist_n AS (SELECT user_id, count(*) AS n FROM hist GROUP BY user_id)""",
    """prof AS (
  SELECT h.user_id, v.term, sum(v.weight) / any_value(u.n) AS weight
  FROM hist h JOIN vectors v USING (item_id) JOIN hist_n u USING (user_id)
  GROUP BY h.user_id, v.term)""",
    """pnorm AS (SELECT user_id, sqrt(sum(weight * weight)) AS nrm FROM prof GROUP BY 1)""",
    """inorm AS (SELECT item_id, sqrt(sum(weight * weight)) AS nrm FROM vectors GROUP BY 1)""",
    """cos AS (
  SELECT p.user_id, v.item_id, sum(p.weight * v.weight) / any_value(pn.nrm * inn.nrm) AS score
  FROM prof p JOIN vectors v USING (term) JOIN pnorm pn USING (user_id)
    JOIN inorm inn USING (item_id)
  GROUP BY p.user_id, v.item_id)""",
    """cand AS (
  SELECT u.user_id, c.item_id, c.item_index FROM hist_n u CROSS JOIN corpus c
  WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.user_id = u.user_id AND h.item_id = c.item_id))""",
    """ranked AS (
  SELECT cand.user_id, cand.item_id, round(coalesce(cos.score, 0), 6) AS score,
    row_number() OVER (PARTITION BY cand.user_id
      ORDER BY round(coalesce(cos.score, 0), 6) DESC, cand.item_index) AS rank
  FROM cand LEFT JOIN cos USING (user_id, item_id))""",
) + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM ranked WHERE rank <= 10"""

_ROUTED_PROFILES = [*Q.ROUTED_MODEL, Q.REQUESTS, Q.resolved("resolved", "item_catalog"),
                    Q.profiles("profiles", "resolved", "routed_vectors")]

DOT_TOP_K_SQL = Q.cte(
    *_ROUTED_PROFILES,
    """dots AS (
  SELECT p.request_id, v.item_id, sum(p.weight * v.weight) AS score
  FROM profiles p JOIN routed_vectors v USING (term) GROUP BY p.request_id, v.item_id)""",
    """ranked AS (
  SELECT q.request_id, q.k, c.item_id, coalesce(d.score, 0) AS score,
    row_number() OVER (PARTITION BY q.request_id
      ORDER BY round(coalesce(d.score, 0), 6) DESC, c.item_id) AS rank
  FROM reqs q JOIN profiles_n u USING (request_id) CROSS JOIN item_catalog c
    LEFT JOIN dots d ON d.request_id = q.request_id AND d.item_id = c.item_id
  WHERE q.k > 0)""",
) + """
SELECT request_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM ranked WHERE rank <= k"""

UNIFORM_TOP_K_SQL = Q.cte(*Q.ROUTED_MODEL) + """
SELECT CAST(row_number() OVER (ORDER BY round(s, 6) DESC, item_id) AS INTEGER) AS rank,
  item_id, s AS score
FROM (SELECT c.item_id, coalesce(sum(v.weight), 0) AS s
      FROM item_catalog c LEFT JOIN routed_vectors v USING (item_id) GROUP BY c.item_id)
ORDER BY round(s, 6) DESC, item_id LIMIT 10"""

ITEM_NEIGHBOURS_SQL = Q.cte(
    *HYBRID,
    """pairs AS (
  SELECT a.item_id, b.item_id AS neighbour_id, sum(a.weight * b.weight) AS dotp
  FROM vectors a JOIN vectors b USING (term) WHERE a.item_id <> b.item_id
  GROUP BY a.item_id, b.item_id)""",
    """ranked AS (
  SELECT a.item_id, b.item_id AS neighbour_id, round(coalesce(p.dotp, 0), 6) AS score,
    row_number() OVER (PARTITION BY a.item_id
      ORDER BY round(coalesce(p.dotp, 0), 6) DESC, b.item_index) AS rank
  FROM corpus a JOIN corpus b ON a.item_id <> b.item_id
    LEFT JOIN pairs p ON p.item_id = a.item_id AND p.neighbour_id = b.item_id)""",
) + """
SELECT item_id, CAST(rank AS INTEGER) AS rank, neighbour_id, score FROM ranked WHERE rank <= 10"""


def approx_item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_id, rank, neighbour_id, score): approximate ten nearest corpus items."""
    return approximate.approx_item_neighbours(Inputs(spark, data_dir).hybrid_content, 10)
