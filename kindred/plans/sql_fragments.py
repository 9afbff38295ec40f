"""Reusable SQL fragments that state, in plain DuckDB SQL, what the jobs compute.

They are common table expressions over views named after the input tables
(``ratings``, ``item_catalog``, ``api_requests``, ...).  The per-job statements
built from them live beside each job and serve as executable specifications
in the test suite: a brute-force restatement, not a second implementation.
"""

from __future__ import annotations

from kindred.functions.text import DEFAULT_STOP_WORDS


def cte(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


VALID = """valid AS (
  SELECT * FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
    AND "timestamp" IS NOT NULL AND rating BETWEEN 1 AND 5)"""

CURRENT = """current_ratings AS (
  SELECT user_id, item_id, rating, "timestamp", event_id, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, item_id ORDER BY ingested_at DESC, event_id DESC) AS rn
    FROM valid) WHERE rn = 1)"""

USER_INDEX = """user_index AS (
  SELECT user_id,
    CAST(row_number() OVER (ORDER BY n_ratings DESC, CAST(user_id AS VARCHAR)) - 1 AS INTEGER)
      AS user_index,
    n_ratings
  FROM (SELECT user_id, count(*) AS n_ratings FROM current_ratings GROUP BY user_id))"""

ITEM_INDEX = """item_index AS (
  SELECT item_id,
    CAST(row_number() OVER (ORDER BY n_ratings DESC, CAST(item_id AS VARCHAR)) - 1 AS INTEGER)
      AS item_index,
    n_ratings
  FROM (SELECT item_id, count(*) AS n_ratings FROM current_ratings GROUP BY item_id))"""

CORPUS = """corpus AS (
  SELECT c.item_id, m.item_index, coalesce(c.description, '') AS text
  FROM item_catalog c JOIN item_index m USING (item_id))"""

ROUTED_CORPUS = """routed_corpus AS (
  SELECT item_id, item_id AS item_index,
    coalesce(title, '') || ' ' || coalesce(description, '') AS text
  FROM item_catalog)"""

# Lower-casing with the Greek final-sigma rule that Unicode's default mapping applies.
_LOWER = r"""regexp_replace(lower({text}), '(\p{{L}})σ(\P{{L}}|$)', '\1ς\2', 'g')"""
_TERMS = r"regexp_extract_all(" + _LOWER + r", '[\p{{L}}\p{{N}}_]{{2,}}')"


def tokens(name: str, corpus: str) -> str:
    terms = _TERMS.format(text="text")
    return f"""{name} AS (
  SELECT item_id, term, count(*) AS tf FROM (
    SELECT item_id, unnest({terms}) AS term FROM {corpus})
  GROUP BY item_id, term)"""


STOP_LIST = ", ".join(f"'{w}'" for w in DEFAULT_STOP_WORDS)


def kept(name: str, source: str, stop_words: bool) -> str:
    where = f"WHERE term NOT IN ({STOP_LIST})" if stop_words else ""
    return f"{name} AS (SELECT * FROM {source} {where})"


def vocabulary(name: str, toks: str, corpus: str, min_df: int = 5, max_features: int = 10000) -> str:
    return f"""{name}_stats AS (
  SELECT term, count(*) AS df, sum(tf) AS total FROM {toks} GROUP BY term),
{name} AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, df,
    ln((1 + n.n_docs) / (1 + df)) + 1 AS idf
  FROM (SELECT * FROM {name}_stats WHERE df >= {min_df}
        ORDER BY total DESC, term LIMIT {max_features}) s,
       (SELECT count(*) AS n_docs FROM {corpus}) n)"""


def vectors(name: str, toks: str, vocab: str) -> str:
    return f"""{name}_raw AS (
  SELECT t.item_id, t.term, t.tf * v.idf AS w FROM {toks} t JOIN {vocab} v USING (term)),
{name} AS (
  SELECT item_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS weight
  FROM {name}_raw)"""


HYBRID_MODEL = [
    VALID, CURRENT, ITEM_INDEX, CORPUS,
    tokens("all_tokens", "corpus"),
    kept("tokens", "all_tokens", True),
    vocabulary("vocab", "tokens", "corpus"),
    vectors("vectors", "tokens", "vocab"),
]

ROUTED_MODEL = [
    ROUTED_CORPUS,
    tokens("routed_tokens", "routed_corpus"),
    vocabulary("routed_vocab", "routed_tokens", "routed_corpus"),
    vectors("routed_vectors", "routed_tokens", "routed_vocab"),
]

REQUESTS = """reqs AS (
  SELECT DISTINCT ON (request_id) request_id, user_id, history, coalesce(k, 10) AS k
  FROM api_requests ORDER BY request_id)"""


def resolved(name: str, items: str) -> str:
    return f"""{name}_all AS (
  SELECT request_id, CAST(generate_subscripts(history, 1) - 1 AS INTEGER) AS position,
    unnest(history) AS item_id
  FROM reqs WHERE history IS NOT NULL),
{name} AS (
  SELECT request_id, position, item_id FROM {name}_all
  WHERE item_id IN (SELECT item_id FROM {items}))"""


def profiles(name: str, res: str, vecs: str) -> str:
    return f"""{name}_n AS (SELECT request_id, count(*) AS n FROM {res} GROUP BY request_id),
{name} AS (
  SELECT r.request_id, v.term, sum(v.weight) / any_value(u.n) AS weight
  FROM {res} r JOIN {vecs} v USING (item_id) JOIN {name}_n u USING (request_id)
  GROUP BY r.request_id, v.term HAVING sum(v.weight) > 0)"""


def dot(left: str, right: str, rank: int = 10) -> str:
    """Factor dot product summed position by position, left to right, in double."""
    terms = [
        f"CAST({left}.features[{p}] AS DOUBLE) * CAST({right}.features[{p}] AS DOUBLE)"
        for p in range(1, rank + 1)
    ]
    return "(" + " + ".join(terms) + ")"
