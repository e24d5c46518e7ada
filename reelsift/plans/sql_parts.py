"""Building blocks of the DuckDB check queries.

The check queries state what each job returns in plain SQL over the input tables
(registered as views under their table names). Tests run them in DuckDB and compare the
rows with the Spark jobs. The fragments below are common table expressions shared by many
of them; each job module composes its own check query from them.
"""

from __future__ import annotations

from reelsift.functions.text import (BRACKETS_PATTERN, DIRECTOR_PATTERN, MARKUP_PATTERN,
                                     RATING_PATTERN, TITLE_PATTERN, URL_PATTERN, WHITESPACE)


def _q(s: str) -> str:
    return s.replace("'", "''")


WS = _q(WHITESPACE)
TRIM_WS = f"'^{WS}+|{WS}+$'"

LATEST_CTE = f"""
latest AS (
  SELECT review_id, film_id, user_id, review, sentiment,
    CASE WHEN lower(regexp_replace(sentiment, {TRIM_WS}, '', 'g')) IN ('positive', 'negative')
      THEN lower(regexp_replace(sentiment, {TRIM_WS}, '', 'g')) END AS label,
    posted_at, ingested_at, source
  FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id
      ORDER BY ingested_at DESC, review DESC NULLS LAST, sentiment DESC NULLS LAST) AS rn
    FROM movie_reviews)
  WHERE rn = 1)"""

HTML_FREE = (f"replace(replace(replace(replace(replace(replace(replace(replace(replace("
             f"regexp_replace(review, '{_q(MARKUP_PATTERN)}', '', 'g'),"
             f" '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&apos;', ''''), '&#39;', ''''),"
             f" '&nbsp;', chr(160)), '&middot;', chr(183)), '&copy;', chr(169)), '&amp;', '&')")


def no_brackets_of(x: str) -> str:
    return f"regexp_replace({x}, '{_q(BRACKETS_PATTERN)}', '', 'g')"


def no_urls_of(x: str) -> str:
    return f"regexp_replace({x}, '{_q(URL_PATTERN)}', '', 'g')"


PRE_WORDS = no_urls_of(no_brackets_of(HTML_FREE))


def word_filter_cte(name: str, source: str, text_expr: str, keep_case: bool = False) -> str:
    """CTE ``name`` (review_id, out): the stopword and letter filter over ``text_expr``."""
    tok = "tok" if keep_case else "lower(tok)"
    return f"""
{name}_toks AS (
  SELECT review_id, unnest(parts) AS tok, unnest(range(len(parts))) AS pos
  FROM (SELECT review_id, string_split_regex({text_expr}, '{WS}+') AS parts
        FROM {source} WHERE review IS NOT NULL)),
{name}_kept AS (
  SELECT review_id, string_agg({tok}, ' ' ORDER BY pos) AS out
  FROM {name}_toks
  WHERE regexp_matches(lower(tok), '^\\p{{L}}+$')
    AND lower(tok) NOT IN (SELECT word FROM stopwords)
  GROUP BY review_id),
{name} AS (
  SELECT s.review_id,
    CASE WHEN s.review IS NULL THEN NULL ELSE coalesce(k.out, '') END AS out
  FROM {source} s LEFT JOIN {name}_kept k USING (review_id))"""


CLEAN_CTE = LATEST_CTE + "," + word_filter_cte("cleaned_text", "latest", PRE_WORDS) + """,
clean AS (
  SELECT l.review_id, c.out AS review_clean, l.label
  FROM latest l JOIN cleaned_text c USING (review_id))"""

WORDS_CTE = CLEAN_CTE + """,
words AS (
  SELECT review_id, unnest(w) AS word
  FROM (SELECT review_id, list_filter(string_split_regex(review_clean, '\\s+'), lambda x: x <> '') AS w
        FROM clean WHERE review_clean IS NOT NULL))"""

TOKENS_CTE = CLEAN_CTE + """,
tokens AS (
  SELECT review_id, label, string_split_regex(lower(review_clean), '\\s') AS tokens
  FROM clean)"""

MENTIONS_CTE = LATEST_CTE + f""",
extracted AS (
  SELECT review_id, review, label,
    CASE WHEN regexp_extract(review, '{_q(RATING_PATTERN)}', 1) <> ''
      THEN TRY_CAST(regexp_extract(review, '{_q(RATING_PATTERN)}', 1) AS INTEGER) END AS rating_raw,
    regexp_extract(review, '{_q(TITLE_PATTERN)}', 1) AS title_raw,
    regexp_extract(review, '{_q(DIRECTOR_PATTERN)}', 1) AS director_raw
  FROM latest),
ratings AS (
  SELECT review_id, review, label, rating_raw AS rating FROM extracted
  WHERE rating_raw BETWEEN 1 AND 10),
titles AS (
  SELECT review_id, review, label, title_raw AS title FROM extracted
  WHERE length(title_raw) BETWEEN 1 AND 1000),
directors AS (
  SELECT review_id, review, label, director_raw AS director FROM extracted
  WHERE director_raw <> '')"""


def with_ctes(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select


# Lexicon scores of every cleaned review (see reelsift.operators.sentiment for the rules).
SCORES_CTE = CLEAN_CTE + """,
toklists AS (
  SELECT review_id, list_filter(string_split(review_clean, ' '), lambda x: length(x) >= 2) AS toks
  FROM clean WHERE review_clean IS NOT NULL),
tok AS (
  SELECT review_id, t,
    CASE WHEN i >= 1 THEN toks[i] END AS p1,
    CASE WHEN i >= 2 THEN toks[i - 1] END AS p2,
    CASE WHEN i >= 3 THEN toks[i - 2] END AS p3
  FROM (SELECT review_id, toks, unnest(toks) AS t, unnest(range(len(toks))) AS i FROM toklists)),
hit0 AS (
  SELECT tok.review_id, tok.p1, w.valence AS v0, k1.kind AS k1, k2.kind AS k2, k3.kind AS k3
  FROM tok
  JOIN sentiment_lexicon w ON w.word = tok.t AND w.kind = 'word'
  LEFT JOIN sentiment_lexicon k1 ON k1.word = tok.p1
  LEFT JOIN sentiment_lexicon k2 ON k2.word = tok.p2
  LEFT JOIN sentiment_lexicon k3 ON k3.word = tok.p3),
hit1 AS (
  SELECT *, CASE k1 WHEN 'booster' THEN v0 + sign(v0) * 0.293
                    WHEN 'dampener' THEN v0 - sign(v0) * 0.293
                    WHEN 'negator' THEN v0 * -0.74 ELSE v0 END AS v1 FROM hit0),
hit2 AS (
  SELECT *, CASE k2 WHEN 'booster' THEN v1 + sign(v1) * 0.27835
                    WHEN 'dampener' THEN v1 - sign(v1) * 0.27835
                    WHEN 'negator' THEN v1 * -0.74 ELSE v1 END AS v2 FROM hit1),
hit3 AS (
  SELECT *, CASE k3 WHEN 'booster' THEN v2 + sign(v2) * 0.2637
                    WHEN 'dampener' THEN v2 - sign(v2) * 0.2637
                    WHEN 'negator' THEN v2 * -0.74 ELSE v2 END AS v3 FROM hit2),
hitv AS (
  SELECT review_id, CASE WHEN p1 = 'least' THEN v3 * -0.74 ELSE v3 END AS v FROM hit3),
sums AS (
  SELECT review_id, sum(v) AS s,
    coalesce(sum(v + 1) FILTER (WHERE v > 0), 0) AS p,
    coalesce(sum(1 - v) FILTER (WHERE v < 0), 0) AS n,
    count(*) FILTER (WHERE v <> 0) AS nonzero
  FROM hitv GROUP BY review_id),
parts AS (
  SELECT c.review_id, c.review_clean, c.label,
    coalesce(s.s, 0) AS s, coalesce(s.p, 0) AS p, coalesce(s.n, 0) AS n,
    len(t.toks) - coalesce(s.nonzero, 0) AS z
  FROM clean c LEFT JOIN toklists t USING (review_id) LEFT JOIN sums s USING (review_id)),
scores AS (
  SELECT review_id, review_clean, label,
    CASE WHEN review_clean IS NULL THEN NULL WHEN p + n + z > 0
      THEN round(n / (p + n + z), 3) ELSE 0.0 END AS neg,
    CASE WHEN review_clean IS NULL THEN NULL WHEN p + n + z > 0
      THEN round(z / (p + n + z), 3) ELSE 0.0 END AS neu,
    CASE WHEN review_clean IS NULL THEN NULL WHEN p + n + z > 0
      THEN round(p / (p + n + z), 3) ELSE 0.0 END AS pos,
    CASE WHEN review_clean IS NULL THEN NULL
      ELSE round(s / sqrt(s * s + 15), 4) END AS compound
  FROM parts)"""

SCORED_MENTIONS_CTE = SCORES_CTE + "," + MENTIONS_CTE.replace(LATEST_CTE + ",", "", 1)
