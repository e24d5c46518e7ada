"""Jobs about films: what is liked together, which film a title means, how aspects are judged.

``*_SQL`` constants state each result in DuckDB SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.text import extract_title
from reelsift.operators import films
from reelsift.operators.cleaning import with_clean_text
from reelsift.plans import inputs
from reelsift.plans.sql_parts import (MENTIONS_CTE, SCORED_MENTIONS_CTE, SCORES_CTE, LATEST_CTE, TRIM_WS, WS,
                                      with_ctes)

SIMILAR_FILMS_K = 10


def similar_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every film the 10 films most often liked by the same users."""
    likes = inputs.latest(spark, base_dir, ["user_id", "film_id"]).filter(F.col("label") == "positive")
    return films.similar_films(likes, SIMILAR_FILMS_K)


SIMILAR_FILMS_SQL = with_ctes(LATEST_CTE, f"""
, likes AS (
  SELECT DISTINCT user_id, film_id FROM latest
  WHERE label = 'positive' AND user_id IS NOT NULL AND film_id IS NOT NULL),
fans AS (SELECT film_id, count(*) AS users FROM likes GROUP BY film_id),
shared AS (
  SELECT a.film_id, b.film_id AS similar_film_id, count(*) AS users_both
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.film_id <> b.film_id
  GROUP BY a.film_id, b.film_id),
ranked AS (
  SELECT p.*, p.users_both / (a.users + b.users - p.users_both + {films.SIMILARITY_DAMPING}) AS similarity
  FROM shared p JOIN fans a USING (film_id) JOIN fans b ON b.film_id = p.similar_film_id)
SELECT film_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, similar_film_id) AS INTEGER) AS rank,
  similar_film_id, users_both, similarity
FROM ranked QUALIFY rank <= {SIMILAR_FILMS_K}""")


def link_film_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue film that each review's quoted title means."""
    rows = inputs.latest(spark, base_dir, ["film_id", "review"])
    named = rows.select("review_id", extract_title("review").alias("title"), "film_id").filter(F.col("title").isNotNull())
    return films.link_titles(named, inputs.films(spark, base_dir))


LINK_FILM_MENTIONS_SQL = with_ctes(MENTIONS_CTE, f"""
, catalogue AS (
  SELECT regexp_replace(regexp_replace(lower(title), {TRIM_WS}, '', 'g'), '{WS}+', ' ', 'g') AS key, list(film_id) AS ids
  FROM films GROUP BY key),
named AS (
  SELECT t.review_id, t.title, l.film_id,
    regexp_replace(regexp_replace(lower(t.title), {TRIM_WS}, '', 'g'), '{WS}+', ' ', 'g') AS key
  FROM titles t JOIN latest l USING (review_id))
SELECT review_id, title, film_id, CAST(coalesce(len(ids), 0) AS INTEGER) AS candidates,
  CASE WHEN list_contains(ids, film_id) THEN film_id WHEN len(ids) = 1 THEN ids[1] END AS named_film_id
FROM named LEFT JOIN catalogue USING (key)""")


def aspect_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the reviews of each film speak of its story, acting, music and visuals."""
    rows = inputs.latest(spark, base_dir, ["film_id", "review"]).filter(F.col("film_id").isNotNull())
    clean = with_clean_text(rows, inputs.stopwords(spark, base_dir)).select("review_id", "review_clean", "film_id")
    found = films.aspect_mentions(clean, inputs.lexicon(spark, base_dir))
    return found.groupBy("film_id", "aspect").agg(
        F.count("*").alias("mentions"), F.count(F.when(F.col("tone") > 0, 1)).alias("positive"),
        F.count(F.when(F.col("tone") < 0, 1)).alias("negative"))


ASPECT_SENTIMENT_SQL = with_ctes(
    SCORES_CTE.replace("SELECT review_id, t,", "SELECT review_id, t, i,")
    .replace("SELECT tok.review_id,", "SELECT tok.review_id, tok.i,")
    .replace("SELECT review_id, CASE WHEN p1 = 'least'", "SELECT review_id, i, CASE WHEN p1 = 'least'"), f"""
, aspects AS (
  SELECT unnest({list(films.ASPECT_WORDS)}) AS aspect, unnest({list(films.ASPECT_WORDS.values())}) AS words),
mentioned AS (
  SELECT t.review_id, t.i, a.aspect
  FROM tok t JOIN (SELECT aspect, unnest(words) AS word FROM aspects) a ON a.word = t.t),
judged AS (
  SELECT m.review_id, m.i, m.aspect, coalesce(sum(sign(round(h.v, 9))), 0) AS tone
  FROM mentioned m LEFT JOIN hitv h ON h.review_id = m.review_id AND h.i <> m.i
    AND h.i BETWEEN m.i - {films.ASPECT_REACH} AND m.i + {films.ASPECT_REACH}
  GROUP BY m.review_id, m.i, m.aspect)
SELECT l.film_id, j.aspect, count(*) AS mentions, count(*) FILTER (WHERE tone > 0) AS positive,
  count(*) FILTER (WHERE tone < 0) AS negative
FROM judged j JOIN latest l USING (review_id) WHERE l.film_id IS NOT NULL GROUP BY l.film_id, j.aspect""")


def film_rating_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films with the mean of their reviewers' ratings and the rating that their words imply.

    The mean compound score, from -1 to 1, is spread evenly over the ratings from 1 to 10. The gap
    is positive where reviewers rate higher than they write.
    """
    scored = inputs.scored(spark, base_dir, carry=("film_id", "rating")).filter(F.col("film_id").isNotNull())
    means = (scored.groupBy("film_id")
             .agg(F.count("rating").alias("rated"), F.avg("rating").alias("avg_rating"), F.avg("compound").alias("avg_compound"))
             .dropna(subset=["avg_rating", "avg_compound"])
             .withColumn("implied_rating", 5.5 + 4.5 * F.col("avg_compound")))
    titles = inputs.films(spark, base_dir).select("film_id", "title")
    return means.join(titles, "film_id", "left").select(
        "film_id", "title", "rated", "avg_rating", "avg_compound", "implied_rating",
        (F.col("avg_rating") - F.col("implied_rating")).alias("gap"))


FILM_RATING_GAP_SQL = with_ctes(SCORED_MENTIONS_CTE, """
, means AS (
  SELECT l.film_id, count(r.rating) AS rated, avg(r.rating) AS avg_rating, avg(s.compound) AS avg_compound
  FROM latest l JOIN scores s USING (review_id) LEFT JOIN ratings r USING (review_id)
  WHERE l.film_id IS NOT NULL GROUP BY l.film_id)
SELECT m.film_id, f.title, rated, avg_rating, avg_compound, 5.5 + 4.5 * avg_compound AS implied_rating,
  avg_rating - (5.5 + 4.5 * avg_compound) AS gap
FROM means m LEFT JOIN films f USING (film_id) WHERE avg_rating IS NOT NULL AND avg_compound IS NOT NULL""")
