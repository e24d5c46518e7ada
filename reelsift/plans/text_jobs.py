"""Jobs over the review table and its cleaned text: one function per result table.

Every job takes the session and the folder holding the input tables, and returns a
DataFrame. Jobs whose result is a stored table write it under the session's output folder
(see :func:`reelsift.session.output_root`), replacing earlier output, and return the stored
copy. Each ``*_SQL`` constant states the same result in DuckDB SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators import cleaning, reviews, words
from reelsift.plans import inputs
from reelsift.plans.sql_parts import (CLEAN_CTE, HTML_FREE, LATEST_CTE, 
                                      no_brackets_of, no_urls_of, PRE_WORDS, TOKENS_CTE, WORDS_CTE, WS,
                                      with_ctes, word_filter_cte)
from reelsift.session import dataset_path
from reelsift.sources.tables import register_view, write_and_reload, write_table

TOP_WORDS_K = 20
TOP_NGRAMS_K = 20


def store(spark: SparkSession, base_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the stored table ``name`` of this input folder; return the stored copy."""
    return write_and_reload(df, dataset_path(spark, base_dir, name))


# ---------------------------------------------------------------- latest reviews and checks

def latest_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every review, stored as the table the other review jobs read."""
    return inputs.store_latest(spark, base_dir)


LATEST_REVIEWS_SQL = with_ctes(LATEST_CTE, """
SELECT review_id, film_id, user_id, review, sentiment, label, posted_at, ingested_at, source
FROM latest""")


def validate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """First broken input rule per latest review; valid rows and quarantined rows stored apart."""
    checked = reviews.validate_reviews(
        inputs.latest(spark, base_dir, ["film_id", "posted_at", "review"]))
    stored = store(spark, base_dir, "validated_reviews", checked)
    write_table(stored.filter("valid").drop("valid", "problem"),
                dataset_path(spark, base_dir, "clean_review_rows"))
    write_table(stored.filter(~F.col("valid")).drop("valid"),
                dataset_path(spark, base_dir, "quarantined_reviews"))
    return stored.select("review_id", "valid", "problem")


VALIDATE_REVIEWS_SQL = with_ctes(LATEST_CTE, f"""
, checked AS (
  SELECT review_id,
    CASE WHEN review IS NULL OR regexp_matches(review, '^{WS}*$') THEN 'no_text'
         WHEN label IS NULL THEN 'bad_label'
         WHEN film_id IS NULL THEN 'no_film'
         WHEN posted_at IS NULL THEN 'no_time'
         WHEN posted_at > ingested_at THEN 'posted_after_ingest' END AS problem
  FROM latest)
SELECT review_id, problem IS NULL AS valid, problem FROM checked""")


def register_reviews_view(spark: SparkSession, base_dir: str,
                          view_name: str = "movie_reviews_latest") -> DataFrame:
    """Register the latest reviews as a session view and select everything from it."""
    return register_view(inputs.latest(spark, base_dir), view_name)


# ---------------------------------------------------------------- cleaning

def clean_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, lowercased review text, stored as a table."""
    return store(spark, base_dir, "clean_reviews", inputs.cleaned(spark, base_dir))


CLEAN_REVIEWS_SQL = with_ctes(CLEAN_CTE, "SELECT review_id, review_clean, label FROM clean")


def clean_reviews_keep_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned review text with each kept word in its original case."""
    cleaned = inputs.cleaned(spark, base_dir, keep_case=True)
    return store(spark, base_dir, "clean_reviews_keep_case", cleaned)


CLEAN_REVIEWS_KEEP_CASE_SQL = with_ctes(
    LATEST_CTE + "," + word_filter_cte("kept", "latest", PRE_WORDS, keep_case=True), """
SELECT l.review_id, k.out AS review_clean_case, l.label
FROM latest l JOIN kept k USING (review_id)""")


def strip_html(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw review text with markup removed and common entities decoded."""
    return cleaning.strip_html_reviews(inputs.latest(spark, base_dir, ["review"]))


STRIP_HTML_SQL = with_ctes(LATEST_CTE, f"SELECT review_id, {HTML_FREE} AS html_free FROM latest")


def strip_brackets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw review text with square-bracketed spans removed."""
    return cleaning.strip_bracket_reviews(inputs.latest(spark, base_dir, ["review"]))


STRIP_BRACKETS_SQL = with_ctes(
    LATEST_CTE, f"SELECT review_id, {no_brackets_of('review')} AS no_brackets FROM latest")


def strip_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw review text with web links removed."""
    return cleaning.strip_url_reviews(inputs.latest(spark, base_dir, ["review"]))


STRIP_URLS_SQL = with_ctes(
    LATEST_CTE, f"SELECT review_id, {no_urls_of('review')} AS no_urls FROM latest")


def drop_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Letters-only, non-stopword words of the raw review, lowercased."""
    return cleaning.drop_stopword_reviews(inputs.latest(spark, base_dir, ["review"]),
                                          inputs.stopwords(spark, base_dir))


DROP_STOPWORDS_SQL = with_ctes(LATEST_CTE + "," + word_filter_cte("kept", "latest", "review"),
                               "SELECT review_id, out AS words_only FROM kept")


def drop_stopwords_keep_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Letters-only, non-stopword words of the raw review, case kept."""
    return cleaning.drop_stopword_reviews(inputs.latest(spark, base_dir, ["review"]),
                                          inputs.stopwords(spark, base_dir), keep_case=True)


DROP_STOPWORDS_KEEP_CASE_SQL = with_ctes(
    LATEST_CTE + "," + word_filter_cte("kept", "latest", "review", keep_case=True),
    "SELECT review_id, out AS words_only_case FROM kept")


def only_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned reviews labelled positive."""
    return cleaning.with_label(inputs.cleaned(spark, base_dir), "positive")


def only_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned reviews labelled negative."""
    return cleaning.with_label(inputs.cleaned(spark, base_dir), "negative")


ONLY_POSITIVE_SQL = with_ctes(CLEAN_CTE, "SELECT * FROM clean WHERE label = 'positive'")
ONLY_NEGATIVE_SQL = with_ctes(CLEAN_CTE, "SELECT * FROM clean WHERE label = 'negative'")


# ---------------------------------------------------------------- lengths

def with_word_count(clean: DataFrame) -> DataFrame:
    """Words per cleaned review (pieces between single spaces, so '' counts 1)."""
    return (clean.filter(F.col("label").isNotNull() & F.col("review_clean").isNotNull())
            .select("review_id", "label", "review_clean",
                    F.size(F.split("review_clean", " ")).cast("int").alias("word_count")))


def with_char_count(clean: DataFrame) -> DataFrame:
    """Characters (code points, spaces included) per cleaned review."""
    return (clean.filter(F.col("label").isNotNull() & F.col("review_clean").isNotNull())
            .select("review_id", "label", "review_clean",
                    F.length("review_clean").cast("int").alias("char_count")))


def _store_per_label(spark: SparkSession, base_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Store one table per label (as the dashboard loads them) and return both, unioned."""
    stored = store(spark, base_dir, name, df)
    for label in ("positive", "negative"):
        write_table(stored.filter(F.col("label") == label),
                    dataset_path(spark, base_dir, f"{name}_{label}"))
    return stored


def word_counts_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per cleaned review; stored once and once per label."""
    return _store_per_label(spark, base_dir, "word_counts",
                            with_word_count(inputs.cleaned(spark, base_dir)))


def char_counts_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Characters per cleaned review; stored once and once per label."""
    return _store_per_label(spark, base_dir, "char_counts",
                            with_char_count(inputs.cleaned(spark, base_dir)))


WORD_COUNTS_CTE = CLEAN_CTE + """,
word_counts AS (
  SELECT review_id, label, review_clean,
    CAST(len(string_split(review_clean, ' ')) AS INTEGER) AS word_count
  FROM clean WHERE label IS NOT NULL AND review_clean IS NOT NULL),
char_counts AS (
  SELECT review_id, label, review_clean, CAST(length(review_clean) AS INTEGER) AS char_count
  FROM clean WHERE label IS NOT NULL AND review_clean IS NOT NULL)"""

WORD_COUNTS_BY_LABEL_SQL = with_ctes(WORD_COUNTS_CTE, "SELECT * FROM word_counts")
CHAR_COUNTS_BY_LABEL_SQL = with_ctes(WORD_COUNTS_CTE, "SELECT * FROM char_counts")


# ---------------------------------------------------------------- words

def explode_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word occurrence of the cleaned reviews, with its position."""
    return words.explode_words(inputs.cleaned(spark, base_dir))


EXPLODE_WORDS_SQL = with_ctes(CLEAN_CTE, """
SELECT review_id, CAST(pos + 1 AS INTEGER) AS position, word
FROM (SELECT review_id, unnest(w) AS word, unnest(range(len(w))) AS pos
      FROM (SELECT review_id,
              list_filter(string_split_regex(review_clean, '\\s+'), lambda x: x <> '') AS w
            FROM clean WHERE review_clean IS NOT NULL))""")


def total_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of word occurrences across the cleaned reviews."""
    return words.total_count(words.explode_words(inputs.cleaned(spark, base_dir)))


TOTAL_WORDS_SQL = with_ctes(WORDS_CTE, "SELECT count(*) AS total FROM words")


def word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every distinct cleaned word."""
    return words.frequencies(words.explode_words(inputs.cleaned(spark, base_dir)))


WORD_FREQUENCIES_SQL = with_ctes(WORDS_CTE, "SELECT word, count(*) AS count FROM words GROUP BY word")


def _top_words(spark: SparkSession, base_dir: str, label: str | None, name: str) -> DataFrame:
    clean = inputs.cleaned(spark, base_dir)
    if label:
        clean = cleaning.with_label(clean, label)
    freq = words.frequencies(words.explode_words(clean))
    return store(spark, base_dir, name, words.top_k(freq, TOP_WORDS_K))


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent cleaned words, stored as a table."""
    return _top_words(spark, base_dir, None, "top_words")


def top_words_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent words of positive reviews, stored."""
    return _top_words(spark, base_dir, "positive", "top_words_positive")


def top_words_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent words of negative reviews, stored."""
    return _top_words(spark, base_dir, "negative", "top_words_negative")


def _top_words_sql(label: str | None) -> str:
    where = f"WHERE review_id IN (SELECT review_id FROM clean WHERE label = '{label}')" if label else ""
    return with_ctes(WORDS_CTE, f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count FROM words {where} GROUP BY word)
ORDER BY count DESC, word LIMIT {TOP_WORDS_K}""")


TOP_WORDS_SQL = _top_words_sql(None)
TOP_WORDS_POSITIVE_SQL = _top_words_sql("positive")
TOP_WORDS_NEGATIVE_SQL = _top_words_sql("negative")


# ---------------------------------------------------------------- tokens and n-grams

def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token list of each cleaned review, empty pieces kept."""
    return words.tokenize(inputs.cleaned(spark, base_dir))


TOKENIZE_SQL = with_ctes(TOKENS_CTE, "SELECT review_id, label, tokens FROM tokens")


def _ngrams(spark: SparkSession, base_dir: str, n: int) -> DataFrame:
    return words.ngrams(words.tokenize(inputs.cleaned(spark, base_dir)), n)


def bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered bigrams of each cleaned review."""
    return _ngrams(spark, base_dir, 2)


def trigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered trigrams of each cleaned review."""
    return _ngrams(spark, base_dir, 3)


def bigram_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every bigram across the cleaned reviews."""
    return words.ngram_frequencies(_ngrams(spark, base_dir, 2))


def trigram_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every trigram across the cleaned reviews."""
    return words.ngram_frequencies(_ngrams(spark, base_dir, 3))


def top_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent bigrams, stored as a table."""
    freq = words.ngram_frequencies(_ngrams(spark, base_dir, 2))
    top = words.top_k(freq, TOP_NGRAMS_K, item_col="ngram")
    return store(spark, base_dir, "top_bigrams", top)


def top_trigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent trigrams, stored as a table."""
    freq = words.ngram_frequencies(_ngrams(spark, base_dir, 3))
    top = words.top_k(freq, TOP_NGRAMS_K, item_col="ngram")
    return store(spark, base_dir, "top_trigrams", top)


def _ngrams_cte(n: int) -> str:
    return TOKENS_CTE + f""",
ngrams AS (
  SELECT review_id,
    CASE WHEN tokens IS NULL THEN NULL
      ELSE list_transform(range(greatest(len(tokens) - {n - 1}, 0)),
             lambda i: array_to_string(tokens[i + 1 : i + {n}], ' ')) END AS ngrams
  FROM tokens),
ngram_items AS (SELECT unnest(ngrams) AS ngram FROM ngrams)"""


BIGRAMS_SQL = with_ctes(_ngrams_cte(2), "SELECT review_id, ngrams FROM ngrams")
TRIGRAMS_SQL = with_ctes(_ngrams_cte(3), "SELECT review_id, ngrams FROM ngrams")
BIGRAM_FREQUENCIES_SQL = with_ctes(
    _ngrams_cte(2), "SELECT ngram, count(*) AS count FROM ngram_items GROUP BY ngram")
TRIGRAM_FREQUENCIES_SQL = with_ctes(
    _ngrams_cte(3), "SELECT ngram, count(*) AS count FROM ngram_items GROUP BY ngram")


def _top_ngrams_sql(n: int) -> str:
    return with_ctes(_ngrams_cte(n), f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, ngram) AS INTEGER) AS rank, ngram, count
FROM (SELECT ngram, count(*) AS count FROM ngram_items GROUP BY ngram)
ORDER BY count DESC, ngram LIMIT {TOP_NGRAMS_K}""")


TOP_BIGRAMS_SQL = _top_ngrams_sql(2)
TOP_TRIGRAMS_SQL = _top_ngrams_sql(3)

REGISTER_REVIEWS_VIEW_SQL = LATEST_REVIEWS_SQL
