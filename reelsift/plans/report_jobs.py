"""Dashboard statistics as small tables: distributions, histograms, averages, word weights,
and the quality of the lexicon rule as a classifier (positive when compound > 0).

Every statistic is a distributed aggregate; only the final few rows reach the caller.
``*_SQL`` constants state each result in DuckDB SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators import cleaning, metrics, sketches, words
from reelsift.plans import inputs
from reelsift.plans.sql_parts import SCORES_CTE, WORDS_CTE, with_ctes
from reelsift.plans.text_jobs import WORD_COUNTS_CTE, store, with_char_count, with_word_count

WORD_BIN = 25
CHAR_BIN = 200
SCORE_BIN_THOUSANDTHS = 50       # 0.05 wide bins of pos and neg
COMPOUND_BIN_TEN_THOUSANDTHS = 1000  # 0.1 wide bins of compound
TERM_WEIGHTS_K = 500


def sentiment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per normalised label, null label included."""
    lat = inputs.latest(spark, base_dir, [])
    return lat.groupBy("label").agg(F.count(F.lit(1)).alias("reviews"))


SENTIMENT_DISTRIBUTION_SQL = with_ctes(
    SCORES_CTE, "SELECT label, count(*) AS reviews FROM latest GROUP BY label")


def _length_histogram(df: DataFrame, col: str, width: int) -> DataFrame:
    bin_start = (F.floor(F.col(col) / width) * width).cast("int").alias("bin_start")
    return df.groupBy("label", bin_start).agg(F.count(F.lit(1)).alias("reviews"))


def word_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per label in 25-word bins of cleaned length."""
    return _length_histogram(with_word_count(inputs.cleaned(spark, base_dir)), "word_count",
                             WORD_BIN)


def char_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per label in 200-character bins of cleaned length."""
    return _length_histogram(with_char_count(inputs.cleaned(spark, base_dir)), "char_count",
                             CHAR_BIN)


WORD_COUNT_HISTOGRAM_SQL = with_ctes(WORD_COUNTS_CTE, f"""
SELECT label, CAST(floor(word_count / {WORD_BIN}) * {WORD_BIN} AS INTEGER) AS bin_start,
  count(*) AS reviews
FROM word_counts GROUP BY 1, 2""")
CHAR_COUNT_HISTOGRAM_SQL = with_ctes(WORD_COUNTS_CTE, f"""
SELECT label, CAST(floor(char_count / {CHAR_BIN}) * {CHAR_BIN} AS INTEGER) AS bin_start,
  count(*) AS reviews
FROM char_counts GROUP BY 1, 2""")


def _score_histogram(scores: DataFrame, col: str, units: int, per_bin: int, width: float,
                     nonzero: bool) -> DataFrame:
    """Bins computed on whole units of the rounded score, so bin edges are exact."""
    s = scores.filter(F.col(col).isNotNull())
    if nonzero:
        s = s.filter(F.col(col) > 0)
    whole = F.round(F.col(col) * units).cast("long")
    b = F.floor(whole / per_bin).cast("int")
    return (s.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("reviews"))
            .select("bin", F.round(F.col("bin") * width, 6).alias("bin_start"), "reviews"))


def pos_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per 0.05-wide bin of non-zero pos scores."""
    return _score_histogram(inputs.scores(spark, base_dir), "pos", 1000, SCORE_BIN_THOUSANDTHS,
                            0.05, nonzero=True)


def neg_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per 0.05-wide bin of non-zero neg scores."""
    return _score_histogram(inputs.scores(spark, base_dir), "neg", 1000, SCORE_BIN_THOUSANDTHS,
                            0.05, nonzero=True)


def compound_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored reviews per 0.1-wide bin of the compound score."""
    return _score_histogram(inputs.scores(spark, base_dir), "compound", 10000,
                            COMPOUND_BIN_TEN_THOUSANDTHS, 0.1, nonzero=False)


def _score_histogram_sql(col: str, units: int, per_bin: int, width: float, nonzero: bool) -> str:
    cond = f"{col} IS NOT NULL" + (f" AND {col} > 0" if nonzero else "")
    return with_ctes(SCORES_CTE, f"""
SELECT bin, CAST(round(bin * {width}, 6) AS DOUBLE) AS bin_start, count(*) AS reviews
FROM (SELECT CAST(floor(CAST(round({col} * {units}) AS BIGINT) / {per_bin}) AS INTEGER) AS bin
      FROM scores WHERE {cond})
GROUP BY bin""")


POS_HISTOGRAM_SQL = _score_histogram_sql("pos", 1000, SCORE_BIN_THOUSANDTHS, 0.05, True)
NEG_HISTOGRAM_SQL = _score_histogram_sql("neg", 1000, SCORE_BIN_THOUSANDTHS, 0.05, True)
COMPOUND_HISTOGRAM_SQL = _score_histogram_sql("compound", 10000, COMPOUND_BIN_TEN_THOUSANDTHS,
                                              0.1, False)


def average_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean words and characters per cleaned review for each label (2 decimals, half up)."""
    clean = inputs.cleaned(spark, base_dir).filter(
        F.col("label").isNotNull() & F.col("review_clean").isNotNull())
    return clean.groupBy("label").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.round(F.avg(F.size(F.split("review_clean", " "))), 2).alias("avg_words"),
        F.round(F.avg(F.length("review_clean")), 2).alias("avg_chars"))


AVERAGE_LENGTHS_SQL = with_ctes(WORD_COUNTS_CTE, """
SELECT w.label, count(*) AS reviews, round(avg(w.word_count), 2) AS avg_words,
  round(avg(c.char_count), 2) AS avg_chars
FROM word_counts w JOIN char_counts c USING (review_id) GROUP BY w.label""")


def average_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean pos and neg lexicon scores over all scored reviews, 2 decimals."""
    s = inputs.scores(spark, base_dir).filter(F.col("pos").isNotNull() & F.col("neg").isNotNull())
    return s.agg(F.round(F.avg("pos"), 2).alias("avg_pos"), F.round(F.avg("neg"), 2).alias("avg_neg"))


AVERAGE_SCORES_SQL = with_ctes(SCORES_CTE, """
SELECT round(avg(pos), 2) AS avg_pos, round(avg(neg), 2) AS avg_neg
FROM scores WHERE pos IS NOT NULL AND neg IS NOT NULL""")


def _term_weights(spark: SparkSession, base_dir: str, label: str) -> DataFrame:
    clean = cleaning.with_label(inputs.cleaned(spark, base_dir), label)
    return words.term_weights(words.frequencies(words.explode_words(clean)), TERM_WEIGHTS_K)


def term_weights_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 500 most frequent words of positive reviews, weighted."""
    return _term_weights(spark, base_dir, "positive")


def term_weights_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 500 most frequent words of negative reviews, weighted."""
    return _term_weights(spark, base_dir, "negative")


def _term_weights_sql(label: str) -> str:
    return with_ctes(SCORES_CTE, f"""
, w AS (SELECT unnest(list_filter(string_split_regex(review_clean, '\\s+'), lambda x: x <> '')) AS term
        FROM clean WHERE label = '{label}' AND review_clean IS NOT NULL),
freq AS (SELECT term, count(*) AS count FROM w GROUP BY term
         ORDER BY count DESC, term LIMIT {TERM_WEIGHTS_K})
SELECT term, count, count / max(count) OVER () AS weight FROM freq""")


TERM_WEIGHTS_POSITIVE_SQL = _term_weights_sql("positive")
TERM_WEIGHTS_NEGATIVE_SQL = _term_weights_sql("negative")


# ---------------------------------------------------------------- lexicon rule as a classifier

def _lexicon_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, prediction) per labelled review: 1 for positive, prediction 1 if compound > 0."""
    s = inputs.scores(spark, base_dir).filter(F.col("label").isNotNull())
    return s.select(F.when(F.col("label") == "positive", 1).otherwise(0).alias("label"),
                    F.when(F.col("compound") > 0, 1).otherwise(0).alias("prediction"))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled reviews per (label, lexicon prediction) pair."""
    return metrics.confusion_counts(_lexicon_predictions(spark, base_dir))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted F1, precision, recall of the lexicon rule."""
    return metrics.classification_metrics(_lexicon_predictions(spark, base_dir))


def area_under_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC area of the lexicon rule's hard 0/1 predictions against the labels."""
    return metrics.area_under_roc(_lexicon_predictions(spark, base_dir))


PREDICTIONS_CTE = SCORES_CTE + """,
preds AS (
  SELECT CASE WHEN label = 'positive' THEN 1 ELSE 0 END AS label,
    CASE WHEN compound > 0 THEN 1 ELSE 0 END AS prediction
  FROM scores WHERE label IS NOT NULL),
cm AS (SELECT label, prediction, count(*) AS n FROM preds GROUP BY 1, 2),
per_class AS (
  SELECT c.c,
    (SELECT coalesce(sum(n), 0) FROM cm WHERE label = c.c AND prediction = c.c) AS tp,
    (SELECT coalesce(sum(n), 0) FROM cm WHERE prediction = c.c) AS predicted,
    (SELECT coalesce(sum(n), 0) FROM cm WHERE label = c.c) AS actual
  FROM (VALUES (0), (1)) AS c(c)),
per_class_m AS (
  SELECT c, actual,
    CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS prec,
    CASE WHEN actual > 0 THEN tp / actual ELSE 0 END AS rec
  FROM per_class)"""

CONFUSION_MATRIX_SQL = with_ctes(PREDICTIONS_CTE, "SELECT label, prediction, n AS reviews FROM cm")

CLASSIFICATION_METRICS_SQL = with_ctes(PREDICTIONS_CTE, """
SELECT
  round((SELECT sum(n) FILTER (WHERE label = prediction) / sum(n) FROM cm), 2) AS accuracy,
  round(sum(actual * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END)
        / sum(actual), 2) AS f1,
  round(sum(actual * prec) / sum(actual), 2) AS precision,
  round(sum(actual * rec) / sum(actual), 2) AS recall
FROM per_class_m""")

AREA_UNDER_ROC_SQL = with_ctes(PREDICTIONS_CTE, """
SELECT CASE WHEN min(actual) > 0 THEN (sum(rec) / 2) END AS auc FROM per_class_m""")


# ---------------------------------------------------------------- approximate statistics

APPROX_RSD = 0.01
APPROX_TOP_EPS = 0.001
APPROX_TOP_K = 20
QUANTILE_ACCURACY = 10_000


def approx_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleaned words estimated with HyperLogLog++ (1% relative standard error)."""
    w = words.explode_words(inputs.cleaned(spark, base_dir))
    return sketches.approx_distinct(w, "word", APPROX_RSD, "words_estimate")


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 words from a frequent-items sketch: each estimate within 0.001 * N of the truth."""
    w = words.explode_words(inputs.cleaned(spark, base_dir))
    hh = sketches.heavy_hitters(w, "word", APPROX_TOP_EPS)
    return words.top_k(hh, APPROX_TOP_K, item_col="word", count_col="count_estimate")


def review_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of words per cleaned review, per label."""
    wc = with_word_count(inputs.cleaned(spark, base_dir))
    q = F.percentile_approx("word_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (wc.groupBy("label").agg(q.alias("q"))
            .select("label", F.col("q")[0].cast("int").alias("q50"),
                    F.col("q")[1].cast("int").alias("q90"),
                    F.col("q")[2].cast("int").alias("q99")))


# ---------------------------------------------------------------- the lexicon

def lexicon_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each word goes with a label, beside its lexicon valence.

    Words that lean clearly to one label but have no valence are missing from the lexicon; those that
    lean against their valence may have a wrong one.
    """
    # Stored first, as the odds need the texts twice and cleaning is by far the dearest step.
    odds = words.label_odds(store(spark, base_dir, "audited_reviews", inputs.cleaned(spark, base_dir)))
    known = inputs.lexicon(spark, base_dir).filter(F.col("kind") == "word").select("word", "valence")
    return odds.join(known, "word", "left").select("word", "positive", "negative", "log_odds", "z", "valence")


LEXICON_AUDIT_SQL = with_ctes(WORDS_CTE, """
, labelled AS (
  SELECT review_id, label FROM clean WHERE label IS NOT NULL AND review_clean IS NOT NULL),
totals AS (
  SELECT count(*) FILTER (WHERE label = 'positive') AS p, count(*) FILTER (WHERE label = 'negative') AS n FROM labelled),
counts AS (
  SELECT word, count(DISTINCT review_id) FILTER (WHERE label = 'positive') AS positive,
    count(DISTINCT review_id) FILTER (WHERE label = 'negative') AS negative
  FROM words JOIN labelled USING (review_id) GROUP BY word),
odds AS (
  SELECT c.*, positive + 0.5 AS a, p - positive + 0.5 AS b, negative + 0.5 AS c, n - negative + 0.5 AS d
  FROM counts c, totals)
SELECT o.word, positive, negative, ln(a / b) - ln(c / d) AS log_odds,
  (ln(a / b) - ln(c / d)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS z, l.valence
FROM odds o LEFT JOIN sentiment_lexicon l ON l.word = o.word AND l.kind = 'word'""")
