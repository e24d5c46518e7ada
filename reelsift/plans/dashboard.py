"""Build and store every table the review dashboard loads, in dependency order.

The expensive work - deduplication, cleaning, mention extraction and scoring - runs once
and is stored as one wide per-review table. Every dashboard table is then a small
aggregate or top-k over that stored table, so each later step reads columns from Parquet
instead of recomputing the text pipeline.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators import cleaning, mentions, metrics, words
from reelsift.plans import inputs
from reelsift.plans.model_jobs import compare_classifiers
from reelsift.plans.report_jobs import (CHAR_BIN, COMPOUND_BIN_TEN_THOUSANDTHS,
                                        SCORE_BIN_THOUSANDTHS, TERM_WEIGHTS_K, WORD_BIN,
                                        _length_histogram, _score_histogram)
from reelsift.plans.sentiment_jobs import (DIRECTOR_TERMS_K, TOP_DIRECTORS_K, TOP_FILMS_K,
                                           TOP_REVIEWS_K, top_rows)
from reelsift.plans.text_jobs import TOP_NGRAMS_K, TOP_WORDS_K
from reelsift.session import dataset_path
from reelsift.sources.tables import write_and_reload, write_table

SCORES = ["review_id", "review_clean", "label", "neg", "neu", "pos", "compound"]
# Dashboard tables written at the same time.
WRITERS = 4


def _tables(wide: DataFrame) -> list[tuple[str, DataFrame]]:
    """(name, table) for every dashboard table, derived from the stored wide table."""
    scores = wide.select(*SCORES)
    labelled = wide.filter(F.col("label").isNotNull() & F.col("review_clean").isNotNull())
    lengths = labelled.select(
        "review_id", "label", "review_clean",
        F.size(F.split("review_clean", " ")).cast("int").alias("word_count"),
        F.length("review_clean").cast("int").alias("char_count"))
    ratings = wide.filter(F.col("rating").isNotNull())
    films = wide.filter(F.col("title").isNotNull())
    directors = wide.filter(F.col("director").isNotNull())
    tok = words.tokenize(wide.select("review_id", "review_clean", "label"))

    def top_words_of(df: DataFrame) -> DataFrame:
        return words.top_k(words.frequencies(words.explode_words(df)), TOP_WORDS_K)

    def weights_of(df: DataFrame) -> DataFrame:
        return words.term_weights(words.frequencies(words.explode_words(df)), TERM_WEIGHTS_K)

    def top_ngrams(n: int) -> DataFrame:
        return words.top_k(words.ngram_frequencies(words.ngrams(tok, n)), TOP_NGRAMS_K,
                           item_col="ngram")

    pos_rows = cleaning.with_label(wide, "positive")
    neg_rows = cleaning.with_label(wide, "negative")
    preds = scores.filter(F.col("label").isNotNull()).select(
        F.when(F.col("label") == "positive", 1).otherwise(0).alias("label"),
        F.when(F.col("compound") > 0, 1).otherwise(0).alias("prediction"))
    clean = ["review_id", "review_clean", "label"]
    raw = ["review_id", "review", "label"]
    return [
        ("sentiment_scores", scores),
        ("clean_reviews", wide.select(*clean)),
        ("only_positive", pos_rows.select(*clean)),
        ("only_negative", neg_rows.select(*clean)),
        ("rating_mentions", ratings.select(*raw, "rating")),
        ("film_mentions", films.select(*raw, "title")),
        ("director_mentions", directors.select(*raw, "director")),
        ("sentiment_distribution", wide.groupBy("label").agg(F.count(F.lit(1)).alias("reviews"))),
        ("word_counts", lengths.drop("char_count")),
        ("char_counts", lengths.drop("word_count")),
        ("word_count_histogram", _length_histogram(lengths, "word_count", WORD_BIN)),
        ("char_count_histogram", _length_histogram(lengths, "char_count", CHAR_BIN)),
        ("average_lengths", lengths.groupBy("label").agg(
            F.count(F.lit(1)).alias("reviews"),
            F.round(F.avg("word_count"), 2).alias("avg_words"),
            F.round(F.avg("char_count"), 2).alias("avg_chars"))),
        ("top_words", top_words_of(wide)),
        ("top_words_positive", top_words_of(pos_rows)),
        ("top_words_negative", top_words_of(neg_rows)),
        ("term_weights_positive", weights_of(pos_rows)),
        ("term_weights_negative", weights_of(neg_rows)),
        ("top_bigrams", top_ngrams(2)),
        ("top_trigrams", top_ngrams(3)),
        ("top_reviews_positive", top_rows(scores.filter(F.col("pos").isNotNull()),
                                          [F.desc("pos"), F.asc("review_id")], TOP_REVIEWS_K)),
        ("top_reviews_negative", top_rows(scores.filter(F.col("neg").isNotNull()),
                                          [F.desc("neg"), F.asc("review_id")], TOP_REVIEWS_K)),
        ("pos_histogram", _score_histogram(scores, "pos", 1000, SCORE_BIN_THOUSANDTHS, 0.05, True)),
        ("neg_histogram", _score_histogram(scores, "neg", 1000, SCORE_BIN_THOUSANDTHS, 0.05, True)),
        ("compound_histogram", _score_histogram(scores, "compound", 10000,
                                                COMPOUND_BIN_TEN_THOUSANDTHS, 0.1, False)),
        ("average_scores", scores.filter(F.col("pos").isNotNull()).agg(
            F.round(F.avg("pos"), 2).alias("avg_pos"), F.round(F.avg("neg"), 2).alias("avg_neg"))),
        ("rating_distribution", ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))),
        ("average_rating", ratings.agg(F.round(F.avg("rating"), 2).alias("avg_rating"))),
        ("compound_by_rating", ratings.groupBy("rating").agg(
            F.count("compound").alias("reviews"), F.avg("compound").alias("avg_compound"))),
        ("top_films_positive", top_rows(films.filter(F.col("compound").isNotNull()),
                                        [F.desc("compound"), F.asc("review_id")], TOP_FILMS_K)
         .select("rank", "title", "compound", "review_id")),
        ("top_films_negative", top_rows(films.filter(F.col("compound").isNotNull()),
                                        [F.asc("compound"), F.asc("review_id")], TOP_FILMS_K)
         .select("rank", "title", "compound", "review_id")),
        ("top_directors_positive", top_rows(directors.filter(F.col("pos").isNotNull()),
                                            [F.desc("pos"), F.asc("review_id")], TOP_DIRECTORS_K)
         .select("rank", "director", "pos", "review_id")),
        ("top_directors_negative", top_rows(directors.filter(F.col("neg").isNotNull()),
                                            [F.desc("neg"), F.asc("review_id")], TOP_DIRECTORS_K)
         .select("rank", "director", "neg", "review_id")),
        ("term_weights_director", words.term_weights(
            words.frequencies(mentions.name_words(directors)), DIRECTOR_TERMS_K)),
        ("confusion_matrix", metrics.confusion_counts(preds)),
        ("classification_metrics", metrics.classification_metrics(preds)),
    ]


def build_dashboard_tables(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store the wide per-review table, then each dashboard table; return (table, rows)."""
    scored = inputs.scored(spark, base_dir,
                           carry=("review", "rating", "title", "director"))
    wide = write_and_reload(scored, f"{out_dir}/scored_reviews")
    tables = [*_tables(wide), ("classifier_comparison", compare_classifiers(spark, base_dir, wide))]

    def store(item: tuple[str, DataFrame]) -> str:
        name, table = item
        write_table(table, f"{out_dir}/{name}")
        return name

    # The tables only read the stored wide table, so their small jobs run side by side.
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        names = list(pool.map(store, tables))
    counts = [spark.read.parquet(f"{out_dir}/{name}").select(
        F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")) for name in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def dashboard_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store every dashboard table; returns each table's row count."""
    return build_dashboard_tables(spark, base_dir, dataset_path(spark, base_dir, "dashboard"))
