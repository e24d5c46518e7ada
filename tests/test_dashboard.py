"""The dashboard build stores the same tables the individual jobs return."""

from __future__ import annotations

import os

import pytest

from reelsift.plans import dashboard, model_jobs, report_jobs, sentiment_jobs, text_jobs
from reelsift.session import dataset_path

SAME_AS = {
    "sentiment_scores": sentiment_jobs.sentiment_scores,
    "clean_reviews": text_jobs.clean_reviews,
    "only_positive": text_jobs.only_positive,
    "only_negative": text_jobs.only_negative,
    "rating_mentions": sentiment_jobs.rating_mentions,
    "film_mentions": sentiment_jobs.film_mentions,
    "director_mentions": sentiment_jobs.director_mentions,
    "classifier_comparison": model_jobs.compare_classifiers,
    "top_words": text_jobs.top_words,
    "top_trigrams": text_jobs.top_trigrams,
    "rating_distribution": sentiment_jobs.rating_distribution,
    "top_films_negative": sentiment_jobs.top_films_negative,
    "word_count_histogram": report_jobs.word_count_histogram,
    "compound_histogram": report_jobs.compound_histogram,
    "classification_metrics": report_jobs.classification_metrics,
    "term_weights_director": sentiment_jobs.term_weights_director,
}


@pytest.fixture(scope="module")
def built(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    counts = {r.table: r.rows for r in dashboard.dashboard_tables(spark, base).collect()}
    return base, counts


def test_every_table_is_stored(built):
    _, counts = built
    assert len(counts) == 37 and counts["sentiment_scores"] > 0


@pytest.mark.parametrize("name", sorted(SAME_AS))
def test_table_equals_job(spark, built, name):
    base, _ = built
    stored = spark.read.parquet(dataset_path(spark, base, "dashboard", name))
    job = SAME_AS[name](spark, base)
    assert sorted(map(tuple, stored.collect()), key=repr) == \
        sorted(map(tuple, job.select(*stored.columns).collect()), key=repr)


def test_batch_prediction_matches_trained_model(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    trained = {r.review_id: r.prediction for r in model_jobs.logistic_regression(spark, base)
               .collect()}
    applied = {r.review_id: r.prediction for r in model_jobs.predict_sentiment(spark, base)
               .collect()}
    assert trained and all(applied[k] == v for k, v in trained.items())
