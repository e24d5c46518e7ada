"""Every job with a check query returns the same rows as that query run in DuckDB."""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

from sql_check import assert_same, duckdb_for

MODULES = ["text_jobs", "sentiment_jobs", "report_jobs", "model_jobs", "ingest_jobs", "film_jobs"]


def _jobs_with_sql():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"reelsift.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and hasattr(mod, name.upper() + "_SQL"):
                out.append((m, name))
    return sorted(out)


JOBS = _jobs_with_sql()
ODD_SUBSET = {"latest_reviews", "validate_reviews", "clean_reviews", "clean_reviews_keep_case",
              "word_frequencies", "top_words", "bigram_frequencies", "rating_mentions",
              "film_mentions", "director_mentions", "sentiment_scores", "film_leaderboard",
              "upsert_review_edits", "number_reviews", "count_vectorize",
              "review_history", "similar_films", "link_film_mentions", "aspect_sentiment", "lexicon_audit",
              "classification_metrics", "monthly_sentiment_trend", "top_words_per_film"}


def _check(spark, base_dir, module, name):
    mod = importlib.import_module(f"reelsift.plans.{module}")
    df = getattr(mod, name)(spark, base_dir)
    con = duckdb_for(base_dir)
    return assert_same(df, con, getattr(mod, name.upper() + "_SQL"))


def test_every_check_query_is_covered():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_smallest_scale(spark, data_root, module, name):
    _check(spark, os.path.join(data_root, "sf0.001"), module, name)


@pytest.mark.parametrize("module,name", [j for j in JOBS if j[1] in ODD_SUBSET],
                         ids=[n for _, n in JOBS if n in ODD_SUBSET])
def test_odd_rows(spark, data_root, module, name):
    rows = _check(spark, os.path.join(data_root, "odd"), module, name)
    assert rows > 0
