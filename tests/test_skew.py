"""Results stay whole and exact when one film holds a third of all reviews (made-up data)."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from reelsift.plans import sentiment_jobs

WORDS = ["great", "awful", "plot", "cast", "score", "scene", "ending", "music", "dull", "fun"]


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("skewed"))
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        film = 1 if i % 3 == 0 else 2 + i % 40
        text = " ".join(WORDS[(i * k) % len(WORDS)] for k in range(1, 2 + i % 7))
        rows.append((i, film, i % 50, text + f" Verdict {1 + i % 10}/10",
                     "positive" if i % 2 else "negative", t0, t0 + dt.timedelta(hours=i), "web"))
    spark.createDataFrame(rows, "review_id long, film_id long, user_id long, review string, "
                          "sentiment string, posted_at timestamp, ingested_at timestamp, "
                          "source string").repartition(6).write.parquet(
        os.path.join(base, "movie_reviews.parquet"))
    spark.createDataFrame([("the",)], "word string").write.parquet(
        os.path.join(base, "stopwords.parquet"))
    spark.createDataFrame([("great", 3.1, "word"), ("awful", -2.5, "word"), ("fun", 2.3, "word"),
                           ("dull", -1.7, "word")], "word string, valence double, kind string") \
        .write.parquet(os.path.join(base, "sentiment_lexicon.parquet"))
    spark.createDataFrame([(f, f"Film {f}", None, 2000, ["drama"]) for f in range(1, 42)],
                          "film_id long, title string, director string, release_year int, "
                          "genres array<string>").write.parquet(os.path.join(base, "films.parquet"))
    return base, rows


def test_top_words_per_film_under_skew(spark, skewed_dir):
    base, rows = skewed_dir
    per_film = {}
    for _, film, _, text, *_ in rows:
        words = [w for w in text.split() if w.isalpha() and w.lower() != "the"]
        per_film.setdefault(film, Counter()).update(w.lower() for w in words)
    expected = set()
    for film, counts in per_film.items():
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        expected |= {(film, r + 1, w, c) for r, (w, c) in enumerate(top)}
    got = {tuple(r) for r in sentiment_jobs.top_words_per_film(spark, base).collect()}
    assert got == expected


def test_film_leaderboard_under_skew(spark, skewed_dir):
    base, rows = skewed_dir
    counts = Counter(film for _, film, *_ in rows)
    got = {r.film_id: r for r in sentiment_jobs.film_leaderboard(spark, base).collect()}
    assert {f: r.reviews for f, r in got.items()} == dict(counts)
    assert got[1].reviews == 200 and got[1].title == "Film 1"
    ratings = [1 + i % 10 for i, film, *_ in rows if film == 1]
    assert abs(got[1].avg_rating - sum(ratings) / len(ratings)) < 1e-9


def test_genre_report_without_broadcast(spark, skewed_dir, monkeypatch):
    """Above the catalogue size limit the genre join runs without a broadcast hint."""
    base, _ = skewed_dir
    hinted = sorted(map(tuple, sentiment_jobs.genre_sentiment(spark, base).collect()))
    monkeypatch.setattr(sentiment_jobs, "MAX_BROADCAST_FILMS", 1)
    joined = sorted(map(tuple, sentiment_jobs.genre_sentiment(spark, base).collect()))
    assert hinted == joined and hinted[0][0] == "drama" and hinted[0][1] == 600
