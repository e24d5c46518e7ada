"""Approximate statistics stay inside their error bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelsift.plans import report_jobs, text_jobs


def test_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    exact = {r.word: r["count"] for r in text_jobs.word_frequencies(spark, base).collect()}
    n = sum(exact.values())
    est = report_jobs.approx_vocabulary_size(spark, base).first().words_estimate
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    top = report_jobs.approx_top_words(spark, base).collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    twentieth = sorted(exact.values(), reverse=True)[19]
    eps = report_jobs.APPROX_TOP_EPS
    for r in top:
        assert abs(r.count_estimate - exact[r.word]) <= eps * n
        assert exact[r.word] >= twentieth - 2 * eps * n


def test_quantiles(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    q = {r.label: r for r in report_jobs.review_length_quantiles(spark, base).collect()}
    wc = text_jobs.with_word_count(text_jobs.inputs.cleaned(spark, base))
    for label, row in q.items():
        values = sorted(r.word_count for r in wc.filter(F.col("label") == label).collect())
        n = len(values)
        for p, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_film_length_quantiles(spark, data_root):
    from reelsift.plans import sentiment_jobs

    base = os.path.join(data_root, "sf0.01")
    got = {r.film_id: r for r in sentiment_jobs.film_length_quantiles(spark, base).collect()}
    lat = text_jobs.inputs.latest(spark, base, ["film_id", "review"])
    clean = text_jobs.inputs.cleaned(spark, base).join(lat.select("review_id", "film_id"),
                                                       "review_id")
    per_film = {}
    for r in clean.filter(F.col("film_id").isNotNull() & F.col("review_clean").isNotNull()) \
            .select("film_id", F.size(F.split("review_clean", " ")).alias("n")).collect():
        per_film.setdefault(r.film_id, []).append(r.n)
    assert set(got) == set(per_film)
    for film, values in per_film.items():
        values.sort()
        n = len(values)
        assert got[film].reviews == n
        for p, v in ((0.5, got[film].q50), (0.9, got[film].q90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
