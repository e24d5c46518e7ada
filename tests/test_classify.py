"""Classifier jobs: repeatable split, exact naive Bayes rule, model round trip, quality."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reelsift.session import dataset_path
from reelsift.plans import model_jobs


def test_naive_bayes_follows_the_rule(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    preds = {r.review_id: r.prediction for r in model_jobs.naive_bayes(spark, base).collect()}
    rows = model_jobs._labelled_tokens(spark, base).collect()
    train = [r for r in rows if r.side == "train"]
    test = [r for r in rows if r.side == "test"]
    vocab = set(Counter(t for r in train for t in r.tokens))
    n_c = Counter(r.label for r in train)
    n_ct = defaultdict(Counter)
    for r in train:
        n_ct[r.label].update(t for t in r.tokens if t in vocab)
    tot = {c: sum(n_ct[c].values()) for c in (0, 1)}
    v = len(vocab)
    assert set(preds) == {r.review_id for r in test}
    for r in test:
        score = {}
        for c in (0, 1):
            s = math.log(n_c[c] / len(train))
            for t, x in Counter(t for t in r.tokens if t in vocab).items():
                s += x * math.log((n_ct[c][t] + 1) / (tot[c] + v))
            score[c] = s
        if abs(score[1] - score[0]) > 1e-9:
            assert preds[r.review_id] == (1.0 if score[1] > score[0] else 0.0)


def test_logistic_regression_predictions(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    out = model_jobs.logistic_regression(spark, base).collect()
    assert len({r.review_id for r in out}) == len(out)
    for r in out:
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_round_trip_and_comparison(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    for r in model_jobs.model_roundtrip(spark, base).collect():
        assert r.test_rows > 0 and r.same_predictions == r.test_rows
    test = model_jobs._labelled_tokens(spark, base).filter("side = 'test'")
    share = test.agg(F.avg("label")).first()[0]
    majority = max(share, 1 - share)
    table = model_jobs.compare_classifiers(spark, base).collect()
    assert [r.classifier for r in sorted(table)] == model_jobs.CLASSIFIERS
    for r in table:
        assert 0 <= min(r.accuracy, r.f1, r.precision, r.recall) <= 1
        assert r.recall == r.accuracy
        assert r.accuracy > majority


def test_count_vectorize_sums_to_token_counts(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    counts = model_jobs.count_vectorize(spark, base)
    per_review = {r.review_id: r.n for r in counts.groupBy("review_id")
                  .agg(F.sum("count").alias("n")).collect()}
    toks = model_jobs._labelled_tokens(spark, base).collect()
    for r in toks:
        if r.tokens:
            assert per_review[r.review_id] == len(r.tokens)


def test_prediction_keeps_the_stored_model(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    path = dataset_path(spark, base, "models", "logistic_regression")

    def files():
        return {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}

    first = model_jobs.predict_sentiment(spark, base).count()
    stored = files()
    assert model_jobs.predict_sentiment(spark, base).count() == first
    assert stored and files() == stored
