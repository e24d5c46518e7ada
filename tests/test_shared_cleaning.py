"""Jobs that need the cleaned reviews several times clean them once."""

from __future__ import annotations

import pytest

from reelsift.plans import dashboard, inputs, model_jobs, report_jobs


@pytest.fixture
def made_up(spark, tmp_path):
    """A folder of made-up reviews."""
    rows = [(i, i % 3, i % 5, ("a good fine film " if i % 2 else "a bad poor film ") + "plot " * (i % 4), "positive" if i % 2 else "negative")
            for i in range(60)] + [(60, 1, 1, None, "positive"), (61, 1, 1, "fine", None)]
    (spark.createDataFrame(rows, "review_id long, film_id long, user_id long, review string, sentiment string")
     .selectExpr("*", "timestamp'2024-01-01' AS posted_at", "timestamp'2024-01-02' AS ingested_at", "'web' AS source")
     .write.parquet(f"{tmp_path}/movie_reviews.parquet"))
    spark.createDataFrame([("a",)], "word string").write.parquet(f"{tmp_path}/stopwords.parquet")
    spark.createDataFrame([("good", 2.0, "word"), ("bad", -2.0, "word")], "word string, valence double, kind string").write.parquet(
        f"{tmp_path}/sentiment_lexicon.parquet")
    return str(tmp_path)


@pytest.fixture
def cleanings(monkeypatch):
    made, clean = [], inputs.cleaned
    monkeypatch.setattr(inputs, "cleaned", lambda *args: made.append(args) or clean(*args))
    return made


def test_prediction_cleans_once_for_training_and_prediction(spark, made_up, cleanings):
    assert model_jobs.predict_sentiment(spark, made_up).count() == 61
    assert len(cleanings) == 1


def test_lexicon_audit_reads_stored_texts(spark, made_up):
    found = report_jobs.lexicon_audit(spark, made_up)
    assert any("audited_reviews" in f for f in found.inputFiles())
    assert {r.word: (r.positive, r.negative) for r in found.collect()}["good"] == (30, 0)


def test_dashboard_trains_on_its_stored_texts(spark, made_up, cleanings, monkeypatch):
    monkeypatch.setattr(dashboard, "_tables", lambda wide: [])
    assert [tuple(r) for r in dashboard.dashboard_tables(spark, made_up).collect()] == [("classifier_comparison", 3)]
    assert not cleanings


def test_roundtrip_reads_the_test_reviews_once_for_all_pipelines(spark, made_up):
    found = model_jobs.model_roundtrip(spark, made_up)
    # Only the naive Bayes predictions, which add up rows for each term, are joined.
    pipelines = found._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "Join" not in pipelines and pipelines.count("Relation [") == 1
    rows = {r.classifier: (r.test_rows, r.same_predictions) for r in found.collect()}
    assert len(rows) == 3 and len(set(rows.values())) == 1
    assert all(total == same > 0 for total, same in rows.values())
