"""Later jobs read the stored latest reviews only while they match the source files."""

from __future__ import annotations

import datetime as dt

from reelsift.plans import inputs, text_jobs

SCHEMA = ("review_id long, film_id long, user_id long, review string, sentiment string, "
          "posted_at timestamp, ingested_at timestamp, source string")
DAY = dt.datetime(2024, 1, 1)


def _deliver(spark, base, *rows):
    # Made-up deliveries: (review_id, text, hour of arrival).
    data = [(i, 1, 1, text, "positive", DAY, DAY + dt.timedelta(hours=hour), "web")
            for i, text, hour in rows]
    spark.createDataFrame(data, SCHEMA).write.mode("append").parquet(f"{base}/movie_reviews.parquet")


def _texts(df):
    return {r.review_id: r.review for r in df.collect()}


def _scans_store(df):
    return all("latest_reviews" in path for path in df.inputFiles())


def test_changed_source_is_seen(spark, tmp_out):
    _deliver(spark, tmp_out, (1, "old", 1), (1, "new", 2), (2, "other", 1))
    assert not _scans_store(inputs.latest(spark, tmp_out))
    first = text_jobs.latest_reviews(spark, tmp_out)
    assert _texts(first) == {1: "new", 2: "other"}
    again = inputs.latest(spark, tmp_out, ["film_id"])
    assert _scans_store(again)
    assert again.columns == ["review_id", "film_id", "review", "sentiment", "label", "ingested_at"]

    _deliver(spark, tmp_out, (2, "newer", 5), (3, "third", 5))
    expected = {1: "new", 2: "newer", 3: "third"}
    changed = inputs.latest(spark, tmp_out)
    assert not _scans_store(changed) and _texts(changed) == expected
    assert _texts(text_jobs.latest_reviews(spark, tmp_out)) == expected
    assert _scans_store(inputs.latest(spark, tmp_out))
    assert _texts(first) == {1: "new", 2: "other"}  # earlier readers keep their table


def test_unchanged_source_is_not_built_again(spark, tmp_out):
    _deliver(spark, tmp_out, (1, "text", 1))
    files = [text_jobs.latest_reviews(spark, tmp_out).inputFiles() for _ in range(2)]
    assert files[0] == files[1]


def test_build_that_was_cut_off_is_not_read(spark, tmp_out):
    _deliver(spark, tmp_out, (1, "text", 1))
    folder = inputs._latest_folder(spark, tmp_out)
    inputs.raw_reviews(spark, tmp_out).limit(0).write.parquet(f"{folder}/build-unfinished")
    assert _texts(inputs.latest(spark, tmp_out)) == {1: "text"}
