"""Deduplication, validation, edit merging and dense numbering on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from reelsift.operators import reviews

T0 = dt.datetime(2024, 1, 1)
SCHEMA = ("review_id long, film_id long, user_id long, review string, sentiment string, "
          "posted_at timestamp, ingested_at timestamp, source string")


def h(n):
    return T0 + dt.timedelta(hours=n)


def raw(spark):
    # Made-up deliveries: a repeat, a re-send with a touched-up text, a tie on ingested_at,
    # and rows breaking each input rule.
    rows = [
        (1, 10, 100, "Good film", "positive", h(0), h(1), "web"),
        (1, 10, 100, "Good film", "positive", h(0), h(1), "web"),
        (1, 10, 100, "Good film Edit: great", " Negative ", h(0), h(9), "app"),
        (2, 11, 101, "aaa", "pos", h(0), h(2), "web"),
        (2, 11, 101, "bbb", "positive", h(0), h(2), "web"),
        (3, None, 102, "text", "negative", h(0), h(3), "api"),
        (4, 12, 103, "   ", "positive", h(0), h(4), "web"),
        (5, 13, 104, "late", "NEGATIVE", None, h(5), "web"),
        (6, 14, 105, "future", "positive", h(8), h(6), "import"),
        (7, 15, None, None, None, h(0), h(7), "web"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_reviews(spark):
    got = {r.review_id: r for r in reviews.latest_reviews(raw(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    assert got[1].review == "Good film Edit: great" and got[1].label == "negative"
    assert got[2].review == "bbb" and got[2].label == "positive"
    assert got[5].label == "negative" and got[7].label is None


def test_validate_reviews(spark):
    checked = reviews.validate_reviews(reviews.latest_reviews(raw(spark)))
    got = {r.review_id: (r.valid, r.problem) for r in checked.collect()}
    assert got == {1: (True, None), 2: (True, None), 3: (False, "no_film"),
                   4: (False, "no_text"), 5: (False, "no_time"),
                   6: (False, "posted_after_ingest"), 7: (False, "no_text")}


def test_apply_review_edits(spark):
    base = reviews.latest_reviews(raw(spark))
    # Made-up edit log: replays, a tie on edited_at, a delete, an insert, a bad action.
    edits = spark.createDataFrame([
        (1, 1, "upsert", "first edit", "positive", h(20)),
        (2, 1, " Upsert ", "second edit", "negative", h(21)),
        (2, 1, " Upsert ", "second edit", "negative", h(21)),
        (3, 2, "delete", None, None, h(20)),
        (4, 2, "upsert", "back again", "positive", h(20)),
        (5, 99, "upsert", "new review", "positive", h(20)),
        (6, 3, "archive", "ignored", "positive", h(30)),
        (7, 4, "DELETE", None, None, h(30)),
        (8, 5, "upsert", None, None, h(30)),
    ], "edit_id long, review_id long, action string, review string, sentiment string, "
       "edited_at timestamp")
    merged = {r.review_id: r for r in reviews.apply_review_edits(base, edits).collect()}
    assert sorted(merged) == [1, 2, 3, 5, 6, 7, 99]
    assert (merged[1].review, merged[1].label, merged[1].last_edit_id) == \
        ("second edit", "negative", 2)
    assert (merged[2].review, merged[2].last_edit_id) == ("back again", 4)
    assert merged[3].last_edit_id is None and merged[3].review == "text"
    assert merged[99].film_id is None and merged[99].review == "new review"
    assert merged[5].review is None and merged[5].label is None and merged[5].film_id == 13
    again = {r.review_id: r for r in reviews.apply_review_edits(base, edits).collect()}
    assert again == merged


def test_dense_row_ids(spark):
    df = spark.range(0, 5000, 3, numPartitions=7).select(
        (F.col("id") * 7919 % 100003).alias("review_id")).repartition(5)
    out = reviews.dense_row_ids(df, "review_id").collect()
    pairs = sorted((r.review_id, r.id) for r in out)
    assert [i for _, i in pairs] == list(range(1, len(pairs) + 1))


def test_versions_at_any_time_are_the_merged_edits(spark):
    # Made-up edits: replays, equal times, deletes, returns and reviews without a base row.
    draw = random.Random(3)
    base = spark.createDataFrame([(i, None, None, f"text {i}", "positive", None) for i in range(30)],
                                 "review_id long, film_id long, user_id long, review string, sentiment string, posted_at timestamp")
    edits = [(k, draw.randrange(40), draw.choice(["upsert", " Upsert", "delete", "DELETE ", "touch"]), draw.choice([None, f"edit {k}"]),
              draw.choice(["negative", "neg", None]), h(draw.randrange(60))) for k in range(300)]
    kinds = "edit_id long, review_id long, action string, review string, sentiment string, edited_at timestamp"
    log = spark.createDataFrame(edits + edits[:50], kinds).cache()
    history = reviews.review_versions(base, log).cache()
    for hour in (-1, 0, 7, 30, 31, 59, 99):
        now = F.lit(h(hour))
        valid = history.filter((F.col("valid_from").isNull() | (F.col("valid_from") <= now)) & (F.col("valid_to").isNull() | (now < F.col("valid_to"))))
        merged = reviews.apply_review_edits(base, log.filter(F.col("edited_at") <= now))
        columns = ["review_id", "review", "sentiment", "label"]
        assert sorted(map(repr, valid.select(columns).collect())) == sorted(map(repr, merged.select(columns).collect()))
    for versions in history.groupBy("review_id").agg(F.sort_array(F.collect_list("version")).alias("v")).collect():
        assert versions.v == list(range(1, len(versions.v) + 1))
