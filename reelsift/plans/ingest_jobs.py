"""Ingestion and maintenance jobs: CSV deliveries, the edit log, dense numbering.

``*_SQL`` constants state results in DuckDB SQL over the input tables where SQL can say
it; the CSV jobs are checked against a plain character-by-character reader in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelsift.operators import reviews
from reelsift.plans import inputs
from reelsift.plans.sql_parts import LATEST_CTE, TRIM_WS, with_ctes
from reelsift.plans.text_jobs import store
from reelsift.session import dataset_path
from reelsift.sources.csv_deliveries import delivery_records, split_records
from reelsift.sources.tables import read_csv, read_table, write_csv, write_table

NUMBERED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("review_id", T.LongType(), True),
    T.StructField("review", T.StringType(), True),
    T.StructField("sentiment", T.StringType(), True),
])


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_records(read_table(spark, base_dir, "review_csv_files"))


def ingest_review_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse each delivered file once; store the rows and, separately, the rejected records.

    The parsed records are stored first, so that neither table parses the files again.
    """
    good, bad = split_records(store(spark, base_dir, "csv_records", _records(spark, base_dir)))
    write_table(bad, dataset_path(spark, base_dir, "csv_quarantine"))
    return store(spark, base_dir, "ingested_reviews", good)


def csv_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records ingestion rejects, with the reason, stored as the quarantine table."""
    _, bad = split_records(_records(spark, base_dir))
    return store(spark, base_dir, "csv_quarantine", bad)


def upsert_review_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every review after the edit log; rerunning gives the same table."""
    base = inputs.latest(spark, base_dir, ["film_id", "user_id", "posted_at", "review"])
    merged = reviews.apply_review_edits(base, read_table(spark, base_dir, "review_edits"))
    return store(spark, base_dir, "current_reviews", merged)


UPSERT_REVIEW_EDITS_SQL = with_ctes(LATEST_CTE, f"""
, acts AS (
  SELECT DISTINCT edit_id, review_id, lower(regexp_replace(action, {TRIM_WS}, '', 'g')) AS act,
    review, sentiment, edited_at
  FROM review_edits),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY edited_at DESC, edit_id DESC) AS rn
    FROM acts WHERE act IN ('upsert', 'delete'))
  WHERE rn = 1),
merged AS (
  SELECT coalesce(l.review_id, w.review_id) AS review_id, l.film_id, l.user_id,
    CASE WHEN w.edit_id IS NOT NULL THEN w.review ELSE l.review END AS review,
    CASE WHEN w.edit_id IS NOT NULL THEN w.sentiment ELSE l.sentiment END AS sentiment,
    l.posted_at, w.edit_id AS last_edit_id, w.act
  FROM latest l FULL OUTER JOIN win w ON l.review_id = w.review_id)
SELECT review_id, film_id, user_id, review, sentiment,
  CASE WHEN lower(regexp_replace(sentiment, {TRIM_WS}, '', 'g')) IN ('positive', 'negative')
    THEN lower(regexp_replace(sentiment, {TRIM_WS}, '', 'g')) END AS label,
  posted_at, last_edit_id
FROM merged WHERE act IS NULL OR act <> 'delete'""")


def review_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each review with the period in which it held, stored as a table."""
    versions = reviews.review_versions(inputs.latest(spark, base_dir, ["review"]), read_table(spark, base_dir, "review_edits"))
    return store(spark, base_dir, "review_history", versions)


REVIEW_HISTORY_SQL = with_ctes(LATEST_CTE, f"""
, acts AS (
  SELECT DISTINCT edit_id, review_id, lower(regexp_replace(action, {TRIM_WS}, '', 'g')) AS act,
    review, sentiment, edited_at
  FROM review_edits),
events AS (
  SELECT review_id, NULL AS valid_from, NULL AS edit_id, 'base' AS act, review, sentiment FROM latest
  UNION ALL
  SELECT review_id, edited_at, edit_id, act, review, sentiment FROM acts WHERE act IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY review_id, edited_at ORDER BY edit_id DESC) = 1),
periods AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY review_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM events)
SELECT review_id, CAST(row_number() OVER (PARTITION BY review_id ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version,
  valid_from, valid_to, edit_id, review, sentiment,
  CASE WHEN lower(regexp_replace(sentiment, {TRIM_WS}, '', 'g')) IN ('positive', 'negative')
    THEN lower(regexp_replace(sentiment, {TRIM_WS}, '', 'g')) END AS label
FROM periods WHERE act <> 'delete'""")


def number_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense ids 1..N in review_id order, stored as headerless CSV and read back from it."""
    lat = inputs.latest(spark, base_dir, ["review"]).select("review_id", "review", "sentiment")
    numbered = reviews.dense_row_ids(lat, "review_id").select("id", "review_id", "review",
                                                              "sentiment")
    path = dataset_path(spark, base_dir, "numbered_reviews_csv")
    write_csv(numbered, path, header=False)
    return read_csv(spark, path, NUMBERED_SCHEMA, header=False, line_end="\n")


NUMBER_REVIEWS_SQL = with_ctes(LATEST_CTE, """
SELECT row_number() OVER (ORDER BY review_id) AS id, review_id, review, sentiment FROM latest""")
