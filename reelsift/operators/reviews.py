"""Review-table operators: deduplication, validation, edit merging and dense numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsift.functions.text import is_blank, normalize_label, trim_whitespace
from reelsift.session import checkpoint_root

LATEST_COLUMNS = ["review_id", "film_id", "user_id", "review", "sentiment", "label",
                  "posted_at", "ingested_at", "source"]
# Columns that decide which delivery of a review is the latest, in order of precedence.
VERSION_KEY = ["ingested_at", "review", "sentiment"]


def latest_columns(columns: list[str] | None = None) -> list[str]:
    """The columns of the latest reviews when the caller needs only ``columns``."""
    return [c for c in LATEST_COLUMNS
            if columns is None or c in ("review_id", "label", *VERSION_KEY, *columns)]


def latest_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per review_id: its latest delivery, with a normalised ``label``.

    The latest row has the greatest ingested_at, then the greatest review, then the greatest
    sentiment (nulls lowest). A max over a struct whose leading fields are that order picks
    it; the remaining fields only break ties between identical rows. The aggregate combines
    map-side, so repeated deliveries shrink before the single shuffle on review_id.
    ``columns`` limits the carried columns (the version key is always read), so the scan
    and the shuffle hold only what the caller needs.
    """
    wanted = latest_columns(columns)
    rest = [c for c in wanted if c not in ("review_id", "label", *VERSION_KEY)]
    version = F.struct(*VERSION_KEY, *rest)
    latest = (reviews.groupBy("review_id")
              .agg(F.max(version).alias("v"))
              .select("review_id", "v.*"))
    return latest.select(*(c if c != "label" else normalize_label("sentiment").alias("label")
                           for c in wanted))


def validate_reviews(latest: DataFrame) -> DataFrame:
    """Name the first input rule each latest review breaks; ``valid`` when it breaks none."""
    problem = (F.when(is_blank("review"), "no_text")
               .when(F.col("label").isNull(), "bad_label")
               .when(F.col("film_id").isNull(), "no_film")
               .when(F.col("posted_at").isNull(), "no_time")
               .when(F.col("posted_at") > F.col("ingested_at"), "posted_after_ingest"))
    return latest.withColumn("problem", problem).withColumn("valid", F.col("problem").isNull())


def apply_review_edits(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge an append-only edit log into the latest reviews.

    Replayed edits (same edit_id) count once; only 'upsert' and 'delete' (after trimming and
    lowercasing) take part. Per review_id the edit with the greatest (edited_at, edit_id)
    wins: a delete removes the review, an upsert replaces review and sentiment (and so the
    label) and inserts the review when no base row exists. Both inputs are aggregated or
    joined on review_id only, so the merge is one co-partitioned full outer join.
    """
    action = F.lower(trim_whitespace("action"))
    winning = (edits
               .withColumn("action", action)
               .filter(F.col("action").isin("upsert", "delete"))
               .groupBy("review_id")
               .agg(F.max(F.struct("edited_at", "edit_id", "action", "review", "sentiment"))
                    .alias("e"))
               .select("review_id",
                       F.col("e.edit_id").alias("last_edit_id"),
                       F.col("e.action").alias("action"),
                       F.col("e.review").alias("edit_review"),
                       F.col("e.sentiment").alias("edit_sentiment")))
    b = base.select("review_id", "film_id", "user_id", "review", "sentiment", "posted_at")
    merged = b.join(winning, "review_id", "full_outer")
    edited = F.col("last_edit_id").isNotNull()
    return (merged
            .filter(F.col("action").isNull() | (F.col("action") != "delete"))
            .select(
                "review_id", "film_id", "user_id",
                F.when(edited, F.col("edit_review")).otherwise(F.col("review")).alias("review"),
                F.when(edited, F.col("edit_sentiment")).otherwise(F.col("sentiment"))
                 .alias("sentiment"),
                "posted_at", "last_edit_id")
            .withColumn("label", normalize_label("sentiment"))
            .select("review_id", "film_id", "user_id", "review", "sentiment", "label",
                    "posted_at", "last_edit_id"))


def review_versions(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version that a review has had, with the period in which it held.

    ``base`` is the state before all edits, and ``edits`` the log as in :func:`apply_review_edits`.
    A base row and each upsert start a version; it ends with the review's next edit, so a deleted
    review has none until an upsert brings it back. Of edits of a review at the same time only the
    one with the greatest edit_id counts. ``valid_from`` is null for base rows and ``valid_to`` for
    versions that still hold. At any time t the versions with valid_from <= t < valid_to are the
    reviews that the edits up to t leave.

    The rows of a review are put in order in one shuffle. The window only looks at the next row, so a
    review with very many edits needs no more memory than others.
    """
    act = F.lower(trim_whitespace("action"))
    last = (edits.select("review_id", "edited_at", "edit_id", act.alias("act"), "review", "sentiment")
            .filter(F.col("act").isin("upsert", "delete"))
            .groupBy("review_id", "edited_at")
            .agg(F.max(F.struct("edit_id", "act", "review", "sentiment")).alias("e"))
            .select("review_id", F.col("edited_at").alias("valid_from"), "e.*"))
    first = base.select("review_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("long").alias("edit_id"),
                        F.lit("base").alias("act"), "review", "sentiment")
    order = Window.partitionBy("review_id").orderBy(F.asc_nulls_first("valid_from"))
    starts = F.count(F.when(F.col("act") != "delete", 1)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (first.unionByName(last)
            .withColumn("valid_to", F.lead("valid_from").over(order))
            .withColumn("version", starts.cast("int"))
            .filter(F.col("act") != "delete")
            .select("review_id", "version", "valid_from", "valid_to", "edit_id", "review", "sentiment",
                    normalize_label("sentiment").alias("label")))


def dense_row_ids(df: DataFrame, *order: str | Column, id_col: str = "id") -> DataFrame:
    """Number rows 1..N without gaps in the given ``order`` (which must be unique).

    A global ``row_number()`` window would pull every row into one task. Instead the rows are
    range-partitioned and sorted in that order and checkpointed, so that both passes see
    the same partitions even after a lost executor. One small aggregate counts the rows of
    each partition; their running sum (one row per partition) is broadcast back as the
    offset, and each row adds its position inside the partition.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.repartitionByRange(*order)
               .sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return (numbered
            .withColumn(id_col, (F.col("_offset") + F.col("_pos") + 1).cast(T.LongType()))
            .drop("_part", "_pos", "_offset"))
