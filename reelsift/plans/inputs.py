"""Shared inputs of the review jobs, built from the tables in one base folder."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.cleaning import Stopwords, clean_reviews, stopword_list, with_clean_text
from reelsift.operators.mentions import EXTRACTORS
from reelsift.operators.reviews import latest_columns, latest_reviews
from reelsift.operators.sentiment import sentiment_scores
from reelsift.session import dataset_path
from reelsift.sources.tables import (files_version, read_table, table_path, write_and_reload,
                                     write_table)


def raw_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_reviews")


def _latest_folder(spark: SparkSession, base_dir: str) -> str:
    """Where the latest reviews of the source's present files are stored."""
    return dataset_path(spark, base_dir, "latest_reviews",
                        files_version(spark, table_path(base_dir, "movie_reviews")))


def _stored_latest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The stored latest reviews in ``folder``, or None if no build is complete."""
    try:
        build = spark.read.parquet(os.path.join(folder, "ready")).agg(F.min("build")).first()[0]
    except AnalysisException:
        return None
    return spark.read.parquet(os.path.join(folder, build)) if build else None


def store_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored latest reviews; they are built if the source's files are new or changed.

    Each build has its own folder and is marked as ready once complete, so builds side by
    side, or one that was cut off, do no harm to readers.
    """
    folder = _latest_folder(spark, base_dir)
    table = _stored_latest(spark, folder)
    if table is None:
        build = f"build-{uuid.uuid4().hex}"
        table = write_and_reload(latest_reviews(raw_reviews(spark, base_dir)),
                                 os.path.join(folder, build))
        write_table(spark.range(1), os.path.join(folder, "ready", f"build={build}"))
    return table


def latest(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every review (one row per review_id) with its normalised label.

    ``columns`` names the columns the caller needs; by default all are kept. The stored table
    is read if it was built from the source's present files; otherwise the deliveries are
    deduplicated here.
    """
    table = _stored_latest(spark, _latest_folder(spark, base_dir))
    if table is None:
        return latest_reviews(raw_reviews(spark, base_dir), columns)
    return table.select(*latest_columns(columns))


def stopwords(spark: SparkSession, base_dir: str) -> Stopwords:
    return stopword_list(read_table(spark, base_dir, "stopwords"))


def lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sentiment_lexicon")


def films(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "films")


def cleaned(spark: SparkSession, base_dir: str, keep_case: bool = False) -> DataFrame:
    """(review_id, review_clean, label) for every latest review."""
    return clean_reviews(latest(spark, base_dir, ["review"]), stopwords(spark, base_dir),
                         keep_case)


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """(review_id, review_clean, label, neg, neu, pos, compound) for every latest review."""
    return sentiment_scores(cleaned(spark, base_dir), lexicon(spark, base_dir))


def scored(spark: SparkSession, base_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Scores of every latest review, with extra per-review columns carried through.

    ``carry`` names columns of the latest reviews (film_id, posted_at, ...) or extracted
    mentions (rating, title, director). They travel with the review through the scoring
    pass, so results that combine scores with them need no join.
    """
    lat = latest(spark, base_dir, ["review", *[c for c in carry if c not in EXTRACTORS]])
    extra = [EXTRACTORS[c]("review").alias(c) if c in EXTRACTORS else F.col(c)
             for c in carry if c != "review"]
    rows = lat.select("review_id", "review", "label", *extra)
    clean = with_clean_text(rows, stopwords(spark, base_dir))
    return sentiment_scores(clean.select("review_id", "review_clean", "label", *carry),
                            lexicon(spark, base_dir))
