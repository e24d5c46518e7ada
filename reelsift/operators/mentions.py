"""Mentions extracted from raw review text: reviewer ratings, film titles, director names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.text import extract_director, extract_rating, extract_title

EXTRACTORS = {
    "rating": extract_rating,
    "title": extract_title,
    "director": extract_director,
}


def mentions(latest: DataFrame, field: str) -> DataFrame:
    """(review_id, review, label, ``field``) for reviews whose raw text yields ``field``."""
    value = EXTRACTORS[field]("review")
    return (latest.select("review_id", "review", "label", value.alias(field))
            .filter(F.col(field).isNotNull()))


def with_mentions(latest: DataFrame, fields: list[str]) -> DataFrame:
    """Add the requested extracted fields as columns, keeping every row."""
    return latest.select("*", *[EXTRACTORS[f]("review").alias(f) for f in fields])


def name_words(directors: DataFrame) -> DataFrame:
    """One row per word of each director name, split at single spaces, case kept."""
    return directors.select(F.explode(F.split("director", " ")).alias("word"))
