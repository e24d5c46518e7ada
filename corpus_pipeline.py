"""Prepares a document table for training: from raw documents to packed sequences.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps, with the same
columns; the last returns where each piece of a document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsift.llm.common import stored
from reelsift.llm.decontamination import without_benchmark
from reelsift.llm.exact_dedup import without_copies
from reelsift.llm.language_id import known_language
from reelsift.llm.near_duplicates import without_near_duplicates
from reelsift.llm.packing import packed_sequences

STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_duplicates),
    ("benchmark text", without_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``base_dir``; each result is stored."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
