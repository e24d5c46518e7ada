"""Pipeline stages and operators on made-up rows with nulls, repeats and clashing column names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelsift.llm import decontamination, exact_dedup, html_text, language_id, near_duplicates

EXTRA = ["id", "hash", "group_size", "key", "score", "rejected", "text_hash", "component_id", "c0", "row", "block"]
LONG = " ".join(f"the{i % 90} house and water{i}" for i in range(4000))
NEAR = "we went down to the old river house with the others and the water was very cold that day"
QUIZ = "which of the seven rivers named in the old song runs through the city of bells"
ROWS = [(1, "the house and the water with the others", "en"), (2, None, None), (None, "the house in the water", None),
        (None, NEAR, "en"), (None, NEAR + " indeed", "en"), (3, "", "en"), (4, "12 ++ 34", "fr"), (5, LONG, "en"),
        (5, LONG, "en"), (6, LONG, None), (7, NEAR + " though", None), (8, QUIZ, "en"),
        (9, "dans la maison avec les autres et de l'eau", "fr"), (9, "les maisons dans la ville avec un jardin", "fr")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    return rows.select("*", *(F.concat(F.lit(f"{name} "), F.col("doc_id")).alias(name) for name in EXTRA)).cache()


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(os.path.join(base, "documents.parquet"))
    spark.createDataFrame([(1, QUIZ), (None, None), (2, "")], "item_id long, text string").write.parquet(
        os.path.join(base, "benchmark.parquet"))
    return base


def kept(rows, docs):
    """(doc_id, text) of the rows that a stage keeps; each still has all its own columns."""
    assert rows.columns == docs.columns
    found = rows.collect()
    for r in found:
        assert all(r[name] == (None if r.doc_id is None else f"{name} {r.doc_id}") for name in EXTRA)
    return sorted(((r.doc_id, r.text) for r in found), key=repr)


def test_languages_keep_texts_with_a_clear_language(spark, docs):
    found = kept(language_id.known_language(spark, docs, ""), docs)
    assert {text for _, text in found} >= {LONG, NEAR} and not {text for _, text in found} & {None, "", "12 ++ 34"}


def test_exact_copies(spark, docs):
    found = kept(exact_dedup.without_copies(spark, docs, ""), docs)
    assert len(found) == len({text or "" for _, text, _ in ROWS})
    assert (6, LONG) in found and (3, "") in found


def test_one_near_duplicate_stays(spark, docs):
    found = kept(near_duplicates.without_near_duplicates(spark, docs, ""), docs)
    assert [row for row in found if row[1] and row[1].startswith(NEAR)] == [(7, NEAR + " though")]
    nameless = docs.where(F.col("doc_id").isNull())
    assert near_duplicates.without_near_duplicates(spark, nameless, "").count() == 2
    assert sum(row[0] == 9 for row in found) == 2 and (2, None) in found


def test_benchmark_text_goes(spark, docs, tables):
    found = kept(decontamination.without_benchmark(spark, docs, tables), docs)
    assert len(found) == len(ROWS) - 1 and (8, QUIZ) not in found


def test_pipeline(spark, tables, docs):
    packed = corpus_pipeline.run(spark, tables).collect()
    ids = {r.doc_id for r in packed}
    assert {6, 7} <= ids and not ids & {2, 3, 4, 5, 8}
    assert all(r.offset + r.length <= 2048 for r in packed)


def test_pipeline_of_nothing(spark, docs, tables, tmp_path):
    docs.where("false").write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{tables}/benchmark.parquet").where("false").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_page_columns_stay(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "", None), (3, "<p>", "b")], "page_id long, html string, text string")
    found = html_text.extract_text(pages).orderBy("page_id").collect()
    assert [(r.page_id, r.text) for r in found] == [(1, ""), (2, ""), (3, "")]
