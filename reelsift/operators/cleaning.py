"""Text-cleaning operators over review tables (one row per review_id in, one out)."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.text import (LETTERS_ONLY_PATTERN, keep_words, split_whitespace,
                                     strip_brackets, strip_html, strip_urls)

# Stopword lists up to this size are inlined into the cleaning expression as a hash-set
# lookup; a larger table is applied with a distributed anti-join instead.
MAX_STOPWORDS = 100_000

Stopwords = Union[list[str], DataFrame]


def stopword_list(stopwords: DataFrame, column: str = "word",
                  max_inline: int = MAX_STOPWORDS) -> Stopwords:
    """The stopwords, lowercased and distinct: a list when small, else a one-column table."""
    words = stopwords.select(F.lower(F.col(column)).alias("word")).filter(F.col("word").isNotNull())
    # At most max_inline + 1 rows reach the driver, however large the table is.
    head = words.limit(max_inline + 1).collect()
    if len(head) > max_inline:
        return words.distinct()
    return sorted({r[0] for r in head})


def with_word_filter(df: DataFrame, text: Column, stopwords: Stopwords, out_col: str,
                     keep_case: bool = False) -> DataFrame:
    """Add ``out_col``: the letters-only, non-stopword tokens of ``text`` joined by spaces.

    A small stopword list is a hash-set lookup inside the expression. A stopword table too
    large to inline is applied as a left anti-join on the token rows; the kept tokens are
    put back in order per review (``df`` must have one row per review_id).
    """
    if isinstance(stopwords, list):
        return df.withColumn(out_col, keep_words(text, stopwords, keep_case))
    base = df.withColumn("_pre", text)
    toks = (base.select("review_id", F.posexplode_outer(split_whitespace("_pre"))
                        .alias("_pos", "_tok"))
            .filter(F.col("_tok").isNotNull())
            .withColumn("_low", F.lower("_tok"))
            .filter(F.col("_low").rlike(LETTERS_ONLY_PATTERN)))
    kept = toks.join(stopwords.select(F.col("word").alias("_low")), "_low", "left_anti")
    word = F.col("_tok") if keep_case else F.col("_low")
    per_review = kept.groupBy("review_id").agg(
        F.sort_array(F.collect_list(F.struct("_pos", word.alias("w")))).alias("_kept"))
    joined = base.join(per_review, "review_id", "left")
    value = (F.when(F.col("_pre").isNull(), F.lit(None).cast("string"))
             .otherwise(F.coalesce(F.array_join(F.transform("_kept", lambda k: k["w"]), " "),
                                   F.lit(""))))
    return joined.withColumn(out_col, value).drop("_pre", "_kept")


def with_clean_text(df: DataFrame, stopwords: Stopwords, out_col: str = "review_clean",
                    keep_case: bool = False, text_col: str = "review") -> DataFrame:
    """Add ``out_col``: markup, brackets and links removed, then the word filter."""
    pre = strip_urls(strip_brackets(strip_html(text_col)))
    return with_word_filter(df, pre, stopwords, out_col, keep_case)


def clean_reviews(latest: DataFrame, stopwords: Stopwords, keep_case: bool = False,
                  out_col: str | None = None) -> DataFrame:
    """Full cleaning of ``review`` into ``review_clean`` (or ``review_clean_case``)."""
    name = out_col or ("review_clean_case" if keep_case else "review_clean")
    out = with_clean_text(latest.select("review_id", "review", "label"), stopwords, name,
                          keep_case)
    return out.select("review_id", name, "label")


def strip_html_reviews(latest: DataFrame) -> DataFrame:
    return latest.select("review_id", strip_html("review").alias("html_free"))


def strip_bracket_reviews(latest: DataFrame) -> DataFrame:
    return latest.select("review_id", strip_brackets("review").alias("no_brackets"))


def strip_url_reviews(latest: DataFrame) -> DataFrame:
    return latest.select("review_id", strip_urls("review").alias("no_urls"))


def drop_stopword_reviews(latest: DataFrame, stopwords: Stopwords,
                          keep_case: bool = False) -> DataFrame:
    """The word filter alone, applied to the raw review."""
    name = "words_only_case" if keep_case else "words_only"
    out = with_word_filter(latest.select("review_id", "review"), F.col("review"), stopwords,
                           name, keep_case)
    return out.select("review_id", name)


def with_label(df: DataFrame, label: str) -> DataFrame:
    """Rows whose normalised label equals ``label`` exactly."""
    return df.filter(F.col("label") == label)
