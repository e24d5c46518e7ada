"""Property checks on generated texts (made up by Hypothesis for the test)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelsift.functions import text as T
from reelsift.operators import words

ALPHABET = st.sampled_from(list("abcAB éZ!.,'<>[]&;/:0\t\n") + ["http", "  ", "the", "not"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=40).map("".join), min_size=1, max_size=15)
STOP = ["the", "not", "a"]
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "positive") for i, t in enumerate(texts)],
                                 "review_id long, review_clean string, label string")


@SETTINGS
@given(texts=TEXTS)
def test_word_filter_is_idempotent(spark, texts):
    df = frame(spark, texts).select(T.keep_words("review_clean", STOP).alias("once"))
    twice = df.select("once", T.keep_words("once", STOP).alias("twice")).collect()
    assert all(r.once == r.twice for r in twice)


@SETTINGS
@given(texts=TEXTS)
def test_ngram_counts(spark, texts):
    clean = frame(spark, texts).select(
        "review_id", T.keep_words("review_clean", STOP).alias("review_clean"), "label")
    tok = words.tokenize(clean)
    for n in (2, 3):
        rows = words.ngrams(tok, n).join(tok, "review_id").collect()
        for r in rows:
            assert len(r.ngrams) == max(len(r.tokens) - n + 1, 0)
            for i, g in enumerate(r.ngrams):
                assert g == " ".join(r.tokens[i:i + n])


@SETTINGS
@given(texts=TEXTS)
def test_frequencies_sum_to_total(spark, texts):
    clean = frame(spark, texts).select(
        "review_id", T.keep_words("review_clean", STOP).alias("review_clean"))
    ex = words.explode_words(clean)
    total = words.total_count(ex).first().total
    freq_sum = words.frequencies(ex).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    assert total == freq_sum == sum(len(t.split()) for t in
                                    [r.review_clean for r in clean.collect()])
