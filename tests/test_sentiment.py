"""Lexicon scoring on small made-up reviews and a toy lexicon."""

from __future__ import annotations

import math

import pytest

from reelsift.operators.sentiment import sentiment_scores

LEXICON = [("good", 2.0, "word"), ("awful", -2.0, "word"), ("fine", 0.0, "word"),
           ("really", None, "booster"), ("barely", None, "dampener"),
           ("never", None, "negator")]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, valence double, kind string")


def score(spark, lexicon, texts):
    rows = [(i, t, "positive") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "review_id long, review_clean string, label string")
    out = sentiment_scores(df, lexicon).orderBy("review_id").collect()
    return [(r.neg, r.neu, r.pos, r.compound) for r in out]


def brute(text):
    """Direct transcription of the scoring rules, for comparison."""
    lex = {w: v for w, v, k in LEXICON if k == "word"}
    kinds = {w: k for w, _, k in LEXICON}
    if text is None:
        return (None, None, None, None)
    toks = [t for t in text.split(" ") if len(t) >= 2]
    vals = []
    for i, t in enumerate(toks):
        if t not in lex:
            vals.append(0.0)
            continue
        v = lex[t]
        for d, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d < 0:
                continue
            k = kinds.get(toks[i - d])
            sign = (v > 0) - (v < 0)
            if k == "booster":
                v += sign * 0.293 * scale
            elif k == "dampener":
                v -= sign * 0.293 * scale
            elif k == "negator":
                v *= -0.74
        if i >= 1 and toks[i - 1] == "least":
            v *= -0.74
        vals.append(v)
    s = sum(vals)
    p = sum(v + 1 for v in vals if v > 0)
    n = sum(1 - v for v in vals if v < 0)
    z = sum(1 for v in vals if v == 0)
    tot = p + n + z

    def r(x, d):
        return math.floor(x * 10 ** d + 0.5) / 10 ** d

    if tot == 0:
        return (0.0, 0.0, 0.0, 0.0)
    return (r(n / tot, 3), r(z / tot, 3), r(p / tot, 3), r(s / math.sqrt(s * s + 15), 4))


def test_documented_examples(spark, lexicon):
    got = score(spark, lexicon, ["good plot", "never good", "really good", "plot", ""])
    assert got[0] == (0.0, 0.25, 0.75, 0.4588)
    assert got[1] == (0.713, 0.287, 0.0, -0.357)
    assert got[2][2] == 0.767
    assert got[3] == (0.0, 1.0, 0.0, 0.0)
    assert got[4] == (0.0, 0.0, 0.0, 0.0)


def test_matches_brute_force(spark, lexicon):
    texts = ["really plot good", "good awful", "never really good", "least good",
             "barely awful fine", "good good good awful never", "a b c good", None,
             "really really really good", "never plot plot good", "fine fine"]
    got = score(spark, lexicon, texts)
    for text, g in zip(texts, got):
        exp = brute(text)
        for a, b in zip(g, exp):
            assert (a is None and b is None) or abs(a - b) < 1e-9, (text, g, exp)


def test_probabilities_sum_to_one(spark, lexicon):
    texts = ["good plot awful really good", "never awful", "fine plot"]
    for neg, neu, pos, _ in score(spark, lexicon, texts):
        assert abs(neg + neu + pos - 1) <= 0.002


def test_shuffle_join_path_matches_broadcast(spark, lexicon, monkeypatch):
    """Above the size limit the lexicon is joined without a broadcast hint; same scores."""
    from reelsift.operators import sentiment

    texts = ["really plot good", "good awful", "never really good", "least good", None, ""]
    broadcast = score(spark, lexicon, texts)
    monkeypatch.setattr(sentiment, "MAX_BROADCAST_LEXICON", 1)
    rows = [(i, t, "positive") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "review_id long, review_clean string, label string")
    scored = sentiment.sentiment_scores(df, lexicon)
    shuffled = [(r.neg, r.neu, r.pos, r.compound) for r in scored.orderBy("review_id").collect()]
    assert shuffled == broadcast


def test_many_modifiers(spark, lexicon):
    """The number of modifier words is not limited."""
    more = spark.range(12_000).selectExpr("concat('extra', id) as word", "cast(null as double) as valence",
                                          "'booster' as kind")
    texts = ["extra11999 good", "extra12000 good", "really good"]
    got = score(spark, lexicon.unionByName(more), texts)
    assert got[0] == got[2] != got[1]
