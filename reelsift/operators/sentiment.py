"""Lexicon sentiment scores (neg, neu, pos, compound) for cleaned reviews.

Rule set, per review (tokens are the cleaned text split at single spaces, tokens shorter
than two characters dropped):

* a token's valence ``v`` is its lexicon valence when its kind is ``word``, else 0;
* for a ``word`` token, the tokens 1, 2 and 3 places earlier are visited in that order: a
  booster moves ``v`` away from 0 and a dampener towards 0 by ``0.293 * s`` with
  ``s = 1, 0.95, 0.9`` by distance, and a negator multiplies ``v`` by -0.74; ``least``
  directly before the token multiplies it by -0.74 once more;
* ``S = sum(v)``, ``compound = S / sqrt(S^2 + 15)``; ``P = sum(v + 1)`` over positive
  tokens, ``N = sum(1 - v)`` over negative tokens, ``Z`` the number of zero tokens, and
  pos, neu, neg are P, Z, N over ``P + N + Z``. Compound is rounded half up to 4 decimals,
  the others to 3. A review without tokens scores 0; a null review scores null.

Plan: each review becomes an anchor row plus (token, three predecessors) rows; a left
broadcast join with the ``word`` entries of the lexicon attaches valences, and only anchors
and tokens with a valence go on. Three more joins look up the kinds of the predecessors, and
one aggregate per review_id sums the valences. Generate, broadcast joins and aggregate keep
the input's partitioning on review_id, so when the input is already partitioned by review_id
(as the deduplicated reviews are) the whole scoring adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scoring constants of the rule set above.
BOOST_STEP = 0.293
DISTANCE_SCALE = [1.0, 0.95, 0.9]
NEGATION_FACTOR = -0.74
COMPOUND_ALPHA = 15.0
LEAST_WORD = "least"
MIN_TOKEN_CHARS = 2

# Valences are summed as integers of this many units per 1.0, so the sums do not depend on
# the order in which partial sums meet.
_SCALE = 1_000_000_000

# The lexicon is broadcast to every task; beyond this many entries it is joined by shuffle.
MAX_BROADCAST_LEXICON = 2_000_000


def _lookup(entries: DataFrame) -> DataFrame:
    """``entries`` for a join, broadcast only if their number is bounded: counting stops there."""
    few = entries.limit(MAX_BROADCAST_LEXICON + 1).count() <= MAX_BROADCAST_LEXICON
    return F.broadcast(entries) if few else entries


def _tokens(text: Column) -> Column:
    return F.filter(F.split(text, " "), lambda t: F.length(t) >= MIN_TOKEN_CHARS)


def _lexicon_tables(lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(t, valence) of the words with a valence, and (word, kind) of the modifiers."""
    words = _lookup(lexicon.filter(F.col("kind") == "word")
                    .select(F.col("word").alias("t"), F.col("valence").cast("double").alias("valence")))
    modifiers = _lookup(lexicon.filter(F.col("kind").isin("booster", "dampener", "negator"))
                        .select("word", "kind"))
    return words, modifiers


def _no_word() -> Column:
    """A join key that matches no word, as tokens hold no space. It differs from review to review,
    so a join by shuffle does not gather all such rows in one task."""
    return F.concat(F.lit(" "), F.col("review_id").cast("string"))


def _with_predecessors(toks: Column) -> Column:
    """Each token with the three before it: an array of (t, p1, p2, p3).

    They come from copies of the token array shifted right by 1, 2 and 3 places and zipped with
    it, so no lambda reads the whole array.
    """
    n_tok = F.size(toks)

    def shifted(k: int) -> Column:
        pad = F.array_repeat(F.lit(None).cast("string"), k)
        return F.slice(F.concat(pad, toks), 1, n_tok)

    return F.arrays_zip(toks.alias("t"), shifted(1).alias("p1"), shifted(2).alias("p2"),
                        shifted(3).alias("p3"))


def _final_valences(hits: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Add ``u``, the valence after all modifiers as a whole number of 1 / ``_SCALE``."""
    # Each modifier step is its own column so that the expression for v does not repeat
    # (and so grow) at every step.
    scored = hits.withColumn("_v0", F.col("valence"))
    for dist, p in enumerate(["p1", "p2", "p3"]):
        step = BOOST_STEP * DISTANCE_SCALE[dist]
        kind, v = F.col(f"_k{dist}"), F.col(f"_v{dist}")
        scored = (scored.withColumn(p, F.coalesce(p, _no_word()))
                  .join(modifiers.withColumnsRenamed({"word": p, "kind": f"_k{dist}"}), p, "left")
                  .withColumn(f"_v{dist + 1}", (
                      F.when(kind == "booster", v + F.signum(v) * step)
                       .when(kind == "dampener", v - F.signum(v) * step)
                       .when(kind == "negator", v * NEGATION_FACTOR)
                       .otherwise(v))))
    v = F.col("_v3")
    v = F.when(F.col("p1") == LEAST_WORD, v * NEGATION_FACTOR).otherwise(v)
    return scored.withColumn("u", F.round(v * _SCALE).cast("long"))


def opinion_tokens(clean: DataFrame, lexicon: DataFrame, also: list[str],
                   text_col: str = "review_clean") -> DataFrame:
    """The tokens with a valence, and those equal to a word in ``also``, with their places.

    Returns the columns of ``clean`` but the text, then position (from 0, among all tokens of the
    review), token and valence, which has all modifiers applied and is null for tokens that the
    lexicon gives none.
    """
    words, modifiers = _lexicon_tables(lexicon)
    carry = [c for c in clean.columns if c != text_col]
    rows = clean.withColumn("_tokens", _tokens(F.col(text_col)))
    rows = (rows.select(*carry, F.posexplode_outer(_with_predecessors(F.col("_tokens"))).alias("position", "_z"))
            .select(*carry, "position", "_z.*").filter(F.col("t").isNotNull()))
    hits = rows.join(words, "t", "left").filter(F.col("valence").isNotNull() | F.col("t").isin(also))
    return _final_valences(hits, modifiers).select(
        *carry, "position", F.col("t").alias("token"), (F.col("u") / _SCALE).alias("valence"))


def sentiment_scores(clean: DataFrame, lexicon: DataFrame,
                     text_col: str = "review_clean") -> DataFrame:
    """Add neg, neu, pos and compound to a table of (review_id, ``text_col``, ...).

    Every review becomes one anchor row carrying its own columns and one row per token with
    the token's three predecessors. A left broadcast join attaches valences, and a single
    aggregate per review_id sums them and picks the anchor's columns back up, so the text
    is neither copied onto token rows nor joined back through a second shuffle. ``lexicon``
    (word, valence, kind) has each word once.
    """
    words, modifiers = _lexicon_tables(lexicon)

    extra = [c for c in clean.columns if c != "review_id"]
    # The token array is a column of its own: referenced inside the lambda, an inline
    # expression would be re-evaluated for every token.
    clean = clean.withColumn("_tokens", _tokens(F.col(text_col)))
    toks = F.col("_tokens")
    zipped = _with_predecessors(toks)
    token_rows = F.transform(zipped, lambda z: F.struct(
        z["t"].alias("t"),
        z["p1"].alias("p1"),
        z["p2"].alias("p2"),
        z["p3"].alias("p3"),
        F.lit(None).cast("int").alias("n_tok"),
        F.lit(False).alias("is_anchor"),
        *[F.lit(None).cast(clean.schema[c].dataType).alias(c) for c in extra]))
    anchor = F.struct(
        _no_word().alias("t"),
        F.lit(None).cast("string").alias("p1"),
        F.lit(None).cast("string").alias("p2"),
        F.lit(None).cast("string").alias("p3"),
        F.size(toks).cast("int").alias("n_tok"),
        F.lit(True).alias("is_anchor"),
        *[F.col(c).alias(c) for c in extra])
    # inline_outer: the array always holds the anchor, and the outer form keeps Spark from
    # adding a size filter that would evaluate the token structs a second time.
    rows = clean.select("review_id", F.inline_outer(F.concat(F.array(anchor),
                                                             F.coalesce(token_rows, F.array()))))
    hits = rows.join(words, "t", "left").filter(F.col("is_anchor") | F.col("valence").isNotNull())

    scored = _final_valences(hits, modifiers)
    u = F.col("u")
    anchor_row = F.col("is_anchor")
    sums = (scored.select("review_id", "n_tok", "is_anchor", *extra, "u")
            .groupBy("review_id")
            .agg(F.max(F.when(anchor_row, F.struct(*[F.col(c) for c in extra]))).alias("_a"),
                 F.max("n_tok").alias("n_tok"),
                 F.sum("u").alias("s_u"),
                 F.sum(F.when(u > 0, u + _SCALE)).alias("p_u"),
                 F.sum(F.when(u < 0, _SCALE - u)).alias("n_u"),
                 F.count(F.when(u != 0, 1)).alias("nonzero")))

    s = F.coalesce(F.col("s_u"), F.lit(0)) / _SCALE
    p = F.coalesce(F.col("p_u"), F.lit(0)) / _SCALE
    n = F.coalesce(F.col("n_u"), F.lit(0)) / _SCALE
    z = (F.col("n_tok") - F.coalesce(F.col("nonzero"), F.lit(0))).cast("double")
    total = p + n + z
    is_null = F.col(f"_a.{text_col}").isNull()

    def ratio(x: Column) -> Column:
        return (F.when(is_null, F.lit(None).cast("double"))
                .when(total > 0, F.round(x / total, 3))
                .otherwise(F.lit(0.0)))

    compound = (F.when(is_null, F.lit(None).cast("double"))
                .otherwise(F.round(s / F.sqrt(s * s + COMPOUND_ALPHA), 4)))
    return sums.select("review_id", *[F.col(f"_a.{c}").alias(c) for c in extra],
                       ratio(n).alias("neg"), ratio(z).alias("neu"), ratio(p).alias("pos"),
                       compound.alias("compound"))
