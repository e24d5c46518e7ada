"""Word, token and n-gram operators: explode, count, rank.

Counting is a ``groupBy().count()``, which Spark combines map-side before the shuffle, so a
very frequent word costs one partial row per task, not one row per occurrence. Top-k lists
use ``orderBy().limit()``, which Spark plans as a per-task top-k followed by a small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.functions.text import WHITESPACE


def explode_words(clean: DataFrame, text_col: str = "review_clean") -> DataFrame:
    """One row (review_id, position, word) per word of the cleaned text, 1-based positions.

    The ``_outer`` generators are used throughout this package, followed by an explicit
    null filter: for a plain explode Spark infers a ``size(array) > 0`` filter and pushes
    it below the projection, which would compute the whole text pipeline a second time.
    """
    words = F.filter(F.split(F.col(text_col), WHITESPACE + "+"), lambda w: w != "")
    return (clean.select("review_id", F.posexplode_outer(words).alias("pos", "word"))
            .filter(F.col("word").isNotNull())
            .select("review_id", (F.col("pos") + 1).cast("int").alias("position"), "word"))


def word_lists(clean: DataFrame, text_col: str = "review_clean") -> DataFrame:
    """(review_id, tokens): the words of each cleaned text in order; null text has none."""
    found = F.filter(F.split(F.col(text_col), WHITESPACE + "+"), lambda w: w != "")
    return clean.select("review_id", F.coalesce(found, F.array().cast("array<string>")).alias("tokens"))


def total_count(words: DataFrame, name: str = "total") -> DataFrame:
    return words.agg(F.count(F.lit(1)).alias(name))


def frequencies(items: DataFrame, item_col: str = "word") -> DataFrame:
    """(item, count): occurrences of each distinct item."""
    return items.groupBy(item_col).agg(F.count(F.lit(1)).alias("count"))


def top_k(freq: DataFrame, k: int, item_col: str = "word", count_col: str = "count",
          rank: bool = True) -> DataFrame:
    """The k rows with the highest count, ties by item ascending, with a 1-based ``rank``.

    The ranking window runs over the k rows left after the limit, so it never sees more
    than k rows.
    """
    top = freq.orderBy(F.desc(count_col), F.asc(item_col)).limit(k)
    if not rank:
        return top
    w = Window.orderBy(F.desc(count_col), F.asc(item_col))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), item_col, count_col)


def top_k_per_group(freq: DataFrame, group_col: str, k: int, item_col: str = "word",
                    count_col: str = "count") -> DataFrame:
    """The k most frequent items of every group, ties by item ascending.

    ``row_number() <= k`` lets Spark insert a partial per-task group limit before the
    shuffle on the group key, so even a group holding a large share of the data sends at
    most k rows per task to the final ranking.
    """
    w = Window.partitionBy(group_col).orderBy(F.desc(count_col), F.asc(item_col))
    return (freq.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select(group_col, "rank", item_col, count_col))


def label_odds(clean: DataFrame) -> DataFrame:
    """How strongly each word goes with positive reviews: word, positive, negative, log_odds, z.

    ``clean`` has (review_id, review_clean, label); rows without text or label play no part.
    ``positive`` and ``negative`` count the reviews of each label that contain the word. The log odds
    of a word are above 0 where positive reviews have it more often; half a review is added to all
    four counts. z divides them by their standard error, so it is small for rare words.

    The words of a review are made distinct within its row, so one shuffle counts them.
    """
    clean = clean.filter(F.col("label").isNotNull() & F.col("review_clean").isNotNull())
    totals = clean.agg(F.count(F.when(F.col("label") == "positive", 1)).alias("p"),
                       F.count(F.when(F.col("label") == "negative", 1)).alias("n")).first()
    found = F.array_distinct(F.split("review_clean", WHITESPACE + "+"))
    counts = (clean.select("label", F.explode_outer(found).alias("word")).filter(F.col("word") != "")
              .groupBy("word").agg(F.count(F.when(F.col("label") == "positive", 1)).alias("positive"),
                                   F.count(F.when(F.col("label") == "negative", 1)).alias("negative")))
    a, c = F.col("positive") + 0.5, F.col("negative") + 0.5
    b, d = totals.p - F.col("positive") + 0.5, totals.n - F.col("negative") + 0.5
    return (counts.withColumn("log_odds", F.log(a / b) - F.log(c / d))
            .withColumn("z", F.col("log_odds") / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)))


def term_weights(freq: DataFrame, k: int, item_col: str = "word") -> DataFrame:
    """Top-k terms with ``weight`` = count / largest count, for word clouds."""
    top = top_k(freq, k, item_col=item_col, rank=False)
    w = Window.partitionBy()
    return top.select(F.col(item_col).alias("term"), "count",
                      (F.col("count") / F.max("count").over(w)).alias("weight"))


def tokenize(clean: DataFrame, text_col: str = "review_clean") -> DataFrame:
    """Lowercased text split at every single white-space character; empty pieces kept."""
    tokens = F.split(F.lower(F.col(text_col)), WHITESPACE)
    return clean.select("review_id", "label", tokens.alias("tokens"))


def ngrams_of(tokens: Column, n: int) -> Column:
    """Consecutive n-token runs joined by single spaces, in order; fewer than n tokens: [].

    The k-th word of every n-gram comes from the token array sliced at offset k; the n
    slices are zipped, so each slice is computed once and no lambda reads the whole array
    (which would make the work grow with the square of the review length).
    """
    count = F.greatest(F.size(tokens) - n + 1, F.lit(0))
    fields = [f"w{k}" for k in range(n)]
    parts = [F.slice(tokens, k + 1, count).alias(f) for k, f in enumerate(fields)]
    zipped = F.arrays_zip(*parts)
    grams = F.transform(zipped, lambda s: F.concat_ws(" ", *[s[f] for f in fields]))
    return F.when(tokens.isNull(), F.lit(None)).otherwise(grams)


def ngrams(tokenized: DataFrame, n: int) -> DataFrame:
    return tokenized.select("review_id", ngrams_of(F.col("tokens"), n).alias("ngrams"))


def ngram_frequencies(ngram_df: DataFrame) -> DataFrame:
    items = (ngram_df.select(F.explode_outer("ngrams").alias("ngram"))
             .filter(F.col("ngram").isNotNull()))
    return frequencies(items, "ngram")
