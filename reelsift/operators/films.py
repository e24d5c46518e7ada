"""Film operators: films liked together, titles linked to the catalogue, opinions by aspect."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.functions.text import WHITESPACE, trim_whitespace
from reelsift.operators.sentiment import opinion_tokens

# A user's likes are paired in blocks of about this many films.
LIKES_BLOCK = 128
# Added to the users of two films, so that single shared users do not rank high.
SIMILARITY_DAMPING = 10
# A catalogue of more titles is joined by shuffle.
MAX_BROADCAST_TITLES = 1_000_000
# Parts that the mentions of one title are dealt over in that join.
TITLE_PARTS = 32
# Words that stand for each aspect of a film.
ASPECT_WORDS = {
    "story": ["story", "plot", "script", "ending"],
    "acting": ["actor", "actress", "cast", "performance"],
    "music": ["music", "soundtrack", "score"],
    "visuals": ["camera", "effects", "scenery", "costume"],
}
# Tokens before and after an aspect word that can speak of it.
ASPECT_REACH = 5


def films_liked_together(likes: DataFrame, block: int = LIKES_BLOCK) -> DataFrame:
    """(film_a, film_b, users_both) for every two films, a before b, that share a user.

    ``likes`` has distinct (user_id, film_id) rows. A user's films are dealt into blocks and the
    blocks are paired, so a user who likes thousands of films becomes many small rows on all tasks.
    Each row gives its pairs of films to a count that is combined before the shuffle.
    """
    blocks = likes.groupBy("user_id").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = (likes.join(blocks, "user_id")
             .groupBy("user_id", F.pmod(F.xxhash64("film_id"), F.col("blocks")).alias("part"))
             .agg(F.collect_list("film_id").alias("films")))
    one, other = dealt.toDF("user_id", "part_a", "films_a"), dealt.toDF("user_id", "part_b", "films_b")
    paired = (one.join(other, "user_id").filter("part_a <= part_b")
              .repartition("user_id", "part_a", "part_b"))
    films = (paired.select("part_a", "part_b", "films_b", F.explode("films_a").alias("a"))
             .select("part_a", "part_b", "a", F.explode("films_b").alias("b"))
             .filter((F.col("part_a") < F.col("part_b")) | (F.col("a") < F.col("b"))))
    return (films.groupBy(F.least("a", "b").alias("film_a"), F.greatest("a", "b").alias("film_b"))
            .agg(F.count("*").alias("users_both")))


def similar_films(likes: DataFrame, k: int) -> DataFrame:
    """The ``k`` films that share most of their users with each film: film_id, rank,
    similar_film_id, users_both, similarity.

    ``likes`` may repeat (user_id, film_id) rows; those with nulls play no part. Similarity is the
    share of users who like both films among those who like either, with
    ``SIMILARITY_DAMPING`` users added to the latter. Ties go to the smaller film_id.
    """
    likes = likes.select("user_id", "film_id").dropna().distinct()
    users = likes.groupBy("film_id").agg(F.count("*").alias("users"))
    pairs = (films_liked_together(likes)
             .join(users.toDF("film_a", "users_a"), "film_a").join(users.toDF("film_b", "users_b"), "film_b"))
    either = F.col("users_a") + F.col("users_b") - F.col("users_both")
    pairs = pairs.withColumn("similarity", F.col("users_both") / (either + SIMILARITY_DAMPING))
    ways = F.array(F.struct(F.col("film_a").alias("film_id"), F.col("film_b").alias("similar_film_id")),
                   F.struct(F.col("film_b").alias("film_id"), F.col("film_a").alias("similar_film_id")))
    best = Window.partitionBy("film_id").orderBy(F.desc("similarity"), "similar_film_id")
    return (pairs.select(F.inline(ways), "users_both", "similarity")
            .withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)
            .select("film_id", "rank", "similar_film_id", "users_both", "similarity"))


def title_key(title: str) -> Column:
    """A title in lower case with single spaces, as names and catalogue are compared."""
    return F.regexp_replace(trim_whitespace(F.lower(title)), WHITESPACE + "+", " ")


def link_titles(mentions: DataFrame, films: DataFrame, max_broadcast: int = MAX_BROADCAST_TITLES) -> DataFrame:
    """Link the title in each (review_id, title, film_id) row to the catalogue of (film_id, title).

    Returns the row with ``candidates``, the number of catalogue films of that title, and
    ``named_film_id``: the review's own film if it is one of them, else the candidate if there is just
    one, else null, so that remakes are not guessed.

    The catalogue is broadcast unless it is very large. Then the mentions of a title are dealt over
    ``TITLE_PARTS`` keys, so that a title that everybody names does not gather in one task.
    """
    titles = (films.select(title_key("title").alias("key"), F.col("film_id").alias("id"))
              .groupBy("key").agg(F.collect_set("id").alias("ids")))
    named, keys = mentions.withColumn("key", title_key("title")), ["key"]
    if titles.limit(max_broadcast + 1).count() <= max_broadcast:
        titles = F.broadcast(titles)
    else:
        named = named.withColumn("part", F.pmod(F.xxhash64("review_id"), F.lit(TITLE_PARTS)).cast("int"))
        titles = titles.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(TITLE_PARTS - 1))))
        keys.append("part")
    only = F.when(F.size("ids") == 1, F.get("ids", F.lit(0)))
    return named.join(titles, keys, "left").select(
        "review_id", "title", "film_id", F.coalesce(F.size("ids"), F.lit(0)).alias("candidates"),
        F.when(F.array_contains("ids", F.col("film_id")), F.col("film_id")).otherwise(only).alias("named_film_id"))


def aspect_mentions(clean: DataFrame, lexicon: DataFrame, aspects: dict[str, list[str]] = ASPECT_WORDS,
                    reach: int = ASPECT_REACH) -> DataFrame:
    """One row for each aspect word in the cleaned reviews: the columns of ``clean`` but the text,
    aspect, position and tone.

    Tone is 1 if more of the tokens at most ``reach`` places away have a positive valence than a
    negative one, -1 if fewer, else 0. Only aspect words and tokens with a valence leave the text, and
    the window slides over them once, however many a review has.
    """
    names = {word: aspect for aspect, words in aspects.items() for word in words}
    tokens = opinion_tokens(clean, lexicon, list(names))
    tone = F.coalesce(F.signum("valence"), F.lit(0.0))
    near = Window.partitionBy("review_id").orderBy("position").rangeBetween(-reach, reach)
    aspect = F.create_map(*(F.lit(x) for x in chain(*names.items())))
    carry = [c for c in tokens.columns if c not in ("position", "token", "valence")]
    return (tokens.withColumn("tone", F.signum(F.sum(tone).over(near) - tone).cast("int"))
            .withColumn("aspect", F.try_element_at(aspect, "token")).filter(F.col("aspect").isNotNull())
            .select(*carry, "aspect", "position", "tone"))
