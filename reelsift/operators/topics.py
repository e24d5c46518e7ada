"""Themes of the reviews: a topic model over the words of each review.

A topic is a probability distribution over the terms and a review a mix of topics. The model is
fitted by expectation maximisation: in each pass every review finds its best mix for the present
topics, and the topics are set to the words that the mixes assign to them. Both steps can only
raise the likelihood of the reviews. One pass is one Spark job over the stored term counts; the
topics, at most ``VOCABULARY_CAP`` rows, are all that is sent to the tasks and back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.mixes import best_mixes
from reelsift.operators.classify import vectorizer, vocabulary_terms
from reelsift.session import ship_package

TOPICS = 10
TOPIC_SEED = 42
# Passes over the reviews, and steps in which a review's mix is improved in each.
TOPIC_PASSES, MIX_STEPS = 15, 12


def term_bags(tokenized: DataFrame, vocab: DataFrame) -> DataFrame:
    """(review_id, terms, counts): which terms of the vocabulary a review has, and how often."""
    counted = vectorizer(vocabulary_terms(vocab)).transform(tokenized)
    bag = F.unwrap_udt("features")
    return counted.select("review_id", bag["indices"].alias("terms"), bag["values"].alias("counts"))


def fit_topics(bags: DataFrame, vocab: DataFrame, topics: int = TOPICS, passes: int = TOPIC_PASSES) -> DataFrame:
    """(term_index, term, weights): the probability of each term in every topic.

    ``bags`` comes from :func:`term_bags`, best from a stored table, and ``vocab`` has
    (term_index, term, count) with indices from 0. Topics start near the overall frequencies.
    """
    spark, rows = bags.sparkSession, vocab.orderBy("term_index").collect()
    ship_package(spark)
    if not rows:
        return spark.createDataFrame([], "term_index int, term string, weights array<double>")
    weights = np.array([r["count"] for r in rows], float)[:, None] * np.random.default_rng(TOPIC_SEED).uniform(0.5, 1.5, (len(rows), topics))
    weights /= weights.sum(axis=0)
    names = [f"t{k}" for k in range(topics)]
    for _ in range(passes):
        present = spark.sparkContext.broadcast(weights)

        def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(present.value)
            for batch in batches:
                _, terms, parts = best_mixes(batch, present.value, MIX_STEPS)
                for k in range(topics):
                    total[:, k] += np.bincount(terms, parts[:, k], len(total))
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(column[used]) for column in total.T)], ["term_index", *names])

        sums = (bags.select("terms", "counts").mapInArrow(assign, "term_index long, " + ", ".join(f"{n} double" for n in names))
                .groupBy("term_index").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
        present.unpersist()
        if not sums.num_rows:
            break
        weights = np.zeros_like(weights)
        weights[sums["term_index"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], axis=1)
        weights /= np.maximum(weights.sum(axis=0), 1e-300)
    edges = pa.array(np.arange(len(rows) + 1) * topics, pa.int32())
    return spark.createDataFrame(pa.table({
        "term_index": pa.array(range(len(rows)), pa.int32()), "term": [r["term"] for r in rows],
        "weights": pa.ListArray.from_arrays(edges, pa.array(weights.ravel()))}))


def topic_terms(model: DataFrame) -> DataFrame:
    """(topic, term, weight) with the probability of every term in every topic."""
    return model.select(F.posexplode("weights").alias("topic", "weight"), "term").select("topic", "term", "weight")


def topic_shares(model: DataFrame, bags: DataFrame) -> DataFrame:
    """(review_id, shares): how much of each topic a review holds, topic 0 first.

    Shares add up to 1; a review without known words holds none of any topic.
    """
    ship_package(bags.sparkSession)
    rows = model.orderBy("term_index").select("weights").toArrow().column(0)
    weights = rows.combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, TOPICS))
    present = bags.sparkSession.sparkContext.broadcast(weights)

    def share(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, _, _ = best_mixes(batch, present.value, MIX_STEPS)
            yield pa.RecordBatch.from_arrays([batch.column("review_id"), pa.array(list(shares), pa.list_(pa.float64()))], ["review_id", "shares"])

    return bags.mapInArrow(share, "review_id long, shares array<double>")
