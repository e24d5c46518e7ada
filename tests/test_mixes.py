"""The best topic mixes of reviews, against one review at a time."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from reelsift.functions.mixes import best_mixes


def _made_up(sizes: list[int], topics: int, terms: int = 500):
    draw = np.random.default_rng(3)
    edges = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    columns = [draw.integers(0, terms, sum(sizes)).astype(np.int32), draw.integers(1, 4, sum(sizes)).astype(float)]
    batch = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(edges, pa.array(c)) for c in columns], ["terms", "counts"])
    weights = draw.uniform(size=(terms, topics))
    return batch, weights / weights.sum(axis=0)


def test_mixes_equal_those_of_single_reviews():
    batch, topics = _made_up([3, 0, 9000, 1, 40, 40, 0, 7], 4)
    shares, _, parts = best_mixes(batch, topics, 5)
    at = 0
    for found, terms, counts in zip(shares, *(c.to_pylist() for c in batch.columns)):
        mix, part = np.full(4, 0.25), np.zeros((0, 4))
        for _ in range(5 if terms else 0):
            part = topics[terms] * mix
            part *= (np.array(counts) / part.sum(axis=1))[:, None]
            mix = part.sum(axis=0) / part.sum()
        assert np.allclose(found, mix if terms else 0) and np.allclose(parts[at:at + len(terms)], part)
        at += len(terms)


def test_large_batches_are_worked_on_in_small_slices():
    batch, topics = _made_up([100] * 3000, 10)
    tracemalloc.start()
    _, _, parts = best_mixes(batch, topics, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * parts.nbytes
