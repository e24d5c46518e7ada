"""Mixes of topics that explain the words of reviews best, for batches of reviews inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Term counts that are worked on at once, so that their topics stay in the processor's cache.
_SLICE = 4096


def best_mixes(batch: pa.RecordBatch, topics: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best mix for every review of a batch, its terms, and how their counts fall to the topics."""
    sizes = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
    terms = batch.column("terms").flatten().to_numpy(zero_copy_only=False)
    counts = batch.column("counts").flatten().to_numpy(zero_copy_only=False)
    starts, order = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
    shares, parts = np.zeros((len(sizes), topics.shape[1])), np.empty((len(terms), topics.shape[1]))
    first = int(np.count_nonzero(sizes == 0))
    while first < len(order):
        # Reviews of about equal length, filled up to the longest with terms that count nothing.
        some = order[first:first + max(_SLICE // int(sizes[order[first]]), 1)]
        some = some[:max(_SLICE // int(sizes[some[-1]]), 1)]
        first += len(some)
        place = np.arange(sizes[some[-1]])
        real, at = place < sizes[some, None], np.minimum(starts[some, None] + place, len(terms) - 1)
        chance, number = topics[terms[at]], np.where(real, counts[at], 0)
        mix = np.full((len(some), topics.shape[1]), 1 / topics.shape[1])
        for _ in range(steps):
            before = mix
            weight = number / np.maximum(np.matmul(chance, before[:, :, None])[:, :, 0], 1e-300)
            mix = before * np.matmul(weight[:, None, :], chance)[:, 0]
            mix /= mix.sum(axis=1, keepdims=True)
        shares[some] = mix
        chance *= before[:, None, :]
        chance *= weight[:, :, None]
        parts[at[real]] = chance[real]
    return shares, terms, parts
