"""Hard negatives for contrastive training: rows of another label that score close to a positive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.llm.common import map_batches, stored

# Components are rounded down to multiples of 1 / SCALE, so that scores are whole numbers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# Share of the positive's score that a negative has, in percent.
LEAST_SHARE, MOST_SHARE = 30, 90
# Rows of a block and anchors of a block.
_ROWS, _ANCHORS = 8192, 1024
# Anchors that are compared with a block of rows at once, and dimensions added at once.
_TOGETHER, _DIMENSIONS = 256, 16
_WIDE = 1e300


def _similar_pairs(q: np.ndarray, x: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a row of ``q`` and one of ``x`` with an inner product of at least ``least``, one
    for each row of ``q``: row of q, row of x and product. A few other pairs may be among them.

    The dimensions are put in order, those with small components first. As long as the norm of a
    row's first components is too small for any threshold, they are left out of the inverted
    index. Products are added up over the index from the last dimension on. A row is dropped when,
    for all of ``q``, the partial products and the norms of what remains can't reach the thresholds.
    The left-out components are added for the remaining pairs only.
    """
    order = np.argsort(np.square(x).sum(axis=0), kind="stable")
    q, x = q[:, order], x[:, order]
    heads = [np.sqrt(np.cumsum(np.pad(np.square(side), ((0, 0), (1, 0))), axis=1)) * (1 + 1e-9) for side in (q, x)]
    q_heads, x_heads = heads
    norms = q_heads[:, -1]
    reach = np.min(np.divide(least, norms, out=np.where(least > 0, np.inf, -np.inf), where=norms > 0))
    omitted = np.maximum((x_heads < reach).sum(axis=1) - 1, 0)
    indexed = np.where(np.arange(x.shape[1]) >= omitted[:, None], x, 0)
    partial, alive = np.zeros((len(q), len(x))), np.arange(len(x))
    for end in range(x.shape[1], 0, -_DIMENSIONS):
        start = max(end - _DIMENSIONS, 0)
        posted = alive[omitted[alive] < end]
        partial[:, posted] += q[:, start:end] @ indexed[posted, start:end].T
        first = np.maximum(start, omitted[alive])
        rest = q_heads[:, first] * x_heads[alive, first]
        alive = alive[(partial[:, alive] + rest >= least[:, None]).any(axis=0)]
    i, j = np.nonzero(partial[:, alive] + q_heads[:, omitted[alive]] * x_heads[alive, omitted[alive]] >= least[:, None])
    j = alive[j]
    score = partial[i, j]
    more = np.flatnonzero(omitted[j])
    for at in range(0, len(more), 1 << 16):
        some = more[at:at + (1 << 16)]
        score[some] += np.einsum("ij,ij->i", q[i[some]], x[j[some]] - indexed[j[some]])
    return i, j, score


def _fill_windows(anchors: tuple, rows: tuple, low: np.ndarray, high: np.ndarray, size: int, same: bool
                  ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The best ``size`` rows in every window of scores: anchor, window, row and score.

    ``low`` and ``high`` have a row for each anchor. Thresholds start near the upper end of the
    windows and are lowered until each window has enough rows or is searched to its lower end.
    """
    (q_ids, q_labels, q), (x_ids, x_labels, x) = anchors, rows
    most = (np.sqrt(np.square(q).sum(axis=1)) * np.sqrt(np.square(x).sum(axis=1).max()) + 1)[:, None]
    low, high = np.maximum(low, -most), np.minimum(high, most)
    open_ = low <= high
    for share in (0.25, 0.5, 1):
        least = np.where(open_, low if share == 1 else high - (high - low) * share, np.inf).min(axis=1)
        some = np.flatnonzero(open_.any(axis=1))
        if not len(some):
            return
        i, j, score = _similar_pairs(q[some], x, least[some])
        i = some[i]
        fits = ((q_labels[i] == x_labels[j]) == same) & (q_ids[i] != x_ids[j])
        i, j, score = i[fits], j[fits], score[fits]
        order = np.lexsort((x_ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        values, place = np.unique(-score, return_inverse=True)
        keys, (a, w) = i * (len(values) + 1) + place, np.nonzero(open_)
        first = np.searchsorted(keys, a * (len(values) + 1) + np.searchsorted(values, -high[a, w]))
        lowest = np.maximum(low[a, w], least[a])
        last = np.searchsorted(keys, a * (len(values) + 1) + np.searchsorted(values, -lowest, "right"))
        count = np.minimum(last - first, size)
        ready = (count == size) | (share == 1)
        a, w, first, count = a[ready], w[ready], first[ready], count[ready]
        open_[a, w] = False
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        yield np.repeat(a, count), np.repeat(w, count), j[at], score[at]


def _matrices(*columns: pa.Array) -> list[np.ndarray]:
    """Columns of lists of numbers as matrices of one width, with zeros behind shorter lists."""
    sizes = [lists.value_lengths().to_numpy(zero_copy_only=False) for lists in columns]
    places = np.arange(max(size.max(initial=0) for size in sizes))
    out = []
    for lists, size in zip(columns, sizes, strict=True):
        out.append(np.zeros((len(size), len(places))))
        out[-1][places < size[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(anchors: DataFrame, blocks: DataFrame, parts: int, size: int, same: bool) -> DataFrame:
    """The best ``size`` rows for each window of each anchor: anchor_id, name, row_id, score, rank.

    ``anchors`` has id, label, vector and windows, an array of (name, low, high).
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                anchors, members = (dict(zip(names, column.slice(row, 1).flatten().flatten(), strict=True)) for names, column in (
                    (("id", "label", "vector", "windows"), batch.column(0)), (("id", "label", "vector"), batch.column(1))))
                q, x = _matrices(anchors["vector"], members["vector"])
                q_ids, q_labels, ids, labels = (side[name].to_numpy() for side in (anchors, members) for name in ("id", "label"))
                for at in range(0, len(q), _TOGETHER):
                    part, windows = slice(at, at + _TOGETHER), anchors["windows"].slice(at, _TOGETHER)
                    counts, bounds = windows.value_lengths().to_numpy(), windows.flatten().flatten()
                    names, first = bounds[0].to_numpy(), np.cumsum(counts) - counts
                    used = np.arange(counts.max()) < counts[:, None]
                    low, high = np.ones(used.shape), np.zeros(used.shape)
                    low[used], high[used] = bounds[1].to_numpy(), bounds[2].to_numpy()
                    own = q_ids[part], q_labels[part], q[part]
                    for a, w, j, score in _fill_windows(own, (ids, labels, x), low, high, size, same):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own[0][a]), pa.array(names[first[a] + w]), pa.array(ids[j]), pa.array(score.astype(np.int64))],
                            ["anchor_id", "name", "row_id", "score"])

    count = anchors.count()
    groups = (anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(-(-count // _ANCHORS) or 1)).alias("group"))
              .agg(F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors"))
              .select("anchors", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("block")))
    # Both sides keep these partitions in the join, however small they are.
    pairs = groups.repartition(2 * parts, "block").hint("merge").join(blocks.repartition(2 * parts, "block"), "block")
    found = map_batches(pairs.select("anchors", "members"), compare, "anchor_id long, name long, row_id long, score long")
    best = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST_SHARE, most: int = MOST_SHARE, scale: int = SCALE) -> DataFrame:
    """Rows of other labels that an anchor resembles nearly as much as one of its own label.

    ``vectors`` has id, label (whole numbers) and vector; other columns play no part. Rows with a null
    among these, or a component that is null or not finite, take no part either. ``is_anchor`` says
    for which rows to search. A score is the inner product of two vectors after rounding down to
    multiples of 1 / ``scale``, in units of 1 / ``scale`` squared; where one vector is shorter, zeros
    are added. Higher scores come first, and of equal ones the smaller id. An anchor's
    positives are its first ``positives`` other rows with its label.

    Returns for each anchor and positive the first ``negatives`` rows of other labels whose score is
    ``least`` to ``most`` percent of the positive's: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score. All rows are compared with all anchors, block by block.
    """
    whole = ~F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    numbers = F.transform(F.col("vector").cast("array<double>"), lambda v: F.floor(v * scale).cast("double"))
    rows = stored(vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector",
                                 F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
                  .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
                  .withColumn("vector", numbers), "vectors")
    parts = -(-rows.count() // _ROWS) or 1
    blocks = stored(rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("block"))
                    .agg(F.collect_list(F.struct("id", "label", "vector")).alias("members")), "vector-blocks")
    anchors = rows.where("is_anchor").drop("is_anchor")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("name"), F.lit(-_WIDE).alias("low"), F.lit(_WIDE).alias("high")))
    best = stored(_search(anchors.withColumn("windows", everything), blocks, parts, positives, True)
                  .select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    window = F.struct(F.col("positive_id").alias("name"), F.ceil(score * least / 100).cast("double").alias("low"),
                      F.floor(score * most / 100).cast("double").alias("high"))
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    found = _search(anchors.join(windows, "id"), blocks, parts, negatives, False).withColumnRenamed("name", "positive_id")
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
