"""Removal of word passages that an earlier document already has."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.common import (SPACED, find_words, hash_runs, hash_words, map_batches, run_starts,
                                 stir, stored, text_blocks, text_bytes)

WINDOW_WORDS = 13
# A window is counted in the sketch by the least hash of its runs of this many words.
_GRAM = 5
# The sketch has two rows of at most 2 ** MAX_SKETCH_BITS cells; one bit of each goes to all workers.
MAX_SKETCH_BITS = 27
_PIECE_BITS = 22
_SALTS = (np.uint64(0x1F83D9ABFB41BD6B), np.uint64(0x5BE0CD19137E2179))
# Text whose windows are compared in one task of the exact pass.
_EXACT_BYTES = 256 << 20


class _Words:
    """The words of a block's texts and their windows."""

    def __init__(self, texts: pa.Array, window: int):
        data, self.offsets = text_bytes(texts)
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])
        self.starts, self.ends, self.first = find_words(self.data, self.offsets, SPACED)
        self.words = hash_words(self.data, self.starts, self.ends)
        self.at = run_starts(self.first, window)
        # Equal windows have equal least grams, so a gram occurs at least as often as any window
        # it stands for, while there are five times fewer of them to count.
        grams, least = hash_runs(self.words, min(_GRAM, window)), None
        for k in range(window - min(_GRAM, window) + 1):
            part = grams[k:k + max(len(self.words) - window + 1, 0)]
            least = part.copy() if least is None else np.minimum(least, part, out=least)
        self.least = least[self.at]

    def cells(self, least: np.ndarray, bits: int) -> list[np.ndarray]:
        return [(stir(least ^ salt) >> np.uint64(64 - bits)).astype(np.int64) for salt in _SALTS]


def _sketch(blocks: DataFrame, window: int, bits: int) -> list[np.ndarray]:
    """For both rows of the count-min sketch, one bit a cell: whether it counted two or more."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batch.column(0):
                own = _Words(texts.values, window)
                new = np.ones(len(own.at), bool)
                new[1:] = (own.least[1:] != own.least[:-1]) | (np.diff(own.at) > 1)
                rows = []
                for number, cells in enumerate(own.cells(own.least[new], bits)):
                    cells, counts = np.unique(cells, return_counts=True)
                    packed = (cells & ((1 << _PIECE_BITS) - 1)).astype(np.uint32) | ((counts > 1).astype(np.uint32) << 31)
                    cuts = np.searchsorted(cells >> _PIECE_BITS, np.arange((1 << max(bits - _PIECE_BITS, 0)) + 1))
                    rows += [(number, piece, packed[a:b].tobytes())
                             for piece, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary()), strict=True)],
                        ["row", "piece", "cells"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row, piece, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                packed = np.frombuffer(cells, np.uint32)
                at = packed & np.uint32((1 << 31) - 1)
                total = totals.setdefault((row, piece), np.zeros(1 << min(bits, _PIECE_BITS), np.uint8))
                total[at] = np.minimum(total[at] + 1 + (packed >> 31).astype(np.uint8), 2)
        for (row, piece), total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([row], pa.int32()), pa.array([piece], pa.int32()),
                 pa.array([np.packbits(total > 1, bitorder="little").tobytes()], pa.binary())], ["row", "piece", "cells"])

    schema = "row int, piece int, cells binary"
    pieces = map_batches(blocks.select("texts"), count, schema).repartition("row", "piece")
    sketch = [np.zeros(1 << (bits - 3), np.uint8) for _ in _SALTS]
    for r in map_batches(pieces, merge, schema).toLocalIterator():
        part = np.frombuffer(r.cells, np.uint8)
        sketch[r.row][r.piece * len(part):(r.piece + 1) * len(part)] = part
    return sketch


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, sketch_bits: int | None = None) -> DataFrame:
    """Remove every word in a run of ``window`` words that also starts in a document with a smaller id.

    Takes (doc_id, text) rows; returns doc_id, n_words, n_removed and text, the kept words joined
    by one space. Words lie between ASCII white space. Null texts are empty, null ids count as
    the largest, and rows with the same id don't touch each other. Runs are judged on the input.

    The first pass merges the blocks' counts into a count-min sketch, which can overestimate but
    never miss a repeated run. The second groups the runs estimated repeated exactly, by 64-bit
    hash: each block sends every such run once, with its smallest id, and gets back whether
    another block has a smaller one. So a passage in a third of all documents stays as cheap as
    any other. The sketch grows with the text up to ``MAX_SKETCH_BITS``; for far larger inputs it
    lets more runs through, which costs time in the second pass but changes no result.
    """
    blocks = text_blocks(docs)
    size = blocks.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    bits = sketch_bits or min(MAX_SKETCH_BITS, max(16, math.ceil(math.log2(size + 1))))
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(_sketch(blocks, window, bits))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // _EXACT_BYTES))

    def suspects(texts: pa.Array, ids: pa.Array):
        """The words; the windows estimated repeated, their ids, and each one's distinct window;
        the distinct windows in order of shard, with their smallest ids and where shards start."""
        own = _Words(texts, window)
        hit = np.ones(len(own.at), bool)
        for row, cells in zip(sketch.value, own.cells(own.least, bits), strict=True):
            hit &= (row[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0
        at = own.at[hit]
        keys = ids.fill_null(2 ** 63 - 1).to_numpy()[np.searchsorted(own.first, at, "right") - 1]
        hashes = hash_runs(own.words, window)[at]
        shard = hashes % np.uint64(shards)
        order = np.lexsort((keys, hashes, shard))
        heads = np.ones(len(order), bool)
        heads[1:] = hashes[order][1:] != hashes[order][:-1]
        distinct = np.empty(len(order), np.int64)
        distinct[order] = np.cumsum(heads) - 1
        chosen = order[heads]
        return own, at, keys, distinct, hashes[chosen], keys[chosen], shard[chosen].astype(np.int64)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, texts in zip(*batch.columns, strict=True):
                *_, hashes, least, shard = suspects(texts.values, ids.values)
                cuts = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard)).tolist()
                pairs = list(zip(cuts, cuts[1:]))
                if pairs:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard[cuts[:-1]], pa.int64()), pa.array([block.as_py()] * len(pairs), pa.int64()),
                         *(pa.array([c[a:b].tobytes() for a, b in pairs], pa.binary()) for c in (hashes, least))],
                        ["shard", "block", "hashes", "ids"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        hashes, ids = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("hashes", np.uint64), ("ids", np.int64)))
        order = np.lexsort((ids, hashes))
        heads = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order][:1]) != 0)
        smallest = np.empty(len(ids), np.int64)
        smallest[order] = np.repeat(ids[order][heads], np.diff(np.append(heads, len(ids))))
        earlier, ends = smallest < ids, np.cumsum([len(x) // 8 for x in rows["hashes"].to_pylist()])
        yield pa.RecordBatch.from_arrays(
            [rows["block"].combine_chunks(), rows["shard"].combine_chunks(),
             pa.array([np.packbits(x).tobytes() for x in np.split(earlier, ends[:-1])], pa.binary())],
            ["block", "shard", "earlier"])

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, answers in zip(*batch.columns, strict=True):
                own, at, keys, distinct, hashes, least, shard = suspects(texts.values, ids.values)
                earlier = np.zeros(len(hashes), bool)
                for answer in answers.as_py() or ():
                    a, b = np.searchsorted(shard, [answer["shard"], answer["shard"] + 1])
                    earlier[a:b] = np.unpackbits(np.frombuffer(answer["earlier"], np.uint8), count=b - a)
                covered = at[earlier[distinct] | (keys > least[distinct])]
                marks = np.bincount(covered, minlength=len(own.words) + window + 1)
                marks[window:] -= np.bincount(covered, minlength=len(marks))[:-window]
                kept = np.cumsum(marks)[:len(own.words)] == 0
                row = np.searchsorted(own.first, np.flatnonzero(kept), "right") - 1
                n_words, n_kept = np.diff(own.first), np.bincount(row, minlength=len(ids.values))
                # Each kept word with a space behind it; the last space of a text is left out.
                starts, sizes = own.starts[kept], own.ends[kept] - own.starts[kept] + 1
                ends = np.cumsum(sizes)
                total = int(ends[-1]) if len(ends) else 0
                out = own.data[np.repeat(starts - ends + sizes, sizes) + np.arange(total)]
                out[ends - 1] = 0x20
                edges = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_kept)])]
                raw = out.tobytes()
                text = [raw[a:max(a, b - 1)] for a, b in zip(edges.tolist(), edges[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(n_words, pa.int64()), pa.array(n_words - n_kept, pa.int64()),
                     pa.array(text, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    sent = map_batches(blocks.select("block", "doc_ids", "texts"), send, "shard long, block long, hashes binary, ids binary")
    answers = (map_batches(sent.repartition(shards, "shard"), compare, "block long, shard long, earlier binary")
               .groupBy("block").agg(F.collect_list(F.struct("shard", "earlier")).alias("answers")))
    joined = blocks.join(answers, "block", "left").select("doc_ids", "texts", "answers")
    return map_batches(joined, remove, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
