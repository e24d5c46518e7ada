"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.common import map_batches, stored, text_bytes
from reelsift.llm.tokens import encoder, vocabulary_path

SEQUENCE_TOKENS = 2048
# Pieces that one task packs together; each such group ends with at most a few open sequences.
GROUP_PIECES = 25_000


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its place there, for lengths from 1 to ``capacity``.

    A bin is filled greedily with the longest pieces that still fit. If a gap remains, its
    smallest piece gives way to the two unpacked pieces that fill the gap it leaves best, if
    they fill more of it. Pieces of one length are interchangeable, so the search works on the
    number of pieces left of each length.
    """
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    behind = np.cumsum(left)  # pieces of length n are order[behind[n] - left[n]:behind[n]]
    # fits[n]: the longest piece left of at most n tokens, 0 if none
    fits = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(size: int) -> None:
        left[size] -= 1
        if not left[size]:
            end = size + int(np.searchsorted(fits[size:], size, "right"))
            fits[size:end] = fits[size - 1]

    def give_back(size: int) -> None:
        left[size] += 1
        if left[size] == 1:
            np.maximum(fits[size:], size, out=fits[size:])

    number = 0
    while fits[capacity]:
        sizes, gap = [], capacity
        while size := int(fits[gap]):
            sizes.append(size)
            take(size)
            gap -= size
        if gap:
            smallest = sizes[-1]
            room = gap + smallest
            # All pairs of a longer piece n and the longest other that fits beside it.
            one = np.flatnonzero(left[:room])
            two = fits[room - one]
            two = np.where((two == one) & (left[one] < 2), fits[np.maximum(two - 1, 0)], two)
            both = np.where(two > 0, one + two, 0)
            if len(both) and both[best := int(np.argmax(both))] > smallest:
                sizes.pop()
                give_back(smallest)
                for size in (int(one[best]), int(two[best])):
                    sizes.append(size)
                    take(size)
        at = 0
        for size in sizes:
            behind[size] -= 1
            piece = order[behind[size]]
            bins[piece], places[piece] = number, at
            at += size
        number += 1
    return bins, places


def document_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize (doc_id, text) rows and cut them into pieces of at most ``length`` ids.

    Columns: doc_id, piece, start, length, ids_crc32 (of the ids as little-endian unsigned
    32-bit integers). Each document ends with id 0. Of a document longer than ``length`` the
    first piece may be shorter, all others are full. Null texts are empty.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last, ids, at in coder.batches(data, offsets):
                raw, sizes = memoryview(ids.astype("<u4")).cast("B"), np.diff(at)
                pieces = -(-sizes // length)
                row = np.repeat(np.arange(last - first), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                short = (sizes - (pieces - 1) * length)[row]
                start = np.where(number == 0, 0, short + (number - 1) * length)
                size = np.where(number == 0, short, length)
                begin = at[:-1][row] + start
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in
                       zip(begin.tolist(), (begin + size).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row)), pa.array(number, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), cut,
                       f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, piece and ``length``.

    Full pieces are sequences of their own. All others are dealt by hash into groups of about
    ``group_pieces``, and each group is packed by ``best_two_fit`` in one task, so the work
    grows with the input while a group does not. ``pieces`` is read twice; store it first.
    """
    full = F.col("length") == length
    groups = max(1, -(-pieces.where(~full).count() // group_pieces))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            bins, offsets = best_two_fit(table["length"].to_numpy(), length)
            group = table["group"][0].as_py()
            return (table.select(columns)
                    .append_column("sequence_id", pa.array(bins + (group << 32), pa.int64()))
                    .append_column("offset", pa.array(offsets, pa.int64())).to_batches()[0])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column("group").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for a, b in zip(cuts, cuts[1:]):
                if waiting and waiting[0].column("group")[0].as_py() != group[a]:
                    yield packed(waiting)
                    waiting = []
                waiting.append(batch.slice(a, b - a))
        if waiting:
            yield packed(waiting)

    grouped = (pieces.where(~full).withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
               .repartition(groups, "group").sortWithinPartitions("group", "length", "doc_id", "piece"))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    shared = map_batches(grouped, place, f"doc_id {kind}, piece int, start long, length long, "
                                         "ids_crc32 long, sequence_id long, offset long")
    # Sequences of one full piece get negative numbers, the packed ones the rest.
    alone = pieces.where(full).select(
        *columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return shared.unionByName(alone)


def packed_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packed_sequences(spark, spark.read.parquet(f"{base_dir}/documents.parquet"), base_dir, tokenizers)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str,
                     tokenizers: str | None = None) -> DataFrame:
    """Pipeline stage: the places of all documents' pieces in training sequences."""
    return pack(stored(document_pieces(docs, vocabulary_path(tokenizers)), "pieces"))
