"""Stored intermediate tables and fast access to the bytes of text columns."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reelsift.session import checkpoint_root, ship_package

# Words between white space: every byte except space, tab, line feed, \v, \f and \r.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
# Words of digits, lower-case letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
# Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

# Odd multipliers of the hash functions.
_STIR_A, _STIR_B, _STEP = (np.uint64(x) for x in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
# Words beyond this many bytes are hashed one by one.
_LONG_WORD = 512
# Size of the row groups of stored tables.
_ROW_GROUP_BYTES = 16 << 20


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name below the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/reelsift-llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs only the tasks that were reading.
    The folder must outlive the returned table; it can be emptied between runs.

    Writers and readers hold a whole row group in memory. By default Parquet looks at its size only after
    100 rows, which may be blocks of several MB each, so it is told to look after every row.
    """
    path = shared_folder(df.sparkSession, label)
    (df.write.option("compression", "zstd").option("parquet.block.size", _ROW_GROUP_BYTES)
     .option("parquet.page.size.row.check.min", 1).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on every worker."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, end to end, and the offsets of its rows; null is empty."""
    if pa.types.is_binary(column.type):
        column = column.view(pa.string())
    if not pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int32 if pa.types.is_string(column.type) else np.int64
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(data: np.ndarray, offsets: np.ndarray, limit: int = 1 << 20
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``limit`` bytes: first row, row after the last, bytes, offsets.

    The bytes are a copy with eight zero bytes behind them, as ``hash_words`` needs.
    """
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), rows)
        piece = np.zeros(offsets[end] - offsets[row] + 8, np.uint8)
        piece[:-8] = data[offsets[row]:offsets[end]]
        yield row, end, piece, offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row (and the end) the index of its first word."""
    inside = alphabet[data]
    inside[offsets[-1]:] = False
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    last = offsets - 1
    after[last[last >= 0]] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def stir(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(32))
    values *= _STIR_A
    values ^= values >> np.uint64(29)
    values *= _STIR_B
    values ^= values >> np.uint64(32)
    return values


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of ``data``, which has eight spare bytes behind it."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    length = ends - starts
    hashes = (eights[starts] & _MASKS[np.minimum(length, 8)]) + length.astype(np.uint64) * _STEP
    hashes = stir(hashes)
    rest, done = np.flatnonzero((length > 8) & (length <= _LONG_WORD)), 8
    while len(rest):
        more = eights[starts[rest] + done] & _MASKS[np.minimum(length[rest] - done, 8)]
        hashes[rest] = stir(hashes[rest] * _STEP + more)
        done += 8
        rest = rest[length[rest] > done]
    for i in np.flatnonzero(length > _LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in order, the first place of each, and for every hash its number among them.

    The same as ``np.unique`` gives, but the places are sorted inside the hashes, in their low bits,
    which takes a small part of the time.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low).astype(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        # Some hashes differ only in the low bits.
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
    new = np.ones(len(hashes), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    number = np.empty(len(hashes), np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], order[new], number


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, also those that cross from one row to the next."""
    count = max(len(words) - size + 1, 0)
    total = words[:count].copy()
    for k in range(1, size):
        total *= _STEP
        total += words[k:k + count]
    return stir(total)


def run_starts(first: np.ndarray, size: int) -> np.ndarray:
    """The words at which a run of ``size`` words starts that lies in one row."""
    row = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
    return np.flatnonzero(row[:max(len(row) - size + 1, 0)] == row[size - 1:])


def text_blocks(docs: DataFrame, size: int = 2 << 20) -> DataFrame:
    """Store (doc_id, text) rows in blocks of about ``size`` bytes: block, doc_ids, texts, bytes.

    Blocks are numbered once, so several passes can tell each other about them.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            row = 0
            while row < batch.num_rows:
                end = max(int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1, row + 1)
                part = batch.slice(row, min(end, batch.num_rows) - row)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), pa.concat_arrays([c]))
                         for c in part.columns]
                amount = int(offsets[row + len(part)] - offsets[row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int64()), *lists, pa.array([amount], pa.int64())],
                    ["block", "doc_ids", "texts", "bytes"])
                row, block = row + len(part), block + 1

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return stored(map_batches(rows, build, "block long, doc_ids array<long>, texts array<string>, bytes long"),
                  "blocks")


def binary(arrays) -> pa.Array:
    """A binary column with the bytes of each array."""
    return pa.array([a.tobytes() for a in arrays], pa.binary())
