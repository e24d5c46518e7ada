"""Exact deduplication of whole texts by Grace hashing."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.common import map_batches

# Each level of the recursion looks at this many further bits of the text's hash.
_BITS = 4


class _TextTable:
    """Open-addressing table from whole texts to the row that stays and the number of copies."""

    def __init__(self, schema: pa.Schema):
        self.text, self.id, self.hash, self.copies = range(4)
        self.schema = schema
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.ids: list[int | None] = []
        self.counts: list[int] = []
        self.places: list[tuple[int, int]] = []  # chunk and row of the entry's record
        self.chunks: list[pa.RecordBatch] = []
        self.bytes = 0

    def _content(self, batch: pa.RecordBatch, row: int) -> bytes | pa.Buffer:
        return batch.column(self.text)[row].as_buffer() or pa.py_buffer(b"")

    def _entry(self, digest: int, batch: pa.RecordBatch, row: int) -> int:
        """The entry with exactly this text, or -1 - slot for the free slot where it belongs."""
        mask, slot = len(self.slots) - 1, digest & (len(self.slots) - 1)
        while (entry := self.slots[slot]) >= 0:
            if self.hashes[entry] == digest:
                chunk, at = self.places[entry]
                known = batch if chunk < 0 else self.chunks[chunk]
                if self._content(known, at).equals(self._content(batch, row)):
                    return entry
            slot = (slot + 1) & mask
        return -1 - slot

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for entry, digest in enumerate(self.hashes):
            slot = digest & mask
            while self.slots[slot] >= 0:
                slot = (slot + 1) & mask
            self.slots[slot] = entry

    def add(self, batch: pa.RecordBatch) -> None:
        ids, hashes, copies = (batch.column(k).to_pylist() for k in (self.id, self.hash, self.copies))
        changed: dict[int, int] = {}
        for row, (key, digest, n) in enumerate(zip(ids, hashes, copies, strict=True)):
            entry = self._entry(digest, batch, row)
            if entry < 0:
                self.slots[-1 - entry] = entry = len(self.hashes)
                self.hashes.append(digest)
                self.ids.append(key)
                self.counts.append(n)
                self.places.append((-1, row))
                changed[entry] = row
                if 2 * len(self.hashes) > len(self.slots):
                    self._grow()
                continue
            self.counts[entry] += n
            if key is not None and (self.ids[entry] is None or key > self.ids[entry]):
                self.ids[entry], self.places[entry] = key, (-1, row)
                changed[entry] = row
        if changed:
            chunk = batch.take(pa.array(changed.values(), pa.int32()))
            for at, entry in enumerate(changed):
                self.places[entry] = (len(self.chunks), at)
            self.chunks.append(chunk)
            self.bytes += chunk.nbytes

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The surviving records with their numbers of copies."""
        members: list[list[tuple[int, int]]] = [[] for _ in self.chunks]
        for (number, at), copies in zip(self.places, self.counts, strict=True):
            members[number].append((at, copies))
        for chunk, mine in zip(self.chunks, members, strict=True):
            if mine:
                at, counts = zip(*mine, strict=True)
                kept = chunk.take(pa.array(at, pa.int32()))
                columns = [*kept.columns]
                columns[self.copies] = pa.array(counts, pa.int64())
                yield pa.RecordBatch.from_arrays(columns, schema=self.schema)


def _grace(batches: Iterable[pa.RecordBatch], limit: int, shift: int = 0) -> Iterator[pa.RecordBatch]:
    """One record for each text; spills to files split by hash while the table is over ``limit``."""
    table, files, writers = None, [], []

    def spill(batch: pa.RecordBatch) -> None:
        bucket = (batch.column(2).to_numpy().view(np.uint64) >> np.uint64(shift)) & np.uint64(2 ** _BITS - 1)
        for k in np.unique(bucket):
            writers[int(k)].write_batch(batch.take(pa.array(np.flatnonzero(bucket == k))))

    for batch in batches:
        table = table or _TextTable(batch.schema)
        table.add(batch)
        if table.bytes > limit and shift + _BITS <= 64:
            if not files:
                files = [tempfile.TemporaryFile() for _ in range(2 ** _BITS)]
                writers = [pa.ipc.new_stream(f, batch.schema) for f in files]
            for rows in table.rows():
                spill(rows)
            table = _TextTable(batch.schema)
    if table is None:
        return
    if not files:
        yield from table.rows()
        return
    for rows in table.rows():
        spill(rows)
    del table
    for file, writer in zip(files, writers, strict=True):
        writer.close()
        file.seek(0)
        with file:
            yield from _grace(pa.ipc.open_stream(file), limit, shift + _BITS)


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id",
                     table_bytes: int = 64 << 20, size: str = "group_size") -> DataFrame:
    """The rows of ``docs`` without exact copies, with all columns and the group's ``size``.

    Of rows with equal texts the one with the largest ``key`` stays (null is smallest; of
    rows with the same key, one stays). Null and empty texts are equal. Texts are compared
    whole. Copies are first merged where they are read, so a text that fills a third of the
    table reaches its bucket as a few rows. Each bucket is an open-addressing table of at most
    about ``table_bytes``; beyond that its records go to spill files by further bits of the
    hash, again and again until they fit. A column with the name given as ``size`` is
    replaced.
    """
    columns = [c for c in docs.columns if c != size]
    order = [text, key, *(c for c in columns if c not in (text, key))]
    plain = docs.select(
        F.col(f"`{text}`").alias("c0"), F.col(f"`{key}`").cast("long").alias("c1"),
        F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("hash"),
        F.lit(1).cast("long").alias("copies"),
        *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(order) if i > 1))

    def merge_here(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = _TextTable(batch.schema)
            table.add(batch)
            yield from table.rows()

    merged = map_batches(plain, merge_here, plain.schema)
    unique = map_batches(merged.repartition("hash"), lambda batches: _grace(batches, table_bytes),
                         plain.schema)
    return unique.select(*(F.col(f"c{order.index(c)}").alias(c) for c in columns),
                         F.col("copies").alias(size))


def copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the document that stays of those with the same text.

    Columns: doc_id, keep_id, group_size, kept, text_sha256. A row that repeats both the id and
    the text of another is a copy of it, and only one of them is kept.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    groups = keep_one_of_each(docs).select(digest, F.col("doc_id").alias("keep_id"), "group_size")
    members = (docs.select("doc_id", digest).groupBy("doc_id", "text_sha256").count()
               .select("doc_id", "text_sha256", F.explode(F.expr("sequence(1, count)")).alias("nth")))
    return members.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
        "text_sha256")


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: the documents with one row for each text."""
    size = "_".join(["size", *docs.columns])  # a name that no column has
    return keep_one_of_each(docs, size=size).drop(size)
