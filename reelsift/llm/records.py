"""Binary files of token ids with checksums and an index for shuffled reads.

A data file ``N.records`` holds one frame for each document:

* the length of the payload, unsigned 64-bit
* the masked checksum of those eight bytes, unsigned 32-bit
* the payload: the document's key (signed 64-bit) and its ids
* the masked checksum of the payload, unsigned 32-bit

All numbers are little-endian. Ids take two bytes each if the vocabulary allows it, else four.
A checksum is the CRC-32, rotated right by 15 bits plus a constant, so that checksums of data
that holds checksums stay sound. ``N.index`` holds the position of each frame as an unsigned
64-bit integer, so a reader can fetch frames in any order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsift.llm.common import map_batches, shared_folder, stored, text_bytes
from reelsift.llm.tokens import encoder, vocabulary_path

_MASK_DELTA = 0xA282EAD8
_HEAD, _TAIL = 12, 4


def masked_checksum(data) -> int:
    """The masked CRC-32 of ``data``."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """``payload`` with its length before it and both checksums."""
    length = len(payload).to_bytes(8, "little")
    return b"".join([length, masked_checksum(length).to_bytes(4, "little"), payload,
                     masked_checksum(payload).to_bytes(4, "little")])


def read_frames(stream) -> Iterator[bytes]:
    """The payloads from here to the end of ``stream``; damage raises ``ValueError``."""
    while head := stream.read(_HEAD):
        if len(head) < _HEAD or masked_checksum(head[:8]) != int.from_bytes(head[8:], "little"):
            raise ValueError("damaged length")
        size = int.from_bytes(head[:8], "little")
        payload = stream.read(size + _TAIL)
        if len(payload) < size + _TAIL or (
                masked_checksum(memoryview(payload)[:size]) != int.from_bytes(payload[size:], "little")):
            raise ValueError("damaged record")
        yield payload[:size]


def read_record(folder: str, file: str, number: int, id_bytes: int) -> tuple[int, np.ndarray]:
    """Key and ids of the record at place ``number`` of ``file``, found by its index."""
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{path}/{file}.index") as index:
        position = int.from_bytes(index.read_at(8, 8 * number), "little")
    with store.open_input_file(f"{path}/{file}.records") as records:
        records.seek(position)
        return _parsed(next(read_frames(records)), id_bytes)


def _parsed(payload: bytes, id_bytes: int) -> tuple[int, np.ndarray]:
    return int.from_bytes(payload[:8], "little", signed=True), np.frombuffer(payload, f"<u{id_bytes}", offset=8)


def write_records(docs: DataFrame, folder: str, vocabulary: str, id_bytes: int = 2) -> DataFrame:
    """Tokenize (doc_id, text) rows and write them to ``folder`` in ascending order of doc_id.

    Returns one row for each file: file, documents, tokens; the names of the files ascend with
    their documents. Every document ends with id 0; null texts are empty and null keys count as
    the smallest. ``folder`` is a URI or path that all executors share. A task writes under
    a name of its own attempt and renames both files at the end, so that a repeated task does
    no harm.
    """
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    smallest = -2 ** 63

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"part-{context.partitionId():06d}"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        draft = f"{path}/.{name}-{context.taskAttemptId()}"
        coder, position, documents, tokens = encoder(vocabulary), 0, 0, 0
        with store.open_output_stream(f"{draft}.records") as records, \
                store.open_output_stream(f"{draft}.index") as index:
            for batch in batches:
                keys = batch.column(0).fill_null(smallest).to_pylist()
                data, offsets = text_bytes(batch.column(1))
                for first, last, ids, at in coder.batches(data, offsets):
                    if len(ids) and int(ids.max()) >> (8 * id_bytes):
                        raise ValueError(f"an id needs more than {id_bytes} bytes")
                    raw, places = memoryview(ids.astype(f"<u{id_bytes}")).cast("B"), at * id_bytes
                    frames = [frame(keys[first + i].to_bytes(8, "little", signed=True) + raw[places[i]:places[i + 1]])
                              for i in range(last - first)]
                    sizes = np.fromiter(map(len, frames), np.int64, len(frames))
                    index.write((position + np.cumsum(sizes) - sizes).astype("<u8").tobytes())
                    records.write(b"".join(frames))
                    position += int(sizes.sum())
                    documents, tokens = documents + len(frames), tokens + len(ids)
        for kind in ("index", "records"):
            store.move(f"{draft}.{kind}", f"{path}/{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"file": [name], "documents": [documents], "tokens": [tokens]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(map_batches(ordered, write, "file string, documents long, tokens long"), "record-files")


def read_records(files: DataFrame, folder: str, id_bytes: int = 2) -> DataFrame:
    """Read all records of ``files``, as ``write_records`` returned them, and check them.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers).
    """
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, not for each document.
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows: list[tuple[int | None, int, int, int]] = []
                with store.open_input_stream(f"{path}/{file}.records", buffer_size=1 << 20) as records:
                    for payload in read_frames(records):
                        key, ids = _parsed(payload, id_bytes)
                        rows.append((None if key == -2 ** 63 else key, start, len(ids), zlib.crc32(ids.astype("<u4"))))
                        start += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                                     ["doc_id", "start", "n_tokens", "ids_crc32"])

    # An explicit number keeps these few small rows apart, so that the files are read side by side.
    return map_batches(placed.repartitionByRange(max(files.count(), 1), "start"), read,
                       "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_records(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents as binary records and read them back."""
    folder = shared_folder(spark, "records")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return read_records(write_records(docs, folder, vocabulary_path(tokenizers)), folder)
