"""Search of a corpus for benchmark passages through a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.common import (ALPHANUMERIC, LOWER, find_words, hash_words, map_batches, slices,
                                 stored, text_bytes)

WINDOW_WORDS = 13
# Words of a passage count as close together up to this many words from its rarest one.
REACH = 20
# Benchmark text that is searched for at once, in bytes; more takes several passes.
ITEM_BYTES = 16 << 20
_INDEX = ("block long, doc_ids array<long>, text_hashes array<long>, first binary, terms binary, "
          "counts binary, positions binary")


def build_index(docs: DataFrame) -> DataFrame:
    """A positional inverted index of (doc_id, text) rows, stored in the shared folder.

    Each row is a block of whole documents: their ids, the index of each one's first word in the
    block, the hashes of all distinct words in ascending order, and for every word its number
    of occurrences and their positions. Words are runs of digits, letters A-Z in lower case and
    characters outside ASCII. Null texts have no words. Frequent words make their lists in a
    block longer but never gather in one task.
    """
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for start, end, piece, at in slices(data, offsets, 4 << 20):
                piece = LOWER[piece]
                starts, ends, first = find_words(piece, at, ALPHANUMERIC)
                words = hash_words(piece, starts, ends)
                order = np.argsort(words, kind="stable")
                words = words[order]
                heads = np.flatnonzero(np.diff(words, prepend=~words[:1]) != 0)
                columns = [first.astype(np.int32), words[heads],
                           np.diff(np.append(heads, len(words))).astype(np.int32), order.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int64()),
                     *(pa.array([batch.column(k).slice(start, end - start).to_pylist()], pa.list_(pa.int64()))
                       for k in (0, 2)),
                     *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                    ["block", "doc_ids", "text_hashes", "first", "terms", "counts", "positions"])
                block += 1

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("hash"))
    return stored(map_batches(rows, index, _INDEX), "word-index")


class _Block:
    """The posting lists of one block."""

    def __init__(self, first: bytes, terms: bytes, counts: bytes, positions: bytes):
        self.first, self.terms = np.frombuffer(first, np.int32), np.frombuffer(terms, np.uint64)
        self.counts, self.positions = (np.frombuffer(x, np.int32).astype(np.int64) for x in (counts, positions))
        self.heads = np.cumsum(self.counts) - self.counts
        # All lists as one ascending list of (term, position).
        self.postings = (np.repeat(np.arange(len(self.terms)), self.counts) << 32) | self.positions

    def candidates(self, phrases: np.ndarray) -> tuple[np.ndarray, ...]:
        """Phrases with all words here: their numbers, terms, word order by rarity; and for every
        occurrence of a phrase's rarest word the row among these and the position."""
        if not len(self.terms):
            none = np.zeros(0, np.int64)
            return none, none.reshape(0, phrases.shape[1]), none.reshape(0, phrases.shape[1]), none, none
        terms = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        numbers = np.flatnonzero((self.terms[terms] == phrases).all(axis=1))
        terms = terms[numbers]
        rarity = np.argsort(self.counts[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), rarity[:, 0]]
        counts = self.counts[rarest]
        row = np.repeat(np.arange(len(terms)), counts)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        return numbers, terms, rarity, row, self.positions[self.heads[rarest][row] + nth]

    def phrases(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the phrases that occur and the positions where they start."""
        numbers, terms, rarity, row, position = self.candidates(phrases)
        start = position - rarity[row, 0] if len(row) else position
        width = phrases.shape[1]
        inside = (start >= 0) & (start + width <= self.first[-1])
        row, start = row[inside], start[inside]
        for k in range(1, width):
            offset = rarity[row, k]
            wanted = (terms[row, offset] << 32) | (start + offset)
            at = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
            hit = self.postings[at] == wanted
            row, start = row[hit], start[hit]
        same = self.row_of(start) == self.row_of(start + width - 1)
        return numbers[row[same]], start[same]

    def near(self, phrases: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the phrases all of whose words occur, in any order, at most ``reach`` words
        from their rarest word in the same document, and the positions of that word."""
        numbers, terms, rarity, row, position = self.candidates(phrases)
        for k in range(1, phrases.shape[1]):
            doc = self.row_of(position)
            low = np.maximum(position - reach, self.first[doc])
            high = np.minimum(position + reach, self.first[doc + 1] - 1)
            term = terms[row, rarity[row, k]] << 32
            at = np.minimum(np.searchsorted(self.postings, term | low), len(self.postings) - 1)
            hit = (self.postings[at] >= (term | low)) & (self.postings[at] <= (term | high))
            row, position = row[hit], position[hit]
        return numbers[row], position

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, "right") - 1


def _phrases(items: list[tuple[str, str | None]], words: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """All windows of the items by number of words: word hashes and the index of the item."""
    data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
    found: dict[int, list[tuple[np.ndarray, int]]] = {}
    for start, end, piece, at in slices(data, offsets, 4 << 20):
        piece = LOWER[piece]
        starts, ends, first = find_words(piece, at, ALPHANUMERIC)
        hashes = hash_words(piece, starts, ends)
        for item in range(end - start):
            own = hashes[first[item]:first[item + 1]]
            width = min(words, len(own))
            if width:
                windows = np.lib.stride_tricks.sliding_window_view(own, width)
                found.setdefault(width, []).append((windows, start + item))
    return [(np.concatenate([w for w, _ in parts]), np.concatenate([np.full(len(w), i) for w, i in parts]))
            for parts in found.values()]


def find_passages(index: DataFrame, items: DataFrame, words: int = WINDOW_WORDS,
                  reach: int | None = None) -> DataFrame:
    """For every indexed document, where passages of (item_id, text) ``items`` occur.

    A passage is a run of ``words`` words of an item, or the whole item if it has fewer. Columns:
    doc_id, text_hash, n_words, items (ids, as strings, of the items with a passage here) and
    hits (the index of every word inside one). With ``reach``, also near_items: items with a
    passage whose words all lie, in any order, at most ``reach`` words from its rarest one.

    Items are searched for in passes of about ``ITEM_BYTES``, so any number of them can be given
    and what goes to the workers stays bounded. Items without words occur nowhere.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = -(-size // ITEM_BYTES) or 1
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        names = [(str(row.item_id), row.text) for row in part.select("item_id", "text").collect()]
        phrases = index.sparkSession.sparkContext.broadcast((_phrases(names, words), [n for n, _ in names]))

        def search(batches: Iterable[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            groups, ids = phrases.value
            for batch in batches:
                for row in batch.to_pylist():
                    block = _Block(row["first"], row["terms"], row["counts"], row["positions"])
                    docs = len(row["doc_ids"])
                    names: tuple[list[set[str]], ...] = tuple([set() for _ in range(docs)] for _ in range(2))
                    marks = np.zeros(int(block.first[-1]) + 1, np.int32)
                    for windows, owner in groups:
                        number, start = block.phrases(windows)
                        np.add.at(marks, start, 1)
                        np.add.at(marks, start + windows.shape[1], -1)
                        close = block.near(windows, reach) if reach is not None else (number[:0], start[:0])
                        for into, (which, at) in zip(names, ((number, start), close), strict=True):
                            for doc, item in set(zip(block.row_of(at).tolist(), owner[which].tolist(), strict=True)):
                                into[doc].add(ids[item])
                    hit = np.flatnonzero(np.cumsum(marks)[:-1] > 0)
                    edges = np.searchsorted(hit, block.first)
                    hits = [(hit[a:b] - f).tolist() for a, b, f in zip(edges, edges[1:], block.first)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["block"]] * docs, pa.int64()), pa.array(range(docs), pa.int32()),
                         pa.array(row["doc_ids"], pa.int64()), pa.array(row["text_hashes"], pa.int64()),
                         pa.array(np.diff(block.first), pa.int64()),
                         *(pa.array([sorted(x) for x in n], pa.list_(pa.string())) for n in names),
                         pa.array(hits, pa.list_(pa.int32()))],
                        ["block", "row", "doc_id", "text_hash", "n_words", "items", "near_items", "hits"])

        one = map_batches(index, search, "block long, row int, doc_id long, text_hash long, n_words long, "
                                         "items array<string>, near_items array<string>, hits array<int>")
        found = one if found is None else found.unionByName(one)
    if passes > 1:
        joined = (F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
                  for c in ("items", "near_items", "hits"))
        found = found.groupBy("block", "row", "doc_id", "text_hash", "n_words").agg(*joined)
    return found.drop("block", "row", *([] if reach is not None else ["near_items"]))


def contamination(docs: DataFrame, items: DataFrame, reach: int | None = None) -> DataFrame:
    """``find_passages`` with n_hit and contaminated: at least one word in twenty is in a passage."""
    n_hit = F.size("hits").cast("long")
    return find_passages(build_index(docs), items, reach=reach).withColumns(
        {"n_hit": n_hit, "contaminated": (n_hit > 0) & (20 * n_hit >= F.col("n_words"))})


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items.

    near_items also names items of which a passage's words only lie close together, in any order.
    """
    found = contamination(spark.read.parquet(f"{base_dir}/documents.parquet"),
                          spark.read.parquet(f"{base_dir}/benchmark.parquet"), REACH)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "near_items")


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: the documents that are not contaminated with benchmark text."""
    found = contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    bad = found.where("contaminated").select(F.col("doc_id").alias("bad_id"), "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["text_hash"])
    return docs.join(bad, same, "left_anti")
