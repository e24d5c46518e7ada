"""Jaccard similarity join of documents on their word n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.common import (LOWER, SPACED, find_words, hash_runs, hash_words, map_batches, slices,
                                 stir, stored, text_bytes)
from reelsift.llm.components import connected_components

SHINGLE_WORDS = 5
# Two documents are linked from this similarity on, in percent.
SIMILARITY = 75
# Two sets with similarity 0.75 share none of the tile keys with a probability of
# (1 - 0.75 ** 3) ** 40 = 3e-10.
KEYS, KEY_HASHES = 40, 3
_BITMAP_WORDS = 16
# Nodes of a tile in one block, and nodes and bytes of text in a block of exact comparisons.
_TILE_BLOCK, _TEXT_BLOCK, _TEXT_BYTES = 1000, 400, 4 << 20
_SEEDS = np.random.default_rng(20240607).integers(1, 2 ** 32, (KEYS * KEY_HASHES, 2), np.uint32) | np.uint32(1)


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of every row, end to end, and where each row's start."""
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets, SPACED)
    words = hash_words(data, starts, ends)
    runs, parts = hash_runs(words, size), []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= size:
            own = np.sort(runs[a:b - size + 1])
            parts.append(own[np.diff(own, prepend=~own[:1]) != 0])
        else:
            parts.append(stir(hash_runs(words[a:b], b - a) + np.uint64(b - a)) if b > a else runs[:0])
    return (np.concatenate(parts) if parts else runs[:0]), np.cumsum([0, *map(len, parts)])


def _signatures(size: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for start, end, piece, at in slices(data, offsets):
                grams, edges = _sets(piece, at, size)
                n = np.diff(edges)
                full = np.flatnonzero(n)
                heads, row = edges[:-1][full], np.repeat(np.arange(len(full)), n[full])
                keys = np.zeros((len(n), KEYS), np.int64)
                bits = np.zeros((len(n), _BITMAP_WORDS), np.int64)
                names = np.zeros((len(n), 2), np.int64)
                if len(full):
                    high = (grams >> np.uint64(32)).astype(np.uint32)
                    least = np.stack([np.minimum.reduceat(high * a + b, heads) for a, b in _SEEDS]).astype(np.uint64)
                    for k in range(KEYS):
                        key = np.full(len(full), k + 1, np.uint64)
                        for part in least[k * KEY_HASHES:(k + 1) * KEY_HASHES]:
                            key = stir(key * np.uint64(0x9E3779B97F4A7C15) + part)
                        keys[full, k] = key.view(np.int64)
                    width = 64 * _BITMAP_WORDS
                    odd = np.bincount(row * width + (grams & np.uint64(width - 1)).astype(np.int64),
                                      minlength=len(full) * width) & 1
                    bits[full] = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64).reshape(-1, _BITMAP_WORDS)
                    for k, salt in enumerate((np.uint64(0), np.uint64(0x5BE0CD19137E2179))):
                        names[full, k] = np.add.reduceat(stir(grams ^ salt), heads).view(np.int64)
                part = batch.slice(start, end - start)
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * c.shape[1], pa.int32()), pa.array(c.ravel()))
                         for c in (keys, bits)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(n, pa.int64()), *map(pa.array, names.T.copy()), *lists],
                    ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "keys", "bits"])
    return sign


def _may_link(sizes: np.ndarray, bits: np.ndarray, one: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Which of the other sets can reach the similarity with one, by their sizes and bitmaps.

    A shingle that only one of two sets has flips one bit of the difference of their bitmaps, so
    the set bits there bound the overlap from above.
    """
    total = sizes[one] + sizes[others]
    differ = np.bitwise_count(bits[others] ^ bits[one]).sum(axis=1, dtype=np.int64)
    small, large = np.minimum(sizes[one], sizes[others]), np.maximum(sizes[one], sizes[others])
    # overlap <= (total - differ) / 2, and it must reach percent / (100 + percent) of the total
    return (100 * small >= percent * large) & ((100 + percent) * (total - differ) >= 2 * percent * total)


def _members(column: pa.Array, row: int) -> tuple[int, dict[str, pa.Array]]:
    """The structs in one row of a list column: their number and their fields."""
    items = column.slice(row, 1).flatten()
    return len(items), {field.name: part for field, part in zip(items.type, items.flatten(), strict=True)}


def _bitmaps(lists: pa.Array) -> np.ndarray:
    # Of signed numbers numpy counts the bits of the absolute value.
    return lists.flatten().to_numpy().view(np.uint64).reshape(-1, _BITMAP_WORDS)


def _candidates(percent: int):
    """For every row of members: just enough of the pairs that may link to connect all such pairs."""
    def connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends: tuple[list[int], list[int]] = [], []
            for row in range(batch.num_rows):
                count, sets = _members(batch.column(0), row)
                nodes, sizes, bits = sets["node"].to_numpy(), sets["n_shingles"].to_numpy(), _bitmaps(sets["bits"])
                left = np.arange(count)
                while len(left) > 1:
                    reached, left = [left[0]], left[1:]
                    while reached and len(left):
                        one = reached.pop()
                        near = _may_link(sizes, bits, one, left, percent)
                        if near.any():
                            ends[0].extend([int(nodes[one])] * int(near.sum()))
                            ends[1].extend(nodes[left[near]].tolist())
                            reached.extend(left[near])
                            left = left[~near]
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in ends], ["a", "b"])
    return connect


def _count_links(size: int, percent: int):
    """For every row of members, which are one block or two, the links inside it or between them.

    Gives (a, near) with the number of documents that node a links to, and (a, b) for just enough
    links to connect all that are linked.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                count, sets = _members(batch.column(0), row)
                nodes, copies, blocks = (sets[name].to_numpy() for name in ("node", "copies", "block"))
                bits, parts, at = _bitmaps(sets["bits"]), [], [np.zeros(1, np.int64)]
                for _, _, piece, offsets in slices(*text_bytes(sets["text"])):
                    grams, edges = _sets(piece, offsets, size)
                    parts.append(grams)
                    at.append(at[-1][-1] + edges[1:])
                edges = np.concatenate(at)
                sizes = np.diff(edges)
                # Shingles are numbered, so that a set is looked up in a table of them.
                known, grams = np.unique(np.concatenate(parts), return_inverse=True)
                inside, near, group, links = np.zeros(len(known), bool), np.zeros(count, np.int64), np.arange(count), []
                two = blocks.min() < blocks.max()
                for one in range(count):
                    if two and blocks[one] != blocks[0]:
                        continue
                    others = np.flatnonzero(blocks != blocks[0]) if two else np.arange(one + 1, count)
                    others = others[_may_link(sizes, bits, one, others, percent)]
                    if not len(others):
                        continue
                    own, lengths = grams[edges[one]:edges[one + 1]], sizes[others]
                    inside[own] = True
                    heads = np.cumsum(lengths) - lengths
                    places = np.repeat(edges[others] - heads, lengths) + np.arange(lengths.sum())
                    shared = np.add.reduceat(inside[grams[places]], heads, dtype=np.int64)
                    inside[own] = False
                    linked = others[100 * shared >= percent * (sizes[one] + lengths - shared)]
                    near[one] += copies[linked].sum()
                    near[linked] += copies[one]
                    for other in linked[group[linked] != group[one]].tolist():
                        if group[other] != group[one]:
                            links.append((int(nodes[one]), int(nodes[other])))
                            group[group == group[other]] = group[one]
                some = np.flatnonzero(near)
                a = np.concatenate([nodes[some], np.array([link[0] for link in links], np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a), pa.array([*[None] * len(some), *(link[1] for link in links)], pa.int64()),
                     pa.array([*near[some].tolist(), *[None] * len(links)], pa.int64())], ["a", "b", "near"])
    return compare


def _in_blocks(rows: DataFrame, keys: list[str], within: bool) -> DataFrame:
    """Deal the members of large groups into blocks and collect every two blocks in one row.

    ``rows`` has the number of ``blocks`` of its group. A member goes to its block with each other
    one; ``within`` adds a row for each block alone, which a group of one block always has.
    """
    block, other = F.col("block"), F.col("other")
    pairs = (rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    if not within:
        pairs = pairs.where((block != other) | (F.col("blocks") == 1))
    member = F.struct(*[c for c in rows.columns if c not in (*keys, "blocks")], "block")
    return pairs.groupBy(*keys, F.least(block, other).alias("p"), F.greatest(block, other).alias("q")).agg(
        F.collect_list(member).alias("members")).select("members")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """Groups of (doc_id, text) rows linked by similar sets of word shingles.

    Returns for every row doc_id, text_hash, n_shingles, n_links, the number of other rows it
    links to, component_id, the smallest doc_id that links reach, and component_hash, the
    text_hash of that row. A text's set has its distinct runs of ``size`` words, A-Z in lower case;
    a text with fewer words has one shingle, and one without words none and no links. Rows link
    if the Jaccard similarity of their sets is at least ``percent``. Rows with equal sets are
    one node, and count as links of each other and of the node's neighbours. Null ids are never
    the smallest if there are others.

    Nodes of similar size that share a key, made from minima of hashes over the set, form a tile. In
    tiles, sizes and bitmaps tell which nodes may link, and those are brought together. Among them
    every pair that the bitmaps allow is compared by intersecting the exact sets. Both steps compare
    whole blocks of nodes in one row, so a group of many near copies costs time for its pairs, but no
    rows for them.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(map_batches(rows, _signatures(size), f"doc_id {kind}, text_hash long, n_shingles long, set_a long, "
                                                         "set_b long, keys array<long>, bits array<long>"), "signatures")
    # A node is named by the text hash of its first row.
    nodes = stored(signed.where("n_shingles > 0").groupBy("set_a", "set_b")
                   .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first"),
                        F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"), F.first("bits").alias("bits"))
                   .select("set_a", "set_b", F.col("first.text_hash").alias("node"), F.col("first.doc_id").alias("doc_id"),
                           "copies", "n_shingles", "keys", "bits"), "nodes")
    tiled = nodes.select("node", "n_shingles", F.explode("keys").alias("key"))
    shared = tiled.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    # Two sets that can link are in the same band of sizes or in neighbouring ones.
    band = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(100 / percent)))
    tiles = stored(tiled.join(shared.select("key"), "key").select("node", "key", F.explode(F.array(band, band + 1)).alias("band")), "tiles")
    # Near copies share many tiles; of tiles with the same nodes one is enough.
    content = [F.count("*").alias("n"), *(F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"x{k}") for k in (0, 1))]
    different = (tiles.groupBy("key", "band").agg(*content).where("n > 1").groupBy("n", "x0", "x1")
                 .agg(F.min(F.struct("key", "band")).alias("tile")).select("tile.*", F.ceil(F.col("n") / _TILE_BLOCK).alias("blocks")))
    members = tiles.join(different, ["key", "band"]).join(nodes.select("node", "n_shingles", "bits"), "node")
    candidates = stored(map_batches(_in_blocks(members, ["key", "band"], False), _candidates(percent), "a long, b long"), "candidates")

    near = connected_components(candidates).join(nodes.select("node", "doc_id", "copies", "bits"), "node")
    texts = (rows.join(near, (F.col("text_hash") == F.col("node")) & rows["doc_id"].eqNullSafe(near["doc_id"]))
             .groupBy("node").agg(*(F.first(c).alias(c) for c in ("component", "copies", "bits", "text"))))
    texts = stored(texts, "node-texts")
    amount = F.greatest(F.count("*") / _TEXT_BLOCK, F.sum(F.octet_length("text")) / _TEXT_BYTES)
    blocks = texts.groupBy("component").agg(F.ceil(amount).alias("blocks"))
    found = stored(map_batches(_in_blocks(texts.join(blocks, "component"), ["component"], True), _count_links(size, percent),
                               "a long, b long, near long"), "links")
    groups = connected_components(found.where("b is not null").select("a", "b"))
    near = found.where("near is not null").groupBy(F.col("a").alias("node")).agg(F.sum("near").alias("near"))

    labelled = (nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).join(near, "node", "left")
                .withColumn("n_links", F.col("copies") - 1 + F.coalesce("near", F.lit(0))))
    least = labelled.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.col("node").alias("hash"))).alias("least"))
    labels = labelled.join(least, "component").select(
        "set_a", "set_b", "n_links", F.col("least.doc_id").alias("component_id"), F.col("least.hash").alias("component_hash"))
    return (signed.select("doc_id", "text_hash", "n_shingles", "set_a", "set_b").where("n_shingles > 0")
            .join(labels, ["set_a", "set_b"]).select("doc_id", "text_hash", "n_shingles", "n_links", "component_id", "component_hash")
            .unionAll(signed.where("n_shingles = 0").select("doc_id", "text_hash", "n_shingles", F.lit(0).cast("long").alias("n_links"),
                                                            F.col("doc_id").alias("component_id"), F.col("text_hash").alias("component_hash"))))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, and how many documents it links to."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id", "n_links")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: of each group of near duplicates, the document with the smallest doc_id.

    Rows that repeat both the id and the text of the one that stays stay too; remove exact
    copies first.
    """
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("component_hash"))
    drop = (near_duplicate_groups(docs).where(~first)
            .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct())
    return docs.join(drop, docs["doc_id"].eqNullSafe(drop["id"]) & (F.xxhash64(docs["text"]) == drop["hash"]), "left_anti")
