"""Log probabilities of whole texts from an attention model and the corpus's word counts."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.common import LOWER, SPACED, binary, distinct_hashes, find_words, hash_words, map_batches, stored, text_blocks, text_bytes
from reelsift.llm.lm_training import train
from reelsift.llm.tokens import encoder, vocabulary_path

FOLDS, HELD_OUT_FOLD = 7, 2
# Share of the word counts in a word's probability; the model has the rest.
COUNTS_SHARE = 0.5
_END = 50256
_VOCABULARY = 50257
_SHARD_BYTES = 256 << 20


def _held_out(ids: pa.Array) -> np.ndarray:
    return np.array([i is not None and zlib.crc32(str(i).encode()) % FOLDS == HELD_OUT_FOLD for i in ids.to_pylist()], bool)


class _Words:
    """The words of a block's texts, and its distinct ones in order of shard."""

    def __init__(self, texts: pa.Array, shards: int):
        data, offsets = text_bytes(texts)
        self.data = np.concatenate([LOWER[data], np.zeros(8, np.uint8)])
        self.starts, self.ends, self.first = find_words(self.data, offsets, SPACED)
        hashes = hash_words(self.data, self.starts, self.ends)
        distinct, at, self.word = distinct_hashes(hashes)
        shard = (distinct % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        self.hashes, self.at, self.shard = distinct[order], at[order], shard[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.word = place[self.word]
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def subwords(self, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every distinct word, with a space before it, and where each one's start."""
        sizes = self.ends[self.at] - self.starts[self.at] + 1
        behind = np.cumsum(sizes)
        total = int(behind[-1]) if len(behind) else 0
        place = np.repeat(self.starts[self.at] - behind + sizes - 1, sizes) + np.arange(total)
        data = self.data[place]
        data[behind - sizes] = 0x20
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for _, _, some, at in encoder(vocabulary).batches(data, np.concatenate([[0], behind])):
            keep = np.ones(len(some), bool)
            keep[at[1:] - 1] = False  # the end that the encoder puts behind each
            ids.append(some[keep])
            counts.append(np.diff(at) - 1)
        return np.concatenate(ids).astype(np.int32), np.concatenate([[0], np.cumsum(np.concatenate(counts))])

    def stream(self, ids: np.ndarray, edges: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts' ids with an end behind each; where each text's start; the word of each id.

        Words are counted with the ends: text i's end follows its last word.
        """
        ids, word = np.append(ids, _END), np.insert(self.word, self.first[1:], len(edges) - 1)
        first, counts = np.append(edges[:-1], len(ids) - 1), np.append(np.diff(edges), 1)
        sizes = counts[word]
        behind = np.cumsum(sizes)
        out = ids[np.repeat(first[word] - behind + sizes, sizes) + np.arange(behind[-1] if len(behind) else 0)]
        starts = np.concatenate([[0], behind[self.first[1:] + np.arange(texts)]]).astype(np.int64)
        return out, starts, np.repeat(np.arange(len(word)), sizes)


def encoded_blocks(blocks: DataFrame, vocabulary: str, shards: int) -> DataFrame:
    """The subword ids of each block of texts.

    ``ids`` and ``edges`` have all whole texts outside the held-out fold, ``word_ids`` and ``word_edges`` the
    distinct words of all texts, so that no word has to be encoded again for the scores.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, texts in zip(*batch.columns, strict=True):
                own, used = _Words(texts.values, shards), ~_held_out(ids.values)
                word_ids, word_edges = own.subwords(vocabulary)
                stream, starts, _ = own.stream(word_ids, word_edges, len(used))
                sizes = np.diff(starts)
                edges = np.concatenate([[0], np.cumsum(sizes[used])]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()], pa.int64()), binary([stream[np.repeat(used, sizes)].astype(np.uint16)]), binary([edges]),
                     binary([word_ids.astype(np.uint16)]), binary([word_edges.astype(np.int64)])],
                    ["block", "ids", "edges", "word_ids", "word_edges"])

    return stored(map_batches(blocks.select("block", "doc_ids", "texts"), encode,
                              "block long, ids binary, edges binary, word_ids binary, word_edges binary"), "id-streams")


def score_texts(docs: DataFrame, vocabulary: str, passes: int = 1) -> DataFrame:
    """Score every (doc_id, text) row under a language model of the rows outside the held-out fold.

    A text's tokens are its words between ASCII white space, A-Z in lower case, and one end.
    Null texts are empty; rows without id are never held out. A word's probability is the mean of its
    share in all training tokens, each word counted once more, and of the attention model's
    probability of its subwords. The model reads all training texts ``passes`` times; a corpus of a few
    MB needs several.

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (of the counts alone, plus one each) and score, both as log10.

    Each block of texts sends its distinct words to their shards once and gets the corpus counts
    back, so no task sees all occurrences of a common word.
    """
    spark = docs.sparkSession
    blocks = text_blocks(docs, 4 << 20)
    size = blocks.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // _SHARD_BYTES))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, texts in zip(*batch.columns, strict=True):
                own, used = _Words(texts.values, shards), ~_held_out(ids.values)
                counts = np.bincount(own.word[used[own.text]], minlength=len(own.hashes)).astype(np.int64)
                cuts = np.append(np.flatnonzero(np.diff(own.shard, prepend=-1)), len(own.shard)).tolist()
                pairs = list(zip(cuts, cuts[1:]))
                # The ends go to a shard of their own.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*own.shard[cuts[:-1]].tolist(), -1], pa.int64()), pa.array([block.as_py()] * (len(pairs) + 1), pa.int64()),
                     pa.array([*(own.hashes[a:b].tobytes() for a, b in pairs), np.zeros(1, np.uint64).tobytes()], pa.binary()),
                     pa.array([*(counts[a:b].tobytes() for a, b in pairs), np.array([used.sum()], np.int64).tobytes()], pa.binary())],
                    ["shard", "block", "hashes", "counts"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        rows = pa.Table.from_batches(batches) if batches else None
        if rows is None or not rows.num_rows:
            return
        lengths = np.array([len(x) // 8 for x in rows["hashes"].to_pylist()])
        hashes, counts = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("hashes", np.uint64), ("counts", np.int64)))
        # The end's hash could be a word's, so keep the two apart.
        end = np.repeat(rows["shard"].to_numpy() < 0, lengths)
        _, word = np.unique(np.where(end, np.uint64(0), hashes | np.uint64(1)), return_inverse=True)
        totals = np.bincount(word, counts).astype(np.int64)
        cuts = np.cumsum(lengths)[:-1]
        spread = np.zeros((2, rows.num_rows), np.int64)
        spread[:, 0] = totals.sum(), (totals > 0).sum()
        yield pa.RecordBatch.from_arrays(
            [rows["block"].combine_chunks(), rows["shard"].combine_chunks(),
             pa.array([x.tobytes() for x in np.split(totals[word], cuts)], pa.binary()), *map(pa.array, spread)],
            ["block", "shard", "totals", "tokens", "words"])

    sent = map_batches(blocks.select("block", "doc_ids", "texts"), send, "shard long, block long, hashes binary, counts binary")
    answers = stored(map_batches(sent.repartition(shards, "shard"), add, "block long, shard long, totals binary, tokens long, words long"), "word-counts")
    tokens, distinct = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("words")).first())

    encoded = encoded_blocks(blocks, vocabulary, shards)
    model = spark.sparkContext.broadcast(train(encoded, _VOCABULARY, passes))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, answers, word_ids, word_edges in zip(*batch.columns, strict=True):
                own, n = _Words(texts.values, shards), len(ids.values)
                counts = np.zeros(len(own.hashes) + 1, np.int64)
                for answer in answers.as_py():
                    a, b = np.searchsorted(own.shard, [answer["shard"], answer["shard"] + 1])
                    a, b = (len(own.hashes), len(own.hashes) + 1) if answer["shard"] < 0 else (a, b)
                    counts[a:b] = np.frombuffer(answer["totals"], np.int64)
                word = np.insert(own.word, own.first[1:], len(own.hashes))
                text = np.insert(own.text, own.first[1:], np.arange(n))
                of_word = np.log10((counts + 1) / (tokens + distinct + 1))
                base = of_word[word]
                chance = ((COUNTS_SHARE if model.value is not None else 1) * 10 ** of_word)[word]
                if model.value is not None:
                    stream, starts, of = own.stream(np.frombuffer(word_ids.as_py(), np.uint16).astype(np.int32),
                                                    np.frombuffer(word_edges.as_py(), np.int64), n)
                    logs = np.bincount(of, model.value.score(stream, starts), len(word))
                    chance += (1 - COUNTS_SHARE) * np.exp(logs)
                total = np.log10(np.maximum(chance, 1e-300))
                add_up = lambda values: np.bincount(text, values, n)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(_held_out(ids.values)), pa.array(np.bincount(text, minlength=n), pa.int64()),
                     pa.array(add_up((counts > 0)[word]).astype(np.int64)), pa.array(np.full(n, tokens, np.int64)),
                     pa.array(add_up(base)), pa.array(add_up(total))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answered = answers.groupBy("block").agg(F.collect_list(F.struct("shard", "totals")).alias("answers"))
    rows = blocks.join(answered, "block").join(encoded.select("block", "word_ids", "word_edges"), "block")
    return map_batches(rows.select("doc_ids", "texts", "answers", "word_ids", "word_edges"), score,
                       "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The log10 probability of every document's text."""
    return score_texts(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"), vocabulary_path(tokenizers))
