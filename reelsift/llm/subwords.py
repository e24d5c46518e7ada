"""Encoding of whole texts with a word-end BPE vocabulary, and decoding."""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.common import LOWER, hash_words, map_batches, slices, stored, text_bytes
from reelsift.llm.word_lexicon import WordLexicon, compile_lexicon

VOCABULARY = "word_bpe_49k.json"
# The lexicon holds at most this many of the most frequent pieces, of at most so many bytes.
LEXICON_WORDS, LEXICON_BYTES = 1 << 16, 40
# Ids of other pieces that a task remembers.
_REMEMBERED = 1 << 18
# Counts are compared in steps of a sixteenth of a doubling.
_COUNT_STEPS = 16
# Words of more symbols are merged one by one.
_LONG_WORD = 200

# Kinds of bytes: white space, letters, digits, marks, the apostrophe, the bar, and the rest.
_SPACE, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _BAR, _OTHER = range(7)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[0x30:0x3A] = _DIGIT
_KIND[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = _MARK
_KIND[0x27], _KIND[0x7C] = _APOSTROPHE, _BAR
# Neighbouring kinds that the tokenizer never joins. An apostrophe may begin an ending such as 's,
# and bars are part of the special tokens.
_APART = np.zeros((8, 8), bool)
_APART[_LETTER, [_DIGIT, _MARK, _APOSTROPHE]] = True
_APART[_DIGIT, [_LETTER, _DIGIT, _MARK, _APOSTROPHE, _BAR]] = True
_APART[[_MARK, _APOSTROPHE, _BAR], _DIGIT] = True
_APART[_MARK, _LETTER] = True
_APART = _APART.ravel()


def vocabulary_path(folder: str | None = None) -> str:
    """The word-end vocabulary in ``folder``, or in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def find_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pieces that can be encoded alone, and each row's first piece."""
    size = int(offsets[-1])
    kind = np.zeros(size + 2, np.uint8)
    kind[1:-1] = _KIND[data[:size]]
    edge = _APART[kind[:-1] * np.uint8(8) + kind[1:]]
    edge |= (kind[:-1] == _SPACE) | (kind[1:] == _SPACE)
    edge[offsets] = True
    inside = kind[1:-1] != _SPACE
    starts = np.flatnonzero(edge[:-1] & inside)
    ends = np.flatnonzero(edge[1:] & inside) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def fold_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case in all pieces of ASCII characters only.

    Elsewhere a letter's case may decide whether it is joined with an accent behind it.
    """
    high = np.cumsum(data >= 0x80, dtype=np.int32)
    plain = high[ends - 1] - high[starts] + (data[starts] >= 0x80) == 0
    change = np.zeros(len(data) + 1, np.int8)
    change[starts[plain]] += 1
    change[ends[plain]] -= 1
    return np.where(np.cumsum(change[:-1], dtype=np.int8) > 0, LOWER[data], data)


class PairMerger:
    """Ids of pieces by merging pairs of symbols in the order of the vocabulary's merges."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        rules = Tokenizer.from_file(path)
        self.normalizer, self.splitter = rules.normalizer, rules.pre_tokenizer
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, word_end = content["model"]["vocab"], content["model"]["end_of_word_suffix"]
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.names = {i: token for token, i in (vocabulary | special).items()}
        # A special token is one symbol; the symbols of bytes are characters before U+0180.
        self.special = {token: chr(0x180 + k) for k, token in enumerate(special)}
        self.specials = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        symbols = {c: i for c, i in vocabulary.items() if len(c) == 1} | {self.special[t]: i for t, i in special.items()}
        self.inner, self.last = np.zeros(0x180 + len(special), np.int64), np.zeros(0x180 + len(special), np.int64)
        for symbol, i in symbols.items():
            self.inner[ord(symbol)], self.last[ord(symbol)] = i, vocabulary.get(symbol + word_end, i)
        merges = content["model"]["merges"]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs)
        self.pairs, self.joined = pairs[self.order], np.array([vocabulary[a + b] for a, b in merges], np.int64)

    def words(self, piece: str) -> list[str]:
        """The tokenizer's words in a piece, each byte as its symbol."""
        if piece.isascii() and piece.isalpha():
            return [piece.lower()]
        words: list[str] = []
        for part in self.specials.split(piece):
            if part in self.special:
                words.append(self.special[part])
            elif part:
                words.extend(word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part)))
        return words

    def _places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the list of merges, or the list's length if it isn't there."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.order[at], len(self.pairs))

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        """Merge one long word with a heap of its pairs."""
        ids, none = symbols.tolist(), len(self.pairs)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(place, i, ids[i], ids[i + 1]) for i, place in enumerate(self._places(symbols[:-1], symbols[1:]).tolist())
                if place < none]
        heapq.heapify(heap)
        while heap:
            place, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = int(self.joined[place]), -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids):
                    place = int(self._places(np.array([ids[a]]), np.array([ids[b]]))[0])
                    if place < none:
                        heapq.heappush(heap, (place, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, end to end, and their number for each word.

        In every round each word joins one pair: of its neighbouring symbols the pair that comes
        first in the merges, the leftmost of several, until none is left.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ids = self.inner[characters]
        ids[ends - 1] = self.last[characters[ends - 1]]
        kept, none = np.ones(len(ids), bool), len(self.pairs)
        for i in np.flatnonzero(sizes > _LONG_WORD).tolist():
            span = slice(ends[i] - sizes[i], ends[i])
            merged = self._merge_long(ids[span])
            kept[span] = np.arange(sizes[i]) < len(merged)
            ids[span][:len(merged)] = merged
        at = np.flatnonzero(np.repeat(sizes <= _LONG_WORD, sizes))
        word = np.repeat(np.arange(len(words)), sizes)[at]
        place = np.full(len(at), none)
        inner = np.flatnonzero(word[:-1] == word[1:])
        place[inner] = self._places(ids[at[inner]], ids[at[inner + 1]])
        while len(at):
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(place, heads), np.diff(heads, append=len(word)))
            hits = np.flatnonzero((place == least) & (place < none))
            hits = hits[np.diff(word[hits], prepend=-1) != 0]
            ids[at[hits]] = self.joined[place[hits]]
            kept[at[hits + 1]] = False
            stay = least < none
            stay[hits + 1] = False
            new = np.cumsum(stay)[hits] - 1
            at, word, place = at[stay], word[stay], place[stay]
            place[new] = none
            changed = np.concatenate([new, new[new > 0] - 1])
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            place[changed] = self._places(ids[at[changed]], ids[at[changed + 1]])
        return ids[kept], np.add.reduceat(kept, ends - sizes, dtype=np.int64)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, end to end, and their number for each piece."""
        words = [self.words(piece) for piece in pieces]
        last = np.cumsum([0, *map(len, words)])
        if not last[-1]:
            return np.zeros(0, np.int64), np.zeros(len(pieces), np.int64)
        ids, counts = self.merge([word for some in words for word in some])
        behind = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(behind[last])


_mergers: dict[str, PairMerger] = {}


def merger(path: str) -> PairMerger:
    """This worker's merger for the vocabulary at ``path``."""
    if path not in _mergers:
        _mergers[path] = PairMerger(path)
    return _mergers[path]


def _count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, at in slices(*text_bytes(batch.column(0)), limit=8 << 20):
            starts, ends, _ = find_pieces(data, at)
            short = ends - starts <= LEXICON_BYTES
            starts, ends = starts[short], ends[short]
            if not len(starts):
                continue
            data = fold_pieces(data, starts, ends)
            _, first, counts = np.unique(hash_words(data, starts, ends), return_index=True, return_counts=True)
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["piece", "n"])


def _piece_ids(path: str):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = merger(path).encode([piece.decode() for piece in batch.column(0).to_pylist()])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["piece", "ids"])
    return encode


def build_lexicon(docs: DataFrame, path: str, words: int = LEXICON_WORDS) -> str:
    """Compile the most frequent pieces of all texts in ``docs`` and send the file to all executors.

    Returns the file's name there. Pieces are taken by their count in the whole table, as many
    whole steps of the count as fit into ``words``; all others are merged when they are met, so
    the bound changes no result.
    """
    spark = docs.sparkSession
    step = F.floor(F.log2("n") * _COUNT_STEPS).cast("int")
    counted = stored(map_batches(docs.select("text"), _count_pieces, "piece binary, n long")
                     .groupBy("piece").agg(F.sum("n").alias("n")).where((F.col("n") > 1) & (F.instr("piece", "|") == 0))
                     .withColumn("step", step), "pieces")
    least, room = None, words
    for row in sorted(counted.groupBy("step").count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    chosen = counted.where(F.col("step") >= F.lit(least)).select("piece")
    entries = map_batches(chosen, _piece_ids(path), "piece binary, ids array<int>").collect()
    folder = tempfile.mkdtemp(dir=SparkFiles.getRootDirectory())
    file = os.path.join(folder, f"{os.path.basename(folder)}.lexicon")
    with open(file, "wb") as out:
        out.write(compile_lexicon((row.piece, row.ids) for row in entries))
    spark.sparkContext.addFile(file)
    return os.path.basename(file)


class _Texts:
    """Ids of many texts at once: from the lexicon, and merged for the pieces it lacks."""

    def __init__(self, lexicon: str, path: str):
        self.lexicon, self.merger = WordLexicon(SparkFiles.get(lexicon)), merger(path)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids, self.first = self.lexicon.ids, self.lexicon.first

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each row's start."""
        starts, ends, first = find_pieces(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        found = self.lexicon.find(fold_pieces(data, starts, ends), starts, ends)
        missing = np.flatnonzero(found < 0)
        if len(self.places) > _REMEMBERED:
            self._forget()
        raw, known, new = data.tobytes(), len(self.first) - 1, []
        numbers = []
        for a, b in zip(starts[missing].tolist(), ends[missing].tolist(), strict=True):
            piece = raw[a:b]
            number = self.places.get(piece)
            if number is None:
                number = self.places[piece] = known + len(new)
                new.append(piece.decode())
            numbers.append(number)
        found[missing] = numbers
        if new:
            ids, counts = self.merger.encode(new)
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        counts = self.first[found + 1] - self.first[found]
        behind = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(self.first[found] - behind[:-1], counts) + np.arange(behind[-1])
        return self.ids[places], behind[first]


def encode_texts(docs: DataFrame, path: str, words: int = LEXICON_WORDS) -> DataFrame:
    """Token ids of every text: doc_id and ids, for the vocabulary at ``path``.

    The ids are those of the tokenizers library without added special tokens; the names of
    special tokens inside a text become their ids. A null or empty text has none. Rows with equal
    or null doc_ids are encoded one by one, and other columns of ``docs`` play no part.

    One pass counts the pieces of all texts. The most frequent ones go into a transducer that every
    task maps into memory; the ids of all others come from the vocabulary's merges.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    lexicon = build_lexicon(docs, path, words)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = None
        for batch in batches:
            texts = texts or _Texts(lexicon, path)
            for start, end, data, at in slices(*text_bytes(batch.column(1))):
                ids, rows = texts.encode(data, at)
                lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), lists], ["doc_id", "ids"])

    return map_batches(docs.select("doc_id", "text"), encode, f"doc_id {kind}, ids array<int>")


def decode_ids(coded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded`` to (doc_id, ids) rows: the tokens' texts with a space between them.

    The vocabulary has no rule that joins tokens again, so this is what the tokenizers library
    gives. Ids that it does not have are left out; null ids give an empty text.
    """
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            if table is None:
                names = merger(path).names
                texts = [f"{names[i]} ".encode() if i in names else b"" for i in range(max(names) + 2)]
                table = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
            flat, edges = table
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                lists = part.column(1)
                ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                ids = np.where((ids >= 0) & (ids < len(edges) - 2), ids, len(edges) - 2)
                sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                rows = np.concatenate([[0], np.cumsum(sizes)])
                counts = edges[ids + 1] - edges[ids]
                behind = np.concatenate([[0], np.cumsum(counts)])
                data = flat[np.repeat(edges[ids] - behind[:-1], counts) + np.arange(behind[-1])].tobytes()
                ends = behind[rows].tolist()
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([data[a:max(b - 1, a)] for a, b in zip(ends, ends[1:])], pa.binary()).cast(pa.string())],
                    ["doc_id", "ids", "decoded"])

    kind = coded.schema["doc_id"].dataType.simpleString()
    return map_batches(coded.select("doc_id", "ids"), decode, f"doc_id {kind}, ids array<int>, decoded string")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document, with checksums of its ids and of its decoded text."""
    path = vocabulary_path()
    coded = encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), path)
    return decode_ids(coded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
