"""Token ids of whole texts, encoded once for each distinct word of a task."""

from __future__ import annotations

import os

import numpy as np

from reelsift.llm.common import hash_words, slices

VOCABULARY = "byte_bpe_50k.json"
END = 0

_WHITE = np.zeros(256, bool)
_WHITE[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, bool)
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
# First bytes of the characters outside ASCII that count as white space (and of many others).
_WIDE = np.zeros(256, bool)
_WIDE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, or in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def safe_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a text can be cut without changing its token ids.

    The tokenizer never joins across: a single space or line feed between two characters that
    aren't white space, and a punctuation mark after a letter. ``data`` has spare bytes behind
    ``offsets[-1]``; all starts of rows are cuts too.
    """
    size = int(offsets[-1])
    byte, one, two, three = (np.zeros(size, np.uint8) for _ in range(4))
    byte[:] = data[:size]
    one[1:], two[2:], three[3:] = data[:max(size - 1, 0)], data[:max(size - 2, 0)], data[:max(size - 3, 0)]
    solid = ~_WHITE[one] & ~((one >= 0x80) & ((two == 0xC2) | _WIDE[three]))
    after = data[1:size + 1]
    follows = ~_WHITE[after] & ~_WIDE[after]
    alone = solid & follows & ((byte == 0x20) | (byte == 0x0A))
    letter = _LETTER[one] | ((two == 0xC3) & (one != 0x97) & (one != 0xB7) & (one >= 0x80))
    cut = alone | (_MARK[byte] & letter)
    cut[1:] |= alone[:-1] & (byte[:-1] == 0x0A)
    cut[offsets[:-1][offsets[:-1] < size]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Ids of the vocabulary at ``path``, without special tokens, and ``END`` after each text.

    The tokenizer sees every distinct word once: its ids are kept in an open-addressing table
    of ``2 ** bits`` slots, which starts anew when it is half full.
    """

    def __init__(self, path: str, bits: int = 22):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.bits = bits
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.words = np.zeros(1 << self.bits, np.int32)
        # Word 0 is the end of a text.
        self.ids, self.used = np.full(1 << 16, END, np.uint32), 1
        self.first, self.count = np.zeros(1 << 16, np.int64), np.ones(1 << 16, np.int64)
        self.size = 1

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The word number of each hash, 0 where it is unknown."""
        mask, found = len(self.keys) - 1, np.zeros(len(hashes), np.int32)
        slots = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        open_, wanted = np.arange(len(hashes)), hashes
        while len(open_):
            keys = self.keys[slots]
            hit = keys == wanted
            found[open_[hit]] = self.words[slots[hit]]
            rest = ~hit & (keys != 0)
            open_, wanted, slots = open_[rest], wanted[rest], (slots[rest] + 1) & mask
        return found

    def _put(self, hashes: np.ndarray, words: np.ndarray) -> None:
        mask, slots = len(self.keys) - 1, (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(hashes):
            free = self.keys[slots] == 0
            _, chosen = np.unique(np.where(free, slots, -1), return_index=True)
            chosen = chosen[free[chosen]]
            self.keys[slots[chosen]], self.words[slots[chosen]] = hashes[chosen], words[chosen]
            rest = np.ones(len(hashes), bool)
            rest[chosen] = False
            hashes, words, slots = hashes[rest], words[rest], (slots[rest] + 1) & mask

    def _encode(self, texts: list[str]) -> list[list[int]]:
        out: list[list[int] | None] = []
        odd = []
        for text in texts:
            # A run of ASCII letters, with or without a space before it, is one piece for the
            # tokenizer, which then only looks up its merges.
            if text.isascii() and text[text[0] == " ":].isalpha():
                out.append([t.id for t in self.model.tokenize(text.replace(" ", "Ġ"))])
            else:
                odd.append(len(out))
                out.append(None)
        if odd:
            done = self.tokenizer.encode_batch_fast([texts[i] for i in odd], add_special_tokens=False)
            for i, encoding in zip(odd, done, strict=True):
                out[i] = encoding.ids
        return out

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        hashes, at = np.unique(hashes, return_index=True)
        raw = data.tobytes()
        coded = self._encode([raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(),
                                                                strict=True)])
        counts = np.fromiter(map(len, coded), np.int64, len(coded))
        flat = np.fromiter((i for ids in coded for i in ids), np.uint32, int(counts.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(flat), np.uint32)])
        if self.size + len(counts) > len(self.first):
            more = np.zeros(len(self.first) + len(counts), np.int64)
            self.first, self.count = np.concatenate([self.first, more]), np.concatenate([self.count, more])
        self.ids[self.used:self.used + len(flat)] = flat
        new = slice(self.size, self.size + len(counts))
        self.count[new] = counts
        self.first[new] = self.used + np.cumsum(counts) - counts
        self._put(hashes, np.arange(new.start, new.stop, dtype=np.int32))
        self.used, self.size = self.used + len(flat), new.stop

    def batches(self, data: np.ndarray, offsets: np.ndarray):
        """For runs of rows: first row, row after the last, all ids, and where each row's start."""
        for start, end, piece, at in slices(data, offsets):
            cuts = safe_cuts(piece, at)
            ends = np.append(cuts[1:], at[-1]) if len(cuts) else cuts
            hashes = hash_words(piece, cuts, ends) | np.uint64(1)
            words = self._find(hashes)
            unknown = np.flatnonzero(words == 0)
            if len(unknown):
                if 2 * (self.size + len(unknown)) > len(self.keys) and self.size > 1:
                    self._clear()
                    unknown = np.arange(len(words))
                while 2 * (self.size + len(unknown)) > len(self.keys):
                    self.bits += 1
                    self._clear()
                self._learn(piece, cuts[unknown], ends[unknown], hashes[unknown])
                words[unknown] = self._find(hashes[unknown])
            # Word 0, the end, goes behind the words of each row.
            last = np.searchsorted(cuts, at[1:])
            words = np.insert(words, last, 0)
            counts, first = self.count[words], self.first[words]
            behind = np.cumsum(counts)
            ids = self.ids[np.repeat(first - behind + counts, counts) + np.arange(behind[-1])]
            rows = behind[last + np.arange(len(last))]
            yield start, end, ids, np.concatenate([[0], rows])


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for the vocabulary at ``path``; later tasks find its words known."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
