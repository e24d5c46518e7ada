"""A compact word list that gives each word's token ids: a minimal acyclic transducer."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PARTS = 7


def _minimal_states(words: Sequence[bytes]) -> list[tuple[bool, list[tuple[int, int]]]]:
    """States of the smallest acyclic automaton for sorted, distinct words; the start comes last.

    A state is (whether a word ends there, its (byte, state) edges by byte). Words are added one
    by one; the states that the next word leaves behind are final and join an equal one, so
    equal endings are stored once.
    """
    states: list[tuple[bool, list[tuple[int, int]]]] = []
    known: dict[tuple, int] = {}
    path: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            state = known.setdefault((final, tuple(edges)), len(states))
            if state == len(states):
                states.append((final, edges))
            path[-1][1][-1] = (path[-1][1][-1][0], state)

    before = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0], before = True, word
    close(0)
    states.append((path[0][0], path[0][1]))
    return states


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """The transducer for (word, token ids) entries, as the content of a file.

    Edges carry numbers; those on a word's path add up to its place in the sorted list, where
    its ids are found. So words can share endings although their ids differ.
    """
    entries = sorted({bytes(word): list(ids) for word, ids in entries}.items())
    states = _minimal_states([word for word, _ in entries])
    below = np.zeros(len(states), np.int64)
    keys, targets, outputs = [], [], []
    for state, (final, edges) in enumerate(states):
        count = int(final)
        for byte, target in edges:
            keys.append(state << 8 | byte)
            targets.append(target)
            outputs.append(count)
            count += int(below[target])
        below[state] = count
    bits = max(int(4 * len(keys)).bit_length(), 4)
    table = [np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int32), np.zeros(1 << bits, np.int32)]
    key = np.array(keys, np.int64)
    slots, left = _slots(key, bits), np.arange(len(key))
    while len(left):
        free = table[0][slots] < 0
        _, chosen = np.unique(np.where(free, slots, -1), return_index=True)
        chosen = chosen[free[chosen]]
        for column, values in zip(table, (key, np.array(targets, np.int32), np.array(outputs, np.int32))):
            column[slots[chosen]] = values[left[chosen]]
        rest = np.ones(len(left), bool)
        rest[chosen] = False
        left, slots = left[rest], (slots[rest] + 1) & ((1 << bits) - 1)
    counts = [len(ids) for _, ids in entries]
    parts = [np.array([len(states) - 1], np.int64), *table, np.array([final for final, _ in states], np.int8),
             np.cumsum([0, *counts], dtype=np.int64), np.array([i for _, ids in entries for i in ids], np.int32)]
    sizes = np.array([part.nbytes for part in parts], np.int64)
    return b"".join([sizes.tobytes(), *(part.tobytes() + bytes(-part.nbytes % 8) for part in parts)])


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * _STEP) >> np.uint64(64 - bits)).astype(np.int64)


class WordLexicon:
    """A compiled lexicon, mapped into memory from its file; processes share its pages."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        at, parts = 8 * _PARTS, []
        kinds = (np.int64, np.int64, np.int32, np.int32, np.int8, np.int64, np.int32)
        for size, kind in zip(data[:at].view(np.int64).tolist(), kinds, strict=True):
            parts.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at))
            at += size + -size % 8
        start, self.keys, self.targets, self.outputs, self.final, self.first, self.ids = parts
        self.start, self.bits = int(start[0]), len(self.keys).bit_length() - 1

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of the word in each span of ``data``, or -1; all spans move on byte by byte."""
        found = np.full(len(starts), -1, np.int64)
        left, at, ends = np.arange(len(starts)), starts, ends
        state, number = np.full(len(starts), self.start, np.int64), np.zeros(len(starts), np.int64)
        while len(left):
            done = at == ends
            if done.any():
                right = done & (self.final[state] != 0)
                found[left[right]] = number[right]
                left, at, ends, state, number = (x[~done] for x in (left, at, ends, state, number))
            wanted = state << 8 | data[at]
            slots = _slots(wanted, self.bits)
            stored = self.keys[slots]
            open_ = np.flatnonzero((stored != wanted) & (stored >= 0))
            while len(open_):
                slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
                stored[open_] = self.keys[slots[open_]]
                open_ = open_[(stored[open_] != wanted[open_]) & (stored[open_] >= 0)]
            hit = stored == wanted
            if not hit.all():
                left, at, ends, number, slots = (x[hit] for x in (left, at, ends, number, slots))
            state, number, at = self.targets[slots].astype(np.int64), number + self.outputs[slots], at + 1
        return found
