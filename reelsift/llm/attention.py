"""A small causal self-attention model of subword ids, trained and run in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A window scores this many ids, with those before them as context.
STRIDE, CONTEXT = 32, 16


@dataclass
class AttentionModel:
    """One head of causal attention over the previous ids chooses a mixture of id distributions.

    ``query``, ``key``, ``value`` and ``direct`` have a row for each id: what it looks for, how it
    is found, and what it says about the mixture from afar and as the last id. ``distance`` is
    added for each pair of places in a window. ``topics`` has for every id its probability in
    each distribution.
    """
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    direct: np.ndarray
    distance: np.ndarray
    topics: np.ndarray

    def _forward(self, before: np.ndarray, inside: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
        last = before[:, CONTEXT:]
        q, k, v = self.query.take(last, axis=0), self.key.take(before, axis=0), self.value.take(before, axis=0)
        weights = np.matmul(q, np.ascontiguousarray(k.transpose(0, 2, 1)))
        weights += self.distance
        np.exp(_limited(weights, -np.inf, 30), out=weights)
        # Most windows lie in their text from end to end.
        cut = np.flatnonzero(~inside.all(axis=1))
        weights[cut] *= inside[cut, None, :]
        # Places behind the end of a text have nothing to attend to.
        weights /= np.maximum(_row_sums(weights), 1e-20)
        mixture = np.matmul(weights, v)
        mixture += self.direct.take(last, axis=0)
        np.exp(_limited(mixture, -60, 60), out=mixture)
        mixture /= _row_sums(mixture)
        joint = self.topics.take(after, axis=0)
        joint *= mixture
        return last, q, k, v, weights, mixture, joint

    def score(self, ids: np.ndarray, edges: np.ndarray, batch: int = 256) -> np.ndarray:
        """The natural log probability of each id given those before it in its text.

        Text i has ``ids[edges[i]:edges[i + 1]]`` and ends with an id that no other place has,
        which also stands before its first. Each window scores its last ``STRIDE`` ids, so every id is
        scored once and with at least ``CONTEXT`` ids of context, if there are.
        """
        before, text, start = previous(ids, edges), *_windows(edges)
        out = np.empty(len(ids), np.float32)
        for a in range(0, len(text), batch):
            at, inside = _places(edges, text[a:a + batch], start[a:a + batch])
            joint = self._forward(before[at], inside, ids[at[:, CONTEXT:]])[-1]
            real = inside[:, CONTEXT:]
            out[at[:, CONTEXT:][real]] = np.log(_row_sums(joint)[real, 0])
        return out

    def learn(self, ids: np.ndarray, edges: np.ndarray, speeds: dict[str, np.ndarray], draw: np.random.Generator,
              batch: int = 128, rate: float = 0.1) -> None:
        """Gradient descent on every window of the texts once, laid out as for ``score``, in random order.

        ``speeds`` has the sum of squared slopes of each row of the tables in ``LEARNT``; the larger,
        the smaller the steps.
        """
        before, text, start = previous(ids, edges), *_windows(edges)
        order = draw.permutation(len(text))

        def step(name: str, rows: np.ndarray, slope: np.ndarray) -> None:
            table, speed = getattr(self, name), speeds[name]
            faster = speed.take(rows) + np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
            speed[rows] = faster
            slope *= (rate / np.sqrt(faster))[:, None]
            table[rows] = np.subtract(table.take(rows, axis=0), slope, out=slope)

        def descend(rows: np.ndarray, **slopes: np.ndarray) -> None:
            # Ids fit into 16 bits, which numpy sorts without comparing them.
            by_row = np.argsort(rows.astype(np.uint16), axis=None, kind="stable")
            found = rows.ravel()[by_row]
            heads = np.flatnonzero(np.diff(found, prepend=-1))
            found = found[heads]
            for name, slope in slopes.items():
                ordered = slope.reshape(len(by_row), -1).take(by_row, axis=0)
                # As complex numbers, two columns are added up at once.
                total = np.add.reduceat(ordered.view(np.complex64), heads).view(np.float32)
                step(name, found, total)

        for a in range(0, len(order), batch):
            some = order[a:a + batch]
            at, inside = _places(edges, text[some], start[some])
            context = before.take(at)
            last, q, k, v, weights, mixture, joint = self._forward(context, inside, ids.take(at[:, CONTEXT:]))
            joint /= _row_sums(joint)
            slope = np.subtract(mixture, joint, out=mixture)
            slope *= np.float32(1) / np.float32(len(some))
            cut = np.flatnonzero(~inside[:, CONTEXT:].all(axis=1))
            slope[cut] *= inside[cut, CONTEXT:, None]
            back = np.matmul(slope, v.transpose(0, 2, 1))
            back -= np.einsum("ijk,ijk->ij", back, weights)[:, :, None]
            back *= weights
            descend(last, direct=slope, query=np.matmul(back, k))
            descend(context, value=np.matmul(weights.transpose(0, 2, 1), slope), key=np.matmul(back.transpose(0, 2, 1), q))
            step("distance", np.arange(STRIDE), back.sum(axis=0))


# The tables that gradient descent changes.
LEARNT = ("query", "key", "value", "direct", "distance")


def _limited(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """``values``, clipped in place if any lies outside; to look for those takes less time than to clip."""
    if values.size and (values.min() < low or values.max() > high):
        np.clip(values, low, high, out=values)
    return values


def _row_sums(values: np.ndarray) -> np.ndarray:
    """The sums over the last axis, which stays with length 1; numpy multiplies faster than it adds up short rows."""
    return np.matmul(values, np.ones((values.shape[-1], 1), np.float32))


def previous(ids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The id before each place; the end of a text also stands before its first."""
    before = np.empty_like(ids)
    before[1:], filled = ids[:-1], np.diff(edges) > 0
    before[edges[:-1][filled]] = ids[edges[1:][filled] - 1]
    return before


def _windows(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of every window, and where the ids that it scores start."""
    counts = -(-np.diff(edges) // STRIDE)
    text = np.repeat(np.arange(len(counts)), counts)
    return text, edges[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))


def _places(edges: np.ndarray, text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of windows, and which of them lie in the window's text."""
    at = start[:, None] + np.arange(-CONTEXT, STRIDE)
    low, high = edges[text, None], edges[text + 1, None]
    return np.clip(at, low, high - 1), (at >= low) & (at < high)


def new_model(choice: np.ndarray, emit: np.ndarray, width: int = 8, seed: int = 5) -> AttentionModel:
    """A model that knows only how each id as the last one picks topics, and each topic the next id."""
    draw = np.random.default_rng(seed)
    query, key = (draw.normal(0, 0.1, (len(choice), width)).astype(np.float32) for _ in range(2))
    places = np.arange(STRIDE)[:, None] + CONTEXT - np.arange(CONTEXT + STRIDE)
    return AttentionModel(query, key, np.zeros_like(choice), np.log(choice), np.where(places >= 0, 0, -1e9).astype(np.float32), emit)
