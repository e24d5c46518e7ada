"""Training of the attention model on a whole corpus, by passes of all tasks over their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.attention import LEARNT, AttentionModel, new_model, previous
from reelsift.llm.common import binary, map_batches, stored

TOPICS, TOPIC_ROUNDS = 32, 15
# The tasks' models are merged after each of these parts of the texts.
PARTS = 4
_PAIRS_HELD, _PAIRS_BLOCK, _PAIRS_TASK = 1 << 20, 1 << 18, 1 << 21
# Rows of a piece of a table, tasks that add up pieces, and groups of tasks that are added up first.
_PIECE_ROWS, _ADDING_TASKS, _TASK_GROUPS = 2048, 8, 16


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sum of each one's counts."""
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in batches:
        for ids, edges in zip(*batch.columns, strict=True):
            ids, edges = np.frombuffer(ids.as_py(), np.uint16), np.frombuffer(edges.as_py(), np.int64)
            found, number = np.unique(previous(ids, edges).astype(np.int64) << 16 | ids, return_counts=True)
            keys.append(found)
            counts.append(number)
            if sum(map(len, keys)) > _PAIRS_HELD:
                found, number = _added(keys, counts)
                keys, counts = [found], [number]
                if len(found) > _PAIRS_HELD // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(number)], ["pair", "number"])
                    keys, counts = [found[:0]], [number[:0]]
    yield pa.RecordBatch.from_arrays([*map(pa.array, _added(keys, counts))], ["pair", "number"])


def _pack_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of pairs, in order of the first id and then the second."""
    held: list[pa.RecordBatch] = []

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).sort_by("pair")
        return pa.RecordBatch.from_arrays([pa.array([c.to_numpy().tobytes()], pa.binary()) for c in rows.columns], ["pairs", "numbers"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _PAIRS_BLOCK:
            yield block()
            held = []
    if held:
        yield block()


def _sums(source: DataFrame, work: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]], shapes: list[tuple[int, int]]) -> list[np.ndarray]:
    """The sums over all tasks of the tables that ``work`` makes of a task's rows.

    Tasks send only the rows that are not zero, in pieces. Each piece is added up for groups of tasks
    first and then for all, so no task gets more than a share of what the others send.
    """
    def pieces(number: int, table: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        for piece, start in enumerate(range(0, len(table), _PIECE_ROWS)):
            part = table[start:start + _PIECE_ROWS]
            rows = np.flatnonzero(part.any(axis=1))
            if len(rows):
                yield number, piece, rows.astype(np.int32), part[rows].astype(np.float32)

    def sent(found: Iterable[tuple[int, int, np.ndarray, np.ndarray]], task: int) -> Iterator[pa.RecordBatch]:
        for number, piece, rows, values in found:
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([piece], pa.int32()), pa.array([task], pa.int64()),
                                              binary([rows]), binary([values])], ["number", "piece", "task", "rows", "sums"])

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, table in enumerate(work(batches)):
            yield from sent(pieces(number, table), TaskContext.get().partitionId())

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for number, piece, _, rows, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = totals.setdefault((number, piece), np.zeros((_PIECE_ROWS, shapes[number][1])))
                total[np.frombuffer(rows, np.int32)] += np.frombuffer(sums, np.float32).reshape(-1, shapes[number][1])
        for (number, piece), total in totals.items():
            rows = np.flatnonzero(total.any(axis=1))
            yield from sent([(number, piece, rows.astype(np.int32), total[rows].astype(np.float32))], TaskContext.get().partitionId())

    schema = "number int, piece int, task long, rows binary, sums binary"
    made = map_batches(source, make, schema)
    for keys in (["number", "piece", F.col("task") % _TASK_GROUPS], ["number", "piece"]):
        # The order makes repeated runs add up alike.
        made = map_batches(made.repartition(_ADDING_TASKS, *keys).sortWithinPartitions("number", "piece", "task"), add, schema)
    out = [np.zeros(shape, np.float32) for shape in shapes]
    for row in made.collect():
        out[row.number][row.piece * _PIECE_ROWS + np.frombuffer(row.rows, np.int32)] += \
            np.frombuffer(row.sums, np.float32).reshape(-1, shapes[row.number][1])
    return out


def topics(pairs: DataFrame, common: np.ndarray, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation: each id as the last one picks topics, each topic picks the next id.

    ``pairs`` has blocks of neighbouring ids and their numbers, ``common`` the number of each id.
    """
    spark, size = pairs.sparkSession, len(common)
    common = (common + 0.05) / (common + 0.05).sum()
    choice = np.full((size, TOPICS), 1 / TOPICS, np.float32)
    emit = (common[:, None] * np.random.default_rng(seed).uniform(0.5, 1.5, (size, TOPICS))).astype(np.float32)
    for _ in range(TOPIC_ROUNDS):
        tables = spark.sparkContext.broadcast((choice, emit))

        def share_out(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
            (choice, emit), sums = tables.value, np.zeros((2, size, TOPICS))
            for batch in batches:
                for keys, numbers in zip(*batch.columns, strict=True):
                    keys, numbers = (np.frombuffer(x.as_py(), np.int64) for x in (keys, numbers))
                    first, second = keys >> 16, (keys & 0xFFFF).astype(np.uint16)
                    share = choice[first] * emit[second]
                    share *= (numbers / share.sum(axis=1))[:, None].astype(np.float32)
                    heads = np.flatnonzero(np.diff(first, prepend=-1))
                    sums[0, first[heads]] += np.add.reduceat(share, heads)
                    order = np.argsort(second, kind="stable")
                    ordered = second[order].astype(np.int64)
                    tails = np.flatnonzero(np.diff(ordered, prepend=-1))
                    sums[1, ordered[tails]] += np.add.reduceat(share[order], tails)
            return sums

        picked, emitted = _sums(pairs, share_out, [(size, TOPICS)] * 2)
        tables.destroy()
        prior = picked.sum(axis=0) / picked.sum()
        choice = ((picked + prior) / (picked.sum(axis=1, keepdims=True) + 1)).astype(np.float32)
        emit = emitted + 200 * common[:, None]
        emit = (emit / emit.sum(axis=0)).astype(np.float32)
    return choice, emit


def train(streams: DataFrame, vocabulary: int, passes: int = 1) -> AttentionModel | None:
    """Fit a model to all texts of ``streams``, blocks of texts laid out as for ``AttentionModel.score``.

    Columns: block, ids (16 bits each) and edges (64 bits each). The id distributions come from the
    counts of all neighbouring ids. Then every task follows the slopes of each window of its texts
    ``passes`` times, and the tasks' tables are merged, each row weighted by how much a task had to say on it.
    """
    spark = streams.sparkSession
    counted = stored(map_batches(streams.select("ids", "edges"), _count_pairs, "pair long, number long")
                     .groupBy("pair").agg(F.sum("number").alias("number")), "id-pairs")
    total = counted.groupBy(F.col("pair").bitwiseAND(0xFFFF).alias("id")).agg(F.sum("number").alias("number")).collect()
    if not total:
        return None
    common = np.zeros(vocabulary)
    common[[r.id for r in total]] = [r.number for r in total]
    # Few tasks with many pairs each: a task's tables are as large for few pairs.
    ranges = counted.repartitionByRange(-(-counted.count() // _PAIRS_TASK), "pair")
    model = new_model(*topics(stored(map_batches(ranges, _pack_pairs, "pairs binary, numbers binary"), "pair-blocks"), common))
    speeds = {name: np.full(len(getattr(model, name)), 1e-4, np.float32) for name in LEARNT}
    shapes = [shape for name in LEARNT for shape in (getattr(model, name).shape, (len(speeds[name]), 2))]

    for part in range(PARTS):
        state = spark.sparkContext.broadcast((model, speeds))

        def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
            model, before = state.value
            own = AttentionModel(**{name: table.copy() for name, table in vars(model).items()})
            speeds = {name: speed.copy() for name, speed in before.items()}
            for batch in batches:
                for block, ids, edges in zip(*batch.columns, strict=True):
                    ids, edges = np.frombuffer(ids.as_py(), np.uint16).astype(np.int32), np.frombuffer(edges.as_py(), np.int64)
                    draw = np.random.default_rng(block.as_py())
                    for _ in range(passes):
                        own.learn(ids, edges, speeds, draw)
            for name in LEARNT:
                gained = speeds[name] - before[name]
                yield (getattr(own, name) - getattr(model, name)) * gained[:, None]
                yield np.stack([gained * gained, gained], axis=1)

        own = streams.where(F.pmod(F.xxhash64("block"), F.lit(PARTS)) == part).select("block", "ids", "edges")
        sums = _sums(own, learn, shapes)
        state.destroy()
        for name, moved, speed in zip(LEARNT, sums[::2], sums[1::2], strict=True):
            faster, gained = speed[:, 0], np.maximum(speed[:, 1], 1e-30)
            setattr(model, name, getattr(model, name) + moved / gained[:, None])
            speeds[name] = speeds[name] + faster / gained
    return model
