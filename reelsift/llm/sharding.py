"""Shards of equal size from a k-d tree over the metadata of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.common import stored

# Bits of the search keys that one pass over the rows settles.
_DIGIT, _KEY_BITS = 12, 60
_COORDINATE_BITS = 20
_TIE_BITS = _KEY_BITS - _COORDINATE_BITS
# A cut may miss its weight by this share of a shard; otherwise the group of equal rows at the cut is
# put on one side and the others are cut anew.
TOLERANCE = 0.005
# Where long rows lie close together one is always at the cut, so it is moved this often at most.
_RECUTS = 2
# Rows that are numbered together in one task.
NUMBERED_ROWS = 100_000


def _by_cell(values: dict[int, int]) -> Column:
    """The value of the row's cell, null for other cells."""
    return F.create_map(*(F.lit(x).cast("long") for pair in values.items() for x in pair))[F.col("cell")]


def _group() -> Column:
    """A name for the rows of a cell that have the same key."""
    return F.concat_ws(" ", "cell", "key")


def _select(rows: DataFrame, wanted: dict[int, float]) -> dict[int, tuple[int, float, float]]:
    """For each cell in ``wanted`` the key at which the sizes sum up to that weight.

    ``rows`` has cell, key and size. Returns the key, the weight of all smaller keys and the
    weight of the key itself. The keys are searched digit by digit: each pass sums sizes for the
    4096 values of the next digit below the digits already found.
    """
    found = {cell: (0, 0.0, 0.0) for cell in wanted}
    for shift in range(_KEY_BITS - _DIGIT, -1, -_DIGIT):
        prefix = _by_cell({cell: key >> (shift + _DIGIT) for cell, (key, _, _) in found.items()})
        digit = F.shiftright("key", shift).bitwiseAND(F.lit((1 << _DIGIT) - 1)).alias("digit")
        sums: dict[int, list[tuple[int, int]]] = {}
        for r in (rows.where(F.shiftright("key", shift + _DIGIT) == prefix)
                  .groupBy("cell", digit).agg(F.sum("size").alias("size")).collect()):
            sums.setdefault(r.cell, []).append((r.digit, r["size"]))
        for cell, weight in wanted.items():
            key, before, _ = found[cell]
            own = sorted(sums.get(cell, []))
            for value, size in own:
                if before + size > weight or value == own[-1][0]:
                    found[cell] = key | (value << shift), before, size
                    break
                before += size
    return found


def kd_shards(rows: DataFrame, dimensions: list[str], size: str, tie: str, shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """Add ``shard``, from 0, so that all shards have nearly the same summed ``size``.

    The tree starts from one cell and halves it at the weighted median of its widest
    dimension until the cells have ``target_bytes`` (or there are ``shards`` of them). A
    dimension's width is its range in the cell against that of all rows. ``dimensions`` are
    numbers; null counts as the smallest. Rows with the same dimensions and the same ``tie`` (a
    hash, such as that of the text) stay together unless their group is larger than a shard. Keep the columns of ``rows`` few: they are stored anew for each level of the tree
    and read about ten times there. Only sums for at most 4096 values a cell reach the driver.
    """
    ranges = rows.agg(*(f(F.col(d).cast("double")).alias(f"{n}_{i}") for i, d in enumerate(dimensions)
                        for n, f in (("low", F.min), ("high", F.max))),
                      F.coalesce(F.sum(size), F.lit(0)).alias("total")).first()
    if shards is None:
        shards = max(1, round(ranges.total / target_bytes))
    keys = {}
    for i, d in enumerate(dimensions):
        low, high = ranges[f"low_{i}"] or 0.0, ranges[f"high_{i}"] or 0.0
        scaled = F.coalesce((F.col(d).cast("double") - low) / ((high - low) or 1.0), F.lit(0.0))
        # The dimension's value, then bits of the tie hash.
        keys[f"key_{i}"] = (F.shiftleft((scaled * ((1 << _COORDINATE_BITS) - 1)).cast("long"), _TIE_BITS)
                            + F.shiftrightunsigned(F.col(tie), 64 - _TIE_BITS))
    columns = [F.col(f"`{c}`") for c in rows.columns if c != "shard"]
    cells = stored(rows.select(
        F.struct(*columns).alias("row"), F.col(size).alias("size"), F.lit(0).cast("long").alias("cell"),
        F.shiftrightunsigned(F.xxhash64(*columns), 64 - _KEY_BITS).alias("own"),
        *(k.alias(n) for n, k in keys.items())), "cells")
    # The cells still to be halved: the number of shards each becomes, by that of its first one.
    leaves = {0: shards}
    while leaves := {cell: n for cell, n in leaves.items() if n > 1}:
        stats = {r.cell: r for r in cells.where(F.col("cell").isin(list(leaves))).groupBy("cell").agg(
            F.sum("size").alias("total"), *(f(F.shiftright(k, _TIE_BITS)).alias(f"{n}_{k}")
                                            for k in keys for n, f in (("low", F.min), ("high", F.max)))).collect()}
        if not stats:
            break
        widest = {cell: max(range(len(keys)), key=lambda i: r[f"high_key_{i}"] - r[f"low_key_{i}"])
                  for cell, r in stats.items()}
        wanted = {cell: r.total * (leaves[cell] // 2) / leaves[cell] for cell, r in stats.items()}
        keyed = cells.withColumn("key", F.array(*keys)[_by_cell(widest)])
        cuts, ties, crowded, whole = {}, {}, {}, {}
        todo, rest = dict(wanted), keyed.select("cell", "key", "size")
        room = {cell: r.total - wanted[cell] for cell, r in stats.items()}
        for recuts in range(_RECUTS, -1, -1):
            again = {}
            for cell, (key, before, here) in _select(rest, todo).items():
                # Rows below the cut stay; of those at the cut, the ones below the tie do.
                cuts[cell], missing = key, todo[cell] - before
                ties[cell] = 0 if missing < here / 2 else 1 << _KEY_BITS
                if min(missing, here - missing) <= TOLERANCE * stats[cell].total / leaves[cell]:
                    continue
                if not recuts and here <= max(todo[cell], room[cell]):
                    continue
                if here <= todo[cell]:
                    whole[f"{cell} {key}"], again[cell] = False, todo[cell] - here
                elif here <= room[cell]:
                    whole[f"{cell} {key}"], again[cell] = True, todo[cell]
                    room[cell] -= here
                else:
                    crowded[cell] = missing
            todo = again
            if not todo:
                break
            rest = keyed.select("cell", "key", "size").where(~_group().isin(list(whole)))
        if crowded:
            at_cut = keyed.where(F.col("key") == _by_cell({c: cuts[c] for c in crowded}))
            inside = _select(at_cut.select("cell", F.col("own").alias("key"), "size"), crowded)
            ties |= {cell: key for cell, (key, _, _) in inside.items()}
        cut = _by_cell(cuts)
        right = (F.col("key") > cut) | ((F.col("key") == cut) & (F.col("own") >= _by_cell(ties)))
        if whole:
            sides = F.create_map(*(F.lit(x) for pair in whole.items() for x in pair))
            right = F.coalesce(sides[_group()], right)
        cells = stored(keyed.withColumn("cell", F.when(right, F.col("cell") + _by_cell(
            {c: leaves[c] // 2 for c in stats})).otherwise(F.col("cell"))).drop("key"), "cells")
        leaves = {c + first: n for c in stats for first, n in (
            (0, leaves[c] // 2), (leaves[c] // 2, leaves[c] - leaves[c] // 2))}
    return cells.select("row.*", F.col("cell").cast("int").alias("shard"))


def number_rows(rows: DataFrame, group: str, order: str, number: str) -> DataFrame:
    """Add ``number``, from 0 without gaps in each ``group``.

    Rows are dealt into buckets by the hash of ``order`` and numbered there; the sizes of the
    buckets give where each one starts. No task sees a whole group. ``rows`` is read twice.
    """
    buckets = max(1, -(-rows.count() // NUMBERED_ROWS)) * 8
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))
    before = F.expr(f"coalesce(sum(n) over (partition by `{group}` order by _bucket "
                    "rows between unbounded preceding and 1 preceding), 0)")
    starts = dealt.groupBy(group, "_bucket").agg(F.count("*").alias("n")).select(group, "_bucket", before.alias("_start"))
    place = F.expr(f"row_number() over (partition by `{group}`, _bucket order by `{order}`)")
    return (dealt.withColumn("_place", place).join(starts, [group, "_bucket"])
            .withColumn(number, (F.col("_start") + F.col("_place") - 1).cast("long"))
            .drop("_bucket", "_place", "_start"))


def document_shards(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard of ``shards`` with nearly equal bytes, and its slot there.

    The tree splits by length in bytes, bytes a character and spaces a byte. All follow from the text,
    so equal texts share a shard. A null text is an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text)
    rows = stored(spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", (size + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.log2(size + 1.0).alias("log_size"),
        (size / F.greatest(F.length(text), F.lit(1))).alias("density"),
        ((size - F.octet_length(F.replace(text, F.lit(" ")))) / F.greatest(size, F.lit(1))).alias("spacing")), "shard-metadata")
    placed = stored(kd_shards(rows, ["log_size", "density", "spacing"], "size", "text_hash", shards)
                    .select("doc_id", "size", "text_crc32", "shard"), "shard-places")
    return number_rows(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
