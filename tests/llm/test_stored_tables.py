"""Stored intermediate tables of the corpus operators."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelsift.llm.common import stored


def test_large_rows_are_written_in_small_row_groups(spark):
    # 40 rows of 2 MB that do not compress well.
    noise = F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(1 << 15)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)))
    table = stored(spark.range(0, 40, 1, 1).select("id", noise.alias("text")), "large-rows")
    files = [pq.ParquetFile(f.removeprefix("file:")) for f in table.inputFiles()]
    sizes = [f.metadata.row_group(g).total_byte_size for f in files for g in range(f.num_row_groups)]
    assert sum(sizes) > 80_000_000 and max(sizes) < 40_000_000
    assert table.agg(F.count_distinct("text"), F.min(F.length("text"))).first()[:] == (40, 64 << 15)
