"""Approximate word statistics with bounded error.

* Distinct words: HyperLogLog++ (``approx_count_distinct``) with a chosen relative
  standard error.
* Frequent words: a mergeable frequent-items sketch (``approx_top_k``). A sketch with m
  counters has estimates within 3.5 * N / m of the exact count for N words in all.
* Quantiles: ``percentile_approx`` (Greenwald-Khanna) with rank error 1 / accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01,
                    name: str = "estimate") -> DataFrame:
    return df.agg(F.approx_count_distinct(col, rsd).cast("long").alias(name))


def heavy_hitters(items: DataFrame, col: str, eps: float) -> DataFrame:
    """(item, count_estimate) for items that may be frequent; each estimate is within eps*N."""
    # Three quarters of a sketch's counters are in use.
    tracked = math.ceil(0.75 * 3.5 / eps)
    rows = items.select(F.col(col).alias("item")).filter(F.col("item").isNotNull())
    return (rows.agg(F.expr(f"approx_top_k(item, {tracked}, {tracked})").alias("top"))
            .select(F.inline("top").alias(col, "count_estimate")))
