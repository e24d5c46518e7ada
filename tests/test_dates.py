"""UTC calendar helpers ignore the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelsift.functions.dates import utc_date, utc_month


def test_utc_date_in_another_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1,)], "x int").select(
            F.timestamp_micros(F.lit(1_706_745_600_000_000 + 3_600_000_000)).alias("ts"))
        row = df.select(utc_date("ts").alias("d"), utc_month("ts").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # 2024-02-01 01:00 UTC is still 31 January in Los Angeles.
    assert row.d == dt.date(2024, 2, 1) and row.m == dt.date(2024, 2, 1)
