"""Sources and sinks: CSV round trip, Parquet round trip, SQL view."""

from __future__ import annotations

import os

from reelsift.sources import tables


def test_review_csv_round_trip(spark, tmp_out):
    # Made-up reviews with quotes, commas, line breaks, padding, empties and nulls.
    rows = [('I saw "Up", twice\nok', "positive"), ("  padded  ", " negative"),
            ("", None), (None, "positive"), ("a,b\r\nc", "")]
    df = spark.createDataFrame(rows, tables.REVIEW_CSV_SCHEMA)
    path = os.path.join(tmp_out, "reviews_csv")
    tables.write_csv(df, path, header=True)
    back = tables.read_reviews_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_carriage_returns_do_not_end_records(spark, tmp_out):
    # Made-up reviews; the first line break of the file is a carriage return inside a text.
    rows = [("one\rtwo", "positive"), ("\r", None), ("three\n\rfour", "a\r"), ("\u0000", "five"), *((f"six {i}", "b") for i in range(50))]
    path = os.path.join(tmp_out, "reviews_csv")
    tables.write_csv(spark.createDataFrame(rows, tables.REVIEW_CSV_SCHEMA).coalesce(1), path)
    back = tables.read_csv(spark, path, tables.REVIEW_CSV_SCHEMA, line_end="\n")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_parquet_and_view(spark, tmp_out):
    df = spark.createDataFrame([(1, "x"), (2, None)], "review_id long, review string")
    stored = tables.write_and_reload(df, os.path.join(tmp_out, "t"))
    assert sorted(map(tuple, stored.collect()), key=repr) == [(1, "x"), (2, None)]
    viewed = tables.register_view(stored, "made_up_reviews")
    assert spark.sql("SELECT count(*) FROM made_up_reviews").first()[0] == 2
    assert viewed.schema == stored.schema
