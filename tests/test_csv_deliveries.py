"""CSV delivery parsing against a plain character-by-character reader."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from csv_plain_reader import parse_body
from reelsift.sources.csv_deliveries import parse_deliveries

T0 = dt.datetime(2026, 7, 1)


def _files(spark, bodies):
    rows = [(fid, f"f{fid}.csv", body, len(body.encode()), T0 + dt.timedelta(hours=h))
            for fid, body, h in bodies]
    return spark.createDataFrame(
        rows, "file_id long, file_name string, body string, n_bytes long, loaded_at timestamp")


def _expected(bodies):
    first = {}
    for fid, body, h in bodies:
        if fid not in first or h < first[fid][0]:
            first[fid] = (h, body)
    good, bad = [], []
    for fid, (_, body) in first.items():
        for no, vals, reason, raw in parse_body(body):
            if reason:
                bad.append((fid, no, reason, raw))
            else:
                good.append((fid, no, vals[0], vals[1]))
    return sorted(good), sorted(bad)


def test_made_up_files(spark):
    # Made-up CSV deliveries with the awkward cases a real delivery can contain.
    bodies = [
        (1, 'review,sentiment\n"I saw ""Up"", twice\nok",positive\nplain text,negative\n', 0),
        (2, '﻿Review,Sentiment\r\n"a, b",pos\r\n\r\n,negative\r\n"",\r\nx,y,z\r\n', 0),
        (3, 'review,sentiment\nonly one field\n"open quote,positive\nnever closed\n', 0),
        (4, 'review,sentiment\n"late copy",positive\n', 5),
        (4, 'review,sentiment\n"first copy",negative\n', 1),
        (5, 'review,sentiment', 0),
        (6, 'review,sentiment\n  padded  ,  positive \n"q""",neutral', 0),
    ]
    good, bad = parse_deliveries(_files(spark, bodies))
    got_good = sorted(tuple(r) for r in good.collect())
    got_bad = sorted(tuple(r) for r in bad.collect())
    exp_good, exp_bad = _expected(bodies)
    assert got_good == exp_good
    assert got_bad == exp_bad
    assert (1, 1, 'I saw "Up", twice\nok', "positive") in got_good
    assert (2, 2, None, "negative") in got_good
    assert (2, 3, "", None) in got_good
    assert (4, 1, "first copy", "negative") in got_good
    assert (2, 4, "field_count", "x,y,z") in got_bad
    assert (3, 2, "unterminated_quote", '"open quote,positive\nnever closed') in got_bad


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_delivered_files(spark, data_root, scale):
    path = os.path.join(data_root, scale, "review_csv_files.parquet")
    good, bad = parse_deliveries(spark.read.parquet(path))
    rows = duckdb.connect().execute(
        f"SELECT file_id, body, loaded_at FROM read_parquet('{path}')").fetchall()
    order = {}
    for fid, body, ts in rows:
        order.setdefault(fid, []).append((ts, body))
    bodies = [(fid, min(v)[1], 0) for fid, v in order.items()]
    exp_good, exp_bad = _expected(bodies)
    assert sorted(tuple(r) for r in good.collect()) == exp_good
    assert sorted(tuple(r) for r in bad.collect()) == exp_bad
    n_records = sum(1 for fid, body, _ in bodies for _ in parse_body(body))
    assert len(exp_good) + len(exp_bad) == n_records
