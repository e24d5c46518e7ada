"""Parse raw CSV deliveries (one file body per row) into review rows and a quarantine table.

CSV rules: records end at LF or CRLF outside quotes; fields are separated by commas; a
field that starts with a double quote runs to the matching quote and may hold commas and
line breaks, with a doubled quote standing for one quote. A leading byte-order mark is
ignored, the first record is the header and blank lines yield nothing. Records are numbered
from 1 after the header. A record with exactly two fields becomes a row (an unquoted empty
field is null, a quoted empty field is ''); any other field count, or a quoted field left
open until the end of the body, sends the record to quarantine with its raw text.

The parsing is regular expressions evaluated in the JVM, one file per row, so files are
the unit of parallelism. Quantifiers are possessive, so a long quoted review neither
backtracks nor recurses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A quoted field (closed or left open until the end), then anything up to a comma or LF;
# or an unquoted field up to a comma or LF.
_QUOTED = r'"(?:[^"]++|"")*+"?'
FIELD_IN_BODY = r'(?:' + _QUOTED + r'[^,\n]*+|[^,\n]*+)'
RECORD = FIELD_IN_BODY + r'(?:,' + FIELD_IN_BODY + r')*+'
# Within one record, quoted fields may still hold line breaks; unquoted ones cannot.
FIELD_IN_RECORD = r',(' + _QUOTED + r'[^,]*+|[^,]*+)'
CLOSED_FIELD = r'^"((?:[^"]++|"")*+)"'
LINE_END = r'(?:\r?\n|\r)\z'


def first_deliveries(files: DataFrame) -> DataFrame:
    """One row per file_id: the delivery with the earliest loaded_at."""
    return (files.groupBy("file_id")
            .agg(F.min(F.struct("loaded_at", "body", "file_name")).alias("f"))
            .select("file_id", "f.file_name", "f.body", "f.loaded_at"))


def records(files: DataFrame) -> DataFrame:
    """(file_id, record_no, raw, fields) for every non-blank record after the header."""
    body = F.regexp_replace("body", "^\ufeff", "")
    raw_records = F.transform(F.regexp_extract_all(body, F.lit(RECORD), 0),
                              lambda r: F.regexp_replace(r, LINE_END, ""))
    non_blank = F.filter(raw_records, lambda r: r != "")
    data = F.slice(non_blank, 2, F.greatest(F.size(non_blank) - 1, F.lit(0)))
    # posexplode_outer plus a filter: a plain posexplode would make Spark evaluate the
    # record split a second time for an inferred size filter.
    out = (files.select("file_id", F.posexplode_outer(data).alias("pos", "raw"))
           .filter(F.col("raw").isNotNull()))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("raw")), F.lit(FIELD_IN_RECORD), 1)
    return out.select("file_id", (F.col("pos") + 1).cast("int").alias("record_no"), "raw",
                      fields.alias("fields"))


def _is_open(field: Column) -> Column:
    return field.startswith('"') & ~field.rlike(CLOSED_FIELD)


def _value(field: Column) -> Column:
    quoted = F.regexp_replace(F.regexp_extract(field, CLOSED_FIELD, 1), '""', '"')
    return (F.when(field.startswith('"'), quoted)
            .when(field == "", F.lit(None).cast("string"))
            .otherwise(field))


def classify_records(recs: DataFrame) -> DataFrame:
    """Add ``reason``: null for a good record, else 'unterminated_quote' or 'field_count'."""
    any_open = F.exists("fields", _is_open)
    reason = (F.when(any_open, "unterminated_quote")
              .when(F.size("fields") != 2, "field_count"))
    return recs.withColumn("reason", reason)


def delivery_records(files: DataFrame) -> DataFrame:
    """Every record of the first delivery of each file, with its fields and ``reason``."""
    return classify_records(records(first_deliveries(files)))


def split_records(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected): typed review rows and the quarantined records."""
    good = recs.filter(F.col("reason").isNull()).select(
        "file_id", "record_no",
        _value(F.col("fields")[0]).alias("review"),
        _value(F.col("fields")[1]).alias("sentiment"))
    bad = recs.filter(F.col("reason").isNotNull()).select("file_id", "record_no", "reason", "raw")
    return good, bad


def parse_deliveries(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of raw deliveries; to use both, store the records in between."""
    return split_records(delivery_records(files))
