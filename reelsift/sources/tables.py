"""Reading and writing review tables.

Tables are Parquet files or folders named ``<name>.parquet`` under a base folder. Writes
always replace earlier output, so rerunning a job is safe.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Explicit schema of a two-column review CSV file (review, sentiment).
REVIEW_CSV_SCHEMA = T.StructType([
    T.StructField("review", T.StringType(), True),
    T.StructField("sentiment", T.StringType(), True),
])


# Null marker for reading CSV: no text is equal to it, so only unquoted empty fields are null.
NULL_MARKER = "\u0000 no value \u0000"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def files_version(spark: SparkSession, path: str) -> str:
    """A name for the present state of a table's files, from their paths, sizes and times.

    Spark only lists the files here; it does not read them.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    row = files.agg(F.count("file").alias("files"),
                    F.sum(F.col("file").cast("decimal(38,0)")).alias("total")).first()
    return f"files-{row.files}-{row.total}"


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path`` and return the stored table.

    Reading the stored copy back cuts the lineage, so later steps and retries start from
    durable files instead of recomputing the whole plan.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write headerless (by default) CSV that reads back to the same strings.

    Quotes are escaped by doubling, fields with commas, quotes or line breaks are quoted and
    white space is kept, so such text survives the round trip. Nulls are written as unquoted
    empty fields and empty strings as quoted empty fields (``""``).
    """
    (df.write.mode("overwrite")
       .option("header", header)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False,
             line_end: str | None = None) -> DataFrame:
    """Read CSV written by :func:`write_csv`, or any RFC 4180 CSV, with an explicit schema.

    For files of :func:`write_csv` pass ``line_end="\\n"``. By default each file's line end is taken
    from its first line break, which in such a file may be a carriage return inside a text.

    An unquoted empty field reads as null and a quoted empty field as the empty string: the
    null marker is set to a text that does not occur, so only the parser's own empty-unquoted case
    maps to null. Multi-line quoted fields make a file
    unsplittable; each written part file is still read by its own task.
    """
    reader = spark.read.option("lineSep", line_end) if line_end else spark.read
    return (reader
            .schema(schema)
            .option("header", header)
            .option("nullValue", NULL_MARKER)
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a review CSV with a ``review,sentiment`` header into two nullable strings."""
    return read_csv(spark, path, REVIEW_CSV_SCHEMA, header=True)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as a session view and return ``SELECT *`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(f"SELECT * FROM `{name}`")
