"""Session helpers: a tuned session for command-line runs and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

# Session setting that names the root folder for stored result tables and models.
OUTPUT_DIR_CONF = "spark.reelsift.outputDir"


def build_session(master: str | None = None, app_name: str = "reelsift",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC time; the caller owns its lifetime."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the Python workers, once for each Spark context.

    The workers may not share the path from which the driver imports it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_reelsift_shipped", False):
        return
    home = os.path.dirname(os.path.abspath(__file__))
    # The context serves the file from here as long as it lives, and removes the folder.
    archive = os.path.join(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()),
                           "reelsift-package.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for at, _, names in os.walk(home):
            for name in sorted(names):
                if not name.endswith(".pyc"):
                    path = os.path.join(at, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(home)))
    sc.addPyFile(archive)
    sc._reelsift_shipped = True


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode (tests, a laptop), a
    fresh temporary folder is used instead; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        existing = sc.getCheckpointDir()
        if existing:
            return os.path.dirname(existing.rstrip("/"))
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="reelsift-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Root folder for stored tables: ``spark.reelsift.outputDir`` or a checkpoint subfolder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    root = os.path.join(checkpoint_root(spark), "reelsift-output")
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_root(spark), *parts)


def dataset_key(base_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    name = os.path.basename(os.path.normpath(base_dir)) or "data"
    digest = hashlib.sha1(os.path.normpath(base_dir).encode()).hexdigest()[:8]
    return f"{name}-{digest}"


def dataset_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Output location for results computed from the tables in ``base_dir``."""
    return output_path(spark, dataset_key(base_dir), *parts)
