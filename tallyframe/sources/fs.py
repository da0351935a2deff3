"""Where jobs keep their intermediate tables, and small file-system checks.

Intermediate tables live under the shared folder the cluster names in ``spark.checkpoint.dir``.
Where a session has none (a laptop or a test), the session's warehouse folder is used instead and
registered as the checkpoint folder, so ``DataFrame.checkpoint()`` works there too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tallyframe_work"
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job; nothing else writes there."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    p, fs = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed: its ``_SUCCESS`` marker exists."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the names, sizes and modification times of the files under ``paths``.

    Only file metadata is read (the binary-file source with the ``content`` column pruned), and it is
    folded into one row by an order-independent aggregate, so no file listing reaches the driver.
    """
    import hashlib

    from pyspark.sql import functions as F

    row = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
        .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("h").alias("total"),
             F.sum(F.col("h") * F.col("h") % F.lit(1_000_000_007)).alias("squares"))
        .first()
    )
    return hashlib.sha1(f"{row.files}|{row.total}|{row.squares}".encode()).hexdigest()[:16]
