"""The applicant spine: labelled and unlabelled applicants in one keyed table with a ``split`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.columns import exclude_value
from tallyframe.operators.tables import union_splits
from tallyframe.sources.raw import read_table

KEY = "SK_ID_CURR"


def applications(spark: SparkSession, root: str) -> DataFrame:
    """Both application tables, typed, with ``split`` ('train' or 'test'); unknown-gender rows dropped.

    Only the exact value ``'XNA'`` is dropped: NULL, ``'xna'`` and ``' XNA'`` are kept.
    """
    train = read_table(spark, root, "application_train")
    test = read_table(spark, root, "application_test")
    both = union_splits(train, test)
    return exclude_value(both, "CODE_GENDER", "XNA")


def spine(spark: SparkSession, root: str) -> DataFrame:
    """``SK_ID_CURR``, ``split`` of every applicant kept by ``applications``."""
    return applications(spark, root).select(KEY, "split")


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """The labelled part of the spine: ``SK_ID_CURR``, ``TARGET``."""
    train = read_table(spark, root, "application_train")
    return exclude_value(train, "CODE_GENDER", "XNA").select(KEY, "TARGET")


def applicant_spine(spark: SparkSession, root: str) -> DataFrame:
    """Spine with the label: ``SK_ID_CURR``, ``split``, ``TARGET`` (NULL for test rows)."""
    return applications(spark, root).select(KEY, "split", F.col("TARGET").cast("int").alias("TARGET"))


def store_spine(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the spine partitioned by ``split`` and return the stored table."""
    applicant_spine(spark, root).write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.parquet(out).select(KEY, "split", "TARGET")


def stored_applicant_spine(spark: SparkSession, root: str) -> DataFrame:
    """The spine with its label, written partitioned by ``split`` to a fresh folder and read back."""
    from tallyframe.sources.fs import new_run_dir

    return store_spine(spark, root, new_run_dir(spark, "applicant_spine"))
