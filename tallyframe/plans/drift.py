"""Are the applicants to be scored like those the model learned from? A comparison of every raw column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import qcol, sentinel_to_null
from tallyframe.operators.drift import largest_share_gap, share_difference
from tallyframe.operators.encode import string_columns
from tallyframe.plans.application import NO_DATE
from tallyframe.plans.bureau import LOAN
from tallyframe.plans.reshape import explode_rows, text
from tallyframe.plans.spine import KEY, applications
from tallyframe.sources.fs import shared_root
from tallyframe.sources.raw import read_table

PARTS = ("train", "test")
HISTORY = ("bureau", "previous_application", "pos_cash_balance", "installments_payments", "credit_card_balance")


def split_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Each raw table's rows with the ``split`` of their applicant; rows without an applicant are left out."""
    applicants = applications(spark, root)
    owners = applicants.select(KEY, "split")
    tables = {"application": applicants.drop("TARGET")}
    tables |= {name: read_table(spark, root, name).join(owners, KEY) for name in HISTORY}
    loans = tables["bureau"].select(LOAN, "split")
    return tables | {"bureau_balance": read_table(spark, root, "bureau_balance").join(loans, LOAN)}


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of either split by ``table``, ``column`` and value, which is in ``number`` or ``text``; null if missing.

    Values are counted before they are shuffled, so repeated ones cost little.
    """
    counts = None
    for name, df in tables.items():
        texts = string_columns(df)
        rows = []
        for c in df.columns:
            if c == "split" or c.startswith("SK_ID_"):
                continue
            number = sentinel_to_null(c, NO_DATE) if c.startswith("DAYS_") else qcol(c)
            rows.append([text(c).alias("column"), (F.lit(None) if c in texts else number).cast("double").alias("number"),
                         (qcol(c) if c in texts else F.lit(None)).cast("string").alias("text")])
        found = explode_rows(df, ["split"], rows).groupBy("column", "number", "text").agg(
            *(F.count_if(F.col("split") == p).alias(p) for p in PARTS)).withColumn("table", F.lit(name))
        counts = found if counts is None else counts.unionByName(found)
    return counts


def drift_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: the share of missing values in either split, and the ``distance`` of the others.

    The distance lies between 0 (alike) and 1 (no value in common). For numbers it is the largest gap between the two
    cumulative shares; for text, half the sum of all differences between the values' shares.
    """
    spark, keys = next(iter(tables.values())).sparkSession, ["table", "column"]
    shared_root(spark)
    counts = value_counts(tables).checkpoint()
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    missing = counts.groupBy(*keys).agg(*(F.try_divide(F.sum(F.when(present, 0).otherwise(F.col(p))), F.sum(p)).alias(f"{p}_missing") for p in PARTS))
    distances = largest_share_gap(counts.filter("number is not null"), keys, "number", PARTS).unionByName(
        share_difference(counts.filter("text is not null"), keys, PARTS))
    columns = spark.createDataFrame([(name, c) for name, df in tables.items() for c in df.columns if c != "split" and not c.startswith("SK_ID_")],
                                    "table string, column string")
    return columns.join(missing, keys, "left").join(distances, keys, "left")


def input_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Compare labelled and unlabelled applicants in every column of every raw table."""
    return drift_report(split_tables(spark, root))
