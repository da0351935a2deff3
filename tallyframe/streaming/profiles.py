"""Incremental versions of five blocks, as Structured Streaming queries over appended files.

Each reads a folder that new Parquet files are appended to (``maxFilesPerTrigger`` bounds each
micro-batch), keeps per-key aggregation state in the checkpoint, and publishes the changed keys of
every batch through an ``UpsertLog``. Late rows for old months or instalments are ordinary rows
here: the aggregates do not depend on event time, so no watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators.aggregate import spec_columns
from tallyframe.plans import history, previous
from tallyframe.plans.history import INSTALLMENTS_SPEC, lateness
from tallyframe.sources.raw import apply_declared_types
from tallyframe.sources.schemas import (
    BUREAU_BALANCE, CREDIT_CARD_BALANCE, INSTALLMENTS_PAYMENTS, POS_CASH_BALANCE, PREVIOUS_APPLICATION,
)
from tallyframe.streaming.upsert import UpsertLog

LOAN = "SK_ID_BUREAU"
KEY = "SK_ID_CURR"


def declared_schema(declared: dict[str, str]) -> str:
    """The declared columns as a DDL schema string."""
    return ", ".join(f"`{c}` {t}" for c, t in declared.items())


def _source(spark: SparkSession, source_dir: str, declared: dict[str, str], files_per_batch: int) -> DataFrame:
    stream = (spark.readStream.schema(declared_schema(declared))
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    return apply_declared_types(stream, declared)


def _start(agg: DataFrame, log: UpsertLog, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").foreachBatch(log.write_batch)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- monthly bureau profile

PROFILE_COLUMNS = ["avg_buro_MONTHS_BALANCE", "avg_buro_buro_count"]


def start_balance_profile(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Start the per-loan monthly profile over ``bureau_balance`` files appended to ``source_dir``."""
    rows = _source(spark, source_dir, BUREAU_BALANCE, files_per_batch)
    agg = rows.groupBy(LOAN).agg(
        F.avg("MONTHS_BALANCE").cast("double").alias("avg_buro_MONTHS_BALANCE"),
        F.count("MONTHS_BALANCE").cast("double").alias("avg_buro_buro_count"),
    )
    return _start(agg, UpsertLog(f"{work_dir}/result", [LOAN]), f"{work_dir}/checkpoint", available_now,
                  "balance_profile")


def current_balance_profile(spark: SparkSession, work_dir: str) -> DataFrame:
    return UpsertLog(f"{work_dir}/result", [LOAN]).current(spark, PROFILE_COLUMNS)


# ---------------------------------------------------------------- instalment repayment block

def installment_names(spec=INSTALLMENTS_SPEC) -> list[str]:
    return [f"INSTAL_{c}_{f.upper()}" for c, fns in spec.items() for f in fns] + ["INSTAL_COUNT"]


def _streaming_spec_columns(spec) -> list:
    """The block's aggregates in a form streaming state supports: a distinct count keeps the set of
    values seen (small per applicant) and is sized at output."""
    cols = []
    for column, fns in spec.items():
        for fn in fns:
            name = f"INSTAL_{column}_{fn.upper()}"
            if fn == "nunique":
                cols.append(F.collect_set(column).alias(f"__set_{name}"))
            else:
                cols.extend(spec_columns({column: [fn]}, "INSTAL_"))
    return cols + [F.count(F.lit(1)).alias("INSTAL_COUNT")]


def start_installments_block(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1,
                             available_now: bool = True, spec=INSTALLMENTS_SPEC) -> StreamingQuery:
    """Start the repayment block over ``installments_payments`` files appended to ``source_dir``.

    Every applicant with payments is kept; ``current_installments_block`` picks those of the spine.
    """
    rows = lateness(_source(spark, source_dir, INSTALLMENTS_PAYMENTS, files_per_batch))
    agg = rows.groupBy(KEY).agg(*_streaming_spec_columns(spec))
    sets = [c for c in agg.columns if c.startswith("__set_")]
    agg = agg.select(*[c for c in agg.columns if c not in sets],
                     *[F.size(c).cast("bigint").alias(c[len("__set_"):]) for c in sets])
    return _start(agg, UpsertLog(f"{work_dir}/result", [KEY]), f"{work_dir}/checkpoint", available_now,
                  "installments_block")


def current_installments_block(spark: SparkSession, work_dir: str, spine: DataFrame,
                               spec=INSTALLMENTS_SPEC) -> DataFrame:
    """The spine with the newest repayment features; applicants without rows get NULL."""
    names = installment_names(spec)
    latest = UpsertLog(f"{work_dir}/result", [KEY]).current(spark, names)
    return spine.select(KEY, "split").join(latest, KEY, "left")


# ---------------------------------------------------------------- monthly loans, cards and earlier applications

def _start_by_applicant(features: DataFrame, work_dir: str, available_now: bool, name: str) -> StreamingQuery:
    return _start(features, UpsertLog(f"{work_dir}/result", [KEY]), f"{work_dir}/checkpoint", available_now, name)


def _current_by_applicant(spark: SparkSession, work_dir: str) -> DataFrame:
    return UpsertLog(f"{work_dir}/result", [KEY]).current(spark)


def start_pos_cash_block(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Start the month range, length and days past due over ``pos_cash_balance`` files appended to ``source_dir``."""
    features, _ = history.pos_cash_aggregates(_source(spark, source_dir, POS_CASH_BALANCE, files_per_batch))
    return _start_by_applicant(features, work_dir, available_now, "pos_cash_block")


def current_pos_cash_block(spark: SparkSession, work_dir: str, spine: DataFrame) -> DataFrame:
    """The spine with the newest features of monthly loans; applicants without rows get NULL."""
    return spine.select(KEY, "split").join(_current_by_applicant(spark, work_dir), KEY, "left")


def start_credit_card_block(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1,
                            available_now: bool = True) -> StreamingQuery:
    """Start the five statistics of every numeric card column over ``credit_card_balance`` files appended to ``source_dir``."""
    features = history.card_statistics(_source(spark, source_dir, CREDIT_CARD_BALANCE, files_per_batch))
    return _start_by_applicant(features, work_dir, available_now, "credit_card_block")


def current_credit_card_block(spark: SparkSession, work_dir: str, spine: DataFrame) -> DataFrame:
    """The newest card statistics, one row per spine applicant and column."""
    columns = history.card_numeric_columns(spark.createDataFrame([], declared_schema(CREDIT_CARD_BALANCE)))
    return history.card_statistics_by_column(spine.select(KEY, "split"), _current_by_applicant(spark, work_dir), columns)


def start_previous_application_block(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1,
                                     available_now: bool = True) -> StreamingQuery:
    """Start the features of earlier applications over ``previous_application`` files appended to ``source_dir``."""
    features = previous.segment_features(_source(spark, source_dir, PREVIOUS_APPLICATION, files_per_batch))
    return _start_by_applicant(features, work_dir, available_now, "previous_application_block")


def current_previous_application_block(spark: SparkSession, work_dir: str, spine: DataFrame) -> DataFrame:
    """The newest features of earlier applications, one row per spine applicant and segment."""
    return previous.by_segment(spine.select(KEY, "split"), _current_by_applicant(spark, work_dir))
