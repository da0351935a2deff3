"""The seven applicant feature blocks, their store, and the wide model-ready matrix.

Blocks are keyed by ``SK_ID_CURR`` with ``split``, one row per spine applicant. The store folder is
derived from the session's shared folder, a fingerprint of the input files and a digest of the code that
defines the blocks, so neither a changed input nor a changed definition reuses old blocks.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe import functions
from tallyframe.functions import columns as column_functions
from tallyframe.functions import qcol
from tallyframe.operators import aggregate, columns, encode, models, ranks
from tallyframe.operators.tables import assemble_blocks
from tallyframe.plans import application as app
from tallyframe.plans import bureau, history, previous
from tallyframe.plans import spine as applicants
from tallyframe.plans.spine import KEY, spine
from tallyframe.sources.fs import fingerprint, shared_root
from tallyframe.sources.raw import read_table, table_path
from tallyframe.sources.schemas import RAW_TABLES
from tallyframe.sources.store import block_read, block_refresh, stale_inputs

BLOCK_NAMES = ("application", "peer_ratio", "bureau", "previous_application", "pos_cash", "installments",
               "credit_card")

_APPLICANTS = ("application_train", "application_test")
# The raw tables from which each block is built.
BLOCK_INPUTS = {
    "application": _APPLICANTS, "peer_ratio": _APPLICANTS, "bureau": (*_APPLICANTS, "bureau", "bureau_balance"),
    "previous_application": (*_APPLICANTS, "previous_application"), "pos_cash": (*_APPLICANTS, "pos_cash_balance"),
    "installments": (*_APPLICANTS, "installments_payments"), "credit_card": (*_APPLICANTS, "credit_card_balance"),
}


def block_builders(spark: SparkSession, root: str, pooled: bool = False,
                   attach: bool = True) -> dict[str, Callable[[], DataFrame]]:
    """Block name -> function building that block's plan (nothing runs until a block is built).

    ``pooled`` selects the variant preset: statistics over both splits, no missing-value dummies,
    no imputation, and the lean bureau, previous-application, instalment and card presets.
    With ``attach`` (for stored blocks) every history block is left-joined to the spine, so it has
    one row per applicant; without it the history blocks are the bare per-applicant aggregates,
    for callers that join them to the applicant rows themselves.
    """
    preset = app.POOLED if pooled else app.CANONICAL
    bureau_spec = bureau.LEAN_BUREAU_SPEC if pooled else bureau.BUREAU_SPEC
    prev_spec = previous.LEAN_PREVIOUS_SPEC if pooled else previous.PREVIOUS_SPEC
    inst_spec = history.LEAN_INSTALLMENTS_SPEC if pooled else history.INSTALLMENTS_SPEC
    card_stats = history.LEAN_CARD_STATS if pooled else history.CARD_STATS

    def on_spine(features: DataFrame) -> DataFrame:
        return spine(spark, root).join(features, KEY, "left") if attach else features

    return {
        "application": lambda: app.application_frame(spark, root, preset),
        "peer_ratio": lambda: app.peer_ratio_block(spark, root, pooled),
        "bureau": lambda: on_spine(bureau.bureau_wide(spark, root, bureau_spec, nan_dummies=not pooled)),
        "previous_application": lambda: on_spine(previous.previous_wide(spark, root, prev_spec, nan_dummies=not pooled)),
        "pos_cash": lambda: on_spine(history.pos_cash_wide(spark, root, nan_dummies=not pooled)),
        "installments": lambda: on_spine(history.installments_aggregates(history.installment_lateness(spark, root),
                                                                         inst_spec)),
        "credit_card": lambda: on_spine(history.credit_card_wide(spark, root, card_stats, nan_dummies=not pooled)),
    }


# The code that decides what the blocks hold.
_DEFINITIONS = (functions, column_functions, aggregate, columns, encode, models, ranks, app, bureau, history, previous, applicants)


def definition_digest() -> str:
    """Changes with the code of the blocks."""
    return hashlib.sha1("".join(map(inspect.getsource, _DEFINITIONS)).encode()).hexdigest()[:12]


def store_root(spark: SparkSession, root: str, pooled: bool = False) -> str:
    """The block store for these inputs: ``{shared}/feature_store/{inputs}-{definitions}-{variant}``."""
    digest = fingerprint(spark, [table_path(root, t) for t in RAW_TABLES])
    variant = "pooled" if pooled else "canonical"
    return f"{shared_root(spark)}/feature_store/{digest}-{definition_digest()}-{variant}"


def refresh_store(spark: SparkSession, root: str, force: bool = False, pooled: bool = False) -> tuple[str, list]:
    store = store_root(spark, root, pooled)
    return store, write_store(spark, root, store, force, pooled)


def write_store(spark: SparkSession, root: str, store: str, force: bool = False, pooled: bool = False) -> list[tuple[str, bool]]:
    """Build the blocks that ``store`` lacks, and record the state of the tables they were built from."""
    tables = {name: read_table(spark, root, name) for name in RAW_TABLES}
    return block_refresh(spark, store, block_builders(spark, root, pooled), force, BLOCK_INPUTS, tables)


def feature_store_staleness(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Blocks of ``store`` whose input tables under ``root`` have other rows now than when the block was written."""
    return stale_inputs(spark, store, BLOCK_INPUTS, {name: read_table(spark, root, name) for name in RAW_TABLES})


def feature_store_refresh(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Build and store the blocks not yet completely stored; one row per block and split.

    ``rows`` counts the stored part's applicants; ``built`` says whether this run wrote it.
    """
    store, results = refresh_store(spark, root, force=force)
    frames = [
        block_read(spark, store, name).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("block"), "split", "rows", F.lit(built).alias("built"))
        for name, built in results
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def assembled_matrix(spark: SparkSession, root: str, names=BLOCK_NAMES, pooled: bool = False,
                     splits=None) -> DataFrame:
    """Stored blocks, refreshed if needed, placed side by side on the key (duplicate names rejected)."""
    store, _ = refresh_store(spark, root, pooled=pooled)
    return assemble_blocks({n: block_read(spark, store, n, splits) for n in names})


def block_assembly(spark: SparkSession, root: str, names=BLOCK_NAMES, splits=None) -> DataFrame:
    """The stored blocks called ``names``, side by side; ``splits`` (``train``, ``test``) limits the rows."""
    return assembled_matrix(spark, root, names, splits=splits)


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The wide matrix built straight from the raw tables, one row per spine applicant.

    The application block is the spine; every other block's per-applicant aggregate is left-joined
    to it on the key directly, so each aggregate is shuffled once and the applicant rows keep their
    partitioning through the chain of joins.
    """
    builders = block_builders(spark, root, attach=False)
    return assemble_blocks({n: builders[n]() for n in BLOCK_NAMES})


def pooled_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The pooled-variant wide matrix, built straight from the raw tables."""
    builders = block_builders(spark, root, pooled=True, attach=False)
    return assemble_blocks({n: builders[n]() for n in BLOCK_NAMES})


# ---------------------------------------------------------------- ingest, export and checks

def raw_table_ingest(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Read each raw export (Parquet or headed CSV) with its declared types, NaN and missing tokens as
    NULL, and write it as typed Parquet under ``{shared}/typed/{fingerprint}``, a folder every block
    job accepts as its input root. Returns one row per table with its row and column counts."""
    from tallyframe.sources.raw import csv_scan, missing_to_null
    from tallyframe.sources.schemas import DECLARED

    sources = [table_path(root, t, fmt) for t in RAW_TABLES]
    out_root = f"{shared_root(spark)}/typed/{fingerprint(spark, sources)}"
    frames = []
    for name, src in zip(RAW_TABLES, sources):
        if fmt == "parquet":
            df = read_table(spark, root, name)
            df = df.select(*((missing_to_null(qcol(c)).alias(c) if kind == "string" else qcol(c)) for c, kind in df.dtypes))
        else:
            df = csv_scan(spark, src, DECLARED[name])
        dest = table_path(out_root, name)
        df.write.mode("overwrite").parquet(dest)
        back = spark.read.parquet(dest)
        frames.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(dest).alias("path"), "rows",
            F.lit(len(back.columns)).cast("int").alias("columns")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def history_aggregates(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Per-applicant aggregates of each history table, before any join to applicants."""
    return {
        "bureau_agg": bureau.bureau_wide(spark, root),
        "prev_agg": previous.previous_wide(spark, root),
        "pos_agg": history.pos_cash_wide(spark, root),
        "ins_agg": history.installments_aggregates(history.installment_lateness(spark, root)),
        "cc_agg": history.credit_card_wide(spark, root),
    }


def aggregate_csv_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the applicant table and the five history aggregates as headed CSV files keyed by
    ``SK_ID_CURR``; return one row per file with its data-row count, read back from the files."""
    from tallyframe.sources.fs import new_run_dir
    from tallyframe.sources.store import csv_sink

    out_dir = out_dir or new_run_dir(spark, "aggregate_csv_export")
    no_impute = app.ApplicationPreset(impute=False)
    tables = {"application": app.application_frame(spark, root, no_impute), **history_aggregates(spark, root)}
    frames = []
    for name, df in tables.items():
        path = f"{out_dir}/{name}"
        csv_sink(df, path)
        back = spark.read.csv(path, header=True, escape='"', multiLine=True)
        frames.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("file"), "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orphan_history_count(spark: SparkSession, root: str) -> DataFrame:
    """Per history table: all rows, and rows whose owner (applicant, or bureau loan for monthly
    bureau rows) is unknown, so that every applicant-level block drops them."""
    apps = read_table(spark, root, "application_train").select(KEY).unionByName(
        read_table(spark, root, "application_test").select(KEY)).distinct().withColumn("__known", F.lit(True))
    loans = read_table(spark, root, "bureau").select("SK_ID_BUREAU").distinct().withColumn("__known", F.lit(True))
    frames = []
    for name in ("bureau", "previous_application", "pos_cash_balance", "installments_payments",
                 "credit_card_balance", "bureau_balance"):
        key, known = ("SK_ID_BUREAU", loans) if name == "bureau_balance" else (KEY, apps)
        # Counted by owner before the join, so one owner's huge history is one row of it.
        owners = read_table(spark, root, name).groupBy(key).agg(F.count(F.lit(1)).alias("__n")).join(known, key, "left")
        frames.append(owners.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("__known").isNull(), F.col("__n"))), F.lit(0)).alias("orphan_rows")
        ).select(F.lit(name).alias("table"), "rows", "orphan_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORPHAN_HISTORY_COUNT_SQL = """WITH apps AS (
    SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
),
loans AS (SELECT DISTINCT SK_ID_BUREAU FROM bureau)
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", count(*) AS \"rows\", "
    f"count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)) AS orphan_rows FROM {t}"
    for t in ("bureau", "previous_application", "pos_cash_balance", "installments_payments", "credit_card_balance")
) + """
UNION ALL
SELECT 'bureau_balance', count(*), count(*) FILTER (WHERE SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM loans))
FROM bureau_balance"""
