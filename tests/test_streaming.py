"""The streaming blocks: rows appended in two rounds, with a stop and restart, count exactly once."""

import shutil
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe.plans import history, previous, spine
from tallyframe.sources.raw import table_path
from tallyframe.streaming import profiles
from tallyframe.streaming.profiles import (
    current_balance_profile, current_installments_block, start_balance_profile, start_installments_block,
)
from tallyframe.streaming.upsert import UpsertLog
from tests.compare import assert_frames_match


def _append(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).repartition(3).write.mode("append").parquet(landing)


def test_balance_profile_counts_each_row_once(spark, tmp_path):
    work = str(tmp_path / uuid.uuid4().hex)
    landing = f"{work}/landing"
    schema = "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string"
    first = [(1, 0, "C"), (1, -1, "0"), (2, -3, "X"), (2, -3, "X")]
    # later rounds bring older months for a loan already seen, and a loan with no month
    second = [(1, -5, "1"), (3, None, "C"), (2, -2, "0")]
    _append(spark, first, schema, landing)
    start_balance_profile(spark, landing, work).awaitTermination()
    _append(spark, second, schema, landing)
    start_balance_profile(spark, landing, work).awaitTermination()
    start_balance_profile(spark, landing, work).awaitTermination()
    got = {r.SK_ID_BUREAU: (r.avg_buro_MONTHS_BALANCE, r.avg_buro_buro_count)
           for r in current_balance_profile(spark, work).collect()}
    assert got == {1: (-2.0, 3.0), 2: (-8 / 3, 3.0), 3: (None, 0.0)}


def test_installments_stream_matches_batch_block(spark, tmp_path):
    from tallyframe.operators.aggregate import spec_columns
    from tallyframe.plans.history import INSTALLMENTS_SPEC, lateness

    work = str(tmp_path / uuid.uuid4().hex)
    landing = f"{work}/landing"
    schema = ("SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER bigint, "
              "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")
    rows = [(10 + i % 3, 1 + i % 4, float(i % 2), i, -30.0 * i, -30.0 * i + (i % 5) - 2, 100.0 + i,
             None if i % 9 == 0 else 90.0 + i) for i in range(40)]
    rows.append((99, 7, 1.0, 1, -10.0, -12.0, 0.0, 5.0))  # an applicant outside the spine
    spine = spark.createDataFrame([(1, "train"), (2, "train"), (3, "test"), (4, "test"), (5, "test")],
                                  "SK_ID_CURR bigint, split string")
    _append(spark, rows[:25], schema, landing)
    start_installments_block(spark, landing, work).awaitTermination()
    _append(spark, rows[25:], schema, landing)
    start_installments_block(spark, landing, work).awaitTermination()
    got = current_installments_block(spark, work, spine).toPandas().set_index("SK_ID_CURR").sort_index()

    batch_rows = lateness(spark.createDataFrame(rows, schema))
    agg = batch_rows.groupBy("SK_ID_CURR").agg(*spec_columns(INSTALLMENTS_SPEC, "INSTAL_"),
                                               F.count(F.lit(1)).alias("INSTAL_COUNT"))
    expected = spine.join(agg, "SK_ID_CURR", "left").toPandas().set_index("SK_ID_CURR").sort_index()
    assert list(got.index) == [1, 2, 3, 4, 5]
    for c in expected.columns:
        pd.testing.assert_series_equal(got[c], expected[c], check_dtype=False, check_names=False, rtol=1e-9)


def test_snapshots_replace_older_batches(spark, tmp_path):
    log = UpsertLog(str(tmp_path / "log"), ["k"], snapshot_every=2)
    batches = [[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 21), (4, None)], [(1, 12)]]
    for k, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, "k bigint, v bigint"), k)
    # A restart may run the last batches again, with the same rows.
    for k in (3, 4):
        log.write_batch(spark.createDataFrame(batches[k], "k bigint, v bigint"), k)
    # Without the batches that the last snapshot covers, nothing is missing.
    for k in range(4):
        shutil.rmtree(tmp_path / "log" / "batches" / f"batch_id={k}")
    assert {r.k: r.v for r in log.current(spark, ["v"]).collect()} == {1: 12, 2: 21, 3: 30, 4: None}


def test_unfinished_snapshot_is_ignored(spark, tmp_path):
    log = UpsertLog(str(tmp_path / "log"), ["k"], snapshot_every=2)
    for k in range(4):
        log.write_batch(spark.createDataFrame([(k % 2, k)], "k bigint, v bigint"), k)
    (tmp_path / "log" / "snapshots" / "3" / "_SUCCESS").unlink()
    assert {r.k: r.v for r in log.current(spark, ["v"]).collect()} == {0: 2, 1: 3}


@pytest.mark.parametrize("table,name,batch,keys", [
    ("pos_cash_balance", "pos_cash_block", history.pos_cash_block, ["SK_ID_CURR"]),
    ("credit_card_balance", "credit_card_block", history.credit_card_block, ["SK_ID_CURR", "column"]),
    ("previous_application", "previous_application_block", previous.previous_application_block, ["SK_ID_CURR", "segment"]),
])
def test_streamed_block_equals_the_whole_table(spark, smallest, tmp_path, table, name, batch, keys):
    rows = spark.read.parquet(table_path(smallest, table))
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"
    for part in (0, 1):  # the query ends after each part and starts again from its saved progress
        rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == part).repartition(2).write.mode("append").parquet(landing)
        getattr(profiles, f"start_{name}")(spark, landing, work).awaitTermination()
    got = getattr(profiles, f"current_{name}")(spark, work, spine.spine(spark, smallest))
    assert_frames_match(got, batch(spark, smallest).toPandas(), keys)
