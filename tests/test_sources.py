"""The input fingerprint that keys the feature store."""

import os
import shutil
import tempfile

from tallyframe.sources.fs import fingerprint


def test_fingerprint_ignores_order_and_sees_changes(spark, sf001):
    bureau, pos = f"{sf001}/bureau.parquet", f"{sf001}/pos_cash_balance.parquet"
    assert fingerprint(spark, [bureau, pos]) == fingerprint(spark, [pos, bureau])
    assert fingerprint(spark, [bureau, pos]) != fingerprint(spark, [bureau])
    work = tempfile.mkdtemp(prefix="fingerprint-")
    copy = f"{work}/bureau.parquet"
    shutil.copy(bureau, copy)
    before = fingerprint(spark, [copy])
    assert before != fingerprint(spark, [bureau])
    os.utime(copy, (1, 1))
    assert fingerprint(spark, [copy]) != before
