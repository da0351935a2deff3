"""Comparison of a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("application_train", "application_test", "bureau", "bureau_balance", "previous_application",
          "pos_cash_balance", "installments_payments", "credit_card_balance")


def run_sql(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _same(a, b, rel: float, abs_: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, keys=None, rel: float = 1e-6, abs_: float = 1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns) or set(got.columns) == set(expected.columns), (
        f"columns differ: {sorted(set(got.columns) ^ set(expected.columns))[:10]}"
    )
    cols = list(expected.columns)
    got = got[cols]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    order = list(keys) if keys else cols
    got = got.sort_values(order, na_position="last").reset_index(drop=True)
    exp = expected.sort_values(order, na_position="last").reset_index(drop=True)
    bad = []
    for c in cols:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            if not _same(a, b, rel, abs_):
                bad.append((c, i, a, b))
                break
    assert not bad, f"mismatches (column, row, spark, sql): {bad[:8]}"
