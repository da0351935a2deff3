"""The drift report against a plain calculation over all values."""

import math

import duckdb
import pytest

from tallyframe.plans import drift
from tallyframe.sources.schemas import RAW_TABLES


def plain_report(root):
    """The same report, one column at a time, from values in memory."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    con.execute("""CREATE TABLE application AS SELECT *, 'train' AS split FROM application_train UNION ALL BY NAME SELECT *, 'test' AS split FROM application_test""")
    con.execute("DELETE FROM application WHERE CODE_GENDER = 'XNA'")
    out = {}
    for table in ("application", *(t for t in RAW_TABLES if not t.startswith("application"))):
        source = {"application": "application", "bureau_balance": "bureau_balance JOIN (SELECT SK_ID_BUREAU, split FROM bureau JOIN application USING (SK_ID_CURR)) USING (SK_ID_BUREAU)"}.get(
            table, f"{table} JOIN (SELECT SK_ID_CURR, split FROM application) USING (SK_ID_CURR)")
        for column, kind in [(r[0], r[1]) for r in con.execute(f"DESCRIBE {table}").fetchall()]:
            if column in ("TARGET", "split") or column.startswith("SK_ID_"):
                continue
            parts = {"train": [], "test": []}
            for split, value in con.execute(f'SELECT split, {table}."{column}" FROM {source}').fetchall():
                gone = value is None or isinstance(value, float) and math.isnan(value) or column.startswith("DAYS_") and value == 365243
                parts[split].append(None if gone else value)
            present = {p: [v for v in values if v is not None] for p, values in parts.items()}
            missing = [1 - len(present[p]) / len(parts[p]) if parts[p] else None for p in ("train", "test")]
            distance = None
            if all(present.values()):
                gap, most, total = 0.0, 0.0, 0.0
                step = {}
                for sign, p in ((1, "train"), (-1, "test")):
                    for v in present[p]:
                        step[v] = step.get(v, 0.0) + sign / len(present[p])
                for v in sorted(step):
                    gap += step[v]
                    most, total = max(most, abs(gap)), total + abs(step[v])
                distance = total / 2 if kind == "VARCHAR" else most
            out[table, column] = (*missing, distance)
    return out


@pytest.mark.parametrize("dataset", ["smallest", "odd"])
def test_report_equals_plain_calculation(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = {(r.table, r.column): (r.train_missing, r.test_missing, r.distance) for r in drift.input_drift_report(spark, root).collect()}
    expected = plain_report(root)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == tuple(None if v is None else pytest.approx(v, abs=1e-9) for v in values), key


def test_tables_without_rows_have_no_shares(spark, smallest):
    empty = {name: df.limit(0) for name, df in drift.split_tables(spark, smallest).items() if name in ("application", "bureau")}
    rows = drift.drift_report(empty).collect()
    assert len(rows) == sum(len([c for c in df.columns if c != "split" and not c.startswith("SK_ID_")]) for df in empty.values())
    assert all(r.train_missing is r.test_missing is r.distance is None for r in rows)
