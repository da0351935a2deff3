"""The wide matrix: joining bare aggregates to the applicant rows equals joining spine-attached blocks."""

import inspect

import numpy as np
from pyspark.sql import functions as F

from tallyframe.operators.tables import assemble_blocks
from tallyframe.plans import bureau, matrix
from tallyframe.plans.matrix import BLOCK_NAMES, block_builders, pooled_feature_matrix
from tallyframe.plans.spine import applications, spine
from tallyframe.sources.raw import table_path
from tallyframe.sources.schemas import RAW_TABLES


def test_direct_matrix_equals_attached_blocks(spark, odd):
    direct = pooled_feature_matrix(spark, odd)
    builders = block_builders(spark, odd, pooled=True, attach=True)
    attached = assemble_blocks({n: builders[n]() for n in BLOCK_NAMES})
    assert direct.columns == attached.columns
    assert direct.exceptAll(attached).count() == 0
    assert attached.exceptAll(direct).count() == 0


def test_matrix_has_one_row_per_spine_applicant(spark, odd):
    direct = pooled_feature_matrix(spark, odd)
    assert direct.count() == spine(spark, odd).count()
    assert direct.select("SK_ID_CURR").distinct().count() == direct.count()


def test_pooled_matrix_pools_both_splits(spark, odd):
    """A peer group's mean covers train and test, and no column describes missing categories."""
    pooled = pooled_feature_matrix(spark, odd)
    assert not [c for c in pooled.columns if "_nan" in c]
    apps = applications(spark, odd).select("SK_ID_CURR", "NAME_INCOME_TYPE", "AMT_INCOME_TOTAL").toPandas()
    own = apps[apps["NAME_INCOME_TYPE"].notna()]
    means = own.groupby("NAME_INCOME_TYPE")["AMT_INCOME_TOTAL"].transform("mean")
    expected = (own["AMT_INCOME_TOTAL"] / means).set_axis(own["SK_ID_CURR"]).dropna().sort_index()
    name = "NAME_INCOME_TYPE_AMT_INCOME_TOTAL_CORRESPONDIG_AGG"
    got = pooled.select("SK_ID_CURR", name).toPandas().set_index("SK_ID_CURR")[name].dropna().sort_index()
    assert len(got) and list(got.index) == list(expected.index)
    assert np.allclose(got, expected)


def test_changed_block_code_gets_a_new_store(spark, smallest, monkeypatch):
    before = matrix.store_root(spark, smallest)
    assert matrix.store_root(spark, smallest) == before
    source = inspect.getsource
    monkeypatch.setattr(inspect, "getsource", lambda m: source(m) + ("# changed" if m is bureau else ""))
    assert matrix.store_root(spark, smallest) != before


def test_ingested_tables_have_no_missing_tokens(spark, smallest, tmp_path):
    counts = {}
    for name in RAW_TABLES:
        rows = spark.read.parquet(table_path(smallest, name))
        if name == "bureau":
            rows = rows.withColumn("CREDIT_TYPE", F.lit(" NaN ")).withColumn("AMT_ANNUITY", F.lit(float("nan")))
        rows.write.parquet(table_path(str(tmp_path), name))
        counts[name] = rows.count()
    found = {r.table: r for r in matrix.raw_table_ingest(spark, str(tmp_path)).collect()}
    assert {name: r.rows for name, r in found.items()} == counts
    typed = spark.read.parquet(found["bureau"].path)
    assert typed.filter("CREDIT_TYPE is null and AMT_ANNUITY is null and CREDIT_ACTIVE is not null").count() == counts["bureau"] > 0
