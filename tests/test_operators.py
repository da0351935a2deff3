"""Edge cases of the column functions, encoders, aggregations and ranks, on rows built here."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe.functions import key_hash, positive_part, ratio, row_count, row_kurtosis, row_mean, row_std, row_sum
from tallyframe.operators.aggregate import segment_aggregate, spec_aggregate
from tallyframe.operators.columns import exclude_value, fill_mean
from tallyframe.operators.encode import (
    category_stats_encode, category_vocabulary, collect_vocabulary, factorize, group_mean_encode, one_hot,
    oof_stats_encode,
)
from tallyframe.operators.metrics import roc_auc
from tallyframe.operators.ranks import exact_median, hash_row_number
from tallyframe.operators.tables import assemble_blocks, attach_to_spine, keep_members, sample_rows


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_ratio_nulls_zero_divisors(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (None, 2.0), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    assert got == [None, None, None, 1.5]


def test_positive_part_missing_is_zero(spark):
    df = spark.createDataFrame([(-3.0,), (0.0,), (4.0,), (None,)], "x double")
    assert [r[0] for r in df.select(positive_part("x")).collect()] == [0.0, 0.0, 4.0, 0.0]


@pytest.mark.parametrize("row,expected", [
    ([None, None, None], (0, 0, None, None)),
    ([1.0, None, None], (1, 1, 1.0, None)),
    ([1.0, 2.0, 4.0], (7, 3, 7 / 3, 1.527525)),
])
def test_row_statistics(spark, row, expected):
    df = spark.createDataFrame([tuple(row)], "a double, b double, c double")
    cols = ["a", "b", "c"]
    r = df.select(row_sum(cols), row_count(cols), row_mean(cols), row_std(cols)).first()
    assert close(r[0], expected[0]) and r[1] == expected[1]
    assert close(r[2], expected[2]) and close(r[3], expected[3])


@pytest.mark.parametrize("row,expected", [
    ([1, 0, 0, 0, 0], 5.0), ([0, 0, 0, 0, 0], 0.0), ([1, 2, 3, None, None], None), ([1, 2, 4, 8, None], 0.757656),
])
def test_row_kurtosis(spark, row, expected):
    df = spark.createDataFrame([tuple(float(x) if x is not None else None for x in row)],
                               "a double, b double, c double, d double, e double")
    got = df.select(row_kurtosis(["a", "b", "c", "d", "e"])).first()[0]
    assert close(got, expected, 1e-5)


def test_exclude_value_keeps_nulls(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "c string")
    assert [r[0] for r in exclude_value(df, "c", "a").collect()] == ["b", None, "b"]


def test_one_hot_and_vocabulary(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a"), (4, "b")], "k int, c string")
    out = one_hot(df, collect_vocabulary(category_vocabulary(df, ["c"]))).orderBy("k")
    assert out.columns == ["k", "c_a", "c_b", "c_nan"]
    assert [tuple(r)[1:] for r in out.collect()] == [(0, 1, 0), (0, 0, 1), (1, 0, 0), (0, 1, 0)]


def test_vocabulary_suffixes_case_collisions(spark):
    # made-up category values that differ only in case
    df = spark.createDataFrame([("x",), ("X",), ("y",)], "c string")
    vocab = {r.value: r.dummy for r in category_vocabulary(df, ["c"]).collect()}
    assert vocab == {"X": "c_X", "x": "c_x_2", "y": "c_y", None: "c_nan"}


def test_factorize_first_appearance(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a"), (4, "b")], "k int, c string")
    assert [r.c for r in factorize(df, ["c"], "k").orderBy("k").collect()] == [0, -1, 1, 0]


def test_group_mean_encode_null_key(spark):
    df = spark.createDataFrame([(1, "x", 1.0), (2, "x", 3.0), (3, None, 9.0)], "k int, g string, v double")
    got = [r.m for r in group_mean_encode(df, "g", "v", out="m").orderBy("k").collect()]
    assert got == [2.0, 2.0, None]


def test_category_stats_encode_undefined_and_unseen(spark):
    fit = spark.createDataFrame([("x", 5.0)], "t string, v double")
    apply = spark.createDataFrame([(1, "x"), (2, "y")], "k int, t string")
    rows = {r.k: r for r in category_stats_encode(fit, apply, "t", "v").collect()}
    assert rows[1].t_mean == 5.0 and rows[1].t_count == 1 and rows[1].t_std == -999 and rows[1].t_var == -999
    assert rows[2].t_mean is None and rows[2].t_count is None


def test_oof_stats_match_brute_force(spark):
    data = [(i, "ab"[i % 2] if i % 7 else None, float(i * 3 % 11) if i % 5 else None, 1 + i % 3) for i in range(60)]
    df = spark.createDataFrame(data, "k int, t string, v double, fold int")
    got = {r.k: r for r in oof_stats_encode(df, "t", "v", "fold", 3, prefix="p").collect()}
    pdf = pd.DataFrame(data, columns=["k", "t", "v", "fold"])
    for k, t, _, fold in data:
        if t is None:
            assert got[k].p_mean is None
            continue
        other = pdf[(pdf.fold != fold) & (pdf.t == t)].v.dropna()
        assert close(got[k].p_mean, other.mean()) and got[k].p_count == len(other)
        assert close(got[k].p_median, other.median()) and close(got[k].p_var, other.var())
        assert close(got[k].p_min, other.min()) and close(got[k].p_sum, other.sum())


def test_aggregate_all_null_group(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "k int, v double")
    r = spec_aggregate(df, ["k"], {"v": ["sum", "mean", "size", "count", "nunique", "var"]}).first()
    assert (r.v_SUM, r.v_MEAN, r.v_SIZE, r.v_COUNT, r.v_NUNIQUE, r.v_VAR) == (0.0, None, 2, 0, 0, None)


def test_segment_sum_empty_segment_is_null(spark):
    df = spark.createDataFrame([(1, "A", None), (1, "C", 2.0), (2, "C", 4.0)], "k int, s string, v double")
    out = segment_aggregate(df, ["k"], {"v": ["sum"]}, {"ACTIVE_": F.col("s") == "A"})
    got = {r.k: r.ACTIVE_v_SUM for r in out.collect()}
    assert got == {1: 0.0, 2: None}


def test_two_level_mean_of_means(spark):
    from tallyframe.operators.aggregate import share_columns

    months = spark.createDataFrame([(1, "C"), (2, "C"), (2, "X"), (2, "X"), (2, "X")], "loan int, st string")
    loans = spark.createDataFrame([(10, 1), (10, 2)], "cust int, loan int")
    per_loan = months.groupBy("loan").agg(*share_columns("st", ["C"], ["c_share"]))
    per_cust = loans.join(per_loan, "loan").groupBy("cust").agg(F.avg("c_share").alias("s"))
    assert per_cust.first().s == 0.625


def test_attach_to_spine_keeps_keys_without_history(spark):
    sp = spark.createDataFrame([(1,), (2,)], "k int")
    feats = spec_aggregate(spark.createDataFrame([(1, 3.0), (9, 1.0)], "k int, v double"), ["k"],
                           {"v": ["sum", "size"]})
    rows = {r.k: r for r in attach_to_spine(sp, feats, "k").collect()}
    assert set(rows) == {1, 2} and rows[2].v_SUM is None and rows[2].v_SIZE is None


def test_keep_members_adds_and_repeats_nothing(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k long, x string")
    keys = spark.createDataFrame([(1, "z"), (1, "y"), (None, "w"), (3, "v")], "k long, x string")
    assert [tuple(r) for r in keep_members(rows, keys.select("k"), ["k"]).collect()] == [(1, "a"), (1, "a")]


def test_assemble_blocks_rejects_duplicates(spark):
    a = spark.createDataFrame([(1, 1.0)], "k int, x double")
    b = spark.createDataFrame([(1, 2.0)], "k int, x double")
    with pytest.raises(ValueError):
        assemble_blocks({"a": a, "b": b}, key="k")


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    assert close(roc_auc(df, "y", "s").first().auc, 0.875)


def test_auc_matches_pairs_with_groups(spark):
    rows = [(g, i % 3 == 0 and 1 or 0, float((i * 7) % 13)) for g in (1, 2) for i in range(80)]
    df = spark.createDataFrame(rows, "g int, y int, s double")
    got = {r.g: r.auc for r in roc_auc(df, "y", "s", by=["g"], buckets=4).collect()}
    for g in (1, 2):
        pos = [s for gg, y, s in rows if gg == g and y == 1]
        neg = [s for gg, y, s in rows if gg == g and y == 0]
        pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert close(got[g], pairs / (len(pos) * len(neg)))


def test_exact_median_matches_pandas(spark):
    rows = [("a" if i % 3 else "b", float((i * 37) % 101) if i % 11 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", buckets=8).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, expected in pdf.groupby("g").v.median().items():
        assert close(got[g], expected)


def test_hash_row_number_is_a_permutation(spark):
    df = spark.range(3000).withColumnRenamed("id", "k").withColumn("c", (F.col("k") % 2).cast("int"))
    hashed = df.withColumn("h", key_hash("s:", "k"))
    ranked = hash_row_number(hashed, "h", "k", ["c"], bucket_bits=6).toPandas()
    for _, part in ranked.groupby("c"):
        expected = part.sort_values(["h", "k"]).k.tolist()
        assert part.sort_values("row_index").k.tolist() == expected
        assert sorted(part.row_index) == list(range(len(part)))


def test_sample_rows_exact_size_and_partition_free(spark):
    df = spark.range(1234).withColumnRenamed("id", "SK_ID_CURR")
    a = {r[0] for r in sample_rows(df, 10).collect()}
    b = {r[0] for r in sample_rows(df.repartition(7), 10).collect()}
    assert len(a) == 123 and a == b


def test_portable_hash_value(spark):
    df = spark.createDataFrame([(12,)], "k long")
    assert df.select(key_hash("47:", "k")).first()[0] == 142575920692694850


def test_fill_mean_by_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 4.0), ("b", None)], "g string, v double")
    assert [r.v for r in fill_mean(df, ["v"], by=["g"]).orderBy("g", "v").collect()] == [1.0, 1.0, 4.0, 4.0]


def test_fill_mean_leaves_a_large_group_in_its_partitions(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = spark.range(0, 400, 1, 4).select((F.col("id") % 1).alias("g"), F.when(F.col("id") > 9, 2.0).alias("v"))
        filled = fill_mean(df, ["v"], by=["g"]).groupBy(F.spark_partition_id()).agg(F.count("v").alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [r.n for r in filled] == [100] * 4
