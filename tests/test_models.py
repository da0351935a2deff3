"""Invariants of the boosted-tree operators on small synthetic rows built here."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F

from tallyframe.operators import models
from tallyframe.operators.metrics import roc_auc
from tallyframe.operators.models import (
    FEATURES, BoostParams, assemble, best_round, cut_model, fit_classifier, fit_fill_values, model_impute, native_scores,
)
from tallyframe.operators.trees import read_trees

SMALL = BoostParams(max_iter=8, max_depth=3, min_instances_per_node=5, patience=5)


def _rows(spark, n=600):
    df = spark.range(n).select(
        F.col("id").alias("SK_ID_CURR"),
        (F.rand(1) * 10).alias("signal"),
        F.rand(2).alias("noise"),
        F.lit(3.0).alias("constant"),
        F.when(F.rand(3) < 0.2, None).otherwise(F.rand(4)).alias("gappy"),
    )
    return df.withColumn("TARGET", ((F.col("signal") + F.rand(5) * 3) > 6.5).cast("int"))


def test_classifier_finds_signal_and_ignores_constant(spark):
    df = _rows(spark)
    train, valid = df.where(F.col("SK_ID_CURR") % 4 != 0), df.where(F.col("SK_ID_CURR") % 4 == 0)
    fit = fit_classifier(train, valid, ["signal", "noise", "constant", "gappy"], "TARGET", SMALL)
    imp = dict(fit.importances())
    assert imp["constant"] == 0 and imp["signal"] > 0
    assert fit.valid_auc > 0.8
    # Training went on until enough rounds had passed without a gain.
    assert len(fit.curve) - fit.rounds >= SMALL.patience
    scored = fit.predict(valid, ["SK_ID_CURR", "TARGET"])
    stats = scored.agg(F.min("score"), F.max("score"), F.count("score"), F.count("*")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[2] == stats[3]
    assert roc_auc(scored, "TARGET", "score").first().auc == pytest.approx(fit.valid_auc)


def test_missing_and_endless_values_get_a_value_below_the_others(spark):
    rows = [(1.0, None, 2), (float("nan"), None, 7), (float("inf"), None, None), (-3.0, None, 4)]
    df = spark.createDataFrame(rows, "a double, b double, c int")
    fills = fit_fill_values(df, ["a", "b", "c"])
    assert fills == [-7.0, 0.0, -3.0]
    got = sorted(tuple(r[FEATURES].toArray()) for r in assemble(df, ["a", "b", "c"], fills, ["a"]).collect())
    assert got == [(-7.0, 0.0, -3.0), (-7.0, 0.0, 7.0), (-3.0, 0.0, 4.0), (1.0, 0.0, 2.0)]


def test_rounds_double_while_they_help(spark):
    df = _rows(spark)
    train, valid = df.where(F.col("SK_ID_CURR") % 4 != 0), df.where(F.col("SK_ID_CURR") % 4 == 0)
    fit = fit_classifier(train, valid, ["signal", "noise"], "TARGET", BoostParams(max_iter=2, patience=2, max_depth=2))
    assert len(fit.curve) > 2 and len(fit.curve) - fit.rounds >= 2
    capped = fit_classifier(train, valid, ["signal", "noise"], "TARGET", BoostParams(max_iter=2, most_rounds=3, patience=9, max_depth=2))
    assert len(capped.curve) == 3


def test_training_ends_as_soon_as_patience_is_over(spark):
    df = _rows(spark)
    train, valid = df.where(F.col("SK_ID_CURR") % 4 != 0), df.where(F.col("SK_ID_CURR") % 4 == 0)
    fit = fit_classifier(train, valid, ["signal", "noise"], "TARGET", BoostParams(max_iter=20, patience=3))
    assert len(fit.curve) == fit.rounds + 3


def test_first_split_is_the_best_of_all(spark):
    df = _rows(spark).withColumn("steps", F.floor("signal").cast("double"))
    params = BoostParams(max_depth=1, subsampling_rate=1.0, most_rounds=1, min_instances_per_node=5)
    trees = read_trees(fit_classifier(df, df, ["constant", "steps"], "TARGET", params).model)
    rows = df.select("steps", "TARGET").toPandas()
    y = 2 * rows["TARGET"] - 1
    errors = {}
    for cut in range(9):
        low = rows["steps"] <= cut
        errors[cut + 0.5] = sum(((part - part.mean()) ** 2).sum() for part in (y[low], y[~low]))
    best = min(errors, key=errors.get)
    assert (trees.features[0], trees.thresholds[0]) == (1, best)
    np.testing.assert_allclose(trees.values[1:], [y[rows["steps"] <= best].mean(), y[rows["steps"] > best].mean()], atol=1e-9)


def test_trees_read_into_arrays_score_like_the_model(spark):
    df = _rows(spark)
    fit = fit_classifier(df, df, ["signal", "noise", "gappy"], "TARGET", SMALL)
    rows = assemble(df, fit.predictors, fit.fills, ["SK_ID_CURR"])
    want = [r.rawPrediction[1] for r in fit.model.transform(rows).orderBy("SK_ID_CURR").collect()]
    vectors = np.array([r[FEATURES].toArray() for r in rows.orderBy("SK_ID_CURR").collect()])
    np.testing.assert_allclose(read_trees(fit.model).margins(vectors)[:, -1] * 2, np.array(want) * 2, rtol=1e-9)


def test_best_round_patience():
    curve = [(1, 0.6), (2, 0.7), (3, 0.69), (4, 0.71), (5, 0.65)]
    assert best_round(curve, patience=200) == 4
    assert best_round(curve, patience=1) == 2


def test_model_impute_keeps_present_values(spark):
    df = _rows(spark, 300).withColumn("split", F.when(F.col("SK_ID_CURR") % 5 == 0, "test").otherwise("train"))
    df = df.withColumn("target_col", F.when(F.col("SK_ID_CURR") % 3 == 0, None).otherwise(F.col("signal") * 2))
    filled = model_impute(df, ["target_col"], ["signal", "noise"], by="split",
                          params=BoostParams(max_iter=5, max_depth=3, min_instances_per_node=2))
    joined = filled.alias("f").join(df.alias("d"), "SK_ID_CURR")
    assert joined.where(F.col("f.target_col").isNull()).count() == 0
    changed = joined.where(F.col("d.target_col").isNotNull() & (F.col("f.target_col") != F.col("d.target_col")))
    assert changed.count() == 0


def test_imputation_beats_the_mean_on_hidden_values(spark):
    df = _rows(spark, 1000).withColumn("split", F.when(F.col("SK_ID_CURR") % 4 == 0, "test").otherwise("train"))
    df = df.withColumn("known", F.col("signal") * 2 + F.rand(9)).withColumn("chance", F.rand(10)).checkpoint()
    hidden = F.pmod(F.xxhash64("SK_ID_CURR"), F.lit(5)) == 0
    gappy = df.select("SK_ID_CURR", "split", "signal", "noise", *(F.when(~hidden, F.col(c)).alias(c) for c in ("known", "chance")))
    filled = model_impute(gappy, ["known", "chance"], ["signal", "noise"])
    both = df.where(hidden).alias("d").join(filled.alias("f"), "SK_ID_CURR")
    for column, most in (("known", 0.2), ("chance", 1.05)):
        means = {r.split: r.m for r in gappy.groupBy("split").agg(F.avg(column).alias("m")).collect()}
        for split, mean in means.items():
            error, plain = both.where(F.col("d.split") == split).agg(
                F.avg(F.pow(F.col(f"f.{column}") - F.col(f"d.{column}"), 2)), F.avg(F.pow(F.col(f"d.{column}") - mean, 2))).first()
            assert error < most * plain


def test_imputation_spreads_a_large_partition(spark, monkeypatch):
    monkeypatch.setattr(models, "IMPUTE_TASK_ROWS", 100)
    df = _rows(spark, 400).coalesce(1).withColumn("split", F.lit("train"))
    filled = model_impute(df, ["gappy"], ["signal", "noise"], params=BoostParams(max_iter=2))
    sizes = [r["count"] for r in filled.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) < 200


def test_imputation_needs_a_present_value_in_every_group(spark):
    df = _rows(spark, 50).withColumn("split", F.lit("train")).withColumn("empty", F.lit(None).cast("double"))
    with pytest.raises(ValueError, match="no value to learn from"):
        model_impute(df, ["empty"], ["signal"])


def test_auc_keeps_groups_without_usable_rows(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.1), ("b", 1, None), ("c", None, 0.4), ("d", 1, float("nan")), ("e", 1, 0.5)]
    got = roc_auc(spark.createDataFrame(rows, "g string, y int, s double"), "y", "s", by=["g"]).collect()
    assert {r.g: (r.rows, r.positives, r.auc) for r in got} == {
        "a": (2, 1, 1.0), "b": (0, 0, None), "c": (0, 0, None), "d": (0, 0, None), "e": (1, 1, None)}


def test_auc_without_usable_rows_counts_none(spark):
    got = roc_auc(spark.createDataFrame([(1, None), (None, 0.4)], "y int, s double"), "y", "s").collect()
    assert [tuple(r) for r in got] == [(0, 0, None)]


def test_cut_model_scores_and_saves_natively(spark, tmp_path):
    df = _rows(spark)
    fit = fit_classifier(df, df, ["signal", "noise", "gappy"], "TARGET", SMALL)
    rows = assemble(df, fit.predictors, fit.fills, ["SK_ID_CURR"]).orderBy("SK_ID_CURR")
    cut = cut_model(fit.model, 3)
    cut.save(f"{tmp_path}/model")
    margins = read_trees(fit.model).margins(np.array([r[FEATURES].toArray() for r in rows.collect()]))[:, 2]
    for model in (cut, GBTClassificationModel.load(f"{tmp_path}/model")):
        got = [r.score for r in native_scores(model, rows, ["SK_ID_CURR"]).collect()]
        np.testing.assert_allclose(got, 1 / (1 + np.exp(-2 * margins)), rtol=1e-9)
