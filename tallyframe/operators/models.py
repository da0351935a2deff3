"""Boosted-tree training, scoring and feature importance with MLlib models.

* Missing and non-finite predictor values are replaced by a value below the column's training
  minimum, fitted on the training rows, so one split can isolate them (MLlib rejects NaN).
* Early stopping follows the validation AUC: training ends once ``patience`` rounds have brought no
  gain, and the best prefix of the ensemble is kept. The AUC is taken while the trees grow.
* Importance is the number of splits on each feature within the kept trees.

Training rows never reach the driver; only the fitted trees, the per-round AUC curve and the
per-column fill values do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import qcol
from tallyframe.operators.boosting import boost
from tallyframe.operators.metrics import roc_auc
from tallyframe.operators.trees import read_trees


@dataclass(frozen=True)
class BoostParams:
    """Tree-ensemble settings. ``patience`` counts rounds without validation AUC gain.

    A regression has ``max_iter`` rounds. A classifier goes on as long as rounds help, up to ``most_rounds``.
    """

    max_iter: int = 240
    most_rounds: int = 10_000
    max_depth: int = 2
    step_size: float = 0.2
    subsampling_rate: float = 0.87
    feature_subset: str = "all"
    min_instances_per_node: int = 20
    max_bins: int = 32
    patience: int = 200
    seed: int = 47


IMPUTE_PARAMS = BoostParams(max_iter=12, max_depth=2, step_size=0.3, subsampling_rate=0.8,
                            min_instances_per_node=10, seed=3)
# Share of the measured best step from the mean towards the prediction that is taken; the measured
# step is uncertain on few rows, and too long a step costs more than too short a one.
IMPUTE_CAUTION = 0.75
# Most rows that a task of an imputation should read; a wide row takes about 2 KB in memory.
IMPUTE_TASK_ROWS = 50_000

FEATURES = "__features"
_FEATURES = FEATURES


def _finite(c: Column) -> Column:
    x = c.cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def fit_fill_values(df: DataFrame, predictors: list[str]) -> list[float]:
    """Per predictor, a value below its minimum on ``df`` (0 for a column with no value)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full(len(predictors), np.inf), np.full(len(predictors), -np.inf)
        for batch in batches:
            for i, column in enumerate(batch.columns):
                x = column.to_numpy(zero_copy_only=False)
                x = x[np.isfinite(x)]
                if len(x):
                    low[i], high[i] = min(low[i], x.min()), max(high[i], x.max())
        some = np.flatnonzero(low <= high)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(low[some]), pa.array(high[some])], names=["i", "low", "high"])

    fills = [0.0] * len(predictors)
    if predictors:
        values = df.select(*(qcol(c).cast("double").alias(f"p{i}") for i, c in enumerate(predictors)))
        found = values.mapInArrow(measure, "i long, low double, high double").groupBy("i").agg(F.min("low"), F.max("high"))
        for i, low, high in found.collect():
            fills[i] = low - max(1.0, high - low)
    return fills


def assemble(df: DataFrame, predictors: list[str], fills: list[float], keep: list[str]) -> DataFrame:
    """``keep`` columns plus one ``__features`` vector, with fitted fills for missing values."""
    values = F.array(*(qcol(c).cast("double") for c in predictors))
    filled = F.zip_with(values, F.lit(fills), lambda x, fill: F.coalesce(_finite(x), fill))
    rows = df.select(*map(qcol, keep), array_to_vector(filled).alias("__dense"))
    sized = VectorSizeHint(inputCol="__dense", size=len(predictors), handleInvalid="optimistic").transform(rows)
    # The assembler stores a vector of mostly zeros as a sparse one.
    return VectorAssembler(inputCols=["__dense"], outputCol=_FEATURES).transform(sized).select(*map(qcol, keep), _FEATURES)


def _tree_columns(model, df: DataFrame, rounds: int, prefix: str = "__t") -> tuple[DataFrame, list[Column]]:
    """Add each of the first ``rounds`` trees' outputs; return the weighted terms of the margin."""
    trees = model.trees[:rounds]
    weights = model.treeWeights[:rounds]
    out = df
    for i, tree in enumerate(trees):
        tree.setFeaturesCol(_FEATURES)
        tree.setPredictionCol(f"{prefix}{i}")
        out = tree.transform(out)
    return out, [F.lit(float(w)) * F.col(f"{prefix}{i}") for i, w in enumerate(weights)]


def best_round(curve: list[tuple[int, float | None]], patience: int) -> int:
    """First round with the highest AUC, stopping once ``patience`` rounds bring no gain."""
    best, best_auc = 1, None
    for rnd, auc in curve:
        if auc is not None and (best_auc is None or auc > best_auc):
            best, best_auc = rnd, auc
        elif rnd - best >= patience:
            break
    return best


def split_counts(model, rounds: int, n_features: int) -> list[int]:
    """Number of splits on each feature index within the first ``rounds`` trees."""
    counts: Counter[int] = Counter()
    for tree in model.trees[:rounds]:
        counts.update(int(i) for i in re.findall(r"If \(feature (\d+)", tree.toDebugString))
    return [counts.get(i, 0) for i in range(n_features)]


def cut_model(model, rounds: int):
    """The MLlib classifier made of the first ``rounds`` trees of ``model``; it can be saved and loaded as any other."""
    context, java = SparkContext.getOrCreate(), model._java_obj
    gateway, jvm = context._gateway, context._jvm
    trees = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(jvm.double, rounds)
    for k, (tree, weight) in enumerate(zip(java.trees()[:rounds], java.treeWeights()[:rounds], strict=True)):
        trees[k], weights[k] = tree, weight
    cut = GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(java.uid(), trees, weights))
    return cut.setFeaturesCol(FEATURES)


def native_scores(model, matrix: DataFrame, keep: list[str], out: str = "score") -> DataFrame:
    """Positive-class probability of an MLlib classifier for rows with an assembled vector."""
    return model.transform(matrix).select(*map(qcol, keep), vector_to_array(F.col("probability"))[1].alias(out))


@dataclass
class BoostedModel:
    """A fitted ensemble cut at its best round, with the fills and names of its predictors.

    ``curve`` has the AUC after each round by score ranges; ``valid_auc`` is exact for the best round.
    """

    model: object
    predictors: list[str]
    fills: list[float]
    rounds: int
    curve: list[tuple[int, float | None]] = field(default_factory=list)
    valid_auc: float | None = None

    def importances(self) -> list[tuple[str, int]]:
        return list(zip(self.predictors, split_counts(self.model, self.rounds, len(self.predictors))))

    def importance_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(self.importances(), "feature string, importance bigint")

    def predict(self, df: DataFrame, keep: list[str], out: str = "score") -> DataFrame:
        """Positive-class probability of the first ``rounds`` trees: 1 / (1 + exp(-2 * margin))."""
        return self.predict_vectors(assemble(df, self.predictors, self.fills, keep), keep, out)

    def predict_vectors(self, matrix: DataFrame, keep: list[str], out: str = "score") -> DataFrame:
        """``predict`` on rows that already carry the assembled ``__features`` vector."""
        return native_scores(cut_model(self.model, self.rounds), matrix, keep, out)


def fit_classifier(train: DataFrame, valid: DataFrame, predictors: list[str], label: str = "TARGET",
                   params: BoostParams = BoostParams()) -> BoostedModel:
    """Train boosted trees on ``train``; keep the prefix with the best AUC on ``valid``."""
    fills = fit_fill_values(train, predictors)
    train_m = assemble(train, predictors, fills, [label])
    valid_m = assemble(valid, predictors, fills, [label])
    return fit_vectors(train_m, valid_m, predictors, fills, label, params)


def fit_vectors(train: DataFrame, valid: DataFrame, predictors: list[str], fills: list[float],
                label: str = "TARGET", params: BoostParams = BoostParams()) -> BoostedModel:
    """``fit_classifier`` on rows that already carry the assembled ``__features`` vector."""
    model, curve = boost(train, valid, label, FEATURES, params)
    fitted = BoostedModel(model, list(predictors), fills, best_round(curve, params.patience), curve)
    fitted.valid_auc = roc_auc(fitted.predict_vectors(valid, [label]), label, "score").first().auc
    return fitted


def _regressor(params: BoostParams, label: str) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=_FEATURES, labelCol=label, maxIter=params.max_iter, maxDepth=params.max_depth,
        stepSize=params.step_size, subsamplingRate=params.subsampling_rate,
        featureSubsetStrategy=params.feature_subset, minInstancesPerNode=params.min_instances_per_node,
        maxBins=params.max_bins, seed=params.seed, checkpointInterval=10,
    )


def _fit_imputation(rows: DataFrame, params: BoostParams) -> tuple[object, int, float, float]:
    """Model, rounds to use, step from the mean towards the prediction, and the mean of ``__label``.

    A quarter of the rows is held out first. For every number of rounds the best step is the regression of
    the held-out values on the predictions; with the pair of the lowest squared error, all rows are fitted.
    """
    parts = rows.withColumn("__held", F.pmod(F.xxhash64(vector_to_array(F.col(_FEATURES))), F.lit(4)) == 0)
    mean = rows.agg(F.avg("__label")).first()[0]
    if parts.where(~F.col("__held")).isEmpty():
        return None, 0, 0.0, mean
    model = _regressor(params, "__label").fit(parts.where(~F.col("__held")))
    trees = read_trees(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, len(trees.roots)))
        for batch in batches:
            if len(batch):
                off = trees.margins(np.stack(batch["x"])) - mean
                total += np.stack([(off * off).sum(axis=0), (off * (batch["y"].to_numpy() - mean)[:, None]).sum(axis=0)])
        yield pd.DataFrame({"m": np.arange(len(trees.roots)), "square": total[0], "product": total[1]})

    sums = parts.where("__held").select(F.col("__label").alias("y"), vector_to_array(F.col(_FEATURES)).alias("x")).mapInPandas(
        measure, "m long, square double, product double").groupBy("m").agg(F.sum("square"), F.sum("product")).collect()
    gains = [(max(p, 0.0) ** 2 / s, -m, max(p, 0.0) / s) for m, s, p in sums if s > 0]
    gain, m, step = max(gains, default=(0.0, 0, 0.0))
    if not gain:
        return None, 0, 0.0, mean
    return _regressor(replace(params, max_iter=1 - m), "__label").fit(rows), 1 - m, min(step, 1.0) * IMPUTE_CAUTION, mean


def spread_rows(df: DataFrame, most: int) -> DataFrame:
    """``df`` in partitions of about ``most`` rows, or as it is if none holds more.

    A well compressed file of millions of rows is read as one partition, however wide its rows become.
    """
    parts = df.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"))
    found = parts.agg(F.max("rows").alias("largest"), F.sum("rows").alias("rows")).first()
    return df.repartition(-(-found.rows // most)) if (found.largest or 0) > most else df


def model_impute(df: DataFrame, targets: list[str], predictors: list[str], by: str = "split",
                 params: BoostParams = IMPUTE_PARAMS, parallelism: int = 8) -> DataFrame:
    """Fill each target column where it is missing with a regression ensemble trained, per ``by``
    group, on that group's rows where the target is present. Present values are never changed.

    Predictions are drawn towards the group's mean as far as held-out rows ask for, so a column that
    can't be predicted gets its mean. A group without any present value raises ``ValueError``.
    The input is first checkpointed to the session's checkpoint folder, so the fills and every fit
    read stored rows instead of re-planning and re-running the input's lineage, in partitions whose
    number grows with the rows; up to ``parallelism`` independent fits run as concurrent Spark jobs. The result is checkpointed too.
    """
    from concurrent.futures import ThreadPoolExecutor

    from tallyframe.sources.fs import shared_root

    shared_root(df.sparkSession)
    base = spread_rows(df, IMPUTE_TASK_ROWS).checkpoint()
    fills = fit_fill_values(base, predictors)
    matrix = assemble(base, predictors, fills, list(df.columns)).persist()
    present = matrix.groupBy(qcol(by).alias("group")).agg(*(F.count(qcol(t)).alias(f"n{k}") for k, t in enumerate(targets)))
    counts = {r["group"]: r for r in present.collect() if r["group"] is not None}
    for group, row in counts.items():
        for k, target in enumerate(targets):
            if not row[f"n{k}"]:
                raise ValueError(f"{target} has no value to learn from where {by} is {group!r}")
    tasks = [(k, target, group) for k, target in enumerate(targets) for group in sorted(counts)]

    def fit(task):
        _, target, group = task
        rows = matrix.where((qcol(by) == F.lit(group)) & qcol(target).isNotNull())
        return _fit_imputation(rows.select(_FEATURES, qcol(target).cast("double").alias("__label")), params)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        models = list(pool.map(fit, tasks))
    out, filled = matrix, {}
    for (k, target, group), (model, rounds, step, mean) in zip(tasks, models):
        value = F.lit(mean)
        if step:
            out, terms = _tree_columns(model, out, rounds, f"__t{len(filled)}_{k}_{group}_")
            value = value + F.lit(step) * (sum(terms[1:], terms[0]) - F.lit(mean))
        filled.setdefault(target, []).append((qcol(by) == F.lit(group), value))
    columns = [F.coalesce(qcol(c), *(F.when(own, value) for own, value in filled.get(c, []))).alias(c) for c in df.columns]
    result = out.select(*columns).checkpoint()
    matrix.unpersist()
    return result
