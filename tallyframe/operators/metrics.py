"""Area under the ROC curve as a distributed aggregation.

AUC = P(score of a random positive > score of a random negative), ties counting half. Rows are first
collapsed to one row per distinct (group, score) with class counts; those are cut into score ranges
by approximate quantiles; cumulative negatives come from per-range totals plus a window inside one
range. Nothing is collected, and no group is ranked inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import col


def roc_auc(
    df: DataFrame,
    label: str | Column,
    score: str | Column,
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """One row per ``by`` group: ``rows``, ``positives`` and ``auc`` (NULL when a class is empty).

    Rows with a missing label or score aren't used; a group that has no others still gets its row, with
    0 rows. With no ``by`` the result has one row. Scores are ranked in ``buckets`` ranges per group,
    by default as many as the session has shuffle partitions.
    """
    by = list(by)
    buckets = buckets or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    base = df.select(*by, col(label).cast("int").alias("__y"), col(score).cast("double").alias("__s"))
    used = F.col("__y").isNotNull() & F.col("__s").isNotNull() & ~F.isnan("__s")
    base = base.select(*by, F.when(used, F.col("__y")).alias("__y"), F.when(used, F.col("__s")).alias("__s"))
    if not by:
        base = base.where(F.col("__s").isNotNull())
    counts = base.groupBy(*by, "__s").agg(
        F.count_if(F.col("__y") == 1).alias("__pos"), F.count_if(F.col("__y") != 1).alias("__neg")
    )
    fracs = [i / buckets for i in range(1, buckets)]
    if by:
        bounds = counts.groupBy(*by).agg(F.percentile_approx("__s", fracs, 10000).alias("__bounds"))
        ranged = counts.join(bounds, by)
        bounds_col = F.col("__bounds")
    else:
        # A single group: its range bounds are one small array, applied as a literal.
        row = counts.agg(F.percentile_approx("__s", fracs, 10000).alias("b")).first()
        ranged = counts
        bounds_col = F.array(*[F.lit(float(x)) for x in (row.b or [])]) if row.b else F.array(F.lit(0.0))
    ranged = ranged.withColumn("__b", F.coalesce(F.size(F.filter(bounds_col, lambda b: b < F.col("__s"))), F.lit(0)))
    if by:
        ranged = ranged.drop("__bounds")
    gcols = by
    per_bucket = ranged.groupBy(*gcols, "__b").agg(F.sum("__neg").alias("__bneg"))
    before = Window.partitionBy(*gcols).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__nb", F.coalesce(F.sum("__bneg").over(before), F.lit(0))).drop("__bneg")
    lower = Window.partitionBy(*gcols, "__b").orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.join(per_bucket, gcols + ["__b"]).withColumn(
        "__below", F.col("__nb") + F.coalesce(F.sum("__neg").over(lower), F.lit(0))
    )
    credit = F.col("__pos") * (F.col("__below") + 0.5 * F.col("__neg"))
    out = ranged.groupBy(*gcols).agg(
        F.coalesce(F.sum(F.col("__pos") + F.col("__neg")), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("__pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.try_divide(F.sum(credit).cast("double"),
                     (F.sum("__pos").cast("double") * F.sum("__neg").cast("double"))).alias("auc"),
    )
    return out
