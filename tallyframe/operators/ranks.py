"""Exact order statistics without sending a whole group to one task.

Both operators first cut each group into value ranges, count the ranges (a small table), and turn
those counts into cumulative offsets. Only then is a window used, and only inside one range, so a
group that holds a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import HASH_BITS, col


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    weight: str | Column | None = None,
    out: str = "median",
    buckets: int = 64,
) -> DataFrame:
    """Exact median of ``value`` per group: the mean of the two middle values for an even count.

    NULL values and NULL keys are skipped. ``weight`` gives each row a multiplicity (default 1).
    Returns one row per group: ``keys``, ``out``.
    """
    keys = list(keys)
    v = col(value).cast("double")
    w = F.lit(1).cast("bigint") if weight is None else col(weight).cast("bigint")
    rows = df.select(*keys, v.alias("__v"), w.alias("__w")).where(
        F.col("__v").isNotNull() & F.col("__w").isNotNull()
        & F.expr(" AND ".join([f"`{k}` IS NOT NULL" for k in keys]) or "true")
    )
    # Distinct values with multiplicity; map-side combine collapses repeated values. The three
    # passes below read it from the checkpoint folder instead of re-scanning the input.
    from tallyframe.sources.fs import shared_root

    shared_root(df.sparkSession)
    counts = rows.groupBy(*keys, "__v").agg(F.sum("__w").alias("__n")).checkpoint()
    fracs = [i / buckets for i in range(1, buckets)]
    groups = counts.groupBy(*keys).agg(
        F.sum("__n").alias("__total"),
        F.percentile_approx("__v", fracs, 10000).alias("__bounds"),
    )
    ranged = counts.join(groups, keys).withColumn(
        "__bucket", F.size(F.filter("__bounds", lambda b: b < F.col("__v")))
    )
    per_bucket = ranged.groupBy(*keys, "__bucket").agg(
        F.sum("__n").alias("__bn"), F.first("__total").alias("__total")
    )
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    lo = F.floor((F.col("__total") + 1) / 2)
    hi = F.floor(F.col("__total") / 2) + 1
    per_bucket = (
        per_bucket.withColumn("__before", F.coalesce(F.sum("__bn").over(before), F.lit(0)))
        .withColumn("__lo", lo)
        .withColumn("__hi", hi)
        .where(
            ((F.col("__before") < F.col("__lo")) & (F.col("__lo") <= F.col("__before") + F.col("__bn")))
            | ((F.col("__before") < F.col("__hi")) & (F.col("__hi") <= F.col("__before") + F.col("__bn")))
        )
        .select(*keys, "__bucket", "__before", "__lo", "__hi")
    )
    inside = ranged.select(*keys, "__bucket", "__v", "__n").join(per_bucket, keys + ["__bucket"])
    upto = Window.partitionBy(*keys, "__bucket").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("__cum", F.col("__before") + F.sum("__n").over(upto))
    prev = F.col("__cum") - F.col("__n")

    def covers(pos: str) -> Column:
        return (prev < F.col(pos)) & (F.col(pos) <= F.col("__cum"))

    return inside.groupBy(*keys).agg(
        ((F.max(F.when(covers("__lo"), F.col("__v"))) + F.max(F.when(covers("__hi"), F.col("__v")))) / 2)
        .alias(out)
    )


def hash_row_number(
    df: DataFrame,
    hash_col: str,
    tie_col: str,
    partition_cols: Sequence[str] = (),
    out: str = "row_index",
    bucket_bits: int = 12,
    with_total: str | None = None,
) -> DataFrame:
    """0-based position of each row within ``partition_cols`` when ordered by ``(hash_col, tie_col)``.

    ``hash_col`` must be a uniform hash in ``[0, 2**60)`` (see ``functions.key_hash``), so its top
    ``bucket_bits`` bits cut every partition into equal-sized ranges. With ``with_total`` the
    partition's row count is added as well.
    """
    pcols = list(partition_cols)
    shift = HASH_BITS - bucket_bits
    with_bucket = df.withColumn("__hb", F.shiftright(F.col(hash_col), shift))
    counts = with_bucket.groupBy(*pcols, "__hb").agg(F.count(F.lit(1)).alias("__c"))
    before = Window.partitionBy(*pcols).orderBy("__hb").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("__before", F.coalesce(F.sum("__c").over(before), F.lit(0)))
    if with_total:
        whole = Window.partitionBy(*pcols)
        counts = counts.withColumn(with_total, F.sum("__c").over(whole))
    counts = counts.drop("__c")
    within = Window.partitionBy(*pcols, "__hb").orderBy(hash_col, tie_col)
    ranked = with_bucket.join(counts, pcols + ["__hb"]).withColumn(
        out, F.col("__before") + F.row_number().over(within) - 1
    )
    return ranked.drop("__hb", "__before")
