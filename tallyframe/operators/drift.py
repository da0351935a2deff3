"""How far the values of two parts of a table lie apart, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def largest_share_gap(counts: DataFrame, keys: Sequence[str], value: str, parts: tuple[str, str], ranges: int = 64) -> DataFrame:
    """Per group, the largest difference, over all x, between the two parts' shares of values up to x.

    ``counts`` has one row for each distinct value of a group, with the rows of either part in the columns
    ``parts``. It is read several times. A group's values are first cut into ranges of about equal size, so that
    running totals are only formed within a range, next to the totals of the ranges before it. The result is in
    ``distance``; null if either part has no rows.
    """
    keys, (a, b) = list(keys), parts
    whole = counts.groupBy(*keys).agg(
        F.sum(a).alias("__all_a"), F.sum(b).alias("__all_b"), F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 10000).alias("__bounds"))
    ranged = counts.join(whole, keys).withColumn("__range", F.size(F.filter("__bounds", lambda x: x < F.col(value)))).drop("__bounds")
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*keys, "__range").agg(F.sum(a).alias("__a"), F.sum(b).alias("__b")).select(
        *keys, "__range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("__a", "__b")))
    upto = Window.partitionBy(*keys, "__range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    shares = ranged.join(before, [*keys, "__range"]).select(
        *keys, F.try_divide(F.col("__a_before") + F.sum(a).over(upto), "__all_a").alias("__a"),
        F.try_divide(F.col("__b_before") + F.sum(b).over(upto), "__all_b").alias("__b"))
    return shares.groupBy(*keys).agg(F.max(F.abs(F.col("__a") - F.col("__b"))).alias("distance"))


def share_difference(counts: DataFrame, keys: Sequence[str], parts: tuple[str, str]) -> DataFrame:
    """Per group, half the sum over all values of the absolute difference between the two parts' shares, as ``distance``."""
    keys, (a, b) = list(keys), parts
    whole = counts.groupBy(*keys).agg(F.sum(a).alias("__all_a"), F.sum(b).alias("__all_b"))
    gap = F.abs(F.try_divide(a, "__all_a") - F.try_divide(b, "__all_b"))
    return counts.join(whole, keys).groupBy(*keys).agg((F.sum(gap) / 2).alias("distance"))
