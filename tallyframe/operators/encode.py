"""Encoders: category vocabularies, indicator (one-hot) columns, integer codes and group statistics.

Encoders that change the schema have a *fit* step that computes a vocabulary with one small
aggregation and brings it to the driver, and an *apply* step that is a single ``select``. Group
statistics are computed with one aggregation and attached with an equi-join, which adaptive
execution turns into a broadcast when it measures the statistics side as small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import qcol
from tallyframe.operators.ranks import exact_median


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in ex]


def dummy_name(column: str, value: str | None) -> str:
    return f"{column}_{'nan' if value is None else value}"


def category_vocabulary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every distinct value of every text column, plus one NULL entry per column.

    Columns: ``column``, ``value``, ``rows`` (rows holding the value), ``position`` (1-based rank by
    Unicode code point, NULL last) and ``dummy`` (``{column}_{value}``, ``nan`` for NULL; dummies of one
    column that are equal ignoring case get ``_2``, ``_3``, ... in position order).
    """
    columns = string_columns(df) if columns is None else list(columns)
    spark = df.sparkSession
    if not columns:
        schema = "column string, value string, rows bigint, position int, dummy string"
        return spark.createDataFrame([], schema)
    stacked = df.select(*map(qcol, columns)).unpivot([], list(columns), "column", "value")
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    nulls = spark.createDataFrame([(c, None, 0) for c in columns], "column string, value string, rows bigint")
    counts = counts.unionByName(nulls).groupBy("column", "value").agg(F.sum("rows").cast("bigint").alias("rows"))
    # UTF-8 byte order, which Spark uses for strings, equals Unicode code point order.
    pos = Window.partitionBy("column").orderBy(F.col("value").asc_nulls_last())
    ranked = counts.withColumn("position", F.row_number().over(pos).cast("int"))
    base = F.concat(F.col("column"), F.lit("_"), F.coalesce(F.col("value"), F.lit("nan")))
    ranked = ranked.withColumn("__base", base)
    same = Window.partitionBy("column", F.lower(F.col("__base"))).orderBy("position")
    ranked = ranked.withColumn("__dup", F.row_number().over(same))
    dummy = F.when(F.col("__dup") > 1, F.concat(F.col("__base"), F.lit("_"), F.col("__dup").cast("string")))
    return ranked.select(
        "column", "value", "rows", "position", F.coalesce(dummy, F.col("__base")).alias("dummy")
    )


def collect_vocabulary(vocab: DataFrame, with_null: bool = True) -> dict[str, list[tuple[str | None, str]]]:
    """Bring a vocabulary to the driver: ``{column: [(value, dummy), ...]}`` in position order."""
    rows = vocab.select("column", "value", "position", "dummy").collect()
    out: dict[str, list[tuple[str | None, str, int]]] = {}
    for r in rows:
        if r.value is None and not with_null:
            continue
        out.setdefault(r.column, []).append((r.value, r.dummy, r.position))
    return {c: [(v, d) for v, d, _ in sorted(items, key=lambda t: t[2])] for c, items in out.items()}


def one_hot_columns(vocab: Mapping[str, Sequence[tuple[str | None, str]]], prefix: str = "") -> list[Column]:
    """Indicator columns for a fitted vocabulary: 1 where the value matches (NULL matches NULL), else 0."""
    out = []
    for column, entries in vocab.items():
        for value, dummy in entries:
            out.append(qcol(column).eqNullSafe(F.lit(value)).cast("int").alias(prefix + dummy))
    return out


def one_hot(df: DataFrame, vocab: Mapping[str, Sequence[tuple[str | None, str]]], keep_original: bool = False) -> DataFrame:
    """Replace each vocabulary column by its indicator columns, in one projection."""
    encoded = set(vocab)
    kept = [qcol(c) for c in df.columns if keep_original or c not in encoded]
    return df.select(*kept, *one_hot_columns(vocab))


def factorize(df: DataFrame, columns: Sequence[str], order_col: str) -> DataFrame:
    """Integer codes 0, 1, 2, ... in order of first appearance by ``order_col``; NULL becomes -1.

    One aggregation finds each value's first appearance; codes are ranked over the distinct values,
    checkpointed (one row per value) so the input is scanned once for all columns, and attached with
    one join per column. The code list is shared by every row of ``df``.
    """
    from tallyframe.sources.fs import shared_root

    shared_root(df.sparkSession)
    stacked = df.select(qcol(order_col).alias("__o"), *map(qcol, columns)).unpivot(
        ["__o"], list(columns), "__column", "__value"
    )
    first = stacked.where(F.col("__value").isNotNull()).groupBy("__column", "__value").agg(
        F.min("__o").alias("__first")
    )
    w = Window.partitionBy("__column").orderBy("__first", "__value")
    codes = first.withColumn("__code", (F.row_number().over(w) - 1).cast("int")).checkpoint()
    out = df
    for i, c in enumerate(columns):
        table = codes.where(F.col("__column") == c).select(
            F.col("__value").alias(f"__v{i}"), F.col("__code").alias(f"__c{i}")
        )
        out = out.join(table, qcol(c) == F.col(f"__v{i}"), "left")
    return out.select(
        *[
            F.coalesce(F.col(f"__c{columns.index(c)}"), F.lit(-1)).cast("int").alias(c) if c in columns else qcol(c)
            for c in df.columns
        ]
    )


def group_stat_encode(df: DataFrame, keys: Sequence[str], stats: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """Attach per-group aggregates to every row; rows with a NULL key get NULL (no group)."""
    gk = list(by) + list(keys)
    valid = F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    table = df.where(valid).groupBy(*gk).agg(*stats)
    return df.join(table, gk, "left")


def group_mean_encode(df: DataFrame, key: str, value: str, out: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Each row gets the mean of ``value`` over the rows of its ``key`` group (within ``by``)."""
    out = out or f"{key}_{value}_mean"
    return group_stat_encode(df, [key], [F.avg(qcol(value)).alias(out)], by)


def group_count_encode(df: DataFrame, key: str, value: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Each row gets the number of present ``value`` entries in its ``key`` group."""
    return group_stat_encode(df, [key], [F.count(qcol(value)).alias(out)], by)


def group_median_encode(df: DataFrame, key: str, value: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Each row gets the exact median of ``value`` in its ``key`` group (within ``by``)."""
    med = exact_median(df, list(by) + [key], value, out=out)
    return df.join(med, list(by) + [key], "left")


def ratio_to_group_mean(
    df: DataFrame,
    amounts: Sequence[str],
    keys: Sequence[str],
    by: Sequence[str] = (),
    name: str = "{key}_{amount}_CORRESPONDIG_AGG",
) -> DataFrame:
    """For every amount and key, the amount divided by its group's mean (NULL for a NULL key or a 0 mean).

    All group means come from one aggregation over the rows unpivoted by key, checkpointed to the
    session's checkpoint folder (one row per group, so it is small) so that the input is scanned and
    aggregated once rather than once per key; each key's means are then attached with one equi-join
    on ``by`` and the key value, which adaptive execution broadcasts when it measures them small.
    """
    from tallyframe.sources.fs import shared_root

    by = list(by)
    shared_root(df.sparkSession)
    stacked = df.select(*map(qcol, by), *map(qcol, amounts), *[qcol(k).alias(f"__k_{k}") for k in keys])
    stacked = stacked.unpivot(by + list(amounts), [f"__k_{k}" for k in keys], "__attr", "__val")
    means = stacked.where(F.col("__val").isNotNull()).groupBy(*by, "__attr", "__val").agg(
        *[F.avg(qcol(a)).alias(f"__m_{j}") for j, a in enumerate(amounts)]
    ).checkpoint()
    out = df
    ratio_cols = []
    for i, k in enumerate(keys):
        table = means.where(F.col("__attr") == f"__k_{k}").select(
            *[F.col(b).alias(f"__b{i}_{b}") for b in by],
            F.col("__val").alias(f"__v{i}"),
            *[F.col(f"__m_{j}").alias(f"__m{i}_{j}") for j in range(len(amounts))],
        )
        cond = qcol(k) == F.col(f"__v{i}")
        for b in by:
            cond = cond & (qcol(b) == F.col(f"__b{i}_{b}"))
        out = out.join(table, cond, "left")
        for j, a in enumerate(amounts):
            ratio_cols.append((k, a, F.try_divide(qcol(a), F.col(f"__m{i}_{j}")).alias(name.format(key=k, amount=a))))
    ordered = [c for a in amounts for k in keys for (kk, aa, c) in ratio_cols if kk == k and aa == a]
    return out.select(*map(qcol, df.columns), *ordered)


_STAT_NAMES = ("mean", "sum", "count", "std", "var", "max", "min", "median")
UNDEFINED = -999.0


def _finish_stats(prefix: str, n: Column, s: Column, mean: Column, var: Column, mx: Column, mn: Column,
                  median: Column) -> list[Column]:
    """Statistic columns with ``UNDEFINED`` where a statistic has too few values."""
    u = F.lit(UNDEFINED)
    some = n > 0
    two = n > 1
    return [
        F.when(some, mean).otherwise(u).cast("double").alias(f"{prefix}_mean"),
        F.coalesce(s, F.lit(0.0)).cast("double").alias(f"{prefix}_sum"),
        n.cast("bigint").alias(f"{prefix}_count"),
        F.when(two, F.sqrt(var)).otherwise(u).cast("double").alias(f"{prefix}_std"),
        F.when(two, var).otherwise(u).cast("double").alias(f"{prefix}_var"),
        F.when(some, mx).otherwise(u).cast("double").alias(f"{prefix}_max"),
        F.when(some, mn).otherwise(u).cast("double").alias(f"{prefix}_min"),
        F.when(some, median).otherwise(u).cast("double").alias(f"{prefix}_median"),
    ]


def category_stats_encode(fit: DataFrame, apply: DataFrame, category: str, value: str,
                          prefix: str | None = None) -> DataFrame:
    """Fit mean, sum, count, std, var, max, min and median of ``value`` per ``category`` on ``fit``
    and attach them to every row of ``apply`` as ``{prefix}_{statistic}``.

    An undefined statistic is -999; a category that is NULL or unseen in ``fit`` gets NULL.
    """
    prefix = prefix or category
    v = qcol(value).cast("double")
    groups = fit.where(qcol(category).isNotNull())
    basic = groups.groupBy(category).agg(
        F.count(v).alias("__n"), F.sum(v).alias("__s"), F.avg(v).alias("__mean"),
        F.var_samp(v).alias("__var"), F.max(v).alias("__max"), F.min(v).alias("__min"),
    )
    med = exact_median(groups, [category], value, out="__median")
    stats = basic.join(med, category, "left").select(
        qcol(category),
        *_finish_stats(prefix, F.col("__n"), F.col("__s"), F.col("__mean"), F.col("__var"),
                       F.col("__max"), F.col("__min"), F.col("__median")),
    )
    return apply.join(stats, category, "left")


def oof_stats_encode(df: DataFrame, category: str, value: str, fold: str, k: int,
                     prefix: str | None = None) -> DataFrame:
    """Out-of-fold version of ``category_stats_encode``: a row in fold f is encoded with the
    statistics of the rows of the other folds.

    Rows are first collapsed to distinct ``(category, fold, value)`` with a multiplicity; each of those
    is copied to the ``k - 1`` folds it describes, and the statistics are weighted aggregates over the
    copies, so the data grows by at most ``k - 1`` times its distinct values, never by row pairs.
    """
    prefix = prefix or f"{category}_{value}"
    v = qcol(value).cast("double")
    base = df.where(qcol(category).isNotNull()).groupBy(category, fold, v.alias("__v")).agg(
        F.count(F.lit(1)).alias("__w")
    )
    targets = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda f: f != F.col(fold))
    other = base.select(qcol(category), F.explode(targets).alias("__target"), "__v", "__w")
    present = F.col("__v").isNotNull()
    sums = other.groupBy(category, "__target").agg(
        F.sum(F.when(present, F.col("__w")).otherwise(0)).alias("__n"),
        F.sum(F.col("__v") * F.col("__w")).alias("__s"),
        F.max("__v").alias("__max"),
        F.min("__v").alias("__min"),
    ).withColumn("__mean", F.try_divide(F.col("__s"), F.col("__n").cast("double")))
    spread = other.join(sums.select(category, "__target", "__mean"), [category, "__target"]).groupBy(
        category, "__target"
    ).agg(F.sum(F.col("__w") * F.pow(F.col("__v") - F.col("__mean"), 2)).alias("__m2"))
    med = exact_median(other, [category, "__target"], "__v", weight="__w", out="__median")
    stats = (
        sums.join(spread, [category, "__target"], "left")
        .join(med, [category, "__target"], "left")
        .withColumn("__var", F.try_divide(F.col("__m2"), (F.col("__n") - 1).cast("double")))
    )
    stats = stats.select(
        qcol(category), F.col("__target").alias(fold),
        *_finish_stats(prefix, F.col("__n"), F.col("__s"), F.col("__mean"), F.col("__var"),
                       F.col("__max"), F.col("__min"), F.col("__median")),
    )
    return df.join(stats, [category, fold], "left")
