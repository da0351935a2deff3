"""Projections, row filters and missing-value handling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import qcol, sentinel_to_null


def select_by_name(df: DataFrame, contains: Sequence[str] = (), excludes: Sequence[str] = ()) -> list[str]:
    """Names of columns that contain every substring in ``contains`` and none in ``excludes``."""
    return [
        c
        for c in df.columns
        if all(s in c for s in contains) and not any(s in c for s in excludes)
    ]


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the listed columns that are present; absent names are ignored."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present) if present else df


def predictor_columns(df: DataFrame, exclude: Iterable[str] = ("TARGET", "split")) -> list[str]:
    """Every column but the label, the split and identifier columns (``SK_ID_*``)."""
    ex = set(exclude)
    return [c for c in df.columns if c not in ex and not c.startswith("SK_ID_")]


def affix_columns(df: DataFrame, prefix: str = "", suffix: str = "", keep: Iterable[str] = ()) -> DataFrame:
    """Rename every column but ``keep`` to ``prefix + name + suffix`` in one projection."""
    keep = set(keep)
    return df.select(
        *[qcol(c) if c in keep else qcol(c).alias(f"{prefix}{c}{suffix}") for c in df.columns]
    )


def align_columns(train: DataFrame, test: DataFrame, label: str = "TARGET") -> tuple[DataFrame, DataFrame]:
    """Keep only the columns both sides share (plus the label on the train side), in train order."""
    shared = [c for c in train.columns if c in set(test.columns)]
    train_cols = shared + ([label] if label in train.columns and label not in shared else [])
    return train.select(*map(qcol, train_cols)), test.select(*map(qcol, shared))


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Remove rows equal to ``value``; rows where the column is NULL are kept."""
    return df.filter(~qcol(column).eqNullSafe(F.lit(value)))


def filter_segment(df: DataFrame, column: str, value) -> DataFrame:
    """Keep the rows whose ``column`` equals ``value`` exactly."""
    return df.filter(qcol(column) == F.lit(value))


def split_on_null(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(rows where ``column`` is present, rows where it is NULL)."""
    return df.filter(qcol(column).isNotNull()), df.filter(qcol(column).isNull())


def sentinels_to_null(df: DataFrame, columns: Iterable[str], sentinel=365243) -> DataFrame:
    """Replace a magic value with NULL in the listed columns, keeping column order."""
    targets = set(columns)
    return df.select(
        *[
            sentinel_to_null(qcol(c), sentinel).alias(c) if c in targets else qcol(c)
            for c in df.columns
        ]
    )


def fill_constant(df: DataFrame, columns: Iterable[str], value) -> DataFrame:
    """Replace NULL with a constant in the listed columns."""
    targets = set(columns)
    return df.select(
        *[F.coalesce(qcol(c), F.lit(value)).alias(c) if c in targets else qcol(c) for c in df.columns]
    )


def fill_mean(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Replace NULL with the column mean, computed per ``by`` group (or over all rows).

    Per group, the means are one partial aggregation, broadcast to the rows: a shuffle by a few groups
    would send each whole group to one task. They must fit in memory. Without groups the means are a single
    row, fetched to the driver like any fitted parameter and applied as literals.
    """
    means = df.groupBy(*by).agg(*[F.avg(qcol(c)).alias(f"__mean_{i}") for i, c in enumerate(columns)])
    idx = {c: i for i, c in enumerate(columns)}
    if not by:
        row = means.first()
        fills = {c: F.lit(row[f"__mean_{i}"]).cast("double") for c, i in idx.items()}
        joined = df
    else:
        joined = df.join(F.broadcast(means), list(by), "left")
        fills = {c: F.col(f"__mean_{i}") for c, i in idx.items()}
    return joined.select(
        *[F.coalesce(qcol(c), fills[c]).alias(c) if c in idx else qcol(c) for c in df.columns]
    )


def present(c: str) -> Column:
    return qcol(c).isNotNull()
