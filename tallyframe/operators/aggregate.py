"""Keyed aggregations driven by ``{column: [function, ...]}`` specs.

Every operator here is one ``groupBy(...).agg(...)``: Spark computes partial aggregates on the map
side, so a key that holds a large share of the rows still reaches the shuffle as one partial row per
map task. Segments (status subsets) are conditional aggregates in that same pass, never extra scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import qcol

# Spec function name -> (output token, builder of the aggregate over a value column).
# ``sum`` of an all-missing group is 0; ``var``/``std`` are sample statistics (NULL below two values).
_BUILDERS = {
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "mean": lambda c: F.avg(c),
    "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)),
    "var": lambda c: F.var_samp(c),
    "std": lambda c: F.stddev_samp(c),
    "count": lambda c: F.count(c),
    "nunique": lambda c: F.count_distinct(c),
    "median": lambda c: F.median(c),
}

AGG_FUNCTIONS = tuple(_BUILDERS) + ("size",)

# Output type of each function, given a double input.
_RESULT_TYPE = {"count": "bigint", "nunique": "bigint", "size": "bigint"}


def aggregate_expr(fn: str, value: Column, segment: Column | None = None) -> Column:
    """One spec function over ``value``, restricted to rows where ``segment`` holds.

    Restricted statistics of a key with no row in the segment are NULL, sums and counts included.
    """
    fn = fn.lower()
    if fn == "size":
        expr = F.count(F.lit(1)) if segment is None else F.count_if(segment)
    else:
        v = value if segment is None else F.when(segment, value)
        expr = _BUILDERS[fn](v)
    if segment is not None:
        expr = F.when(F.count_if(segment) > 0, expr)
    target = _RESULT_TYPE.get(fn, "double")
    return expr.cast(target)


def spec_columns(
    spec: Mapping[str, Sequence[str]],
    prefix: str = "",
    segment: Column | None = None,
    upper: bool = True,
) -> list[Column]:
    """Aggregate columns named ``{prefix}{column}_{FUNCTION}`` for a spec."""
    out = []
    for column, fns in spec.items():
        for fn in fns:
            token = fn.upper() if upper else fn
            out.append(aggregate_expr(fn, qcol(column), segment).alias(f"{prefix}{column}_{token}"))
    return out


def spec_aggregate(
    df: DataFrame, keys: Sequence[str], spec: Mapping[str, Sequence[str]], prefix: str = ""
) -> DataFrame:
    """``groupBy(keys)`` with every ``column: [functions]`` of the spec, one output per pair."""
    return df.groupBy(*keys).agg(*spec_columns(spec, prefix))


def segment_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    spec: Mapping[str, Sequence[str]],
    segments: Mapping[str, Column | None],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Repeat a spec over row subsets in one aggregation pass.

    ``segments`` maps an output prefix such as ``"ACTIVE_"`` to a row condition (``None`` for all rows).
    A key without any row in a segment gets NULL in all of that segment's outputs.
    """
    cols = list(extra)
    for prefix, cond in segments.items():
        cols.extend(spec_columns(spec, prefix, cond))
    return df.groupBy(*keys).agg(*cols)


def aggregate_all(
    df: DataFrame,
    keys: Sequence[str],
    functions: Sequence[str],
    prefix: str = "",
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Apply one function list to every non-key, non-excluded column."""
    skip = set(keys) | set(exclude)
    spec = {c: list(functions) for c in df.columns if c not in skip}
    return spec_aggregate(df, keys, spec, prefix)


def share_columns(
    column: str, values: Sequence, names: Sequence[str], segment: Column | None = None
) -> list[Column]:
    """Fraction of a key's rows whose ``column`` equals each value (NULL equals NULL)."""
    out = []
    for value, name in zip(values, names):
        hit = qcol(column).eqNullSafe(F.lit(value)).cast("double")
        out.append(aggregate_expr("mean", hit, segment).alias(name))
    return out
