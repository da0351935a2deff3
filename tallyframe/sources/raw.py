"""Typed reading of the raw credit tables (Parquet or headed CSV).

Every reader applies the declared types and turns NaN, and for CSV the usual missing-value tokens,
into NULL on entry, so that later aggregates skip missing values the same way everywhere.
The projection is a plain ``select``: Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import nan_to_null, qcol
from tallyframe.sources.schemas import DECLARED, MISSING_TOKENS


_WHOLE = r"\A[+-]?[0-9]+(\.0+)?\z"
_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_text(c: Column, target: str) -> Column:
    """Text as a value of type ``target``, or null if it isn't one. Whole numbers may end in ``.0``."""
    if target in ("tinyint", "smallint", "int", "bigint"):
        return F.when(c.rlike(_WHOLE), F.regexp_replace(c, r"\.0+", "").try_cast(target))
    if target in ("float", "double"):
        return F.when(c.rlike(_NUMBER), c.try_cast(target))
    return c if target == "string" else c.try_cast(target)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def apply_declared_types(df: DataFrame, declared: dict[str, str]) -> DataFrame:
    """Cast declared columns, and turn NaN into NULL in every floating-point column."""
    out = []
    for field in df.schema.fields:
        c = qcol(field.name)
        target = declared.get(field.name)
        if target is not None and field.dataType.simpleString() != target:
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                c = nan_to_null(c)
            c = c.try_cast(target) if isinstance(field.dataType, T.StringType) else c.cast(target)
        is_float = (target in ("double", "float")) or (
            target is None and isinstance(field.dataType, (T.DoubleType, T.FloatType))
        )
        if is_float:
            c = nan_to_null(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared types, NaN as NULL."""
    df = spark.read.parquet(table_path(root, name))
    return apply_declared_types(df, DECLARED.get(name, {}))


def missing_to_null(c: Column) -> Column:
    """NULL where a text is one of the usual tokens for a missing value."""
    return F.when(~F.trim(c).isin(*MISSING_TOKENS), c)


def csv_scan(spark: SparkSession, path: str, declared: dict[str, str] | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read a headed CSV export, in which a doubled quote inside quotes is one quote.

    With ``declared`` types every column is read as text, missing tokens become NULL and the text
    is parsed (an unparsable value becomes NULL instead of failing the job; ``1.0`` is a whole number).
    Without it, types are inferred, which needs an extra pass over the file. ``multi_line`` allows line
    breaks inside quotes; a file is then read by one task.
    """
    if declared is None:
        df = spark.read.csv(path, header=True, inferSchema=True, nanValue="NaN", escape='"', multiLine=multi_line)
        return apply_declared_types(df, {})
    raw = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=multi_line)
    cols = []
    for name in raw.columns:
        c = missing_to_null(qcol(name))
        target = declared.get(name)
        if target is not None and target != "string":
            c = parse_text(F.trim(c), target)
        cols.append(c.alias(name))
    return apply_declared_types(raw.select(*cols), declared)
