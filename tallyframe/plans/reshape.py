"""Turning a wide per-applicant row into one row per feature group (segment, column or category)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import qcol


def explode_rows(df: DataFrame, id_cols: Sequence[str], rows: Sequence[Sequence[Column]]) -> DataFrame:
    """One output row per entry of ``rows`` for every input row.

    Each entry is a list of aliased columns (literals or references to the wide row); all entries
    must name the same fields with the same types. A generator over each row, not a join.
    """
    structs = [F.struct(*entry) for entry in rows]
    exploded = df.select(*map(qcol, id_cols), F.explode(F.array(*structs)).alias("__row"))
    return exploded.select(*map(qcol, id_cols), "__row.*")


def text(value) -> Column:
    return F.lit(value).cast("string")
