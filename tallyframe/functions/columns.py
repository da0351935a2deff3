"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it stays
inside whole-stage code generation and works with ANSI mode on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, blanks and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    """Column reference by exact name, even if the name holds dots or blanks."""
    return F.col(quote(name))


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b``; NULL when ``b`` is 0 or either side is missing."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def offset_ratio(a: ColumnOrName, b: ColumnOrName, offset: float = 1.0) -> Column:
    """``a / (offset + b)``; NULL when the divisor is 0 or either side is missing."""
    return F.try_divide(col(a).cast("double"), F.lit(offset) + col(b).cast("double"))


def difference(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a - b``; NULL when either side is missing."""
    return col(a) - col(b)


def positive_part(c: ColumnOrName) -> Column:
    """``c`` where it is above 0, else 0; a missing value also becomes 0."""
    x = col(c)
    return F.when(x > 0, x).otherwise(F.lit(0)).cast("double")


def indicator(c: ColumnOrName, value) -> Column:
    """1 where ``c`` equals ``value`` (NULL equals NULL), else 0."""
    return col(c).eqNullSafe(F.lit(value)).cast("int")


def sentinel_to_null(c: ColumnOrName, sentinel) -> Column:
    """Replace a magic value with NULL."""
    x = col(c)
    return F.when(x == F.lit(sentinel), F.lit(None)).otherwise(x)


def row_sum(cols: Sequence[ColumnOrName]) -> Column:
    """Sum across columns, a missing value counting as 0 (so an all-missing row gives 0)."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(col(c), F.lit(0))
    return total


def row_count(cols: Sequence[ColumnOrName]) -> Column:
    """Number of present values across columns."""
    total = F.lit(0)
    for c in cols:
        total = total + col(c).isNotNull().cast("int")
    return total.cast("bigint")


def row_mean(cols: Sequence[ColumnOrName], n: Column | None = None) -> Column:
    """Mean of the present values; NULL when none is present."""
    n = row_count(cols) if n is None else n
    return F.try_divide(row_sum([col(c).cast("double") for c in cols]), n.cast("double"))


def _central_moment_sum(cols, mean: Column, power: int) -> Column:
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.pow(col(c).cast("double") - mean, F.lit(power)), F.lit(0.0))
    return total


def row_std(cols: Sequence[ColumnOrName], n: Column | None = None, mean: Column | None = None) -> Column:
    """Sample standard deviation of the present values; NULL below two values.

    Pass ``n`` and ``mean`` computed in an earlier projection to keep the expression linear in the
    number of columns.
    """
    n = row_count(cols) if n is None else n
    mean = row_mean(cols, n) if mean is None else mean
    m2 = _central_moment_sum(cols, mean, 2)
    return F.when(n >= 2, F.sqrt(m2 / (n - 1)))


def row_kurtosis(cols: Sequence[ColumnOrName], n: Column | None = None, mean: Column | None = None) -> Column:
    """Bias-corrected excess kurtosis of the present values.

    With n present values, m2 = sum((x - mean)^2) and m4 = sum((x - mean)^4):
    n(n+1)(n-1) m4 / ((n-2)(n-3) m2^2) - 3(n-1)^2 / ((n-2)(n-3)).
    NULL below four values, 0 when all present values are equal.
    """
    n = row_count(cols) if n is None else n
    mean = row_mean(cols, n) if mean is None else mean
    m2 = _central_moment_sum(cols, mean, 2)
    m4 = _central_moment_sum(cols, mean, 4)
    nd = n.cast("double")
    denom = (nd - 2) * (nd - 3)
    value = nd * (nd + 1) * (nd - 1) * m4 / (denom * m2 * m2) - 3 * (nd - 1) * (nd - 1) / denom
    return F.when(n < 4, F.lit(None).cast("double")).when(m2 == 0, F.lit(0.0)).otherwise(value)


def row_product(cols: Sequence[ColumnOrName], shift: float = 0.0) -> Column:
    """Product of ``c + shift`` across columns; NULL if any value is missing."""
    total = F.lit(1.0)
    for c in cols:
        total = total * (col(c).cast("double") + F.lit(shift))
    return total


def key_hash(prefix: str, key: ColumnOrName) -> Column:
    """Portable 60-bit hash of ``prefix || key``: the first 15 hex digits of its MD5, as a bigint.

    The key is written in decimal without padding. The same value is computed by any SQL engine with
    an MD5 function, so splits drawn from it do not depend on partitioning or engine.
    """
    text = F.concat(F.lit(prefix), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


# Number of bits in key_hash values; they lie in [0, 2**HASH_BITS).
HASH_BITS = 60
