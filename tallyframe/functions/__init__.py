"""Column-level functions: safe arithmetic, row-wise statistics and portable key hashes."""

from tallyframe.functions.columns import (
    HASH_BITS,
    col,
    difference,
    indicator,
    key_hash,
    nan_to_null,
    offset_ratio,
    positive_part,
    qcol,
    quote,
    ratio,
    row_count,
    row_kurtosis,
    row_mean,
    row_product,
    row_std,
    row_sum,
    sentinel_to_null,
)

__all__ = [
    "HASH_BITS",
    "col",
    "difference",
    "indicator",
    "key_hash",
    "nan_to_null",
    "offset_ratio",
    "positive_part",
    "qcol",
    "quote",
    "ratio",
    "row_count",
    "row_kurtosis",
    "row_mean",
    "row_product",
    "row_std",
    "row_sum",
    "sentinel_to_null",
]
