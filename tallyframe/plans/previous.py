"""Earlier-application features: amounts, rates, timing and term per applicant, overall and by status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import ratio
from tallyframe.operators.aggregate import segment_aggregate, share_columns
from tallyframe.operators.columns import sentinels_to_null
from tallyframe.operators.encode import category_vocabulary, collect_vocabulary, string_columns
from tallyframe.plans import sqltext as sql
from tallyframe.plans.reshape import explode_rows, text
from tallyframe.plans.spine import KEY, spine
from tallyframe.sources.raw import read_table

_MIN_MAX_MEAN = ["min", "max", "mean"]

PREVIOUS_SPEC = {
    "AMT_ANNUITY": _MIN_MAX_MEAN,
    "AMT_APPLICATION": _MIN_MAX_MEAN,
    "AMT_CREDIT": _MIN_MAX_MEAN,
    "APP_CREDIT_PERC": _MIN_MAX_MEAN + ["var"],
    "AMT_DOWN_PAYMENT": _MIN_MAX_MEAN,
    "AMT_GOODS_PRICE": _MIN_MAX_MEAN,
    "HOUR_APPR_PROCESS_START": _MIN_MAX_MEAN,
    "RATE_DOWN_PAYMENT": _MIN_MAX_MEAN,
    "DAYS_DECISION": _MIN_MAX_MEAN,
    "CNT_PAYMENT": ["mean", "sum"],
}

# The lean preset: maxima and means only, plus the term sum.
LEAN_PREVIOUS_SPEC = {
    c: (["mean", "sum"] if c == "CNT_PAYMENT" else ["max", "mean"]) for c in PREVIOUS_SPEC
}

# Segment name -> NAME_CONTRACT_STATUS value it keeps (None: all applications).
SEGMENTS = {"PREV": None, "APPROVED": "Approved", "REFUSED": "Refused"}

DAY_COLUMNS = ("DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE",
               "DAYS_TERMINATION")
NO_DATE = 365243


def clean(prev: DataFrame) -> DataFrame:
    """Blank out the no-date marker in the five day columns and add ``APP_CREDIT_PERC``."""
    return sentinels_to_null(prev, DAY_COLUMNS, NO_DATE).withColumn(
        "APP_CREDIT_PERC", ratio("AMT_APPLICATION", "AMT_CREDIT")
    )


def previous_application_clean(spark: SparkSession, root: str) -> DataFrame:
    prev = clean(read_table(spark, root, "previous_application"))
    return prev.select("SK_ID_PREV", KEY, *DAY_COLUMNS, "APP_CREDIT_PERC")


def _segments():
    return {
        f"{name}_": None if value is None else F.col("NAME_CONTRACT_STATUS") == value
        for name, value in SEGMENTS.items()
    }


def _spec_names(spec):
    return [f"{c}_{fn.upper()}" for c, fns in spec.items() for fn in fns]


def previous_segments(spark: SparkSession, root: str, spec=PREVIOUS_SPEC) -> DataFrame:
    return by_segment(spine(spark, root), segment_features(read_table(spark, root, "previous_application"), spec), spec)


def segment_features(prev: DataFrame, spec=PREVIOUS_SPEC) -> DataFrame:
    """Per applicant: the spec's aggregates of its earlier applications, named ``{SEGMENT}_{column}_{FUNCTION}``."""
    return segment_aggregate(clean(prev), [KEY], spec, _segments())


def by_segment(applicants: DataFrame, features: DataFrame, spec=PREVIOUS_SPEC) -> DataFrame:
    """``segment_features`` with one row for each of the ``applicants`` and segments."""
    wide = applicants.join(features, KEY, "left")
    names = _spec_names(spec)
    rows = [[text(seg).alias("segment")] + [F.col(f"{seg}_{n}").alias(n) for n in names] for seg in SEGMENTS]
    return explode_rows(wide, [KEY, "split"], rows).select(KEY, "segment", "split", *names)


def previous_application_block(spark: SparkSession, root: str) -> DataFrame:
    """Earlier-application features per applicant and segment (PREV, APPROVED, REFUSED): 30 aggregates."""
    return previous_segments(spark, root, PREVIOUS_SPEC)


def lean_previous_block(spark: SparkSession, root: str) -> DataFrame:
    """Earlier-application features per applicant and segment with the lean 20-aggregate preset."""
    return previous_segments(spark, root, LEAN_PREVIOUS_SPEC)


def _share_parts(prev: DataFrame, nan_dummies: bool = True, vocab=None):
    """Share aggregates for every text column value, and their (column, value, feature, wide name, alias)."""
    columns = string_columns(prev)
    vocab = collect_vocabulary(category_vocabulary(prev, columns), with_null=nan_dummies) if vocab is None else vocab
    aggs, entries = [], []
    for column in columns:
        values = [v for v, _ in vocab.get(column, [])]
        dummies = [d for _, d in vocab.get(column, [])]
        names = [f"__sh_{column}_{i}" for i in range(len(values))]
        aggs.extend(share_columns(column, values, names))
        entries.extend(
            (column, v, f"PREV_{column}_{'nan' if v is None else v}_MEAN", f"PREV_{d}_MEAN", n)
            for v, d, n in zip(values, dummies, names)
        )
    return aggs, entries


def previous_category_shares(spark: SparkSession, root: str) -> DataFrame:
    """One row per spine applicant, text column and value: the share of its earlier applications."""
    prev = read_table(spark, root, "previous_application")
    aggs, entries = _share_parts(prev)
    wide = spine(spark, root).join(prev.groupBy(KEY).agg(*aggs), KEY, "left")
    rows = [
        [text(c).alias("column"), text(v).alias("value"), text(feat).alias("feature"),
         F.col(n).cast("double").alias("share")]
        for c, v, feat, _, n in entries
    ]
    return explode_rows(wide, [KEY, "split"], rows)


def previous_wide(spark: SparkSession, root: str, spec=PREVIOUS_SPEC, with_shares: bool = True,
                  nan_dummies: bool = True) -> DataFrame:
    """The block as one wide row per applicant with history, including the PREV_ category shares.

    Segment aggregates and shares are computed in the same aggregation pass. Without ``nan_dummies``
    there are no shares of missing values.
    """
    return previous_aggregates(read_table(spark, root, "previous_application"), spec, with_shares, nan_dummies)


def previous_aggregates(previous: DataFrame, spec=PREVIOUS_SPEC, with_shares: bool = True, nan_dummies: bool = True,
                        vocab=None) -> DataFrame:
    """``previous_wide`` of the given rows; shares are of the values in ``vocab`` or else of all that occur."""
    prev = clean(previous)
    extra, entries = _share_parts(prev, nan_dummies, vocab) if with_shares else ([], [])
    wide = segment_aggregate(prev, [KEY], spec, _segments(), extra=extra)
    renames = {n: w for _, _, _, w, n in entries}
    return wide.select(*[F.col(c).alias(renames.get(c, c)) for c in wide.columns])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PREV_DOUBLES = ["AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE",
                 "HOUR_APPR_PROCESS_START", "RATE_DOWN_PAYMENT", "DAYS_DECISION", "CNT_PAYMENT"]


def _previous_segments_sql(spec) -> str:
    cleaned = ", ".join(f"{sql.clean(c)} AS {c}" for c in _PREV_DOUBLES)
    return f"""WITH {sql.SPINE_CTE},
rows AS (
    SELECT SK_ID_CURR, NAME_CONTRACT_STATUS, {cleaned},
           CASE WHEN {sql.clean('AMT_CREDIT')} = 0 THEN NULL
                ELSE {sql.clean('AMT_APPLICATION')} / {sql.clean('AMT_CREDIT')} END AS APP_CREDIT_PERC
    FROM previous_application
),
seg AS (
    SELECT 'PREV' AS segment, * FROM rows
    UNION ALL SELECT 'APPROVED' AS segment, * FROM rows WHERE NAME_CONTRACT_STATUS = 'Approved'
    UNION ALL SELECT 'REFUSED' AS segment, * FROM rows WHERE NAME_CONTRACT_STATUS = 'Refused'
),
agg AS (SELECT SK_ID_CURR, segment, {sql.spec_select(spec)} FROM seg GROUP BY SK_ID_CURR, segment),
segments AS (SELECT * FROM (VALUES ('PREV'), ('APPROVED'), ('REFUSED')) t(segment))
SELECT s.SK_ID_CURR, g.segment, s.split, {sql.quoted(sql.spec_names(spec))}
FROM spine s CROSS JOIN segments g
LEFT JOIN agg a ON a.SK_ID_CURR = s.SK_ID_CURR AND a.segment = g.segment"""


PREVIOUS_APPLICATION_BLOCK_SQL = _previous_segments_sql(PREVIOUS_SPEC)
LEAN_PREVIOUS_BLOCK_SQL = _previous_segments_sql(LEAN_PREVIOUS_SPEC)

PREVIOUS_APPLICATION_CLEAN_SQL = "SELECT SK_ID_PREV, SK_ID_CURR, " + ", ".join(
    f"CASE WHEN {sql.clean(c)} = 365243 THEN NULL ELSE {sql.clean(c)} END AS {c}" for c in DAY_COLUMNS
) + """,
       CASE WHEN nullif(AMT_CREDIT, 'NaN'::DOUBLE) = 0 THEN NULL
            ELSE nullif(AMT_APPLICATION, 'NaN'::DOUBLE) / nullif(AMT_CREDIT, 'NaN'::DOUBLE) END AS APP_CREDIT_PERC
FROM previous_application"""

_PREV_TEXT = ["NAME_CONTRACT_TYPE", "WEEKDAY_APPR_PROCESS_START", "NAME_CASH_LOAN_PURPOSE", "NAME_CONTRACT_STATUS",
              "NAME_PAYMENT_TYPE", "CODE_REJECT_REASON", "NAME_CLIENT_TYPE", "NAME_PRODUCT_TYPE", "CHANNEL_TYPE",
              "NAME_YIELD_GROUP"]

PREVIOUS_CATEGORY_SHARES_SQL = f"""WITH {sql.SPINE_CTE},
stacked AS ({' UNION ALL '.join(f"SELECT SK_ID_CURR, '{c}' AS \"column\", {c} AS value FROM previous_application" for c in _PREV_TEXT)}),
vocab AS (SELECT DISTINCT "column", value FROM stacked
          UNION SELECT c, NULL FROM (VALUES {', '.join(f"('{c}')" for c in _PREV_TEXT)}) t(c)),
totals AS (SELECT SK_ID_CURR, count(*) AS n FROM previous_application GROUP BY SK_ID_CURR),
hits AS (SELECT SK_ID_CURR, "column", value, count(*) AS k FROM stacked GROUP BY ALL)
SELECT s.SK_ID_CURR, s.split, v."column", v.value,
       'PREV_' || v."column" || '_' || coalesce(v.value, 'nan') || '_MEAN' AS feature,
       CASE WHEN t.n IS NULL THEN NULL ELSE CAST(coalesce(h.k, 0) AS DOUBLE) / t.n END AS share
FROM spine s CROSS JOIN vocab v
LEFT JOIN totals t ON t.SK_ID_CURR = s.SK_ID_CURR
LEFT JOIN hits h ON h.SK_ID_CURR = s.SK_ID_CURR AND h."column" = v."column" AND h.value IS NOT DISTINCT FROM v.value"""
