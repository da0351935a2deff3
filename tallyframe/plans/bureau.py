"""Bureau features: external loans, rolled up from their monthly status rows, aggregated per applicant.

Plan: ``bureau_balance`` is aggregated to one row per loan first (partial aggregation), joined to its
loan, and the loans are aggregated per applicant in one pass that computes the all-loans, active and
closed segments together. The result is joined once to the spine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import indicator
from tallyframe.operators.aggregate import segment_aggregate, share_columns
from tallyframe.operators.encode import collect_vocabulary, category_vocabulary
from tallyframe.plans import sqltext as sql
from tallyframe.plans.reshape import explode_rows, text
from tallyframe.plans.spine import KEY, spine
from tallyframe.sources.raw import read_table

LOAN = "SK_ID_BUREAU"

# Aggregates per applicant and segment, in output order.
BUREAU_SPEC = {
    "DAYS_CREDIT": ["min", "max", "mean", "var"],
    "DAYS_CREDIT_ENDDATE": ["min", "max", "mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "CREDIT_DAY_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM_LIMIT": ["mean", "sum"],
    "AMT_ANNUITY": ["max", "mean"],
    "CNT_CREDIT_PROLONG": ["sum"],
    "MONTHS_BALANCE_MIN": ["min"],
    "MONTHS_BALANCE_MAX": ["max"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
    "CREDIT_ACTIVE_int": ["mean"],
}

# The lean preset: no extreme day values, no maxima of overdue days and amounts, no active indicator.
LEAN_BUREAU_SPEC = {
    "DAYS_CREDIT": ["mean", "var"],
    "DAYS_CREDIT_ENDDATE": ["mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "CREDIT_DAY_OVERDUE": ["mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM_LIMIT": ["mean", "sum"],
    "AMT_ANNUITY": ["max", "mean"],
    "CNT_CREDIT_PROLONG": ["sum"],
    "MONTHS_BALANCE_MIN": ["min"],
    "MONTHS_BALANCE_MAX": ["max"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
}

# Segment name -> CREDIT_ACTIVE value it keeps (None: all loans).
SEGMENTS = {"BURO": None, "ACTIVE": "Active", "CLOSED": "Closed"}

BUREAU_TEXT = ("CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE")


def spec_names(spec) -> list[str]:
    return [f"{c}_{fn.upper()}" for c, fns in spec.items() for fn in fns]


def loan_rollup(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Each bureau row with the first and last month and month count of its status history."""
    months = balance.groupBy(LOAN).agg(
        F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
        F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"),
    )
    return bureau.join(months, LOAN, "left").withColumn(
        "CREDIT_ACTIVE_int", indicator("CREDIT_ACTIVE", "Active")
    )


def bureau_loan_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per bureau loan: month range and count of its history, and the active indicator."""
    loans = loan_rollup(read_table(spark, root, "bureau"), read_table(spark, root, "bureau_balance"))
    return loans.select(
        LOAN, KEY,
        F.col("MONTHS_BALANCE_MIN").cast("bigint"),
        F.col("MONTHS_BALANCE_MAX").cast("bigint"),
        F.col("MONTHS_BALANCE_SIZE").cast("bigint"),
        F.col("CREDIT_ACTIVE_int").cast("int"),
    )


def _segment_wide(spark: SparkSession, root: str, spec) -> DataFrame:
    loans = loan_rollup(read_table(spark, root, "bureau"), read_table(spark, root, "bureau_balance"))
    segments = {
        f"{name}_": None if value is None else F.col("CREDIT_ACTIVE") == value for name, value in SEGMENTS.items()
    }
    return segment_aggregate(loans, [KEY], spec, segments)


def bureau_segments(spark: SparkSession, root: str, spec=BUREAU_SPEC) -> DataFrame:
    """One row per spine applicant and segment (BURO, ACTIVE, CLOSED) with the spec's aggregates."""
    wide = spine(spark, root).join(_segment_wide(spark, root, spec), KEY, "left")
    names = spec_names(spec)
    rows = [[text(seg).alias("segment")] + [F.col(f"{seg}_{n}").alias(n) for n in names] for seg in SEGMENTS]
    return explode_rows(wide, [KEY, "split"], rows).select(KEY, "segment", "split", *names)


def bureau_block(spark: SparkSession, root: str) -> DataFrame:
    """Bureau features per applicant and segment: 28 aggregates each."""
    return bureau_segments(spark, root, BUREAU_SPEC)


def lean_bureau_block(spark: SparkSession, root: str) -> DataFrame:
    """Bureau features per applicant and segment with the lean 20-aggregate preset."""
    return bureau_segments(spark, root, LEAN_BUREAU_SPEC)


def bureau_vocabulary(bureau: DataFrame, balance: DataFrame, nan_dummies: bool = True):
    """The values of the bureau text columns and of the monthly status, as ``collect_vocabulary`` gives them."""
    found = category_vocabulary(bureau, list(BUREAU_TEXT)).unionByName(category_vocabulary(balance, ["STATUS"]))
    return collect_vocabulary(found, with_null=nan_dummies)


def _bureau_share_parts(bureau: DataFrame, balance: DataFrame, nan_dummies: bool = True, vocab=None):
    """Loans with their month rollup and per-status month fractions (one pass over ``bureau_balance``),
    the per-applicant share aggregates, and their (column, value, feature, wide name, alias) entries."""
    vocab = bureau_vocabulary(bureau, balance, nan_dummies) if vocab is None else vocab
    status_vocab = vocab.get("STATUS", [])
    statuses = [v for v, _ in status_vocab]
    months = balance.groupBy(LOAN).agg(
        F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
        F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"),
        *share_columns("STATUS", statuses, [f"__st{i}" for i in range(len(statuses))]),
    )
    loans = bureau.join(months, LOAN, "left").withColumn("CREDIT_ACTIVE_int", indicator("CREDIT_ACTIVE", "Active"))
    aggs, entries = [], []
    for column in BUREAU_TEXT:
        values = [v for v, _ in vocab.get(column, [])]
        dummies = [d for _, d in vocab.get(column, [])]
        names = [f"__sh_{column}_{i}" for i in range(len(values))]
        aggs.extend(share_columns(column, values, names))
        entries.extend(
            (column, v, f"BURO_{column}_{'nan' if v is None else v}_MEAN", f"BURO_{d}_MEAN", n)
            for v, d, n in zip(values, dummies, names)
        )
    for i, (v, d) in enumerate(status_vocab):
        name = f"__st_mean_{i}"
        aggs.append(F.avg(f"__st{i}").alias(name))
        entries.append(("STATUS", v, f"BURO_STATUS_{'nan' if v is None else v}_MEAN_MEAN",
                        f"BURO_buro_bal_status_{d.split('_', 1)[1]}_MEAN_MEAN", name))
    return loans, aggs, entries


def bureau_category_shares(spark: SparkSession, root: str) -> DataFrame:
    """One row per spine applicant and vocabulary entry of the bureau text columns and monthly status."""
    loans, aggs, entries = _bureau_share_parts(read_table(spark, root, "bureau"), read_table(spark, root, "bureau_balance"))
    wide = spine(spark, root).join(loans.groupBy(KEY).agg(*aggs), KEY, "left")
    rows = [
        [text(c).alias("column"), text(v).alias("value"), text(feat).alias("feature"),
         F.col(n).cast("double").alias("share")]
        for c, v, feat, _, n in entries
    ]
    return explode_rows(wide, [KEY, "split"], rows)


def bureau_wide(spark: SparkSession, root: str, spec=BUREAU_SPEC, with_shares: bool = True,
                nan_dummies: bool = True) -> DataFrame:
    """The bureau block as one wide row per applicant with history (``{SEGMENT}_{column}_{FUNCTION}``),
    plus the all-loans category and monthly-status shares, all in one aggregation pass per level.

    Without ``nan_dummies`` there are no shares of missing values."""
    return bureau_aggregates(read_table(spark, root, "bureau"), read_table(spark, root, "bureau_balance"), spec, with_shares, nan_dummies)


def bureau_aggregates(bureau: DataFrame, balance: DataFrame, spec=BUREAU_SPEC, with_shares: bool = True,
                      nan_dummies: bool = True, vocab=None) -> DataFrame:
    """``bureau_wide`` of the given rows; shares are of the values in ``vocab`` or else of all that occur."""
    if with_shares:
        loans, extra, entries = _bureau_share_parts(bureau, balance, nan_dummies, vocab)
    else:
        loans, extra, entries = loan_rollup(bureau, balance), [], []
    segments = {
        f"{name}_": None if value is None else F.col("CREDIT_ACTIVE") == value for name, value in SEGMENTS.items()
    }
    wide = segment_aggregate(loans, [KEY], spec, segments, extra=extra)
    renames = {n: w for _, _, _, w, n in entries}
    return wide.select(*[F.col(c).alias(renames.get(c, c)) for c in wide.columns])


def status_shares_wide(balance: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
    vocab = collect_vocabulary(category_vocabulary(balance, ["STATUS"]), with_null=False).get("STATUS", [])
    statuses = [v for v, _ in vocab]
    features = [f"avg_buro_buro_bal_status_{v}" for v in statuses]
    names = [f"__st{i}" for i in range(len(statuses))]
    return balance.groupBy(LOAN).agg(*share_columns("STATUS", statuses, names)), list(zip(statuses, names, features))


def bureau_status_shares(spark: SparkSession, root: str) -> DataFrame:
    """One row per bureau loan with months and status value: the share of its months in that status."""
    balance = read_table(spark, root, "bureau_balance")
    wide, entries = status_shares_wide(balance)
    rows = [[text(v).alias("value"), text(feat).alias("feature"), F.col(n).cast("double").alias("share")]
            for v, n, feat in entries]
    return explode_rows(wide, [LOAN], rows)


def balance_profile(balance: DataFrame) -> DataFrame:
    """Per bureau loan: mean month offset and number of rows with a month, as a double."""
    return balance.groupBy(LOAN).agg(
        F.avg("MONTHS_BALANCE").cast("double").alias("avg_buro_MONTHS_BALANCE"),
        F.count("MONTHS_BALANCE").cast("double").alias("avg_buro_buro_count"),
    )


def balance_profile_block(spark: SparkSession, root: str) -> DataFrame:
    """Monthly-history profile of every bureau loan seen in ``bureau_balance``."""
    return balance_profile(read_table(spark, root, "bureau_balance"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _bureau_segments_sql(spec) -> str:
    SPINE_CTE, clean, quoted, spec_select = sql.SPINE_CTE, sql.clean, sql.quoted, sql.spec_select
    doubles = ["DAYS_CREDIT", "DAYS_CREDIT_ENDDATE", "DAYS_CREDIT_UPDATE", "CREDIT_DAY_OVERDUE",
               "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_OVERDUE",
               "AMT_CREDIT_SUM_LIMIT", "AMT_ANNUITY", "CNT_CREDIT_PROLONG"]
    cleaned = ", ".join(f"{clean('b.' + c)} AS {c}" for c in doubles)
    return f"""WITH {SPINE_CTE},
months AS (
    SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
           count(*) AS MONTHS_BALANCE_SIZE
    FROM bureau_balance GROUP BY SK_ID_BUREAU
),
loans AS (
    SELECT b.SK_ID_CURR, b.CREDIT_ACTIVE, {cleaned},
           m.MONTHS_BALANCE_MIN, m.MONTHS_BALANCE_MAX, m.MONTHS_BALANCE_SIZE,
           CASE WHEN b.CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END AS CREDIT_ACTIVE_int
    FROM bureau b LEFT JOIN months m ON m.SK_ID_BUREAU = b.SK_ID_BUREAU
),
seg AS (
    SELECT 'BURO' AS segment, * FROM loans
    UNION ALL SELECT 'ACTIVE' AS segment, * FROM loans WHERE CREDIT_ACTIVE = 'Active'
    UNION ALL SELECT 'CLOSED' AS segment, * FROM loans WHERE CREDIT_ACTIVE = 'Closed'
),
agg AS (
    SELECT SK_ID_CURR, segment,
    {spec_select(spec)}
    FROM seg GROUP BY SK_ID_CURR, segment
),
segments AS (SELECT * FROM (VALUES ('BURO'), ('ACTIVE'), ('CLOSED')) t(segment))
SELECT s.SK_ID_CURR, g.segment, s.split, {quoted(spec_names(spec))}
FROM spine s CROSS JOIN segments g
LEFT JOIN agg a ON a.SK_ID_CURR = s.SK_ID_CURR AND a.segment = g.segment"""


BUREAU_BLOCK_SQL = _bureau_segments_sql(BUREAU_SPEC)
LEAN_BUREAU_BLOCK_SQL = _bureau_segments_sql(LEAN_BUREAU_SPEC)

BUREAU_LOAN_ROLLUP_SQL = """SELECT b.SK_ID_BUREAU, b.SK_ID_CURR,
       m.MONTHS_BALANCE_MIN, m.MONTHS_BALANCE_MAX, m.MONTHS_BALANCE_SIZE,
       CAST(CASE WHEN b.CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END AS INTEGER) AS CREDIT_ACTIVE_int
FROM bureau b
LEFT JOIN (
    SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
           count(*) AS MONTHS_BALANCE_SIZE
    FROM bureau_balance GROUP BY SK_ID_BUREAU
) m ON m.SK_ID_BUREAU = b.SK_ID_BUREAU"""

BALANCE_PROFILE_SQL = """SELECT SK_ID_BUREAU, CAST(avg(MONTHS_BALANCE) AS DOUBLE) AS avg_buro_MONTHS_BALANCE,
       CAST(count(MONTHS_BALANCE) AS DOUBLE) AS avg_buro_buro_count
FROM bureau_balance GROUP BY SK_ID_BUREAU"""

BUREAU_STATUS_SHARES_SQL = """WITH vocab AS (SELECT DISTINCT STATUS AS value FROM bureau_balance WHERE STATUS IS NOT NULL),
loans AS (SELECT SK_ID_BUREAU, count(*) AS n FROM bureau_balance GROUP BY SK_ID_BUREAU),
hits AS (SELECT SK_ID_BUREAU, STATUS AS value, count(*) AS k FROM bureau_balance WHERE STATUS IS NOT NULL
         GROUP BY SK_ID_BUREAU, STATUS)
SELECT l.SK_ID_BUREAU, v.value, 'avg_buro_buro_bal_status_' || v.value AS feature,
       CAST(coalesce(h.k, 0) AS DOUBLE) / l.n AS share
FROM loans l CROSS JOIN vocab v
LEFT JOIN hits h ON h.SK_ID_BUREAU = l.SK_ID_BUREAU AND h.value = v.value"""

BUREAU_CATEGORY_SHARES_SQL = "WITH " + sql.SPINE_CTE + """,
stacked AS (
    SELECT SK_ID_CURR, 'CREDIT_ACTIVE' AS "column", CREDIT_ACTIVE AS value FROM bureau
    UNION ALL SELECT SK_ID_CURR, 'CREDIT_CURRENCY', CREDIT_CURRENCY FROM bureau
    UNION ALL SELECT SK_ID_CURR, 'CREDIT_TYPE', CREDIT_TYPE FROM bureau
),
vocab AS (
    SELECT DISTINCT "column", value FROM stacked
    UNION SELECT c, NULL FROM (VALUES ('CREDIT_ACTIVE'), ('CREDIT_CURRENCY'), ('CREDIT_TYPE')) t(c)
),
totals AS (SELECT SK_ID_CURR, count(*) AS n FROM bureau GROUP BY SK_ID_CURR),
hits AS (SELECT SK_ID_CURR, "column", value, count(*) AS k FROM stacked GROUP BY ALL),
text_shares AS (
    SELECT s.SK_ID_CURR, s.split, v."column", v.value,
           'BURO_' || v."column" || '_' || coalesce(v.value, 'nan') || '_MEAN' AS feature,
           CASE WHEN t.n IS NULL THEN NULL ELSE CAST(coalesce(h.k, 0) AS DOUBLE) / t.n END AS share
    FROM spine s CROSS JOIN vocab v
    LEFT JOIN totals t ON t.SK_ID_CURR = s.SK_ID_CURR
    LEFT JOIN hits h ON h.SK_ID_CURR = s.SK_ID_CURR AND h."column" = v."column" AND h.value IS NOT DISTINCT FROM v.value
),
status_vocab AS (SELECT DISTINCT STATUS AS value FROM bureau_balance UNION SELECT NULL),
loan_months AS (SELECT SK_ID_BUREAU, count(*) AS n FROM bureau_balance GROUP BY SK_ID_BUREAU),
loan_hits AS (SELECT SK_ID_BUREAU, STATUS AS value, count(*) AS k FROM bureau_balance GROUP BY ALL),
loan_fractions AS (
    SELECT b.SK_ID_CURR, v.value, CAST(coalesce(h.k, 0) AS DOUBLE) / m.n AS frac
    FROM bureau b JOIN loan_months m ON m.SK_ID_BUREAU = b.SK_ID_BUREAU
    CROSS JOIN status_vocab v
    LEFT JOIN loan_hits h ON h.SK_ID_BUREAU = b.SK_ID_BUREAU AND h.value IS NOT DISTINCT FROM v.value
),
status_means AS (SELECT SK_ID_CURR, value, avg(frac) AS share FROM loan_fractions GROUP BY ALL),
status_shares AS (
    SELECT s.SK_ID_CURR, s.split, 'STATUS' AS "column", v.value,
           'BURO_STATUS_' || coalesce(v.value, 'nan') || '_MEAN_MEAN' AS feature, m.share
    FROM spine s CROSS JOIN status_vocab v
    LEFT JOIN status_means m ON m.SK_ID_CURR = s.SK_ID_CURR AND m.value IS NOT DISTINCT FROM v.value
)
SELECT * FROM text_shares UNION ALL SELECT * FROM status_shares"""
