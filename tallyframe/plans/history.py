"""Monthly-history and payment blocks: point-of-sale and cash loans, instalments, credit cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import difference, positive_part, ratio
from tallyframe.operators.aggregate import aggregate_expr, share_columns, spec_columns
from tallyframe.operators.encode import category_vocabulary, collect_vocabulary, one_hot_columns, string_columns
from tallyframe.plans import sqltext as sql
from tallyframe.plans.reshape import explode_rows, text
from tallyframe.plans.spine import KEY, spine
from tallyframe.sources.raw import read_table

# ---------------------------------------------------------------- point-of-sale and cash loans

POS_SPEC = {
    "MONTHS_BALANCE": ["max", "mean", "size"],
    "SK_DPD": ["max", "mean"],
    "SK_DPD_DEF": ["max", "mean"],
}


def _status_share_parts(df: DataFrame, prefix: str, nan_dummies: bool = True, vocab=None):
    if vocab is None:
        vocab = collect_vocabulary(category_vocabulary(df, ["NAME_CONTRACT_STATUS"]), with_null=nan_dummies)
    vocab = vocab.get("NAME_CONTRACT_STATUS", [])
    values = [v for v, _ in vocab]
    names = [f"__sh{i}" for i in range(len(values))]
    aggs = share_columns("NAME_CONTRACT_STATUS", values, names)
    entries = [(v, f"{prefix}NAME_CONTRACT_STATUS_{'nan' if v is None else v}_MEAN", f"{prefix}{d}_MEAN", n)
               for (v, d), n in zip(vocab, names)]
    return aggs, entries


def pos_cash_aggregates(pos: DataFrame, with_shares: bool = False, nan_dummies: bool = True, vocab=None):
    aggs, entries = _status_share_parts(pos, "POS_", nan_dummies, vocab) if with_shares else ([], [])
    cols = spec_columns(POS_SPEC, "POS_") + [F.count(F.lit(1)).alias("POS_COUNT")] + aggs
    return pos.groupBy(KEY).agg(*cols), entries


def pos_cash_block(spark: SparkSession, root: str) -> DataFrame:
    """Per spine applicant: month range, length and days past due of its monthly loan rows."""
    agg, _ = pos_cash_aggregates(read_table(spark, root, "pos_cash_balance"))
    return spine(spark, root).join(agg, KEY, "left")


def pos_cash_category_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per spine applicant and contract status value: the share of its monthly loan rows."""
    pos = read_table(spark, root, "pos_cash_balance")
    aggs, entries = _status_share_parts(pos, "POS_")
    wide = spine(spark, root).join(pos.groupBy(KEY).agg(*aggs), KEY, "left")
    rows = [[text(v).alias("value"), text(f).alias("feature"), F.col(n).cast("double").alias("share")]
            for v, f, _, n in entries]
    return explode_rows(wide, [KEY, "split"], rows)


def pos_cash_wide(spark: SparkSession, root: str, nan_dummies: bool = True) -> DataFrame:
    return pos_cash_shares_wide(read_table(spark, root, "pos_cash_balance"), nan_dummies)


def pos_cash_shares_wide(pos: DataFrame, nan_dummies: bool = True, vocab=None) -> DataFrame:
    """Month range, length, days past due and status shares per applicant of the given rows."""
    agg, entries = pos_cash_aggregates(pos, with_shares=True, nan_dummies=nan_dummies, vocab=vocab)
    renames = {n: w for _, _, w, n in entries}
    return agg.select(*[F.col(c).alias(renames.get(c, c)) for c in agg.columns])


# ---------------------------------------------------------------- instalment payments

_FIVE = ["max", "mean", "sum", "min", "std"]

INSTALLMENTS_SPEC = {
    "NUM_INSTALMENT_VERSION": ["nunique"],
    "DPD": _FIVE,
    "DBD": _FIVE,
    "PAYMENT_PERC": ["max", "mean", "var", "min", "std", "sum"],
    "PAYMENT_DIFF": ["max", "mean", "var", "min", "std", "sum"],
    "AMT_INSTALMENT": _FIVE,
    "AMT_PAYMENT": ["min", "max", "mean", "sum", "std"],
    "DAYS_ENTRY_PAYMENT": ["max", "mean", "sum", "std"],
}

# Preset without the sums of payment ratio and payment difference.
LEAN_INSTALLMENTS_SPEC = {
    c: [f for f in fns if not (c in ("PAYMENT_PERC", "PAYMENT_DIFF") and f == "sum")]
    for c, fns in INSTALLMENTS_SPEC.items()
}

# The 25-aggregate preset: no deviations, and a minimum only of the paid amount.
SHORT_INSTALLMENTS_SPEC = {
    "NUM_INSTALMENT_VERSION": ["nunique"],
    "DPD": ["max", "mean", "sum"],
    "DBD": ["max", "mean", "sum"],
    "PAYMENT_PERC": ["max", "mean", "sum", "var"],
    "PAYMENT_DIFF": ["max", "mean", "sum", "var"],
    "AMT_INSTALMENT": ["max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DAYS_ENTRY_PAYMENT": ["max", "mean", "sum"],
}

# The 21-aggregate preset: as the 25-aggregate one, without maxima and sums of ratio and difference.
MINIMAL_INSTALLMENTS_SPEC = {
    c: (["mean", "var"] if c in ("PAYMENT_PERC", "PAYMENT_DIFF") else fns)
    for c, fns in SHORT_INSTALLMENTS_SPEC.items()
}

INSTALLMENT_COLUMNS = ("SK_ID_PREV", KEY, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
                       "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT")


def lateness(inst: DataFrame) -> DataFrame:
    """Add payment ratio, shortfall, days past due and days before due to every payment row."""
    return inst.select(
        *INSTALLMENT_COLUMNS,
        ratio("AMT_PAYMENT", "AMT_INSTALMENT").alias("PAYMENT_PERC"),
        difference("AMT_INSTALMENT", "AMT_PAYMENT").cast("double").alias("PAYMENT_DIFF"),
        positive_part(difference("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT")).alias("DPD"),
        positive_part(difference("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT")).alias("DBD"),
    )


def installment_lateness(spark: SparkSession, root: str) -> DataFrame:
    return lateness(read_table(spark, root, "installments_payments"))


def installments_aggregates(rows: DataFrame, spec=INSTALLMENTS_SPEC) -> DataFrame:
    """Per applicant: the spec's aggregates over its payment rows, named ``INSTAL_{column}_{FUNCTION}``,
    and ``INSTAL_COUNT``."""
    return rows.groupBy(KEY).agg(*spec_columns(spec, "INSTAL_"), F.count(F.lit(1)).alias("INSTAL_COUNT"))


def installments_features(spark: SparkSession, root: str, spec=INSTALLMENTS_SPEC) -> DataFrame:
    agg = installments_aggregates(installment_lateness(spark, root), spec)
    return spine(spark, root).join(agg, KEY, "left")


def installments_block(spark: SparkSession, root: str) -> DataFrame:
    """Repayment behaviour per spine applicant: 37 aggregates and a row count."""
    return installments_features(spark, root, INSTALLMENTS_SPEC)


def lean_installments_block(spark: SparkSession, root: str) -> DataFrame:
    return installments_features(spark, root, LEAN_INSTALLMENTS_SPEC)


def short_installments_block(spark: SparkSession, root: str) -> DataFrame:
    return installments_features(spark, root, SHORT_INSTALLMENTS_SPEC)


def minimal_installments_block(spark: SparkSession, root: str) -> DataFrame:
    return installments_features(spark, root, MINIMAL_INSTALLMENTS_SPEC)


# ---------------------------------------------------------------- credit cards

CARD_STATS = ("min", "max", "mean", "sum", "var")
LEAN_CARD_STATS = ("max", "mean", "sum", "var")


def card_numeric_columns(cc: DataFrame) -> list[str]:
    text_cols = set(string_columns(cc))
    return [c for c in cc.columns if c not in (KEY, "SK_ID_PREV") and c not in text_cols]


def credit_card_features(spark: SparkSession, root: str, stats=CARD_STATS) -> DataFrame:
    """One row per spine applicant and numeric card column: the statistics and the applicant's row count."""
    cc = read_table(spark, root, "credit_card_balance")
    return card_statistics_by_column(spine(spark, root), card_statistics(cc, stats), card_numeric_columns(cc), stats)


def card_statistics(cc: DataFrame, stats=CARD_STATS) -> DataFrame:
    """Per applicant: ``CC_{column}_{STATISTIC}`` for every numeric card column, and ``CC_COUNT``."""
    spec = {c: list(stats) for c in card_numeric_columns(cc)}
    return cc.groupBy(KEY).agg(*spec_columns(spec, "CC_"), F.count(F.lit(1)).alias("CC_COUNT"))


def card_statistics_by_column(applicants: DataFrame, statistics: DataFrame, columns: list[str], stats=CARD_STATS) -> DataFrame:
    """``card_statistics`` with one row for each of the ``applicants`` and ``columns``."""
    wide = applicants.join(statistics, KEY, "left")
    rows = [
        [text(c).alias("column")] + [F.col(f"CC_{c}_{s.upper()}").alias(s.upper()) for s in stats]
        + [F.col("CC_COUNT").alias("COUNT")]
        for c in columns
    ]
    return explode_rows(wide, [KEY, "split"], rows).select(KEY, "column", "split", *[s.upper() for s in stats], "COUNT")


def credit_card_block(spark: SparkSession, root: str) -> DataFrame:
    return credit_card_features(spark, root, CARD_STATS)


def lean_credit_card_block(spark: SparkSession, root: str) -> DataFrame:
    return credit_card_features(spark, root, LEAN_CARD_STATS)


def credit_card_category_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per spine applicant and contract status value: min, max, mean, sum and variance of its indicator."""
    cc = read_table(spark, root, "credit_card_balance")
    vocab = collect_vocabulary(category_vocabulary(cc, ["NAME_CONTRACT_STATUS"]))["NAME_CONTRACT_STATUS"]
    aggs, rows = [], []
    for i, (v, _) in enumerate(vocab):
        hit = F.col("NAME_CONTRACT_STATUS").eqNullSafe(F.lit(v)).cast("double")
        names = {s: f"__s{i}_{s}" for s in CARD_STATS}
        aggs.extend(aggregate_expr(s, hit).alias(n) for s, n in names.items())
        rows.append([text(v).alias("value"),
                     text(f"CC_NAME_CONTRACT_STATUS_{'nan' if v is None else v}").alias("feature")]
                    + [F.col(n).alias(s) for s, n in names.items()])
    wide = spine(spark, root).join(cc.groupBy(KEY).agg(*aggs), KEY, "left")
    return explode_rows(wide, [KEY, "split"], rows)


def credit_card_wide(spark: SparkSession, root: str, stats=CARD_STATS, nan_dummies: bool = True) -> DataFrame:
    """Card block as one wide row per applicant with cards: statistics of every column, status
    indicators included, prefixed ``CC_``, and ``CC_COUNT``."""
    return credit_card_aggregates(read_table(spark, root, "credit_card_balance"), stats, nan_dummies)


def credit_card_aggregates(cc: DataFrame, stats=CARD_STATS, nan_dummies: bool = True, vocab=None) -> DataFrame:
    """``credit_card_wide`` of the given rows, with the status values of ``vocab`` or else all that occur."""
    text_cols = string_columns(cc)
    vocab = collect_vocabulary(category_vocabulary(cc, text_cols), with_null=nan_dummies) if vocab is None else vocab
    encoded = cc.select(*[c for c in cc.columns if c not in text_cols], *one_hot_columns(vocab)).drop("SK_ID_PREV")
    spec = {c: list(stats) for c in encoded.columns if c != KEY}
    return encoded.groupBy(KEY).agg(*spec_columns(spec, "CC_"), F.count(F.lit(1)).alias("CC_COUNT"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

POS_CASH_BLOCK_SQL = f"""WITH {sql.SPINE_CTE},
agg AS (SELECT SK_ID_CURR, {sql.spec_select(POS_SPEC, 'POS_')}, count(*) AS POS_COUNT
        FROM pos_cash_balance GROUP BY SK_ID_CURR)
SELECT s.SK_ID_CURR, s.split, {sql.quoted(sql.spec_names(POS_SPEC, 'POS_'))}, a.POS_COUNT
FROM spine s LEFT JOIN agg a ON a.SK_ID_CURR = s.SK_ID_CURR"""


def _single_column_shares_sql(table: str, column: str, prefix: str) -> str:
    return f"""WITH {sql.SPINE_CTE},
vocab AS (SELECT DISTINCT {column} AS value FROM {table} UNION SELECT NULL),
totals AS (SELECT SK_ID_CURR, count(*) AS n FROM {table} GROUP BY SK_ID_CURR),
hits AS (SELECT SK_ID_CURR, {column} AS value, count(*) AS k FROM {table} GROUP BY ALL)
SELECT s.SK_ID_CURR, s.split, v.value, '{prefix}{column}_' || coalesce(v.value, 'nan') || '_MEAN' AS feature,
       CASE WHEN t.n IS NULL THEN NULL ELSE CAST(coalesce(h.k, 0) AS DOUBLE) / t.n END AS share
FROM spine s CROSS JOIN vocab v
LEFT JOIN totals t ON t.SK_ID_CURR = s.SK_ID_CURR
LEFT JOIN hits h ON h.SK_ID_CURR = s.SK_ID_CURR AND h.value IS NOT DISTINCT FROM v.value"""


POS_CASH_CATEGORY_SHARES_SQL = _single_column_shares_sql("pos_cash_balance", "NAME_CONTRACT_STATUS", "POS_")

_LATENESS_ROWS = f"""SELECT SK_ID_PREV, SK_ID_CURR, {sql.clean('NUM_INSTALMENT_VERSION')} AS NUM_INSTALMENT_VERSION,
       NUM_INSTALMENT_NUMBER, {sql.clean('DAYS_INSTALMENT')} AS DAYS_INSTALMENT,
       {sql.clean('DAYS_ENTRY_PAYMENT')} AS DAYS_ENTRY_PAYMENT, {sql.clean('AMT_INSTALMENT')} AS AMT_INSTALMENT,
       {sql.clean('AMT_PAYMENT')} AS AMT_PAYMENT,
       CASE WHEN {sql.clean('AMT_INSTALMENT')} = 0 THEN NULL
            ELSE {sql.clean('AMT_PAYMENT')} / {sql.clean('AMT_INSTALMENT')} END AS PAYMENT_PERC,
       {sql.clean('AMT_INSTALMENT')} - {sql.clean('AMT_PAYMENT')} AS PAYMENT_DIFF,
       CASE WHEN {sql.clean('DAYS_ENTRY_PAYMENT')} - {sql.clean('DAYS_INSTALMENT')} > 0
            THEN {sql.clean('DAYS_ENTRY_PAYMENT')} - {sql.clean('DAYS_INSTALMENT')} ELSE 0.0 END AS DPD,
       CASE WHEN {sql.clean('DAYS_INSTALMENT')} - {sql.clean('DAYS_ENTRY_PAYMENT')} > 0
            THEN {sql.clean('DAYS_INSTALMENT')} - {sql.clean('DAYS_ENTRY_PAYMENT')} ELSE 0.0 END AS DBD
FROM installments_payments"""

INSTALLMENT_LATENESS_SQL = _LATENESS_ROWS


def _installments_sql(spec) -> str:
    return f"""WITH {sql.SPINE_CTE},
rows AS ({_LATENESS_ROWS}),
agg AS (SELECT SK_ID_CURR, {sql.spec_select(spec, 'INSTAL_')}, count(*) AS INSTAL_COUNT FROM rows GROUP BY SK_ID_CURR)
SELECT s.SK_ID_CURR, s.split, {sql.quoted(sql.spec_names(spec, 'INSTAL_'))}, a.INSTAL_COUNT
FROM spine s LEFT JOIN agg a ON a.SK_ID_CURR = s.SK_ID_CURR"""


INSTALLMENTS_BLOCK_SQL = _installments_sql(INSTALLMENTS_SPEC)
LEAN_INSTALLMENTS_BLOCK_SQL = _installments_sql(LEAN_INSTALLMENTS_SPEC)
SHORT_INSTALLMENTS_BLOCK_SQL = _installments_sql(SHORT_INSTALLMENTS_SPEC)
MINIMAL_INSTALLMENTS_BLOCK_SQL = _installments_sql(MINIMAL_INSTALLMENTS_SPEC)

_CARD_COLUMNS = ["MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_ATM_CURRENT",
                 "AMT_DRAWINGS_CURRENT", "AMT_INST_MIN_REGULARITY", "AMT_PAYMENT_CURRENT", "AMT_PAYMENT_TOTAL_CURRENT",
                 "AMT_RECEIVABLE_PRINCIPAL", "AMT_TOTAL_RECEIVABLE", "CNT_DRAWINGS_ATM_CURRENT", "CNT_DRAWINGS_CURRENT",
                 "CNT_INSTALMENT_MATURE_CUM", "SK_DPD", "SK_DPD_DEF"]


def _credit_card_sql(stats) -> str:
    stacked = " UNION ALL ".join(
        f"SELECT SK_ID_CURR, '{c}' AS \"column\", CAST({sql.clean('CAST(' + c + ' AS DOUBLE)')} AS DOUBLE) AS v "
        "FROM credit_card_balance" for c in _CARD_COLUMNS)
    fns = {"min": "min(v)", "max": "max(v)", "mean": "avg(v)", "sum": "coalesce(sum(v), 0)", "var": "var_samp(v)"}
    cols = ", ".join(f"CAST({fns[s]} AS DOUBLE) AS {s.upper()}" for s in stats)
    return f"""WITH {sql.SPINE_CTE},
stacked AS ({stacked}),
agg AS (SELECT SK_ID_CURR, "column", {cols} FROM stacked GROUP BY SK_ID_CURR, "column"),
counts AS (SELECT SK_ID_CURR, count(*) AS COUNT FROM credit_card_balance GROUP BY SK_ID_CURR),
columns AS (SELECT * FROM (VALUES {', '.join(f"('{c}')" for c in _CARD_COLUMNS)}) t("column"))
SELECT s.SK_ID_CURR, c."column", s.split, {', '.join('a.' + x.upper() for x in stats)}, n.COUNT
FROM spine s CROSS JOIN columns c
LEFT JOIN agg a ON a.SK_ID_CURR = s.SK_ID_CURR AND a."column" = c."column"
LEFT JOIN counts n ON n.SK_ID_CURR = s.SK_ID_CURR"""


CREDIT_CARD_BLOCK_SQL = _credit_card_sql(CARD_STATS)
LEAN_CREDIT_CARD_BLOCK_SQL = _credit_card_sql(LEAN_CARD_STATS)

CREDIT_CARD_CATEGORY_STATS_SQL = f"""WITH {sql.SPINE_CTE},
vocab AS (SELECT DISTINCT NAME_CONTRACT_STATUS AS value FROM credit_card_balance UNION SELECT NULL),
ind AS (
    SELECT c.SK_ID_CURR, v.value,
           CASE WHEN c.NAME_CONTRACT_STATUS IS NOT DISTINCT FROM v.value THEN 1.0 ELSE 0.0 END AS x
    FROM credit_card_balance c CROSS JOIN vocab v
),
agg AS (SELECT SK_ID_CURR, value, min(x) AS "min", max(x) AS "max", avg(x) AS "mean", sum(x) AS "sum",
               var_samp(x) AS "var" FROM ind GROUP BY ALL)
SELECT s.SK_ID_CURR, s.split, v.value, 'CC_NAME_CONTRACT_STATUS_' || coalesce(v.value, 'nan') AS feature,
       a."min", a."max", a."mean", a."sum", a."var"
FROM spine s CROSS JOIN vocab v
LEFT JOIN agg a ON a.SK_ID_CURR = s.SK_ID_CURR AND a.value IS NOT DISTINCT FROM v.value"""
