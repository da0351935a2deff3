"""Applicant features: cleaning, ratios, flag summaries, external-score summaries, integer codes,
indicator columns, peer-group ratios and model-based imputation of the external scores.

Statistics that look across applicants (organisation median income, the deviation fill) are taken
within each split by default, as the blocks are built for train and test separately; the pooled
preset takes them over both splits. Vocabularies and integer codes are always shared by both splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import (
    offset_ratio, qcol, ratio, row_count, row_kurtosis, row_mean, row_product, row_std, row_sum, sentinel_to_null,
)
from tallyframe.operators.columns import drop_columns, fill_mean, select_by_name
from tallyframe.operators.encode import (
    category_vocabulary, collect_vocabulary, factorize, group_median_encode, one_hot, ratio_to_group_mean,
    string_columns,
)
from tallyframe.operators.models import IMPUTE_PARAMS, BoostParams, model_impute
from tallyframe.operators.tables import head_rows
from tallyframe.plans import sqltext as sql
from tallyframe.plans.spine import KEY, applications
from tallyframe.sources.raw import read_table
from tallyframe.sources.schemas import RAW_TABLES

NO_DATE = 365243
SCORES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
CODED = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]

# (output, numerator, denominator, offset added to the denominator or None), in output order.
RATIOS = [
    ("NEW_DAYS_EMPLOYED_PERC", "DAYS_EMPLOYED", "DAYS_BIRTH", None),
    ("NEW_PAYMENT_RATE", "AMT_ANNUITY", "AMT_CREDIT", None),
    ("NEW_CREDIT_TO_ANNUITY_RATIO", "AMT_CREDIT", "AMT_ANNUITY", None),
    ("NEW_CREDIT_TO_GOODS_RATIO", "AMT_CREDIT", "AMT_GOODS_PRICE", None),
    ("NEW_CREDIT_TO_INCOME_RATIO", "AMT_CREDIT", "AMT_INCOME_TOTAL", None),
    ("NEW_CAR_TO_BIRTH_RATIO", "OWN_CAR_AGE", "DAYS_BIRTH", None),
    ("NEW_CAR_TO_EMPLOY_RATIO", "OWN_CAR_AGE", "DAYS_EMPLOYED", None),
    ("NEW_PHONE_TO_BIRTH_RATIO", "DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH", None),
    ("NEW_PHONE_TO_BIRTH_RATIO_EMPLOYER", "DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED", None),
    ("NEW_INCOME_CREDIT_PERC", "AMT_INCOME_TOTAL", "AMT_CREDIT", None),
    ("NEW_INC_PER_CHLD", "AMT_INCOME_TOTAL", "CNT_CHILDREN", 1.0),
    ("NEW_INCOME_PER_PERSON", "AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS", None),
    ("NEW_ANNUITY_INCOME_PERC", "AMT_ANNUITY", "AMT_INCOME_TOTAL", None),
    ("NEW_ANNUITY_TO_INCOME_RATIO", "AMT_ANNUITY", "AMT_INCOME_TOTAL", 1.0),
]

# The ten ratios of the pooled preset, in its output order.
POOLED_RATIOS = [
    ("NEW_CREDIT_TO_ANNUITY_RATIO", "AMT_CREDIT", "AMT_ANNUITY", None),
    ("NEW_CREDIT_TO_GOODS_RATIO", "AMT_CREDIT", "AMT_GOODS_PRICE", None),
    ("NEW_INC_PER_CHLD", "AMT_INCOME_TOTAL", "CNT_CHILDREN", 1.0),
    ("NEW_EMPLOY_TO_BIRTH_RATIO", "DAYS_EMPLOYED", "DAYS_BIRTH", None),
    ("NEW_ANNUITY_TO_INCOME_RATIO", "AMT_ANNUITY", "AMT_INCOME_TOTAL", 1.0),
    ("NEW_CAR_TO_BIRTH_RATIO", "OWN_CAR_AGE", "DAYS_BIRTH", None),
    ("NEW_CAR_TO_EMPLOY_RATIO", "OWN_CAR_AGE", "DAYS_EMPLOYED", None),
    ("NEW_PHONE_TO_BIRTH_RATIO", "DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH", None),
    ("NEW_PHONE_TO_BIRTH_RATIO_EMPLOYER", "DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED", None),
    ("NEW_CREDIT_TO_INCOME_RATIO", "AMT_CREDIT", "AMT_INCOME_TOTAL", None),
]

PEER_AMOUNTS = ["AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "AMT_GOODS_PRICE"]
PEER_KEYS = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
             "NAME_FAMILY_STATUS", "OCCUPATION_TYPE"]

# Document flags dropped after their summaries are taken (FLAG_DOCUMENT_3 is kept).
DROPPED_DOCUMENTS = ["FLAG_DOCUMENT_2"] + [f"FLAG_DOCUMENT_{i}" for i in range(4, 22)]


@dataclass(frozen=True)
class ApplicationPreset:
    """Choices that distinguish the canonical application block from the pooled variant."""

    ratios: tuple = tuple(RATIOS)
    pooled: bool = False
    nan_dummies: bool = True
    doc_sum: bool = True
    impute: bool = True
    count_scores: bool = True
    product_shift: float = 0.1
    product_name: str = "SOURCES_PROD_PRODUCT"
    mean_name: str = "EXT_SOURCES_MEAN"
    std_name: str = "SCORES_STD"
    impute_params: BoostParams = IMPUTE_PARAMS


CANONICAL = ApplicationPreset()
POOLED = ApplicationPreset(
    ratios=tuple(POOLED_RATIOS), pooled=True, nan_dummies=False, doc_sum=False, impute=False, count_scores=False,
    product_shift=0.0, product_name="NEW_SOURCES_PROD", mean_name="NEW_EXT_SOURCES_MEAN", std_name="NEW_SCORES_STD",
)


def cleaned_applications(spark: SparkSession, root: str) -> DataFrame:
    """Spine applicants with all application columns; ``DAYS_EMPLOYED`` 365243 becomes NULL."""
    apps = applications(spark, root)
    return apps.withColumn("DAYS_EMPLOYED", sentinel_to_null("DAYS_EMPLOYED", NO_DATE))


def ratio_columns(ratios) -> list:
    return [
        (ratio(a, b) if off is None else offset_ratio(a, b, off)).alias(name) for name, a, b, off in ratios
    ]


def application_ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen ratios of every spine applicant."""
    apps = cleaned_applications(spark, root)
    return apps.select(KEY, "split", *ratio_columns(RATIOS))


def document_flags(df: DataFrame) -> list[str]:
    return select_by_name(df, contains=["FLAG_DOC"])


def contact_flags(df: DataFrame) -> list[str]:
    """Numeric columns named ``FLAG_...`` other than document flags (text flags are coded later)."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    return [c for c in select_by_name(df, contains=["FLAG_"], excludes=["FLAG_DOC", "_FLAG_"]) if c in numeric]


def _with_flag_summaries(df: DataFrame, doc_sum: bool = True) -> DataFrame:
    docs, live = document_flags(df), contact_flags(df)
    staged = df.select("*", row_count(docs).alias("__dn"), row_mean(docs).alias("__dm"))
    extra = [row_kurtosis(docs, F.col("__dn"), F.col("__dm")).alias("NEW_DOC_IND_KURT")]
    if doc_sum:
        extra.append(row_sum(docs).cast("bigint").alias("NEW_DOC_IND_SUM"))
    extra.append(row_sum(live).cast("bigint").alias("NEW_LIVE_IND_SUM"))
    return staged.select(*map(qcol, df.columns), *extra)


def _with_income_by_org(df: DataFrame, pooled: bool) -> DataFrame:
    by = [] if pooled else ["split"]
    return group_median_encode(df, "ORGANIZATION_TYPE", "AMT_INCOME_TOTAL", "NEW_INC_BY_ORG", by=by)


def application_flag_features(spark: SparkSession, root: str) -> DataFrame:
    """Document and contact flag summaries and the organisation's median income within the split."""
    apps = cleaned_applications(spark, root)
    out = _with_income_by_org(_with_flag_summaries(apps), pooled=False)
    return out.select(KEY, "split", "NEW_DOC_IND_SUM", "NEW_DOC_IND_KURT", "NEW_LIVE_IND_SUM", "NEW_INC_BY_ORG")


def _score_summaries(df: DataFrame, preset: ApplicationPreset) -> DataFrame:
    staged = df.select("*", row_count(SCORES).alias("__sn"), row_mean(SCORES).alias("__sm"))
    out = staged.select(
        *map(qcol, df.columns),
        row_product(SCORES, preset.product_shift).alias(preset.product_name),
        F.col("__sm").alias(preset.mean_name),
        row_std(SCORES, F.col("__sn"), F.col("__sm")).alias(preset.std_name),
    )
    return fill_mean(out, [preset.std_name], by=[] if preset.pooled else ["split"])


def external_score_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Count, shifted product, mean and deviation of the three external scores, without imputation."""
    apps = cleaned_applications(spark, root)
    counted = apps.withColumn("SOURCES_COUNT_NA", row_count(SCORES))
    out = _score_summaries(counted, CANONICAL)
    return out.select(KEY, "split", "SOURCES_COUNT_NA", "SOURCES_PROD_PRODUCT", "EXT_SOURCES_MEAN", "SCORES_STD")


def pooled_application_features(spark: SparkSession, root: str) -> DataFrame:
    """The pooled variant's ratios, unshifted score product, score mean and spread, and median income."""
    apps = cleaned_applications(spark, root)
    names = [n for n, *_ in POOLED_RATIOS]
    out = apps.select("*", *ratio_columns(POOLED_RATIOS))
    out = _score_summaries(out, POOLED)
    out = _with_income_by_org(out, pooled=True)
    return out.select(KEY, "split", *names, "NEW_SOURCES_PROD", "NEW_EXT_SOURCES_MEAN", "NEW_SCORES_STD",
                      "NEW_INC_BY_ORG")


def application_category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of the gender, car and property flags, in order of first appearance by key."""
    apps = cleaned_applications(spark, root).select(KEY, "split", *CODED)
    return factorize(apps, CODED, KEY)


def peer_ratio_block(spark: SparkSession, root: str, pooled: bool = False) -> DataFrame:
    """Each amount divided by the mean of the applicant's peer group, for seven attributes.

    Peers are the applicants of the same split, or with ``pooled`` those of both splits.
    """
    apps = cleaned_applications(spark, root).select(KEY, "split", *PEER_AMOUNTS, *PEER_KEYS)
    out = ratio_to_group_mean(apps, PEER_AMOUNTS, PEER_KEYS, by=[] if pooled else ["split"])
    return out.drop(*PEER_AMOUNTS, *PEER_KEYS)


def application_frame(spark: SparkSession, root: str, preset: ApplicationPreset = CANONICAL) -> DataFrame:
    """The application block: one wide, numeric row per spine applicant (plus ``split`` and ``TARGET``)."""
    apps = cleaned_applications(spark, root)
    derived = apps.select("*", *ratio_columns(preset.ratios))
    derived = _with_flag_summaries(derived, doc_sum=preset.doc_sum)
    derived = _with_income_by_org(derived, preset.pooled)
    derived = factorize(derived, CODED, KEY)
    text = string_columns(derived, exclude=["split"] + CODED)
    vocab = collect_vocabulary(category_vocabulary(apps, text), with_null=preset.nan_dummies)
    encoded = one_hot(derived, vocab)
    encoded = drop_columns(encoded, DROPPED_DOCUMENTS)
    if preset.count_scores:
        encoded = encoded.withColumn("SOURCES_COUNT_NA", row_count(SCORES))
    if preset.impute:
        predictors = [c for c in encoded.columns
                      if c not in set(SCORES) | {"TARGET", "split", "SOURCES_COUNT_NA"} and not c.startswith("SK_ID_")]
        encoded = model_impute(encoded, SCORES, predictors, by="split", params=preset.impute_params)
    return _score_summaries(encoded, preset)


def application_block(spark: SparkSession, root: str) -> DataFrame:
    """The canonical application block, with model-imputed external scores."""
    return application_frame(spark, root, CANONICAL)


def external_score_imputation(spark: SparkSession, root: str) -> DataFrame:
    """The three external scores of every spine applicant, missing ones filled by per-split regressors."""
    apps = cleaned_applications(spark, root)
    derived = factorize(apps, CODED, KEY)
    text = string_columns(derived, exclude=["split"] + CODED)
    vocab = collect_vocabulary(category_vocabulary(apps, text), with_null=True)
    encoded = one_hot(derived, vocab)
    predictors = [c for c in encoded.columns
                  if c not in set(SCORES) | {"TARGET", "split"} and not c.startswith("SK_ID_")]
    filled = model_impute(encoded, SCORES, predictors, by="split")
    return filled.select(KEY, "split", *SCORES)


def category_vocabulary_all(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary of every text column of the eight tables; the two application tables count as one."""
    frames = []
    apps = applications(spark, root).drop(*CODED)
    frames.append(category_vocabulary(apps, string_columns(apps, exclude=["split"])).withColumn("table", F.lit("application")))
    for name in RAW_TABLES:
        if name.startswith("application_"):
            continue
        df = read_table(spark, root, name)
        frames.append(category_vocabulary(df).withColumn("table", F.lit(name)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table", "column", "value", "rows", "position", "dummy")


def debug_subset(spark: SparkSession, root: str, train_rows: int = 5001, test_rows: int = 1001) -> DataFrame:
    """The spine applicants with the smallest keys: ``train_rows`` of train and ``test_rows`` of test."""
    sp = applications(spark, root).select(KEY, "split")
    train = head_rows(sp.where(F.col("split") == "train"), train_rows, [KEY])
    test = head_rows(sp.where(F.col("split") == "test"), test_rows, [KEY])
    return train.unionByName(test)


def approx_income_by_organization(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median income per split and organisation type, with rank error at most n / accuracy."""
    apps = applications(spark, root).where(
        F.col("ORGANIZATION_TYPE").isNotNull() & F.col("AMT_INCOME_TOTAL").isNotNull()
    )
    return apps.groupBy("split", "ORGANIZATION_TYPE").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.percentile_approx("AMT_INCOME_TOTAL", 0.5, accuracy).cast("double").alias("median_income"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _apps_cte() -> str:
    from tallyframe.sources.schemas import APPLICATION

    cols = []
    for c, t in APPLICATION.items():
        if c == "TARGET":
            continue
        if c == "DAYS_EMPLOYED":
            cols.append(f"CASE WHEN {sql.clean(c)} = {NO_DATE} THEN NULL ELSE {sql.clean(c)} END AS {c}")
        elif t == "double":
            cols.append(f"{sql.clean(c)} AS {c}")
        else:
            cols.append(c)
    body = ", ".join(cols)
    return f"""apps AS (
    SELECT {body}, 'train' AS split, TARGET FROM application_train WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
    UNION ALL
    SELECT {body}, 'test' AS split, NULL AS TARGET FROM application_test WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
)"""


def _ratio_sql(ratios) -> str:
    parts = []
    for name, a, b, off in ratios:
        d = b if off is None else f"({off} + {b})"
        parts.append(f"CASE WHEN {d} = 0 THEN NULL ELSE {a} / {d} END AS {name}")
    return ",\n       ".join(parts)


APPLICANT_SPINE_SQL = """SELECT SK_ID_CURR, 'train' AS split, TARGET FROM application_train
WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
UNION ALL
SELECT SK_ID_CURR, 'test' AS split, CAST(NULL AS INTEGER) AS TARGET FROM application_test
WHERE CODE_GENDER IS DISTINCT FROM 'XNA'"""

APPLICATION_RATIO_FEATURES_SQL = f"""WITH {_apps_cte()}
SELECT SK_ID_CURR, split, {_ratio_sql(RATIOS)} FROM apps"""

_DOCS = [f"FLAG_DOCUMENT_{i}" for i in range(2, 22)]
_LIVE = ["FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_CONT_MOBILE", "FLAG_PHONE", "FLAG_EMAIL"]

APPLICATION_FLAG_FEATURES_SQL = f"""WITH {_apps_cte()},
docs AS (
    SELECT SK_ID_CURR, CAST(v AS DOUBLE) AS v FROM (
        SELECT SK_ID_CURR, {', '.join(_DOCS)} FROM apps) UNPIVOT (v FOR flag IN ({', '.join(_DOCS)}))
),
doc_mean AS (SELECT SK_ID_CURR, count(v) AS n, avg(v) AS m FROM docs GROUP BY SK_ID_CURR),
doc_moments AS (
    SELECT d.SK_ID_CURR, any_value(n) AS n, sum(pow(v - m, 2)) AS m2, sum(pow(v - m, 4)) AS m4
    FROM docs d JOIN doc_mean USING (SK_ID_CURR) GROUP BY d.SK_ID_CURR
),
org AS (SELECT split, ORGANIZATION_TYPE, median(AMT_INCOME_TOTAL) AS med FROM apps
        WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY ALL)
SELECT a.SK_ID_CURR, a.split,
       CAST({' + '.join(f'coalesce({c}, 0)' for c in _DOCS)} AS BIGINT) AS NEW_DOC_IND_SUM,
       CASE WHEN dm.n IS NULL OR dm.n < 4 THEN NULL WHEN dm.m2 = 0 THEN 0.0
            ELSE dm.n * (dm.n + 1) * (dm.n - 1) * dm.m4 / ((dm.n - 2) * (dm.n - 3) * dm.m2 * dm.m2)
                 - 3.0 * (dm.n - 1) * (dm.n - 1) / ((dm.n - 2) * (dm.n - 3)) END AS NEW_DOC_IND_KURT,
       CAST({' + '.join(f'coalesce({c}, 0)' for c in _LIVE)} AS BIGINT) AS NEW_LIVE_IND_SUM,
       o.med AS NEW_INC_BY_ORG
FROM apps a
LEFT JOIN doc_moments dm ON dm.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN org o ON o.split = a.split AND o.ORGANIZATION_TYPE = a.ORGANIZATION_TYPE"""


def _score_summary_sql(shift: float, product: str, mean: str, std: str, pooled: bool) -> str:
    n = "((EXT_SOURCE_1 IS NOT NULL)::INT + (EXT_SOURCE_2 IS NOT NULL)::INT + (EXT_SOURCE_3 IS NOT NULL)::INT)"
    s = "(coalesce(EXT_SOURCE_1, 0) + coalesce(EXT_SOURCE_2, 0) + coalesce(EXT_SOURCE_3, 0))"
    m = f"CASE WHEN {n} = 0 THEN NULL ELSE {s} / {n} END"
    m2 = " + ".join(f"coalesce(pow(EXT_SOURCE_{i} - ({m}), 2), 0)" for i in (1, 2, 3))
    over = "" if pooled else "PARTITION BY split"
    return f"""scores AS (
    SELECT *, {n} AS n_scores,
           (EXT_SOURCE_1 + {shift}) * (EXT_SOURCE_2 + {shift}) * (EXT_SOURCE_3 + {shift}) AS {product},
           {m} AS {mean},
           CASE WHEN {n} >= 2 THEN sqrt(({m2}) / ({n} - 1)) END AS raw_std
    FROM apps
),
summaries AS (SELECT *, coalesce(raw_std, avg(raw_std) OVER ({over})) AS {std} FROM scores)"""


EXTERNAL_SCORE_SUMMARIES_SQL = f"""WITH {_apps_cte()},
{_score_summary_sql(0.1, 'SOURCES_PROD_PRODUCT', 'EXT_SOURCES_MEAN', 'SCORES_STD', False)}
SELECT SK_ID_CURR, split, CAST(n_scores AS BIGINT) AS SOURCES_COUNT_NA, SOURCES_PROD_PRODUCT, EXT_SOURCES_MEAN,
       SCORES_STD FROM summaries"""

POOLED_APPLICATION_FEATURES_SQL = f"""WITH {_apps_cte()},
{_score_summary_sql(0.0, 'NEW_SOURCES_PROD', 'NEW_EXT_SOURCES_MEAN', 'NEW_SCORES_STD', True)},
org AS (SELECT ORGANIZATION_TYPE, median(AMT_INCOME_TOTAL) AS med FROM apps
        WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY ALL)
SELECT s.SK_ID_CURR, s.split, {_ratio_sql(POOLED_RATIOS)}, NEW_SOURCES_PROD, NEW_EXT_SOURCES_MEAN, NEW_SCORES_STD,
       o.med AS NEW_INC_BY_ORG
FROM summaries s LEFT JOIN org o ON o.ORGANIZATION_TYPE = s.ORGANIZATION_TYPE"""


def _codes_sql() -> str:
    ctes, cols, joins = [], [], []
    for i, c in enumerate(CODED):
        ctes.append(f"""c{i} AS (SELECT {c} AS v, CAST(row_number() OVER (ORDER BY min(SK_ID_CURR)) - 1 AS INTEGER) AS code
        FROM apps WHERE {c} IS NOT NULL GROUP BY {c})""")
        cols.append(f"CAST(coalesce(c{i}.code, -1) AS INTEGER) AS {c}")
        joins.append(f"LEFT JOIN c{i} ON c{i}.v = a.{c}")
    return f"""WITH {_apps_cte()}, {', '.join(ctes)}
SELECT a.SK_ID_CURR, a.split, {', '.join(cols)} FROM apps a {' '.join(joins)}"""


APPLICATION_CATEGORY_CODES_SQL = _codes_sql()

PEER_RATIO_BLOCK_SQL = f"""WITH {_apps_cte()}
SELECT SK_ID_CURR, split, """ + ",\n       ".join(
    f"CASE WHEN {k} IS NULL OR avg({a}) OVER (PARTITION BY split, {k}) = 0 THEN NULL "
    f"ELSE {a} / avg({a}) OVER (PARTITION BY split, {k}) END AS {k}_{a}_CORRESPONDIG_AGG"
    for a in PEER_AMOUNTS for k in PEER_KEYS
) + "\nFROM apps"

DEBUG_SUBSET_SQL = f"""WITH {sql.SPINE_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY SK_ID_CURR) AS r FROM spine)
SELECT SK_ID_CURR, split FROM ranked
WHERE (split = 'train' AND r <= 5001) OR (split = 'test' AND r <= 1001)"""



def _vocabulary_sql() -> str:
    from tallyframe.sources.schemas import DECLARED

    parts = []
    app_text = [c for c, t in DECLARED["application_train"].items() if t == "string" and c not in CODED]
    for c in app_text:
        for src in ("application_train", "application_test"):
            parts.append(f"SELECT 'application' AS tbl, '{c}' AS col, {c} AS value FROM {src} "
                         "WHERE CODE_GENDER IS DISTINCT FROM 'XNA'")
    nulls = [("application", c) for c in app_text]
    for name in RAW_TABLES:
        if name.startswith("application_"):
            continue
        for c, t in DECLARED[name].items():
            if t == "string":
                parts.append(f"SELECT '{name}' AS tbl, '{c}' AS col, {c} AS value FROM {name}")
                nulls.append((name, c))
    null_rows = ", ".join(f"('{t}', '{c}')" for t, c in nulls)
    return f"""WITH stacked AS ({' UNION ALL '.join(parts)}),
counted AS (
    SELECT tbl, col, value, sum(n) AS n FROM (
        SELECT tbl, col, value, count(*) AS n FROM stacked GROUP BY ALL
        UNION ALL SELECT t, c, NULL, 0 FROM (VALUES {null_rows}) v(t, c)
    ) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tbl, col ORDER BY value ASC NULLS LAST) AS position,
           col || '_' || coalesce(value, 'nan') AS base FROM counted
),
dup AS (SELECT *, row_number() OVER (PARTITION BY tbl, col, lower(base) ORDER BY position) AS d FROM ranked)
SELECT tbl AS "table", col AS "column", value, CAST(n AS BIGINT) AS "rows", CAST(position AS INTEGER) AS position,
       CASE WHEN d > 1 THEN base || '_' || CAST(d AS VARCHAR) ELSE base END AS dummy
FROM dup"""


CATEGORY_VOCABULARY_SQL = _vocabulary_sql()
