"""What became of earlier loans: instalments due and paid, how late, and the last monthly state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.plans.spine import KEY
from tallyframe.sources.raw import read_table

LOAN = "SK_ID_PREV"
INSTALMENT = (LOAN, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER")
ROUNDING = 0.0005  # an amount due counts as reached if no more than this is missing


def settled_instalments(payments: DataFrame) -> DataFrame:
    """One row per instalment: ``due``, ``due_day``, ``paid`` and ``settled_day``, null if it was never settled.

    Equal rows count once. An instalment is due its largest amount on its smallest day, and settled on the
    first day by whose end its payments reach that amount. Rows without an amount or day paid are no payments.
    Everything happens within one instalment, so the rows are shuffled once, and a loan with very many
    instalments is spread over many tasks.
    """
    is_payment = F.col("AMT_PAYMENT").isNotNull() & F.col("DAYS_ENTRY_PAYMENT").isNotNull()
    # Spark shuffles again for keys of type double, so the version is compared as text.
    rows = payments.withColumn("NUM_INSTALMENT_VERSION", (F.col("NUM_INSTALMENT_VERSION") + 0.0).cast("string"))
    days = rows.repartition(*INSTALMENT).distinct().groupBy(*INSTALMENT, F.when(is_payment, F.col("DAYS_ENTRY_PAYMENT")).alias("day")).agg(
        F.max("AMT_INSTALMENT").alias("due"), F.min("DAYS_INSTALMENT").alias("due_day"),
        F.coalesce(F.sum(F.when(is_payment, F.col("AMT_PAYMENT"))), F.lit(0.0)).alias("paid"))
    whole = Window.partitionBy(*INSTALMENT)
    so_far = whole.orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    days = days.select("*", F.sum("paid").over(so_far).alias("reached"), F.max("due").over(whole).alias("goal"))
    return days.groupBy(*INSTALMENT).agg(
        F.max("due").alias("due"), F.min("due_day").alias("due_day"), F.sum("paid").alias("paid"),
        F.min(F.when(F.col("reached") >= F.col("goal") - ROUNDING, F.col("day"))).alias("settled_day"))


def repayment(payments: DataFrame) -> DataFrame:
    """Per loan: its instalments, the amounts due and paid, and how many were settled late or never."""
    late = F.col("settled_day") - F.col("due_day")
    return settled_instalments(payments).groupBy(LOAN).agg(
        F.count("*").alias("instalments"), F.sum("due").cast("double").alias("amount_due"), F.sum("paid").cast("double").alias("amount_paid"),
        F.count_if(F.col("settled_day").isNull()).alias("unsettled"), F.count_if(late > 0).alias("settled_late"),
        F.greatest(F.max(late), F.lit(0)).cast("double").alias("max_days_late"))


def monthly_state(cash: DataFrame, cards: DataFrame) -> DataFrame:
    """Per loan: months with a balance, most days past due, and the status in the latest month (of ``cash`` if both have it)."""
    rows = None
    for rank, df in enumerate((cards, cash)):
        part = df.select(LOAN, "MONTHS_BALANCE", F.col("SK_DPD").cast("bigint").alias("dpd"), F.struct(F.lit(rank).alias("rank"), "NAME_CONTRACT_STATUS").alias("status"))
        rows = part if rows is None else rows.unionByName(part)
    months = rows.groupBy(LOAN, "MONTHS_BALANCE").agg(F.max("dpd").alias("dpd"), F.max("status").alias("status"))
    return months.groupBy(LOAN).agg(
        F.count("MONTHS_BALANCE").alias("months"), F.max("dpd").alias("max_dpd"),
        F.max(F.struct("MONTHS_BALANCE", "status"))["status"]["NAME_CONTRACT_STATUS"].alias("last_status"))


def earlier_loan_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every earlier application with the repayment and last monthly state of its loan; null where there are no such rows."""
    loans = read_table(spark, root, "previous_application").select(LOAN, KEY)
    paid = repayment(read_table(spark, root, "installments_payments"))
    state = monthly_state(read_table(spark, root, "pos_cash_balance"), read_table(spark, root, "credit_card_balance"))
    return loans.join(paid, LOAN, "left").join(state, LOAN, "left")


EARLIER_LOAN_OUTCOMES_SQL = """
WITH entries AS (
  SELECT DISTINCT * REPLACE (CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT,
                             CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT)
  FROM installments_payments),
instalment AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_VERSION AS version, NUM_INSTALMENT_NUMBER AS number, max(AMT_INSTALMENT) AS due,
         min(DAYS_INSTALMENT) AS due_day, coalesce(sum(AMT_PAYMENT) FILTER (DAYS_ENTRY_PAYMENT IS NOT NULL), 0) AS paid
  FROM entries GROUP BY ALL),
reached AS (
  SELECT i.SK_ID_PREV, i.version, i.number, p.DAYS_ENTRY_PAYMENT AS day
  FROM instalment i JOIN entries p ON p.SK_ID_PREV = i.SK_ID_PREV AND p.NUM_INSTALMENT_VERSION IS NOT DISTINCT FROM i.version
       AND p.NUM_INSTALMENT_NUMBER IS NOT DISTINCT FROM i.number AND p.AMT_PAYMENT IS NOT NULL AND p.DAYS_ENTRY_PAYMENT IS NOT NULL
  WHERE (SELECT sum(q.AMT_PAYMENT) FROM entries q
         WHERE q.SK_ID_PREV = i.SK_ID_PREV AND q.NUM_INSTALMENT_VERSION IS NOT DISTINCT FROM i.version
           AND q.NUM_INSTALMENT_NUMBER IS NOT DISTINCT FROM i.number AND q.DAYS_ENTRY_PAYMENT <= p.DAYS_ENTRY_PAYMENT) >= i.due - 0.0005),
settled AS (SELECT SK_ID_PREV, version, number, min(day) AS settled_day FROM reached GROUP BY ALL),
repaid AS (
  SELECT i.SK_ID_PREV, count(*) AS instalments, sum(due)::DOUBLE AS amount_due, sum(paid)::DOUBLE AS amount_paid,
         count(*) FILTER (settled_day IS NULL) AS unsettled, count(*) FILTER (settled_day > due_day) AS settled_late,
         greatest(coalesce(max(settled_day - due_day), 0), 0)::DOUBLE AS max_days_late
  FROM instalment i LEFT JOIN settled s ON s.SK_ID_PREV = i.SK_ID_PREV AND s.version IS NOT DISTINCT FROM i.version
       AND s.number IS NOT DISTINCT FROM i.number GROUP BY ALL),
balances AS (
  SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD, NAME_CONTRACT_STATUS, 1 AS cash FROM pos_cash_balance
  UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD, NAME_CONTRACT_STATUS, 0 FROM credit_card_balance),
state AS (
  SELECT SK_ID_PREV, count(DISTINCT MONTHS_BALANCE) AS months, max(SK_DPD)::BIGINT AS max_dpd,
         first(NAME_CONTRACT_STATUS ORDER BY MONTHS_BALANCE DESC, cash DESC, NAME_CONTRACT_STATUS DESC) AS last_status
  FROM balances GROUP BY ALL)
SELECT p.SK_ID_PREV, p.SK_ID_CURR, instalments, amount_due, amount_paid, unsettled, settled_late, max_days_late, months, max_dpd, last_status
FROM previous_application p LEFT JOIN repaid USING (SK_ID_PREV) LEFT JOIN state USING (SK_ID_PREV)
"""
