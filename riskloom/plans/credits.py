"""Jobs on earlier credits: outcomes, status changes, and what was known at each decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import credits
from riskloom.sources.io import read_table

DELINQUENCY_ROLL_RATES_SQL = """
WITH months AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance)
SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.STATUS) AS share
FROM months a JOIN months b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
GROUP BY 1, 2
"""

PREVIOUS_CREDIT_OUTCOMES_SQL = """
WITH payments AS (SELECT *, row_number() OVER () AS line FROM (SELECT DISTINCT * FROM installments_payments)),
instalments AS (
  SELECT SK_ID_PREV, coalesce(max(AMT_INSTALMENT), 0) AS due, coalesce(sum(AMT_PAYMENT), 0) AS paid,
         max(DAYS_ENTRY_PAYMENT) > max(DAYS_INSTALMENT) AS late
  FROM payments GROUP BY SK_ID_PREV, NUM_INSTALMENT_NUMBER, CASE WHEN NUM_INSTALMENT_NUMBER IS NULL THEN line END),
settled AS (
  SELECT SK_ID_PREV, count(*) AS instalments, sum(due) AS due, sum(paid) AS paid,
         sum(greatest(due - paid, 0)) AS short, count(*) FILTER (WHERE late) AS late
  FROM instalments GROUP BY SK_ID_PREV),
overdue AS (
  SELECT SK_ID_PREV, max(SK_DPD) AS max_dpd
  FROM (SELECT SK_ID_PREV, SK_DPD FROM pos_cash_balance UNION ALL SELECT SK_ID_PREV, SK_DPD FROM credit_card_balance)
  GROUP BY SK_ID_PREV)
SELECT p.SK_ID_PREV, p.SK_ID_CURR, coalesce(instalments, 0) AS instalments, round(coalesce(due, 0), 2) AS amount_due,
       round(coalesce(paid, 0), 2) AS amount_paid, round(coalesce(short, 0), 2) AS shortfall,
       coalesce(late, 0) AS late_instalments, max_dpd
FROM previous_application p LEFT JOIN settled USING (SK_ID_PREV) LEFT JOIN overdue USING (SK_ID_PREV)
WHERE NAME_CONTRACT_STATUS = 'Approved'
"""

HISTORY_AT_EARLIER_DECISIONS_SQL = """
WITH applications AS (
  SELECT d.SK_ID_PREV, count(e.SK_ID_PREV) AS n, count(*) FILTER (WHERE e.NAME_CONTRACT_STATUS = 'Refused') AS refused
  FROM previous_application d LEFT JOIN previous_application e
    ON d.SK_ID_CURR = e.SK_ID_CURR AND e.DAYS_DECISION < d.DAYS_DECISION GROUP BY 1),
paid AS (
  SELECT d.SK_ID_PREV, count(e.SK_ID_CURR) AS n,
         count(*) FILTER (WHERE e.DAYS_ENTRY_PAYMENT > e.DAYS_INSTALMENT) AS late
  FROM previous_application d LEFT JOIN installments_payments e
    ON d.SK_ID_CURR = e.SK_ID_CURR AND e.DAYS_ENTRY_PAYMENT < d.DAYS_DECISION GROUP BY 1),
credits AS (
  SELECT d.SK_ID_PREV, count(DISTINCT e.SK_ID_BUREAU) AS n
  FROM previous_application d LEFT JOIN bureau e
    ON d.SK_ID_CURR = e.SK_ID_CURR AND e.DAYS_CREDIT < d.DAYS_DECISION GROUP BY 1)
SELECT SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_STATUS,
       CASE WHEN DAYS_DECISION IS NOT NULL THEN a.n END AS earlier_applications,
       CASE WHEN DAYS_DECISION IS NOT NULL THEN a.refused END AS earlier_refusals,
       CASE WHEN DAYS_DECISION IS NOT NULL THEN p.n END AS payments,
       CASE WHEN DAYS_DECISION IS NOT NULL THEN p.late END AS late_payments,
       CASE WHEN p.n > 0 THEN p.late / p.n END AS late_share,
       CASE WHEN DAYS_DECISION IS NOT NULL THEN c.n END AS bureau_credits
FROM previous_application JOIN applications a USING (SK_ID_PREV) JOIN paid p USING (SK_ID_PREV)
JOIN credits c USING (SK_ID_PREV)
"""


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often bureau credits move between payment statuses from one month to the next."""
    return credits.delinquency_roll_rates(read_table(spark, data_dir, "bureau_balance"))


def previous_credit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was due, paid, short and late on every approved earlier credit."""
    return credits.previous_credit_outcomes(*[read_table(spark, data_dir, t) for t in (
        "previous_application", "installments_payments", "credit_card_balance", "pos_cash_balance")])


def history_at_earlier_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, refusals, payments and bureau credits known before each earlier decision."""
    return credits.history_at_earlier_decisions(*[read_table(spark, data_dir, t) for t in (
        "previous_application", "installments_payments", "bureau")])
