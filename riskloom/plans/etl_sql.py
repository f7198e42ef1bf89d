"""Reference SQL (DuckDB dialect) for the feature-building jobs in ``etl``.

Each constant is one SELECT over the raw tables registered as views under
their own names, and states the same rows as the job of the same name. They
are written independently of the DataFrame code, from the feature rules, and
serve as test oracles. Division uses NULLIF so that a zero denominator gives
NULL as in Spark's ``try_divide``.
"""

from __future__ import annotations

_PAST_DUE = "('1', '2', '3', '4', '5')"


def application_features_sql(source: str) -> str:
    """All columns of an application table plus the ten row features."""
    return f"""
SELECT *,
       CASE WHEN EXT_SOURCE_COUNT >= 2 THEN sqrt((
            power(coalesce(EXT_SOURCE_1, EXT_SOURCE_MEAN) - EXT_SOURCE_MEAN, 2)
          + power(coalesce(EXT_SOURCE_2, EXT_SOURCE_MEAN) - EXT_SOURCE_MEAN, 2)
          + power(coalesce(EXT_SOURCE_3, EXT_SOURCE_MEAN) - EXT_SOURCE_MEAN, 2)) / 3.0e0) END AS EXT_SOURCE_STD
FROM (
  SELECT *,
         CASE WHEN EXT_SOURCE_COUNT > 0 THEN
              (coalesce(EXT_SOURCE_1, 0e0) + coalesce(EXT_SOURCE_2, 0e0) + coalesce(EXT_SOURCE_3, 0e0))
              / EXT_SOURCE_COUNT END AS EXT_SOURCE_MEAN
  FROM (
    SELECT *,
           CAST(CASE WHEN DAYS_EMPLOYED = 365243 THEN 1 ELSE 0 END AS INTEGER) AS IS_UNEMPLOYED,
           CASE WHEN DAYS_EMPLOYED <> 365243 THEN CAST(DAYS_EMPLOYED AS DOUBLE) / -365e0 END AS DAYS_EMPLOYED_YEARS,
           CAST((EXT_SOURCE_1 IS NOT NULL)::INTEGER + (EXT_SOURCE_2 IS NOT NULL)::INTEGER
                + (EXT_SOURCE_3 IS NOT NULL)::INTEGER AS INTEGER) AS EXT_SOURCE_COUNT,
           AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0) AS debt_to_income,
           AMT_ANNUITY / NULLIF(AMT_INCOME_TOTAL, 0) AS annuity_to_income,
           AMT_GOODS_PRICE / NULLIF(AMT_CREDIT, 0) AS GOODS_CREDIT_RATIO,
           AMT_INCOME_TOTAL / NULLIF(CNT_FAM_MEMBERS, 0) AS INCOME_PER_PERSON,
           CASE WHEN DAYS_EMPLOYED <> 365243 THEN CAST(DAYS_EMPLOYED AS DOUBLE) / NULLIF(DAYS_BIRTH, 0) END
             AS EMPLOYED_TO_AGE_RATIO
    FROM {source}
  ) a0
) a1
"""


APPLICATION_FEATURES_SQL = f"""
SELECT SK_ID_CURR, IS_UNEMPLOYED, DAYS_EMPLOYED_YEARS, EXT_SOURCE_COUNT, EXT_SOURCE_MEAN, EXT_SOURCE_STD,
       debt_to_income, annuity_to_income, GOODS_CREDIT_RATIO, INCOME_PER_PERSON, EMPLOYED_TO_AGE_RATIO
FROM ({application_features_sql("(SELECT * EXCLUDE (TARGET) FROM application_train UNION ALL BY NAME "
                                 "SELECT * FROM application_test)")}) f
"""

BUREAU_BALANCE_ROLLUP_SQL = f"""
SELECT SK_ID_BUREAU,
       count(*) AS bb_months_count,
       count(*) FILTER (WHERE STATUS IN {_PAST_DUE}) AS bb_dpd_months,
       CAST(count(*) FILTER (WHERE STATUS IN {_PAST_DUE}) AS DOUBLE) / count(*) AS bb_dpd_rate
FROM bureau_balance
GROUP BY SK_ID_BUREAU
"""

BUREAU_ROLLUP_SQL = f"""
SELECT b.SK_ID_CURR,
       count(*) AS bureau_total_loans,
       count(*) FILTER (WHERE b.CREDIT_ACTIVE = 'Active') AS bureau_active_count,
       coalesce(avg(CAST(b.DAYS_CREDIT AS DOUBLE) / -365e0), 0) AS bureau_avg_credit_age_years,
       coalesce(sum(b.AMT_CREDIT_SUM), 0) AS bureau_total_credit,
       coalesce(sum(b.AMT_CREDIT_SUM_DEBT), 0) AS bureau_total_debt,
       coalesce(avg(bb.bb_dpd_rate), 0) AS bureau_avg_bb_dpd_rate,
       CAST(coalesce(sum(bb.bb_dpd_months), 0) AS BIGINT) AS bureau_total_bb_dpd_months
FROM bureau b LEFT JOIN ({BUREAU_BALANCE_ROLLUP_SQL}) bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU
GROUP BY b.SK_ID_CURR
"""

INSTALLMENT_LATENESS_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
       DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS days_late,
       CAST(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN 1 ELSE 0 END AS INTEGER) AS paid_late,
       CASE WHEN AMT_INSTALMENT - AMT_PAYMENT > 0 THEN AMT_INSTALMENT - AMT_PAYMENT ELSE 0e0 END AS amt_underpay
FROM installments_payments
"""

INSTALLMENT_ROLLUP_SQL = f"""
SELECT SK_ID_CURR,
       count(*) AS inst_total_payments,
       coalesce(avg(days_late), 0) AS inst_avg_days_late,
       coalesce(avg(paid_late), 0) AS inst_pct_late,
       CAST(coalesce(sum(paid_late), 0) AS BIGINT) AS inst_count_late,
       coalesce(avg(amt_underpay), 0) AS inst_avg_underpay
FROM ({INSTALLMENT_LATENESS_SQL}) i
GROUP BY SK_ID_CURR
"""

CARD_UTILIZATION_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, AMT_BALANCE / NULLIF(AMT_CREDIT_LIMIT_ACTUAL, 0) AS utilization
FROM credit_card_balance
"""

CARD_ROLLUP_SQL = """
SELECT SK_ID_CURR,
       coalesce(avg(AMT_BALANCE / NULLIF(AMT_CREDIT_LIMIT_ACTUAL, 0)), 0) AS card_avg_utilization,
       coalesce(max(AMT_BALANCE / NULLIF(AMT_CREDIT_LIMIT_ACTUAL, 0)), 0) AS card_max_utilization,
       coalesce(avg(AMT_BALANCE), 0) AS card_avg_balance,
       coalesce(avg(AMT_PAYMENT_CURRENT / NULLIF(AMT_INST_MIN_REGULARITY, 0)), 0) AS card_avg_payment_ratio
FROM credit_card_balance
GROUP BY SK_ID_CURR
"""

PREVIOUS_APPLICATION_ROLLUP_SQL = """
SELECT SK_ID_CURR,
       count(*) AS prev_app_count,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS prev_approved_count,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS prev_refused_count,
       CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) / count(*) AS prev_app_rejection_rate,
       coalesce(avg(AMT_CREDIT), 0) AS prev_avg_credit
FROM previous_application
GROUP BY SK_ID_CURR
"""

POS_ROLLUP_SQL = """
SELECT SK_ID_CURR,
       count(*) AS pos_count_months,
       CAST(count(*) FILTER (WHERE SK_DPD > 0) AS DOUBLE) / count(*) AS pos_pct_dpd,
       CAST(coalesce(max(SK_DPD), 0) AS INTEGER) AS pos_max_dpd,
       count(DISTINCT SK_ID_PREV) AS pos_loan_count
FROM pos_cash_balance
GROUP BY SK_ID_CURR
"""

_HISTORY_FILLS = """
       coalesce(bur.bureau_total_loans, 0) AS bureau_total_loans,
       coalesce(bur.bureau_active_count, 0) AS bureau_active_count,
       coalesce(bur.bureau_avg_credit_age_years, 0) AS bureau_avg_credit_age_years,
       coalesce(bur.bureau_total_credit, 0) AS bureau_total_credit,
       coalesce(bur.bureau_total_debt, 0) AS bureau_total_debt,
       coalesce(bur.bureau_avg_bb_dpd_rate, 0) AS bureau_avg_bb_dpd_rate,
       coalesce(bur.bureau_total_bb_dpd_months, 0) AS bureau_total_bb_dpd_months,
       coalesce(ins.inst_total_payments, 0) AS inst_total_payments,
       coalesce(ins.inst_avg_days_late, 0) AS inst_avg_days_late,
       coalesce(ins.inst_pct_late, 0) AS inst_pct_late,
       coalesce(ins.inst_count_late, 0) AS inst_count_late,
       coalesce(ins.inst_avg_underpay, 0) AS inst_avg_underpay,
       coalesce(prv.prev_app_count, 0) AS prev_app_count,
       coalesce(prv.prev_approved_count, 0) AS prev_approved_count,
       coalesce(prv.prev_refused_count, 0) AS prev_refused_count,
       coalesce(prv.prev_app_rejection_rate, 0) AS prev_app_rejection_rate,
       coalesce(prv.prev_avg_credit, 0) AS prev_avg_credit,
       coalesce(crd.card_avg_utilization, 0) AS card_avg_utilization,
       coalesce(crd.card_max_utilization, 0) AS card_max_utilization,
       coalesce(crd.card_avg_balance, 0) AS card_avg_balance,
       coalesce(crd.card_avg_payment_ratio, 0) AS card_avg_payment_ratio,
       coalesce(pos.pos_count_months, 0) AS pos_count_months,
       coalesce(pos.pos_pct_dpd, 0) AS pos_pct_dpd,
       coalesce(pos.pos_max_dpd, 0) AS pos_max_dpd,
       coalesce(pos.pos_loan_count, 0) AS pos_loan_count"""


def silver_sql(source: str) -> str:
    """Silver rows of one application table."""
    return f"""
SELECT *,
       bureau_total_debt / NULLIF(bureau_total_credit, 0) AS bureau_debt_utilization,
       bureau_total_debt / NULLIF(AMT_INCOME_TOTAL, 0) AS total_debt_to_income
FROM (
  SELECT a.*,{_HISTORY_FILLS}
  FROM ({application_features_sql(source)}) a
  LEFT JOIN ({BUREAU_ROLLUP_SQL}) bur ON a.SK_ID_CURR = bur.SK_ID_CURR
  LEFT JOIN ({INSTALLMENT_ROLLUP_SQL}) ins ON a.SK_ID_CURR = ins.SK_ID_CURR
  LEFT JOIN ({PREVIOUS_APPLICATION_ROLLUP_SQL}) prv ON a.SK_ID_CURR = prv.SK_ID_CURR
  LEFT JOIN ({CARD_ROLLUP_SQL}) crd ON a.SK_ID_CURR = crd.SK_ID_CURR
  LEFT JOIN ({POS_ROLLUP_SQL}) pos ON a.SK_ID_CURR = pos.SK_ID_CURR
) s
"""


_GOLD_SELECT = """
SK_ID_CURR, {label}AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH,
DAYS_EMPLOYED_YEARS, CNT_FAM_MEMBERS, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, EXT_SOURCE_MEAN,
EXT_SOURCE_STD, EXT_SOURCE_COUNT, IS_UNEMPLOYED, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR,
FLAG_OWN_REALTY, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE,
OCCUPATION_TYPE, ORGANIZATION_TYPE, WEEKDAY_APPR_PROCESS_START, FONDKAPREMONT_MODE, HOUSETYPE_MODE,
WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE, debt_to_income, annuity_to_income, GOODS_CREDIT_RATIO,
INCOME_PER_PERSON, EMPLOYED_TO_AGE_RATIO, bureau_total_loans, bureau_active_count,
bureau_avg_credit_age_years, bureau_total_credit, bureau_total_debt, bureau_avg_bb_dpd_rate,
bureau_total_bb_dpd_months, bureau_debt_utilization, total_debt_to_income, inst_total_payments,
inst_avg_days_late, inst_pct_late, inst_count_late, inst_avg_underpay, prev_app_count,
prev_approved_count, prev_refused_count, prev_app_rejection_rate, prev_avg_credit,
card_avg_utilization, card_max_utilization, card_avg_balance, card_avg_payment_ratio,
pos_count_months, pos_pct_dpd, pos_max_dpd, pos_loan_count, combined_late_signal,
total_all_debt_to_income, bureau_active_ratio, annuity_per_person, inst_underpay_ratio,
prev_credit_vs_current, flag_high_card_util, flag_high_risk_profile, flag_no_credit_history,
dti_risk_bin, credit_age_bin"""


def gold_sql(source: str, with_label: bool) -> str:
    """Gold rows of one application table."""
    return f"""
SELECT {_GOLD_SELECT.format(label="TARGET, " if with_label else "")}
FROM (
  SELECT *,
         (coalesce(inst_pct_late, 0) + coalesce(pos_pct_dpd, 0) + coalesce(bureau_avg_bb_dpd_rate, 0)) / 3e0
           AS combined_late_signal,
         (coalesce(AMT_CREDIT, 0) + coalesce(bureau_total_debt, 0)) / NULLIF(AMT_INCOME_TOTAL, 0)
           AS total_all_debt_to_income,
         CAST(bureau_active_count AS DOUBLE) / NULLIF(bureau_total_loans, 0) AS bureau_active_ratio,
         AMT_ANNUITY / NULLIF(CNT_FAM_MEMBERS, 0) AS annuity_per_person,
         inst_avg_underpay / NULLIF(AMT_ANNUITY, 0) AS inst_underpay_ratio,
         prev_avg_credit / NULLIF(AMT_CREDIT, 0) AS prev_credit_vs_current,
         CAST(CASE WHEN card_avg_utilization > 0.8 THEN 1 ELSE 0 END AS INTEGER) AS flag_high_card_util,
         CAST(CASE WHEN prev_app_rejection_rate > 0.3 AND inst_pct_late > 0.2 AND card_avg_utilization > 0.6
                   THEN 1 ELSE 0 END AS INTEGER) AS flag_high_risk_profile,
         CAST(CASE WHEN bureau_total_loans = 0 THEN 1 ELSE 0 END AS INTEGER) AS flag_no_credit_history,
         CASE WHEN debt_to_income < 1 THEN 'low' WHEN debt_to_income < 2 THEN 'medium'
              WHEN debt_to_income < 4 THEN 'high' ELSE 'very_high' END AS dti_risk_bin,
         CASE WHEN bureau_avg_credit_age_years IS NULL THEN 'no_history'
              WHEN bureau_avg_credit_age_years < 1 THEN 'new' WHEN bureau_avg_credit_age_years < 3 THEN 'short'
              WHEN bureau_avg_credit_age_years < 7 THEN 'medium' ELSE 'long' END AS credit_age_bin
  FROM (
    SELECT * REPLACE (
      NULLIF(bureau_avg_credit_age_years, 0) AS bureau_avg_credit_age_years,
      NULLIF(inst_avg_days_late, 0) AS inst_avg_days_late,
      NULLIF(card_avg_utilization, 0) AS card_avg_utilization,
      NULLIF(card_max_utilization, 0) AS card_max_utilization)
    FROM ({silver_sql(source)}) s
  ) g0
) g1
"""


SILVER_TRAIN_SQL = silver_sql("application_train")
SILVER_TEST_SQL = silver_sql("application_test")
GOLD_TRAIN_SQL = gold_sql("application_train", with_label=True)
GOLD_TEST_SQL = gold_sql("application_test", with_label=False)

DEFAULT_RATE_BY_DTI_BAND_SQL = f"""
SELECT dti_risk_bin, count(*) AS applicants, count(*) FILTER (WHERE TARGET = 1) AS defaults,
       CAST(count(*) FILTER (WHERE TARGET = 1) AS DOUBLE) / count(*) AS default_rate,
       avg(inst_pct_late) AS avg_inst_pct_late
FROM ({GOLD_TRAIN_SQL}) g
GROUP BY dti_risk_bin
"""

DEFAULT_RATE_BY_CREDIT_AGE_BIN_SQL = f"""
SELECT credit_age_bin, count(*) AS applicants, count(*) FILTER (WHERE TARGET = 1) AS defaults,
       CAST(count(*) FILTER (WHERE TARGET = 1) AS DOUBLE) / count(*) AS default_rate,
       avg(bureau_total_loans) AS avg_bureau_total_loans
FROM ({GOLD_TRAIN_SQL}) g
GROUP BY credit_age_bin
"""

RISK_FLAG_SUMMARY_SQL = f"""
WITH g AS ({GOLD_TRAIN_SQL})
SELECT 'flag_high_card_util' AS flag, flag_high_card_util AS value, count(*) AS applicants,
       avg(TARGET) AS default_rate FROM g GROUP BY 2
UNION ALL
SELECT 'flag_high_risk_profile', flag_high_risk_profile, count(*), avg(TARGET) FROM g GROUP BY 2
UNION ALL
SELECT 'flag_no_credit_history', flag_no_credit_history, count(*), avg(TARGET) FROM g GROUP BY 2
"""

LAYER_SHAPE_SQL = f"""
SELECT 'silver_train' AS layer, (SELECT count(*) FROM ({SILVER_TRAIN_SQL}) s) AS row_count, 75 AS column_count
UNION ALL SELECT 'silver_test', (SELECT count(*) FROM ({SILVER_TEST_SQL}) s), 74
UNION ALL SELECT 'gold_train', (SELECT count(*) FROM ({GOLD_TRAIN_SQL}) s), 74
UNION ALL SELECT 'gold_test', (SELECT count(*) FROM ({GOLD_TEST_SQL}) s), 73
"""
