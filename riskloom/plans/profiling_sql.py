"""Reference SQL (DuckDB dialect) for the profiling jobs in ``profiling``.

Per-column statements are generated from the Gold column contract by a rule
(one UNION ALL branch per column), and the Gold rows come from ``etl_sql``.
"""

from __future__ import annotations

from riskloom.operators.layers import GOLD_COLUMNS
from riskloom.plans.etl_sql import GOLD_TEST_SQL, GOLD_TRAIN_SQL

# Gold columns by type: text columns are the categoricals and the two bins.
GOLD_TEXT_COLUMNS = (
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "ORGANIZATION_TYPE",
    "WEEKDAY_APPR_PROCESS_START", "FONDKAPREMONT_MODE", "HOUSETYPE_MODE", "WALLSMATERIAL_MODE",
    "EMERGENCYSTATE_MODE", "dti_risk_bin", "credit_age_bin",
)
GOLD_NUMERIC_FEATURES = tuple(c for c in GOLD_COLUMNS if c not in GOLD_TEXT_COLUMNS + ("SK_ID_CURR", "TARGET"))

CLASS_BALANCE_SQL = """
SELECT TARGET, count(*) AS applicants, count(*) / sum(count(*)) OVER () AS share
FROM application_train GROUP BY TARGET
"""

_SPARK_TYPE = ("CASE typeof({c}) WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
               "WHEN 'VARCHAR' THEN 'string' ELSE lower(typeof({c})) END")


def _null_branch(c: str) -> str:
    missing = f"{c} IS NULL" if c in GOLD_TEXT_COLUMNS else f"{c} IS NULL OR isnan(CAST({c} AS DOUBLE))"
    return (f"SELECT '{c}' AS column_name, any_value({_SPARK_TYPE.format(c=c)}) AS data_type, "
            f"CAST(count(*) FILTER (WHERE {missing}) AS DOUBLE) / count(*) AS null_share FROM g")


NULL_PROFILE_SQL = f"WITH g AS ({GOLD_TRAIN_SQL})\n" + "\nUNION ALL\n".join(_null_branch(c) for c in GOLD_COLUMNS)

MEDIAN_DTI_BY_CLASS_SQL = f"""
SELECT TARGET, quantile_cont(debt_to_income, 0.5) AS median_debt_to_income
FROM ({GOLD_TRAIN_SQL}) g GROUP BY TARGET
"""


def _corr_branch(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return (f"SELECT '{c}' AS feature, CASE WHEN regr_count(TARGET, {x}) >= 2 AND regr_sxx(TARGET, {x}) > 0 "
            f"AND regr_syy(TARGET, {x}) > 0 THEN regr_sxy(TARGET, {x}) / sqrt(regr_sxx(TARGET, {x}) "
            f"* regr_syy(TARGET, {x})) END AS correlation FROM g")


TARGET_CORRELATION_SQL = f"""
WITH g AS ({GOLD_TRAIN_SQL}),
c AS ({" UNION ALL ".join(_corr_branch(c) for c in GOLD_NUMERIC_FEATURES)}),
r AS (SELECT feature, correlation,
             CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20
"""


def _psi_branch(c: str) -> str:
    return f"""
SELECT '{c}' AS feature, CASE WHEN (SELECT count({c}) FROM tr) > 0 THEN (
  WITH e AS (SELECT quantile_cont({c}, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM tr),
  bt AS (SELECT CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 10
                     ELSE len(list_filter((SELECT q FROM e), lambda x: x < {c})) END AS b FROM tr),
  ba AS (SELECT CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 10
                     ELSE len(list_filter((SELECT q FROM e), lambda x: x < {c})) END AS b FROM te),
  bins AS (SELECT range AS b FROM range(0, 11)),
  s AS (SELECT bins.b,
               coalesce(NULLIF((SELECT count(*) FROM bt WHERE bt.b = bins.b) / (SELECT count(*) FROM tr), 0), 0.0001)
                 AS e,
               coalesce(NULLIF((SELECT count(*) FROM ba WHERE ba.b = bins.b) / (SELECT count(*) FROM te), 0), 0.0001)
                 AS a
        FROM bins)
  SELECT sum((a - e) * ln(a / e)) FROM s) END AS psi"""


POPULATION_STABILITY_SQL = (f"WITH tr AS ({GOLD_TRAIN_SQL}), te AS ({GOLD_TEST_SQL})\n"
                            + "\nUNION ALL\n".join(_psi_branch(c) for c in GOLD_NUMERIC_FEATURES))


def _unseen_branch(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, coalesce({c}, 'None') AS value, count(*) AS rows FROM te "
            f"WHERE coalesce({c}, 'None') NOT IN (SELECT coalesce({c}, 'None') FROM tr) GROUP BY 2")


UNSEEN_TEST_CATEGORIES_SQL = (f"WITH tr AS ({GOLD_TRAIN_SQL}), te AS ({GOLD_TEST_SQL})\n"
                              + "\nUNION ALL\n".join(_unseen_branch(c) for c in GOLD_TEXT_COLUMNS))


def _audit_branch(table: str, key: str | None, orphan: str | None, overlap: bool) -> str:
    dup = f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table}))" if key else "NULL"
    orphan_sql = f"(SELECT count(*) FROM {table} WHERE {orphan})" if orphan else "NULL"
    overlap_sql = (f"(SELECT count(*) FROM {table} WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train))"
                   if overlap else "NULL")
    return (f"SELECT '{table}' AS \"table\", count(*) AS row_count, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows, "
            f"CAST({dup} AS BIGINT) AS duplicate_key_rows, CAST({orphan_sql} AS BIGINT) AS orphan_rows, "
            f"CAST({overlap_sql} AS BIGINT) AS overlap_rows FROM {table}")


_NO_APPLICANT = ("SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_train UNION "
                 "SELECT SK_ID_CURR FROM application_test)")

RAW_TABLE_AUDIT_SQL = "\nUNION ALL\n".join([
    _audit_branch("application_train", "SK_ID_CURR", None, False),
    _audit_branch("application_test", "SK_ID_CURR", None, True),
    _audit_branch("bureau", "SK_ID_BUREAU", _NO_APPLICANT, False),
    _audit_branch("bureau_balance", "SK_ID_BUREAU, MONTHS_BALANCE",
                  "SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau)", False),
    _audit_branch("previous_application", "SK_ID_PREV", _NO_APPLICANT, False),
    _audit_branch("installments_payments", None, _NO_APPLICANT, False),
    _audit_branch("credit_card_balance", "SK_ID_PREV, MONTHS_BALANCE", _NO_APPLICANT, False),
    _audit_branch("pos_cash_balance", "SK_ID_PREV, MONTHS_BALANCE", _NO_APPLICANT, False),
])
