"""Reference SQL (DuckDB dialect) for the preparation jobs in ``modeling``.

Statements over many columns are generated from the Gold column lists by a
rule (one branch per column); Gold rows come from ``etl_sql``.
"""

from __future__ import annotations

from riskloom.operators.layers import GOLD_COLUMNS
from riskloom.plans.etl_sql import GOLD_TEST_SQL, GOLD_TRAIN_SQL
from riskloom.plans.profiling_sql import GOLD_NUMERIC_FEATURES, GOLD_TEXT_COLUMNS

# The 72 model inputs: Gold columns other than the key and the label, in Gold order.
GOLD_FEATURES = tuple(c for c in GOLD_COLUMNS if c not in ("SK_ID_CURR", "TARGET"))


def _codes_branch(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code "
            f"FROM (SELECT DISTINCT coalesce({c}, 'None') AS value FROM g) d")


_CODES = " UNION ALL ".join(_codes_branch(c) for c in GOLD_TEXT_COLUMNS)

FIT_LABEL_CODES_SQL = f"WITH g AS ({GOLD_TRAIN_SQL})\n{_CODES}"


def _apply_branch(c: str) -> str:
    return (f"SELECT te.SK_ID_CURR, '{c}' AS column_name, coalesce(te.{c}, 'None') AS value, "
            f"CAST(coalesce(k.code, (SELECT count(*) FROM codes WHERE column_name = '{c}')) AS INTEGER) AS code "
            f"FROM te LEFT JOIN codes k ON k.column_name = '{c}' AND k.value = coalesce(te.{c}, 'None')")


APPLY_LABEL_CODES_SQL = (f"WITH g AS ({GOLD_TRAIN_SQL}), te AS ({GOLD_TEST_SQL}), codes AS ({_CODES})\n"
                         + "\nUNION ALL\n".join(_apply_branch(c) for c in GOLD_TEXT_COLUMNS))

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT TARGET, count(*) AS n_c FROM application_train GROUP BY TARGET),
t AS (SELECT *, sum(n_c) OVER () AS n FROM c),
v AS (SELECT *, CAST(ceil(n * 0.2) AS BIGINT) AS v FROM t),
f AS (SELECT *, (v * n_c) // n AS fl, (v * n_c) % n AS rem FROM v),
s AS (SELECT *, v - sum(fl) OVER () AS short, row_number() OVER (ORDER BY rem DESC, TARGET) AS o FROM f),
tr AS (SELECT TARGET, n_c - (fl + CASE WHEN o <= short THEN 1 ELSE 0 END) AS k FROM s),
w AS (SELECT *, sum(k) OVER () AS total, sum(CASE WHEN TARGET = 0 THEN k END) OVER () AS k0,
             sum(CASE WHEN TARGET = 1 THEN k END) OVER () AS k1 FROM tr)
SELECT 'ratio' AS mode, TARGET, CASE WHEN TARGET = 1 THEN k0 / k1 ELSE 1.0e0 END AS weight FROM w
UNION ALL
SELECT 'balanced', TARGET, total / (2.0e0 * k) FROM w
"""


def _encoded_gold() -> str:
    joins = "\n".join(f"LEFT JOIN codes k{i} ON k{i}.column_name = '{c}' AND k{i}.value = coalesce(g.{c}, 'None')"
                      for i, c in enumerate(GOLD_TEXT_COLUMNS))
    coded = ", ".join(f"CAST(k{i}.code AS DOUBLE) AS {c}" for i, c in enumerate(GOLD_TEXT_COLUMNS))
    numeric = ", ".join(f"CAST(g.{c} AS DOUBLE) AS {c}" for c in GOLD_NUMERIC_FEATURES)
    return f"SELECT {numeric}, {coded} FROM g\n{joins}"


_ENC = f"WITH g AS ({GOLD_TRAIN_SQL}), codes AS ({_CODES}), enc AS ({_encoded_gold()})"

MEDIAN_IMPUTE_SQL = _ENC + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, quantile_cont({c}, 0.5) AS median FROM enc" for c in GOLD_FEATURES)

STANDARDIZE_PARAMS_SQL = (
    _ENC + ",\nmed AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, coalesce(quantile_cont({c}, 0.5), 0) AS m FROM enc" for c in GOLD_FEATURES)
    + ")\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, avg(coalesce({c}, (SELECT m FROM med WHERE feature = '{c}'))) AS mean, "
        f"CASE WHEN coalesce(stddev_pop(coalesce({c}, (SELECT m FROM med WHERE feature = '{c}'))), 0) = 0 THEN 1.0e0 "
        f"ELSE stddev_pop(coalesce({c}, (SELECT m FROM med WHERE feature = '{c}'))) END AS scale FROM enc"
        for c in GOLD_FEATURES))
