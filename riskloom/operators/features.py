"""Per-applicant row features of the application tables.

One projection, applied alike to training and test applications; it adds
ten columns and keeps every input column and row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.columns import (
    days_to_years,
    row_count_present,
    row_mean,
    row_spread,
    safe_ratio,
    sentinel_flag,
    without_sentinel,
)

# DAYS_EMPLOYED holds this value for applicants who are not employed (pensioners and the like).
UNEMPLOYED_SENTINEL = 365243
EXT_SOURCES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")

APPLICATION_FEATURE_COLUMNS = (
    "IS_UNEMPLOYED", "DAYS_EMPLOYED_YEARS", "EXT_SOURCE_COUNT", "EXT_SOURCE_MEAN", "EXT_SOURCE_STD",
    "debt_to_income", "annuity_to_income", "GOODS_CREDIT_RATIO", "INCOME_PER_PERSON", "EMPLOYED_TO_AGE_RATIO",
)


def application_features(app: DataFrame, spread_by_count: bool = False) -> DataFrame:
    """Add the ten row features to an application table.

    * ``IS_UNEMPLOYED``: 1 when ``DAYS_EMPLOYED`` is the sentinel, else 0.
    * ``DAYS_EMPLOYED_YEARS``: employment in years, NULL at the sentinel.
    * ``EXT_SOURCE_COUNT``/``MEAN``/``STD``: count, mean and spread of the
      external scores present (see ``row_spread`` for the divisor; pass
      ``spread_by_count=True`` for the population standard deviation).
    * five affordability ratios, NULL on a zero or missing denominator.
    """
    return app.withColumns({
        "IS_UNEMPLOYED": sentinel_flag("DAYS_EMPLOYED", UNEMPLOYED_SENTINEL),
        "DAYS_EMPLOYED_YEARS": days_to_years("DAYS_EMPLOYED", UNEMPLOYED_SENTINEL),
        "EXT_SOURCE_COUNT": row_count_present(EXT_SOURCES),
        "EXT_SOURCE_MEAN": row_mean(EXT_SOURCES),
        "EXT_SOURCE_STD": row_spread(EXT_SOURCES, divide_by_count=spread_by_count),
        "debt_to_income": safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
        "annuity_to_income": safe_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
        "GOODS_CREDIT_RATIO": safe_ratio("AMT_GOODS_PRICE", "AMT_CREDIT"),
        "INCOME_PER_PERSON": safe_ratio("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
        "EMPLOYED_TO_AGE_RATIO": safe_ratio(without_sentinel("DAYS_EMPLOYED", UNEMPLOYED_SENTINEL), "DAYS_BIRTH"),
    })
