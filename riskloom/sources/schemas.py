"""Declared schemas of the eight raw loan tables.

Types are declared rather than inferred: inference reads every file twice and
would, for instance, read a ``STATUS`` column holding only digits as a number
although the rollups compare it as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_APPLICATION_COLUMNS = [
    ("SK_ID_CURR", _L), ("TARGET", _I),
    ("NAME_CONTRACT_TYPE", _S), ("CODE_GENDER", _S), ("FLAG_OWN_CAR", _S), ("FLAG_OWN_REALTY", _S),
    ("CNT_CHILDREN", _I), ("AMT_INCOME_TOTAL", _D), ("AMT_CREDIT", _D), ("AMT_ANNUITY", _D),
    ("AMT_GOODS_PRICE", _D), ("NAME_TYPE_SUITE", _S), ("NAME_INCOME_TYPE", _S), ("NAME_EDUCATION_TYPE", _S),
    ("NAME_FAMILY_STATUS", _S), ("NAME_HOUSING_TYPE", _S), ("REGION_POPULATION_RELATIVE", _D),
    ("DAYS_BIRTH", _I), ("DAYS_EMPLOYED", _I), ("DAYS_REGISTRATION", _D), ("DAYS_ID_PUBLISH", _I),
    ("OWN_CAR_AGE", _D), ("OCCUPATION_TYPE", _S), ("CNT_FAM_MEMBERS", _D), ("REGION_RATING_CLIENT", _I),
    ("WEEKDAY_APPR_PROCESS_START", _S), ("HOUR_APPR_PROCESS_START", _I), ("ORGANIZATION_TYPE", _S),
    ("EXT_SOURCE_1", _D), ("EXT_SOURCE_2", _D), ("EXT_SOURCE_3", _D), ("FONDKAPREMONT_MODE", _S),
    ("HOUSETYPE_MODE", _S), ("TOTALAREA_MODE", _D), ("WALLSMATERIAL_MODE", _S), ("EMERGENCYSTATE_MODE", _S),
    ("DAYS_LAST_PHONE_CHANGE", _D), ("AMT_REQ_CREDIT_BUREAU_YEAR", _D),
]

APPLICATION_TRAIN = _struct(*_APPLICATION_COLUMNS)
APPLICATION_TEST = _struct(*[c for c in _APPLICATION_COLUMNS if c[0] != "TARGET"])

BUREAU = _struct(
    ("SK_ID_CURR", _L), ("SK_ID_BUREAU", _L), ("CREDIT_ACTIVE", _S), ("CREDIT_CURRENCY", _S),
    ("DAYS_CREDIT", _I), ("CREDIT_DAY_OVERDUE", _I), ("DAYS_CREDIT_ENDDATE", _D), ("DAYS_ENDDATE_FACT", _D),
    ("AMT_CREDIT_MAX_OVERDUE", _D), ("CNT_CREDIT_PROLONG", _I), ("AMT_CREDIT_SUM", _D),
    ("AMT_CREDIT_SUM_DEBT", _D), ("AMT_CREDIT_SUM_LIMIT", _D), ("AMT_CREDIT_SUM_OVERDUE", _D),
    ("CREDIT_TYPE", _S), ("DAYS_CREDIT_UPDATE", _I), ("AMT_ANNUITY", _D),
)

BUREAU_BALANCE = _struct(("SK_ID_BUREAU", _L), ("MONTHS_BALANCE", _I), ("STATUS", _S))

PREVIOUS_APPLICATION = _struct(
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("NAME_CONTRACT_TYPE", _S), ("AMT_ANNUITY", _D),
    ("AMT_APPLICATION", _D), ("AMT_CREDIT", _D), ("AMT_DOWN_PAYMENT", _D), ("AMT_GOODS_PRICE", _D),
    ("WEEKDAY_APPR_PROCESS_START", _S), ("HOUR_APPR_PROCESS_START", _I), ("NAME_CASH_LOAN_PURPOSE", _S),
    ("NAME_CONTRACT_STATUS", _S), ("DAYS_DECISION", _I), ("NAME_PAYMENT_TYPE", _S), ("CODE_REJECT_REASON", _S),
    ("NAME_CLIENT_TYPE", _S), ("NAME_GOODS_CATEGORY", _S), ("CHANNEL_TYPE", _S), ("SELLERPLACE_AREA", _I),
    ("CNT_PAYMENT", _D), ("NAME_YIELD_GROUP", _S), ("DAYS_FIRST_DUE", _D), ("DAYS_TERMINATION", _D),
)

INSTALLMENTS_PAYMENTS = _struct(
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("NUM_INSTALMENT_VERSION", _D), ("NUM_INSTALMENT_NUMBER", _I),
    ("DAYS_INSTALMENT", _D), ("DAYS_ENTRY_PAYMENT", _D), ("AMT_INSTALMENT", _D), ("AMT_PAYMENT", _D),
)

CREDIT_CARD_BALANCE = _struct(
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("MONTHS_BALANCE", _I), ("AMT_BALANCE", _D),
    ("AMT_CREDIT_LIMIT_ACTUAL", _D), ("AMT_DRAWINGS_CURRENT", _D), ("AMT_INST_MIN_REGULARITY", _D),
    ("AMT_PAYMENT_CURRENT", _D), ("AMT_TOTAL_RECEIVABLE", _D), ("CNT_DRAWINGS_CURRENT", _I),
    ("NAME_CONTRACT_STATUS", _S), ("SK_DPD", _I), ("SK_DPD_DEF", _I),
)

POS_CASH_BALANCE = _struct(
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("MONTHS_BALANCE", _I), ("CNT_INSTALMENT", _D),
    ("CNT_INSTALMENT_FUTURE", _D), ("NAME_CONTRACT_STATUS", _S), ("SK_DPD", _I), ("SK_DPD_DEF", _I),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "application_train": APPLICATION_TRAIN,
    "application_test": APPLICATION_TEST,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "previous_application": PREVIOUS_APPLICATION,
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "credit_card_balance": CREDIT_CARD_BALANCE,
    "pos_cash_balance": POS_CASH_BALANCE,
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Each table's row key: one row per key value is expected (installments_payments has none).
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "application_train": ("SK_ID_CURR",),
    "application_test": ("SK_ID_CURR",),
    "bureau": ("SK_ID_BUREAU",),
    "bureau_balance": ("SK_ID_BUREAU", "MONTHS_BALANCE"),
    "previous_application": ("SK_ID_PREV",),
    "installments_payments": (),
    "credit_card_balance": ("SK_ID_PREV", "MONTHS_BALANCE"),
    "pos_cash_balance": ("SK_ID_PREV", "MONTHS_BALANCE"),
}

# File names of the headed CSV exports, where they differ from the table name.
CSV_FILE_NAMES: dict[str, str] = {name: name for name in RAW_TABLES}
CSV_FILE_NAMES["pos_cash_balance"] = "POS_CASH_balance"
