"""Feature layers: hand-worked cases for every rule and quirk, and the reference SQL on real tables.

The applicant, bureau, instalment, card, previous-application and point-of-sale
rows built inside the hand-worked cases are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from riskloom.operators import rollups
from riskloom.operators import prepare as P
from riskloom.operators.features import application_features
from riskloom.plans import etl, etl_sql
from riskloom.sources.schemas import APPLICATION_TRAIN, RAW_SCHEMAS
from tests.tables import differences, duck, table_dir


def _app(spark, rows):
    base = {f.name: None for f in APPLICATION_TRAIN.fields}
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows], APPLICATION_TRAIN)


def test_sentinel_and_employment(spark):
    out = application_features(_app(spark, [
        {"SK_ID_CURR": 1, "DAYS_EMPLOYED": 365243, "DAYS_BIRTH": -14600},
        {"SK_ID_CURR": 2, "DAYS_EMPLOYED": -730, "DAYS_BIRTH": -14600},
        {"SK_ID_CURR": 3, "DAYS_EMPLOYED": None},
    ])).orderBy("SK_ID_CURR").collect()
    assert [r.IS_UNEMPLOYED for r in out] == [1, 0, 0]
    assert out[0].DAYS_EMPLOYED_YEARS is None and out[0].EMPLOYED_TO_AGE_RATIO is None
    assert out[1].DAYS_EMPLOYED_YEARS == pytest.approx(2.0)
    assert out[1].EMPLOYED_TO_AGE_RATIO == pytest.approx(0.05)


def test_external_scores_divide_by_three(spark):
    out = application_features(_app(spark, [
        {"SK_ID_CURR": 1, "EXT_SOURCE_1": 0.2, "EXT_SOURCE_2": 0.4, "EXT_SOURCE_3": 0.6},
        {"SK_ID_CURR": 2, "EXT_SOURCE_1": 0.2, "EXT_SOURCE_3": 0.8},
        {"SK_ID_CURR": 3, "EXT_SOURCE_2": 0.7},
        {"SK_ID_CURR": 4},
    ])).orderBy("SK_ID_CURR").collect()
    assert [r.EXT_SOURCE_COUNT for r in out] == [3, 2, 1, 0]
    assert out[0].EXT_SOURCE_MEAN == pytest.approx(0.4) and out[0].EXT_SOURCE_STD == pytest.approx(0.163299, abs=1e-6)
    assert out[1].EXT_SOURCE_MEAN == pytest.approx(0.5) and out[1].EXT_SOURCE_STD == pytest.approx(0.244949, abs=1e-6)
    assert out[2].EXT_SOURCE_MEAN == pytest.approx(0.7) and out[2].EXT_SOURCE_STD is None
    assert out[3].EXT_SOURCE_MEAN is None and out[3].EXT_SOURCE_STD is None


def _table(spark, name, rows):
    schema = RAW_SCHEMAS[name]
    base = {f.name: None for f in schema.fields}
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows], schema)


def test_bureau_rollup_mean_of_rates(spark):
    bureau = _table(spark, "bureau", [
        {"SK_ID_CURR": 1, "SK_ID_BUREAU": 10, "CREDIT_ACTIVE": "Active", "DAYS_CREDIT": -365},
        {"SK_ID_CURR": 1, "SK_ID_BUREAU": 11, "CREDIT_ACTIVE": "active", "DAYS_CREDIT": -730},
        {"SK_ID_CURR": 1, "SK_ID_BUREAU": 12, "CREDIT_ACTIVE": "Active ", "DAYS_CREDIT": -1095},
    ])
    bb = _table(spark, "bureau_balance", [
        {"SK_ID_BUREAU": 10, "MONTHS_BALANCE": m, "STATUS": s} for m, s in enumerate(["0", "1", "C", "X"])
    ] + [{"SK_ID_BUREAU": 11, "MONTHS_BALANCE": 0, "STATUS": "2"}])
    per_credit = {r.SK_ID_BUREAU: r for r in rollups.bureau_balance_rollup(bb).collect()}
    assert (per_credit[10].bb_months_count, per_credit[10].bb_dpd_months, per_credit[10].bb_dpd_rate) == (4, 1, 0.25)
    r = rollups.bureau_rollup(bureau, bb).first()
    assert r.bureau_total_loans == 3 and r.bureau_active_count == 1
    assert r.bureau_avg_bb_dpd_rate == pytest.approx(0.625) and r.bureau_total_bb_dpd_months == 2
    assert r.bureau_avg_credit_age_years == pytest.approx(2.0)


def test_installments_unpaid_counts_as_paid(spark):
    inst = _table(spark, "installments_payments", [
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "DAYS_INSTALMENT": -10.0, "DAYS_ENTRY_PAYMENT": -5.0,
         "AMT_INSTALMENT": 100.0, "AMT_PAYMENT": 80.0},
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "DAYS_INSTALMENT": -10.0, "DAYS_ENTRY_PAYMENT": -13.0,
         "AMT_INSTALMENT": 100.0, "AMT_PAYMENT": 120.0},
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "DAYS_INSTALMENT": -10.0, "AMT_INSTALMENT": 100.0},
    ])
    r = rollups.installment_rollup(inst).first()
    assert (r.inst_total_payments, r.inst_count_late) == (3, 1)
    assert r.inst_avg_days_late == pytest.approx(1.0)
    assert r.inst_pct_late == pytest.approx(1 / 3) and r.inst_avg_underpay == pytest.approx(20 / 3)


def test_card_previous_and_pos_rollups(spark):
    card = _table(spark, "credit_card_balance", [
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "MONTHS_BALANCE": -1, "AMT_BALANCE": 50.0, "AMT_CREDIT_LIMIT_ACTUAL": 100.0},
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "MONTHS_BALANCE": -2, "AMT_BALANCE": 70.0, "AMT_CREDIT_LIMIT_ACTUAL": 0.0},
    ])
    c = rollups.card_rollup(card).first()
    assert (c.card_avg_utilization, c.card_max_utilization, c.card_avg_balance) == (0.5, 0.5, 60.0)
    prev = _table(spark, "previous_application", [
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "NAME_CONTRACT_STATUS": "Approved", "AMT_CREDIT": 100.0},
        {"SK_ID_PREV": 2, "SK_ID_CURR": 1, "NAME_CONTRACT_STATUS": "Refused", "AMT_CREDIT": 300.0},
        {"SK_ID_PREV": 3, "SK_ID_CURR": 1, "NAME_CONTRACT_STATUS": "Canceled"},
    ])
    p = rollups.previous_application_rollup(prev).first()
    assert (p.prev_app_count, p.prev_approved_count, p.prev_refused_count) == (3, 1, 1)
    assert p.prev_app_rejection_rate == pytest.approx(1 / 3) and p.prev_avg_credit == pytest.approx(200.0)
    pos = _table(spark, "pos_cash_balance", [
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "MONTHS_BALANCE": -1, "SK_DPD": 0},
        {"SK_ID_PREV": 1, "SK_ID_CURR": 1, "MONTHS_BALANCE": -2, "SK_DPD": 9},
        {"SK_ID_PREV": 2, "SK_ID_CURR": 1, "MONTHS_BALANCE": -1},
    ])
    q = rollups.pos_rollup(pos).first()
    assert (q.pos_count_months, q.pos_max_dpd, q.pos_loan_count) == (3, 9, 2)
    assert q.pos_pct_dpd == pytest.approx(1 / 3)


ORACLES = [
    ("application_features", etl_sql.APPLICATION_FEATURES_SQL),
    ("bureau_balance_rollup", etl_sql.BUREAU_BALANCE_ROLLUP_SQL),
    ("bureau_rollup", etl_sql.BUREAU_ROLLUP_SQL),
    ("installment_lateness", etl_sql.INSTALLMENT_LATENESS_SQL),
    ("installment_rollup", etl_sql.INSTALLMENT_ROLLUP_SQL),
    ("card_utilization", etl_sql.CARD_UTILIZATION_SQL),
    ("card_rollup", etl_sql.CARD_ROLLUP_SQL),
    ("previous_application_rollup", etl_sql.PREVIOUS_APPLICATION_ROLLUP_SQL),
    ("pos_rollup", etl_sql.POS_ROLLUP_SQL),
    ("silver_etl", etl_sql.SILVER_TRAIN_SQL),
    ("gold_etl", etl_sql.GOLD_TRAIN_SQL),
    ("gold_test_features", etl_sql.GOLD_TEST_SQL),
    ("default_rate_by_dti_band", etl_sql.DEFAULT_RATE_BY_DTI_BAND_SQL),
    ("default_rate_by_credit_age_bin", etl_sql.DEFAULT_RATE_BY_CREDIT_AGE_BIN_SQL),
    ("risk_flag_summary", etl_sql.RISK_FLAG_SUMMARY_SQL),
    ("layer_shape", etl_sql.LAYER_SHAPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_job_matches_reference_sql(spark, folder, name, sql):
    path = table_dir(folder)
    assert differences(getattr(etl, name)(spark, path).toPandas(), duck(path, sql)) == []


def test_rollups_read_only_needed_columns(spark):
    plan = rollups.installment_rollup(
        spark.read.parquet(f"{table_dir('sf0.01')}/installments_payments.parquet"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "NUM_INSTALMENT_VERSION" not in plan and "PythonUDF" not in plan


def test_stored_layers_equal_the_jobs(spark, scratch):
    path = table_dir("sf0.01")
    paths = etl.write_layers(spark, path, scratch)
    assert paths["gold_rows"] == paths["silver_rows"] == {"train": 1001, "test": 150}
    stored_train = etl.read_stored_layer(spark, paths["gold"], "train").toPandas()
    stored_test = etl.read_stored_layer(spark, paths["gold"], "test").toPandas()
    assert differences(stored_train, etl.gold_etl(spark, path).toPandas()) == []
    assert differences(stored_test, etl.gold_test_features(spark, path).toPandas()) == []
    silver_test = etl.read_stored_layer(spark, paths["silver"], "test").toPandas()
    assert differences(silver_test, etl.silver_test_features(spark, path).toPandas()) == []
    with pytest.raises(Exception):
        etl.write_layers(spark, path, scratch)
    assert etl.write_layers(spark, path, scratch, mode="overwrite")["gold_rows"] == paths["gold_rows"]


def test_gold_plan_stays_in_the_jvm_without_windows(spark):
    plan = etl.gold_etl(spark, table_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Window" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_fixed_unknown_code(spark):
    train = spark.createDataFrame([("a",), ("b",)], "c string")
    codes = P.fit_label_codes(train, ["c"])
    test = spark.createDataFrame([(1, "zz"), (2, "a")], "SK_ID_CURR long, c string")
    got = {r.SK_ID_CURR: r.code for r in P.apply_label_codes(test, codes, ["c"], unknown=-1).collect()}
    assert got == {1: -1, 2: 0}
    inline = P.encode_categoricals(test, P.codes_to_dict(codes), unknown=-1)
    assert {r.SK_ID_CURR: r.c for r in inline.collect()} == {1: -1.0, 2: 0.0}


def test_rollups_aggregate_before_the_shuffle(spark):
    tables = {name: spark.read.parquet(f"{table_dir('sf0.01')}/{name}.parquet")
              for name in ("installments_payments", "pos_cash_balance")}
    plan = rollups.installment_rollup(tables["installments_payments"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan
    pos_plan = rollups.pos_rollup(tables["pos_cash_balance"])._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in pos_plan and pos_plan.count("partial_") >= 2


def test_approximate_credit_count_is_close(spark):
    pos = spark.read.parquet(f"{table_dir('sf0.1')}/pos_cash_balance.parquet")
    exact = rollups.pos_rollup(pos).select("SK_ID_CURR", "pos_loan_count")
    approx = rollups.approx_pos_loan_count(pos)
    joined = exact.join(approx, "SK_ID_CURR", "full")
    assert joined.where(F.col("approx_loan_count").isNull() | F.col("pos_loan_count").isNull()).count() == 0
    rel = F.abs(F.col("approx_loan_count") - F.col("pos_loan_count")) / F.col("pos_loan_count")
    assert joined.where(rel > 0.2).count() == 0
    # Made-up credits: 5,000 distinct credit ids for one applicant exercise the register mode.
    many = spark.range(5000).select(F.lit(1).cast("long").alias("SK_ID_CURR"), F.col("id").alias("SK_ID_PREV"))
    estimate = rollups.approx_pos_loan_count(many).first().approx_loan_count
    assert abs(estimate - 5000) <= 0.05 * 5000
