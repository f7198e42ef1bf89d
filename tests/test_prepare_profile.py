"""Preparation and profiling: exact percentiles, splits, codes, fills, and the reference SQL."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom import session
from riskloom.operators import prepare as P
from riskloom.operators import profile as prof
from riskloom.plans import etl, modeling, modeling_sql, profiling, profiling_sql
from riskloom.sources.schemas import RAW_SCHEMAS
from tests.tables import differences, duck, table_dir


def test_exact_percentiles_match_numpy_above_the_sketch_accuracy(spark):
    rng = np.random.default_rng(5)
    # Made-up values with heavy repeats, two groups and missing entries.
    rows = [(int(g), None if rng.random() < 0.05 else float(rng.integers(0, 400)) / 7)
            for g in rng.integers(0, 2, 6000)]
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r.g, r.p): r.value for r in prof.exact_percentiles(df, ["x"], probs, by=["g"], accuracy=50).collect()}
    for g in (0, 1):
        xs = np.array([x for gg, x in rows if gg == g and x is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.quantile(xs, p), abs=1e-12)


def test_percentiles_of_a_column_of_mostly_equal_values(spark):
    df = spark.range(60_000).select(F.when(F.col("id") % 10 > 0, 0.0).otherwise(F.col("id") / 7).alias("x"), (F.col("id") % 3).alias("g"))
    values = df.toPandas()
    probs = [0.1, 0.5, 0.9, 0.95, 1.0]
    got = {r.p: r.value for r in prof.exact_percentiles(df, ["x"], probs).collect()}
    assert all(abs(got[p] - np.quantile(values.x, p)) < 1e-9 for p in probs)
    for r in prof.exact_percentiles(df, ["x"], probs, by="g").collect():
        assert abs(r.value - np.quantile(values.x[values.g == r.g], r.p)) < 1e-9


def test_percentiles_of_small_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None), (None, None)],
                               "x double, y double")
    got = {r.column: r.value for r in prof.exact_percentiles(df, ["x", "y"], [0.5]).collect()}
    assert got == {"x": 2.5, "y": None}
    fills = P.fill_values({"x": got["x"], "y": got["y"]})
    params = {r.feature: (r.mean, r.scale) for r in P.standardize_params(df, fills).collect()}
    assert params["x"] == pytest.approx((2.5, 1.0)) and params["y"] == (0.0, 1.0)


def test_label_codes_and_unseen_values(spark):
    train = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    codes = P.fit_label_codes(train, ["c"])
    assert sorted((r.value, r.code) for r in codes.collect()) == [("None", 0), ("a", 1), ("b", 2)]
    test = spark.createDataFrame([(1, "zz"), (2, None), (3, "b")], "SK_ID_CURR long, c string")
    applied = {r.SK_ID_CURR: r.code for r in P.apply_label_codes(test, codes, ["c"]).collect()}
    assert applied == {1: 3, 2: 0, 3: 2}
    inline = P.encode_categoricals(test, P.codes_to_dict(codes))
    assert {r.SK_ID_CURR: r.c for r in inline.collect()} == {1: 3.0, 2: 0.0, 3: 2.0}


def test_code_point_order(spark):
    train = spark.createDataFrame([("b",), ("B",), ("é",), ("a",)], "c string")
    order = [r.value for r in P.fit_label_codes(train, ["c"]).orderBy("code").collect()]
    assert order == sorted(order) == ["B", "a", "b", "é"]


def test_split_is_exact_stratified_and_stable(spark):
    rows = [(i, int(i % 13 == 0)) for i in range(1, 2002)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int")
    split = P.stratified_split(df)
    counts = {(r.TARGET, r.part): r["count"] for r in split.groupBy("TARGET", "part").count().collect()}
    n1 = sum(1 for _, t in rows if t == 1)
    v = -(-len(rows) * 2 // 10)
    assert counts[(0, "validation")] + counts[(1, "validation")] == v
    assert abs(counts[(1, "validation")] - v * n1 / len(rows)) < 1
    again = P.stratified_split(df.repartition(5).orderBy("SK_ID_CURR", ascending=False))
    assert split.exceptAll(again).count() == 0
    folds = P.stratified_folds(df).groupBy("TARGET", "fold").count().collect()
    for t in (0, 1):
        sizes = [r["count"] for r in folds if r.TARGET == t]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_class_weights(spark):
    df = spark.createDataFrame([(i, int(i <= 20)) for i in range(1, 101)], "SK_ID_CURR long, TARGET int")
    w = {(r.mode, r.TARGET): r.weight for r in P.class_weights(df).collect()}
    assert w[("ratio", 1)] == 4.0 and w[("ratio", 0)] == 1.0
    assert w[("balanced", 1)] == 2.5 and w[("balanced", 0)] == 0.625


def test_correlation_is_null_for_constant_columns(spark):
    df = spark.createDataFrame([(0, 1.0, 5.0), (1, 2.0, 5.0), (0, 3.0, 5.0)], "TARGET int, x double, k double")
    got = {r.feature: r.correlation for r in prof.target_correlation(df, exclude=()).collect()}
    assert got["k"] is None and got["x"] == pytest.approx(0.0)


def test_population_stability_is_zero_for_identical_tables(spark):
    df = spark.createDataFrame([(float(i % 17), float(i)) for i in range(300)], "a double, b double")
    assert all(abs(r.psi) < 1e-12 for r in prof.population_stability(df, df, ["a", "b"]).collect())


ORACLES = [
    (profiling.class_balance, profiling_sql.CLASS_BALANCE_SQL),
    (profiling.null_profile, profiling_sql.NULL_PROFILE_SQL),
    (profiling.median_dti_by_class, profiling_sql.MEDIAN_DTI_BY_CLASS_SQL),
    (profiling.target_correlation, profiling_sql.TARGET_CORRELATION_SQL),
    (profiling.population_stability, profiling_sql.POPULATION_STABILITY_SQL),
    (profiling.unseen_test_categories, profiling_sql.UNSEEN_TEST_CATEGORIES_SQL),
    (profiling.raw_table_audit, profiling_sql.RAW_TABLE_AUDIT_SQL),
    (modeling.fit_label_codes, modeling_sql.FIT_LABEL_CODES_SQL),
    (modeling.apply_label_codes, modeling_sql.APPLY_LABEL_CODES_SQL),
    (modeling.class_weights, modeling_sql.CLASS_WEIGHTS_SQL),
    (modeling.median_impute, modeling_sql.MEDIAN_IMPUTE_SQL),
    (modeling.standardize_params, modeling_sql.STANDARDIZE_PARAMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[o[0].__name__ for o in ORACLES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    path = table_dir(folder)
    assert differences(job(spark, path).toPandas(), duck(path, sql)) == []


def test_approximate_profiles_stay_within_rank_error(spark):
    path = table_dir("sf0.01")
    exact = {r.TARGET: r.median_debt_to_income for r in profiling.median_dti_by_class(spark, path).collect()}
    approx = {r.TARGET: r.approx_median for r in profiling.approx_median_dti_by_class(spark, path).collect()}
    gold = etl.gold_etl(spark, path).select("TARGET", "debt_to_income").toPandas()
    for t, value in approx.items():
        xs = np.sort(gold[(gold.TARGET == t)].debt_to_income.dropna().to_numpy())
        rank = np.searchsorted(xs, value, side="left")
        assert abs(rank - len(xs) / 2) <= 0.01 * len(xs) + 1
        assert exact[t] == pytest.approx(np.median(xs))


def test_inline_codes_survive_quotes_and_accents(spark):
    # Made-up category values with a quote, a backslash, an accent and a trailing space.
    values = ["O'Brien", "a\\b", "Coopérative — nord", "Retail", "Retail "]
    train = spark.createDataFrame([(v,) for v in values], "c string")
    codes = P.fit_label_codes(train, ["c"])
    expected = {r.value: float(r.code) for r in codes.collect()}
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "SK_ID_CURR long, c string")
    got = {values[r.SK_ID_CURR]: r.c for r in P.encode_categoricals(rows, P.codes_to_dict(codes)).collect()}
    assert got == expected and len(set(got.values())) == 5


def test_schema_audit_lists_problems(spark, scratch):
    assert profiling.schema_audit(spark, table_dir("sf0.01")).count() == 0
    source = table_dir("sf0.001")
    for name in RAW_SCHEMAS:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "bureau_balance":
            # A made-up defect: months stored as text and the status column missing.
            df = df.withColumn("MONTHS_BALANCE", df["MONTHS_BALANCE"].cast("string")).drop("STATUS")
        df.write.parquet(f"{scratch}/{name}.parquet")
    problems = {(r.table, r.problem) for r in profiling.schema_audit(spark, scratch).collect()}
    assert problems == {("bureau_balance", "column MONTHS_BALANCE is string, declared int"),
                        ("bureau_balance", "missing column STATUS")}


def test_distinct_rows_are_counted_in_bounded_parts(spark, monkeypatch):
    """3,000 made-up rows in one partition, each twice; a part may hold 500 values."""
    monkeypatch.setattr(session, "VALUES_PER_PART", 500)
    rows = spark.range(0, 6000, 1, 1).selectExpr("id % 3000 AS a", "IF(id % 2 = 0, NULL, 'x') AS b")
    distinct = prof.distinct_by_parts(rows, 6000)
    assert distinct.count() == 3000
    assert max(distinct.groupBy(F.spark_partition_id()).count().toPandas()["count"]) < 500
