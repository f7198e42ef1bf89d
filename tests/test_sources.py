"""Readers and writers: CSV round trip with declared types, schema reports, layer output."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from riskloom.sources import io
from riskloom.sources.schemas import CSV_FILE_NAMES, RAW_SCHEMAS, RAW_TABLES
from tests.tables import differences, table_dir


def test_csv_round_trip_keeps_rows_and_types(spark, scratch):
    tables = io.read_tables(spark, table_dir("sf0.001"))
    for name, df in tables.items():
        folder = os.path.join(scratch, "csv")
        (df.coalesce(1).write.mode("overwrite").option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(folder, f"{CSV_FILE_NAMES[name]}.csv")))
    back = io.read_raw(spark, os.path.join(scratch, "csv"))
    for name in RAW_TABLES:
        assert back[name].schema == RAW_SCHEMAS[name]
        assert differences(back[name].toPandas(), tables[name].toPandas()) == []


def test_digit_statuses_stay_text(spark, scratch):
    path = os.path.join(scratch, "bb")
    # Made-up monthly statuses that are all digits, so inference would read them as numbers.
    spark.createDataFrame([(1, 0, "1"), (1, -1, "0")], "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string") \
        .write.option("header", True).csv(f"{path}/bureau_balance.csv")
    bb = io.read_raw(spark, path, names=["bureau_balance"])["bureau_balance"]
    assert dict(bb.dtypes)["STATUS"] == "string"


def test_schema_problems_are_reported_and_rows_kept(spark):
    df = spark.createDataFrame([(1, "7")], "SK_ID_BUREAU long, MONTHS_BALANCE string")
    problems = io.schema_problems(df, RAW_SCHEMAS["bureau_balance"])
    assert any("STATUS" in p for p in problems) and any("MONTHS_BALANCE" in p for p in problems)
    conformed = io.conform(df, RAW_SCHEMAS["bureau_balance"], "bureau_balance")
    assert conformed.count() == 1 and dict(conformed.dtypes)["MONTHS_BALANCE"] == "int"
    assert conformed.where(F.col("STATUS").isNull()).count() == 1


def test_score_writers(spark, scratch):
    scores = spark.createDataFrame([(1, 0.1, 0.2, 0.3, 0.4, 0.25)], ", ".join(
        f"{c} {'long' if c == 'SK_ID_CURR' else 'double'}" for c in io.SCORE_COLUMNS))
    io.write_scores(scores, os.path.join(scratch, "p"))
    io.export_scores_csv(scores, os.path.join(scratch, "c"))
    assert spark.read.parquet(os.path.join(scratch, "p")).columns == list(io.SCORE_COLUMNS)
    csv = spark.read.option("header", True).csv(os.path.join(scratch, "c"))
    assert csv.columns == list(io.EXPORT_COLUMNS) and csv.count() == 1


def test_unparseable_values_become_null(spark):
    # Made-up raw text with one value that is not a number.
    df = spark.createDataFrame([("1", "0", "C"), ("2", "oops", "X")], "SK_ID_BUREAU string, MONTHS_BALANCE string, "
                                                                      "STATUS string")
    out = io.conform(df, RAW_SCHEMAS["bureau_balance"], "bureau_balance").orderBy("SK_ID_BUREAU").collect()
    assert [r.MONTHS_BALANCE for r in out] == [0, None] and len(out) == 2
