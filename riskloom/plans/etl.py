"""Feature-building jobs: raw tables to row features, rollups, Silver and Gold.

Each job takes a session and the folder holding the raw tables
(``<data_dir>/<table>.parquet``) and returns a lazy DataFrame; nothing is
collected. The reference SQL beside this module (``etl_sql``) states the same
results for DuckDB and is used by the tests.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as feat
from riskloom.operators import layers, rollups
from riskloom.sources.io import read_layer, read_raw, read_table, read_tables

APP_TABLES = ("application_train", "application_test")
log = logging.getLogger(__name__)


def _both_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "application_train")
    test = read_table(spark, data_dir, "application_test")
    return train.drop("TARGET").unionByName(test)


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten row features of every training and test application."""
    rows = feat.application_features(_both_applications(spark, data_dir))
    return rows.select("SK_ID_CURR", *feat.APPLICATION_FEATURE_COLUMNS)


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months reported, months past due and their share per bureau credit."""
    return rollups.bureau_balance_rollup(read_table(spark, data_dir, "bureau_balance"))


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven credit-history features per applicant from bureau credits and their months."""
    return rollups.bureau_rollup(read_table(spark, data_dir, "bureau"), read_table(spark, data_dir, "bureau_balance"))


def installment_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness, late flag and underpayment of every instalment row."""
    rows = rollups.installment_lateness(read_table(spark, data_dir, "installments_payments"))
    return rows.select("SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "days_late", "paid_late", "amt_underpay")


def installment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment payment discipline per applicant."""
    return rollups.installment_rollup(read_table(spark, data_dir, "installments_payments"))


def card_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilisation of every monthly card statement."""
    rows = rollups.card_utilization(read_table(spark, data_dir, "credit_card_balance"))
    return rows.select("SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", "utilization")


def card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card utilisation, balance and payment ratio per applicant."""
    return rollups.card_rollup(read_table(spark, data_dir, "credit_card_balance"))


def previous_application_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications per applicant: approvals, refusals, refusal share, mean credit."""
    return rollups.previous_application_rollup(read_table(spark, data_dir, "previous_application"))


def pos_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-of-sale and cash delinquency per applicant, with an exact distinct credit count."""
    return rollups.pos_rollup(read_table(spark, data_dir, "pos_cash_balance"))


def approx_pos_loan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct point-of-sale and cash credits per applicant (mergeable HLL sketch)."""
    return rollups.approx_pos_loan_count(read_table(spark, data_dir, "pos_cash_balance"))


def silver_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver layer of training applicants (75 columns on the standard tables)."""
    return layers.silver_layers(read_tables(spark, data_dir))[0]


def silver_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver layer of test applicants (no label)."""
    return layers.silver_layers(read_tables(spark, data_dir))[1]


def gold_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold layer of training applicants: the 74-column model input."""
    return layers.gold_layers(read_tables(spark, data_dir))[0]


def gold_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold layer of test applicants: 73 columns, no label."""
    return layers.gold_layers(read_tables(spark, data_dir))[1]


def write_layers(spark: SparkSession, source_dir: str, out_dir: str, source_format: str = "parquet",
                 files: int | None = None, mode: str = "errorifexists") -> dict[str, str]:
    """Build and store Silver and Gold for training and test applicants.

    Silver is computed in one pass for both (see ``layers.silver_all``) and
    written partitioned by ``part``; Gold is then built from the stored Silver
    and written the same way. ``source_format`` 'csv' reads the headed CSV
    exports instead of Parquet tables. Existing layers are only replaced with
    ``mode="overwrite"``. Returns the two layer paths and the rows written per
    part.
    """
    tables = read_raw(spark, source_dir) if source_format == "csv" else read_tables(spark, source_dir)
    silver_path, gold_path = f"{out_dir.rstrip('/')}/silver", f"{out_dir.rstrip('/')}/gold"
    out = layers.silver_all(tables)
    (out.repartition(files) if files else out.hint("rebalance", "part")).write.mode(mode) \
        .partitionBy("part").parquet(silver_path)
    silver = read_layer(spark, silver_path)
    gold = layers.gold_features(silver, keep=("part",))
    (gold.repartition(files) if files else gold.hint("rebalance", "part")).write.mode(mode) \
        .partitionBy("part").parquet(gold_path)
    counts = {name: _part_counts(read_layer(spark, path)) for name, path in (("silver", silver_path),
                                                                           ("gold", gold_path))}
    log.info("silver rows %s, gold rows %s", counts["silver"], counts["gold"])
    return {"silver": silver_path, "gold": gold_path,
            "silver_rows": counts["silver"], "gold_rows": counts["gold"]}


def _part_counts(stored: DataFrame) -> dict[str, int]:
    """Rows per part of a stored layer (a count Parquet answers from file metadata)."""
    return {r["part"]: int(r["n"]) for r in stored.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}


def read_stored_layer(spark: SparkSession, path: str, part: str) -> DataFrame:
    """One part ('train' or 'test') of a layer stored by ``write_layers``; test rows have no label."""
    df = read_layer(spark, path).where(F.col("part") == part).drop("part")
    return df.drop("TARGET") if part == "test" else df


def _rate_by_band(gold: DataFrame, band: str, extra_name: str, extra_col: str) -> DataFrame:
    return (
        gold.groupBy(band)
        .agg(F.count(F.lit(1)).alias("applicants"),
             F.count_if(F.col("TARGET") == 1).alias("defaults"),
             F.avg(extra_col).alias(extra_name))
        .withColumn("default_rate", F.col("defaults").cast("double") / F.col("applicants").cast("double"))
        .select(band, "applicants", "defaults", "default_rate", extra_name)
    )


def default_rate_by_dti_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per debt-to-income band, with the band's mean share of late instalments.

    Answers "what is the default rate in each debt-to-income band, and how late
    do those applicants pay?" Applicants without instalments count with 0.
    """
    return _rate_by_band(gold_etl(spark, data_dir), "dti_risk_bin", "avg_inst_pct_late", "inst_pct_late")


def default_rate_by_credit_age_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per band of external credit-history length, with mean bureau loans."""
    return _rate_by_band(gold_etl(spark, data_dir), "credit_age_bin", "avg_bureau_total_loans",
                         "bureau_total_loans")


RISK_FLAGS = ("flag_high_card_util", "flag_high_risk_profile", "flag_no_credit_history")


def risk_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants and default rate per rule flag and flag value.

    The three flags are unpivoted in the projection before one aggregation,
    so the table is read and shuffled once for all of them.
    """
    gold = gold_etl(spark, data_dir).select("TARGET", *RISK_FLAGS)
    long = gold.unpivot("TARGET", list(RISK_FLAGS), "flag", "value")
    return (
        long.groupBy("flag", "value")
        .agg(F.count(F.lit(1)).alias("applicants"), F.avg(F.col("TARGET").cast("double")).alias("default_rate"))
        .select("flag", F.col("value").cast("int").alias("value"), "applicants", "default_rate")
    )


def layer_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of Silver and Gold for training and test applicants.

    The four counts run as one job: the rollups are shared between the
    branches, and Spark reuses their exchanges within the query.
    """
    tables = read_tables(spark, data_dir)
    silver_train, silver_test = layers.silver_layers(tables)
    gold_train, gold_test = layers.gold_features(silver_train), layers.gold_features(silver_test)
    parts = []
    for name, df in (("silver_train", silver_train), ("silver_test", silver_test),
                     ("gold_train", gold_train), ("gold_test", gold_test)):
        parts.append(df.select(F.lit(1).alias("one")).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("layer"), "row_count",
                             F.lit(len(df.columns)).cast("int").alias("column_count")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
