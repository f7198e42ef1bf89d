"""Profiling jobs over the raw tables and the Gold layer.

Jobs over Gold read the stored layer of the table folder (built once, see
``store``), since most of them pass over it more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import profile as prof
from riskloom.plans.store import stored_gold
from riskloom.sources.io import read_table, read_tables, schema_problems
from riskloom.sources.schemas import RAW_SCHEMAS

GOLD_FEATURE_EXCLUDE = ("SK_ID_CURR", "TARGET")


def _gold_pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return stored_gold(spark, data_dir)


def _gold_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_gold(spark, data_dir)[0]


def raw_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, exact repeats, repeated keys, orphans and overlap of the eight raw tables.

    Each table is read against its declared schema first; mismatches are
    logged and the columns cast, and no row is dropped.
    """
    return prof.raw_table_audit(read_tables(spark, data_dir))


def schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between each raw file's columns and types and the declared schemas.

    One row per problem (missing column, or a column of another type); no rows
    when every table matches. Only file schemas are read.
    """
    rows = []
    for name, declared in RAW_SCHEMAS.items():
        found = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
        rows += [(name, problem) for problem in schema_problems(found, declared)]
    return spark.createDataFrame(rows, "table string, problem string")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulted and repaid training applicants, with each class's share."""
    app = read_table(spark, data_dir, "application_train").select("TARGET")
    return prof.class_balance(app, "TARGET").select("TARGET", "applicants", "share")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and missing share of every Gold column of the training applicants."""
    return prof.null_profile(_gold_train(spark, data_dir))


def median_dti_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median debt-to-income ratio of defaulters and non-defaulters."""
    return prof.median_by_class(_gold_train(spark, data_dir).select("TARGET", "debt_to_income"), "debt_to_income")


def approx_median_dti_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median debt-to-income ratio per class, for tables too large for exact medians."""
    return prof.approx_median_by_class(_gold_train(spark, data_dir).select("TARGET", "debt_to_income"),
                                       "debt_to_income")


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 numeric Gold features most linearly correlated with default."""
    return prof.target_correlation(_gold_train(spark, data_dir), "TARGET", 20, exclude=("SK_ID_CURR",))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every numeric Gold feature between training and test applicants (PSI over deciles)."""
    train, test = _gold_pair(spark, data_dir)
    cols = prof.numeric_columns(train, exclude=GOLD_FEATURE_EXCLUDE)
    return prof.population_stability(train.select(*cols), test.select(*cols), cols)


def unseen_test_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test text values that training never saw, which scoring maps to the unknown code."""
    train, test = _gold_pair(spark, data_dir)
    cols = prof.string_columns(test)
    return prof.unseen_categories(train.select(*cols), test.select(*cols), cols)

