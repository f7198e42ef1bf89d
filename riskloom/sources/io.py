"""Readers and writers for the raw tables and the stored layers.

Every reader binds declared types by column name (a schema handed to the CSV
reader would bind by position), keeps columns it does not know, and never
drops a row. Writers write a Parquet or CSV folder and, unless the caller
passes ``mode="overwrite"``, refuse to replace an existing one; output sizing is
left to adaptive execution unless a file count is asked for.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.schemas import CSV_FILE_NAMES, RAW_SCHEMAS, RAW_TABLES

log = logging.getLogger(__name__)

SCORE_COLUMNS = ("SK_ID_CURR", "TARGET_lr", "TARGET_rf", "TARGET_xgb", "TARGET_lgb", "TARGET_ensemble")
EXPORT_COLUMNS = ("SK_ID_CURR", "TARGET_lgb", "TARGET_ensemble")


def schema_problems(df: DataFrame, declared: T.StructType) -> list[str]:
    """List the differences between ``df``'s columns and a declared schema.

    A missing column or a column of another type is reported; extra columns
    are allowed and passed through.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return problems


def conform(df: DataFrame, declared: T.StructType, table: str = "") -> DataFrame:
    """Cast declared columns to their declared types, by name; keep all rows.

    Declared columns that are absent are added as typed NULLs (and reported),
    so downstream formulas see the column; undeclared columns pass through. A
    value that does not parse as its declared type becomes NULL.
    """
    problems = schema_problems(df, declared)
    for problem in problems:
        log.warning("%s: %s", table or "table", problem)
    present = set(df.columns)
    exprs = []
    for field in declared.fields:
        if field.name in present:
            column = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                # A value that does not parse becomes NULL instead of failing the job.
                column = column.try_cast(field.dataType)
            exprs.append(column.alias(field.name))
        else:
            exprs.append(F.lit(None).cast(field.dataType).alias(field.name))
    declared_names = {f.name for f in declared.fields}
    exprs.extend(F.col(c) for c in df.columns if c not in declared_names)
    return df.select(*exprs)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<data_dir>/<name>.parquet``, conformed."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return conform(df, RAW_SCHEMAS[name], name) if name in RAW_SCHEMAS else df


def read_tables(spark: SparkSession, data_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Read several raw Parquet tables from one folder (lazily)."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_raw(spark: SparkSession, raw_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Read the eight headed CSV exports and cast columns by name.

    All CSV columns are first read as text, so no inference pass runs; declared
    casts then give the typed tables.
    """
    tables = {}
    for name in names:
        path = f"{raw_dir.rstrip('/')}/{CSV_FILE_NAMES[name]}.csv"
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
        tables[name] = conform(df, RAW_SCHEMAS[name], name)
    return tables


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored layer (a Parquet folder)."""
    return spark.read.parquet(path)


def write_layer(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet folder (``mode="overwrite"`` replaces an existing one).

    With ``files`` the output is repartitioned round-robin into that many files;
    otherwise a rebalance hint lets adaptive execution size the output.
    """
    out = df.repartition(files) if files else df.hint("rebalance")
    out.write.mode(mode).parquet(path)


def write_scores(scores: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write all six prediction columns as Parquet."""
    write_layer(scores.select(*SCORE_COLUMNS), path, mode=mode)


def export_scores_csv(scores: DataFrame, path: str, cols=EXPORT_COLUMNS, mode: str = "errorifexists") -> None:
    """Write a headed CSV of the chosen prediction columns."""
    scores.select(*cols).hint("rebalance").write.mode(mode).option("header", True).csv(path)
