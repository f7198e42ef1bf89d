"""Reading the corpus tables and naming columns without clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``, by any path Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that later expressions, such as the functions passed to ``transform``, use many times.

    The optimizer would copy the expression into each of them; a generated
    column is computed once per row.
    """
    return df.withColumn(name, F.explode(F.array(value)))
