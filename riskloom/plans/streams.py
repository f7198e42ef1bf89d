"""Streaming jobs: each history rollup maintained incrementally over a stream of its table.

Each job streams the table's rows through the incremental rollup into a
fresh state table under the shared checkpoint folder and returns the
current rollup; its result equals the batch rollup over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import fresh_scratch_path
from riskloom.streaming.rollups import current_rollup, run_streaming_rollup


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    base = fresh_scratch_path(spark, "streams", table)
    run_streaming_rollup(spark, table, f"{data_dir.rstrip('/')}/{table}.parquet", f"{base}/state",
                         f"{base}/checkpoint")
    return current_rollup(spark, table, f"{base}/state")


def streaming_bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-credit monthly-status aggregates maintained from a stream of bureau_balance rows."""
    return _stream(spark, data_dir, "bureau_balance")


def streaming_installment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-applicant instalment lateness aggregates maintained from a stream of payment rows."""
    return _stream(spark, data_dir, "installments_payments")


def streaming_pos_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-applicant point-of-sale delinquency, with an exact distinct credit count, from a stream."""
    return _stream(spark, data_dir, "pos_cash_balance")
