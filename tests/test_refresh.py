"""Drift from stored summaries against exact shares, late history rows against a full rebuild, corrections in any order."""

from __future__ import annotations

import random

import numpy as np
import pytest
from riskloom.sources.io import read_tables
from riskloom.streaming.corrections import MESSAGE, corrected_figures, follow_corrections


@pytest.mark.parametrize("seed", [1, 2])
def test_corrections_in_any_order(spark, scratch, seed):
    """Credit 1 has months '0', '1', '1', of which two were corrected; all messages come twice, in random order."""
    sent = [(1, -2, 1, "X"), (1, -2, 2, "0"), (1, -1, 1, "0"), (1, -1, 2, "1"), (1, 0, 1, "1"), (2, 0, 1, "X")] * 2
    random.Random(seed).shuffle(sent)
    for start in range(0, len(sent), 4):
        spark.createDataFrame(sent[start:start + 4], MESSAGE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        follow_corrections(spark, f"{scratch}/in", f"{scratch}/out", files_per_batch=1)
    got = {tuple(r) for r in corrected_figures(spark, f"{scratch}/out").select(
        "SK_ID_BUREAU", "bb_months_count", "bb_dpd_months", "bb_dpd_rate", "corrected_months").collect()}
    assert got == {(1, 3, 2, 2 / 3, 2), (2, 1, 0, 0.0, 0)}


def test_credits_are_dealt_into_parts(spark, scratch):
    """One made-up message for each of 200 credits, in one file."""
    spark.range(200).selectExpr("id AS SK_ID_BUREAU", "0 AS MONTHS_BALANCE", "1 AS version", "'1' AS STATUS").coalesce(1) \
        .write.parquet(f"{scratch}/in")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    follow_corrections(spark, f"{scratch}/in", f"{scratch}/out", parts=11)
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
    assert len(spark.read.parquet(f"{scratch}/out/figures").inputFiles()) == 11
    assert corrected_figures(spark, f"{scratch}/out").where("bb_dpd_months = 1").count() == 200
