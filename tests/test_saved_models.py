"""Trained models outlast the session that trained them, for exactly the tables they were trained on."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from dataclasses import replace

import pytest
from tests.tables import table_dir

from riskloom.operators import models as M
from riskloom.plans import modeling
from riskloom.plans.store import fingerprint


def run(shared: str, *arguments: str) -> None:
    submit = f"--conf spark.checkpoint.dir={shared} --conf spark.sql.shuffle.partitions=4 pyspark-shell"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, *arguments], check=True, cwd=root, env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit})


def test_changed_tables_and_settings_are_other_runs(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/bureau.parquet")
    first = fingerprint(spark, scratch)
    assert fingerprint(spark, scratch) == first != fingerprint(spark, scratch, "other settings")
    spark.range(4).write.mode("append").parquet(f"{scratch}/bureau.parquet")
    assert fingerprint(spark, scratch) != first
    with pytest.raises(LookupError, match="train them first"):
        modeling.saved_bundle(spark, scratch)


def test_job_on_one_model_fits_only_that_model(spark, scratch, monkeypatch):
    fit_forest = M.fit_forest
    monkeypatch.setattr(modeling, "training_root", lambda *_: f"{scratch}/models")
    monkeypatch.setattr(M, "fit_forest", lambda rows, prep: fit_forest(rows, prep, replace(M.FOREST_PRESET, num_trees=3)))
    for other in ("fit_logistic", "fit_boosted"):
        monkeypatch.setattr(M, other, None)
    tables = table_dir("sf0.001")
    scores = modeling.fit_forest(spark, tables)
    held_out = modeling.stratified_split(spark, tables).where("part = 'validation'")
    assert scores.count() == held_out.count() == scores.join(held_out, "SK_ID_CURR").count() > 0
    # The saved fit is used again.
    monkeypatch.setattr(M, "fit_forest", None)
    assert modeling.fit_forest(spark, tables).count() == scores.count()
