"""The corpus pipeline: text documents in, cleaned and tokenized training documents out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.stages import (
    drop_benchmark_leaks,
    encode_tokens,
    keep_good_quality,
    keep_one_of_near_duplicates,
    redact_personal_data,
)
from riskloom.llm.tables import read_table
from riskloom.session import fresh_scratch_path

STAGES = [
    ("keep good quality", keep_good_quality),
    ("keep one of near duplicates", keep_one_of_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("redact personal data", redact_personal_data),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = fresh_scratch_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
