"""The pipeline steps on a few invented documents."""

from __future__ import annotations

import pytest

from riskloom.llm import stages


@pytest.fixture()
def tables(spark, prose, scratch):
    """Made-up documents: good prose, its near copy, junk, a benchmark passage and an e-mail address."""
    good = [(i, prose(i, 150)) for i in range(40)]
    junk = [(100 + i, "!!! $$$ buy buy buy now now " * 20) for i in range(40)]
    item = prose(900, 40)
    rows = [*good, *junk, (200, good[0][1] + " more"), (201, f"{prose(7, 60)} {item} {prose(8, 60)}"),
            (202, prose(202, 150) + " write to someone@example.org")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i, _ in good + junk], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return spark.read.parquet(f"{scratch}/documents.parquet"), scratch


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_each_step_takes_effect(spark, tables):
    docs, folder = tables
    everything = ids(docs)
    kept = stages.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) >= set(range(40)) and not ids(kept) & set(range(100, 140))
    assert len(ids(stages.keep_one_of_near_duplicates(spark, docs, folder)) & {0, 200}) == 1
    assert everything - ids(stages.drop_benchmark_leaks(spark, docs, folder)) == {201}
    redacted = stages.redact_personal_data(spark, docs, folder)
    texts = {r.doc_id: r.text for r in docs.collect()}
    changed = {r.doc_id for r in redacted.collect() if r.text != texts[r.doc_id]}
    assert redacted.columns == docs.columns and changed == {202}
    assert stages.encode_tokens(spark, docs, folder).count() == len(everything)
