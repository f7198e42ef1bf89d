"""Training examples with a hole: cuts, order, restored texts and the compressed set of places."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.fill_in_middle import PlaceSet, example_digests, fill_in_middle, restored


@pytest.mark.parametrize("share", [0.0001, 0.02, 0.5, 0.999])
def test_places_are_found_by_rank(share):
    """Random sets that are kept as sorted arrays, bitmaps and runs, over several blocks."""
    inside = np.random.default_rng(3).random(200_000) < share
    inside[70_000:131_100] = share > 0.5
    places, want = PlaceSet(inside), np.flatnonzero(inside)
    assert len(places) == len(want)
    ranks = range(0, len(want), max(1, len(want) // 500))
    assert [places.select(r) for r in ranks] == [want[r] for r in ranks]


def plain_example(doc_id, text):
    """The same example, built from a list of units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or h3 % 100 >= 90 or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_version_and_are_restored(spark, odd_documents, prose):
    more = [(100 + i, prose(i, 5 + 3 * i) + " é<S", "x", 1, "y") for i in range(60)] + [(99, "a <M> b", "x", 1, "y")]
    docs = odd_documents.unionByName(spark.createDataFrame(more, odd_documents.schema))
    texts = {r.doc_id: r.text for r in docs.collect()}
    made = fill_in_middle(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == docs.count()
    for r in made:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_example(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")
    assert {"psm", "spm", "plain"} <= {r.form for r in made}


def test_empty_table_and_text_ids(spark, scratch):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    spark.createDataFrame([("a", "some text"), (None, None)], "doc_id string, text string").write.parquet(
        f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in example_digests(spark, scratch).collect()}
    assert rows["a"].restored_sha256 == hashlib.sha256(b"some text").hexdigest()
    assert rows[None].n == 0 and rows[None].form == "plain"
