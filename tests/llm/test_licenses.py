"""Licence notices by their places, identifier expressions and odd texts."""

from __future__ import annotations

import re

import pytest

from riskloom.llm.licenses import MAIN_NOTICES, evaluate, license_report, scan_licenses


@pytest.mark.parametrize("text, labels, limit", [
    ("mit", {"mit"}, 0.1),
    ("mit or gpl-3.0-only", {"mit", "gpl-3"}, 0.1),
    ("mit and gpl-3.0-only", {"mit", "gpl-3"}, 0.6),
    ("gpl-2.0-only with classpath-exception-2.0", {"gpl-2"}, 0.3),
    ("mit or gpl-2.0+ and cc-by-nc-4.0", {"mit", "gpl-2", "cc-by-nc"}, 0.1),
    ("(mit or gpl-2.0+) and cc-by-nc-4.0 */", {"mit", "gpl-2", "cc-by-nc"}, 1.0),
    ("((apache-2.0)) is what we use", {"apache-2"}, 0.1),
    ("mit and (", {"mit"}, 0.1),
    ("(mit or", {"mit"}, 0.1),
    ("licenseref-house", {"licenseref-house"}, 0.5)])
def test_expressions(text, labels, limit):
    assert evaluate(text) == (labels, pytest.approx(limit))


def test_no_expression():
    assert evaluate("") is None and evaluate("((") is None and evaluate("\nmit") is None
    assert evaluate("(" * 50_000 + "mit") == ({"mit"}, 0.1)


def plain_places(text):
    small = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    starts = [(i, label) for phrase, label in MAIN_NOTICES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(starts)


def test_places_equal_plain_search(spark, odd_documents, scratch):
    texts = ["Released under the MIT License.", "under the mit license under the mit license", "CC-BY-NC 4.0, cc by nc!",
             "Apache License, Version 2.0 éunder the mit license", "under the mit licenses", "under\x00the\x7fMIT_license \x85 x",
             "x " * 4000 + "Cc/By/Nc", "// SPDX-License-Identifier: MIT OR Apache-2.0\ncode"]
    docs = odd_documents.unionByName(spark.createDataFrame(
        [(100 + i, t, "x", 1, "y") for i, t in enumerate(texts)], odd_documents.schema))
    docs.write.parquet(f"{scratch}/documents.parquet")
    wanted = {r.doc_id: plain_places(r.text) for r in docs.collect()}
    rows = license_report(spark, scratch).collect()
    assert len(rows) == docs.count()
    for r in rows:
        n, places = wanted[r.doc_id]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            n, len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
    by_id = {r.doc_id: r for r in rows}
    assert by_id[107].labels == "apache-2,mit" and by_id[107].base_labels == "" and by_id[107].score == 0.1
    assert by_id[4].score == 0.0 and by_id[102].score == 1.0


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
