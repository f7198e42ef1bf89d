"""Periodic runs against a plain search over all periods, within a tile and over several."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riskloom.llm import periodic_runs
from riskloom.llm.periodic_runs import run_digests, runs_in_tile


def plain_runs(words):
    """Every run, by comparing the text with itself at each distance; the smallest period first."""
    n, found = len(words), {}
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            if words[i] != words[i + p]:
                i += 1
                continue
            start = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(12, 2 * p):
                found.setdefault((start, i + p), p)
    return sorted((start, end - start, p) for (start, end), p in found.items())


def looped(rnd, size, letters):
    words = [rnd.choice(letters) for _ in range(size)]
    for _ in range(rnd.randrange(3)):
        at, period = rnd.randrange(size), rnd.randrange(1, size // 3 + 2)
        for i in range(at, min(size, at + rnd.randrange(1, 5) * period + rnd.randrange(period))):
            words[i] = words[at + (i - at) % period]
    return words


def test_tile_equals_plain_search():
    rnd = random.Random(1)
    for trial in range(400):
        words = looped(rnd, rnd.randrange(12, 150), "ab" if trial % 3 else "abcdefgh")
        got = sorted((s, e - s, p) for s, e, p in runs_in_tile(np.array([ord(w) for w in words])).tolist())
        assert got == plain_runs(words), words


def test_high_octaves_alone_find_no_multiples():
    codes = np.tile(np.arange(5), 40)
    assert runs_in_tile(codes).tolist() == [[0, 200, 5]]
    assert runs_in_tile(codes, low=4).tolist() == []


def as_text(words):
    return " ".join(words)


def test_documents_equal_plain_search(spark, odd_documents, monkeypatch):
    """Small tiles, so that most runs cross several of them."""
    small = periodic_runs.TILES.replace(str(periodic_runs.TILE_WORDS), "64").replace(
        f"sequence({periodic_runs.TILE_OCTAVE},", "sequence(2,").replace(f"k = {periodic_runs.TILE_OCTAVE}", "k = 2")
    monkeypatch.setattr(periodic_runs, "TILES", small)
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", 64)
    rnd = random.Random(2)
    texts = [as_text(looped(rnd, rnd.randrange(20, 900), ["a", "bé", "c"] if i % 2 else list("abcdefghijkl")))
             for i in range(60)]
    docs = odd_documents.unionByName(spark.createDataFrame(
        [(100 + i, t, "x", 1, "y") for i, t in enumerate([*texts, texts[0]])], odd_documents.schema))
    rows = periodic_runs.periodic_runs(docs).collect()
    assert len(rows) == docs.count()
    sources = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        words = (sources[r.doc_id] or "").encode().split()
        if r.doc_id == 5:
            assert [tuple(x) for x in r.runs] == [(0, 30_000, 1)] and r.collapsed == "word"
            continue
        want = plain_runs(words)
        assert [tuple(x) for x in r.runs] == want, r.doc_id
        dropped = {i for start, length, p in want for i in range(start + p, start + length)}
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


@pytest.mark.parametrize("words, want", [
    (["a", "b"] * 10, (1, 0, 20, 2, 10_000)), (["a"] * 11, (0, None, None, None, None)), ([], (0, None, None, None, None))])
def test_digests(spark, words, want):
    docs = spark.createDataFrame([(1, as_text(words))], "doc_id long, text string")
    r = run_digests(docs).first()
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == want


def test_rows_with_one_id_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a " * 20), (1, "b c " * 20)], "doc_id long, text string")
    assert sorted(r.collapsed for r in periodic_runs.periodic_runs(docs).collect()) == ["a", "b c"]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
