"""Near duplicates, quality, benchmark items, vector search and URL lists on small rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from riskloom.llm.decontamination import edit_distance, find_contamination, without_contamination
from riskloom.llm.near_duplicates import (
    Weights,
    draws,
    may_be_similar,
    near_duplicate_groups,
    one_of_each_group,
    outlines,
    shingles_of,
    similarity,
)
from riskloom.llm.quality import fit_quality, score_quality
from riskloom.llm.url_lists import judge_captures
from riskloom.llm.vector_search import exact_top_k
from riskloom.llm.words import FOLDED, words_of


def test_near_copies_form_groups(spark, prose):
    rows = [(i, prose(i, 200)) for i in range(20)]
    for i in range(5):
        words = rows[i][1].split()
        words[100] = "changed"
        rows.append((100 + i, " ".join(words)))
    rows += [(200, rows[0][1]), (201, prose(99, 3)), (202, prose(99, 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.copy_of, r.class_id) for r in near_duplicate_groups(docs).collect()}
    want = {i: (i, i % 100) for i, _ in rows} | {200: (0, 0), 201: (201, 201), 202: (201, 201)}
    assert got == want
    assert sorted(r.doc_id for r in one_of_each_group(docs).collect()) == [*range(20), 201]


def test_similar_texts_of_any_length_share_a_band(prose):
    weights = Weights(np.zeros(0, np.uint64), np.zeros(0, np.int64), 1)
    for shingles, changed in [(9, 1), (20, 2), (30, 3), (45, 5), (150, 16)]:
        texts = [prose(i, shingles + 4).split() for i in range(400)]
        sides = [pa.array([" ".join(t) for t in texts]), pa.array([" ".join([*t[:-changed], *["new"] * changed]) for t in texts])]
        keys = []
        for side in sides:
            text, hashes, counts = shingles_of(side)
            keys.append(draws(text, hashes, weights.of(hashes, counts), len(side)))
        similar = similarity(*sides, weights) >= 0.8 - 1e-9
        found = (keys[0] == keys[1]).any(1)[similar]
        assert len(found) > 300 and found.mean() > 0.98, (shingles, found.mean())


def test_outlines_never_rule_out_similar_texts(spark, prose):
    rnd = random.Random(5)
    pairs = []
    for i in range(120):
        words = prose(i, rnd.choice([3, 20, 200, 3000])).split() * rnd.choice([1, 1, 3])
        other = [w if rnd.random() > rnd.choice([0, 0.01, 0.03, 0.2]) else "new" for w in words]
        pairs.append((" ".join(words), " ".join(other)))
    weights = Weights(np.zeros(0, np.uint64), np.zeros(0, np.int64), len(pairs))
    sides = [pa.array(side) for side in zip(*pairs)]
    rows = []
    for side in sides:
        text, hashes, counts = shingles_of(side)
        rows.append(outlines(text, hashes, counts, weights.of(hashes, counts), len(side)).tolist())
    exact = similarity(*sides, weights)
    df = spark.createDataFrame(list(zip(exact.tolist(), *rows)), "exact double, a array<long>, b array<long>")
    kept = df.withColumn("kept", may_be_similar(F.col("a"), F.col("b"), 0.8)).collect()
    assert all(r.kept for r in kept if r.exact >= 0.8) and not all(r.kept for r in kept)


def test_texts_with_a_common_licence_stay_apart(spark, prose):
    licence = prose(1, 120)
    rows = [(i, licence + " " + prose(100 + i, 12)) for i in range(20)] + [(i, prose(100 + i, 130)) for i in range(20, 200)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.doc_id == r.class_id for r in got)


def test_near_duplicate_groups_equal_a_comparison_of_all_pairs(spark, prose):
    rnd = random.Random(5)
    rows = []
    for i in range(60):  # originals of 10 to 150 words, each with four more or less edited copies
        words = prose(i, rnd.randrange(10, 150)).split()
        for edits in (0, 1, 1, 2, 4):
            copy = list(words)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = f"edit{rnd.random()}"
            rows.append((len(rows), " ".join(copy)))
    shingles = {i: Counter(tuple(t[j:j + 5]) for j in range(len(t) - 4)) for i, t in ((i, t.split()) for i, t in rows)}
    texts = Counter(s for held in shingles.values() for s in held)
    rarity = {s: 1 + math.log(min(32, len(rows) / n)) for s, n in texts.items()}
    similar = set()
    for a, b in itertools.combinations(shingles, 2):
        both = shingles[a].keys() & shingles[b].keys()
        if both:
            common = sum(min(shingles[a][s], shingles[b][s]) * rarity[s] for s in both)
            total = sum(n * rarity[s] for held in (shingles[a], shingles[b]) for s, n in held.items())
            if common >= 0.8 * (total - common):
                similar.add((a, b))
    root = {r.doc_id: r.class_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    caught = [root[a] == root[b] for a, b in similar]
    assert len(similar) > 100 and sum(caught) >= 0.9 * len(similar)
    linked = {i for pair in similar for i in pair}
    assert all(root[i] == i for i in root if i not in linked)


def test_near_duplicates_with_odd_rows(odd_documents):
    got = [(r.doc_id, r.class_id) for r in near_duplicate_groups(odd_documents).collect()]
    assert sorted(got) == [(1, 1), (2, 1), (3, 3), (4, 4), (4, 4), (5, 5), (6, 6)]
    assert near_duplicate_groups(odd_documents.limit(0)).count() == 0


def test_quality_separates_held_out_documents(spark, odd_documents, prose):
    rows = [(i, prose(i, 60) if i % 3 else " ".join(w + "###" for w in prose(i, 60).split())) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    for row in score_quality(docs, model).where("doc_id >= 200").collect():
        assert (row.quality_score >= 0.7) == (row.doc_id % 3 > 0)
    scored = score_quality(odd_documents, model)
    assert scored.columns == [*odd_documents.columns, "quality_score"]
    assert all(0 <= r.quality_score <= 1 for r in scored.collect())
    assert fit_quality(docs, labels.limit(0)) is None
    assert score_quality(docs, None).where("quality_score < 1").count() == 0


def test_quality_sees_the_wording_in_any_script(spark):
    # Made-up words: good and bad texts have the same letters, lengths and signs, and differ in their words only.
    rnd = random.Random(8)
    rows = []
    for script, letters in enumerate(["abcdefgh", "абвгдежз", "山川日月木火土金"]):
        words = ["".join(rnd.choices(letters, k=5)) for _ in range(80)]
        for i in range(200):
            side = words[:40] if i % 2 else words[40:]
            rows.append((script * 1000 + i, ("" if script == 2 else " ").join(rnd.choices(side, k=40))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id % 1000 < 150").selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality")
    held = score_quality(docs, fit_quality(docs, labels)).where("doc_id % 1000 >= 150").collect()
    for script in range(3):
        right = [(r.quality_score >= 0.7) == (r.doc_id % 2 == 1) for r in held if r.doc_id // 1000 == script]
        assert len(right) == 50 and sum(right) >= 48, (script, sum(right))


def edits(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_benchmark_items_are_found_with_edits(spark, odd_documents, prose):
    items = [prose(1000 + i, 15 + 5 * i) for i in range(8)]
    rnd, rows = random.Random(4), []
    for i in range(80):
        item = items[i % 8].split()
        for _ in range(i // 8 % 5):
            at = rnd.randrange(len(item))
            item[at:at + rnd.randrange(2)] = ["new"] * rnd.randrange(2)
        rows.append((i, " ".join([prose(i, 40), *([] if i >= 64 else item), prose(500 + i, 40)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in find_contamination(docs, benchmark).collect()}
    want = {}
    for i, text in rows:
        words = text.split()
        for k, item in enumerate(items):
            item = item.split()
            least = min(edits(words[s:s + len(item)], item) for s in range(len(words)))
            if least <= len(item) // 5:
                want[i, k] = least
    assert len(want) > 40 and got == want
    kept = {r.doc_id for r in without_contamination(docs, benchmark).collect()}
    assert kept == {i for i, _ in rows} - {i for i, _ in want}
    assert find_contamination(odd_documents, benchmark).count() == 0
    assert without_contamination(odd_documents, benchmark.limit(0)).count() == 7


def test_edits_are_exact_up_to_the_limit():
    rnd = random.Random(6)
    a = [[rnd.randrange(4) for _ in range(12)] for _ in range(200)]
    b = [[x if rnd.random() < 0.7 else rnd.randrange(4) for x in row[k % 3:] + row[:k % 3]] for k, row in enumerate(a)]
    for most in (0, 3, 12):
        got = edit_distance(np.array(a, np.uint64), np.array(b, np.uint64), most).tolist()
        for x, y, n in zip(a, b, got, strict=True):
            want = edits(x, y)
            assert n == want if want <= most else n > most


def test_long_items_do_not_change_what_short_ones_find(spark, prose):
    short, long = [prose(i, 40) for i in range(20)], prose(77, 3000)
    copy = long.split()
    copy[500:503] = ["new"]
    rows = [(i, f"{prose(300 + i, 60)} {short[i % 20] if i % 2 else ''} {prose(600 + i, 60)}") for i in range(200)]
    rows.append((900, " ".join([prose(5, 30), *copy, prose(6, 30)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def found(items):
        return {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.edits) for r in find_contamination(
            docs, spark.createDataFrame([*items], "item_id long, text string")).collect()}

    alone, both = found(enumerate(short)), found(enumerate([*short, long]))
    assert len(alone) == 100
    assert {k: v for k, v in both.items() if k[1] < 20} == alone
    assert both[900, 20][1] == 3000 and both[900, 20][2] <= 5


def test_signs_anywhere_in_a_word_are_ignored():
    hashes = words_of(pa.array(['hello "Hello (hello) **hel-lo**', " dont don't", "olleh"]), FOLDED).hashes.tolist()
    assert len(set(hashes[:4])) == 1 and hashes[4] == hashes[5]
    assert len(set(hashes)) == 3


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (700, 6))
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (902, [5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in exact_top_k(table, table.where("vec_id % 50 = 0"), 9).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    held = {i: np.pad(v, (0, 6 - len(v))) for i, v in rows if v and None not in v}
    for q in range(0, 700, 50):
        assert got[q] == sorted(((int(v @ held[q]), i) for i, v in held.items() if i != q), key=lambda x: (-x[0], x[1]))[:9]
    assert exact_top_k(table.limit(0), table).count() == 0


def test_captures_meet_the_list_of_their_time(spark):
    def day(n):
        return datetime(2024, 1, n)

    entries = spark.createDataFrame(
        [("bad.example", "block", day(5)), ("bad.example", "allow", day(10)), ("ok.bad.example", "allow", day(6)), (None, "block", day(1))],
        "domain string, verdict string, listed_at timestamp")
    captures = spark.createDataFrame(
        [(1, "http://www.bad.example/x", day(4)), (2, "http://u@WWW.bad.example:80/x", day(5)), (3, "https://ok.bad.example.", day(7)),
         (4, "http://bad.example", day(12)), (5, "no host", day(7)), (6, None, None), (2, "http://u@WWW.bad.example:80/x", day(5))],
        "page_id long, url string, fetched_at timestamp")
    got = sorted((r.page_id, r.verdict) for r in judge_captures(captures, entries).collect())
    assert got == [(1, None), (2, "block"), (2, "block"), (3, "allow"), (4, "allow"), (5, None), (6, None)]
    assert judge_captures(captures, entries.limit(0)).where("verdict IS NOT NULL").count() == 0
