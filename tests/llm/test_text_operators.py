"""Sharding, repeated passages, personal data, tokens and HTML against plain versions on small rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from riskloom.llm import bpe, personal_data
from riskloom.llm.bpe import encode_and_decode
from riskloom.llm.html_text import visible_text
from riskloom.llm.personal_data import find_personal_data, personal_data_report, redact
from riskloom.llm.repeated_passages import remove_repeated_passages
from riskloom.llm.sharding import byte_balanced_shards, minimax_cuts


def largest(sizes, ends):
    return max(sum(sizes[a:b]) for a, b in zip([0, *ends], ends))


def test_cuts_have_the_smallest_largest_run():
    rnd = random.Random(1)
    for _ in range(60):
        sizes = [rnd.randrange(0, 30) for _ in range(rnd.randrange(1, 9))]
        best = min(largest(sizes, [*cut, len(sizes)]) for cut in combinations(range(len(sizes) + 1), 2)) if len(sizes) > 0 else 0
        ends = minimax_cuts(sizes, 3)
        assert ends[-1] == len(sizes) and largest(sizes, ends) == best


def test_shards_keep_copies_together_and_slots_gapless(spark, odd_documents):
    rows = byte_balanced_shards(odd_documents, 3).collect()
    assert len(rows) == odd_documents.count()
    assert {r.size for r in rows if r.doc_id in (1, 2)} == {1}
    assert len({r.shard for r in rows if r.doc_id == 4}) == 1
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert byte_balanced_shards(odd_documents.limit(0)).count() == 0


def without_repeats(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(window)}
        out.append((" ".join(x.decode() for k, x in enumerate(w) if k not in gone), len(gone)))
    return out


def test_repeated_passages_equal_the_plain_count(spark):
    rnd = random.Random(2)
    shared = [[rnd.choice("abcdef") for _ in range(rnd.randrange(5, 70))] for _ in range(12)]
    texts = [" ".join(sum((rnd.choice(shared) if rnd.random() < 0.6 else [str(rnd.random()) for _ in range(9)]
                           for _ in range(rnd.randrange(9))), [])) for _ in range(80)]
    texts += [None, "", "de " * 36, "x y " * 40, "q " * 34]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    assert [got[i] for i in range(len(texts))] == without_repeats(texts, 35)


def test_repeated_passages_with_odd_rows(odd_documents):
    got = remove_repeated_passages(odd_documents).collect()
    assert len(got) == 7
    assert {r.doc_id: r.text for r in got}[5] == ""
    assert remove_repeated_passages(odd_documents.limit(0)).count() == 0


# The addresses and numbers below are made up for the test.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def is_valid(kind, value):
    figures = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(figures)))
        return 16 <= len(figures) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(figures) <= 15


def test_strict_spans_equal_plain_patterns(spark):
    rnd = random.Random(3)
    parts = ["a", "@", ".", "1", "4111111111111111", " ", "-", "+", "(", "é", "😀", "b.c", "@d.e", "255", "7"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(50))) for _ in range(400)]
    texts += [None, "", "9" * 20_000, "x@y.zz " * 500, "call +33 1 23 45 67 89", "paid by " + " ".join("4111111111111111"),
              "-".join("4111111111111111"), "+1 2-3 4-5 6-7 8"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.base] for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        want = [(k, m.start(), m.end()) for k, (kind, pattern) in enumerate(PLAIN.items())
                for m in re.finditer(pattern, text or "") if is_valid(kind, m.group())]
        assert got[i] == want, text


def test_numbers_that_fail_their_check_stay(spark):
    # Made-up numbers: valid ones to learn from, then an order number, a version and a card written twice.
    rows = [(i, f"card 4111111111111111 from 10.0.0.{i} or +1 555-123-{4000 + i} now") for i in range(60)]
    rows += [(100 + i, f"order 41111111111111{i} came") for i in range(20, 29)]
    rows += [(200, "order 4111111111111112 is version 300.2.999.4 now"), (201, "paid 4111111111111111 4111111111111111 twice")]
    got = {r.doc_id: r.text for r in redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == "card <card> from <ip> or <phone> now"
    assert got[200] == rows[-2][1]
    assert got[201] == "paid <card> <card> twice"


def test_all_matches_teach_what_personal_data_looks_like(spark, monkeypatch):
    # Made-up numbers: 25,000 addresses in few forms; every one of them counts in the training.
    rows = spark.range(25_000).selectExpr("id AS doc_id", "concat('from 10.0.', id % 7, '.', id % 9, ' on 300.1.1.1') AS text")
    seen, fit = [], personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, examples: seen.append(
        examples.agg({"n": "sum"}).first()[0]) or fit(self, examples))
    assert find_personal_data(rows).where("size(base) = 1").count() == 25_000
    assert 0.7 * 50_000 < seen[0] < 0.8 * 50_000


def test_loose_finds_need_evidence(spark):
    # Made-up contacts and numbers; the first sixty rows are there to learn from.
    rows = [(i, f"call +1 555-123-{4000 + i} or write to user{i}@example.com") for i in range(60)]
    rows += [(100 + i, f"order 41111111111111{i} came") for i in range(20, 29)]
    clean = ["part no. 123-456-7890 is out of stock", "meet me (at) home.now", "call about part no. 123-456-7890"]
    private = {"call 555-123-4567 or 555-123-4568 today": "call <phone> or <phone> today",
               "my phone number is (555) 123-4567": "my phone number is <phone>",
               "jane.doe (at) example (dot) com": "<email>", "mail jane.doe (at) example.com": "mail <email>"}
    rows += [(200 + i, text) for i, text in enumerate([*clean, *private])]
    got = {r.doc_id: r.text for r in redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[200 + i] for i in range(len(clean) + len(private))] == [*clean, *private.values()]


def test_redaction_replaces_spans_only(spark, odd_documents):
    docs = spark.createDataFrame([(1, "mail x@y.com😀 or 12.3.4.5.", 7), (2, None, 8), (3, "clean", 9)], "doc_id long, text string, kind int")
    got = {r.doc_id: (r.text, r.kind) for r in redact(docs).collect()}
    assert got == {1: ("mail <email>😀 or <ip>.", 7), 2: (None, 8), 3: ("clean", 9)}
    assert personal_data_report(find_personal_data(odd_documents)).count() == 7
    assert redact(odd_documents.limit(0)).count() == 0


def test_tokens_equal_the_whole_text_encoding(spark, odd_documents, prose):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(
        [(10, prose(1, 3000)), (11, prose(1, 3000) + " " + prose(2, 50)), (12, "It's <|endoftext|>́ a\x01b A B ͏don't")], "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in encode_and_decode(docs, file).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_tokens_stay_right_when_word_ids_are_forgotten(monkeypatch, prose):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        coder = bpe.ChunkCoder(file.read())
    text = prose(3, 4000).encode()
    first = coder.encode([text])
    monkeypatch.setattr(bpe, "CACHED_WORDS", 0)
    assert coder.encode([text, b"new " + text])[0] == first[0] == coder.whole(text)


def test_html_keeps_blocks_lists_and_table_columns():
    page = """<title>no</title><p>Hello <b>big</b>
      world<p>two<br>lines<div hidden>x</div><ul><li>a<li>b<ol start=3><li>c</li><li>d</ol></ul>after
      <table><tr><th>Name<th>Age<tr><td>Jo<td>5<tr><td>Alexander</td><td>41</td></table>
      <span style="display: none">no</span>a&amp;b<script>var t="</p>"</script>"""
    assert visible_text(page).split("\n") == [
        "Hello big world", "", "two", "lines", "", "- a", "- b", "", "  3. c", "  4. d", "", "after", "",
        "Name       Age", "Jo         5", "Alexander  41", "", "a&b"]
    assert visible_text(None) == visible_text("") == ""
    assert visible_text("<div>" * 50_000 + "x") == "x"


def test_html_head_ends_where_the_content_starts():
    assert visible_text("<head><title>T</title><p>Hello") == "Hello"
    assert visible_text("<html><head><meta charset=utf-8><style>p {}</style>\n Hello <b>you</b>") == "Hello you"
    assert visible_text("<head><title>T</title></head><body>Hello") == "Hello"


def test_html_keeps_text_in_formulas_drawings_and_fields():
    assert visible_text("<p>a <math><mi>x</mi><annotation>no</annotation></math> <svg><title>no</title><text>b</text></svg>") == "a x b"
    assert visible_text("<select><option>one<option>two</select> <textarea>three</textarea>") == "one two three"


def test_html_keeps_all_table_text():
    assert visible_text("<table><tr><form><td>a</td><td>b</td></form></tr></table>") == "a  b"
    assert visible_text("<table><td>a</td><td>b</td></table>") == "a  b"
    assert visible_text("<table><tr><td>a</td></tr><td>b</td><tr><td>c</table>") == "a\nb\nc"
    assert visible_text("<table><tr><div>x</div><td>a</td></tr></table>") == "x\na"
    assert visible_text("<table><tr><table><tr><td>in</td></tr></table><td>a</td></tr></table>").split() == ["in", "a"]
    assert visible_text("<table><b><td>a</td></b></table><pre><td>c</td></pre>").split() == ["a", "c"]


def test_html_survives_odd_markup():
    assert visible_text("a<![foo bar]>b") == "ab"
    assert visible_text(f"<ol start={'9' * 5000}><li>a</ol>") == "1. a"
    rnd = random.Random(8)
    pieces = ["<", ">", "<!", "<![", "]]>", "</", "<td rowspan=3>", "<tr>", "<table>", "<li>", "<ol start=-1>", "x", " ", "<p",
              "</table>", "<!--", "-->", "&#", "&amp", "<![CDATA[", "<?", '"', "<ul>", "</li>", "<td colspan=99999999999>"]
    for _ in range(3000):
        assert isinstance(visible_text("".join(rnd.choice(pieces) for _ in range(rnd.randrange(40)))), str)


def test_html_cells_that_span_rows_keep_the_columns():
    page = "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>"
    assert visible_text(page).split("\n") == ["a  b", "   c", "d  e"]
    nested = "<ul><li><table><tr><td>a<li>b</li><td>c</table></ul>"
    assert visible_text(nested).split("\n")[0].split() == ["-", "a", "c"]
