"""Verdicts on captures against a plain search, also where the captures come from a shuffle."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from riskloom.llm.url_lists import judge_captures

DAY = datetime.datetime(2024, 1, 1)


def plain_verdict(host, day, entries):
    """The latest entry up to the day of the longest listed name that the host ends with."""
    known = {}
    for domain, verdict, listed in sorted(entries, key=lambda e: (e[2], e[1]), reverse=True):
        if listed <= day and (host == domain or host.endswith("." + domain)):
            known.setdefault(domain, []).append((listed, verdict))
    if not known:
        return None
    latest = known[max(known, key=len)]
    return min(v for at, v in latest if at == max(a for a, _ in latest))


def test_captures_from_a_shuffle_equal_plain_search(spark):
    """Invented hosts and lists."""
    rnd = random.Random(4)
    domains = ["a.com", "b.a.com", "c.org", "com", "x.b.a.com"]
    entries = [(rnd.choice(domains), rnd.choice(["block", "allow"]), rnd.randrange(100)) for _ in range(40)]
    hosts = ["a.com", "b.a.com", "x.b.a.com", "y.x.b.a.com", "c.org", "d.net", "ba.com"]
    captures = [(i, rnd.choice(hosts), rnd.randrange(100)) for i in range(2000)]
    listed = spark.createDataFrame([(d, v, DAY + datetime.timedelta(n)) for d, v, n in entries],
                                   "domain string, verdict string, listed_at timestamp")
    fetched = spark.createDataFrame([(i, f"http://{h}/p", DAY + datetime.timedelta(n)) for i, h, n in captures],
                                    "page_id long, url string, at timestamp")
    shuffled = fetched.repartition(16).groupBy("page_id").agg(F.first("url").alias("url"), F.first("at").alias("fetched_at"))
    got = {r.page_id: r.verdict for r in judge_captures(shuffled, listed).collect()}
    assert got == {i: plain_verdict(h, n, entries) for i, h, n in captures}


def test_odd_captures(spark):
    rows = [(1, None, DAY), (1, None, DAY), (2, "http://a.com", None), (3, "no address", DAY)]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([(None, "block", DAY), ("a.com", "block", None)], "domain string, verdict string, listed_at timestamp")
    assert [r.verdict for r in judge_captures(captures, entries).collect()] == [None] * 4
