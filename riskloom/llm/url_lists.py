"""Judge every web capture by the domain lists as they stood when it was fetched.

Dated list entries become validity intervals, and an as-of join finds, for each
capture, the entries of its host and parent domains that were active at fetch
time. The most specific one decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOST = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)"


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without user, port or final dot; null if it has none."""
    return F.nullif(F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.$", ""), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """One row per domain and period: domain, verdict, since and until (exclusive; null if still valid).

    Entries are (domain, verdict, listed_at); a later entry of a domain ends
    the earlier one. Of entries with the same time the smallest verdict counts.
    Entries without a domain or a time say nothing and are left out.
    """
    dated = entries.where("domain IS NOT NULL AND listed_at IS NOT NULL").groupBy(
        F.regexp_replace(F.lower("domain"), r"^\.|\.$", "").alias("domain"), F.col("listed_at").alias("since")).agg(
        F.min("verdict").alias("verdict"))
    return dated.withColumn("until", F.lead("since").over(Window.partitionBy("domain").orderBy("since")))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The verdict on every capture: page_id, url, fetched_at, host, domain, verdict, since.

    ``domain``, ``verdict`` and ``since`` belong to the most specific entry for
    the host or a parent domain that was valid at ``fetched_at``; they are null
    when there is none, when the URL has no host or when the time is null.
    Every capture gives one row, repeated ones too; empty tables are fine and
    other columns are ignored. A verdict depends on host and time alone, so it is
    found once for both. They meet the list by an equality of domains,
    so a popular host is spread by adaptive execution, and a capture has only as
    many candidates as its host has labels.
    """
    labels = F.split("host", r"\.")
    rows = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = rows.where("host IS NOT NULL AND fetched_at IS NOT NULL").select("host", "fetched_at").distinct().select(
        "*", F.explode(parents).alias("domain"))
    valid = validity_intervals(entries)
    found = asked.join(valid, "domain").where("since <= fetched_at AND (until IS NULL OR fetched_at < until)").groupBy(
        "host", "fetched_at").agg(F.max_by(F.struct("domain", "verdict", "since"), F.length("domain")).alias("entry"))
    return rows.join(found, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host", "entry.domain", "entry.verdict", "entry.since")
