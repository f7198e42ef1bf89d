"""Past-due figures per credit while monthly statuses and their corrections arrive in any order.

The stream's state keeps the set of messages of each credit, two per month at
most. A set ignores repeats and order, and for every month the message with the
highest version counts, so a late provisional status changes nothing. After each
batch the figures of the credits it touched are written anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.rollups import PAST_DUE_STATUSES
from riskloom.streaming.rollups import latest_state, read_stream, write_batch

MESSAGE = "SK_ID_BUREAU bigint, MONTHS_BALANCE int, version int, STATUS string"


def status_figures(credits: DataFrame) -> DataFrame:
    """Months, months past due, their share and corrected months, from each credit's set of ``messages``.

    In order of month and version the last message of a month counts. Each
    credit is worked out in its own row, so its messages are not shuffled.
    """
    def counts(message: Column, at: Column) -> Column:
        following = F.get("sent", at + 1)
        return following.isNull() | ~following["MONTHS_BALANCE"].eqNullSafe(message["MONTHS_BALANCE"])

    months = credits.select("SK_ID_BUREAU", F.sort_array("messages").alias("sent")).select(
        "SK_ID_BUREAU", F.filter("sent", counts).alias("months"))
    late = F.size(F.filter("months", lambda m: m["STATUS"].isin(*PAST_DUE_STATUSES))).cast("long")
    every = F.size("months").cast("long")
    return months.select(
        "SK_ID_BUREAU", every.alias("bb_months_count"), late.alias("bb_dpd_months"), (late / every).alias("bb_dpd_rate"),
        F.size(F.filter("months", lambda m: m["version"] > 1)).cast("long").alias("corrected_months"))


def follow_corrections(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
                       parts: int | None = None) -> None:
    """Process the messages that have arrived in ``source`` since the last call with the same ``out``.

    Credits are dealt into ``parts`` (the session's shuffle partitions if not
    given), so that a task holds only its credits' messages, however many
    arrive at once. The first call fixes that number for the later ones.
    """
    messages = (read_stream(spark, source, MESSAGE, files_per_batch).repartition("SK_ID_BUREAU").groupBy("SK_ID_BUREAU")
                .agg(F.collect_set(F.struct("MONTHS_BALANCE", "version", "STATUS")).alias("messages")))
    writer = (messages.writeStream.outputMode("update").option("checkpointLocation", f"{out}/progress")
              .foreachBatch(lambda rows, batch_id: write_batch(status_figures(rows), batch_id, f"{out}/figures"))
              .trigger(availableNow=True))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts or usual))
    try:
        # A stream takes over the session's settings when it starts.
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    query.awaitTermination()


def corrected_figures(spark: SparkSession, out: str) -> DataFrame:
    """The present figures of every credit."""
    return latest_state(spark, f"{out}/figures", ["SK_ID_BUREAU"])
