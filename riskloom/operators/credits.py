"""How earlier credits went: settled instalments, status changes, and what was known at each decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.rollups import installment_lateness


def delinquency_roll_rates(bureau_balance: DataFrame) -> DataFrame:
    """How often credits move from one payment status to another within a month.

    Only directly following months count, so a gap in the reports starts no
    move. Copies of a credit's month count once. ``share`` is relative to all
    moves from the same status.
    """
    # Dealt by credit once: removing copies and looking at the next month both keep that partitioning.
    months = (bureau_balance.select("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS").repartition("SK_ID_BUREAU")
              .dropDuplicates(["SK_ID_BUREAU", "MONTHS_BALANCE"]))
    following = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    moves = (months.select(F.col("STATUS").alias("from_status"), F.lead("STATUS").over(following).alias("to_status"),
                           (F.lead("MONTHS_BALANCE").over(following) - F.col("MONTHS_BALANCE")).alias("gap"))
             .where("gap = 1").groupBy("from_status", "to_status").agg(F.count("*").alias("transitions")))
    # One row per pair of statuses.
    return moves.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_status")))


def settled_instalments(installments: DataFrame) -> DataFrame:
    """One row per instalment of a credit, with part payments taken together.

    Repeated rows count once. A payment without an instalment number is an
    instalment of its own. Missing amounts count as 0, missing days as not late.
    """
    own = F.when(F.col("NUM_INSTALMENT_NUMBER").isNull(), F.struct(*installments.columns)).alias("own")
    return (installments.distinct().groupBy("SK_ID_PREV", "NUM_INSTALMENT_NUMBER", own)
            .agg(F.coalesce(F.max("AMT_INSTALMENT"), F.lit(0.0)).alias("due"),
                 F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("paid"),
                 F.coalesce(F.max("DAYS_ENTRY_PAYMENT") > F.max("DAYS_INSTALMENT"), F.lit(False)).alias("late")))


def previous_credit_outcomes(previous: DataFrame, installments: DataFrame, card: DataFrame, pos: DataFrame) -> DataFrame:
    """What became of every approved earlier credit: due, paid, short, late, and the worst days past due."""
    settled = settled_instalments(installments).groupBy("SK_ID_PREV").agg(
        F.count("*").alias("instalments"), F.round(F.sum("due"), 2).alias("amount_due"),
        F.round(F.sum("paid"), 2).alias("amount_paid"),
        F.round(F.sum(F.greatest(F.col("due") - F.col("paid"), F.lit(0.0))), 2).alias("shortfall"),
        F.count_if("late").alias("late_instalments"))
    overdue = pos.select("SK_ID_PREV", "SK_DPD").unionByName(card.select("SK_ID_PREV", "SK_DPD")).groupBy(
        "SK_ID_PREV").agg(F.max("SK_DPD").cast("int").alias("max_dpd"))
    return (previous.where("NAME_CONTRACT_STATUS = 'Approved'").select("SK_ID_PREV", "SK_ID_CURR")
            .join(settled, "SK_ID_PREV", "left").join(overdue, "SK_ID_PREV", "left")
            .na.fill(0, [c for c in settled.columns if c != "SK_ID_PREV"]))


def history_at_earlier_decisions(previous: DataFrame, installments: DataFrame, bureau: DataFrame) -> DataFrame:
    """What was known about an applicant before the day of each earlier decision.

    Events are first counted per applicant and day, so an applicant with very
    many rows has no more than one row a day when the running totals are
    formed. Events without a day are never known; a decision without a day
    has no counts.
    """
    counts = ["earlier_applications", "earlier_refusals", "payments", "late_payments", "bureau_credits"]

    def daily(events: DataFrame, day: str, **sums: Column) -> DataFrame:
        none = {c: F.lit(0) for c in counts}
        return events.where(F.col(day).isNotNull()).select(
            "SK_ID_CURR", F.col(day).cast("double").alias("day"), *[v.cast("long").alias(c) for c, v in (none | sums).items()])

    refused = F.coalesce(F.col("NAME_CONTRACT_STATUS") == "Refused", F.lit(False))
    credits = bureau.groupBy("SK_ID_CURR", "SK_ID_BUREAU").agg(F.min("DAYS_CREDIT").alias("DAYS_CREDIT"))
    events = (daily(previous, "DAYS_DECISION", earlier_applications=F.lit(1), earlier_refusals=refused)
              .unionByName(daily(installment_lateness(installments), "DAYS_ENTRY_PAYMENT",
                                 payments=F.lit(1), late_payments=F.col("paid_late")))
              .unionByName(daily(credits, "DAYS_CREDIT", bureau_credits=F.lit(1))))
    before = Window.partitionBy("SK_ID_CURR").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = events.groupBy("SK_ID_CURR", "day").agg(*[F.sum(c).alias(c) for c in counts]).select(
        "SK_ID_CURR", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in counts])
    decisions = previous.select("SK_ID_PREV", "SK_ID_CURR", "NAME_CONTRACT_STATUS", F.col("DAYS_DECISION").cast("double").alias("day"))
    return decisions.join(known, ["SK_ID_CURR", "day"], "left").select(
        "SK_ID_PREV", "SK_ID_CURR", "NAME_CONTRACT_STATUS", *counts[:4],
        F.try_divide("late_payments", "payments").alias("late_share"), "bureau_credits")
