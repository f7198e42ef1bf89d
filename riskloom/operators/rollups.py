"""History rollups: one row per credit or per applicant from the child tables.

Every rollup is a ``groupBy().agg()`` of counts, conditional counts, sums,
means and maxima, all of which Spark aggregates partially before the shuffle.
A key that owns a large share of a table (a pooled account) therefore sends
one partial row per input partition, not its rows, across the network. The
one exact distinct count is written as two aggregations, first by
(applicant, credit) and then by applicant, so that it too stays partial.

"Share" columns are means of a 0/1 indicator over all rows of the group, a
NULL condition counting as 0; other means and sums skip NULLs. Rollups that
feed the Silver layer replace every NULL result with 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import safe_ratio

# bureau_balance STATUS texts that mean days past due (bands 1 to 5); '0', 'C' and 'X' do not.
PAST_DUE_STATUSES = ("1", "2", "3", "4", "5")

BUREAU_BALANCE_ROLLUP_COLUMNS = ("bb_months_count", "bb_dpd_months", "bb_dpd_rate")
BUREAU_ROLLUP_COLUMNS = (
    "bureau_total_loans", "bureau_active_count", "bureau_avg_credit_age_years", "bureau_total_credit",
    "bureau_total_debt", "bureau_avg_bb_dpd_rate", "bureau_total_bb_dpd_months",
)
INSTALLMENT_ROLLUP_COLUMNS = (
    "inst_total_payments", "inst_avg_days_late", "inst_pct_late", "inst_count_late", "inst_avg_underpay",
)
CARD_ROLLUP_COLUMNS = ("card_avg_utilization", "card_max_utilization", "card_avg_balance", "card_avg_payment_ratio")
PREVIOUS_ROLLUP_COLUMNS = (
    "prev_app_count", "prev_approved_count", "prev_refused_count", "prev_app_rejection_rate", "prev_avg_credit",
)
POS_ROLLUP_COLUMNS = ("pos_count_months", "pos_pct_dpd", "pos_max_dpd", "pos_loan_count")

HISTORY_COLUMNS = (BUREAU_ROLLUP_COLUMNS + INSTALLMENT_ROLLUP_COLUMNS + PREVIOUS_ROLLUP_COLUMNS
                   + CARD_ROLLUP_COLUMNS + POS_ROLLUP_COLUMNS)


def _share(count_col, total_col):
    return count_col.cast("double") / total_col.cast("double")


def bureau_balance_rollup(bureau_balance: DataFrame) -> DataFrame:
    """Per bureau credit: months reported, months past due and their share.

    Rows whose ``STATUS`` is exactly one of the past-due texts count as past
    due; every other status stays in the denominator. Repeated rows count
    each time.
    """
    return (
        bureau_balance.groupBy("SK_ID_BUREAU")
        .agg(F.count(F.lit(1)).alias("bb_months_count"),
             F.count_if(F.col("STATUS").isin(*PAST_DUE_STATUSES)).alias("bb_dpd_months"))
        .withColumn("bb_dpd_rate", _share(F.col("bb_dpd_months"), F.col("bb_months_count")))
    )


def attach_rollup(parent: DataFrame, rollup: DataFrame, key: str | list[str]) -> DataFrame:
    """Left equi-join of a rollup onto its parent rows; misses stay NULL.

    The rollup has one row per key, so the join never multiplies parent rows.
    No broadcast hint is given: rollups grow with the data, and adaptive
    execution broadcasts only when the measured size allows it.
    """
    return parent.join(rollup, key, "left")


def bureau_rollup(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Per applicant: seven features of external bureau credits.

    Each bureau row first gets its credit's past-due months and rate; the
    rate is then averaged over the credits that have one (a mean of rates).
    """
    loans = attach_rollup(
        bureau.select("SK_ID_CURR", "SK_ID_BUREAU", "CREDIT_ACTIVE", "DAYS_CREDIT",
                      "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT"),
        bureau_balance_rollup(bureau_balance).select("SK_ID_BUREAU", "bb_dpd_rate", "bb_dpd_months"),
        "SK_ID_BUREAU",
    )
    return (
        loans.groupBy("SK_ID_CURR")
        .agg(F.count(F.lit(1)).alias("bureau_total_loans"),
             F.count_if(F.col("CREDIT_ACTIVE") == F.lit("Active")).alias("bureau_active_count"),
             F.avg(F.col("DAYS_CREDIT").cast("double") / F.lit(-365.0)).alias("bureau_avg_credit_age_years"),
             F.sum("AMT_CREDIT_SUM").alias("bureau_total_credit"),
             F.sum("AMT_CREDIT_SUM_DEBT").alias("bureau_total_debt"),
             F.avg("bb_dpd_rate").alias("bureau_avg_bb_dpd_rate"),
             F.sum("bb_dpd_months").alias("bureau_total_bb_dpd_months"))
        .na.fill(0, list(BUREAU_ROLLUP_COLUMNS))
    )


def installment_lateness(installments: DataFrame) -> DataFrame:
    """Per instalment row: signed days late, a late flag and the underpayment.

    A missing payment day gives NULL lateness and counts as not late; a
    missing amount counts as fully paid. Each row is judged alone.
    """
    days_late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    return installments.withColumns({
        "days_late": days_late,
        "paid_late": (days_late > 0).eqNullSafe(F.lit(True)).cast("int"),
        "amt_underpay": F.greatest(F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT"), F.lit(0.0)),
    })


def installment_rollup(installments: DataFrame) -> DataFrame:
    """Per applicant: payment count, mean lateness, share and count late, mean underpayment."""
    rows = installment_lateness(installments.select(
        "SK_ID_CURR", "DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT", "AMT_INSTALMENT", "AMT_PAYMENT"))
    return (
        rows.groupBy("SK_ID_CURR")
        .agg(F.count(F.lit(1)).alias("inst_total_payments"),
             F.avg("days_late").alias("inst_avg_days_late"),
             F.avg("paid_late").alias("inst_pct_late"),
             F.sum("paid_late").cast("long").alias("inst_count_late"),
             F.avg("amt_underpay").alias("inst_avg_underpay"))
        .na.fill(0, list(INSTALLMENT_ROLLUP_COLUMNS))
    )


def card_utilization(card: DataFrame) -> DataFrame:
    """Per monthly card statement: balance over limit, not clipped."""
    return card.withColumn("utilization", safe_ratio("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"))


def card_rollup(card: DataFrame) -> DataFrame:
    """Per applicant: mean and peak utilisation, mean balance, mean payment-to-minimum ratio.

    Months with a zero limit have no utilisation and drop out of its mean.
    """
    rows = card_utilization(card.select(
        "SK_ID_CURR", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_PAYMENT_CURRENT", "AMT_INST_MIN_REGULARITY"))
    return (
        rows.groupBy("SK_ID_CURR")
        .agg(F.avg("utilization").alias("card_avg_utilization"),
             F.max("utilization").alias("card_max_utilization"),
             F.avg("AMT_BALANCE").alias("card_avg_balance"),
             F.avg(safe_ratio("AMT_PAYMENT_CURRENT", "AMT_INST_MIN_REGULARITY")).alias("card_avg_payment_ratio"))
        .na.fill(0, list(CARD_ROLLUP_COLUMNS))
    )


def previous_application_rollup(previous: DataFrame) -> DataFrame:
    """Per applicant: earlier applications, approvals, refusals, refusal share, mean credit."""
    return (
        previous.groupBy("SK_ID_CURR")
        .agg(F.count(F.lit(1)).alias("prev_app_count"),
             F.count_if(F.col("NAME_CONTRACT_STATUS") == F.lit("Approved")).alias("prev_approved_count"),
             F.count_if(F.col("NAME_CONTRACT_STATUS") == F.lit("Refused")).alias("prev_refused_count"),
             F.avg("AMT_CREDIT").alias("prev_avg_credit"))
        .withColumn("prev_app_rejection_rate", _share(F.col("prev_refused_count"), F.col("prev_app_count")))
        .select("SK_ID_CURR", *PREVIOUS_ROLLUP_COLUMNS)
        .na.fill(0, list(PREVIOUS_ROLLUP_COLUMNS))
    )


def pos_credit_rollup(pos: DataFrame) -> DataFrame:
    """Per (applicant, credit): months, months past due and the largest days past due.

    The first, mergeable level of ``pos_rollup``; it is also the state the
    streaming version keeps.
    """
    return (
        pos.groupBy("SK_ID_CURR", "SK_ID_PREV")
        .agg(F.count(F.lit(1)).alias("months"),
             F.count_if(F.col("SK_DPD") > 0).alias("dpd_months"),
             F.max("SK_DPD").alias("max_dpd"))
    )


def pos_rollup_from_credits(credits: DataFrame) -> DataFrame:
    """Second level of ``pos_rollup``: combine per-credit rows into per-applicant features."""
    return (
        credits.groupBy("SK_ID_CURR")
        .agg(F.sum("months").alias("pos_count_months"),
             F.sum("dpd_months").alias("dpd_months"),
             F.max("max_dpd").alias("pos_max_dpd"),
             F.count("SK_ID_PREV").alias("pos_loan_count"))
        .withColumn("pos_pct_dpd", _share(F.col("dpd_months"), F.col("pos_count_months")))
        .select("SK_ID_CURR", *POS_ROLLUP_COLUMNS)
        .na.fill(0, list(POS_ROLLUP_COLUMNS))
    )


def pos_rollup(pos: DataFrame) -> DataFrame:
    """Per applicant: months, share and maximum of days past due, exact distinct credits.

    A NULL days-past-due counts as not past due. The distinct count is exact.
    """
    return pos_rollup_from_credits(pos_credit_rollup(pos.select("SK_ID_CURR", "SK_ID_PREV", "SK_DPD")))


def approx_pos_loan_count(pos: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per applicant: an estimate of the distinct credits, from a mergeable HLL sketch.

    Spark's DataSketches HLL keeps a small set as a list of hashed coupons,
    which is exact in practice, and switches to 2^lg_config_k registers only
    for large sets (relative error about 1.04/√(2^lg_config_k), 1.6% at 12).
    Sketches merge in the partial aggregation, so a pooled account with a
    large share of the rows costs no more than any other key, and no exact
    distinct count (no second shuffle by credit) is needed.
    """
    return (
        pos.groupBy("SK_ID_CURR")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("SK_ID_PREV", lg_config_k)).alias("approx_loan_count"))
    )
