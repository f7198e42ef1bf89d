"""Evaluation of labelled scores: ranking metrics, curves, confusion counts, sweeps.

Input is a long table of scores with grouping columns (for example
``model``, or ``model`` and ``fold``), a 0/1 label and a score. An applicant
is predicted to default when ``score >= threshold``. Rows with a NULL label
or score are left out.

Exact ranking metrics (ROC-AUC, average precision, the curves) need, for
each distinct score, the number of positives and negatives scored at or above
it. A window over one group would put all of a model's rows into one task, so
the running sums are built in three bounded steps instead:

1. count positives and negatives per (group, distinct score), a partial
   aggregation that also absorbs any heavily repeated score;
2. range-partition those counts by (group, score descending) into buckets,
   pin the bucket assignment with a reliable checkpoint, and total each
   bucket; the totals table has at most (buckets + groups) rows, so its
   prefix sums and the broadcast of those offsets are bounded;
3. run the within-bucket running sums, each bucket in its own task.

Threshold sweeps avoid any join with the threshold grid: one aggregation
counts, per group, the positives and negatives at or above every threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import reliable_checkpoint

SWEEP_GRID = tuple(i / 100 for i in range(10, 90, 5))       # 0.10 .. 0.85, 16 values
KPI_GRID = tuple(i / 100 for i in range(10, 100, 5))        # 0.10 .. 0.95, 18 values
MIN_APPROVAL = 0.70
MAX_DEFAULT_RATE = 0.07


def _by(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def _clean(scores: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    return (scores.select(*by, F.col(label).cast("int").alias("_label"), F.col(score).cast("double").alias("_score"))
            .where(F.col("_label").isNotNull() & F.col("_score").isNotNull() & ~F.isnan("_score")))


def _ratio(num: Column, den: Column, empty=None) -> Column:
    """num / den as double; ``empty`` (default NULL) when den is 0."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    return value if empty is None else F.coalesce(value, F.lit(float(empty)))


def score_counts(scores: DataFrame, by=None, label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per group and distinct score."""
    keys = _by(by)
    return (_clean(scores, keys, label, score)
            .groupBy(*keys, "_score")
            .agg(F.count_if(F.col("_label") == 1).alias("pos"), F.count_if(F.col("_label") == 0).alias("neg")))


def cumulative_counts(scores: DataFrame, by=None, label: str = "label", score: str = "score",
                      buckets: int | None = None) -> DataFrame:
    """Per group and distinct score: counts at the score and at or above it, plus class totals.

    Columns: the group columns, ``threshold``, ``pos``, ``neg``, ``tp`` and
    ``fp`` (positives and negatives with score >= threshold), ``P`` and ``N``.
    """
    keys = _by(by)
    spark = scores.sparkSession
    n = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    counts = score_counts(scores, keys, label, score)
    ranged = reliable_checkpoint(
        counts.repartitionByRange(n, *[F.col(k).asc() for k in keys], F.col("_score").desc())
        .withColumn("_bucket", F.spark_partition_id()))
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    totals = (ranged.groupBy(*keys, "_bucket")
              .agg(F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"))
              .withColumns({
                  "_opos": F.coalesce(F.sum("_bpos").over(group.orderBy("_bucket").rowsBetween(
                      Window.unboundedPreceding, -1)), F.lit(0)),
                  "_oneg": F.coalesce(F.sum("_bneg").over(group.orderBy("_bucket").rowsBetween(
                      Window.unboundedPreceding, -1)), F.lit(0)),
                  "P": F.sum("_bpos").over(group),
                  "N": F.sum("_bneg").over(group),
              })
              .drop("_bpos", "_bneg"))
    # The totals table has at most (buckets + groups) rows: a bounded broadcast.
    within = Window.partitionBy(*keys, "_bucket").orderBy(F.col("_score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(F.broadcast(totals), [*keys, "_bucket"])
            .select(*keys, F.col("_score").alias("threshold"), "pos", "neg",
                    (F.col("_opos") + F.sum("pos").over(within)).alias("tp"),
                    (F.col("_oneg") + F.sum("neg").over(within)).alias("fp"),
                    "P", "N"))


def roc_auc(scores: DataFrame, by=None, label: str = "label", score: str = "score") -> DataFrame:
    """Area under the ROC curve per group; a tied (positive, negative) pair counts one half.

    NULL when a group has no positives or no negatives.
    """
    keys = _by(by)
    cum = cumulative_counts(scores, keys, label, score)
    wins = F.col("pos").cast("double") * (F.col("N") - F.col("fp") + 0.5 * F.col("neg"))
    return (cum.groupBy(*keys)
            .agg(F.sum(wins).alias("_w"), F.first("P").alias("P"), F.first("N").alias("N"))
            .select(*keys, _ratio(F.col("_w"), F.col("P").cast("double") * F.col("N")).alias("roc_auc")))


def average_precision(scores: DataFrame, by=None, label: str = "label", score: str = "score") -> DataFrame:
    """Step-wise area under the precision-recall curve: Σ (R_i − R_{i−1})·P_i over distinct scores.

    Not the trapezoidal area. NULL for a group without positives.
    """
    keys = _by(by)
    cum = cumulative_counts(scores, keys, label, score)
    step = F.col("pos").cast("double") * F.col("tp") / (F.col("tp") + F.col("fp"))
    return (cum.groupBy(*keys)
            .agg(F.sum(step).alias("_s"), F.first("P").alias("P"))
            .select(*keys, _ratio(F.col("_s"), F.col("P")).alias("average_precision")))


def roc_curve(scores: DataFrame, by=None, label: str = "label", score: str = "score") -> DataFrame:
    """Every point (threshold, fpr, tpr) of each group's ROC curve; collinear points kept."""
    keys = _by(by)
    return cumulative_counts(scores, keys, label, score).select(
        *keys, "threshold", _ratio(F.col("fp"), F.col("N")).alias("fpr"), _ratio(F.col("tp"), F.col("P")).alias("tpr"))


def pr_curve(scores: DataFrame, by=None, label: str = "label", score: str = "score") -> DataFrame:
    """Every point (threshold, precision, recall) of each group's PR curve, with the base rate."""
    keys = _by(by)
    return cumulative_counts(scores, keys, label, score).select(
        *keys, "threshold",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("P")).alias("recall"),
        _ratio(F.col("P"), F.col("P") + F.col("N")).alias("baseline"))


def auc_from_bins(counts: DataFrame, by=None, bin_col: str = "bin") -> DataFrame:
    """ROC-AUC per group from (group, ordered bin, pos, neg) counts; a bin's pairs count as ties.

    The counts table has at most (groups × bins) rows, so the running sum
    over bins runs on a bounded table.
    """
    keys = _by(by)
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    below = F.coalesce(F.sum("neg").over(group.orderBy(bin_col).rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0))
    return (counts.withColumns({"_below": below, "P": F.sum("pos").over(group), "N": F.sum("neg").over(group)})
            .groupBy(*keys)
            .agg(F.sum(F.col("pos").cast("double") * (F.col("_below") + 0.5 * F.col("neg"))).alias("_w"),
                 F.first("P").alias("P"), F.first("N").alias("N"))
            .select(*keys, _ratio(F.col("_w"), F.col("P").cast("double") * F.col("N")).alias("roc_auc")))


def binned_roc_auc(scores: DataFrame, by=None, label: str = "label", score: str = "score",
                   bins: int = 1000) -> DataFrame:
    """ROC-AUC after grouping scores into at most ``bins`` bins of about equally many rows.

    The edges are approximate quantiles of each group's scores, so narrow or
    lopsided score ranges are told apart too; scores that share a bin count as
    ties. Only at most ``bins`` rows per group are shuffled by partition.
    """
    keys = _by(by)
    clean = _clean(scores, keys, label, score).withColumn("_all", F.lit(0))
    quantiles = [i / bins for i in range(1, bins)]
    edges = clean.groupBy(*keys, "_all").agg(F.percentile_approx("_score", quantiles, 20 * bins).alias("_edges"))
    # Binary search for the number of edges up to the score; places past the last edge read as NULL.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(bins.bit_length()))])
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("_edges", at + step - 1) <= F.col("_score"), at + step).otherwise(at))
    binned = (clean.join(edges, [*keys, "_all"]).withColumn("_bin", place)
              .groupBy(*keys, "_bin")
              .agg(F.count_if(F.col("_label") == 1).alias("pos"), F.count_if(F.col("_label") == 0).alias("neg")))
    return auc_from_bins(binned, keys, "_bin")


def threshold_counts(scores: DataFrame, thresholds: Sequence[float], by=None, label: str = "label",
                     score: str = "score") -> DataFrame:
    """Confusion counts per group and threshold, from one aggregation over the scores.

    Columns: group columns, ``threshold``, ``tn``, ``fp``, ``fn``, ``tp``, ``rows``.
    """
    keys = _by(by)
    df = _clean(scores, keys, label, score)
    positive, negative = F.col("_label") == 1, F.col("_label") == 0
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(positive).alias("P"), F.count_if(negative).alias("N")]
    for i, t in enumerate(thresholds):
        at_or_above = F.col("_score") >= F.lit(float(t))
        aggs.append(F.count_if(positive & at_or_above).alias(f"_tp{i}"))
        aggs.append(F.count_if(negative & at_or_above).alias(f"_fp{i}"))
    wide = df.groupBy(*keys).agg(*aggs)
    points = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_tp{i}").alias("tp"),
                                F.col(f"_fp{i}").alias("fp")) for i, t in enumerate(thresholds)])
    return (wide.select(*keys, "rows", "P", "N", F.explode(points).alias("_p"))
            .select(*keys, "_p.threshold",
                    (F.col("N") - F.col("_p.fp")).alias("tn"), F.col("_p.fp").alias("fp"),
                    (F.col("P") - F.col("_p.tp")).alias("fn"), F.col("_p.tp").alias("tp"), "rows"))


def confusion_counts(scores: DataFrame, threshold: float = 0.5, by=None, label: str = "label",
                     score: str = "score") -> DataFrame:
    """tn, fp, fn, tp per group at one threshold."""
    keys = _by(by)
    return threshold_counts(scores, [threshold], keys, label, score).select(*keys, "tn", "fp", "fn", "tp")


def classification_report(scores: DataFrame, threshold: float = 0.5, by=None, label: str = "label",
                          score: str = "score") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means.

    Five rows per group (``row_label`` '0', '1', 'accuracy', 'macro avg',
    'weighted avg'); an empty denominator gives 0.
    """
    keys = _by(by)
    cc = confusion_counts(scores, threshold, keys, label, score)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))

    def f1(p, r):
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    p0, r0 = _ratio(tn, tn + fn, 0), _ratio(tn, tn + fp, 0)
    p1, r1 = _ratio(tp, tp + fp, 0), _ratio(tp, tp + fn, 0)
    s0, s1 = tn + fp, tp + fn
    rows = tn + fp + fn + tp
    stats = cc.select(*keys, p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"),
                      p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"),
                      s0.alias("s0"), s1.alias("s1"), rows.alias("n"), _ratio(tn + tp, rows, 0).alias("acc"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("long").alias("support"))

    c = F.col

    def w(a, b):
        return _ratio(c(a) * c("s0") + c(b) * c("s1"), c("n"), 0)

    entries = F.array(
        row("0", c("p0"), c("r0"), c("f0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1"), c("s1")),
        row("accuracy", F.lit(None), F.lit(None), c("acc"), c("n")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, c("n")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), c("n")),
    )
    return stats.select(*keys, F.explode(entries).alias("_r")).select(*keys, "_r.*")


def threshold_sweep(scores: DataFrame, thresholds: Sequence[float] = SWEEP_GRID, by=None, label: str = "label",
                    score: str = "score", digits: int = 3) -> DataFrame:
    """Recall, precision and approval rate per group and threshold, rounded."""
    keys = _by(by)
    tc = threshold_counts(scores, thresholds, keys, label, score)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return tc.select(*keys, "threshold",
                     F.round(_ratio(tp, tp + fn, 0), digits).alias("recall"),
                     F.round(_ratio(tp, tp + fp, 0), digits).alias("precision"),
                     F.round(_ratio(tn + fn, F.col("rows"), 0), digits).alias("approval_rate"))


def kpi_sweep(scores: DataFrame, thresholds: Sequence[float] = KPI_GRID, by=None, label: str = "label",
              score: str = "score", min_approval: float = MIN_APPROVAL, max_default: float = MAX_DEFAULT_RATE,
              digits: int = 4) -> DataFrame:
    """Business view of each threshold: approval, default rate among the approved, miss rate, pass flag.

    ``passes`` is judged on the unrounded rates: approval at least
    ``min_approval`` and default rate among the approved at most ``max_default``.
    """
    keys = _by(by)
    tc = threshold_counts(scores, thresholds, keys, label, score)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    approval = _ratio(tn + fn, F.col("rows"), 0)
    default_rate = _ratio(fn, tn + fn, 0)
    return tc.select(*keys, "threshold",
                     F.round(_ratio(tp, tp + fn, 0), digits).alias("recall"),
                     F.round(_ratio(tp, tp + fp, 0), digits).alias("precision"),
                     F.round(approval, digits).alias("approval_rate"),
                     F.round(default_rate, digits).alias("default_rate"),
                     F.round(_ratio(fn, tp + fn, 0), digits).alias("miss_rate"),
                     ((approval >= min_approval) & (default_rate <= max_default)).alias("passes"))


def select_threshold(sweep: DataFrame, by=None) -> DataFrame:
    """Per group, the passing threshold under each policy.

    'approval' takes the largest (most lenient) passing threshold, 'risk' the
    smallest. A group with no passing threshold has no rows.
    """
    keys = _by(by)
    picked = F.struct("threshold", "approval_rate", "default_rate")
    chosen = (sweep.where(F.col("passes"))
              .groupBy(*keys)
              .agg(F.max_by(picked, F.col("threshold")).alias("approval"),
                   F.min_by(picked, F.col("threshold")).alias("risk")))
    both = F.array(F.struct(F.lit("approval").alias("policy"), F.col("approval").alias("row")),
                   F.struct(F.lit("risk").alias("policy"), F.col("risk").alias("row")))
    return (chosen.select(*keys, F.explode(both).alias("_c"))
            .select(*keys, "_c.policy", "_c.row.threshold", "_c.row.approval_rate", "_c.row.default_rate"))


def model_leaderboard(scores: DataFrame, by="model", label: str = "label", score: str = "score",
                      digits: int = 4) -> DataFrame:
    """ROC-AUC and average precision per model, ranked by unrounded ROC-AUC (ties by name)."""
    keys = _by(by)
    metrics = roc_auc(scores, keys, label, score).join(average_precision(scores, keys, label, score), keys)
    # One row per model: the ranking window is over a bounded table.
    order = Window.orderBy(F.col("roc_auc").desc_nulls_last(), *[F.col(k).asc() for k in keys])
    return metrics.select(*keys, F.round("roc_auc", digits).alias("roc_auc"),
                          F.round("average_precision", digits).alias("pr_auc"),
                          F.row_number().over(order).cast("int").alias("rank"))


def calibration_table(scores: DataFrame, by=None, label: str = "label", score: str = "score",
                      bins: int = 10) -> DataFrame:
    """Per group and score bin: rows, mean score and observed positive rate.

    Bins are approximate quantiles of each group's scores (edges from one
    sketch pass, a bounded table of groups × bins), so every bin holds about
    the same number of rows; ties at an edge fall into the lower bin.
    """
    keys = _by(by)
    groups = keys or ["_all"]
    df = _clean(scores, keys, label, score).withColumn("_all", F.lit(0))
    edges = df.groupBy(*groups).agg(F.percentile_approx("_score", [i / bins for i in range(1, bins)], 10000)
                                    .alias("_edges"))
    # One row of bins − 1 edges per group (models): a bounded broadcast.
    binned = (df.join(F.broadcast(edges), groups)
              .withColumn("bin", F.size(F.filter("_edges", lambda e: e < F.col("_score"))).cast("int")))
    return (binned.groupBy(*keys, "bin")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("_score").alias("mean_score"),
                 F.avg(F.col("_label").cast("double")).alias("observed_rate")))


def best_model(metrics: DataFrame, by="model", metric: str = "roc_auc") -> DataFrame:
    """The row with the highest metric; a tie goes to the first group name."""
    keys = _by(by)
    return (metrics.where(F.col(metric).isNotNull())
            .orderBy(F.col(metric).desc(), *[F.col(k).asc() for k in keys]).limit(1)
            .select(*keys, metric))
