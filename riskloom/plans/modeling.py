"""Modelling jobs: preparation views, the training run, scoring and cross-validation.

The preparation (Gold → label codes → stratified split → medians and scales),
each fitted model with its validation scores, and the training run (all four
models → metrics → saved bundle and run metadata) are each written once per
contents of a data folder under the shared folder that ``spark.checkpoint.dir``
names, and reused in later sessions too. A job on one model fits only that
model; scoring jobs only load the bundle. Intermediate tables are written as
Parquet, which cuts lineage and survives the loss of executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

import riskloom
from riskloom.operators import evaluate as ev
from riskloom.operators import models as M
from riskloom.operators import prepare as P
from riskloom.operators.boosting import BoostResult, Training
from riskloom.operators.profile import population_stability
from riskloom.plans.etl import gold_etl
from riskloom.plans.store import complete_attempt, ensure_built, ensure_each_built, fingerprint, run_path, stored_gold
from riskloom.session import fresh_scratch_path, shared_root
from riskloom.sources.io import export_scores_csv, read_table, write_scores

KEY, LABEL = "SK_ID_CURR", "TARGET"

RUN_METADATA_SCHEMA = T.StructType([
    T.StructField("model_versions", T.MapType(T.StringType(), T.StructType([
        T.StructField("roc_auc", T.DoubleType()), T.StructField("pr_auc", T.DoubleType())]))),
    T.StructField("feature_cols", T.ArrayType(T.StringType())),
    T.StructField("cat_cols", T.ArrayType(T.StringType())),
    T.StructField("num_cols", T.ArrayType(T.StringType())),
    T.StructField("train_rows", T.LongType()),
    T.StructField("val_rows", T.LongType()),
    T.StructField("default_rate", T.DoubleType()),
])


# --- preparation views -----------------------------------------------------------------------

def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and feature position of every Gold column, from the Gold schema (no data is read)."""
    return P.feature_roles(gold_etl(spark, data_dir))


def fit_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer code of every value of the Gold text columns, learned from the training table."""
    gold = stored_gold(spark, data_dir)[0]
    return P.fit_label_codes(gold, P.feature_lists(gold)[1])


def apply_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test applicants' text values with their training codes; unseen values get the reserved code."""
    gold = stored_gold(spark, data_dir)[0]
    cats = P.feature_lists(gold)[1]
    return P.apply_label_codes(stored_gold(spark, data_dir)[1], P.fit_label_codes(gold, cats), cats)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train").select(KEY, LABEL)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 training and validation parts with equal default shares, fixed by seed 42."""
    return P.stratified_split(_labelled(spark, data_dir)).select(KEY, LABEL, "part")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cross-validation folds that keep the default share, fixed by seed 42."""
    return P.stratified_folds(_labelled(spark, data_dir)).select(KEY, LABEL, "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class weights ('ratio' and 'balanced') from the training part's class counts."""
    train = P.stratified_split(_labelled(spark, data_dir)).where(F.col("part") == "train")
    return P.class_weights(train)


def _encoded_gold(spark: SparkSession, data_dir: str) -> tuple[DataFrame, M.Prep]:
    gold = stored_gold(spark, data_dir)[0]
    feats, cats, nums, vocab = M.fit_vocab(gold)
    prep = M.Prep(feats, cats, nums, vocab)
    return M.encode(gold, prep), prep


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of every model input over all labelled applicants (text as codes)."""
    encoded, prep = _encoded_gold(spark, data_dir)
    return P.median_impute(encoded, prep.features)


def standardize_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and scale of every model input after median filling, over all labelled applicants."""
    encoded, prep = _encoded_gold(spark, data_dir)
    medians = {r["feature"]: r["median"] for r in P.median_impute(encoded, prep.features).collect()}
    return P.standardize_params(encoded, P.fill_values({c: medians.get(c) for c in prep.features}))


# --- the training run ------------------------------------------------------------------------

def training_root(spark: SparkSession, data_dir: str, exclude: Sequence[str] = ()) -> str:
    """Where training runs on the present tables, with the present settings, are kept across sessions."""
    settings = (riskloom.__version__, M.XGB_PRESET, M.LGB_PRESET, M.FOREST_PRESET, M.LOGISTIC_PRESET, sorted(exclude))
    return f"{shared_root(spark).rstrip('/')}/riskloom-models/{fingerprint(spark, data_dir, *settings)}"


def ensure_training_run(spark: SparkSession, data_dir: str, exclude: Sequence[str] = ()) -> str:
    """Path of the data folder's saved training run, training and saving one if there is none."""
    return ensure_built(spark, training_root(spark, data_dir, exclude),
                        lambda attempt: train_and_save(spark, data_dir, attempt, exclude))


def saved_bundle(spark: SparkSession, data_dir: str, exclude: Sequence[str] = ()) -> M.Bundle:
    """The newest saved bundle for the present tables; an error if none was trained."""
    found = complete_attempt(spark, training_root(spark, data_dir, exclude))
    if found is None:
        raise LookupError(f"no models are saved for the present tables in {data_dir}: train them first")
    return M.load_bundle(spark, f"{found}/bundle")


def ensure_preparation(spark: SparkSession, data_dir: str, exclude: Sequence[str] = ()) -> str:
    """Path of the encoded and split labelled applicants (``encoded``) and the preparation fitted on the training part."""
    def build(path: str) -> None:
        gold = stored_gold(spark, data_dir)[0]
        prep = M.Prep(*M.fit_vocab(gold, exclude))
        M.encode(P.stratified_split(gold), prep, keep=(KEY, LABEL, "part")).write.parquet(f"{path}/encoded")
        prep = M.fit_fill_and_scale(spark.read.parquet(f"{path}/encoded").where(F.col("part") == "train"), prep)
        M.save_bundle(spark, M.Bundle(prep, {}, {"models": []}), f"{path}/bundle")

    return ensure_built(spark, f"{training_root(spark, data_dir, exclude)}/preparation", build)


def ensure_models(spark: SparkSession, data_dir: str, names: Sequence[str] = M.MODEL_NAMES,
                  exclude: Sequence[str] = ()) -> dict[str, str]:
    """Where each named model is saved, with its validation scores; only those that are missing are fitted."""
    prepared = ensure_preparation(spark, data_dir, exclude)

    def build(path: str, name: str) -> None:
        prep = M.load_bundle(spark, f"{prepared}/bundle").prep
        encoded = spark.read.parquet(f"{prepared}/encoded")
        train, val = encoded.where(F.col("part") == "train"), encoded.where(F.col("part") == "validation")
        fit = model_fits(train, train, val, prep, f"{path}/training")[name]()
        model, facts = getattr(fit, "model", fit), {"models": [name]}
        M.score_encoded({name: model}, prep, val, keep=(KEY, LABEL)).select(
            F.lit(name).alias("model"), KEY, LABEL, F.col(f"TARGET_{name}").alias("score")).write.parquet(f"{path}/validation_scores")
        if isinstance(fit, BoostResult):
            facts |= {"round": fit.best_round, "stop_round": fit.stop_round}
            trace = [(name, int(r), None if auc is None else float(auc), int(r) == fit.best_round) for r, auc in fit.trace]
            spark.createDataFrame(trace, "model string, round int, roc_auc double, is_best boolean").write.parquet(
                f"{path}/boosting_trace")
        M.save_bundle(spark, M.Bundle(prep, {name: model}, facts), f"{path}/bundle")

    roots = {name: f"{training_root(spark, data_dir, exclude)}/{name}" for name in names}
    paths = ensure_each_built(spark, {root: partial(build, name=name) for name, root in roots.items()})
    return {name: paths[root] for name, root in roots.items()}


def load_model(spark: SparkSession, data_dir: str, name: str) -> M.Bundle:
    """One saved model with its preparation."""
    return M.load_bundle(spark, f"{ensure_models(spark, data_dir, [name])[name]}/bundle")


def train_and_save(spark: SparkSession, data_dir: str, path: str, exclude=()) -> None:
    """The full training run, writing its scores, metrics and bundle under ``path`` (a new folder).

    ``exclude`` leaves sensitive columns (such as CODE_GENDER) out of every model.
    """
    saved = ensure_models(spark, data_dir, exclude=exclude)
    encoded = spark.read.parquet(f"{ensure_preparation(spark, data_dir, exclude)}/encoded")
    bundles = {name: M.load_bundle(spark, f"{saved[name]}/bundle") for name in M.MODEL_NAMES}
    models, prep = {name: b.models[name] for name, b in bundles.items()}, bundles["lr"].prep
    feats, cats, nums = prep.features, prep.categorical, prep.numeric
    val_scores = spark.read.parquet(*[f"{p}/validation_scores" for p in saved.values()])
    metrics = (ev.roc_auc(val_scores, "model", LABEL, "score")
               .join(ev.average_precision(val_scores, "model", LABEL, "score"), "model")
               .select("model", "roc_auc", F.col("average_precision").alias("pr_auc")))
    metrics.write.parquet(f"{path}/metrics")
    quality = {r["model"]: (r["roc_auc"], r["pr_auc"]) for r in spark.read.parquet(f"{path}/metrics").collect()}
    facts = encoded.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("part") == "validation").alias("v"),
                        F.avg(F.col(LABEL).cast("double")).alias("rate")).first()
    metadata = {
        "models": list(models), "rounds": {n: bundles[n].metadata["round"] for n in ("xgb", "lgb")},
        "stop_rounds": {n: bundles[n].metadata["stop_round"] for n in ("xgb", "lgb")},
        "presets": {"xgb": M.preset_dict(M.XGB_PRESET), "lgb": M.preset_dict(M.LGB_PRESET),
                    "rf": M.preset_dict(M.FOREST_PRESET), "lr": M.preset_dict(M.LOGISTIC_PRESET)},
        "train_rows": int(facts["n"]), "val_rows": int(facts["v"]), "default_rate": float(facts["rate"]),
    }
    M.save_bundle(spark, M.Bundle(prep, models, metadata), f"{path}/bundle")
    record = [({m: (q[0], q[1]) for m, q in quality.items()}, feats, cats, nums,
               int(facts["n"]), int(facts["v"]), float(facts["rate"]))]
    spark.createDataFrame(record, RUN_METADATA_SCHEMA).coalesce(1).write.json(f"{path}/bundle/run_metadata")


def model_fits(rows: DataFrame, boosted_rows: DataFrame, stopping_rows: DataFrame, prep: M.Prep,
               path: str) -> dict[str, Callable]:
    """The four fits, to be called: linear model and forest on ``rows``, the boosted models on ``boosted_rows``.

    ``stopping_rows`` choose the round that a boosted model keeps; their
    progress is saved under ``path``.
    """
    return {
        "lr": lambda: M.fit_logistic(rows, prep),
        "rf": lambda: M.fit_forest(rows, prep),
        "xgb": lambda: M.fit_boosted(boosted_rows, stopping_rows, prep, M.XGB_PRESET, f"{path}/xgb"),
        "lgb": lambda: M.fit_boosted(boosted_rows, stopping_rows, prep, M.LGB_PRESET, f"{path}/lgb"),
    }


def model_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and compare the four classifiers; validation ROC-AUC and average precision per model."""
    return spark.read.parquet(f"{ensure_training_run(spark, data_dir)}/metrics")


def validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's validation scores in one long table (model, applicant, label, score)."""
    saved = ensure_models(spark, data_dir)
    return spark.read.parquet(*[f"{path}/validation_scores" for path in saved.values()])


def model_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One model's validation scores (applicant, label, score)."""
    return spark.read.parquet(f"{ensure_models(spark, data_dir, [name])[name]}/validation_scores").select(KEY, LABEL, "score")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation scores of the class-weighted random forest."""
    return model_scores(spark, data_dir, "rf")


def fit_boosted_depth_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation scores of the depth-wise boosted model (early-stopped)."""
    return model_scores(spark, data_dir, "xgb")


def fit_boosted_leaf_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation scores of the leaf-wise boosted model (early-stopped)."""
    return model_scores(spark, data_dir, "lgb")


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation ROC-AUC round by round for both boosted models, with the kept round marked."""
    saved = ensure_models(spark, data_dir, ["xgb", "lgb"])
    return spark.read.parquet(*[f"{path}/boosting_trace" for path in saved.values()])


def run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training run's record: quality per model, feature lists, row counts, default rate."""
    path = ensure_training_run(spark, data_dir)
    return spark.read.schema(RUN_METADATA_SCHEMA).json(f"{path}/bundle/run_metadata")


def load_run_bundle(spark: SparkSession, data_dir: str) -> M.Bundle:
    """The saved bundle of a data folder's training run."""
    return M.load_bundle(spark, f"{ensure_training_run(spark, data_dir)}/bundle")


def saved_bundle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the saved models, loaded afresh, reproduce the quality recorded when they were trained."""
    recorded = run_metadata(spark, data_dir).select(F.explode("model_versions").alias("model", "quality")).select(
        "model", F.col("quality.roc_auc").alias("recorded_roc_auc"), F.col("quality.pr_auc").alias("recorded_pr_auc"))
    bundle = saved_bundle(spark, data_dir)
    validation = P.stratified_split(stored_gold(spark, data_dir)[0]).where(F.col("part") == "validation")
    scores = M.score_with(bundle.models, bundle.prep, validation, keep=(KEY, LABEL)).select(
        KEY, LABEL, *[F.col(f"TARGET_{m}").alias(m) for m in bundle.models])
    path = fresh_scratch_path(spark, "checked_scores")
    scores.unpivot([KEY, LABEL], list(bundle.models), "model", "score").write.parquet(path)
    scores = spark.read.parquet(path)
    quality = ev.roc_auc(scores, "model", LABEL, "score").join(
        ev.average_precision(scores, "model", LABEL, "score").withColumnRenamed("average_precision", "pr_auc"), "model")

    def same(name: str) -> Column:
        return F.coalesce(F.abs(F.col(name) - F.col(f"recorded_{name}")) <= 1e-9, F.col(name).eqNullSafe(F.col(f"recorded_{name}")))

    return recorded.join(quality, "model", "left").select(
        "model", "recorded_roc_auc", "recorded_pr_auc", "roc_auc", "pr_auc",
        (same("roc_auc") & same("pr_auc")).alias("reproduced"))


def score_applicants(bundle: M.Bundle, gold: DataFrame) -> DataFrame:
    """The four models' probabilities and their mean for each applicant, in one pass."""
    scored = M.score_with(bundle.models, bundle.prep, gold, keep=(KEY,))
    return M.ensemble_mean(scored, [f"TARGET_{m}" for m in bundle.models])


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test applicant with the saved bundle; write Parquet and a headed CSV.

    The bundle is loaded, never refitted. The returned table is the written
    Parquet output.
    """
    bundle = load_run_bundle(spark, data_dir)
    scores = score_applicants(bundle, stored_gold(spark, data_dir)[1])
    out = fresh_scratch_path(spark, "predictions")
    write_scores(scores, f"{out}/parquet")
    written = spark.read.parquet(f"{out}/parquet")
    export_scores_csv(written, f"{out}/csv")
    return written


def validation_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four trained models ranked by validation ROC-AUC, with average precision."""
    return ev.model_leaderboard(validation_scores(spark, data_dir), "model", LABEL, "score")


def validation_kpi_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval, default rate among the approved, recall, precision and miss rate of each trained
    model at thresholds 0.10 to 0.95 on validation applicants, with the business-target pass flag."""
    return ev.kpi_sweep(validation_scores(spark, data_dir), by="model", label=LABEL)


def validation_threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trained model's approval threshold: most lenient passing ('approval') and strictest ('risk')."""
    return ev.select_threshold(validation_kpi_sweep(spark, data_dir), by="model")


def score_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Mean score against observed default rate per score decile and trained model.

    Class-weighted models are not calibrated, so their scores overstate the
    default probability; this table shows by how much.
    """
    return ev.calibration_table(validation_scores(spark, data_dir), by="model", label=LABEL, bins=bins)


def segment_decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval and default rate among the approved per segment, at each trained model's threshold.

    Each model is cut at its most lenient threshold that meets the business
    targets on validation applicants (0.5 when none does, and ``meets_targets``
    is false); segments are the
    debt-to-income bands and credit-history bands of Gold. Shows which groups
    of applicants a policy declines.
    """
    scores = validation_scores(spark, data_dir)
    chosen = validation_threshold_choice(spark, data_dir).where(F.col("policy") == "approval") \
        .select("model", "threshold")
    # One threshold per model (four rows): a bounded broadcast.
    cut = scores.join(F.broadcast(chosen), "model", "left").withColumns(
        {"meets_targets": F.col("threshold").isNotNull(), "threshold": F.coalesce("threshold", F.lit(0.5))})
    bands = stored_gold(spark, data_dir)[0].select(KEY, "dti_risk_bin", "credit_age_bin")
    long = cut.join(bands, KEY).unpivot(["model", KEY, LABEL, "score", "threshold", "meets_targets"],
                                        ["dti_risk_bin", "credit_age_bin"], "segment", "band")
    approved = F.col("score") < F.col("threshold")
    return (long.groupBy("model", "segment", "band")
            .agg(F.first("threshold").alias("threshold"), F.first("meets_targets").alias("meets_targets"), F.count(F.lit(1)).alias("applicants"),
                 F.avg(approved.cast("double")).alias("approval_rate"),
                 F.try_divide(F.count_if(approved & (F.col(LABEL) == 1)).cast("double"),
                              F.count_if(approved).cast("double")).alias("default_rate")))


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each trained model's scores, validation against test applicants.

    Deciles of the validation scores are the expected bins; a PSI above about
    0.1 signals that the applicants being scored look different to the model.
    """
    names = list(M.MODEL_NAMES)
    expected = validation_scores(spark, data_dir).groupBy(KEY).pivot("model", names).agg(F.first("score"))
    actual = score_applicants(load_run_bundle(spark, data_dir), stored_gold(spark, data_dir)[1]).select(
        KEY, *[F.col(f"TARGET_{m}").alias(m) for m in names])
    return population_stability(expected.select(*names), actual.select(*names), names) \
        .withColumnRenamed("feature", "model")


# --- logistic regression on all labelled applicants -------------------------------------------

def ensure_full_logistic(spark: SparkSession, data_dir: str) -> str:
    """Fit the logistic regression on all labelled applicants once; save it with its preparation."""
    def build(path: str) -> None:
        encoded, prep0 = _encoded_gold(spark, data_dir)
        encoded.write.parquet(f"{path}/encoded")
        encoded = spark.read.parquet(f"{path}/encoded")
        prep = M.fit_fill_and_scale(encoded, prep0)
        model = M.fit_logistic(encoded, prep)
        M.save_bundle(spark, M.Bundle(prep, {"lr": model}, {"models": ["lr"]}), f"{path}/bundle")
        rows = [(f, float(c)) for f, c in zip(prep.features, model.coefficients.toArray())]
        rows.append(("(intercept)", float(model.intercept)))
        spark.createDataFrame(rows, "feature string, coefficient double").write.parquet(f"{path}/coefficients")

    return ensure_built(spark, f"{run_path(spark, data_dir)}/full_logistic", build)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients (standardised scale) and intercept of the class-weighted L2 logistic regression."""
    return spark.read.parquet(f"{ensure_full_logistic(spark, data_dir)}/coefficients")


def linear_coefficients(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` strongest logistic-regression coefficients, sign kept."""
    coefs = fit_logistic(spark, data_dir).where(F.col("feature") != "(intercept)")
    # One row per feature: the ranking window runs over a bounded table.
    order = Window.orderBy(F.abs("coefficient").desc(), F.col("feature").asc())
    return coefs.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test applicant and feature: coefficient × standardised value (log-odds attribution).

    The background is the training table, whose standardised mean is 0, so
    intercept plus the attributions equals the applicant's log-odds.
    """
    path = ensure_full_logistic(spark, data_dir)
    bundle = M.load_bundle(spark, f"{path}/bundle")
    prep, model = bundle.prep, bundle.models["lr"]
    coefs = model.coefficients.toArray()
    encoded = M.encode(stored_gold(spark, data_dir)[1], prep, keep=(KEY,))
    z = M.standardized_values(prep)
    contributions = encoded.select(KEY, *[(F.lit(float(b)) * zc).alias(f) for f, b, zc in zip(prep.features, coefs, z)])
    return contributions.unpivot(KEY, list(prep.features), "feature", "shap")


# --- cross-validation ------------------------------------------------------------------------

def cross_validate_boosted(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold stratified cross-validation of the depth-wise boosted preset (no early stopping).

    The folds' models grow side by side in the same passes over the rows, each
    without its own fold; the AUC per fold, their mean and population standard
    deviation are reported.
    """
    def build(path: str) -> None:
        gold = stored_gold(spark, data_dir)[0]
        feats, cats, nums, vocab = M.fit_vocab(gold)
        prep = M.Prep(feats, cats, nums, vocab)
        M.encode(P.stratified_folds(gold, k=k), prep, keep=(KEY, LABEL, "fold")).write.parquet(f"{path}/encoded")
        folds = spark.read.parquet(f"{path}/encoded").withColumnRenamed("fold", "held_out")
        training = Training(spark, f"{path}/training", prep.features, replace(M.XGB_PRESET, rounds_per_save=50), models=k)
        training.prepare(folds, KEY, LABEL)
        training.run(early_stopping=False)
        ev.roc_auc(training.held_out_scores(), "fold").write.parquet(f"{path}/per_fold")

    path = ensure_built(spark, f"{run_path(spark, data_dir)}/cross_validation", build)
    per_fold = spark.read.parquet(f"{path}/per_fold")
    summary = per_fold.agg(F.avg("roc_auc").alias("mean"), F.stddev_pop("roc_auc").alias("std"))
    return (per_fold.select(F.col("fold").cast("string").alias("fold"), "roc_auc")
            .unionByName(summary.select(F.lit("mean").alias("fold"), F.col("mean").alias("roc_auc")))
            .unionByName(summary.select(F.lit("std").alias("fold"), F.col("std").alias("roc_auc"))))

