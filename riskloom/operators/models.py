"""Classifiers: logistic regression, random forest and two gradient-boosted presets.

The linear model is fitted by Newton's method and kept as an MLlib model, the
forest is an MLlib estimator; both score a vector column. The boosted presets are fitted by ``operators.boosting``. Preparation (label
codes, median fill, standardisation) is a projection with fitted constants,
so scoring is one pass with no join.

The boosted presets are a depth-wise one (500 rounds, rate 0.05, depth 6, row
and feature sampling 0.8, a minimum child hessian of 50, positives weighted
n0/n1) and a leaf-wise one (1,000 rounds, rate 0.03, at most 63 leaves, at
least 100 rows per leaf, feature sampling 0.8, L1 and L2 penalties of 0.1,
balanced class weights). Missing values stay missing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import prepare as prep_ops
from riskloom.operators.boosting import BoostPreset, BoostResult, Training, class_weight_pair
from riskloom.operators.trees import Forest, load_forest, margin, save_forest
from riskloom.session import ensure_package_on_executors

KEY = "SK_ID_CURR"
LABEL = "TARGET"
MODEL_NAMES = ("lr", "rf", "xgb", "lgb")


XGB_PRESET = BoostPreset("xgb", 500, 0.05, max_depth=6, min_child_hessian=50.0, l2=1.0, row_sampling=0.8,
                         feature_sampling=0.8, weight_mode="ratio")
LGB_PRESET = BoostPreset("lgb", 1000, 0.03, max_leaves=63, min_rows_per_leaf=100, l1=0.1, l2=0.1,
                         feature_sampling=0.8)


@dataclass(frozen=True)
class ForestPreset:
    """Settings of the random forest.

    MLlib draws each tree's rows per partition, so the rows are dealt by key
    into ``partitions`` parts: the forest depends on this setting and on the
    rows, not on how they were stored. Raise it for tables whose parts would
    outgrow an executor.
    """
    num_trees: int = 300
    max_depth: int = 12
    min_rows_per_leaf: int = 50
    feature_subset: str = "sqrt"
    weight_mode: str = "balanced"
    seed: int = 42
    max_bins: int = 64
    partitions: int = 32


@dataclass(frozen=True)
class LogisticPreset:
    """L2 logistic regression: minimise ½‖β‖² + C·Σ wᵢ·logloss on standardised inputs.

    ``tol`` is the relative distance from the smallest loss at which the fit ends.
    """
    c: float = 0.1
    weight_mode: str = "balanced"
    max_iter: int = 1000
    tol: float = 1e-11


FOREST_PRESET = ForestPreset()
LOGISTIC_PRESET = LogisticPreset()


@dataclass
class Prep:
    """Fitted preparation state: feature order, vocabularies, fill values and scaling."""
    features: list[str]
    categorical: list[str]
    numeric: list[str]
    vocab: dict[str, list[str]]
    fills: dict[str, float] = field(default_factory=dict)
    scaler: dict[str, tuple[float, float]] = field(default_factory=dict)


def fit_vocab(gold: DataFrame, exclude=()) -> tuple[list[str], list[str], list[str], dict[str, list[str]]]:
    """Feature lists and label-code vocabularies of a labelled Gold table.

    ``exclude`` leaves columns (for example sensitive attributes) out of the model.
    """
    feats, cats, nums = prep_ops.feature_lists(gold, exclude=exclude)
    vocab = prep_ops.codes_to_dict(prep_ops.fit_label_codes(gold, cats)) if cats else {}
    for c in cats:
        vocab.setdefault(c, [])
    return feats, cats, nums, vocab


def encode(df: DataFrame, prep: Prep, keep=(KEY, LABEL)) -> DataFrame:
    """Key, label (if present) and every feature as a double, text as training codes."""
    coded = prep_ops.encode_categoricals(df, prep.vocab)
    return prep_ops.align_features(coded, prep.features, keep=[c for c in keep if c in df.columns])


def fit_fill_and_scale(encoded: DataFrame, prep: Prep) -> Prep:
    """Learn median fills (0 when a feature has no value) and the mean and scale after filling."""
    medians = {r["feature"]: r["median"] for r in prep_ops.median_impute(encoded, prep.features).collect()}
    fills = prep_ops.fill_values({c: medians.get(c) for c in prep.features})
    params = prep_ops.standardize_params(encoded, fills).collect()
    scaler = {r["feature"]: (float(r["mean"]), float(r["scale"])) for r in params}
    return Prep(prep.features, prep.categorical, prep.numeric, prep.vocab, fills, scaler)


def _present(c: str) -> F.Column:
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


def filled_values(prep: Prep) -> list[F.Column]:
    """Each feature with missing values replaced by its fill value."""
    return [F.coalesce(_present(c), F.lit(float(prep.fills.get(c, 0.0)))) for c in prep.features]


def standardized_values(prep: Prep) -> list[F.Column]:
    """Each filled feature as (x − mean) / scale."""
    out = []
    for c, filled in zip(prep.features, filled_values(prep)):
        mean, scale = prep.scaler.get(c, (0.0, 1.0))
        out.append((filled - F.lit(float(mean))) / F.lit(float(scale)))
    return out


def present_values(prep: Prep) -> list[F.Column]:
    """Each feature with missing values as NaN, for the boosted models."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in prep.features]


def _vector(values: list[F.Column]) -> F.Column:
    return array_to_vector(F.array(*values))


def linear_input(encoded: DataFrame, prep: Prep, out: str = "features") -> DataFrame:
    """Median-filled, standardised features as a vector column."""
    return encoded.withColumn(out, _vector(standardized_values(prep)))


def forest_input(encoded: DataFrame, prep: Prep, out: str = "features") -> DataFrame:
    """Median-filled features as a vector column."""
    return encoded.withColumn(out, _vector(filled_values(prep)))


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per class (a two-row aggregate)."""
    return {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def class_weight_map(counts: dict[int, int], mode: str) -> dict[int, float]:
    """'ratio': positives n0/n1, negatives 1; 'balanced': n/(2·n_c)."""
    return dict(enumerate(class_weight_pair(counts.get(0, 0), counts.get(1, 0), mode)))


def _with_weight(df: DataFrame, weights: dict[int, float]) -> DataFrame:
    return df.withColumn("weight", prep_ops.weight_column(weights))


def probability_of_default(prob_col: str) -> F.Column:
    return vector_to_array(F.col(prob_col))[1]


def _logistic_sums(batches: Iterator[pd.DataFrame], beta: np.ndarray) -> Iterator[pd.DataFrame]:
    """Weighted log loss, its gradient and its Hessian over a partition's rows, in one array."""
    k = len(beta)
    total = np.zeros(1 + k + k * k)
    for batch in batches:
        x = batch.to_numpy(dtype=float)
        y, weight = x[:, -2].copy(), x[:, -1].copy()
        x = np.column_stack([x[:, :-2], np.ones(len(x))])
        z = x @ beta
        p = 1.0 / (1.0 + np.exp(-np.clip(z, -700.0, 700.0)))
        total[0] += weight @ (np.logaddexp(0.0, z) - y * z)
        total[1:k + 1] += x.T @ (weight * (p - y))
        total[k + 1:] += (x.T @ (x * (weight * p * (1.0 - p))[:, None])).ravel()
    yield pd.DataFrame({"sums": [total.tobytes()]})


def logistic_optimum(data: DataFrame, k: int, c: float, tol: float, max_iter: int) -> np.ndarray:
    """The k coefficients and the intercept with the smallest penalised loss, by Newton's method.

    ``data`` has k inputs, the label and the weight, in this order. A step takes
    one pass over the rows, of which only sums reach the driver, and a few steps
    are enough, however much the inputs resemble each other.
    """
    penalty = np.append(np.ones(k), 0.0)

    def loss_at(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        parts = data.mapInPandas(partial(_logistic_sums, beta=beta), "sums binary").collect()
        sums = c * np.sum([np.frombuffer(part["sums"]) for part in parts], axis=0)
        return (sums[0] + 0.5 * (penalty * beta) @ beta, sums[1:k + 2] + penalty * beta,
                sums[k + 2:].reshape(k + 1, k + 1) + np.diag(penalty))

    beta = np.zeros(k + 1)
    loss, gradient, hessian = loss_at(beta)
    for _ in range(max_iter):
        step = np.linalg.lstsq(hessian, gradient)[0]
        promised = gradient @ step
        size = 1.0
        while (found := loss_at(beta - size * step))[0] > loss - 1e-4 * size * promised + tol * abs(loss) and size > 1e-6:
            size /= 2.0
        beta = beta - size * step
        loss, gradient, hessian = found
        if promised <= tol * abs(loss):
            break
    return beta


def fit_logistic(encoded: DataFrame, prep: Prep, preset: LogisticPreset = LOGISTIC_PRESET) -> LogisticRegressionModel:
    """Class-weighted L2 logistic regression on standardised inputs. The intercept is not penalised.

    With rows of one class only there is nothing to weigh up: MLlib's own fit
    then gives the constant model.
    """
    ensure_package_on_executors(encoded.sparkSession)
    counts = class_counts(encoded)
    weights = class_weight_map(counts, preset.weight_mode)
    if not (counts.get(0) and counts.get(1)):
        return LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol="weight").fit(
            _with_weight(linear_input(encoded, prep), weights))
    data = _with_weight(encoded, weights).select(
        *[v.alias(f"_{i}") for i, v in enumerate(standardized_values(prep))], F.col(LABEL).cast("double"), "weight")
    beta = logistic_optimum(data, len(prep.features), preset.c, preset.tol, preset.max_iter)
    return LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel", "logistic", Vectors.dense(beta[:-1]), float(beta[-1]))


def fit_forest(encoded: DataFrame, prep: Prep, preset: ForestPreset = FOREST_PRESET) -> RandomForestClassificationModel:
    """Class-weighted random forest on median-filled inputs."""
    counts = class_counts(encoded)
    weights = class_weight_map(counts, preset.weight_mode)
    data = _with_weight(forest_input(encoded, prep), weights).select(KEY, LABEL, "features", "weight") \
        .repartition(preset.partitions, KEY).sortWithinPartitions(KEY)
    rf = RandomForestClassifier(featuresCol="features", labelCol=LABEL, weightCol="weight",
                                numTrees=preset.num_trees, maxDepth=preset.max_depth,
                                minInstancesPerNode=preset.min_rows_per_leaf,
                                featureSubsetStrategy=preset.feature_subset, seed=preset.seed,
                                maxBins=preset.max_bins)
    return rf.fit(data)


def fit_boosted(train: DataFrame, val: DataFrame | None, prep: Prep, preset: BoostPreset, path: str,
                early_stopping: bool = True, break_after: int | None = None) -> BoostResult | None:
    """Fit a boosted preset, or continue the training saved under ``path``.

    With early stopping the model keeps the earliest best validation round.
    ``break_after`` leaves the training after that many rounds.
    """
    training = Training(train.sparkSession, path, prep.features, preset)
    rows = train.withColumn("held_out", F.lit(-1))
    if val is not None:
        rows = rows.unionByName(val.withColumn("held_out", F.lit(0)))
    training.prepare(rows, KEY, LABEL)
    return training.run(early_stopping, break_after)


def boosted_probability(forest: Forest, values: list[F.Column]) -> F.Column:
    """Probability of default from a boosted model, computed per Arrow batch."""
    @F.pandas_udf("double")
    def probability(rows: pd.Series) -> pd.Series:
        if rows.empty:
            return pd.Series([], dtype=float)
        return pd.Series(1.0 / (1.0 + np.exp(-margin(forest, np.stack(rows.to_numpy())))))

    return probability(F.array(*values))


# --- scoring ---------------------------------------------------------------------------------

def _set_outputs(model, name: str, features: str):
    model = model.copy()
    model.setFeaturesCol(features)
    model.setProbabilityCol(f"_p_{name}")
    model.setRawPredictionCol(f"_raw_{name}")
    model.setPredictionCol(f"_pred_{name}")
    return model


def score_with(models: dict, prep: Prep, df: DataFrame, keep=(KEY,)) -> DataFrame:
    """Probability of default from each model, in one pass: columns ``TARGET_<name>``.

    All model inputs are built in one projection and the models applied to the
    same rows, so there is no join and no shuffle.
    """
    return score_encoded(models, prep, encode(df, prep, keep=list(keep)), keep)


def score_encoded(models: dict, prep: Prep, encoded: DataFrame, keep=(KEY,)) -> DataFrame:
    """``score_with`` for rows whose features are already encoded as doubles."""
    ensure_package_on_executors(encoded.sparkSession)
    boosted = {n: m for n, m in models.items() if isinstance(m, Forest)}
    inputs = {"lr": standardized_values, "rf": filled_values}
    out = encoded.select(*keep, *[_vector(inputs[n](prep)).alias(f"_v_{n}") for n in models if n not in boosted],
                         *[boosted_probability(m, present_values(prep)).alias(f"TARGET_{n}") for n, m in boosted.items()])
    for name, model in models.items():
        if name not in boosted:
            out = _set_outputs(model, name, f"_v_{name}").transform(out).withColumn(
                f"TARGET_{name}", probability_of_default(f"_p_{name}"))
    return out.select(*keep, *[f"TARGET_{n}" for n in models])


def predict_proba(model, prep: Prep, df: DataFrame, name: str, keep=(KEY,)) -> DataFrame:
    """One model's probability of default, through that model's own preparation."""
    return score_with({name: model}, prep, df, keep)


def ensemble_mean(df: DataFrame, cols, out: str = "TARGET_ensemble") -> DataFrame:
    """Unweighted mean of several probability columns."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.col(c)
    return df.withColumn(out, total / F.lit(float(len(cols))))


# --- bundle ----------------------------------------------------------------------------------

@dataclass
class Bundle:
    """Everything needed to score: preparation state, the four models and facts of the run."""
    prep: Prep
    models: dict
    metadata: dict


_MLLIB_CLASSES = {"lr": LogisticRegressionModel, "rf": RandomForestClassificationModel}


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Write models (boosted ones as node tables, others in MLlib format), preparation tables (Parquet) and metadata (JSON) under a new ``path``."""
    for name, model in bundle.models.items():
        if isinstance(model, Forest):
            save_forest(spark, [model], f"{path}/models/{name}")
        else:
            model.write().save(f"{path}/models/{name}")
    codes = [(c, v, i) for c, vals in bundle.prep.vocab.items() for i, v in enumerate(vals)]
    spark.createDataFrame(codes, "column_name string, value string, code int").write.parquet(f"{path}/label_codes")
    spark.createDataFrame([(c, float(v)) for c, v in bundle.prep.fills.items()], "feature string, fill double") \
        .write.parquet(f"{path}/fills")
    spark.createDataFrame([(c, float(m), float(s)) for c, (m, s) in bundle.prep.scaler.items()],
                          "feature string, mean double, scale double").write.parquet(f"{path}/scaler")
    info = {"features": bundle.prep.features, "categorical": bundle.prep.categorical,
            "numeric": bundle.prep.numeric, "metadata": bundle.metadata}
    spark.createDataFrame([(json.dumps(info),)], "bundle string").coalesce(1).write.text(f"{path}/bundle_info")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a bundle written by ``save_bundle``; nothing is refitted."""
    info = json.loads(spark.read.text(f"{path}/bundle_info").first()[0])
    vocab: dict[str, list[str]] = {c: [] for c in info["categorical"]}
    for r in spark.read.parquet(f"{path}/label_codes").orderBy("column_name", "code").collect():
        vocab.setdefault(r["column_name"], []).append(r["value"])
    fills = {r["feature"]: r["fill"] for r in spark.read.parquet(f"{path}/fills").collect()}
    scaler = {r["feature"]: (r["mean"], r["scale"]) for r in spark.read.parquet(f"{path}/scaler").collect()}
    prep = Prep(info["features"], info["categorical"], info["numeric"], vocab, fills, scaler)
    models = {name: _MLLIB_CLASSES[name].load(f"{path}/models/{name}") if name in _MLLIB_CLASSES
              else load_forest(spark, f"{path}/models/{name}", len(prep.features))
              for name in MODEL_NAMES if name in info["metadata"].get("models", MODEL_NAMES)}
    return Bundle(prep, models, info["metadata"])


def fit_in_parallel(tasks: dict, workers: int = 4) -> dict:
    """Run independent fits concurrently; MLlib fits are bound by job latency, not by cores."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def preset_dict(preset) -> dict:
    return asdict(preset)
