"""Explanation jobs over the saved training run: importances, Shapley values, reasons.

Attributions of the validation and test applicants are computed once per
training run and written as Parquet next to it, since several views (global
importance, beeswarm data, dependence, per-applicant rankings, waterfalls and
reason codes) read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import evaluate as ev
from riskloom.operators import explain as X
from riskloom.operators import models as M
from riskloom.operators import prepare as P
from riskloom.operators.reasons import reason_codes as readable_reasons
from riskloom.plans.modeling import ensure_models, ensure_preparation, load_model, model_scores
from riskloom.plans.store import ensure_built, run_path, stored_gold
from riskloom.sources.io import read_table

KEY, LABEL = "SK_ID_CURR", "TARGET"
EXPLAINED_MODEL = "xgb"


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 25 features of each boosted model: mean gain share (xgb) and split count (lgb)."""
    saved = ensure_models(spark, data_dir, ["xgb", "lgb"])
    features = load_model(spark, data_dir, "xgb").prep.features
    parts = []
    for name, kind in (("xgb", "gain"), ("lgb", "split")):
        nodes = spark.read.parquet(f"{saved[name]}/bundle/models/{name}")
        parts.append(X.tree_importance(nodes, features, kind, 25)
                     .select(F.lit(name).alias("model"), "feature", "importance", "rank"))
    return parts[0].unionByName(parts[1])


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """A reproducible sample of min(1000, rows) validation applicants for explanation plots."""
    split = P.stratified_split(read_table(spark, data_dir, "application_train").select(KEY, LABEL))
    return X.sample_rows(split.where(F.col("part") == "validation"), KEY, n, seed=42)


def _ensure_shap(spark: SparkSession, data_dir: str, which: str) -> str:
    def build(path: str) -> None:
        bundle = load_model(spark, data_dir, EXPLAINED_MODEL)
        forest = bundle.models[EXPLAINED_MODEL]
        if which == "validation":
            rows = spark.read.parquet(f"{ensure_preparation(spark, data_dir)}/encoded").where(F.col("part") == "validation")
        else:
            rows = M.encode(stored_gold(spark, data_dir)[1], bundle.prep, keep=(KEY,))
        X.shap_values(rows, forest, bundle.prep.features, KEY).write.parquet(f"{path}/rows")

    return f"{ensure_built(spark, f'{run_path(spark, data_dir)}/shap_{which}', build)}/rows"


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tree Shapley values of every validation applicant for the depth-wise boosted model."""
    return spark.read.parquet(_ensure_shap(spark, data_dir, "validation"))


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 features with the largest mean |Shapley value| over validation applicants."""
    return X.shap_importance(tree_shap(spark, data_dir), 20)


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and attribution of each validation applicant for the top 20 features (beeswarm data)."""
    shap = tree_shap(spark, data_dir)
    return X.shap_summary(shap, X.shap_importance(shap, 20))


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, attribution and the chosen interacting feature for the top three features."""
    shap = tree_shap(spark, data_dir)
    return X.shap_dependence(shap, X.shap_importance(shap, 20), top=3)


def _test_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_ensure_shap(spark, data_dir, "test"))


def explain_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test applicant's probability and features ranked by the size of their attribution."""
    return X.explain_applicants(_test_shap(spark, data_dir))


def shap_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waterfall steps from the base value to each test applicant's log-odds (top nine features)."""
    return X.shap_waterfall(_test_shap(spark, data_dir), top_n=10)


def most_lenient_threshold(scores: DataFrame) -> tuple[float, bool]:
    """The most lenient threshold that meets the business targets on labelled scores of one model.

    When none meets them, the threshold is 0.5 and the second value is false.
    """
    chosen = ev.select_threshold(ev.kpi_sweep(scores.withColumn("model", F.lit("")), by="model", label=LABEL), by="model") \
        .where(F.col("policy") == "approval").first()
    return (float(chosen["threshold"]), True) if chosen else (0.5, False)


def approval_threshold(spark: SparkSession, data_dir: str, model: str = EXPLAINED_MODEL) -> tuple[float, bool]:
    """``most_lenient_threshold`` on the validation scores of a trained model."""
    return most_lenient_threshold(model_scores(spark, data_dir, model))


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons, as sentences, for each declined test applicant's top three risk-raising features.

    Declined means a default probability at or above ``threshold``, chosen from
    the validation KPI sweep; ``meets_targets`` is false where no threshold met
    the business targets and 0.5 stands in.
    """
    prep = load_model(spark, data_dir, EXPLAINED_MODEL).prep
    threshold, meets_targets = approval_threshold(spark, data_dir)
    explained = X.explain_applicants(_test_shap(spark, data_dir))
    return readable_reasons(explained, prep.fills, prep.vocab, threshold, KEY, top_n=3).withColumns(
        {"threshold": F.lit(threshold), "meets_targets": F.lit(meets_targets)})
