"""Model preparation: feature roles, label codes, alignment, splits, weights, imputation, scaling.

Fitted preparation state (codes, medians, means and scales, class weights) is
small, report-sized and kept as DataFrames or plain dictionaries of
parameters; applying it is a projection, so scoring needs no join.

Exact stratified splits and folds need each row's rank within its class in a
seeded random order. A window over a class would put most rows (the larger
class) into one task, so ranks are built from hash buckets: the seeded
64-bit hash orders the rows; its top bits give order-preserving buckets of
even size; per-bucket counts (a bounded table) are prefix-summed into
offsets; and ranks inside each bucket are computed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.profile import exact_percentiles, to_long

NULL_TOKEN = "None"
KEY = "SK_ID_CURR"
LABEL = "TARGET"
RANK_BUCKET_BITS = 12
MAX_INLINE_CODES = 200_000

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def feature_lists(df: DataFrame, key: str = KEY, label: str = LABEL,
                  exclude: Sequence[str] = ()) -> tuple[list[str], list[str], list[str]]:
    """(features, categorical, numeric) column names in schema order, key and label left out."""
    skip = {key, label, *exclude}
    feats = [f for f in df.schema.fields if f.name not in skip]
    cats = [f.name for f in feats if isinstance(f.dataType, T.StringType)]
    nums = [f.name for f in feats if isinstance(f.dataType, _NUMERIC)]
    return [f.name for f in feats if f.name in cats or f.name in nums], cats, nums


def feature_roles(df: DataFrame, key: str = KEY, label: str = LABEL, exclude: Sequence[str] = ()) -> DataFrame:
    """One row per column: role (key, label, categorical, numeric, excluded) and feature position.

    Derived from the schema alone; ``exclude`` leaves columns (for example
    sensitive attributes) out of the model.
    """
    feats, cats, _ = feature_lists(df, key, label, exclude)
    position = {c: i for i, c in enumerate(feats)}
    rows = []
    for f in df.schema.fields:
        if f.name == key:
            role = "key"
        elif f.name == label:
            role = "label"
        elif f.name in position:
            role = "categorical" if f.name in cats else "numeric"
        else:
            role = "excluded"
        rows.append((f.name, role, position.get(f.name)))
    schema = "column_name string, role string, position int"
    return df.sparkSession.createDataFrame(rows, schema)


def drop_sensitive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Leave sensitive attributes (such as gender) out of the model input."""
    return df.drop(*[c for c in cols if c in df.columns])


def fit_label_codes(df: DataFrame, cols: Sequence[str], null_token: str = NULL_TOKEN) -> DataFrame:
    """Codes 0..K−1 for each column's distinct values, sorted by Unicode code point.

    NULL reads as ``null_token``. Spark compares strings by their UTF-8
    bytes, which is code-point order. One row per (column_name, value, code).
    """
    values = (to_long(df, cols, value_type="string", name="column_name")
              .select("column_name", F.coalesce("value", F.lit(null_token)).alias("value")).distinct())
    # One partition per column over its vocabulary (distinct values only).
    order = Window.partitionBy("column_name").orderBy("value")
    return values.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def apply_label_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str], key: str = KEY,
                      null_token: str = NULL_TOKEN, unknown: int | None = None) -> DataFrame:
    """Long view of encoded text: (key, column_name, value, code).

    Unseen values get K, the column's number of training values, or the fixed
    code ``unknown`` (such as −1) when given.
    """
    sizes = codes.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("_k"))
    long = (to_long(df, cols, keep=[key], value_type="string", name="column_name")
            .withColumn("value", F.coalesce("value", F.lit(null_token))))
    if codes.count() <= MAX_INLINE_CODES:
        # The vocabulary was counted above: a checked, bounded broadcast, so a value shared by
        # a large share of the rows (such as a missing category) never concentrates in one task.
        codes, sizes = F.broadcast(codes), F.broadcast(sizes)
    return (long.join(codes, ["column_name", "value"], "left").join(sizes, "column_name", "left")
            .select(key, "column_name", "value",
                    F.coalesce("code", F.lit(unknown) if unknown is not None else F.col("_k"), F.lit(0))
                    .cast("int").alias("code")))


def codes_to_dict(codes: DataFrame, max_entries: int = MAX_INLINE_CODES) -> dict[str, list[str]]:
    """Collect a fitted vocabulary (value lists in code order) for inline encoding.

    The vocabulary is fitted state, bounded by the number of category values;
    ``max_entries`` guards against inlining an unbounded one.
    """
    total = codes.count()
    if total > max_entries:
        raise ValueError(f"vocabulary of {total} values is too large to inline; use apply_label_codes")
    out: dict[str, list[str]] = {}
    for row in codes.orderBy("column_name", "code").collect():
        out.setdefault(row["column_name"], []).append(row["value"])
    return out


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def label_code_expr(col: str, vocabulary: Sequence[str], null_token: str = NULL_TOKEN,
                    unknown: int | None = None) -> str:
    """SQL expression giving ``col``'s code: its position in ``vocabulary``; K (or ``unknown``) when unseen."""
    pairs = ", ".join(f"{_sql_string(v)}, {i}" for i, v in enumerate(vocabulary))
    lookup = f"try_element_at(map({pairs}), coalesce(`{col}`, {_sql_string(null_token)}))" if pairs else "NULL"
    fallback = len(vocabulary) if unknown is None else int(unknown)
    return f"CAST(coalesce({lookup}, {fallback}) AS DOUBLE)"


def encode_categoricals(df: DataFrame, vocabularies: dict[str, Sequence[str]],
                        null_token: str = NULL_TOKEN, unknown: int | None = None) -> DataFrame:
    """Replace each text column by its code (as double): a projection with inline maps, no join."""
    return df.withColumns({c: F.expr(label_code_expr(c, v, null_token, unknown)) for c, v in vocabularies.items()
                           if c in df.columns})


def align_features(df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = (KEY,)) -> DataFrame:
    """Training feature order: extra columns dropped, absent ones added as missing."""
    present = set(df.columns)
    return df.select(*[c for c in keep if c in present],
                     *[F.col(c).cast("double").alias(c) if c in present else F.lit(None).cast("double").alias(c)
                       for c in feature_cols])


def seeded_rank(df: DataFrame, key: str = KEY, by: Sequence[str] = (LABEL,), seed: int = 42,
                bits: int = RANK_BUCKET_BITS) -> DataFrame:
    """Add ``_rank``: each row's 0-based position within its ``by`` group in a seeded random order.

    The order is by (xxhash64(seed, key), key), so it is fixed by the seed
    and the keys alone, whatever the row order or partitioning.
    """
    keys = list(by)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))).withColumn(
        "_bucket", F.shiftright("_h", 64 - bits))
    sizes = hashed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # At most (groups × 2^bits) rows: a bounded broadcast.
    within = Window.partitionBy(*keys, "_bucket").orderBy("_h", key)
    return (hashed.join(F.broadcast(offsets.drop("_size")), [*keys, "_bucket"])
            .withColumn("_rank", F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_h", "_bucket", "_offset"))


def split_quotas(df: DataFrame, label: str = LABEL, fraction: float = 0.2) -> DataFrame:
    """Per class: rows n_c and validation quota, by largest remainder, summing to ceil(fraction·n).

    All arithmetic is exact: the fraction is a decimal, the shares integers.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    whole = Window.partitionBy(F.lit(0))
    frac = F.lit(Decimal(str(fraction))).cast("decimal(20,10)")
    # One row per class: the windows run over a bounded table.
    base = counts.withColumn("_n", F.sum("n_c").over(whole))
    base = base.withColumn("_v", F.ceil(F.col("_n").cast("decimal(28,0)") * frac).cast("long"))
    base = base.withColumns({"_floor": F.expr("(_v * n_c) div _n"), "_rem": F.expr("(_v * n_c) % _n")})
    base = base.withColumns({
        "_short": F.col("_v") - F.sum("_floor").over(whole),
        "_order": F.row_number().over(whole.orderBy(F.col("_rem").desc(), F.col(label)))})
    return base.select(label, "n_c", (F.col("_floor") + (F.col("_order") <= F.col("_short")).cast("long"))
                       .alias("quota"))


def stratified_split(df: DataFrame, key: str = KEY, label: str = LABEL, fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """``df`` with ``part`` = 'validation' for each class's quota of lowest-ranked rows, else 'train'."""
    quotas = split_quotas(df, label, fraction).select(label, "quota")
    ranked = seeded_rank(df, key, [label], seed)
    return (ranked.join(F.broadcast(quotas), label)
            .withColumn("part", F.when(F.col("_rank") < F.col("quota"), F.lit("validation")).otherwise(F.lit("train")))
            .drop("_rank", "quota"))


def stratified_folds(df: DataFrame, key: str = KEY, label: str = LABEL, k: int = 5, seed: int = 42) -> DataFrame:
    """``df`` with ``fold`` in 0..k−1; within each class fold sizes differ by at most one."""
    return seeded_rank(df, key, [label], seed).withColumn("fold", F.pmod("_rank", F.lit(k)).cast("int")).drop("_rank")


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Per-class weights in two forms: 'ratio' (positives n0/n1, negatives 1) and 'balanced' (n/(2·n_c))."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    whole = Window.partitionBy(F.lit(0))
    # One row per class: bounded windows.
    c = counts.withColumns({
        "_n": F.sum("n_c").over(whole),
        "_n0": F.sum(F.when(F.col(label) == 0, F.col("n_c"))).over(whole),
        "_n1": F.sum(F.when(F.col(label) == 1, F.col("n_c"))).over(whole)})
    ratio = c.select(F.lit("ratio").alias("mode"), label,
                     F.when(F.col(label) == 1, F.try_divide(F.col("_n0").cast("double"), F.col("_n1").cast("double")))
                     .otherwise(F.lit(1.0)).alias("weight"))
    balanced = c.select(F.lit("balanced").alias("mode"), label, (F.col("_n") / (2.0 * F.col("n_c"))).alias("weight"))
    return ratio.unionByName(balanced)


def weights_dict(weights: DataFrame, mode: str, label: str = LABEL) -> dict[int, float]:
    """The two class weights of one mode, as fitted parameters."""
    return {int(r[label]): float(r["weight"]) for r in weights.where(F.col("mode") == mode).collect()}


def weight_column(weights: dict[int, float], label: str = LABEL):
    """A weight column from per-class weights."""
    expr = F.lit(1.0)
    for cls, w in sorted(weights.items()):
        expr = F.when(F.col(label) == cls, F.lit(float(w))).otherwise(expr)
    return expr


def median_impute(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact median of each column's non-NULL values: (feature, median); NULL when none."""
    return exact_percentiles(df, cols, [0.5]).select(F.col("column").alias("feature"), F.col("value").alias("median"))


def fill_values(medians: dict[str, float | None]) -> dict[str, float]:
    """Fill values from medians; a column without any value is filled with 0."""
    return {c: (0.0 if m is None else float(m)) for c, m in medians.items()}


def apply_fill(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace NULL and NaN by each column's fill value (a projection)."""
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                                         F.lit(v)) for c, v in fills.items() if c in df.columns})


def standardize_params(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """(feature, mean, scale) after filling: scale is the population std, or 1 when that is 0."""
    cols = list(fills)
    filled = apply_fill(df.select(*cols), fills)
    long = to_long(filled, cols, name="feature")
    return (long.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("_s"))
            .select("feature", "mean", F.when(F.coalesce(F.col("_s"), F.lit(0.0)) == 0, F.lit(1.0))
                    .otherwise(F.col("_s")).alias("scale")))


def apply_standardize(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """(x − mean) / scale per column (a projection)."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in params.items() if c in df.columns})


def split_counts(n: int, fraction: float = 0.2) -> int:
    """Validation rows for n labelled rows: ceil(fraction·n), computed exactly."""
    return math.ceil(Decimal(n) * Decimal(str(fraction)))
