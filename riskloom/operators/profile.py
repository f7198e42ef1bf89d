"""Profiling: shape, class balance, missing values, medians, correlations, drift, audits.

Exact percentiles are computed in two passes so that no task has to hold a
whole column (Spark's exact ``percentile`` buffers every distinct value of a
group in one task):

1. one aggregation gives, per group and column, the count of non-NULL values
   and approximate values just below and just above each wanted rank
   (``percentile_approx`` with a known rank error);
2. a second pass counts the values under the lower bound and ranks only the
   few values inside the band, from which the exact order statistics and
   their linear interpolation follow.

With n values and accuracy A the sketch's rank error is at most n/A, so a
band of ±3/A around p holds both order statistics needed once n ≥ A, and
holds about 6n/A values. Below A values the band is simply [min, max], which
is then at most A values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import parts_for
from riskloom.sources.schemas import ROW_KEYS

APPROX_ACCURACY = 10000
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of number-typed columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of string columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _by(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def to_long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), value_type: str = "double",
            name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into (name, value) rows, keeping ``keep`` columns; a map-side expand."""
    typed = df.select(*keep, *[F.col(c).cast(value_type).alias(c) for c in cols])
    return typed.unpivot(list(keep), list(cols), name, value)


def exact_percentiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by=None,
                      accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact percentiles with linear interpolation at position p·(n − 1), per group and column.

    Returns (group columns, ``column``, ``p``, ``n``, ``value``); ``value`` is
    NULL when the column has no non-NULL value in the group. NaN counts as
    missing. ``by`` names columns with few values, such as a class: the bounds
    of all groups are broadcast, so that no row is shuffled by its group.
    """
    keys = _by(by)
    margin = 3.0 / accuracy
    band_probs = []
    for p in probs:
        band_probs += [max(0.0, p - margin), min(1.0, p + margin)]
    every = to_long(df, cols, keys).withColumn("value", F.nanvl("value", F.lit(None).cast("double")))
    values = every.where(F.col("value").isNotNull())
    # Sketches merge map-side: one partial row per (group, column) and partition crosses the shuffle.
    # NULLs stay in this pass (uncounted), so a column without values still gets its rows.
    sketch = every.groupBy(*keys, "column").agg(
        F.count("value").alias("n"), F.percentile_approx("value", band_probs, accuracy).alias("_band"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))
    small = F.col("n") <= accuracy
    bands = F.array(*[F.struct(
        F.lit(float(p)).alias("p"),
        F.when(small, F.col("_min")).otherwise(F.col("_band")[2 * j]).alias("lo"),
        F.when(small, F.col("_max")).otherwise(F.col("_band")[2 * j + 1]).alias("hi")) for j, p in enumerate(probs)])
    bounds = sketch.select(*keys, "column", "n", bands.alias("_bands"))
    # Bounds have one row per column and group.
    joined = values.join(F.broadcast(bounds.drop("n")), [*keys, "column"])
    below = joined.groupBy(*keys, "column").agg(F.array(*[
        F.count_if(F.col("value") < F.col("_bands")[j]["lo"]) for j in range(len(probs))]).alias("_below"))
    # Equal values are counted together before they are ranked, so a frequent value is one row.
    within = F.filter("_bands", lambda b: F.col("value").between(b["lo"], b["hi"]))
    band = (joined.select(*keys, "column", "value", F.explode(F.transform(within, lambda b: b["p"])).alias("p"))
            .groupBy(*keys, "column", "p", "value").agg(F.count(F.lit(1)).alias("_count")))
    wanted = (bounds.join(below, [*keys, "column"], "left")
              .select(*keys, "column", "n", F.posexplode("_bands").alias("_j", "_b"), "_below")
              .select(*keys, "column", "n", F.col("_b.p").alias("p"), F.col("_below")[F.col("_j")].alias("_below"),
                      (F.col("_b.p") * (F.col("n") - 1)).alias("_at")))
    upto = F.sum("_count").over(Window.partitionBy(*keys, "column", "p").orderBy("value"))
    ranked = band.withColumn("_upto", upto).join(wanted, [*keys, "column", "p"]).withColumn("_end", F.col("_upto") + F.col("_below"))

    def at_rank(rank):
        held = (F.col("_end") - F.col("_count") <= rank) & (rank < F.col("_end"))
        return F.max(F.when(held, F.col("value")))

    picked = ranked.groupBy(*keys, "column", "p").agg(
        at_rank(F.floor("_at")).alias("_xlo"), at_rank(F.ceil("_at")).alias("_xhi"))
    frac = F.col("_at") - F.floor("_at")
    return (wanted.join(picked, [*keys, "column", "p"], "left")
            .select(*keys, "column", "p", "n",
                    F.when(F.col("n") > 0, F.col("_xlo") + frac * (F.col("_xhi") - F.col("_xlo"))).alias("value")))


def table_shape(df: DataFrame, name: str = "table") -> DataFrame:
    """One row: name, row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))


def class_balance(df: DataFrame, label: str = "TARGET", by=None) -> DataFrame:
    """Rows and share per class (within each group when ``by`` is given)."""
    keys = _by(by)
    counts = df.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("applicants"))
    # One row per (group, class): the share window runs over a bounded table.
    total = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return counts.withColumn("share", F.col("applicants") / F.sum("applicants").over(total))


def null_profile(df: DataFrame) -> DataFrame:
    """Type and missing share (NULL or NaN) per column, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        missing = F.col(f"`{f.name}`").isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(F.col(f"`{f.name}`"))
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    long = wide.unpivot("_rows", [f"_m{i}" for i in range(len(df.schema.fields))], "_i", "_m")
    types = df.sparkSession.createDataFrame(
        [(f"_m{i}", f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "_i string, column_name string, data_type string")
    # One row per column on both sides: the type table is bounded.
    return long.join(F.broadcast(types), "_i").select(
        "column_name", "data_type",
        F.coalesce(F.try_divide(F.col("_m").cast("double"), F.col("_rows").cast("double")), F.lit(0.0))
        .alias("null_share"))


def median_by_class(df: DataFrame, col: str, label: str = "TARGET") -> DataFrame:
    """Exact median of ``col`` per class (mean of the two middle values for an even count)."""
    classes = df.select(label).distinct()
    med = exact_percentiles(df, [col], [0.5], by=[label]).select(label, F.col("value").alias(f"median_{col}"))
    return classes.join(med, label, "left")


def approx_median_by_class(df: DataFrame, col: str, label: str = "TARGET",
                           accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median per class from one partial aggregation (rank error about n/accuracy)."""
    x = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
    return df.groupBy(label).agg(F.percentile_approx(x, 0.5, accuracy).alias("approx_median"))


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson r over rows where both sides are present; NULL when undefined.

    Built from ``regr_*`` sums, which return NULL instead of failing on a
    constant side (where ``corr`` would divide by zero).
    """
    yc = F.col(y) if isinstance(y, str) else y
    xc = F.col(x) if isinstance(x, str) else x
    sxy, sxx, syy = F.regr_sxy(yc, xc), F.regr_sxx(yc, xc), F.regr_syy(yc, xc)
    return F.when((F.regr_count(yc, xc) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def target_correlation(df: DataFrame, label: str = "TARGET", k: int = 20,
                       exclude: Sequence[str] = ("SK_ID_CURR",)) -> DataFrame:
    """Top ``k`` numeric columns by |Pearson r| with the label; sign kept, NULLs last, ties by name."""
    cols = numeric_columns(df, exclude=[label, *exclude])
    y = F.col(label).cast("double")
    wide = df.agg(*[pearson(y, F.col(c).cast("double")).alias(c) for c in cols])
    long = wide.unpivot([], list(cols), "feature", "correlation")
    # One row per column: the ranking window runs over a bounded table.
    order = Window.orderBy(F.abs("correlation").desc_nulls_last(), F.col("feature").asc())
    return (long.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k))


def score_summary(df: DataFrame, col: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation) and max of a column."""
    x = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
    present = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    moments = present.agg(F.count(F.lit(1)).alias("count"), F.avg("_x").alias("mean"),
                          F.stddev_samp("_x").alias("std"), F.min("_x").alias("min"), F.max("_x").alias("max"))
    q = exact_percentiles(present, ["_x"], [0.25, 0.5, 0.75]).groupBy().pivot("p", [0.25, 0.5, 0.75]).agg(
        F.first("value"))
    q = q.toDF("q25", "q50", "q75").withColumn("_one", F.lit(1))
    # Both sides are single-row aggregates, attached by a constant key.
    return (moments.withColumn("_one", F.lit(1)).join(q, "_one")
            .select("count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def approx_quartiles(df: DataFrame, col: str, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Count and approximate quartiles (actual values, rank error about n/accuracy), one pass."""
    x = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    return df.agg(F.count(x).alias("count"), q.alias("_q")).select(
        "count", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def population_stability(expected: DataFrame, actual: DataFrame, cols: Sequence[str], bins: int = 10,
                         floor_share: float = 0.0001) -> DataFrame:
    """Population stability index per column between an expected and an actual table.

    Edges are the exact 1/bins .. (bins−1)/bins percentiles of the expected
    non-NULL values; bin j holds e_j < x ≤ e_{j+1} (open ends), and NULL is one
    more bin. Shares are taken over all rows of each side, a zero share
    counting as ``floor_share``. psi = Σ (a − e)·ln(a / e); NULL when the
    column has no expected value.
    """
    probs = [i / bins for i in range(1, bins)]
    edges = (exact_percentiles(expected, cols, probs)
             .groupBy("column").agg(F.first("n").alias("n"),
                                    F.sort_array(F.collect_list(F.struct("p", "value"))).alias("_e"))
             .select("column", "n", F.transform("_e", lambda s: s["value"]).alias("edges")))
    # edges has one row per column (bins − 1 values each): a bounded broadcast.
    edges_side = F.broadcast(edges)

    def shares(df: DataFrame, side: str) -> DataFrame:
        binned = (to_long(df, cols).join(edges_side, "column")
                  .withColumn("bin", F.when(F.col("value").isNull() | F.isnan("value"), F.lit(bins))
                              .otherwise(F.size(F.filter("edges", lambda e: e < F.col("value"))))))
        counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("_c"))
        # Every row adds one entry per column, so a column's bin counts sum to the row count.
        rows = F.sum("_c").over(Window.partitionBy("column"))
        return counts.select("column", "bin", (F.col("_c") / rows).alias(side))

    grid = edges.select("column", "n", F.explode(F.sequence(F.lit(0), F.lit(bins))).alias("bin"))
    full = (grid.join(shares(expected, "e"), ["column", "bin"], "left")
            .join(shares(actual, "a"), ["column", "bin"], "left")
            .withColumns({side: F.when(F.coalesce(side, F.lit(0.0)) == 0, F.lit(floor_share)).otherwise(F.col(side))
                          for side in ("e", "a")}))
    return (full.groupBy("column").agg(F.first("n").alias("n"),
                                       F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi"))
            .select(F.col("column").alias("feature"), F.when(F.col("n") > 0, F.col("psi")).alias("psi")))


def unseen_categories(train: DataFrame, test: DataFrame, cols: Sequence[str], null_token: str = "None") -> DataFrame:
    """Text values of ``test`` that ``train`` never has in the same column, with their row counts.

    NULL reads as ``null_token`` on both sides; matching is exact.
    """
    def long(df):
        return to_long(df, cols, value_type="string", name="column_name").withColumn(
            "value", F.coalesce("value", F.lit(null_token)))

    seen = long(train).distinct()
    return (long(test).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .join(seen, ["column_name", "value"], "left_anti"))


def orphan_rows(metrics: list, name: str, df: DataFrame, parents: DataFrame, key: str) -> None:
    """Append the count of ``df`` rows whose ``key`` is not among ``parents``.

    Rows are first counted per key (a partial aggregation), so a key that owns
    a large share of the table reaches the anti-join as a single row.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    orphans = per_key.join(parents, key, "left_anti").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("n"))
    metrics.append(orphans.select(F.lit(name).alias("table"), F.lit("orphans").alias("metric"), "n"))


def distinct_by_parts(df: DataFrame, rows: int) -> DataFrame:
    """The distinct rows, where nearly all of the ``rows`` are.

    Rows are dealt by their values first. Otherwise every task would collect
    the distinct rows of its whole file split, and a few megabytes of Parquet
    can hold tens of millions of rows.
    """
    return df.repartition(parts_for(df, rows), *df.columns).distinct()


def raw_table_audit(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]] = ROW_KEYS) -> DataFrame:
    """Row counts, exact repeats, repeated keys, orphans and train/test overlap per raw table.

    Orphans: bureau_balance rows whose credit is not in bureau; rows of the
    other history tables whose applicant is in neither application table.
    Overlap: application_test rows whose applicant is also in
    application_train. Nothing is dropped; every count is a distributed
    aggregate or anti-join, one row per table.
    """
    applicants = (tables["application_train"].select("SK_ID_CURR")
                  .unionByName(tables["application_test"].select("SK_ID_CURR")).distinct())
    credits = tables["bureau"].select("SK_ID_BUREAU").distinct()
    metrics = []

    def metric(name: str, what: str, df: DataFrame) -> None:
        metrics.append(df.agg(F.count(F.lit(1)).alias("n"))
                       .select(F.lit(name).alias("table"), F.lit(what).alias("metric"), "n"))

    for name, df in tables.items():
        metric(name, "rows", df)
        rows = df.count()
        metric(name, "distinct_rows", distinct_by_parts(df, rows))
        key = list(keys.get(name, ()))
        if key:
            metric(name, "distinct_keys", distinct_by_parts(df.select(*key), rows))
        if name == "bureau_balance":
            orphan_rows(metrics, name, df, credits, "SK_ID_BUREAU")
        elif name not in ("application_train", "application_test"):
            orphan_rows(metrics, name, df, applicants, "SK_ID_CURR")
        if name == "application_test":
            metric(name, "overlap", df.join(tables["application_train"].select("SK_ID_CURR"), "SK_ID_CURR",
                                            "left_semi"))
    long = metrics[0]
    for m in metrics[1:]:
        long = long.unionByName(m)
    wide = long.groupBy("table").pivot("metric", ["rows", "distinct_rows", "distinct_keys", "orphans", "overlap"]) \
        .agg(F.first("n"))
    return wide.select("table", F.col("rows").alias("row_count"),
                       (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                       (F.col("rows") - F.col("distinct_keys")).alias("duplicate_key_rows"),
                       F.col("orphans").alias("orphan_rows"), F.col("overlap").alias("overlap_rows"))
