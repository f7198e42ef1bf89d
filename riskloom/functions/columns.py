"""Generic column-expression helpers.

All helpers return built-in Spark ``Column`` expressions, so they stay inside
whole-stage code generation. They take column names (or columns) so that the
loan-specific layers are only a configuration of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def sentinel_flag(col: str | Column, sentinel) -> Column:
    """1 where ``col`` equals the sentinel, else 0 (NULL gives 0)."""
    return _c(col).eqNullSafe(F.lit(sentinel)).cast("int")


def without_sentinel(col: str | Column, sentinel) -> Column:
    """``col`` with the sentinel value replaced by NULL."""
    return F.nullif(_c(col), F.lit(sentinel))


def days_to_years(col: str | Column, sentinel=None) -> Column:
    """Signed day offsets (negative in the past) as positive years of 365 days."""
    days = _c(col) if sentinel is None else without_sentinel(col, sentinel)
    return days.cast("double") / F.lit(-365.0)


def row_count_present(cols: Sequence[str]) -> Column:
    """Number of non-NULL values among ``cols`` in each row."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total.cast("int")


def row_mean(cols: Sequence[str]) -> Column:
    """Mean of the non-NULL values among ``cols``; NULL when none is present."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return F.try_divide(total, row_count_present(cols).cast("double"))


def row_spread(cols: Sequence[str], divide_by_count: bool = False) -> Column:
    """Spread of the present values among ``cols``; NULL with fewer than two.

    By default the squared deviations are divided by ``len(cols)`` even when
    some values are missing, which is how the loan features define the
    external-score spread (two scores a, b give |a − b|/√6). With
    ``divide_by_count`` the divisor is the number of present values instead
    (the population standard deviation).
    """
    mean = row_mean(cols)
    count = row_count_present(cols)
    present = F.filter(F.array(*[F.col(c).cast("double") for c in cols]), lambda x: x.isNotNull())
    squares = F.aggregate(present, F.lit(0.0), lambda total, x: total + F.pow(x - mean, 2))
    divisor = count.cast("double") if divide_by_count else F.lit(float(len(cols)))
    return F.when(count >= 2, F.sqrt(squares / divisor))


def zeros_to_null(col: str | Column) -> Column:
    """``col`` with 0 replaced by NULL."""
    return F.nullif(_c(col), F.lit(0))


def blend_signals(cols: Sequence[str]) -> Column:
    """Plain mean of several rates, a missing rate counting as 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return total / F.lit(float(len(cols)))


def total_leverage(debts: Sequence[str], income: str) -> Column:
    """Sum of debts (each NULL as 0) divided by income, NULL on zero income."""
    total = F.lit(0.0)
    for c in debts:
        total = total + F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return safe_ratio(total, income)


def rule_flag(condition: Column) -> Column:
    """1 where the condition holds, 0 where it fails or is NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def label_bins(col: str | Column, edges: Sequence[float], labels: Sequence[str],
               null_label: str | None = None) -> Column:
    """Label ``col`` by left-closed bins: ``< edges[0]`` gets ``labels[0]`` and so on.

    ``labels`` has one more entry than ``edges``; the last label takes the
    values at or above the last edge and, unless ``null_label`` is given,
    NULL values as well.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    x = _c(col)
    expr = None
    if null_label is not None:
        expr = F.when(x.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels[:-1]):
        expr = F.when(x < F.lit(edge), F.lit(label)) if expr is None else expr.when(x < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
