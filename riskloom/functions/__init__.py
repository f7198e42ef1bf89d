"""Column-expression helpers."""

from riskloom.functions.columns import (
    blend_signals,
    days_to_years,
    label_bins,
    row_count_present,
    row_mean,
    row_spread,
    rule_flag,
    safe_ratio,
    sentinel_flag,
    total_leverage,
    without_sentinel,
    zeros_to_null,
)

__all__ = [
    "blend_signals", "days_to_years", "label_bins", "row_count_present", "row_mean", "row_spread",
    "rule_flag", "safe_ratio", "sentinel_flag", "total_leverage", "without_sentinel", "zeros_to_null",
]
