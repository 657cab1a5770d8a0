"""Reusable column expressions and small DataFrame helpers."""

from pulseboard.functions.columns import (
    bin_label,
    cap,
    day_diff,
    days_before,
    fill_zero,
    first_of_month,
    month_index,
    pct,
    round_half_up,
    safe_ratio,
    step_score,
    title_words,
    utc_date,
)
from pulseboard.functions.frames import (
    equal_width_histogram,
    exact_percentiles,
    share_of_total,
    top_k,
)

__all__ = [
    "bin_label",
    "cap",
    "day_diff",
    "days_before",
    "equal_width_histogram",
    "exact_percentiles",
    "fill_zero",
    "first_of_month",
    "month_index",
    "pct",
    "round_half_up",
    "safe_ratio",
    "share_of_total",
    "step_score",
    "title_words",
    "top_k",
    "utc_date",
]
