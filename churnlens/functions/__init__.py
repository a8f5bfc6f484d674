"""Column functions: calendar months, log amounts, flags and labels."""

from churnlens.functions.columns import (
    month_index,
    months_between_calendar,
    first_activity,
    log_amount,
    signed_log1p,
    has_amount,
    clip_lower,
    predict_label,
    nan_to_null,
    nonfinite_to_null,
    window_start,
    month_start,
)

__all__ = [
    "month_index", "months_between_calendar", "first_activity", "log_amount",
    "signed_log1p", "has_amount", "clip_lower", "predict_label", "nan_to_null",
    "nonfinite_to_null", "window_start", "month_start",
]
