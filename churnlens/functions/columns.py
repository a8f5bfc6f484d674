"""Scalar column expressions; all are built-in Spark expressions (whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_index(d) -> Column:
    """Calendar-month ordinal ``year * 12 + month`` of a date."""
    d = _c(d)
    return F.year(d) * 12 + F.month(d)


def months_between_calendar(later, earlier) -> Column:
    """Whole calendar months between two dates, ignoring the day: 31 Jan to 1 Feb is 1."""
    return month_index(later) - month_index(earlier)


def first_activity(ftd, qp) -> Column:
    """The earlier of first deposit and first bet, skipping nulls."""
    return F.least(_c(ftd), _c(qp))


def log_amount(x) -> Column:
    """ln(1 + x) of a non-negative amount."""
    return F.log1p(_c(x))


def signed_log1p(x) -> Column:
    """sign(x) * ln(1 + |x|): a log scale that keeps the sign of revenue."""
    x = _c(x)
    return F.signum(x) * F.log1p(F.abs(x))


def has_amount(x) -> Column:
    """1 when the amount is positive, else 0 (null counts as 0)."""
    return F.when(_c(x) > 0, F.lit(1)).otherwise(F.lit(0))


def clip_lower(x, floor=0) -> Column:
    """Floor a value at ``floor``; null stays null."""
    x = _c(x)
    return F.when(x < floor, F.lit(floor)).otherwise(x)


def predict_label(p, threshold: float = 0.5) -> Column:
    """Predicted class 1 when the probability is at least the threshold."""
    return (_c(p) >= F.lit(threshold)).cast("int")


def nan_to_null(x) -> Column:
    """NaN becomes null; Spark orders NaN above every number, pandas treats it as missing."""
    x = _c(x)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def nonfinite_to_null(x) -> Column:
    """NaN and +-infinity become null."""
    x = _c(x)
    inf = F.lit(float("inf"))
    return F.when(F.isnan(x) | (F.abs(x) == inf), F.lit(None).cast("double")).otherwise(x)


def window_start(snapshot, days: int) -> Column:
    """The first day of a window of ``days`` days ending at ``snapshot``."""
    return F.date_sub(_c(snapshot), days)


def month_start(ts) -> Column:
    """First day of the month of a date or timestamp (UTC session)."""
    return F.trunc(F.to_date(_c(ts)), "month")
