"""Column-expression helpers shared by the operators.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none of them uses a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.config import Steps

MICROS_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_timestamp(as_of: dt.date) -> dt.datetime:
    """Midnight UTC of the snapshot day, as an aware datetime literal."""
    return dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(value)


def days_before(as_of: dt.date, days: int) -> Column:
    """Timestamp literal ``as_of`` minus ``days`` days (midnight UTC)."""
    return F.lit(as_of_timestamp(as_of) - dt.timedelta(days=days))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp; sessions run with the UTC time zone."""
    return F.to_date(col(ts))


def day_diff(start, end) -> Column:
    """Whole calendar days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(col(end), col(start))


def cap(x, n: float) -> Column:
    """``min(100, 100 x / n)``."""
    return F.least(F.lit(100.0), col(x).cast("double") * F.lit(100.0) / F.lit(float(n)))


def step_score(x, steps: Steps) -> Column:
    """Score a number with a step table; a null input gives a null score."""
    x = col(x)
    expr = None
    for upper, score in steps.edges:
        cond = x <= F.lit(upper) if steps.closed == "right" else x < F.lit(upper)
        expr = F.when(cond, F.lit(float(score))) if expr is None else expr.when(cond, F.lit(float(score)))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(expr.otherwise(F.lit(float(steps.otherwise))))


def bin_label(x, bins: Sequence[tuple], first_min: float | None = 0) -> Column:
    """Label of the right-closed bin ``(lower, upper]`` that holds ``x``.

    A bin whose lower bound is ``None`` starts at ``first_min`` inclusive (or is
    unbounded when ``first_min`` is ``None``).  Nulls and values outside every
    bin give a null label.
    """
    x = col(x)
    expr = None
    for label, lower, upper in bins:
        if lower is None:
            cond = F.lit(True) if first_min is None else x >= F.lit(first_min)
        else:
            cond = x > F.lit(lower)
        if upper is not None:
            cond = cond & (x <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def safe_ratio(num, den, default=None) -> Column:
    """``num / den`` as a double; ``default`` (or null) when the denominator is 0 or null."""
    r = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return r if default is None else F.coalesce(r, F.lit(float(default)))


def pct(num, den, default=0.0) -> Column:
    """``100 num / den``; ``default`` when the denominator is 0."""
    return safe_ratio(col(num) * F.lit(100.0), den, default)


def round_half_up(x, digits: int = 2) -> Column:
    """Round half away from zero on the decimal value, as a final display step."""
    return F.round(col(x), digits)


def title_words(x) -> Column:
    """``rent_payment_received`` -> ``Rent Payment Received``."""
    return F.initcap(F.regexp_replace(col(x), "_", " "))


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls by 0 in the given numeric columns, keeping their types."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in columns})


def first_of_month(d) -> Column:
    return F.trunc(col(d), "month")


def month_index(d) -> Column:
    """``12 year + month``, for calendar month differences."""
    return F.year(col(d)) * 12 + F.month(col(d))
