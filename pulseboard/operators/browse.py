"""Paged browsing of the account and event tables, and metric pairs for scatter views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.profiling import BROWSER_ACCOUNT_COLUMNS

EVENT_BROWSER_COLUMNS = ("event_id", "user_id", "event_ts", "event_type", "event_value_num", "event_value_txt")


def _page(df: DataFrame, where: Column | None, order: Sequence[Column], page: int, size: int) -> DataFrame:
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    if where is not None:
        df = df.where(where)
    return df.orderBy(*order).offset((page - 1) * size).limit(size)


def browse_users(
    scored: DataFrame, where: Column | None = None, order: Sequence[Column] | None = None, page: int = 1, size: int = 50
) -> DataFrame:
    """One page of the account browser: 15 columns, dates as ISO text, filtered and sorted.

    ``scored`` is the master table with rule churn columns.  The sort always
    ends with ``user_id`` so pages do not overlap.
    """
    cols = []
    for c in BROWSER_ACCOUNT_COLUMNS:
        if c in ("signup_date", "renewal_due_date"):
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(c))
        else:
            cols.append(F.col(c))
    order = list(order or [F.col("user_id").asc()]) + [F.col("user_id").asc()]
    return _page(scored.select(*cols), where, order, page, size)


def browse_events(
    events: DataFrame, where: Column | None = None, order: Sequence[Column] | None = None, page: int = 1, size: int = 50
) -> DataFrame:
    """One page of the event browser: six columns, formatted time, newest first by default."""
    table = events.select(
        *[F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if c == "event_ts" else F.col(c) for c in EVENT_BROWSER_COLUMNS],
        F.col("event_ts").alias("_ts"),
    )
    order = list(order or [F.col("_ts").desc()]) + [F.col("event_id").asc()]
    return _page(table, where, order, page, size).drop("_ts")


def metric_pairs(m: DataFrame, x: str, y: str, group: str | None = None, weight: str | None = None) -> DataFrame:
    """Account-level points (x, y, optional group and weight), e.g. tickets against health."""
    cols = ["user_id", F.col(x).alias("x"), F.col(y).alias("y")]
    if group:
        cols.append(F.col(group).alias("group"))
    if weight:
        cols.append(F.col(weight).alias("weight"))
    return m.select(*cols)


# The scatter views of the dashboards: (name, x, y, group, weight).
STANDARD_PAIRS = (
    ("tickets_vs_health", "support_tickets_last_90d", "health_score", "health_tier", "annual_revenue"),
    ("portfolio_vs_arr", "portfolio_size", "annual_revenue", "plan_type", "health_score"),
    ("tickets_vs_nps", "support_tickets_last_90d", "nps_score", "plan_type", "annual_revenue"),
)


def standard_metric_pairs(m: DataFrame, pairs=STANDARD_PAIRS) -> DataFrame:
    """Every account once per scatter view, stacked: ``pair, user_id, x, y, group, weight`` (doubles, text group)."""
    parts = [
        metric_pairs(m, x, y, group, weight).select(
            F.lit(name).alias("pair"),
            "user_id",
            F.col("x").cast("double").alias("x"),
            F.col("y").cast("double").alias("y"),
            F.col("group").cast("string").alias("group"),
            F.col("weight").cast("double").alias("weight"),
        )
        for name, x, y, group, weight in pairs
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
