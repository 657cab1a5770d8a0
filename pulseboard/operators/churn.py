"""Rule-based churn risk, churn labels and churn reports.

Rule score per account (``documented`` profile)::

    p = clip01( 0.30 idle / max idle
              + 0.25 (1 - usage / max usage)
              + 0.20 max(-trend, 0)
              + 0.15 max(30 - renewal days, 0) / 30
              + 0.10 (1 - event types / max event types) )

``usage`` is events per day of account age and ``trend`` the 30-versus-60-day
activity trend (both 0 when undefined); unknown renewal dates count as 365 days.
Maxima are over all accounts and come from one scalar subquery; a term whose
maximum is 0 contributes 0.  Tiers: Low below 0.3, Medium below 0.6, else High.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.functions.columns import round_half_up
from pulseboard.functions.frames import share_of_total

RULE_TIERS = ((0.3, "Low"), (0.6, "Medium"))
MODEL_TIERS = ((0.4, "Low"), (0.7, "Medium"))


def risk_tier(p, edges=RULE_TIERS, closed: str = "left") -> Column:
    """Low/Medium/High from a probability; ``left`` uses ``p < edge``, ``right`` ``p <= edge``."""
    p = F.col(p) if isinstance(p, str) else p
    expr = None
    for edge, label in edges:
        cond = p < F.lit(edge) if closed == "left" else p <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(p.isNotNull(), F.lit("High"))


def _ratio_term(weight: float, x: Column, mx: Column, inverted: bool) -> Column:
    r = x / mx
    term = (F.lit(1.0) - r) if inverted else r
    return F.when(mx.isNull() | (mx == 0), F.lit(0.0)).otherwise(F.lit(weight) * term)


def churn_rule_scores(m: DataFrame, prof="documented") -> DataFrame:
    """Add ``churn_probability`` and ``churn_risk_tier`` to a master table."""
    prof = C.profile(prof)
    idle = F.col("days_since_last_activity").cast("double")
    usage = F.coalesce(F.col("avg_events_per_day"), F.lit(0.0))
    trend = F.coalesce(F.col("activity_trend"), F.lit(0.0))
    renewal = F.coalesce(F.col("days_to_renewal"), F.lit(365)).cast("double")
    types = F.col("unique_event_types").cast("double")
    maxima = m.agg(
        F.struct(
            F.max(idle).alias("idle"),
            F.max(usage).alias("usage"),
            F.max(types).alias("types"),
        )
    ).scalar()
    terms = {
        "idle": _ratio_term(0.30, idle, maxima["idle"], inverted=False),
        "usage": _ratio_term(0.25, usage, maxima["usage"], inverted=True),
        "trend": F.lit(0.20) * F.greatest(-trend, F.lit(0.0)),
        "renewal": F.lit(0.15) * F.greatest(F.lit(30.0) - renewal, F.lit(0.0)) / F.lit(30.0),
        "types": _ratio_term(0.10, types, maxima["types"], inverted=True),
    }
    total = None
    for name in prof.churn_factors:
        total = terms[name] if total is None else total + terms[name]
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), total))
    scored = m.withColumn("churn_probability", p)
    tier = risk_tier("churn_probability", RULE_TIERS, prof.churn_tier_closed)
    if prof.churn_tier_closed == "right":
        tier = F.when(F.col("churn_probability") == 0, F.lit(None).cast("string")).otherwise(tier)
    return scored.withColumn("churn_risk_tier", tier)


def churn_risk_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy("churn_risk_tier").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg("churn_probability").alias("avg_churn_probability"),
    )


def churn_threshold_tiers(m: DataFrame) -> DataFrame:
    """High if health < 60 or renewal < 30 days; Medium if health 60..80 or renewal 30..90."""
    h = F.col("health_score")
    d = F.col("days_to_renewal")
    tier = (
        F.when((h < 60) | (d < 30), F.lit("High"))
        .when(h.between(60, 80) | d.between(30, 90), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
    counts = m.groupBy(tier.alias("churn_risk_tier")).agg(F.count(F.lit(1)).alias("customer_count"))
    return share_of_total(counts, "customer_count", "percentage", digits=2)


def churn_labels(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Accounts with a cancellation event or marked inactive; ``churned`` = 1."""
    cancelled = events.where(F.col("event_type") == F.lit(C.CANCELLED)).select("user_id")
    inactive = accounts.where(F.col("is_active") == 0).select("user_id")
    return cancelled.unionByName(inactive).distinct().withColumn("churned", F.lit(1))


def top_churn_risk_accounts(scored: DataFrame, n: int = 10) -> DataFrame:
    """The High-tier accounts with the most ARR, with the tier's count and ARR."""
    high = scored.where(F.col("churn_risk_tier") == "High")
    totals = high.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("annual_revenue"), F.lit(0.0)).alias("arr"),
        )
    ).scalar()
    top = high.orderBy(F.col("annual_revenue").desc(), F.col("user_id").asc()).limit(n)
    return top.select(
        "user_id",
        "plan_type",
        "annual_revenue",
        "churn_probability",
        totals["n"].alias("high_risk_accounts"),
        totals["arr"].alias("high_risk_arr"),
    )


def lifetime_value(scored: DataFrame, years: float = 3.0) -> DataFrame:
    """ARR-to-churn ratio (null when p = 0) and expected ARR retained over ``years``."""
    p = F.col("churn_probability")
    arr = F.col("annual_revenue").cast("double")
    return scored.select(
        "user_id",
        F.try_divide(arr, F.nullif(p, F.lit(0.0))).alias("ltv_ratio"),
        (arr * (F.lit(1.0) - p) * F.lit(float(years))).alias("expected_value"),
    )


def churn_risk_by_health(scored: DataFrame) -> DataFrame:
    return scored.groupBy("churn_risk_tier", "health_tier").agg(F.count(F.lit(1)).alias("accounts"))


DRIVER_METRICS = (
    "health_score",
    "nps_score",
    "logins_30d",
    "unique_features",
    "annual_revenue",
    "support_tickets_last_90d",
    "portfolio_size",
)


def churn_drivers(m: DataFrame, metrics=DRIVER_METRICS) -> DataFrame:
    """Churned (is_active 0) versus active (1) means per metric, and their gap.

    The gap is active minus churned, except for support tickets where more is
    worse and the gap is churned minus active.
    """
    churned = F.col("is_active") != 1
    aggs = []
    for c in metrics:
        aggs.append(F.coalesce(F.avg(F.when(churned, F.col(c).cast("double"))), F.lit(0.0)).alias(f"c__{c}"))
        aggs.append(F.coalesce(F.avg(F.when(~churned, F.col(c).cast("double"))), F.lit(0.0)).alias(f"a__{c}"))
    wide = m.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("metric"), F.col(f"c__{c}").alias("churned_mean"), F.col(f"a__{c}").alias("active_mean"))
            for c in metrics
        ]
    )
    long = wide.select(F.inline(rows))
    diff = F.when(
        F.col("metric") == "support_tickets_last_90d", F.col("churned_mean") - F.col("active_mean")
    ).otherwise(F.col("active_mean") - F.col("churned_mean"))
    return long.withColumn("difference", diff)


def round_columns(df: DataFrame, columns, digits: int = 2) -> DataFrame:
    return df.withColumns({c: round_half_up(c, digits) for c in columns})
