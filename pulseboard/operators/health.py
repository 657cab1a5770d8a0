"""Health scoring: four weighted components, the health score, tiers and renewal risk.

``health = 0.40 usage + 0.30 business value + 0.20 sentiment + 0.10 engagement``,
clipped to 0..100.  Tiers: Red below 60, Yellow below 80, otherwise Green, always
from the unrounded score.  An account is at renewal risk when it renews within
90 days (overdue included) and scores below 60.

The business-value component normalises ARR by the largest ARR of *all*
accounts, so one account can move every score: score first, filter afterwards.
The maximum is an uncorrelated scalar subquery over the account table, computed
once and used as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.functions.columns import cap, step_score
from pulseboard.functions.frames import equal_width_histogram, share_of_total


def plan_score(plan: Column) -> Column:
    expr = None
    for name, score in C.PLAN_SCORES.items():
        cond = plan == F.lit(name)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return F.coalesce(expr, F.lit(0.0))


def usage_columns(prof: C.Profile) -> dict:
    core = F.col("property_added_count") + F.col("tenant_added_count") + F.col("lease_signed_count")
    return {
        "login_score": cap("logins_30d", 20),
        "session_score": cap("avg_session_30d", 30),
        "core_usage_score": step_score(core, prof.core_usage),
        "adoption_score": cap("unique_features", 5),
        "recency_score": step_score("days_since_last_activity", prof.recency),
    }


def usage_component() -> Column:
    return (
        F.lit(0.15) * F.col("login_score")
        + F.lit(0.10) * F.col("session_score")
        + F.lit(0.30) * F.col("core_usage_score")
        + F.lit(0.25) * F.col("adoption_score")
        + F.lit(0.20) * F.col("recency_score")
    )


def business_columns(max_arr: Column) -> dict:
    m = F.coalesce(F.nullif(max_arr, F.lit(0.0)), F.lit(1.0))
    return {
        "arr_score": F.lit(100.0) * F.col("annual_revenue").cast("double") / m,
        "portfolio_score": F.when(F.col("portfolio_size").isNotNull(), cap("portfolio_size", 20)),
        "plan_score": plan_score(F.col("plan_type")),
        "payment_score": cap("rent_payment_received_count", 10),
    }


def business_component(prof: C.Profile) -> Column:
    w = prof.business_weights
    expr = (
        F.lit(w["arr"]) * F.col("arr_score")
        + F.lit(w["portfolio"]) * F.col("portfolio_score")
        + F.lit(w["plan"]) * F.col("plan_score")
    )
    if "payments" in w:
        expr = expr + F.lit(w["payments"]) * F.col("payment_score")
    return expr


def sentiment_columns(prof: C.Profile) -> dict:
    return {
        "nps_normalized": (F.col("nps_score").cast("double") + F.lit(100.0)) / F.lit(2.0),
        "support_health": F.coalesce(step_score("support_tickets_last_90d", prof.support), F.lit(0.0)),
    }


def sentiment_component() -> Column:
    return F.lit(0.6) * F.col("nps_normalized") + F.lit(0.4) * F.col("support_health")


def engagement_columns() -> dict:
    return {
        "training_score": cap("trainings_attended", 3),
        "reporting_score": cap("report_generated_count", 10),
        # not capped: a 31-day month of daily activity scores above 100
        "consistency_score": F.lit(100.0) * F.col("active_days_30d").cast("double") / F.lit(30.0),
    }


def engagement_component() -> Column:
    return (
        F.lit(0.3) * F.col("training_score")
        + F.lit(0.3) * F.col("reporting_score")
        + F.lit(0.4) * F.col("consistency_score")
    )


def health_tier(score) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s < F.lit(C.HEALTH_RED_BELOW), F.lit("Red"))
        .when(s < F.lit(C.HEALTH_YELLOW_BELOW), F.lit("Yellow"))
        .when(s.isNotNull(), F.lit("Green"))
    )


def add_health_scores(features: DataFrame, max_arr: Column, prof="documented") -> DataFrame:
    """Add component sub-scores, the four components, health score, tier and renewal risk.

    ``features`` is the output of :func:`pulseboard.operators.features.account_features`;
    ``max_arr`` is the largest ARR over all accounts (a scalar column).
    """
    prof = C.profile(prof)
    m = features.withColumns(usage_columns(prof))
    m = m.withColumns(business_columns(max_arr))
    m = m.withColumns(sentiment_columns(prof))
    m = m.withColumns(engagement_columns())
    m = m.withColumns(
        {
            "usage_score": usage_component(),
            "business_value_score": business_component(prof),
            "sentiment_score": sentiment_component(),
            "engagement_score": engagement_component(),
        }
    )
    w = C.HEALTH_WEIGHTS
    raw = (
        F.lit(w["usage"]) * F.col("usage_score")
        + F.lit(w["business_value"]) * F.col("business_value_score")
        + F.lit(w["sentiment"]) * F.col("sentiment_score")
        + F.lit(w["engagement"]) * F.col("engagement_score")
    )
    score = F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.coalesce(raw, F.lit(0.0)))) if prof.clip else raw
    m = m.withColumn("health_score", score)
    at_risk = (F.col("days_to_renewal") <= F.lit(C.RENEWAL_RISK_DAYS)) & (F.col("health_score") < F.lit(C.HEALTH_RED_BELOW))
    return m.withColumns(
        {
            "health_tier": health_tier("health_score"),
            "at_renewal_risk": F.when(at_risk, F.lit(1)).otherwise(F.lit(0)),
        }
    )


def warehouse_health(features: DataFrame, max_arr: Column) -> DataFrame:
    """Scores under the ``warehouse`` profile at full precision, one row per account of ``features``.

    Unknown revenue, portfolio or NPS leave the scores that need them unknown, and so does a largest revenue of 0.
    Accounts without a health score are in tier Red and not at renewal risk.
    """
    known = features.withColumn("annual_revenue", F.when(max_arr > 0, F.col("annual_revenue")))
    scored = add_health_scores(known, max_arr, "warehouse")
    return scored.withColumn("health_tier", F.coalesce("health_tier", F.lit("Red"))).select(*HEALTH_COLUMNS)


HEALTH_COLUMNS = [
    "user_id",
    "usage_score",
    "business_value_score",
    "sentiment_score",
    "engagement_score",
    "health_score",
    "health_tier",
    "days_to_renewal",
    "at_renewal_risk",
]


# --- reports over a scored master table ------------------------------------------


def filter_status(m: DataFrame, status: str = "all", null_is_inactive: bool = True) -> DataFrame:
    """``all``, ``active`` (is_active = 1) or ``inactive`` (0, or null when ``null_is_inactive``)."""
    if status == "all":
        return m
    if status == "active":
        return m.where(F.col("is_active") == 1)
    if status == "inactive":
        cond = F.col("is_active") == 0
        if null_is_inactive:
            cond = cond | F.col("is_active").isNull()
        return m.where(cond)
    raise ValueError(f"status must be all, active or inactive, not {status!r}")


def health_kpis(m: DataFrame, raw_nps: str = "nps_score") -> DataFrame:
    """Red accounts, renewal-risk accounts, detractors (NPS < 0) and mean health."""
    return m.agg(
        F.count_if(F.col("health_tier") == "Red").alias("red_accounts"),
        F.count_if(F.col("at_renewal_risk") == 1).alias("renewal_risk_accounts"),
        F.count_if(F.col(raw_nps) < 0).alias("detractors"),
        F.coalesce(F.avg("health_score"), F.lit(0.0)).alias("avg_health_score"),
    )


def health_distribution(m: DataFrame) -> DataFrame:
    counts = m.groupBy("health_tier").agg(F.count(F.lit(1)).alias("accounts"))
    return share_of_total(counts, "accounts")


def health_histogram(m: DataFrame, bins: int = 20) -> DataFrame:
    return equal_width_histogram(m, "health_score", bins, by=["health_tier"])


def health_component_means(m: DataFrame) -> DataFrame:
    means = m.agg(
        F.avg("usage_score").alias("usage"),
        F.avg("business_value_score").alias("business_value"),
        F.avg("sentiment_score").alias("sentiment"),
        F.avg("engagement_score").alias("engagement"),
    )
    return means.unpivot([], ["usage", "business_value", "sentiment", "engagement"], "component", "mean_score")


RENEWAL_BANDS = (("0-30", None, 30), ("31-60", 30, 60), ("61-90", 60, 90))


def renewal_band_grid(m: DataFrame) -> DataFrame:
    """Accounts renewing within 90 days by tier and band; all nine cells, zero-filled."""
    d = F.col("days_to_renewal")
    band = F.when(d <= 30, F.lit("0-30")).when(d <= 60, F.lit("31-60")).when(d <= 90, F.lit("61-90"))
    counts = (
        m.where(d.isNotNull() & (d <= 90))
        .groupBy("health_tier", band.alias("renewal_band"))
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    spark = m.sparkSession
    grid = spark.createDataFrame(
        [(t, b[0]) for t in C.HEALTH_TIERS for b in RENEWAL_BANDS], "health_tier string, renewal_band string"
    )
    return grid.join(counts, ["health_tier", "renewal_band"], "left").select(
        "health_tier", "renewal_band", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts")
    )


def _top(m: DataFrame, cond: Column, n: int, order: list[Column], cols: list) -> DataFrame:
    return m.where(cond).orderBy(*order).limit(n).select(*cols)


def top_red_accounts(m: DataFrame, n: int = 20) -> DataFrame:
    return _top(
        m,
        F.col("health_tier") == "Red",
        n,
        [F.col("annual_revenue").desc(), F.col("user_id").asc()],
        ["user_id", "plan_type", "annual_revenue", "health_score", "days_to_renewal", "nps_score", "support_tickets_last_90d"],
    )


def top_detractors(m: DataFrame, n: int = 10, raw_nps: str = "nps_score") -> DataFrame:
    return _top(
        m,
        F.col(raw_nps) < 0,
        n,
        [F.col("annual_revenue").desc(), F.col("user_id").asc()],
        ["user_id", "plan_type", "annual_revenue", "nps_score", "health_score"],
    )


def top_at_risk_accounts(m: DataFrame, n: int = 10) -> DataFrame:
    """The renewal-risk accounts with the most ARR; health rounded after selection."""
    top = _top(
        m,
        F.col("at_renewal_risk") == 1,
        n,
        [F.col("annual_revenue").desc(), F.col("user_id").asc()],
        ["user_id", "plan_type", "annual_revenue", "health_score", "days_to_renewal", "nps_score"],
    )
    return top.withColumn("health_score", F.round("health_score", 2))


def renewal_priority(m: DataFrame, n: int = 10) -> DataFrame:
    """Renewal-risk accounts by (ARR / 1000) * (90 - days_to_renewal) / 90."""
    scored = m.where(F.col("at_renewal_risk") == 1).withColumn(
        "priority_score",
        (F.col("annual_revenue") / F.lit(1000.0)) * (F.lit(90.0) - F.col("days_to_renewal")) / F.lit(90.0),
    )
    return scored.orderBy(F.col("priority_score").desc(), F.col("user_id").asc()).limit(n).select(
        "user_id", "annual_revenue", "days_to_renewal", "health_score", "priority_score"
    )


def renewal_exposure(m: DataFrame) -> DataFrame:
    risk = F.col("at_renewal_risk") == 1
    return m.agg(
        F.count_if(risk).alias("renewal_risk_accounts"),
        F.coalesce(F.sum(F.when(risk, F.col("annual_revenue"))), F.lit(0.0)).alias("arr_at_risk"),
    )


def component_table(m: DataFrame, which: str) -> DataFrame:
    """One component's sub-scores per account (usage, business_value, sentiment, engagement)."""
    cols = {
        "usage": ["login_score", "session_score", "core_usage_score", "adoption_score", "recency_score", "usage_score"],
        "business_value": ["arr_score", "portfolio_score", "plan_score", "business_value_score"],
        "sentiment": ["nps_normalized", "support_health", "sentiment_score"],
        "engagement": ["training_score", "reporting_score", "consistency_score", "engagement_score"],
    }[which]
    return m.select("user_id", *cols)
