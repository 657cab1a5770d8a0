"""Executive, revenue and NPS reports over accounts and the scored master table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.functions.columns import bin_label, pct
from pulseboard.functions.frames import share_of_total
from pulseboard.functions.quantiles import exact_group_percentiles, pivot_percentiles


def summary_stats(scored: DataFrame, accounts: DataFrame) -> DataFrame:
    """Headline figures; ``scored`` is the master with rule churn, ``accounts`` as stored."""
    from pulseboard.operators.retention import revenue_retention_overall

    rr = revenue_retention_overall(accounts).select(F.struct("overall_grr", "overall_nrr")).scalar()
    out = scored.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("is_active") == 1).alias("active_users"),
        F.count_if(F.col("is_active") == 0).alias("inactive_users"),
        F.coalesce(F.sum("annual_revenue"), F.lit(0.0)).alias("total_arr"),
        F.avg("annual_revenue").alias("avg_arr"),
        F.avg(F.col("nps_score").cast("double")).alias("avg_nps"),
        F.count_if(F.col("churn_risk_tier") == "High").alias("high_risk_users"),
        F.count_if(F.col("at_renewal_risk") == 1).alias("renewal_risk_users"),
    )
    return out.select(
        "*",
        rr["overall_grr"].alias("grr"),
        rr["overall_nrr"].alias("nrr"),
        pct(F.col("inactive_users"), F.col("total_users")).alias("churn_rate"),
    )


def plan_order(plan) -> F.Column:
    p = F.col(plan) if isinstance(plan, str) else plan
    expr = None
    for name, order in C.PLAN_ORDER.items():
        expr = F.when(p == name, F.lit(order)) if expr is None else expr.when(p == name, F.lit(order))
    return expr.otherwise(F.lit(len(C.PLAN_ORDER) + 1))


def plan_distribution(accounts: DataFrame) -> DataFrame:
    arr = F.coalesce(F.col("annual_revenue"), F.lit(0.0))
    counts = (
        accounts.where(F.col("plan_type").isNotNull())
        .groupBy("plan_type")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum(arr).alias("total_arr"), F.avg(arr).alias("avg_arr"))
    )
    out = share_of_total(counts, "accounts").withColumn("plan_order", plan_order("plan_type"))
    return out.select("plan_type", "plan_order", "accounts", "share", "total_arr", "avg_arr").orderBy(
        "plan_order", "plan_type"
    )


def arr_by_plan(accounts: DataFrame) -> DataFrame:
    arr = F.coalesce(F.col("annual_revenue"), F.lit(0.0))
    return (
        accounts.where(F.col("plan_type").isNotNull())
        .groupBy("plan_type")
        .agg(
            F.sum(arr).alias("total_arr"),
            F.avg(arr).alias("avg_arr"),
            F.count(F.lit(1)).alias("user_count"),
            F.min(arr).alias("min_arr"),
            F.max(arr).alias("max_arr"),
        )
    )


def revenue_at_risk(m: DataFrame) -> DataFrame:
    """ARR of Red and of Yellow accounts and their total (three rows, 0 when empty)."""
    tier = F.col("health_tier")
    arr = F.col("annual_revenue")
    sums = m.agg(
        F.coalesce(F.sum(F.when(tier == "Red", arr)), F.lit(0.0)).alias("Red"),
        F.coalesce(F.sum(F.when(tier == "Yellow", arr)), F.lit(0.0)).alias("Yellow"),
    ).withColumn("Total", F.col("Red") + F.col("Yellow"))
    return sums.unpivot([], ["Red", "Yellow", "Total"], "health_tier", "arr")


def _expansion(m: DataFrame) -> DataFrame:
    return m.where((F.col("health_tier") == "Green") & F.col("plan_type").isin("starter", "pro"))


def expansion_summary(m: DataFrame) -> DataFrame:
    return _expansion(m).agg(
        F.count(F.lit(1)).alias("expansion_accounts"),
        F.coalesce(F.sum("annual_revenue"), F.lit(0.0)).alias("expansion_arr"),
    )


def top_expansion_accounts(m: DataFrame, n: int = 10) -> DataFrame:
    return (
        _expansion(m)
        .orderBy(F.col("annual_revenue").desc(), F.col("user_id").asc())
        .limit(n)
        .select("user_id", "plan_type", "annual_revenue", "health_score", "portfolio_size", "nps_score")
    )


def arr_distribution(accounts: DataFrame) -> DataFrame:
    arr = F.coalesce(F.col("annual_revenue"), F.lit(0.0))
    bucket = bin_label(arr, C.ARR_BUCKETS)
    return (
        accounts.where(F.col("plan_type").isNotNull())
        .select(bucket.alias("arr_bucket"), "plan_type")
        .where(F.col("arr_bucket").isNotNull())
        .groupBy("arr_bucket", "plan_type")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles (linear), 1.5 IQR whiskers at the nearest data values, outlier count."""
    quartiles = pivot_percentiles(
        exact_group_percentiles(df, value, [by], [25, 50, 75]), [by], {25: "q1", 50: "median", 75: "q3"}
    )
    q = df.groupBy(by).agg(F.count(F.lit(1)).alias("n")).join(quartiles, by, "left")
    q = q.select(by, "n", "q1", "median", "q3").withColumns(
        {
            "_lo": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    v = F.col(value)
    whiskers = (
        df.join(q.select(by, "_lo", "_hi"), by)
        .groupBy(by)
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
            F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
        )
    )
    return q.drop("_lo", "_hi").join(whiskers, by)


def revenue_per_property(accounts: DataFrame) -> DataFrame:
    vals = accounts.where((F.col("portfolio_size") > 0) & F.col("plan_type").isNotNull()).select(
        "plan_type",
        (F.coalesce(F.col("annual_revenue"), F.lit(0.0)) / F.col("portfolio_size").cast("double")).alias("value"),
    )
    return box_stats(vals, "value", "plan_type").select(
        "plan_type", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def recent_active_share(with_idle: DataFrame, days: int = 90) -> DataFrame:
    """Accounts idle at most ``days`` (``idle_days`` column): how many are active."""
    recent = F.col("idle_days") <= days
    out = with_idle.agg(
        F.count_if(recent).alias("recent_accounts"),
        F.count_if(recent & (F.col("is_active") == 1)).alias("recent_active"),
    )
    return out.withColumn("active_share", pct(F.col("recent_active"), F.col("recent_accounts")))


def nps_by_plan(accounts: DataFrame) -> DataFrame:
    return (
        accounts.where(F.col("plan_type").isNotNull() & F.col("nps_score").isNotNull())
        .groupBy("plan_type")
        .agg(F.avg(F.col("nps_score").cast("double")).alias("avg_nps"))
        .orderBy(F.col("avg_nps").desc(), F.col("plan_type"))
    )


NPS_CATEGORIES = (("Detractor", -101, 0), ("Passive", 0, 50), ("Promoter", 50, 100))


def nps_segments(accounts: DataFrame) -> DataFrame:
    """Detractors (-100..0], passives (0..50], promoters (50..100] and the net score."""
    cat = bin_label("nps_score", NPS_CATEGORIES)
    out = accounts.where(F.col("nps_score").isNotNull()).select(cat.alias("c")).agg(
        F.count_if(F.col("c") == "Detractor").alias("detractors"),
        F.count_if(F.col("c") == "Passive").alias("passives"),
        F.count_if(F.col("c") == "Promoter").alias("promoters"),
    )
    total = F.col("detractors") + F.col("passives") + F.col("promoters")
    return out.withColumn("net_score", pct(F.col("promoters") - F.col("detractors"), total))


def nps_summary(accounts: DataFrame) -> DataFrame:
    """Mean, range and counts with the 0-10 survey thresholds (>= 9, 7..8, <= 6)."""
    n = F.col("nps_score")
    return accounts.where(n.isNotNull()).agg(
        F.avg(n.cast("double")).alias("avg_nps"),
        F.min(n).alias("min_nps"),
        F.max(n).alias("max_nps"),
        F.count(F.lit(1)).alias("total_responses"),
        F.count_if(n >= 9).alias("promoters"),
        F.count_if((n >= 7) & (n <= 8)).alias("passives"),
        F.count_if(n <= 6).alias("detractors"),
    )


def nps_distribution(accounts: DataFrame) -> DataFrame:
    n = F.col("nps_score")
    cat = F.when(n >= 9, F.lit("Promoter")).when(n >= 7, F.lit("Passive")).otherwise(F.lit("Detractor"))
    return (
        accounts.where(n.isNotNull())
        .groupBy((F.floor(n / F.lit(10)) * 10).cast("int").alias("nps_bucket"), cat.alias("nps_category"))
        .agg(F.count(F.lit(1)).alias("customer_count"), F.avg(n.cast("double")).alias("avg_nps_in_bucket"))
    )


def high_support_accounts(accounts: DataFrame, threshold: int = 10) -> DataFrame:
    return accounts.where(F.col("support_tickets_last_90d") > threshold).agg(
        F.count(F.lit(1)).alias("accounts"), F.avg(F.col("nps_score").cast("double")).alias("avg_nps")
    )
