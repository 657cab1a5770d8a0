"""Success-manager (CSM) workload reports.

Only accounts with ``success_manager_assigned = 1`` and a non-null ``csm_id``
count toward a manager; ids are compared as stored text, so ``' CSM3'`` and
``'csm3'`` are different managers.  The status filter applies after scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import round_half_up, safe_ratio
from pulseboard.functions.frames import global_positions
from pulseboard.functions.quantiles import exact_median


def assigned(m: DataFrame) -> DataFrame:
    return m.where((F.col("success_manager_assigned") == 1) & F.col("csm_id").isNotNull())


def csm_workload(m: DataFrame) -> DataFrame:
    tier = F.col("health_tier")
    return (
        assigned(m)
        .groupBy("csm_id")
        .agg(
            F.count(F.lit(1)).alias("account_count"),
            F.sum("annual_revenue").alias("total_arr"),
            F.avg("health_score").alias("avg_health_score"),
            F.count_if(F.col("at_renewal_risk") == 1).alias("renewal_risk_count"),
            F.count_if(tier == "Red").alias("red_health_count"),
            F.count_if(tier == "Yellow").alias("yellow_health_count"),
        )
        .orderBy(F.col("account_count").desc(), F.col("csm_id"))
    )


def csm_plan_mix(m: DataFrame) -> DataFrame:
    return (
        assigned(m)
        .where(F.col("plan_type").isNotNull())
        .groupBy("csm_id", "plan_type")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum("annual_revenue").alias("total_arr"))
    )


def csm_performance(m: DataFrame) -> DataFrame:
    """Per manager: accounts, ARR, health mean and spread, NPS, at-risk and tickets; 2 decimals."""
    out = (
        assigned(m)
        .groupBy("csm_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("annual_revenue").alias("total_arr"),
            F.avg("annual_revenue").alias("avg_arr"),
            F.avg("health_score").alias("avg_health"),
            F.stddev_samp("health_score").alias("health_stddev"),
            F.avg(F.col("nps_score").cast("double")).alias("avg_nps"),
            F.count_if(F.col("at_renewal_risk") == 1).alias("at_risk"),
            F.sum(F.col("support_tickets_last_90d").cast("long")).alias("total_tickets"),
        )
    )
    return out.withColumns(
        {c: round_half_up(c, 2) for c in ("total_arr", "avg_arr", "avg_health", "health_stddev", "avg_nps")}
    )


def csm_kpis(m: DataFrame) -> DataFrame:
    out = assigned(m).agg(
        F.count_distinct("csm_id").alias("active_csms"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.coalesce(F.col("annual_revenue"), F.lit(0.0))), F.lit(0.0)).alias("arr"),
    )
    return out.select(
        "active_csms",
        safe_ratio("n", "active_csms", 0.0).alias("avg_accounts_per_csm"),
        safe_ratio("arr", "active_csms", 0.0).alias("avg_arr_per_csm"),
    )


def unassigned_high_value(m: DataFrame, median_of: str = "unassigned") -> DataFrame:
    """Unassigned accounts whose ARR is strictly above the median ARR.

    ``median_of`` is ``unassigned`` (the median over unassigned accounts) or
    ``all`` (over all accounts).
    """
    unassigned = m.where(F.col("success_manager_assigned") == 0)
    base = unassigned if median_of == "unassigned" else m
    med = F.lit(exact_median(base, "annual_revenue")).cast("double")
    high = unassigned.where(F.col("annual_revenue") > med)
    count = high.agg(F.count(F.lit(1))).scalar()
    return high.select("user_id", "plan_type", "annual_revenue", count.alias("high_value_count"))


def csm_roster(accounts: DataFrame) -> DataFrame:
    """Distinct stored csm_id values with their 1-based rank in code-point order.

    The rank comes from a range-partitioned sort with per-partition offsets,
    so no task holds all ids however many managers there are.
    """
    ids = accounts.where(F.col("csm_id").isNotNull()).select("csm_id").distinct()
    ranked = global_positions(ids, [F.col("csm_id").asc()])
    return ranked.select("csm_id", F.col("position").cast("int").alias("position"))


def csm_efficiency(m: DataFrame) -> DataFrame:
    """Per manager: accounts, ARR per account and the spread (sample deviation) of health."""
    return (
        assigned(m)
        .groupBy("csm_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.avg("annual_revenue").alias("arr_per_account"),
            F.stddev_samp("health_score").alias("health_stddev"),
        )
    )
