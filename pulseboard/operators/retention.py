"""Cohort retention and revenue retention.

Cohort retention pre-aggregates the event log to one row per (account, event
month) before joining the accounts, so the join and the final count see at
most one row per account and month.  Offsets are calendar-month differences
and may be negative for events before the sign-up month; months without
activity have no row.

Revenue retention has no revenue history: MRR is ARR / 12 of the current
snapshot, an account is churned when ``is_active = 0`` (null counts as
retained), and net equals gross retention because there is no expansion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.functions.columns import day_diff, first_of_month, month_index, pct, round_half_up
from pulseboard.functions.frames import equal_width_histogram


def cohort_retention(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Per cohort month and months since sign-up: active accounts, cohort size, rate."""
    acct = accounts.select(
        "user_id",
        first_of_month("signup_date").alias("cohort_month"),
        month_index("signup_date").alias("signup_month"),
    )
    active_months = events.select("user_id", month_index("event_ts").alias("event_month")).distinct()
    active = (
        active_months.join(acct, "user_id")
        .withColumn("months_since_signup", (F.col("event_month") - F.col("signup_month")).cast("int"))
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = acct.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since_signup",
        "active_users",
        "cohort_users",
        (F.lit(100.0) * F.col("active_users") / F.col("cohort_users")).alias("retention_rate"),
    )


def cohort_retention_first_year(retention: DataFrame) -> DataFrame:
    return (
        retention.where(F.col("months_since_signup") <= 12)
        .select(
            F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
            "cohort_users",
            F.col("months_since_signup").alias("month"),
            "active_users",
            round_half_up("retention_rate", 2).alias("retention_rate"),
        )
        .orderBy(F.col("cohort").desc(), F.col("month").asc())
    )


def latest_cohort_matrix(retention: DataFrame, last: int = 12) -> DataFrame:
    """Rates of the latest cohorts over every offset between their smallest and largest.

    The grid is generated per cohort with ``sequence``; cells without a row
    stay null.
    """
    cohorts = retention.groupBy("cohort_month").agg(
        F.min("months_since_signup").alias("lo"), F.max("months_since_signup").alias("hi")
    )
    latest = cohorts.orderBy(F.col("cohort_month").desc()).limit(last)
    bounds = latest.agg(F.struct(F.min("lo").alias("lo"), F.max("hi").alias("hi"))).scalar()
    grid = latest.select(
        "cohort_month", F.explode(F.sequence(bounds["lo"], bounds["hi"])).alias("months_since_signup")
    )
    return grid.join(
        retention.select("cohort_month", "months_since_signup", "retention_rate"),
        ["cohort_month", "months_since_signup"],
        "left",
    )


def retention_kpis(scored: DataFrame, as_of: dt.date = C.AS_OF_DATE) -> DataFrame:
    """Churn rate, High churn-risk accounts, mean account age and retained accounts."""
    return scored.agg(
        pct(F.count_if(F.col("is_active") == 0), F.count(F.lit(1))).alias("churn_rate"),
        F.count_if(F.col("churn_risk_tier") == "High").alias("high_risk_accounts"),
        F.avg(day_diff("signup_date", F.lit(as_of)).cast("double")).alias("avg_account_age_days"),
        F.count_if(F.col("is_active") == 1).alias("retained_accounts"),
    )


def churn_by_plan(accounts: DataFrame) -> DataFrame:
    churned = F.coalesce(F.col("is_active"), F.lit(0)) == 0
    return (
        accounts.where(F.col("plan_type").isNotNull())
        .groupBy("plan_type")
        .agg(F.count(F.lit(1)).alias("total_users"), F.count_if(churned).alias("churned_users"))
        .withColumn("churn_rate", F.lit(100.0) * F.col("churned_users") / F.col("total_users"))
    )


def account_age_histogram(accounts: DataFrame, bins: int = 30, as_of: dt.date = C.AS_OF_DATE) -> DataFrame:
    ages = accounts.select(day_diff("signup_date", F.lit(as_of)).alias("age"))
    return equal_width_histogram(ages, "age", bins)


# --- revenue retention --------------------------------------------------------------


def _mrr_columns(accounts: DataFrame) -> DataFrame:
    mrr = F.coalesce(F.col("annual_revenue"), F.lit(0.0)) / F.lit(12.0)
    churned = F.col("is_active") == 0
    return accounts.withColumns(
        {
            "mrr": mrr,
            "retained_mrr": F.when(churned, F.lit(0.0)).otherwise(mrr),
            "churned_mrr": F.when(churned, mrr).otherwise(F.lit(0.0)),
        }
    )


def _retention_ratio(num: str, den: str):
    return pct(F.col(num), F.col(den))


def revenue_retention_by_cohort(accounts: DataFrame) -> DataFrame:
    a = _mrr_columns(accounts).withColumn("cohort_month", first_of_month("signup_date"))
    out = a.groupBy("cohort_month").agg(
        F.sum("mrr").alias("starting_mrr"),
        F.sum("retained_mrr").alias("current_mrr"),
        F.sum("churned_mrr").alias("churned_mrr"),
        F.count(F.lit(1)).alias("cohort_size"),
    )
    grr = _retention_ratio("current_mrr", "starting_mrr")
    return out.withColumns({"grr": grr, "nrr": grr})


def revenue_retention_overall(accounts: DataFrame) -> DataFrame:
    a = _mrr_columns(accounts)
    out = a.agg(F.sum("retained_mrr").alias("r"), F.sum("mrr").alias("m"))
    grr = _retention_ratio("r", "m")
    return out.select(grr.alias("overall_grr"), grr.alias("overall_nrr"))


def revenue_retention_monthly(accounts: DataFrame, as_of: dt.date = C.AS_OF_DATE) -> DataFrame:
    """Per cohort month, for cohorts that signed up before the snapshot month."""
    current_month = dt.date(as_of.year, as_of.month, 1)
    a = _mrr_columns(accounts).where(F.col("signup_date") < F.lit(current_month))
    out = a.groupBy(first_of_month("signup_date").alias("cohort_month")).agg(
        F.sum("retained_mrr").alias("retained_mrr"), F.sum("mrr").alias("mrr")
    )
    grr = _retention_ratio("retained_mrr", "mrr")
    return out.withColumns({"grr": grr, "nrr": grr})


def revenue_retention_by_plan(accounts: DataFrame) -> DataFrame:
    a = _mrr_columns(accounts).where(F.col("plan_type").isNotNull())
    out = a.groupBy("plan_type").agg(
        F.sum("mrr").alias("mrr"), F.sum("retained_mrr").alias("retained_mrr"), F.sum("churned_mrr").alias("churned_mrr")
    )
    grr = _retention_ratio("retained_mrr", "mrr")
    return out.withColumns({"grr": grr, "nrr": grr})
