"""Profiling, data quality, distribution statistics and per-account labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.functions.columns import day_diff
from pulseboard.functions.quantiles import exact_group_percentiles, exact_percentiles_global, pivot_percentiles

# The account columns the data browser shows (count reported by dataset_overview).
BROWSER_ACCOUNT_COLUMNS = (
    "user_id",
    "signup_date",
    "plan_type",
    "portfolio_size",
    "annual_revenue",
    "is_active",
    "nps_score",
    "support_tickets_last_90d",
    "health_score",
    "health_tier",
    "churn_probability",
    "churn_risk_tier",
    "csm_id",
    "renewal_due_date",
    "days_to_renewal",
)


def dataset_overview(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct accounts, distinct events, browser columns and distinct event types."""
    n_events = events.agg(F.count(F.lit(1))).scalar()
    n_types = events.where(F.col("event_type").isNotNull()).select("event_type").distinct().agg(F.count(F.lit(1))).scalar()
    return accounts.agg(F.count(F.lit(1)).alias("total_users")).select(
        "total_users",
        n_events.alias("total_events"),
        F.lit(len(BROWSER_ACCOUNT_COLUMNS)).alias("user_attributes"),
        n_types.alias("event_types"),
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count and simple type name of every column, from one aggregate."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


DESCRIBED_COLUMNS = ("portfolio_size", "annual_revenue", "nps_score", "support_tickets_last_90d")


def describe_numeric(accounts: DataFrame, columns=DESCRIBED_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, linear quartiles and max per column, non-null values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    long = accounts.select(F.inline(pairs)).where(F.col("v").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    # all columns' quartiles in one distributed percentile job over the stacked values
    quartiles = pivot_percentiles(
        exact_group_percentiles(long, "v", ["column_name"], [25, 50, 75]), ["column_name"], {25: "q25", 50: "q50", 75: "q75"}
    )
    names = accounts.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(stats, "column_name", "left").join(quartiles, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def portfolio_quality(accounts: DataFrame) -> DataFrame:
    p = F.col("portfolio_size")
    return accounts.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(p.isNull()).alias("null_count"),
        F.count_if(p < 1).alias("below_one"),
        F.count_if(p == 0).alias("zero_count"),
        F.min(p).alias("min_size"),
        F.max(p).alias("max_size"),
    )


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation over complete pairs; null for fewer than two pairs or a constant column."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    out = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp(xs, ys).alias("_c"),
        F.stddev_samp(xs).alias("_sx"),
        F.stddev_samp(ys).alias("_sy"),
    )
    return out.select("pairs", F.try_divide(F.col("_c"), F.nullif(F.col("_sx") * F.col("_sy"), F.lit(0.0))).alias("correlation"))


def metric_validation(scored: DataFrame, activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts breaking each range rule; nulls break no rule.

    ``scored``: master with health and rule churn; ``activity``: per-account event
    metrics; ``accounts``: stored account fields.
    """
    counts = [
        "total_events",
        "events_30d",
        "events_60d",
        "events_90d",
        "active_days_30d",
        "active_days_60d",
        "active_days_90d",
    ]
    a = (
        scored.select("user_id", "health_score", "churn_probability")
        .join(accounts.select("user_id", "nps_score", "annual_revenue"), "user_id")
        .join(activity.select("user_id", "days_since_last_activity", *counts), "user_id", "left")
    )
    any_negative = F.lit(False)
    for c in counts:
        any_negative = any_negative | F.coalesce(F.col(c) < 0, F.lit(False))
    rules = {
        "health_range": (F.col("health_score") < 0) | (F.col("health_score") > 100),
        "probability_range": (F.col("churn_probability") < 0) | (F.col("churn_probability") > 1),
        "nps_range": (F.col("nps_score") < -100) | (F.col("nps_score") > 100),
        "idle_days_negative": F.col("days_since_last_activity") < 0,
        "counts_negative": any_negative,
        "arr_negative": F.col("annual_revenue") < 0,
    }
    wide = a.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    return wide.unpivot([], list(rules), "rule", "violations")


def metric_percentiles(m: DataFrame) -> DataFrame:
    """Exact ARR percentiles 25/50/75/90 and health percentiles 25/50/75.

    Computed by distributed rank selection (:mod:`pulseboard.functions.quantiles`),
    so no task ever holds the whole column.
    """
    pairs = F.array(
        F.struct(F.lit("annual_revenue").alias("metric"), F.col("annual_revenue").cast("double").alias("v")),
        F.struct(F.lit("health_score").alias("metric"), F.col("health_score").cast("double").alias("v")),
    )
    stacked = m.select(F.inline(pairs))
    # both metrics in one job; ARR also gets its 90th percentile
    rows = exact_group_percentiles(stacked, "v", ["metric"], [25, 50, 75, 90])
    wanted = (F.col("metric") == "annual_revenue") | (F.col("percentile") < 90)
    return rows.where(wanted).select("metric", F.col("percentile").cast("int").alias("percentile"), "value")


def approx_metric_percentiles(m: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles within a rank error of 1 / ``accuracy`` (values are actual data points).

    ``percentile_approx`` keeps a bounded summary per partition and merges the
    summaries, so its memory does not grow with the number of accounts.
    """
    # both sketches in one aggregate, so the master table is scanned once
    sketches = m.agg(
        F.percentile_approx("annual_revenue", [p / 100 for p in (25, 50, 75, 90)], accuracy).cast("array<double>").alias("a"),
        F.percentile_approx("health_score", [p / 100 for p in (25, 50, 75)], accuracy).cast("array<double>").alias("h"),
    )
    rows = [F.struct(F.lit("annual_revenue").alias("metric"), F.lit(p).alias("percentile"), F.col("a")[i].alias("value")) for i, p in enumerate((25, 50, 75, 90))]
    rows += [F.struct(F.lit("health_score").alias("metric"), F.lit(p).alias("percentile"), F.col("h")[i].alias("value")) for i, p in enumerate((25, 50, 75))]
    return sketches.select(F.inline(F.array(*rows)))


def renewal_proximity(accounts: DataFrame, as_of: dt.date = C.AS_OF_DATE) -> DataFrame:
    d = day_diff(F.lit(as_of), "renewal_due_date")
    window = (
        F.when(d <= 30, F.lit("Immediate"))
        .when(d <= 90, F.lit("Near-term"))
        .when(d <= 180, F.lit("Mid-term"))
        .when(d.isNotNull(), F.lit("Long-term"))
    )
    return accounts.select("user_id", d.alias("days_to_renewal"), window.alias("renewal_window"))


def usage_intensity(m: DataFrame) -> DataFrame:
    """Power (>= p75 of 30-day events), Light (< p25) or Regular; Power wins ties."""
    q = exact_percentiles_global(m, "events_30d", [25, 75])
    e = F.col("events_30d")
    label = F.when(e >= F.lit(q[75]), F.lit("Power")).when(e < F.lit(q[25]), F.lit("Light")).otherwise(F.lit("Regular"))
    return m.select("user_id", e.cast("long").alias("events_30d"), label.alias("usage_intensity"))


def recency_status(with_idle: DataFrame) -> DataFrame:
    d = F.col("idle_days")
    label = (
        F.when(d <= 7, F.lit("Recent"))
        .when(d <= 30, F.lit("Active"))
        .when(d <= 90, F.lit("At Risk"))
        .otherwise(F.lit("Inactive"))
    )
    return with_idle.select("user_id", d.cast("int").alias("idle_days"), label.alias("recency_status"))


def training_impact(m: DataFrame) -> DataFrame:
    """Attendees against other accounts: size, ARR mean and median, active rate, lifts."""
    grp = F.when(F.col("trainings_attended") > 0, F.lit("attended")).otherwise(F.lit("not_attended"))
    grouped = m.select(grp.alias("training_group"), "annual_revenue", "is_active")
    g = grouped.groupBy("training_group").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg("annual_revenue").alias("avg_arr"),
        (F.lit(100.0) * F.count_if(F.col("is_active") == 1) / F.count(F.lit(1))).alias("active_rate"),
    )
    medians = exact_group_percentiles(grouped, "annual_revenue", ["training_group"], [50]).select(
        "training_group", F.col("value").alias("median_arr")
    )
    g = g.join(medians, "training_group", "left")
    means = g.agg(
        F.struct(
            F.max(F.when(F.col("training_group") == "attended", F.col("avg_arr"))).alias("att"),
            F.max(F.when(F.col("training_group") == "not_attended", F.col("avg_arr"))).alias("non"),
        )
    ).scalar()
    other = F.when(F.col("training_group") == "attended", means["non"]).otherwise(means["att"])
    lift = F.col("avg_arr") - other
    return g.select(
        "training_group", "accounts", "avg_arr", "median_arr", "active_rate", lift.alias("arr_lift"), (lift * F.col("accounts")).alias("arr_lift_total")
    )


def account_tenure(accounts: DataFrame, as_of: dt.date = C.AS_OF_DATE) -> DataFrame:
    age = day_diff("signup_date", F.lit(as_of))
    return accounts.select(
        "user_id",
        age.alias("account_age_days"),
        (age / F.lit(30.44)).alias("tenure_months"),
        (age / F.lit(365.25)).alias("tenure_years"),
    )
