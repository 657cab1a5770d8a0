"""Customer segmentation: segment labels, paths, flow edges and group comparisons.

Segments are computed from the event profile (one row per account) joined with
the stored account fields.  Flow edges are produced by exploding each account
into one (stage, source, target) row per pair of consecutive stages and
grouping once, so flow into a stage always equals flow out of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.functions.columns import bin_label, pct, round_half_up
from pulseboard.functions.frames import share_of_total
from pulseboard.functions.quantiles import exact_group_percentiles

SEGMENT_LABELS = (
    "portfolio_group",
    "engagement_level",
    "ticket_range",
    "arr_group",
    "event_diversity_group",
    "active_status",
)


def segment_label_columns() -> dict:
    active = F.col("is_active")
    return {
        "portfolio_group": bin_label("portfolio_size", C.PORTFOLIO_GROUPS, first_min=C.PORTFOLIO_GROUP_MIN),
        "engagement_level": bin_label("total_events", C.ENGAGEMENT_LEVELS),
        "ticket_range": bin_label("support_tickets_last_90d", C.TICKET_RANGES),
        "arr_group": bin_label("annual_revenue", C.ARR_GROUPS),
        "event_diversity_group": bin_label("event_diversity", C.EVENT_DIVERSITY_GROUPS),
        "active_status": F.when(active == 1, F.lit("Active"))
        .when(active == 0, F.lit("Inactive"))
        .when(active.isNull(), F.lit("Unknown")),
    }


def segmented_accounts(accounts: DataFrame, profile: DataFrame) -> DataFrame:
    """Accounts as stored, their event profile and all segment labels."""
    return accounts.join(profile, "user_id", "left").withColumns(segment_label_columns())


def account_segments(seg: DataFrame) -> DataFrame:
    return seg.select("user_id", *SEGMENT_LABELS)


DISTRIBUTION_DIMENSIONS = (
    "portfolio_group",
    "plan_type",
    "engagement_level",
    "ticket_range",
    "arr_group",
    "event_diversity_group",
    "active_status",
)


def segment_distributions(seg: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DISTRIBUTION_DIMENSIONS])
    return (
        seg.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def segment_sizes(seg: DataFrame) -> DataFrame:
    s = seg.where(F.col("portfolio_group").isNotNull() & F.col("plan_type").isNotNull())
    counts = s.groupBy(F.concat_ws(" → ", "portfolio_group", "plan_type").alias("segment")).agg(
        F.count(F.lit(1)).alias("accounts")
    )
    return share_of_total(counts, "accounts")


# Metrics whose per-segment median is reported, with the column it is read from.
MEDIAN_METRICS = {
    "arr": "annual_revenue",
    "portfolio": "portfolio_size",
    "idle_days": "days_since_last_event",
    "nps": "nps_score",
    "tickets": "support_tickets_last_90d",
    "events": "total_events",
}

SEGMENT = ("portfolio_group", "plan_type")


def segment_medians(seg: DataFrame) -> DataFrame:
    """Exact medians of :data:`MEDIAN_METRICS` per portfolio group and plan.

    All metrics are stacked as ``(segment, metric, value)`` rows and solved in
    one distributed percentile job, so a segment holding most accounts is
    still counted by many tasks.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in MEDIAN_METRICS.items()])
    stacked = seg.select(*SEGMENT, F.inline(pairs))
    rows = exact_group_percentiles(stacked, "value", [*SEGMENT, "metric"], [50])
    return rows.groupBy(*SEGMENT).agg(
        *[F.max(F.when(F.col("metric") == F.lit(m), F.col("value"))).alias(f"{m}_median") for m in MEDIAN_METRICS]
    )


def segment_statistics(seg: DataFrame, event_types=C.EVENT_TYPES) -> DataFrame:
    """Per portfolio group and plan: distribution statistics of the key metrics; 2 decimals."""
    arr, port = F.col("annual_revenue"), F.col("portfolio_size").cast("double")
    idle, nps = F.col("days_since_last_event").cast("double"), F.col("nps_score").cast("double")
    tickets, events = F.col("support_tickets_last_90d").cast("double"), F.col("total_events").cast("double")
    bd = F.col("event_type_breakdown")
    aggs = [
        F.count(F.lit(1)).alias("accounts"),
        F.sum(arr).alias("arr_sum"),
        F.avg(arr).alias("arr_mean"),
        F.min(arr).alias("arr_min"),
        F.max(arr).alias("arr_max"),
        F.avg(port).alias("portfolio_mean"),
        F.min(port).alias("portfolio_min"),
        F.max(port).alias("portfolio_max"),
        F.avg(idle).alias("idle_days_mean"),
        F.min(idle).alias("idle_days_min"),
        F.max(idle).alias("idle_days_max"),
        F.avg(nps).alias("nps_mean"),
        F.stddev_samp(nps).alias("nps_std"),
        F.sum(tickets).alias("tickets_sum"),
        F.avg(tickets).alias("tickets_mean"),
        F.max(tickets).alias("tickets_max"),
        F.sum(events).alias("events_sum"),
        F.avg(events).alias("events_mean"),
        F.count_if(F.col("is_active") == 1).alias("active_accounts"),
        pct(F.count_if(F.col("is_active") == 1), F.count(F.lit(1))).alias("active_rate"),
    ]
    aggs += [F.sum(F.coalesce(bd[t], F.lit(0))).alias(f"{t}_total") for t in event_types]
    segmented = seg.where(F.col("portfolio_group").isNotNull() & F.col("plan_type").isNotNull())
    stats = segmented.groupBy(*SEGMENT).agg(*aggs)
    out = stats.join(segment_medians(segmented), list(SEGMENT), "left").select(*STATISTICS_COLUMNS, *[f"{t}_total" for t in event_types])
    doubles = [f.name for f in out.schema.fields if f.dataType.typeName() == "double"]
    return out.withColumns({c: round_half_up(c, 2) for c in doubles})


# Column order of segment_statistics before the per-type totals.
STATISTICS_COLUMNS = (
    "portfolio_group", "plan_type", "accounts",
    "arr_sum", "arr_mean", "arr_median", "arr_min", "arr_max",
    "portfolio_mean", "portfolio_median", "portfolio_min", "portfolio_max",
    "idle_days_mean", "idle_days_median", "idle_days_min", "idle_days_max",
    "nps_mean", "nps_median", "nps_std",
    "tickets_sum", "tickets_mean", "tickets_median", "tickets_max",
    "events_sum", "events_mean", "events_median",
    "active_accounts", "active_rate",
)


def engagement_level_stats(seg: DataFrame) -> DataFrame:
    return seg.groupBy("engagement_level").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg(F.col("total_events").cast("double")).alias("mean_events"),
        F.min("total_events").alias("min_events"),
        F.max("total_events").alias("max_events"),
    )


PATH = ("portfolio_group", "plan_type", "engagement_level", "active_status")


def segment_paths(seg: DataFrame) -> DataFrame:
    complete = seg
    for c in PATH:
        complete = complete.where(F.col(c).isNotNull())
    counts = complete.groupBy(*PATH).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("annual_revenue"), F.lit(0.0)).alias("total_arr"),
        F.avg("annual_revenue").alias("avg_arr"),
    )
    return share_of_total(counts, "accounts").select(*PATH, "accounts", "share", "total_arr", "avg_arr")


def top_segment_paths(paths: DataFrame, by_accounts: int = 10, by_arr: int = 3) -> DataFrame:
    from pyspark.sql import Window

    key = F.concat_ws("|", *PATH)
    out = []
    for name, metric, n in (("by_accounts", "accounts", by_accounts), ("by_arr", "total_arr", by_arr)):
        top = paths.orderBy(F.col(metric).desc(), key.asc()).limit(n)
        # the window ranks at most n rows
        ranked = top.withColumn(
            "rank", F.row_number().over(Window.orderBy(F.col(metric).desc(), key.asc())).cast("int")
        )
        out.append(ranked.select(F.lit(name).alias("ranking"), "rank", *PATH, "accounts", "total_arr"))
    return out[0].unionByName(out[1])


def inactive_path_summary(paths: DataFrame) -> DataFrame:
    inactive = F.col("active_status") == "Inactive"
    out = paths.agg(
        F.count_if(inactive).alias("inactive_paths"),
        F.coalesce(F.sum(F.when(inactive, F.col("accounts"))), F.lit(0)).cast("long").alias("inactive_accounts"),
        F.sum("accounts").alias("_all"),
        F.coalesce(F.sum(F.when(inactive, F.col("total_arr"))), F.lit(0.0)).alias("inactive_arr"),
    )
    return out.select(
        "inactive_paths", "inactive_accounts", pct(F.col("inactive_accounts"), F.col("_all")).alias("inactive_share"), "inactive_arr"
    )


def _edges(df: DataFrame, stages: list[Column], weights: dict) -> DataFrame:
    """One row per account and pair of consecutive stages, grouped into weighted edges."""
    pairs = F.array(
        *[
            F.struct(F.lit(i + 1).alias("stage"), stages[i].alias("source"), stages[i + 1].alias("target"))
            for i in range(len(stages) - 1)
        ]
    )
    exploded = df.select(*[w.alias(k) for k, w in weights.items()], F.inline(pairs))
    aggs = []
    for k in weights:
        if k == "accounts":
            aggs.append(F.count(F.lit(1)).alias("accounts"))
        elif k == "arr":
            aggs.append(F.coalesce(F.sum("arr"), F.lit(0.0)).alias("arr"))
        else:
            aggs.append(F.coalesce(F.sum(k), F.lit(0)).cast("long").alias(k))
    return exploded.groupBy("stage", "source", "target").agg(*aggs)


def segment_flow_edges(seg: DataFrame) -> DataFrame:
    """Edges portfolio -> plan -> engagement -> tickets -> status -> ARR group.

    Accounts with any null label are dropped first (so ARR 0 drops out); then
    inactive accounts take the ARR group ``Inactive (No ARR)``.
    """
    cols = ("portfolio_group", "plan_type", "engagement_level", "ticket_range", "active_status", "arr_group")
    s = seg
    for c in cols:
        s = s.where(F.col(c).isNotNull())
    arr_group = F.when(F.col("is_active") == 0, F.lit(C.INACTIVE_ARR_LABEL)).otherwise(F.col("arr_group"))
    stages = [F.col(c) for c in cols[:-1]] + [arr_group]
    return _edges(
        s,
        stages,
        {"accounts": F.lit(1), "arr": F.col("annual_revenue"), "tickets": F.col("support_tickets_last_90d")},
    ).select("stage", "source", "target", "accounts", "arr", "tickets")


def support_flow_edges(seg: DataFrame) -> DataFrame:
    cols = ("engagement_level", "ticket_range", "active_status")
    s = seg
    for c in cols:
        s = s.where(F.col(c).isNotNull())
    return _edges(
        s,
        [F.col(c) for c in cols],
        {"tickets": F.col("support_tickets_last_90d"), "accounts": F.lit(1), "arr": F.col("annual_revenue")},
    ).select("stage", "source", "target", "tickets", "accounts", "arr")


def support_load(seg: DataFrame) -> DataFrame:
    """Ticket totals by engagement level, ticket range, status and overall; each ticket counted once."""
    cols = ("engagement_level", "ticket_range", "active_status")
    s = seg
    for c in cols:
        s = s.where(F.col(c).isNotNull())
    groups = F.array(
        *[F.struct(F.lit(c).alias("grouping"), F.col(c).alias("value")) for c in cols],
        F.struct(F.lit("overall").alias("grouping"), F.lit("all").alias("value")),
    )
    rows = s.select(F.col("support_tickets_last_90d").alias("t"), F.inline(groups))
    return rows.groupBy("grouping", "value").agg(
        F.sum(F.col("t").cast("long")).alias("total_tickets"),
        F.avg(F.col("t").cast("double")).alias("avg_tickets"),
        F.count(F.lit(1)).alias("accounts"),
    )


def event_type_reach(seg: DataFrame) -> DataFrame:
    entries = seg.select(F.explode("event_type_breakdown").alias("event_type", "n"))
    return (
        entries.where(~F.col("event_type").contains(C.LOGIN))
        .groupBy("event_type")
        .agg(F.sum("n").alias("occurrences"), F.count_if(F.col("n") > 0).alias("accounts"))
    )


def diversity_flow_edges(seg: DataFrame) -> DataFrame:
    """Edges portfolio -> plan -> diversity -> status -> ARR group over all accounts.

    Null labels become ``Unknown``; inactive accounts take ``Inactive (No ARR)``.
    """
    unknown = F.lit(C.UNKNOWN_LABEL)
    arr_group = F.when(F.col("is_active") == 0, F.lit(C.INACTIVE_ARR_LABEL)).otherwise(F.coalesce("arr_group", unknown))
    stages = [
        F.coalesce("portfolio_group", unknown),
        F.coalesce("plan_type", unknown),
        F.coalesce("event_diversity_group", unknown),
        F.coalesce("active_status", unknown),
        arr_group,
    ]
    return _edges(seg, stages, {"accounts": F.lit(1), "arr": F.col("annual_revenue")}).select(
        "stage", "source", "target", "accounts", "arr"
    )


def diversity_impact(seg: DataFrame) -> DataFrame:
    counts = seg.groupBy("event_diversity_group").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.coalesce(F.sum("annual_revenue"), F.lit(0.0)).alias("total_arr"),
        F.avg("annual_revenue").alias("avg_arr"),
        pct(F.count_if(F.col("is_active") == 1), F.count(F.lit(1))).alias("active_rate"),
        F.avg(F.col("nps_score").cast("double")).alias("avg_nps"),
        F.avg(F.col("support_tickets_last_90d").cast("double")).alias("avg_support_tickets"),
    )
    out = share_of_total(counts, "customer_count", "pct_of_customers")
    return out.select(
        "event_diversity_group",
        "customer_count",
        "pct_of_customers",
        "total_arr",
        "avg_arr",
        "active_rate",
        "avg_nps",
        "avg_support_tickets",
    )


def diversity_lift(impact: DataFrame) -> DataFrame:
    """Heavy (7+) against light (0-4) accounts, and the middle group's ARR gaps."""
    g = F.col("event_diversity_group")

    def pick(label: str, metric: str) -> Column:
        return F.max(F.when(g == label, F.col(metric)))

    top, mid, bottom = "7+ events", "5-7 events", "0-4 events"
    wide = impact.agg(
        pick(top, "avg_arr").alias("t_arr"),
        pick(mid, "avg_arr").alias("m_arr"),
        pick(bottom, "avg_arr").alias("b_arr"),
        pick(top, "active_rate").alias("t_act"),
        pick(bottom, "active_rate").alias("b_act"),
        pick(top, "avg_nps").alias("t_nps"),
        pick(bottom, "avg_nps").alias("b_nps"),
    )
    return wide.select(
        (F.col("t_arr") - F.col("b_arr")).alias("arr_lift"),
        (F.lit(100.0) * (F.try_divide(F.col("t_arr"), F.nullif(F.col("b_arr"), F.lit(0.0))) - F.lit(1.0))).alias(
            "arr_lift_pct"
        ),
        (F.col("t_act") - F.col("b_act")).alias("active_rate_gap"),
        (F.col("t_nps") - F.col("b_nps")).alias("nps_gap"),
        (F.col("m_arr") - F.col("b_arr")).alias("middle_minus_bottom_arr"),
        (F.col("t_arr") - F.col("m_arr")).alias("top_minus_middle_arr"),
    )
