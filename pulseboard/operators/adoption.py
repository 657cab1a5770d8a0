"""Adoption and engagement reports over the master table and the event log.

Callers choose the accounts first (see :func:`pulseboard.operators.health.filter_status`);
event-level reports keep only events of the chosen accounts with a semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.functions.columns import bin_label, pct
from pulseboard.functions.frames import equal_width_histogram, share_of_total
from pulseboard.functions.quantiles import exact_median

ADOPTION_ITEMS = C.EXPLICIT_FEATURES + C.CORE_ACTIONS


def adoption_kpis(m: DataFrame) -> DataFrame:
    t = F.col("total_features_adopted")
    out = m.agg(
        F.count_if(t > 0).alias("users_adopted"),
        F.avg(t.cast("double")).alias("avg_features"),
        F.count_if(t >= 2).alias("users_2plus"),
        F.count(F.lit(1)).alias("_n"),
        F.avg("avg_session_30d").alias("avg_session_30d"),
    )
    median = exact_median(m, "total_features_adopted")
    return out.select(
        "users_adopted",
        "avg_features",
        F.lit(median).cast("double").alias("median_features"),
        "users_2plus",
        pct(F.col("users_2plus"), F.col("_n")).alias("breadth_pct"),
        "avg_session_30d",
    )


def breadth_distribution(m: DataFrame) -> DataFrame:
    """Accounts per breadth label; all six labels, zero-filled, from one aggregate."""
    label = F.col("adoption_breadth_score")
    counts = m.agg(*[F.count_if(label == F.lit(lbl)).alias(lbl) for lbl in C.BREADTH_LABELS])
    return counts.unpivot([], list(C.BREADTH_LABELS), "adoption_breadth_score", "accounts")


def breadth_by_plan(m: DataFrame) -> DataFrame:
    return (
        m.where(F.col("plan_type").isNotNull())
        .groupBy("plan_type", "adoption_breadth_score")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def breadth_by_portfolio(m: DataFrame) -> DataFrame:
    cat = bin_label("portfolio_size", C.PORTFOLIO_CATEGORIES)
    return (
        m.select(cat.alias("portfolio_category"), "total_features_adopted")
        .where(F.col("portfolio_category").isNotNull())
        .groupBy("portfolio_category")
        .agg(F.avg(F.col("total_features_adopted").cast("double")).alias("avg_features"))
    )


def breadth_by_csm_coverage(m: DataFrame) -> DataFrame:
    status = F.when(F.col("success_manager_assigned") == 1, F.lit("Assigned")).otherwise(F.lit("Unassigned"))
    return m.groupBy(status.alias("csm_status")).agg(
        F.avg(F.col("total_features_adopted").cast("double")).alias("avg_features"),
        F.count(F.lit(1)).alias("user_count"),
    )


def feature_co_adoption(m: DataFrame) -> DataFrame:
    """Symmetric 10 x 10 matrix of accounts that adopted both items; diagonal 0.

    One global aggregate of conditional counts: no pairs are generated per
    account and no self join is needed.
    """
    items = F.col("adopted_items")
    has = {i: F.array_contains(items, F.lit(i)) for i in ADOPTION_ITEMS}
    aggs = []
    for a in ADOPTION_ITEMS:
        for b in ADOPTION_ITEMS:
            if a < b:
                aggs.append(F.count_if(has[a] & has[b]).alias(f"{a}|{b}"))
    wide = m.agg(*aggs)
    cells = []
    for a in ADOPTION_ITEMS:
        for b in ADOPTION_ITEMS:
            value = F.lit(0).cast("long") if a == b else F.col(f"`{min(a, b)}|{max(a, b)}`")
            cells.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), value.alias("accounts")))
    return wide.select(F.inline(F.array(*cells)))


FUNNEL = (
    (1, "Logged In", "total_logins"),
    (2, "Added Property", "property_added_count"),
    (3, "Added Tenant", "tenant_added_count"),
    (4, "Signed Lease", "lease_signed_count"),
    (5, "Received Payment", "rent_payment_received_count"),
)


def adoption_funnel(m: DataFrame) -> DataFrame:
    """Accounts reaching each step (steps counted independently), share of step 1, drop-off."""
    wide = m.agg(*[F.count_if(F.col(c) > 0).alias(f"s{step}") for step, _, c in FUNNEL])
    rows = []
    for step, stage, _ in FUNNEL:
        prev = F.col(f"s{step - 1}") if step > 1 else F.col("s1")
        rows.append(
            F.struct(
                F.lit(step).alias("step"),
                F.lit(stage).alias("stage"),
                F.col(f"s{step}").alias("accounts"),
                pct(F.col(f"s{step}"), F.col("s1")).alias("pct_of_first"),
                (prev - F.col(f"s{step}")).alias("drop_off"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


# (label, idle days at most, or above when negative): cumulative windows, then idle longer
RECENCY_ROWS = (
    ("Active Last 7 Days", 7),
    ("Active Last 30 Days", 30),
    ("Active Last 90 Days", 90),
    ("Inactive 90+ Days", -90),
)


def _recency_condition(limit: int):
    idle = F.col("days_since_last_activity")
    return idle <= limit if limit >= 0 else idle > -limit


def engagement_recency(m: DataFrame) -> DataFrame:
    """Cumulative counts active within 7, 30 and 90 days, plus idle longer, with shares."""
    wide = m.agg(*[F.count_if(_recency_condition(lim)).alias(f"r{i}") for i, (_, lim) in enumerate(RECENCY_ROWS)], F.count(F.lit(1)).alias("n"))
    rows = [
        F.struct(F.lit(name).alias("metric"), F.col(f"r{i}").alias("users"), pct(F.col(f"r{i}"), F.col("n")).alias("share"))
        for i, (name, _) in enumerate(RECENCY_ROWS)
    ]
    return wide.select(F.inline(F.array(*rows)))


def top_features(events: DataFrame, n: int = 10) -> DataFrame:
    """Most frequent feature names by event count (events of the selected accounts)."""
    fa = events.where((F.col("event_type") == F.lit(C.FEATURE_ADOPTED)) & F.col("event_value_txt").isNotNull())
    counts = fa.groupBy(F.col("event_value_txt").alias("feature")).agg(F.count(F.lit(1)).alias("events"))
    return counts.orderBy(F.col("events").desc(), F.col("feature").asc()).limit(n)


def session_length_histogram(m: DataFrame, bins: int = 30) -> DataFrame:
    return equal_width_histogram(m.where(F.col("avg_session_30d") > 0), "avg_session_30d", bins)


def training_distribution(m: DataFrame) -> DataFrame:
    return (
        m.where(F.col("trainings_attended") > 0)
        .groupBy(F.col("trainings_attended").cast("long").alias("trainings"))
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def report_type_mix(events: DataFrame) -> DataFrame:
    reports = events.where((F.col("event_type") == F.lit(C.REPORT_GENERATED)) & F.col("event_value_txt").isNotNull())
    counts = reports.groupBy(F.col("event_value_txt").alias("report_type")).agg(F.count(F.lit(1)).alias("reports"))
    return share_of_total(counts, "reports")


def activity_averages(m: DataFrame) -> DataFrame:
    return m.agg(
        F.avg(F.col("logins_30d").cast("double")).alias("avg_logins_30d"),
        F.avg("avg_session_30d").alias("avg_session_30d"),
        F.avg(F.col("events_30d").cast("double")).alias("avg_events_30d"),
        F.avg(F.col("active_days_30d").cast("double")).alias("avg_active_days_30d"),
    )


def training_engagement(m: DataFrame) -> DataFrame:
    t = F.col("trainings_attended")
    out = m.agg(
        F.count_if(t > 0).alias("attendees"),
        F.avg(F.when(t > 0, t.cast("double"))).alias("_per"),
        F.count(F.lit(1)).alias("_n"),
    )
    return out.select(
        "attendees",
        F.coalesce("_per", F.lit(0.0)).alias("trainings_per_attendee"),
        pct(F.col("attendees"), F.col("_n")).alias("participation_rate"),
    )


def feature_depth(m: DataFrame, deep: int = 5) -> DataFrame:
    return m.agg(
        F.avg(F.col("unique_features").cast("double")).alias("avg_unique_features"),
        F.count_if(F.col("unique_features") >= deep).alias("deep_adopters"),
    )
