"""Per-account usage features from the event log.

Everything the health, churn and adoption operators need is computed by **one**
grouped aggregate over the (de-duplicated) events, keyed by ``user_id``:
counts, windowed counts, distinct days, login means, core-action counts and the
small sets of feature, training and event-type names.  Spark runs it as a
partial aggregate before the shuffle and a final aggregate after it, so even an
account that owns a large share of the log costs one row per map task in the
shuffle.  The account table is then joined once, on the same key.

Windows: an N-day window holds events with ``event_ts >= as_of - N days`` (later
events included) under the ``documented`` profile, and ``floor(elapsed days) <=
N`` under ``dashboard``.  The 30-day login window is always ``ts >= as_of - 30d``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.functions.columns import (
    as_of_timestamp,
    day_diff,
    days_before,
    fill_zero,
    utc_date,
)

WINDOWS = (30, 60, 90)


def feature_event_rows(raw_events: DataFrame) -> DataFrame:
    """De-duplicated events projected to what :func:`event_aggregates` reads.

    Text payloads of other event types (report names can be long free text)
    and numbers of events other than logins and payments are dropped before
    the de-duplication shuffle.  Copies stay equal after the projection, so
    ``distinct()`` keeps one row per ``event_id``; every column is read here,
    so the whole-row hash aggregate costs no extra scan.

    The shuffle brings the events of an account and month together, copies
    included, so aggregates per account that follow merge a whole month before
    they shuffle, and a very busy account still spreads over many tasks.
    """
    etype = F.col("event_type")
    keep_txt = etype.isin(C.FEATURE_ADOPTED, C.TRAINING_ATTENDED)
    keep_num = etype.isin(C.LOGIN, C.RENT_PAYMENT)
    slim = raw_events.select(
        "event_id",
        "user_id",
        "event_ts",
        "event_type",
        F.when(keep_num & ~F.isnan("event_value_num"), F.col("event_value_num")).alias("event_value_num"),
        F.when(keep_txt, F.col("event_value_txt")).alias("event_value_txt"),
        F.trunc("event_ts", "month").alias("_month"),
    )
    return slim.repartition("user_id", "_month").distinct().drop("_month")


def _in_window(days: int, prof: C.Profile, as_of: dt.date) -> Column:
    ts = F.col("event_ts")
    if prof.window == "floor":
        # floor(elapsed days) <= N  <=>  ts > as_of - (N + 1) days
        return ts > days_before(as_of, days + 1)
    return ts >= days_before(as_of, days)


def _first_day(days: int, prof: C.Profile, as_of: dt.date) -> Column:
    """The first UTC day that a window of :func:`_in_window` reaches."""
    return F.lit(as_of - dt.timedelta(days=days + 1 if prof.window == "floor" else days))


def _idle_days(last_ts: Column, prof: C.Profile, as_of: dt.date) -> Column:
    if prof.idle == "floor":
        elapsed = F.unix_micros(F.lit(as_of_timestamp(as_of))) - F.unix_micros(last_ts)
        return F.floor(elapsed / F.lit(86_400_000_000)).cast("int")
    return day_diff(utc_date(last_ts), F.lit(as_of))


def event_aggregates(events: DataFrame, as_of: dt.date = C.AS_OF_DATE, prof="documented") -> DataFrame:
    """The fused per-account aggregate: one row per ``user_id`` with events.

    ``events`` must already be one row per event (see
    :func:`pulseboard.sources.inputs.distinct_events`).  Event types and payload
    names are matched exactly, so case or space variants are other values.
    """
    prof = C.profile(prof)
    ts = F.col("event_ts")
    day = utc_date(ts)
    etype = F.col("event_type")
    num = F.col("event_value_num")
    txt = F.col("event_value_txt")
    is_login = etype == F.lit(C.LOGIN)
    login_30 = is_login & (ts >= days_before(as_of, 30))

    aggs = [
        F.count(F.lit(1)).alias("total_events"),
        F.min(ts).alias("first_activity"),
        F.max(ts).alias("last_activity"),
        F.collect_set(day).alias("active_days_total"),
    ]
    for n in WINDOWS:
        aggs.append(F.count_if(_in_window(n, prof, as_of)).alias(f"events_{n}d"))
    # whether a window's first day counts; its later days are counted from the set of all days
    for n in WINDOWS:
        aggs.append(F.max((day == _first_day(n, prof, as_of)) & _in_window(n, prof, as_of)).alias(f"active_days_{n}d"))
    aggs += [
        F.count_if(is_login).alias("total_logins"),
        F.avg(F.when(is_login, num)).alias("avg_session_length"),
        F.count_if(login_30).alias("logins_30d"),
        F.avg(F.when(login_30, num)).alias("avg_session_30d"),
    ]
    for action in C.CORE_ACTIONS:
        aggs.append(F.count_if(etype == F.lit(action)).alias(f"{action}_count"))
    aggs += [
        F.sum(F.when(etype == F.lit(C.RENT_PAYMENT), num)).alias("total_rent_collected"),
        F.count_if(etype == F.lit(C.FEATURE_ADOPTED)).alias("features_adopted"),
        F.array_sort(F.collect_set(F.when(etype == F.lit(C.FEATURE_ADOPTED), txt))).alias("adopted_features"),
        F.count_if(etype == F.lit(C.TRAINING_ATTENDED)).alias("trainings_attended"),
        F.size(F.collect_set(F.when(etype == F.lit(C.TRAINING_ATTENDED), txt))).cast("long").alias("unique_training_types"),
        F.size(F.collect_set(etype)).cast("long").alias("unique_event_types"),
    ]
    agg = events.groupBy("user_id").agg(*aggs)

    def active_days(n: int) -> Column:
        later = F.filter("active_days_total", lambda d: d > _first_day(n, prof, as_of))
        return F.size(later).cast("long") + F.coalesce(F.col(f"active_days_{n}d").cast("long"), F.lit(0))

    return agg.withColumns(
        {
            "active_days_total": F.size("active_days_total").cast("long"),
            **{f"active_days_{n}d": active_days(n) for n in WINDOWS},
            "avg_session_length": F.coalesce("avg_session_length", F.lit(0.0)),
            "avg_session_30d": F.coalesce("avg_session_30d", F.lit(0.0)),
            "total_rent_collected": F.coalesce("total_rent_collected", F.lit(0.0)),
            "unique_features": F.size("adopted_features").cast("long"),
            "days_since_last_activity": _idle_days(F.col("last_activity"), prof, as_of),
        }
    )


def breadth_columns(features_col: str = "adopted_features", prefix: str = "") -> dict:
    """Adoption breadth from the feature-name list and the core-action counts.

    Explicit features are matched exactly; core actions count once used.  The
    list shows adopted explicit features in ascending order, then adopted core
    actions in ascending order.
    """
    explicit = F.array(*[F.lit(f) for f in C.EXPLICIT_FEATURES])
    names = F.coalesce(F.col(features_col), F.array().cast("array<string>"))
    adopted_explicit = F.array_sort(F.array_intersect(names, explicit))
    core_sorted = sorted(C.CORE_ACTIONS)
    core_used = F.filter(
        F.array(*[F.when(F.coalesce(F.col(f"{prefix}{a}_count"), F.lit(0)) > 0, F.lit(a)) for a in core_sorted]),
        lambda x: x.isNotNull(),
    )
    total = (F.size(adopted_explicit) + F.size(core_used)).cast("int")
    return {
        "total_features_adopted": total,
        "features_list": F.array_join(F.concat(adopted_explicit, core_used), ", "),
        "adoption_breadth_score": F.when(total >= 5, F.lit("5+")).otherwise(total.cast("string")),
        "adopted_items": F.concat(adopted_explicit, core_used),
    }


ZERO_FILLED_EVENT_COLUMNS = (
    ["total_events", "active_days_total"]
    + [f"events_{n}d" for n in WINDOWS]
    + [f"active_days_{n}d" for n in WINDOWS]
    + ["total_logins", "avg_session_length", "logins_30d", "avg_session_30d"]
    + [f"{a}_count" for a in C.CORE_ACTIONS]
    + ["total_rent_collected", "features_adopted", "unique_features", "trainings_attended", "unique_training_types", "unique_event_types"]
)

ACCOUNT_NUMERICS = (
    "portfolio_size",
    "annual_revenue",
    "is_active",
    "nps_score",
    "support_tickets_last_90d",
    "success_manager_assigned",
)


def account_features(
    accounts: DataFrame,
    events: DataFrame,
    as_of: dt.date = C.AS_OF_DATE,
    prof="documented",
    zero_fill_accounts: bool = True,
) -> DataFrame:
    """Accounts with dates, all event features and adoption breadth (no scores).

    One row per account of ``accounts``; events of other accounts drop out at
    the join.  Event counts of accounts without events are 0, idle days take
    the profile's default (999), and with ``zero_fill_accounts`` null account
    numerics are 0 as well.
    """
    prof = C.profile(prof)
    agg = event_aggregates(events, as_of, prof)
    m = accounts.join(agg, "user_id", "left")
    m = fill_zero(m, ZERO_FILLED_EVENT_COLUMNS)
    if zero_fill_accounts:
        m = fill_zero(m, ACCOUNT_NUMERICS)
    days_to_renewal = day_diff(F.lit(as_of), "renewal_due_date")
    if prof.zero_fill_renewal:
        days_to_renewal = F.coalesce(days_to_renewal, F.lit(0))
    m = m.withColumns(
        {
            "account_age_days": day_diff("signup_date", F.lit(as_of)),
            "days_to_renewal": days_to_renewal,
            "days_since_last_activity": F.coalesce("days_since_last_activity", F.lit(prof.idle_without_events)),
            "adopted_features": F.coalesce("adopted_features", F.array().cast("array<string>")),
        }
    )
    m = m.withColumns(breadth_columns())
    return m.withColumns(trend_columns())


def trend_columns() -> dict:
    """Declining engagement, 30-versus-60-day trend and events per day of age.

    The 60-day window contains the 30-day one, so ``engagement_declining`` only
    says that some event happened 31 to 60 days back, and the trend is never
    positive.
    """
    e30 = F.col("events_30d")
    e60 = F.col("events_60d")
    age = F.col("account_age_days")
    return {
        "engagement_declining": F.when(e30 < e60, F.lit(1)).otherwise(F.lit(0)),
        "activity_trend": (e30 - e60).cast("double") / F.greatest(e60, F.lit(1)).cast("double"),
        "avg_events_per_day": F.when(age > 0, F.col("total_events").cast("double") / age.cast("double")),
    }


# --- per-account tables restricted to accounts with the relevant events ---------


def activity_metrics(events: DataFrame, as_of: dt.date = C.AS_OF_DATE, prof="documented") -> DataFrame:
    """Per account with events (known or not): totals, first/last activity, windows, idle days."""
    agg = event_aggregates(events, as_of, prof)
    return agg.select(
        "user_id",
        "total_events",
        "first_activity",
        "last_activity",
        *[f"events_{n}d" for n in WINDOWS],
        *[f"active_days_{n}d" for n in WINDOWS],
        "days_since_last_activity",
    )


def login_metrics(events: DataFrame, as_of: dt.date = C.AS_OF_DATE) -> DataFrame:
    """Per account with at least one login: counts and mean session minutes."""
    logins = events.where(F.col("event_type") == F.lit(C.LOGIN))
    in30 = F.col("event_ts") >= days_before(as_of, 30)
    num = F.col("event_value_num")
    return logins.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_logins"),
        F.coalesce(F.avg(num), F.lit(0.0)).alias("avg_session_length"),
        F.count_if(in30).alias("logins_30d"),
        F.coalesce(F.avg(F.when(in30, num)), F.lit(0.0)).alias("avg_session_30d"),
    )


def core_action_counts(events: DataFrame) -> DataFrame:
    """Per account with a core action: a count per action and total rent collected."""
    core = events.where(F.col("event_type").isin(*C.CORE_ACTIONS))
    etype = F.col("event_type")
    return core.groupBy("user_id").agg(
        *[F.count_if(etype == F.lit(a)).alias(f"{a}_count") for a in C.CORE_ACTIONS],
        F.coalesce(F.sum(F.when(etype == F.lit(C.RENT_PAYMENT), F.col("event_value_num"))), F.lit(0.0)).alias(
            "total_rent_collected"
        ),
    )


def feature_training_metrics(events: DataFrame) -> DataFrame:
    """Per account with feature or training events: counts, distinct names, sorted list."""
    etype = F.col("event_type")
    txt = F.col("event_value_txt")
    fa = etype == F.lit(C.FEATURE_ADOPTED)
    tr = etype == F.lit(C.TRAINING_ATTENDED)
    rows = events.where(fa | tr)
    agg = rows.groupBy("user_id").agg(
        F.count_if(fa).alias("features_adopted"),
        F.array_sort(F.collect_set(F.when(fa, txt))).alias("adopted_features"),
        F.count_if(tr).alias("trainings_attended"),
        F.size(F.collect_set(F.when(tr, txt))).cast("long").alias("unique_training_types"),
    )
    return agg.select(
        "user_id",
        "features_adopted",
        F.size("adopted_features").cast("long").alias("unique_features"),
        "adopted_features",
        "trainings_attended",
        "unique_training_types",
    )


def adoption_breadth(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Per account: explicit features plus core actions used (0..10), list and label."""
    etype = F.col("event_type")
    agg = events.groupBy("user_id").agg(
        F.array_sort(F.collect_set(F.when(etype == F.lit(C.FEATURE_ADOPTED), F.col("event_value_txt")))).alias(
            "adopted_features"
        ),
        *[F.count_if(etype == F.lit(a)).alias(f"{a}_count") for a in C.CORE_ACTIONS],
    )
    m = accounts.select("user_id").join(agg, "user_id", "left").withColumns(breadth_columns())
    return m.select("user_id", "total_features_adopted", "features_list", "adoption_breadth_score")


def event_profile(accounts: DataFrame, events: DataFrame, as_of: dt.date = C.AS_OF_DATE) -> DataFrame:
    """Per account: first/last event dates, totals, a count per event type, idle days, diversity.

    Counting per (account, type) first keeps every group small; the map of
    counts is then assembled per account from at most a few dozen entries.
    """
    per_type = events.groupBy("user_id", "event_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    per_user = per_type.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("event_type", "n"))).alias("event_type_breakdown"),
        F.sum("n").alias("total_events"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    m = accounts.select("user_id").join(per_user, "user_id", "left")
    breakdown = F.coalesce("event_type_breakdown", F.create_map().cast("map<string,bigint>"))
    return m.select(
        "user_id",
        utc_date("first_ts").alias("first_event_date"),
        utc_date("last_ts").alias("last_event_date"),
        F.coalesce("total_events", F.lit(0)).cast("long").alias("total_events"),
        breakdown.alias("event_type_breakdown"),
        F.coalesce(day_diff(utc_date("last_ts"), F.lit(as_of)), F.lit(C.NO_ACTIVITY_DAYS)).alias("days_since_last_event"),
        F.size(F.map_filter(breakdown, lambda k, v: ~k.contains(C.LOGIN))).alias("event_diversity"),
    )


def activity_trend(accounts: DataFrame, events: DataFrame, as_of: dt.date = C.AS_OF_DATE) -> DataFrame:
    """Per account: declining flag, 30-versus-60-day trend and events per day of age."""
    agg = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_ts") >= days_before(as_of, 30)).alias("events_30d"),
        F.count_if(F.col("event_ts") >= days_before(as_of, 60)).alias("events_60d"),
    )
    m = accounts.select("user_id", "signup_date").join(agg, "user_id", "left")
    m = fill_zero(m, ["total_events", "events_30d", "events_60d"]).withColumn(
        "account_age_days", day_diff("signup_date", F.lit(as_of))
    )
    return m.withColumns(trend_columns()).select(
        "user_id", "engagement_declining", "activity_trend", "account_age_days", "avg_events_per_day"
    )


def idle_days(accounts: DataFrame, events: DataFrame, as_of: dt.date = C.AS_OF_DATE) -> DataFrame:
    """Per account of ``accounts``: calendar days since its latest event, 999 without events."""
    last = events.groupBy("user_id").agg(F.max("event_ts").alias("last_ts"))
    m = accounts.join(last, "user_id", "left")
    return m.withColumn(
        "idle_days", F.coalesce(day_diff(utc_date("last_ts"), F.lit(as_of)), F.lit(C.NO_ACTIVITY_DAYS))
    ).drop("last_ts")
