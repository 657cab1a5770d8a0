"""Journeys and event timelines.

Per-account orderings (first events, latest events, first events of a day) use
``row_number() <= k`` over a window; Spark plans these with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most ``k``
rows per group and an account that owns a large share of the log does not land
whole in one task.  For that the events must not be joined to the accounts
first: jobs reduce the events per account and join what is left.  Events are
ordered by ``event_ts`` then ``event_id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.functions.columns import MICROS_PER_DAY, title_words, utc_date
from pulseboard.session import materialize


# --- filters --------------------------------------------------------------------


def events_between(events: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Events with ``start <= ts < end + 1 day`` (the end date is included); None leaves a side open."""

    def midnight(day: dt.date) -> Column:
        return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))

    if start is not None:
        events = events.where(F.col("event_ts") >= midnight(start))
    if end is not None:
        events = events.where(F.col("event_ts") < midnight(end + dt.timedelta(days=1)))
    return events


def latest_event_ts(events: DataFrame) -> Column:
    return events.agg(F.max("event_ts")).scalar()


def fixed_latest(rows: DataFrame, ts: str = "event_ts") -> Column:
    """The latest time of ``rows`` as a constant, so that filters built on it reach the scan; null without rows."""
    return F.timestamp_micros(F.lit(rows.agg(F.unix_micros(F.max(ts))).first()[0]).cast("long"))


def within_days(latest: Column, days: int) -> Column:
    """Whether an event is at most ``days`` days older than ``latest``."""
    return F.col("event_ts") >= latest - F.make_interval(days=F.lit(days))


def filter_segment(m: DataFrame, status=None, plan_type=None, health_tier=None, csm_id=None) -> DataFrame:
    """AND of optional filters: status (active: is_active = 1; inactive: 0 or null),
    plan_type, health_tier and csm_id (compared as text)."""
    cond = F.lit(True)
    if status == "active":
        cond = cond & (F.col("is_active") == 1)
    elif status == "inactive":
        cond = cond & ((F.col("is_active") == 0) | F.col("is_active").isNull())
    elif status not in (None, "all"):
        raise ValueError(f"unknown status {status!r}")
    if plan_type is not None:
        cond = cond & (F.col("plan_type") == F.lit(plan_type))
    if health_tier is not None:
        cond = cond & (F.col("health_tier") == F.lit(health_tier))
    if csm_id is not None:
        cond = cond & (F.col("csm_id").cast("string") == F.lit(str(csm_id)))
    return m.where(cond)


def _order_key() -> list[Column]:
    return [F.col("event_ts").asc(), F.col("event_id").asc()]


# --- per-account reports -------------------------------------------------------------


def event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"))


def most_active_accounts(all_events: DataFrame, accounts: DataFrame, health: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` user_ids by event count (all accounts), with plan, health and ARR.

    The top-k is taken before the joins, so only ``n`` rows are joined.
    """
    top = event_counts(all_events).orderBy(F.col("event_count").desc(), F.col("user_id").asc()).limit(n)
    return (
        top.join(accounts.select("user_id", "plan_type", "annual_revenue"), "user_id", "left")
        .join(health.select("user_id", "health_score"), "user_id", "left")
        .select("user_id", "event_count", "plan_type", "health_score", "annual_revenue")
    )


def segment_roster(m: DataFrame, events: DataFrame) -> DataFrame:
    """Every account of ``m`` with its event count (0 if none) and a display label."""
    counts = event_counts(events)
    r = m.join(counts, "user_id", "left").withColumn("event_count", F.coalesce("event_count", F.lit(0)).cast("long"))
    status = F.when(F.col("is_active") == 1, F.lit("Active")).otherwise(F.lit("Inactive"))
    label = F.format_string(
        "User %s | %s | %s | %d events | Health %s",
        F.col("user_id").cast("string"),
        F.coalesce(F.col("plan_type"), F.lit("unknown")),
        status,
        F.col("event_count"),
        F.format_number(F.col("health_score"), 0),
    )
    return r.select("user_id", "event_count", label.alias("label")).orderBy(
        F.col("event_count").desc(), F.col("user_id")
    )


def segment_summary(selected: DataFrame, all_accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Matched and total accounts, ARR, mean health, active, sign-ups and cancellation events."""
    cancels = (
        events.where(F.col("event_type") == F.lit(C.CANCELLED))
        .join(selected.select("user_id"), "user_id", "left_semi")
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    total = all_accounts.agg(F.count(F.lit(1))).scalar()
    out = selected.agg(
        F.count(F.lit(1)).alias("matched_accounts"),
        F.coalesce(F.sum("annual_revenue"), F.lit(0.0)).alias("matched_arr"),
        F.coalesce(F.avg("health_score"), F.lit(0.0)).alias("avg_health"),
        F.count_if(F.col("is_active") == 1).alias("active_accounts"),
    )
    return out.select(
        "matched_accounts",
        total.alias("total_accounts"),
        "matched_arr",
        "avg_health",
        "active_accounts",
        F.col("matched_accounts").alias("signups"),
        cancels.alias("cancellation_events"),
    )


def first_cancellation(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("event_type") == F.lit(C.CANCELLED))
        .groupBy("user_id")
        .agg(utc_date(F.min("event_ts")).alias("cancellation_date"))
    )


def account_profile(accounts: DataFrame, health: DataFrame, events: DataFrame) -> DataFrame:
    """Profile card per account; ARR and NPS as stored."""
    return (
        accounts.join(health.select("user_id", "health_score", "health_tier"), "user_id", "left")
        .join(first_cancellation(events), "user_id", "left")
        .select(
            "user_id",
            F.upper("plan_type").alias("plan_label"),
            "health_score",
            "health_tier",
            "annual_revenue",
            "nps_score",
            "signup_date",
            "cancellation_date",
        )
    )


def account_days(events: DataFrame, *by: Column) -> DataFrame:
    """Events per account, UTC day, type and ``by``, with the first and last time."""
    return events.groupBy("user_id", utc_date("event_ts").alias("event_date"), "event_type", *by).agg(
        F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("lo"), F.max("event_ts").alias("hi")
    )


def event_summary(days: DataFrame, latest: Column) -> DataFrame:
    """Totals over :func:`account_days`: counts, accounts, day span, types, and the 7 days up to ``latest``."""
    recent = F.col("event_date") >= utc_date(latest - F.make_interval(days=F.lit(7)))
    out = days.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.count_distinct("event_type").alias("unique_event_types"),
        F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)).cast("long").alias("last_7_days"),
    )
    span = F.floor((F.unix_micros("hi") - F.unix_micros("lo")) / F.lit(86_400_000_000)).cast("int")
    return out.select(
        "total_events",
        "unique_users",
        F.coalesce(F.try_divide(F.col("total_events").cast("double"), F.col("unique_users")), F.lit(0.0)).alias(
            "avg_events"
        ),
        span.alias("date_range_days"),
        "unique_event_types",
        "last_7_days",
    )


def daily_event_volume(counts: DataFrame) -> DataFrame:
    """Events per day from counts ``n`` by event_date."""
    return counts.groupBy("event_date").agg(F.sum("n").alias("event_count"))


def daily_event_digest(events: DataFrame, n: int = 12) -> DataFrame:
    """Per account and day: total, the first ``n`` events as ``Type Name (HH:mm)``, overflow."""
    ev = events.withColumn("event_date", utc_date("event_ts"))
    totals = ev.groupBy("user_id", "event_date").agg(F.count(F.lit(1)).alias("total_events"))
    w = Window.partitionBy("user_id", "event_date").orderBy(*_order_key())
    first = ev.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    text = F.concat(title_words(F.lower("event_type")), F.lit(" ("), F.date_format("event_ts", "HH:mm"), F.lit(")"))
    lists = first.groupBy("user_id", "event_date").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_rn"), text.alias("t")))).alias("_l")
    )
    return totals.join(lists, ["user_id", "event_date"]).select(
        "user_id",
        "event_date",
        "total_events",
        F.transform("_l", lambda s: s["t"]).alias("first_events"),
        F.greatest(F.col("total_events") - F.lit(n), F.lit(0)).cast("long").alias("more_events"),
    )


def lifecycle_markers(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Sign-up and first-cancellation rows per account, each with that day's event count."""
    signups = accounts.select("user_id", F.lit("signup").alias("marker"), F.col("signup_date").alias("marker_date"))
    cancels = first_cancellation(events).join(accounts.select("user_id"), "user_id", "left_semi").select(
        "user_id", F.lit("cancellation").alias("marker"), F.col("cancellation_date").alias("marker_date")
    )
    markers = signups.unionByName(cancels)
    daily = events.groupBy("user_id", utc_date("event_ts").alias("marker_date")).agg(
        F.count(F.lit(1)).alias("events_that_day")
    )
    return markers.join(daily, ["user_id", "marker_date"], "left").select(
        "user_id", "marker", "marker_date", F.coalesce("events_that_day", F.lit(0)).cast("long").alias("events_that_day")
    )


def top_event_types(counts: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most frequent event types from counts ``n`` by event_type, ties by name."""
    totals = counts.groupBy("event_type").agg(F.sum("n").alias("events"))
    return totals.orderBy(F.col("events").desc(), F.col("event_type").asc()).limit(n)


def first_event_sequences(events: DataFrame, k: int = 3) -> DataFrame:
    """First, second and third event type per account with at least two events."""
    w = Window.partitionBy("user_id").orderBy(*_order_key())
    firsts = events.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    seq = firsts.groupBy("user_id").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("event_type"))).alias("first_event"),
        F.max(F.when(F.col("_rn") == 2, F.col("event_type"))).alias("second_event"),
        F.max(F.when(F.col("_rn") == 3, F.col("event_type"))).alias("third_event"),
        F.count(F.lit(1)).alias("_n"),
    )
    return seq.where(F.col("_n") >= 2).drop("_n")


def journey_transitions(sequences: DataFrame) -> DataFrame:
    """Accounts per (step, source, target): step 1 first to second, step 2 second to third."""
    steps = F.array(
        F.struct(F.lit(1).alias("step"), F.col("first_event").alias("source"), F.col("second_event").alias("target")),
        F.struct(F.lit(2).alias("step"), F.col("second_event").alias("source"), F.col("third_event").alias("target")),
    )
    edges = sequences.select(F.inline(steps)).where(F.col("target").isNotNull())
    return edges.groupBy("step", "source", "target").agg(F.count(F.lit(1)).alias("accounts"))


def activity_by_weekday(counts: DataFrame) -> DataFrame:
    """Events per weekday from counts ``n`` by event_date, Monday first."""
    order = ((F.dayofweek("event_date") + 5) % 7 + 1).cast("int")
    return (
        counts.groupBy(F.date_format("event_date", "EEEE").alias("day_of_week"), order.alias("weekday_order"))
        .agg(F.sum("n").alias("events"))
        .orderBy("weekday_order")
    )


def activity_by_hour(counts: DataFrame) -> DataFrame:
    """Events per hour of the day from counts ``n`` by hour."""
    return counts.groupBy("hour").agg(F.sum("n").alias("events"))


def account_timeline(events: DataFrame, n: int = 100) -> DataFrame:
    """Each account's ``n`` latest events, newest first."""
    w = Window.partitionBy("user_id").orderBy(F.col("event_ts").desc(), F.col("event_id").desc())
    latest = events.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return latest.select(
        "user_id",
        "event_id",
        F.col("position").cast("int").alias("position"),
        F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss").alias("event_time"),
        "event_type",
        "event_value_num",
        "event_value_txt",
    )


def case_files(profiles: DataFrame, events: DataFrame, n: int = 100) -> DataFrame:
    """``profiles`` (see :func:`account_profile`) with event counts per type and the ``n`` latest events, newest first."""
    per_type = events.groupBy("user_id", "event_type").count()
    counts = per_type.groupBy("user_id").agg(
        F.sum("count").alias("total_events"), F.map_from_entries(F.collect_list(F.struct("event_type", "count"))).alias("event_type_breakdown")
    )
    fields = ["event_id", "event_time", "event_type", "event_value_num", "event_value_txt"]
    latest = account_timeline(events, n).groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("position", *fields))).alias("recent_events"))
    shown = F.transform("recent_events", lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    return profiles.join(counts, "user_id", "left").join(latest, "user_id", "left").select(
        *profiles.columns,
        F.coalesce("total_events", F.lit(0)).cast("long").alias("total_events"),
        F.coalesce("event_type_breakdown", F.create_map().cast("map<string,bigint>")).alias("event_type_breakdown"),
        F.coalesce(shown, F.array()).alias("recent_events"),
    )


def lifecycle_net_growth(accounts: DataFrame, events: DataFrame) -> DataFrame:
    signups = accounts.groupBy(F.col("signup_date").alias("activity_date")).agg(F.count(F.lit(1)).alias("signup_count"))
    cancels = (
        events.where(F.col("event_type") == F.lit(C.CANCELLED))
        .groupBy(utc_date("event_ts").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("cancellation_count"))
    )
    out = signups.join(cancels, "activity_date", "full")
    out = out.withColumns(
        {
            "signup_count": F.coalesce("signup_count", F.lit(0)).cast("long"),
            "cancellation_count": F.coalesce("cancellation_count", F.lit(0)).cast("long"),
        }
    )
    return out.withColumn("net_growth", F.col("signup_count") - F.col("cancellation_count"))


def yearly_counts(events: DataFrame, latest: Column) -> DataFrame:
    """Events per account in the 365 days up to ``latest`` (current) and the 365 before (previous)."""
    period = F.when(within_days(latest, 365), F.lit("current")).otherwise(F.lit("previous"))
    recent = events.where(within_days(latest, 730))
    return recent.groupBy(period.alias("period"), "user_id").agg(F.count(F.lit(1)).alias("n"))


def events_year_over_year(per_user: DataFrame) -> DataFrame:
    """Events and accounts of both years of :func:`yearly_counts`."""
    wide = per_user.agg(
        *[
            F.struct(
                F.lit(p).alias("period"),
                F.coalesce(F.sum(F.when(F.col("period") == p, F.col("n"))), F.lit(0)).cast("long").alias("events"),
                F.count_if(F.col("period") == p).alias("accounts"),
            ).alias(p)
            for p in ("current", "previous")
        ]
    )
    return wide.select(F.inline(F.array("current", "previous")))


def approx_daily_active_accounts(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct accounts per event day (HyperLogLog++ with relative error ``rsd``).

    Sketches are built per map task and merged, so memory per day is fixed
    however many accounts are active.
    """
    return events.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("active_accounts")
    )


def _items(panel: str, rows: DataFrame, item: Column, value: str) -> DataFrame:
    return rows.select(F.lit(panel).alias("panel"), item.cast("string").alias("item"), F.col(value).cast("double").alias("value"))


def _stored_days(events: DataFrame, latest: Column, ranges: Sequence[int] = ()) -> DataFrame:
    """:func:`account_days`, with ``span`` the fewest days up to ``latest`` that hold the events, of 7 and ``ranges``.

    A day is in two rows where a range begins inside it, so all ranges can be read from this one table.
    """
    spans = [F.when(within_days(latest, days), F.lit(days)) for days in sorted({7, *ranges})]
    return materialize(account_days(events, F.coalesce(*spans).alias("span")), "journey-days")


def _journey_panels(accounts: DataFrame, events: DataFrame, days: DataFrame, latest: Column) -> DataFrame:
    """The panels over ``events``, of which ``days`` holds the counts."""
    summary = event_summary(days, latest)
    totals = summary.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.coalesce(F.col(c), F.lit(0)).cast("double").alias("n")) for c in summary.columns])))
    steps = journey_transitions(first_event_sequences(events))
    panels = [
        _items("summary", totals, F.col("name"), "n"),
        _items("event_type", top_event_types(days), F.col("event_type"), "events"),
        _items("day", daily_event_volume(days), F.col("event_date"), "event_count"),
        _items("recent_day", daily_event_volume(days.where(F.col("span") <= 7)), F.col("event_date"), "event_count"),
        _items("weekday", activity_by_weekday(days), F.col("day_of_week"), "events"),
        _items("transition", steps, F.format_string("%d %s → %s", "step", "source", "target"), "accounts"),
        _items("signup", accounts.groupBy("signup_date").count(), F.col("signup_date"), "count"),
        _items("cancellation", daily_event_volume(days.where(F.col("event_type") == C.CANCELLED)), F.col("event_date"), "event_count"),
    ]
    return reduce(DataFrame.union, panels)


def journey_page(accounts: DataFrame, events: DataFrame, latest: Column) -> DataFrame:
    """All panels of the journey page as rows of panel, item and value.

    ``accounts`` are the chosen accounts, ``events`` their events within the chosen dates and ``latest`` the time of
    the newest of them.  All counts come from one aggregate per account, day and type.
    """
    return _journey_panels(accounts, events, _stored_days(events, latest), latest)


def journey_ranges(accounts: DataFrame, events: DataFrame, latest: Column, ranges: Sequence[int]) -> DataFrame:
    """:func:`journey_page` for all ``events`` and for those of the last days in each of ``ranges``, by date_range.

    The counts of all ranges come from one aggregate as well.
    """
    days = _stored_days(events, latest, ranges)
    pages = [("all", events, days)]
    pages += [(str(n), events.where(within_days(latest, n)), days.where(F.col("span") <= n)) for n in ranges]
    return reduce(
        DataFrame.union,
        [_journey_panels(accounts, rows, counts, latest).select(F.lit(name).alias("date_range"), "*") for name, rows, counts in pages],
    )


def event_calendar(events: DataFrame) -> DataFrame:
    """Events with their UTC ``event_date``, ``hour`` and full English ``day_of_week``."""
    return events.withColumns(
        {
            "event_date": utc_date("event_ts"),
            "hour": F.hour("event_ts").cast("int"),
            "day_of_week": F.date_format("event_ts", "EEEE"),
        }
    )
