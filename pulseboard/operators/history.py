"""Account features as they were known on past days.

The event log is reduced once to one row per account and UTC day
(:func:`daily_activity`).  An account then has at most one row a day, however
many events it sends, and everything later reads this small table: a count over
any span of days is a sum of rows, and the number of active days is the number
of rows.  Days of several deliveries are merged by :func:`merged_days`.

:func:`features_at` gives the features of many past days together.  A day counts
in full towards the first cutoff after it, from where a running sum over an
account's cutoffs carries it on, and towards the 30, 60 and 90 days before each
cutoff.  Nothing that happens on or after a cutoff reaches it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.functions.columns import day_diff, fill_zero, utc_date
from pulseboard.operators.features import ACCOUNT_NUMERICS, WINDOWS, trend_columns
from pulseboard.operators.health import add_health_scores
from pulseboard.operators.master import max_arr

#: Columns of the daily table that add up over days and over deliveries.
DAILY_SUMS = (
    "events",
    "logins",
    "timed_logins",
    "login_minutes",
    *(f"{action}_count" for action in C.CORE_ACTIONS),
    "trainings_attended",
    "cancellations",
)
DAILY_SCHEMA = ", ".join(
    [
        "user_id long, day date",
        *(f"{c} {'double' if c == 'login_minutes' else 'long'}" for c in DAILY_SUMS),
        "last_ts timestamp, features array<string>",
    ]
)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first day of each month from ``first`` to ``last``."""
    months = range(12 * first.year + first.month - 1, 12 * last.year + last.month)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def daily_activity(events: DataFrame) -> DataFrame:
    """One row per account and UTC day with events: its sums, the latest time and the features adopted.

    ``events`` is one row per event.
    """
    etype, minutes = F.col("event_type"), F.when(F.col("event_type") == C.LOGIN, F.col("event_value_num"))
    return events.groupBy("user_id", utc_date("event_ts").alias("day")).agg(
        F.count("*").alias("events"),
        F.count_if(etype == C.LOGIN).alias("logins"),
        F.count(minutes).alias("timed_logins"),
        F.coalesce(F.sum(minutes), F.lit(0.0)).alias("login_minutes"),
        *[F.count_if(etype == action).alias(f"{action}_count") for action in C.CORE_ACTIONS],
        F.count_if(etype == C.TRAINING_ATTENDED).alias("trainings_attended"),
        F.count_if(etype == C.CANCELLED).alias("cancellations"),
        F.max("event_ts").alias("last_ts"),
        F.collect_set(F.when(etype == C.FEATURE_ADOPTED, F.col("event_value_txt"))).alias("features"),
    )


def _all_names(lists) -> F.Column:
    return F.array_distinct(F.flatten(lists))


def merged_days(parts: DataFrame) -> DataFrame:
    """Daily rows of separate sets of events as one row per account and day."""
    return parts.groupBy("user_id", "day").agg(
        *[F.sum(c).alias(c) for c in DAILY_SUMS],
        F.max("last_ts").alias("last_ts"),
        _all_names(F.collect_list("features")).alias("features"),
    )


def features_at(accounts: DataFrame, days: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """``accounts`` once for each cutoff, with the features known at its 00:00 UTC.

    ``days`` is the result of :func:`daily_activity`.  Accounts without earlier events have zeros and 999 idle days.
    """
    day, cutoff = F.col("day"), F.col("cutoff_date")
    all_cutoffs = F.array(*[F.lit(c) for c in sorted(cutoffs)])
    counted = (
        days.withColumn("first_cutoff", F.array_min(F.filter(all_cutoffs, lambda c: c > day)))
        .withColumn("cutoff_date", F.explode(F.filter(all_cutoffs, lambda c: (c == F.col("first_cutoff")) | ((c > day) & (c <= F.date_add(day, max(WINDOWS)))))))
    )
    new = cutoff == F.col("first_cutoff")

    def since(n: int) -> F.Column:
        return day >= F.date_sub(cutoff, n)

    per_cutoff = counted.groupBy("user_id", "cutoff_date").agg(
        *[F.sum(F.when(new, F.col(c))).alias(c) for c in DAILY_SUMS],
        *[F.sum(F.when(since(n), F.col("events"))).alias(f"events_{n}d") for n in WINDOWS],
        *[F.count_if(since(n)).alias(f"active_days_{n}d") for n in WINDOWS],
        *[F.sum(F.when(since(30), F.col(c))).alias(f"{c}_30d") for c in ("logins", "timed_logins", "login_minutes")],
        F.max("day").alias("last_day"),
        F.flatten(F.collect_list(F.when(new, F.col("features")))).alias("features"),
    )
    grid = accounts.withColumn("cutoff_date", F.explode(all_cutoffs)).join(per_cutoff, ["user_id", "cutoff_date"], "left")
    so_far = Window.partitionBy("user_id").orderBy("cutoff_date").rowsBetween(Window.unboundedPreceding, 0)
    known = grid.withColumns(
        {
            **{c: F.sum(c).over(so_far) for c in DAILY_SUMS},
            "last_day": F.max("last_day").over(so_far),
            "unique_features": F.size(_all_names(F.collect_list("features").over(so_far))).cast("long"),
        }
    )
    counts = [*DAILY_SUMS, *(f"events_{n}d" for n in WINDOWS), *(f"active_days_{n}d" for n in WINDOWS), "logins_30d"]
    return (
        fill_zero(known, counts)
        .withColumns(
            {
                "total_events": F.col("events"),
                "avg_session_30d": F.coalesce(F.try_divide("login_minutes_30d", "timed_logins_30d"), F.lit(0.0)),
                "days_since_last_activity": F.coalesce(day_diff("last_day", "cutoff_date"), F.lit(C.NO_ACTIVITY_DAYS)),
                "account_age_days": day_diff("signup_date", "cutoff_date"),
            }
        )
        .withColumns(trend_columns())
    )


FORECAST_FEATURES = (
    "account_age_days",
    "total_events",
    "events_30d",
    "events_60d",
    "active_days_30d",
    "active_days_60d",
    "active_days_90d",
    "days_since_last_activity",
    "engagement_declining",
    "logins_30d",
    "avg_session_30d",
    "property_added_count",
    "tenant_added_count",
    "lease_signed_count",
    "rent_payment_received_count",
    "report_generated_count",
    "unique_features",
    "trainings_attended",
)


def churn_forecast_table(
    accounts: DataFrame, days: DataFrame, cutoffs: Sequence[dt.date], horizon: int = 90, min_age: int = 30
) -> DataFrame:
    """What was known of each account at each cutoff, and whether it cancelled within ``horizon`` days from there.

    Left out are accounts younger than ``min_age`` days at the cutoff, those that cancelled before it, and inactive
    ones without any cancellation, since nobody knows when they left.
    """
    left = days.where("cancellations > 0").groupBy("user_id").agg(F.collect_set("day").alias("cancelled_on"))
    known = accounts.select("user_id", "signup_date", "is_active").join(left, "user_id", "left")
    known = known.where(F.col("cancelled_on").isNotNull() | F.col("is_active").isNull() | (F.col("is_active") != 0))
    cutoff = F.col("cutoff_date")
    churned = F.exists("cancelled_on", lambda d: (d >= cutoff) & (d < F.date_add(cutoff, horizon)))
    rows = features_at(known, days, cutoffs).where((F.col("account_age_days") >= min_age) & (F.col("cancellations") == 0))
    label = F.coalesce(churned, F.lit(False)).cast("int").alias(f"churned_{horizon}d")
    return rows.select("cutoff_date", "user_id", *FORECAST_FEATURES, label)


def health_history(accounts: DataFrame, days: DataFrame, snapshots: Sequence[dt.date]) -> DataFrame:
    """Health of every account that had signed up before each snapshot day, beside that of the snapshot before.

    Only events before the day count.  Account fields have no history, so their present values apply throughout.
    """
    known = fill_zero(accounts, ACCOUNT_NUMERICS)
    rows = features_at(known, days, snapshots).where(F.col("signup_date") < F.col("cutoff_date"))
    rows = rows.withColumn("days_to_renewal", day_diff("cutoff_date", "renewal_due_date"))
    before = Window.partitionBy("user_id").orderBy("cutoff_date")
    return add_health_scores(rows, max_arr(accounts)).select(
        F.col("cutoff_date").alias("snapshot_date"),
        "user_id",
        "usage_score",
        "engagement_score",
        "health_score",
        "health_tier",
        F.lag("health_score").over(before).alias("previous_score"),
        F.lag("health_tier").over(before).alias("previous_tier"),
    )


def current_metrics(accounts: DataFrame, days: DataFrame, as_of: dt.date = C.AS_OF_DATE) -> DataFrame:
    """Activity metrics and health of every account on ``as_of``, from daily rows; later events count as well.

    An account may have several rows a day, as separate deliveries leave them.  Days and feature names are therefore
    counted apart from the sums, which need no list of names for each account.
    """
    recent = F.col("day") >= F.lit(as_of - dt.timedelta(days=30))
    totals = days.groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in DAILY_SUMS],
        F.max("last_ts").alias("last_activity"),
        *[F.sum(F.when(recent, F.col(c))).alias(f"{c}_30d") for c in ("events", "logins", "timed_logins", "login_minutes")],
    )

    def different(values: DataFrame, name: str) -> DataFrame:
        return values.distinct().groupBy("user_id").agg(F.count("*").alias(name))

    totals = totals.join(different(days.where(recent).select("user_id", "day"), "active_days_30d"), "user_id", "left")
    totals = totals.join(different(days.select("user_id", F.explode("features")), "unique_features"), "user_id", "left")
    m = fill_zero(accounts, ACCOUNT_NUMERICS).join(totals, "user_id", "left")
    m = fill_zero(m, [*DAILY_SUMS, "events_30d", "logins_30d", "active_days_30d", "unique_features"]).withColumns(
        {
            "total_events": F.col("events"),
            "avg_session_30d": F.coalesce(F.try_divide("login_minutes_30d", "timed_logins_30d"), F.lit(0.0)),
            "days_since_last_activity": F.coalesce(day_diff(utc_date("last_activity"), F.lit(as_of)), F.lit(C.NO_ACTIVITY_DAYS)),
            "days_to_renewal": day_diff(F.lit(as_of), "renewal_due_date"),
        }
    )
    return add_health_scores(m, max_arr(accounts)).select(
        "user_id",
        "total_events",
        "last_activity",
        "events_30d",
        "active_days_30d",
        "days_since_last_activity",
        "unique_features",
        "health_score",
        "health_tier",
    )
