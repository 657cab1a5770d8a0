"""Reference SQL (DuckDB dialect) for features and health on past days.

Every past day is computed on its own from the whole log: the feature CTES with their dates moved to that day, over
the events before it.
"""

import datetime as dt

from pulseboard.operators.features_sql import BASE_CTES, with_base


def ctes_at(day: dt.date) -> str:
    """The feature CTES as of ``day`` instead of 2025-08-01, over earlier events only."""
    moved = BASE_CTES.replace("    FROM product_events\n", f"    FROM product_events WHERE event_ts < TIMESTAMPTZ '{day} 00:00:00+00'\n")
    for days, written in ((30, "2025-07-02"), (60, "2025-06-02"), (90, "2025-05-03"), (0, "2025-08-01")):
        moved = moved.replace(written, f"<{days}>")
    for days in (0, 30, 60, 90):
        moved = moved.replace(f"<{days}>", str(day - dt.timedelta(days=days)))
    return moved


def _month_starts(year: int, month: int, count: int) -> list[dt.date]:
    return [dt.date(year + (month - 1 + i) // 12, (month - 1 + i) % 12 + 1, 1) for i in range(count)]


def _forecast_rows(day: dt.date) -> str:
    cancelled = "SELECT user_id FROM product_events WHERE event_type = 'subscription_cancelled'"
    midnight, end = (f"TIMESTAMPTZ '{d} 00:00:00+00'" for d in (day, day + dt.timedelta(days=90)))
    return f"""
SELECT * FROM (WITH {ctes_at(day)}
SELECT DATE '{day}' AS cutoff_date, m.user_id, CAST(account_age_days AS INTEGER) AS account_age_days, m.total_events, m.events_30d,
       m.events_60d, m.active_days_30d, coalesce(g.active_days_60d, 0) AS active_days_60d,
       coalesce(g.active_days_90d, 0) AS active_days_90d, CAST(idle AS INTEGER) AS days_since_last_activity,
       CASE WHEN m.events_30d < m.events_60d THEN 1 ELSE 0 END AS engagement_declining,
       m.logins_30d, m.avg_session_30d, m.property_added_count, m.tenant_added_count, m.lease_signed_count,
       m.rent_payment_received_count, m.report_generated_count, m.unique_features, m.trainings_attended,
       CASE WHEN m.user_id IN ({cancelled} AND event_ts >= {midnight} AND event_ts < {end}) THEN 1 ELSE 0 END AS churned_90d
FROM m LEFT JOIN agg g USING (user_id) JOIN acc a USING (user_id)
WHERE m.account_age_days >= 30
  AND m.user_id NOT IN ({cancelled} AND event_ts < {midnight})
  AND NOT (coalesce(a.is_active, 1) = 0 AND m.user_id NOT IN ({cancelled})))
"""


def _health_rows(day: dt.date) -> str:
    return f"""
SELECT * FROM (WITH {ctes_at(day)}
SELECT DATE '{day}' AS snapshot_date, user_id, usage_score, engagement_score, health_score, health_tier
FROM hm WHERE signup_date < DATE '{day}')
"""


CHURN_FORECAST_TABLE_SQL = "UNION ALL".join(_forecast_rows(day) for day in _month_starts(2024, 1, 17))

MONTHLY_HEALTH_HISTORY_SQL = f"""
WITH months AS ({"UNION ALL".join(_health_rows(day) for day in _month_starts(2024, 9, 12))})
SELECT a.*, b.health_score AS previous_score, b.health_tier AS previous_tier
FROM months a LEFT JOIN months b ON a.user_id = b.user_id AND b.snapshot_date = a.snapshot_date - INTERVAL 1 MONTH
"""

INCREMENTAL_METRICS_REFRESH_SQL = with_base(
    """
SELECT hm.user_id, hm.total_events, g.last_activity, hm.events_30d, hm.active_days_30d,
       CAST(idle AS INTEGER) AS days_since_last_activity, hm.unique_features, health_score, health_tier
FROM hm LEFT JOIN agg g USING (user_id)
"""
)

REFERENCE_SQL = {
}
