"""Reference SQL (DuckDB dialect) for the journey page, its preset ranges and the account case file."""

from pulseboard.operators.features_sql import with_base


def page_panels(chosen: str, events: str) -> str:
    """All panels over ``chosen`` accounts and their ``events`` (event_id, user_id, event_ts, event_type, d)."""
    return f"""
    SELECT * FROM (
        WITH e AS ({events}),
        t AS (SELECT max(event_ts) AS latest FROM e),
        s AS (
            SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
                   coalesce(count(*) / nullif(count(DISTINCT user_id), 0), 0) AS avg_events,
                   coalesce(floor(epoch(max(event_ts) - min(event_ts)) / 86400), 0) AS date_range_days,
                   count(DISTINCT event_type) AS unique_event_types,
                   count(*) FILTER (WHERE d >= CAST(timezone('UTC', (SELECT latest FROM t)) AS DATE) - 7) AS last_7_days
            FROM e
        ),
        o AS (SELECT user_id, event_type, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS r FROM e),
        steps AS (
            SELECT a.r AS step, a.event_type AS source, b.event_type AS target
            FROM o a JOIN o b ON a.user_id = b.user_id AND b.r = a.r + 1 WHERE a.r <= 2
        )
        SELECT 'summary' AS panel, 'total_events' AS item, total_events::DOUBLE AS value FROM s
        UNION ALL SELECT 'summary', 'unique_users', unique_users FROM s
        UNION ALL SELECT 'summary', 'avg_events', avg_events FROM s
        UNION ALL SELECT 'summary', 'date_range_days', date_range_days FROM s
        UNION ALL SELECT 'summary', 'unique_event_types', unique_event_types FROM s
        UNION ALL SELECT 'summary', 'last_7_days', last_7_days FROM s
        UNION ALL (SELECT 'event_type', event_type, count(*) FROM e GROUP BY event_type ORDER BY count(*) DESC, event_type LIMIT 15)
        UNION ALL SELECT 'day', CAST(d AS VARCHAR), count(*) FROM e GROUP BY d
        UNION ALL SELECT 'recent_day', CAST(d AS VARCHAR), count(*) FROM e, t WHERE event_ts >= latest - INTERVAL 7 DAY GROUP BY d
        UNION ALL SELECT 'weekday', dayname(d), count(*) FROM e GROUP BY dayname(d)
        UNION ALL SELECT 'transition', step || ' ' || source || ' → ' || target, count(*) FROM steps GROUP BY step, source, target
        UNION ALL SELECT 'signup', CAST(signup_date AS VARCHAR), count(*) FROM ({chosen}) GROUP BY signup_date
        UNION ALL SELECT 'cancellation', CAST(d AS VARCHAR), count(*) FROM e WHERE event_type = 'subscription_cancelled' GROUP BY d
    )"""


_LOST = """SELECT a.* FROM acc a JOIN hm USING (user_id)
           WHERE coalesce(a.is_active, 0) = 0 AND a.plan_type = 'pro' AND health_tier = 'Red'"""

JOURNEY_PAGE_SQL = with_base(
    page_panels(_LOST, f"SELECT * FROM evd WHERE d BETWEEN '2025-01-01' AND '2025-06-30' AND user_id IN (SELECT user_id FROM ({_LOST}))")
)

_KNOWN = "SELECT * FROM evd WHERE user_id IN (SELECT user_id FROM acc)"

JOURNEY_RANGES_SQL = with_base(
    " UNION ALL ".join(
        [
            f"SELECT 'all' AS date_range, * FROM ({page_panels('SELECT * FROM acc', _KNOWN)})",
            *(
                f"SELECT '{days}', * FROM ("
                + page_panels("SELECT * FROM acc", f"{_KNOWN} AND event_ts >= (SELECT max(event_ts) FROM ({_KNOWN})) - INTERVAL {days} DAY")
                + ")"
                for days in (30, 90, 180, 365)
            ),
        ]
    )
)

ACCOUNT_CASE_FILE_SQL = with_base(
    """
SELECT a.user_id, upper(a.plan_type) AS plan_label, health_score, health_tier, a.annual_revenue, a.nps_score, a.signup_date,
       (SELECT min(d) FROM evd WHERE user_id = 10001 AND event_type = 'subscription_cancelled') AS cancellation_date,
       hm.total_events
FROM acc a JOIN hm USING (user_id) WHERE a.user_id = 10001
"""
)
REFERENCE_SQL = {"journey_page": JOURNEY_PAGE_SQL, "journey_ranges": JOURNEY_RANGES_SQL}
