"""Reference SQL (DuckDB dialect) for typing the account and event drops.

Written independently of the Spark ingest, over views ``account_upload`` and
``event_upload`` (text fields plus ``file_name`` and ``line_no``); used by the
tests to check the typed tables.
"""

from pulseboard.operators.features_sql import with_rule_churn

ACCOUNT_CSV_INGEST_SQL = r"""
WITH raw AS (
    SELECT file_name, line_no,
           nullif(user_id, '') AS uid, nullif(signup_date, '') AS sd, nullif(plan_type, '') AS plan_type,
           nullif(portfolio_size, '') AS ps, nullif(annual_revenue, '') AS ar, nullif(is_active, '') AS ia,
           nullif(nps_score, '') AS nps, nullif(support_tickets_last_90d, '') AS st,
           nullif(success_manager_assigned, '') AS sma, nullif(csm_id, '') AS csm_id, nullif(renewal_due_date, '') AS rd
    FROM account_upload
),
typed AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(trim(uid), '[0-9]+') THEN TRY_CAST(trim(uid) AS BIGINT) END AS user_id,
           CAST(coalesce(try_strptime(trim(sd), '%d/%m/%Y'), try_strptime(trim(sd), '%Y-%m-%d'),
                         try_strptime(trim(sd), '%m/%d/%Y')) AS DATE) AS signup_date,
           plan_type,
           CASE WHEN regexp_full_match(ps, '[+-]?[0-9]+') THEN TRY_CAST(ps AS INTEGER) END AS portfolio_size,
           CASE WHEN regexp_full_match(ar, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(ar AS DOUBLE) END AS annual_revenue,
           CASE WHEN lower(trim(ia)) IN ('1', 'true') THEN 1 WHEN lower(trim(ia)) IN ('0', 'false') THEN 0 END AS is_active,
           CASE WHEN regexp_full_match(nps, '[+-]?[0-9]+') AND TRY_CAST(nps AS INTEGER) BETWEEN -100 AND 100
                THEN TRY_CAST(nps AS INTEGER) END AS nps_score,
           CASE WHEN regexp_full_match(st, '[+-]?[0-9]+') THEN TRY_CAST(st AS INTEGER) END AS support_tickets_last_90d,
           CASE WHEN regexp_full_match(sma, '[+-]?[0-9]+') THEN TRY_CAST(sma AS INTEGER) END AS success_manager_assigned,
           csm_id,
           CAST(coalesce(try_strptime(trim(rd), '%d/%m/%Y'), try_strptime(trim(rd), '%Y-%m-%d'),
                         try_strptime(trim(rd), '%m/%d/%Y')) AS DATE) AS renewal_due_date
    FROM raw
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM typed WHERE user_id IS NOT NULL AND signup_date IS NOT NULL
)
SELECT user_id, signup_date, plan_type, portfolio_size, annual_revenue, is_active, nps_score, support_tickets_last_90d,
       success_manager_assigned, csm_id, renewal_due_date
FROM ranked WHERE rn = 1
"""

EVENT_CSV_INGEST_SQL = r"""
WITH raw AS (
    SELECT file_name, line_no, nullif(event_id, '') AS eid, nullif(user_id, '') AS uid, nullif(event_ts, '') AS ts,
           nullif(event_type, '') AS event_type, nullif(event_value_num, '') AS num, nullif(event_value_txt, '') AS event_value_txt
    FROM event_upload
),
typed AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(trim(eid), '[0-9]+') THEN TRY_CAST(trim(eid) AS BIGINT) END AS event_id,
           CASE WHEN regexp_full_match(trim(uid), '[0-9]+') THEN TRY_CAST(trim(uid) AS BIGINT) END AS user_id,
           coalesce(try_strptime(trim(ts), '%d/%m/%Y %H:%M:%S'), try_strptime(trim(ts), '%d/%m/%Y %H:%M'),
                    try_strptime(trim(ts), '%Y-%m-%d %H:%M:%S')) AS event_ts,
           event_type,
           CASE WHEN regexp_full_match(num, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(num AS DOUBLE) END AS event_value_num,
           event_value_txt
    FROM raw
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM typed WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT event_id, user_id, event_ts, event_type, event_value_num, event_value_txt FROM ranked WHERE rn = 1
"""

# Reference SQL by query name.
CLEAN_EVENT_LOG_SQL = """
WITH named AS (
    SELECT DISTINCT * REPLACE (lower(trim(event_type, ' ')) AS event_type) FROM product_events
)
SELECT event_id, user_id, event_ts, event_type, event_value_num,
       CASE WHEN event_type IN ('feature_adopted', 'training_attended') THEN lower(trim(event_value_txt, ' '))
            ELSE event_value_txt END AS event_value_txt,
       ingested_at,
       CASE WHEN event_type NOT IN ('login', 'property_added', 'tenant_added', 'lease_signed', 'rent_payment_received',
                                    'maintenance_request_created', 'report_generated', 'feature_adopted', 'training_attended',
                                    'support_ticket_created', 'nps_response_submitted', 'subscription_cancelled') THEN 'unknown_type'
            WHEN user_id NOT IN (SELECT user_id FROM accounts) THEN 'unknown_account' END AS reject_reason
FROM named
"""

CSV_SOURCE_REFRESH_SQL = (
    with_rule_churn(
        """
SELECT sc.user_id, sc.plan_type, a.annual_revenue, total_events, CAST(idle AS INTEGER) AS days_since_last_activity, health_score,
       health_tier, CAST(days_to_renewal AS INTEGER) AS days_to_renewal, at_renewal_risk, churn_probability, churn_risk_tier
FROM sc JOIN acc a USING (user_id)
"""
    )
    .replace("FROM accounts", f"FROM ({ACCOUNT_CSV_INGEST_SQL})")
    .replace("FROM product_events", f"FROM ({EVENT_CSV_INGEST_SQL})")
)

REFERENCE_SQL = {
    "csv_source_refresh": CSV_SOURCE_REFRESH_SQL,
    "clean_event_log": CLEAN_EVENT_LOG_SQL,
    "account_csv_ingest": ACCOUNT_CSV_INGEST_SQL,
    "event_csv_ingest": EVENT_CSV_INGEST_SQL,
}
