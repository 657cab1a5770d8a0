"""Reference SQL (DuckDB dialect) for the per-account feature tables and health scores.

Written independently of the Spark operators, over views ``accounts`` and
``product_events`` as stored; used by the tests to check the operators.  Dates
are UTC calendar dates (``timezone('UTC', ts)``), the snapshot day is
2025-08-01 and the 30/60/90-day windows start at 2025-07-02, 2025-06-02 and
2025-05-03.
"""

# One row per account and per event (repeated rows are copies).
BASE_CTES = """
acc AS (SELECT DISTINCT * FROM accounts),
ev AS (
    SELECT DISTINCT event_id, user_id, event_ts, event_type, event_value_num, event_value_txt
    FROM product_events
),
evd AS (SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS d FROM ev),
agg AS (
    SELECT
        user_id,
        count(*) AS total_events,
        min(event_ts) AS first_activity,
        max(event_ts) AS last_activity,
        count(*) FILTER (WHERE event_ts >= TIMESTAMPTZ '2025-07-02 00:00:00+00') AS events_30d,
        count(*) FILTER (WHERE event_ts >= TIMESTAMPTZ '2025-06-02 00:00:00+00') AS events_60d,
        count(*) FILTER (WHERE event_ts >= TIMESTAMPTZ '2025-05-03 00:00:00+00') AS events_90d,
        count(DISTINCT d) FILTER (WHERE event_ts >= TIMESTAMPTZ '2025-07-02 00:00:00+00') AS active_days_30d,
        count(DISTINCT d) FILTER (WHERE event_ts >= TIMESTAMPTZ '2025-06-02 00:00:00+00') AS active_days_60d,
        count(DISTINCT d) FILTER (WHERE event_ts >= TIMESTAMPTZ '2025-05-03 00:00:00+00') AS active_days_90d,
        count(*) FILTER (WHERE event_type = 'login') AS total_logins,
        coalesce(avg(event_value_num) FILTER (WHERE event_type = 'login'), 0) AS avg_session_length,
        count(*) FILTER (WHERE event_type = 'login' AND event_ts >= TIMESTAMPTZ '2025-07-02 00:00:00+00') AS logins_30d,
        coalesce(avg(event_value_num) FILTER (
            WHERE event_type = 'login' AND event_ts >= TIMESTAMPTZ '2025-07-02 00:00:00+00'), 0) AS avg_session_30d,
        count(*) FILTER (WHERE event_type = 'property_added') AS property_added_count,
        count(*) FILTER (WHERE event_type = 'tenant_added') AS tenant_added_count,
        count(*) FILTER (WHERE event_type = 'lease_signed') AS lease_signed_count,
        count(*) FILTER (WHERE event_type = 'rent_payment_received') AS rent_payment_received_count,
        count(*) FILTER (WHERE event_type = 'maintenance_request_created') AS maintenance_request_created_count,
        count(*) FILTER (WHERE event_type = 'report_generated') AS report_generated_count,
        coalesce(sum(event_value_num) FILTER (WHERE event_type = 'rent_payment_received'), 0) AS total_rent_collected,
        count(*) FILTER (WHERE event_type = 'feature_adopted') AS features_adopted,
        count(DISTINCT event_value_txt) FILTER (WHERE event_type = 'feature_adopted') AS unique_features,
        count(*) FILTER (WHERE event_type = 'training_attended') AS trainings_attended,
        count(DISTINCT event_value_txt) FILTER (WHERE event_type = 'training_attended') AS unique_training_types,
        count(DISTINCT event_type) AS unique_event_types,
        count(DISTINCT event_value_txt) FILTER (WHERE event_type = 'feature_adopted' AND event_value_txt IN
            ('analytics_dashboard', 'auto_pay', 'maintenance_module', 'mobile_app')) AS explicit_features
    FROM evd
    GROUP BY user_id
),
m AS (
    SELECT
        a.user_id,
        a.plan_type,
        a.signup_date,
        a.renewal_due_date,
        a.csm_id,
        coalesce(a.portfolio_size, 0) AS portfolio_size,
        coalesce(a.annual_revenue, 0) AS annual_revenue,
        coalesce(a.is_active, 0) AS is_active,
        coalesce(a.nps_score, 0) AS nps_score,
        coalesce(a.support_tickets_last_90d, 0) AS support_tickets_last_90d,
        coalesce(a.success_manager_assigned, 0) AS success_manager_assigned,
        coalesce(g.total_events, 0) AS total_events,
        coalesce(g.events_30d, 0) AS events_30d,
        coalesce(g.events_60d, 0) AS events_60d,
        coalesce(g.active_days_30d, 0) AS active_days_30d,
        coalesce(g.logins_30d, 0) AS logins_30d,
        coalesce(g.total_logins, 0) AS total_logins,
        coalesce(g.avg_session_30d, 0) AS avg_session_30d,
        coalesce(g.property_added_count, 0) AS property_added_count,
        coalesce(g.tenant_added_count, 0) AS tenant_added_count,
        coalesce(g.lease_signed_count, 0) AS lease_signed_count,
        coalesce(g.rent_payment_received_count, 0) AS rent_payment_received_count,
        coalesce(g.maintenance_request_created_count, 0) AS maintenance_request_created_count,
        coalesce(g.report_generated_count, 0) AS report_generated_count,
        coalesce(g.unique_features, 0) AS unique_features,
        coalesce(g.trainings_attended, 0) AS trainings_attended,
        coalesce(g.unique_event_types, 0) AS unique_event_types,
        coalesce(g.explicit_features, 0) AS explicit_features,
        coalesce(DATE '2025-08-01' - CAST(timezone('UTC', g.last_activity) AS DATE), 999) AS idle,
        DATE '2025-08-01' - a.signup_date AS account_age_days,
        a.renewal_due_date - DATE '2025-08-01' AS days_to_renewal
    FROM acc a LEFT JOIN agg g USING (user_id)
),
parts AS (
    SELECT
        *,
        least(100.0, logins_30d * 100.0 / 20) AS login_score,
        least(100.0, avg_session_30d * 100.0 / 30) AS session_score,
        CASE
            WHEN property_added_count + tenant_added_count + lease_signed_count <= 0 THEN 0.0
            WHEN property_added_count + tenant_added_count + lease_signed_count <= 1 THEN 25.0
            WHEN property_added_count + tenant_added_count + lease_signed_count <= 5 THEN 50.0
            WHEN property_added_count + tenant_added_count + lease_signed_count <= 10 THEN 75.0
            ELSE 100.0
        END AS core_usage_score,
        least(100.0, unique_features * 100.0 / 5) AS adoption_score,
        CASE WHEN idle <= 7 THEN 100.0 WHEN idle <= 14 THEN 80.0 WHEN idle <= 30 THEN 60.0
             WHEN idle <= 60 THEN 40.0 WHEN idle <= 90 THEN 20.0 ELSE 0.0 END AS recency_score,
        100.0 * annual_revenue / coalesce(nullif((SELECT max(coalesce(annual_revenue, 0)) FROM acc), 0), 1) AS arr_score,
        least(100.0, portfolio_size * 100.0 / 20) AS portfolio_score,
        CASE plan_type WHEN 'premium' THEN 100.0 WHEN 'pro' THEN 65.0 WHEN 'starter' THEN 35.0 ELSE 0.0 END AS plan_score,
        (nps_score + 100.0) / 2 AS nps_normalized,
        CASE WHEN support_tickets_last_90d <= 0 THEN 100.0 WHEN support_tickets_last_90d <= 2 THEN 80.0
             WHEN support_tickets_last_90d <= 5 THEN 60.0 WHEN support_tickets_last_90d <= 10 THEN 40.0
             WHEN support_tickets_last_90d <= 20 THEN 20.0 ELSE 0.0 END AS support_health,
        least(100.0, trainings_attended * 100.0 / 3) AS training_score,
        least(100.0, report_generated_count * 100.0 / 10) AS reporting_score,
        100.0 * active_days_30d / 30 AS consistency_score
    FROM m
),
comp AS (
    SELECT
        *,
        0.15::DOUBLE * login_score + 0.10::DOUBLE * session_score + 0.30::DOUBLE * core_usage_score
            + 0.25::DOUBLE * adoption_score + 0.20::DOUBLE * recency_score AS usage_score,
        0.4::DOUBLE * arr_score + 0.3::DOUBLE * portfolio_score + 0.3::DOUBLE * plan_score AS business_value_score,
        0.6::DOUBLE * nps_normalized + 0.4::DOUBLE * support_health AS sentiment_score,
        0.3::DOUBLE * training_score + 0.3::DOUBLE * reporting_score + 0.4::DOUBLE * consistency_score AS engagement_score
    FROM parts
),
h AS (
    SELECT
        *,
        least(100.0, greatest(0.0, 0.40::DOUBLE * usage_score + 0.30::DOUBLE * business_value_score
            + 0.20::DOUBLE * sentiment_score + 0.10::DOUBLE * engagement_score)) AS health_score
    FROM comp
),
hm AS (
    SELECT
        *,
        CASE WHEN health_score < 60 THEN 'Red' WHEN health_score < 80 THEN 'Yellow' ELSE 'Green' END AS health_tier,
        CASE WHEN days_to_renewal <= 90 AND health_score < 60 THEN 1 ELSE 0 END AS at_renewal_risk
    FROM h
)
"""


def with_base(select: str) -> str:
    return "WITH " + BASE_CTES + select


ACTIVITY_METRICS_SQL = with_base(
    """
SELECT user_id, total_events, first_activity, last_activity, events_30d, events_60d, events_90d,
       active_days_30d, active_days_60d, active_days_90d,
       CAST(DATE '2025-08-01' - CAST(timezone('UTC', last_activity) AS DATE) AS INTEGER) AS days_since_last_activity
FROM agg
"""
)

LOGIN_METRICS_SQL = with_base(
    """
SELECT user_id, total_logins, avg_session_length, logins_30d, avg_session_30d FROM agg WHERE total_logins > 0
"""
)

CORE_ACTION_COUNTS_SQL = with_base(
    """
SELECT user_id, property_added_count, tenant_added_count, lease_signed_count, rent_payment_received_count,
       maintenance_request_created_count, report_generated_count, total_rent_collected
FROM agg
WHERE property_added_count + tenant_added_count + lease_signed_count + rent_payment_received_count
      + maintenance_request_created_count + report_generated_count > 0
"""
)

FEATURE_TRAINING_METRICS_SQL = with_base(
    """
, names AS (
    SELECT user_id, list_sort(list(DISTINCT event_value_txt) FILTER (WHERE event_value_txt IS NOT NULL)) AS adopted_features
    FROM ev WHERE event_type = 'feature_adopted' GROUP BY user_id
)
SELECT g.user_id, g.features_adopted, g.unique_features, coalesce(n.adopted_features, []) AS adopted_features,
       g.trainings_attended, g.unique_training_types
FROM agg g LEFT JOIN names n USING (user_id)
WHERE g.features_adopted + g.trainings_attended > 0
"""
)

HEALTH_SCORES_SQL = with_base(
    """
SELECT user_id, usage_score, business_value_score, sentiment_score, engagement_score, health_score,
       health_tier, CAST(days_to_renewal AS INTEGER) AS days_to_renewal, at_renewal_risk
FROM hm
"""
)

HEALTH_KPIS_SQL = with_base(
    """
SELECT count(*) FILTER (WHERE health_tier = 'Red') AS red_accounts,
       count(*) FILTER (WHERE at_renewal_risk = 1) AS renewal_risk_accounts,
       count(*) FILTER (WHERE nps_score < 0) AS detractors,
       coalesce(avg(health_score), 0) AS avg_health_score
FROM hm
"""
)

RENEWAL_EXPOSURE_SQL = with_base(
    """
SELECT count(*) FILTER (WHERE at_renewal_risk = 1) AS renewal_risk_accounts,
       coalesce(sum(annual_revenue) FILTER (WHERE at_renewal_risk = 1), 0) AS arr_at_risk
FROM hm
"""
)

TOP_RED_ACCOUNTS_SQL = with_base(
    """
SELECT user_id, plan_type, annual_revenue, health_score, CAST(days_to_renewal AS INTEGER) AS days_to_renewal,
       nps_score, support_tickets_last_90d
FROM hm WHERE health_tier = 'Red'
ORDER BY annual_revenue DESC, user_id LIMIT 20
"""
)

TOP_DETRACTORS_SQL = with_base(
    """
SELECT user_id, plan_type, annual_revenue, nps_score, health_score
FROM hm WHERE nps_score < 0
ORDER BY annual_revenue DESC, user_id LIMIT 10
"""
)

ADOPTION_BREADTH_SQL = with_base(
    """
, expl AS (
    SELECT user_id, string_agg(DISTINCT event_value_txt, ', ' ORDER BY event_value_txt) AS names
    FROM ev
    WHERE event_type = 'feature_adopted'
      AND event_value_txt IN ('analytics_dashboard', 'auto_pay', 'maintenance_module', 'mobile_app')
    GROUP BY user_id
),
core AS (
    SELECT user_id, string_agg(DISTINCT event_type, ', ' ORDER BY event_type) AS names, count(DISTINCT event_type) AS n
    FROM ev
    WHERE event_type IN ('property_added', 'tenant_added', 'lease_signed', 'rent_payment_received',
                         'maintenance_request_created', 'report_generated')
    GROUP BY user_id
)
SELECT m.user_id,
       CAST(m.explicit_features + coalesce(core.n, 0) AS INTEGER) AS total_features_adopted,
       concat_ws(', ', expl.names, core.names) AS features_list,
       CASE WHEN m.explicit_features + coalesce(core.n, 0) >= 5 THEN '5+'
            ELSE CAST(m.explicit_features + coalesce(core.n, 0) AS VARCHAR) END AS adoption_breadth_score
FROM m LEFT JOIN expl USING (user_id) LEFT JOIN core USING (user_id)
"""
)

CHURN_RULE_SCORES_SQL = with_base(
    """
, x AS (
    SELECT user_id,
           CAST(idle AS DOUBLE) AS idle,
           coalesce(CASE WHEN account_age_days > 0 THEN total_events * 1.0 / account_age_days END, 0) AS usage,
           (events_30d - events_60d) * 1.0 / greatest(events_60d, 1) AS trend,
           CAST(coalesce(days_to_renewal, 365) AS DOUBLE) AS renewal,
           CAST(unique_event_types AS DOUBLE) AS types
    FROM m
),
mx AS (SELECT max(idle) AS mi, max(usage) AS mu, max(types) AS mt FROM x),
p AS (
    SELECT user_id,
           least(1.0, greatest(0.0,
               (CASE WHEN mi = 0 THEN 0.0 ELSE 0.30::DOUBLE * (idle / mi) END)
             + (CASE WHEN mu = 0 THEN 0.0 ELSE 0.25::DOUBLE * (1.0 - usage / mu) END)
             + 0.20::DOUBLE * greatest(-trend, 0.0)
             + 0.15::DOUBLE * greatest(30.0 - renewal, 0.0) / 30.0
             + (CASE WHEN mt = 0 THEN 0.0 ELSE 0.10::DOUBLE * (1.0 - types / mt) END))) AS churn_probability
    FROM x, mx
)
SELECT user_id, churn_probability,
       CASE WHEN churn_probability < 0.3 THEN 'Low' WHEN churn_probability < 0.6 THEN 'Medium' ELSE 'High' END
           AS churn_risk_tier
FROM p
"""
)

HEALTH_DISTRIBUTION_SQL = with_base(
    """
SELECT health_tier, count(*) AS accounts, 100.0 * count(*) / (SELECT count(*) FROM hm) AS share
FROM hm GROUP BY health_tier
"""
)

RENEWAL_BAND_GRID_SQL = with_base(
    """
, grid AS (
    SELECT t.health_tier, b.renewal_band
    FROM (VALUES ('Red'), ('Yellow'), ('Green')) t(health_tier),
         (VALUES ('0-30'), ('31-60'), ('61-90')) b(renewal_band)
),
banded AS (
    SELECT health_tier,
           CASE WHEN days_to_renewal <= 30 THEN '0-30' WHEN days_to_renewal <= 60 THEN '31-60' ELSE '61-90' END AS renewal_band
    FROM hm WHERE days_to_renewal IS NOT NULL AND days_to_renewal <= 90
)
SELECT g.health_tier, g.renewal_band, count(b.health_tier) AS accounts
FROM grid g LEFT JOIN banded b ON g.health_tier = b.health_tier AND g.renewal_band = b.renewal_band
GROUP BY g.health_tier, g.renewal_band
"""
)

CSM_WORKLOAD_SQL = with_base(
    """
SELECT csm_id, count(*) AS account_count, sum(annual_revenue) AS total_arr, avg(health_score) AS avg_health_score,
       count(*) FILTER (WHERE at_renewal_risk = 1) AS renewal_risk_count,
       count(*) FILTER (WHERE health_tier = 'Red') AS red_health_count,
       count(*) FILTER (WHERE health_tier = 'Yellow') AS yellow_health_count
FROM hm WHERE success_manager_assigned = 1 AND csm_id IS NOT NULL
GROUP BY csm_id
"""
)

EXPANSION_SUMMARY_SQL = with_base(
    """
SELECT count(*) AS expansion_accounts, coalesce(sum(annual_revenue), 0) AS expansion_arr
FROM hm WHERE health_tier = 'Green' AND plan_type IN ('starter', 'pro')
"""
)

RECENCY_STATUS_SQL = with_base(
    """
SELECT user_id, CAST(idle AS INTEGER) AS idle_days,
       CASE WHEN idle <= 7 THEN 'Recent' WHEN idle <= 30 THEN 'Active' WHEN idle <= 90 THEN 'At Risk' ELSE 'Inactive' END
           AS recency_status
FROM m
"""
)

ADOPTION_FUNNEL_SQL = with_base(
    """
, c AS (
    SELECT count(*) FILTER (WHERE total_logins > 0) AS s1,
           count(*) FILTER (WHERE property_added_count > 0) AS s2,
           count(*) FILTER (WHERE tenant_added_count > 0) AS s3,
           count(*) FILTER (WHERE lease_signed_count > 0) AS s4,
           count(*) FILTER (WHERE rent_payment_received_count > 0) AS s5
    FROM m
)
SELECT step, stage, accounts, coalesce(100.0 * accounts / nullif(s1, 0), 0) AS pct_of_first, drop_off
FROM (
    SELECT 1 AS step, 'Logged In' AS stage, s1 AS accounts, 0 AS drop_off, s1 FROM c
    UNION ALL SELECT 2, 'Added Property', s2, s1 - s2, s1 FROM c
    UNION ALL SELECT 3, 'Added Tenant', s3, s2 - s3, s1 FROM c
    UNION ALL SELECT 4, 'Signed Lease', s4, s3 - s4, s1 FROM c
    UNION ALL SELECT 5, 'Received Payment', s5, s4 - s5, s1 FROM c
)
"""
)


# Rule-based churn over the master CTEs: ``sc`` is ``hm`` with probability and tier.
RULE_CHURN_CTES = """
, cx AS (
    SELECT user_id,
           CAST(idle AS DOUBLE) AS idle,
           coalesce(CASE WHEN account_age_days > 0 THEN total_events * 1.0 / account_age_days END, 0) AS usage,
           (events_30d - events_60d) * 1.0 / greatest(events_60d, 1) AS trend,
           CAST(coalesce(days_to_renewal, 365) AS DOUBLE) AS renewal,
           CAST(unique_event_types AS DOUBLE) AS types
    FROM m
),
cmx AS (SELECT max(idle) AS mi, max(usage) AS mu, max(types) AS mt FROM cx),
cp AS (
    SELECT user_id,
           least(1.0, greatest(0.0,
               (CASE WHEN mi = 0 THEN 0.0 ELSE 0.30::DOUBLE * (idle / mi) END)
             + (CASE WHEN mu = 0 THEN 0.0 ELSE 0.25::DOUBLE * (1.0 - usage / mu) END)
             + 0.20::DOUBLE * greatest(-trend, 0.0)
             + 0.15::DOUBLE * greatest(30.0 - renewal, 0.0) / 30.0
             + (CASE WHEN mt = 0 THEN 0.0 ELSE 0.10::DOUBLE * (1.0 - types / mt) END))) AS churn_probability
    FROM cx, cmx
),
sc AS (
    SELECT hm.*, cp.churn_probability,
           CASE WHEN cp.churn_probability < 0.3 THEN 'Low' WHEN cp.churn_probability < 0.6 THEN 'Medium' ELSE 'High' END
               AS churn_risk_tier
    FROM hm JOIN cp USING (user_id)
)
"""


def with_rule_churn(select: str) -> str:
    return with_base(RULE_CHURN_CTES + select)


CHURN_RISK_SUMMARY_SQL = with_rule_churn(
    """
SELECT churn_risk_tier, count(*) AS accounts, avg(churn_probability) AS avg_churn_probability
FROM sc GROUP BY churn_risk_tier
"""
)

CHURN_RISK_BY_HEALTH_SQL = with_rule_churn(
    """
SELECT churn_risk_tier, health_tier, count(*) AS accounts FROM sc GROUP BY churn_risk_tier, health_tier
"""
)

TOP_CHURN_RISK_ACCOUNTS_SQL = with_rule_churn(
    """
SELECT user_id, plan_type, annual_revenue, churn_probability,
       (SELECT count(*) FROM sc WHERE churn_risk_tier = 'High') AS high_risk_accounts,
       (SELECT coalesce(sum(annual_revenue), 0) FROM sc WHERE churn_risk_tier = 'High') AS high_risk_arr
FROM sc WHERE churn_risk_tier = 'High'
ORDER BY annual_revenue DESC, user_id
LIMIT 10
"""
)

RETENTION_KPIS_SQL = with_rule_churn(
    """
SELECT coalesce(100.0 * count(*) FILTER (WHERE is_active = 0) / nullif(count(*), 0), 0) AS churn_rate,
       count(*) FILTER (WHERE churn_risk_tier = 'High') AS high_risk_accounts,
       avg(account_age_days)::DOUBLE AS avg_account_age_days,
       count(*) FILTER (WHERE is_active = 1) AS retained_accounts
FROM sc
"""
)

SUMMARY_STATS_SQL = with_rule_churn(
    """
, rr AS (
    SELECT coalesce(100.0 * sum(CASE WHEN is_active IS NOT DISTINCT FROM 0 THEN 0 ELSE coalesce(annual_revenue, 0) / 12.0 END)
                    / nullif(sum(coalesce(annual_revenue, 0) / 12.0), 0), 0) AS r
    FROM acc
)
SELECT count(*) AS total_users,
       count(*) FILTER (WHERE is_active = 1) AS active_users,
       count(*) FILTER (WHERE is_active = 0) AS inactive_users,
       coalesce(sum(annual_revenue), 0) AS total_arr,
       avg(annual_revenue) AS avg_arr,
       avg(nps_score)::DOUBLE AS avg_nps,
       count(*) FILTER (WHERE churn_risk_tier = 'High') AS high_risk_users,
       count(*) FILTER (WHERE at_renewal_risk = 1) AS renewal_risk_users,
       (SELECT r FROM rr) AS grr,
       (SELECT r FROM rr) AS nrr,
       coalesce(100.0 * count(*) FILTER (WHERE is_active = 0) / nullif(count(*), 0), 0) AS churn_rate
FROM sc
"""
)

CHURN_THRESHOLD_TIERS_SQL = with_base(
    """
, t AS (
    SELECT CASE WHEN health_score < 60 OR days_to_renewal < 30 THEN 'High'
                WHEN health_score BETWEEN 60 AND 80 OR days_to_renewal BETWEEN 30 AND 90 THEN 'Medium'
                ELSE 'Low' END AS churn_risk_tier
    FROM hm
)
SELECT churn_risk_tier, count(*) AS customer_count,
       round(100.0 * count(*) / (SELECT count(*) FROM hm), 2) AS percentage
FROM t GROUP BY churn_risk_tier
"""
)

CHURN_DRIVERS_SQL = with_base(
    """
, g AS (SELECT *, is_active = 1 AS active FROM hm),
d AS (
    SELECT 'health_score' AS metric, avg(health_score) FILTER (WHERE NOT active) AS c, avg(health_score) FILTER (WHERE active) AS a FROM g
    UNION ALL SELECT 'nps_score', avg(nps_score) FILTER (WHERE NOT active), avg(nps_score) FILTER (WHERE active) FROM g
    UNION ALL SELECT 'logins_30d', avg(logins_30d) FILTER (WHERE NOT active), avg(logins_30d) FILTER (WHERE active) FROM g
    UNION ALL SELECT 'unique_features', avg(unique_features) FILTER (WHERE NOT active), avg(unique_features) FILTER (WHERE active) FROM g
    UNION ALL SELECT 'annual_revenue', avg(annual_revenue) FILTER (WHERE NOT active), avg(annual_revenue) FILTER (WHERE active) FROM g
    UNION ALL SELECT 'support_tickets_last_90d', avg(support_tickets_last_90d) FILTER (WHERE NOT active),
                     avg(support_tickets_last_90d) FILTER (WHERE active) FROM g
    UNION ALL SELECT 'portfolio_size', avg(portfolio_size) FILTER (WHERE NOT active), avg(portfolio_size) FILTER (WHERE active) FROM g
)
SELECT metric, coalesce(c, 0)::DOUBLE AS churned_mean, coalesce(a, 0)::DOUBLE AS active_mean,
       CASE WHEN metric = 'support_tickets_last_90d' THEN coalesce(c, 0) - coalesce(a, 0)
            ELSE coalesce(a, 0) - coalesce(c, 0) END::DOUBLE AS difference
FROM d
"""
)

REVENUE_AT_RISK_SQL = with_base(
    """
SELECT 'Red' AS health_tier, coalesce(sum(annual_revenue) FILTER (WHERE health_tier = 'Red'), 0) AS arr FROM hm
UNION ALL SELECT 'Yellow', coalesce(sum(annual_revenue) FILTER (WHERE health_tier = 'Yellow'), 0) FROM hm
UNION ALL SELECT 'Total', coalesce(sum(annual_revenue) FILTER (WHERE health_tier IN ('Red', 'Yellow')), 0) FROM hm
"""
)

TOP_EXPANSION_ACCOUNTS_SQL = with_base(
    """
SELECT user_id, plan_type, annual_revenue, health_score, CAST(portfolio_size AS INTEGER) AS portfolio_size,
       CAST(nps_score AS INTEGER) AS nps_score
FROM hm WHERE health_tier = 'Green' AND plan_type IN ('starter', 'pro')
ORDER BY annual_revenue DESC, user_id
LIMIT 10
"""
)

TOP_AT_RISK_ACCOUNTS_SQL = with_base(
    """
SELECT user_id, plan_type, annual_revenue, round(health_score, 2) AS health_score,
       CAST(days_to_renewal AS INTEGER) AS days_to_renewal, CAST(nps_score AS INTEGER) AS nps_score
FROM hm WHERE at_renewal_risk = 1
ORDER BY annual_revenue DESC, user_id
LIMIT 10
"""
)

RENEWAL_PRIORITY_SQL = with_base(
    """
SELECT user_id, annual_revenue, CAST(days_to_renewal AS INTEGER) AS days_to_renewal, health_score,
       (annual_revenue / 1000.0) * (90 - days_to_renewal) / 90.0 AS priority_score
FROM hm WHERE at_renewal_risk = 1
ORDER BY priority_score DESC, user_id
LIMIT 10
"""
)

HEALTH_COMPONENT_MEANS_SQL = with_base(
    """
SELECT 'usage' AS component, avg(usage_score) AS mean_score FROM hm
UNION ALL SELECT 'business_value', avg(business_value_score) FROM hm
UNION ALL SELECT 'sentiment', avg(sentiment_score) FROM hm
UNION ALL SELECT 'engagement', avg(engagement_score) FROM hm
"""
)

CSM_PERFORMANCE_SQL = with_base(
    """
SELECT csm_id, count(*) AS accounts, round(sum(annual_revenue), 2) AS total_arr, round(avg(annual_revenue), 2) AS avg_arr,
       round(avg(health_score), 2) AS avg_health, round(stddev_samp(health_score), 2) AS health_stddev,
       round(avg(nps_score), 2) AS avg_nps, count(*) FILTER (WHERE at_renewal_risk = 1) AS at_risk,
       sum(support_tickets_last_90d)::BIGINT AS total_tickets
FROM hm WHERE success_manager_assigned = 1 AND csm_id IS NOT NULL
GROUP BY csm_id
"""
)

CSM_PLAN_MIX_SQL = with_base(
    """
SELECT csm_id, plan_type, count(*) AS accounts, sum(annual_revenue) AS total_arr
FROM hm WHERE success_manager_assigned = 1 AND csm_id IS NOT NULL AND plan_type IS NOT NULL
GROUP BY csm_id, plan_type
"""
)

CSM_KPIS_SQL = with_base(
    """
, a AS (SELECT csm_id, annual_revenue FROM hm WHERE success_manager_assigned = 1 AND csm_id IS NOT NULL)
SELECT count(DISTINCT csm_id) AS active_csms,
       coalesce(count(*) * 1.0 / nullif(count(DISTINCT csm_id), 0), 0) AS avg_accounts_per_csm,
       coalesce(sum(annual_revenue) / nullif(count(DISTINCT csm_id), 0), 0) AS avg_arr_per_csm
FROM a
"""
)

# Breadth per account: explicit features plus core actions used.
BREADTH_CTE = """
, br AS (
    SELECT *,
           explicit_features + (property_added_count > 0)::INT + (tenant_added_count > 0)::INT
             + (lease_signed_count > 0)::INT + (rent_payment_received_count > 0)::INT
             + (maintenance_request_created_count > 0)::INT + (report_generated_count > 0)::INT AS breadth
    FROM hm
),
brl AS (SELECT *, CASE WHEN breadth >= 5 THEN '5+' ELSE CAST(breadth AS VARCHAR) END AS label FROM br)
"""

BREADTH_DISTRIBUTION_SQL = with_base(
    BREADTH_CTE
    + """
SELECT l.label AS adoption_breadth_score, count(b.user_id) AS accounts
FROM (VALUES ('0'), ('1'), ('2'), ('3'), ('4'), ('5+')) l(label) LEFT JOIN brl b USING (label)
GROUP BY l.label
"""
)

BREADTH_BY_PLAN_SQL = with_base(
    BREADTH_CTE
    + """
SELECT plan_type, label AS adoption_breadth_score, count(*) AS accounts
FROM brl WHERE plan_type IS NOT NULL GROUP BY plan_type, label
"""
)

BREADTH_BY_PORTFOLIO_SQL = with_base(
    BREADTH_CTE
    + """
, pc AS (
    SELECT breadth, CASE WHEN portfolio_size <= 0 THEN NULL WHEN portfolio_size <= 5 THEN '1-5'
                         WHEN portfolio_size <= 10 THEN '6-10' WHEN portfolio_size <= 20 THEN '11-20' ELSE '20+' END AS cat
    FROM brl
)
SELECT cat AS portfolio_category, avg(breadth)::DOUBLE AS avg_features FROM pc WHERE cat IS NOT NULL GROUP BY cat
"""
)

BREADTH_BY_CSM_COVERAGE_SQL = with_base(
    BREADTH_CTE
    + """
SELECT CASE WHEN success_manager_assigned = 1 THEN 'Assigned' ELSE 'Unassigned' END AS csm_status,
       avg(breadth)::DOUBLE AS avg_features, count(*) AS user_count
FROM brl GROUP BY 1
"""
)


# Events of accounts present in the account table.
KNOWN_EVENTS_CTE = """
, kev AS (SELECT * FROM evd WHERE user_id IN (SELECT user_id FROM acc))
"""

ENGAGEMENT_RECENCY_SQL = with_base(
    """
, c AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE idle <= 7) AS d7, count(*) FILTER (WHERE idle <= 30) AS d30,
           count(*) FILTER (WHERE idle <= 90) AS d90, count(*) FILTER (WHERE idle > 90) AS older
    FROM m
)
SELECT 'Active Last 7 Days' AS metric, d7 AS users, coalesce(100.0 * d7 / nullif(n, 0), 0) AS share FROM c
UNION ALL SELECT 'Active Last 30 Days', d30, coalesce(100.0 * d30 / nullif(n, 0), 0) FROM c
UNION ALL SELECT 'Active Last 90 Days', d90, coalesce(100.0 * d90 / nullif(n, 0), 0) FROM c
UNION ALL SELECT 'Inactive 90+ Days', older, coalesce(100.0 * older / nullif(n, 0), 0) FROM c
"""
)

TRAINING_ENGAGEMENT_SQL = with_base(
    """
SELECT count(*) FILTER (WHERE trainings_attended > 0) AS attendees,
       coalesce(avg(trainings_attended) FILTER (WHERE trainings_attended > 0), 0)::DOUBLE AS trainings_per_attendee,
       coalesce(100.0 * count(*) FILTER (WHERE trainings_attended > 0) / nullif(count(*), 0), 0) AS participation_rate
FROM m
"""
)

FEATURE_DEPTH_SQL = with_base(
    """
SELECT avg(unique_features)::DOUBLE AS avg_unique_features, count(*) FILTER (WHERE unique_features >= 5) AS deep_adopters
FROM m
"""
)

ACTIVITY_AVERAGES_SQL = with_base(
    """
SELECT avg(logins_30d)::DOUBLE AS avg_logins_30d, avg(avg_session_30d)::DOUBLE AS avg_session_30d,
       avg(events_30d)::DOUBLE AS avg_events_30d, avg(active_days_30d)::DOUBLE AS avg_active_days_30d
FROM m
"""
)

TRAINING_DISTRIBUTION_SQL = with_base(
    """
SELECT trainings_attended::BIGINT AS trainings, count(*) AS accounts FROM m WHERE trainings_attended > 0 GROUP BY 1
"""
)

TOP_FEATURES_SQL = with_base(
    KNOWN_EVENTS_CTE
    + """
SELECT event_value_txt AS feature, count(*) AS events
FROM kev WHERE event_type = 'feature_adopted' AND event_value_txt IS NOT NULL
GROUP BY event_value_txt ORDER BY events DESC, feature LIMIT 10
"""
)

REPORT_TYPE_MIX_SQL = with_base(
    KNOWN_EVENTS_CTE
    + """
, r AS (SELECT event_value_txt AS report_type FROM kev WHERE event_type = 'report_generated' AND event_value_txt IS NOT NULL)
SELECT report_type, count(*) AS reports, 100.0 * count(*) / (SELECT count(*) FROM r) AS share FROM r GROUP BY report_type
"""
)

MOST_ACTIVE_ACCOUNTS_SQL = with_base(
    """
, c AS (SELECT user_id, count(*) AS event_count FROM ev GROUP BY user_id ORDER BY event_count DESC, user_id LIMIT 100)
SELECT c.user_id, c.event_count, a.plan_type, h.health_score, a.annual_revenue
FROM c LEFT JOIN acc a USING (user_id) LEFT JOIN hm h USING (user_id)
"""
)

EVENT_SUMMARY_SQL = with_base(
    KNOWN_EVENTS_CTE
    + """
, t AS (SELECT max(event_ts) AS hi, min(event_ts) AS lo FROM kev)
SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       coalesce(count(*) * 1.0 / nullif(count(DISTINCT user_id), 0), 0) AS avg_events,
       CAST(floor((epoch_us((SELECT hi FROM t)) - epoch_us((SELECT lo FROM t))) / 86400000000.0) AS INTEGER) AS date_range_days,
       count(DISTINCT event_type) AS unique_event_types,
       count(*) FILTER (WHERE d >= CAST(timezone('UTC', (SELECT hi FROM t) - INTERVAL 7 DAY) AS DATE)) AS last_7_days
FROM kev
"""
)

LIFECYCLE_MARKERS_SQL = with_base(
    KNOWN_EVENTS_CTE
    + """
, per_day AS (SELECT user_id, d, count(*) AS n FROM kev GROUP BY user_id, d),
marks AS (
    SELECT user_id, 'signup' AS marker, signup_date AS marker_date FROM acc
    UNION ALL
    SELECT user_id, 'cancellation', min(d) FROM kev WHERE event_type = 'subscription_cancelled' GROUP BY user_id
)
SELECT k.user_id, k.marker, k.marker_date, coalesce(p.n, 0) AS events_that_day
FROM marks k LEFT JOIN per_day p ON p.user_id = k.user_id AND p.d = k.marker_date
"""
)

RECENT_DAILY_ACTIVITY_SQL = with_base(
    KNOWN_EVENTS_CTE
    + """
SELECT d AS event_date, count(*) AS events
FROM kev WHERE event_ts >= (SELECT max(event_ts) FROM kev) - INTERVAL 7 DAY
GROUP BY d
"""
)

RECENT_ACTIVE_SHARE_SQL = with_base(
    """
SELECT count(*) FILTER (WHERE idle <= 90) AS recent_accounts,
       count(*) FILTER (WHERE idle <= 90 AND is_active = 1) AS recent_active,
       coalesce(100.0 * count(*) FILTER (WHERE idle <= 90 AND is_active = 1) / nullif(count(*) FILTER (WHERE idle <= 90), 0), 0)
           AS active_share
FROM m
"""
)

NPS_BY_PLAN_SQL = with_base(
    """
SELECT plan_type, avg(nps_score)::DOUBLE AS avg_nps FROM acc
WHERE plan_type IS NOT NULL GROUP BY plan_type HAVING count(nps_score) > 0
"""
)

ADOPTION_KPIS_SQL = with_base(
    BREADTH_CTE
    + """
SELECT count(*) FILTER (WHERE breadth > 0) AS users_adopted,
       avg(breadth)::DOUBLE AS avg_features,
       quantile_cont(breadth, 0.5)::DOUBLE AS median_features,
       count(*) FILTER (WHERE breadth >= 2) AS users_2plus,
       coalesce(100.0 * count(*) FILTER (WHERE breadth >= 2) / nullif(count(*), 0), 0) AS breadth_pct,
       avg(avg_session_30d)::DOUBLE AS avg_session_30d
FROM brl
"""
)

UNASSIGNED_HIGH_VALUE_SQL = with_base(
    """
, u AS (SELECT * FROM m WHERE success_manager_assigned = 0),
hv AS (SELECT user_id, plan_type, annual_revenue FROM u WHERE annual_revenue > (SELECT quantile_cont(annual_revenue, 0.5) FROM u))
SELECT user_id, plan_type, annual_revenue, (SELECT count(*) FROM hv) AS high_value_count FROM hv
"""
)

USAGE_INTENSITY_SQL = with_base(
    """
, q AS (SELECT quantile_cont(events_30d, 0.25) AS p25, quantile_cont(events_30d, 0.75) AS p75 FROM m)
SELECT user_id, events_30d::BIGINT AS events_30d,
       CASE WHEN events_30d >= p75 THEN 'Power' WHEN events_30d < p25 THEN 'Light' ELSE 'Regular' END AS usage_intensity
FROM m, q
"""
)


USAGE_SCORE_SQL = with_base(
    """
SELECT user_id, login_score, session_score, core_usage_score, adoption_score, recency_score, usage_score FROM hm
"""
)

BUSINESS_VALUE_SCORE_SQL = with_base(
    """
SELECT user_id, arr_score, portfolio_score, plan_score, business_value_score FROM hm
"""
)

SENTIMENT_SCORE_SQL = with_base(
    """
SELECT user_id, nps_normalized, support_health, sentiment_score FROM hm
"""
)

ENGAGEMENT_SCORE_SQL = with_base(
    """
SELECT user_id, training_score, reporting_score, consistency_score, engagement_score FROM hm
"""
)

ACTIVITY_TREND_SQL = with_base(
    """
SELECT user_id, CASE WHEN events_30d < events_60d THEN 1 ELSE 0 END AS engagement_declining,
       (events_30d - events_60d) * 1.0 / greatest(events_60d, 1) AS activity_trend,
       CAST(account_age_days AS INTEGER) AS account_age_days,
       CASE WHEN account_age_days > 0 THEN total_events * 1.0 / account_age_days END AS avg_events_per_day
FROM m
"""
)

ACCOUNT_PROFILE_SQL = with_base(
    """
, cancel AS (SELECT user_id, min(d) AS cancellation_date FROM evd WHERE event_type = 'subscription_cancelled' GROUP BY user_id)
SELECT a.user_id, upper(a.plan_type) AS plan_label, h.health_score, h.health_tier, a.annual_revenue, a.nps_score,
       a.signup_date, c.cancellation_date
FROM acc a JOIN hm h USING (user_id) LEFT JOIN cancel c USING (user_id)
"""
)



def equal_width_bins(values: str, value: str, bins: int) -> str:
    """SQL for ``bin`` of ``value`` over the CTE ``values``: equal widths from its minimum to its maximum."""
    return f"""
, lim AS (SELECT min({value}) AS lo, max({value}) AS hi FROM {values}),
binned AS (
    SELECT v.*, lim.lo, (lim.hi - lim.lo) / {bins} AS w,
           CASE WHEN lim.hi = lim.lo THEN 1
                ELSE least(CAST(floor(({value} - lim.lo) / ((lim.hi - lim.lo) / {bins})) AS INTEGER) + 1, {bins}) END AS bin
    FROM {values} v, lim WHERE {value} IS NOT NULL
)
"""


HEALTH_HISTOGRAM_SQL = with_base(
    """
, hv AS (SELECT health_tier, health_score FROM hm)
"""
    + equal_width_bins("hv", "health_score", 20)
    + """
SELECT health_tier, bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, count(*) AS accounts
FROM binned GROUP BY health_tier, bin, lo, w
"""
)

ACCOUNT_AGE_HISTOGRAM_SQL = with_base(
    """
, ages AS (SELECT CAST(DATE '2025-08-01' - signup_date AS DOUBLE) AS age FROM acc)
"""
    + equal_width_bins("ages", "age", 30)
    + """
SELECT bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, count(*) AS accounts FROM binned GROUP BY bin, lo, w
"""
)

SESSION_LENGTH_HISTOGRAM_SQL = with_base(
    """
, sv AS (SELECT avg_session_30d FROM m WHERE avg_session_30d > 0)
"""
    + equal_width_bins("sv", "avg_session_30d", 30)
    + """
SELECT bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, count(*) AS accounts FROM binned GROUP BY bin, lo, w
"""
)

FEATURE_CO_ADOPTION_SQL = with_base(
    """
, items AS (
    SELECT * FROM (VALUES ('analytics_dashboard'), ('auto_pay'), ('maintenance_module'), ('mobile_app'),
                          ('property_added'), ('tenant_added'), ('lease_signed'), ('rent_payment_received'),
                          ('maintenance_request_created'), ('report_generated')) t(item)
),
adopted AS (
    SELECT DISTINCT user_id, event_value_txt AS item FROM ev
    WHERE event_type = 'feature_adopted' AND event_value_txt IN ('analytics_dashboard', 'auto_pay', 'maintenance_module', 'mobile_app')
      AND user_id IN (SELECT user_id FROM acc)
    UNION
    SELECT DISTINCT user_id, event_type FROM ev
    WHERE event_type IN ('property_added', 'tenant_added', 'lease_signed', 'rent_payment_received',
                         'maintenance_request_created', 'report_generated')
      AND user_id IN (SELECT user_id FROM acc)
),
pairs AS (
    SELECT a.item AS fa, b.item AS fb, count(*) AS n
    FROM adopted a JOIN adopted b ON a.user_id = b.user_id AND a.item <> b.item
    GROUP BY a.item, b.item
)
SELECT i.item AS feature_a, j.item AS feature_b, coalesce(p.n, 0) AS accounts
FROM items i CROSS JOIN items j LEFT JOIN pairs p ON p.fa = i.item AND p.fb = j.item
"""
)

TRAINING_IMPACT_SQL = with_base(
    """
, g AS (
    SELECT CASE WHEN trainings_attended > 0 THEN 'attended' ELSE 'not_attended' END AS training_group,
           count(*) AS accounts, avg(annual_revenue) AS avg_arr, quantile_cont(annual_revenue, 0.5) AS median_arr,
           100.0 * count(*) FILTER (WHERE is_active = 1) / count(*) AS active_rate
    FROM m GROUP BY 1
)
SELECT g.training_group, g.accounts, g.avg_arr, g.median_arr, g.active_rate,
       g.avg_arr - o.avg_arr AS arr_lift, (g.avg_arr - o.avg_arr) * g.accounts AS arr_lift_total
FROM g LEFT JOIN g o ON o.training_group <> g.training_group
"""
)


SEGMENT_SUMMARY_SQL = with_base(
    """
SELECT count(*) AS matched_accounts, (SELECT count(*) FROM acc) AS total_accounts,
       coalesce(sum(annual_revenue), 0) AS matched_arr, coalesce(avg(health_score), 0) AS avg_health,
       count(*) FILTER (WHERE is_active = 1) AS active_accounts, count(*) AS signups,
       (SELECT count(*) FROM ev WHERE event_type = 'subscription_cancelled' AND user_id IN (SELECT user_id FROM acc))
           AS cancellation_events
FROM hm
"""
)

METRIC_VALIDATION_SQL = with_rule_churn(
    """
, a AS (SELECT s.*, acc.nps_score AS nps_raw, acc.annual_revenue AS arr_raw FROM sc s JOIN acc USING (user_id)),
counts AS (
    SELECT user_id FROM agg
    WHERE total_events < 0 OR events_30d < 0 OR events_60d < 0 OR events_90d < 0
       OR active_days_30d < 0 OR active_days_60d < 0 OR active_days_90d < 0
)
SELECT 'health_range' AS rule, count(*) FILTER (WHERE health_score < 0 OR health_score > 100) AS violations FROM a
UNION ALL SELECT 'probability_range', count(*) FILTER (WHERE churn_probability < 0 OR churn_probability > 1) FROM a
UNION ALL SELECT 'nps_range', count(*) FILTER (WHERE nps_raw < -100 OR nps_raw > 100) FROM a
UNION ALL SELECT 'idle_days_negative', count(*) FILTER (WHERE idle < 0) FROM a
UNION ALL SELECT 'counts_negative', count(*) FILTER (WHERE user_id IN (SELECT user_id FROM counts)) FROM a
UNION ALL SELECT 'arr_negative', count(*) FILTER (WHERE arr_raw < 0) FROM a
"""
)

METRIC_PERCENTILES_SQL = with_base(
    """
SELECT 'annual_revenue' AS metric, 25 AS percentile, quantile_cont(annual_revenue, 0.25) AS value FROM m
UNION ALL SELECT 'annual_revenue', 50, quantile_cont(annual_revenue, 0.50) FROM m
UNION ALL SELECT 'annual_revenue', 75, quantile_cont(annual_revenue, 0.75) FROM m
UNION ALL SELECT 'annual_revenue', 90, quantile_cont(annual_revenue, 0.90) FROM m
UNION ALL SELECT 'health_score', 25, quantile_cont(health_score, 0.25) FROM hm
UNION ALL SELECT 'health_score', 50, quantile_cont(health_score, 0.50) FROM hm
UNION ALL SELECT 'health_score', 75, quantile_cont(health_score, 0.75) FROM hm
"""
)

DESCRIBE_NUMERIC_SQL = with_base(
    """
, v AS (
    SELECT 'portfolio_size' AS column_name, CAST(portfolio_size AS DOUBLE) AS x FROM acc
    UNION ALL SELECT 'annual_revenue', annual_revenue FROM acc
    UNION ALL SELECT 'nps_score', CAST(nps_score AS DOUBLE) FROM acc
    UNION ALL SELECT 'support_tickets_last_90d', CAST(support_tickets_last_90d AS DOUBLE) FROM acc
)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v GROUP BY column_name
"""
)

# Null counts of the account table as stored, with Spark's simple type names.
NULL_PROFILE_SQL = """
SELECT 'accounts' AS table_name, c.column_name, c.data_type, c.null_count
FROM (
    SELECT 'user_id' AS column_name, 'bigint' AS data_type, count(*) - count(user_id) AS null_count FROM accounts
    UNION ALL SELECT 'signup_date', 'date', count(*) - count(signup_date) FROM accounts
    UNION ALL SELECT 'plan_type', 'string', count(*) - count(plan_type) FROM accounts
    UNION ALL SELECT 'portfolio_size', 'int', count(*) - count(portfolio_size) FROM accounts
    UNION ALL SELECT 'annual_revenue', 'double', count(*) - count(annual_revenue) FROM accounts
    UNION ALL SELECT 'is_active', 'int', count(*) - count(is_active) FROM accounts
    UNION ALL SELECT 'nps_score', 'int', count(*) - count(nps_score) FROM accounts
    UNION ALL SELECT 'support_tickets_last_90d', 'int', count(*) - count(support_tickets_last_90d) FROM accounts
    UNION ALL SELECT 'success_manager_assigned', 'int', count(*) - count(success_manager_assigned) FROM accounts
    UNION ALL SELECT 'csm_id', 'string', count(*) - count(csm_id) FROM accounts
    UNION ALL SELECT 'renewal_due_date', 'date', count(*) - count(renewal_due_date) FROM accounts
) c
"""

DAILY_EVENT_DIGEST_SQL = with_base(
    """
, kev AS (SELECT * FROM evd WHERE user_id IN (SELECT user_id FROM acc)),
r AS (
    SELECT user_id, d, event_ts, event_id,
           row_number() OVER (PARTITION BY user_id, d ORDER BY event_ts, event_id) AS rn,
           array_to_string(list_transform(string_split(replace(lower(event_type), '_', ' '), ' '),
                                          lambda w: upper(w[1:1]) || w[2:]), ' ')
               || ' (' || strftime(timezone('UTC', event_ts), '%H:%M') || ')' AS t
    FROM kev
)
SELECT user_id, d AS event_date, count(*) AS total_events,
       list(t ORDER BY rn) FILTER (WHERE rn <= 12) AS first_events,
       greatest(count(*) - 12, 0) AS more_events
FROM r GROUP BY user_id, d
"""
)


# Lifetime value with the jobs' default horizon of three years.
CHURN_LIFETIME_VALUE_SQL = with_rule_churn(
    """
SELECT user_id, annual_revenue / nullif(churn_probability, 0) AS ltv_ratio,
       annual_revenue * (1 - churn_probability) * 3.0 AS expected_value
FROM sc
"""
)


ACCOUNT_BROWSER_SQL = with_rule_churn(
    """
SELECT user_id, strftime(signup_date, '%Y-%m-%d') AS signup_date, plan_type, CAST(portfolio_size AS INTEGER) AS portfolio_size,
       annual_revenue, CAST(is_active AS INTEGER) AS is_active, CAST(nps_score AS INTEGER) AS nps_score,
       CAST(support_tickets_last_90d AS INTEGER) AS support_tickets_last_90d, health_score, health_tier,
       churn_probability, churn_risk_tier, csm_id, strftime(renewal_due_date, '%Y-%m-%d') AS renewal_due_date,
       CAST(days_to_renewal AS INTEGER) AS days_to_renewal
FROM sc ORDER BY user_id LIMIT 50
"""
)

EVENT_BROWSER_SQL = with_base(
    """
SELECT event_id, user_id, strftime(timezone('UTC', event_ts), '%Y-%m-%d %H:%M:%S') AS event_ts, event_type,
       event_value_num, event_value_txt
FROM evd WHERE user_id IN (SELECT user_id FROM acc)
ORDER BY evd.event_ts DESC, event_id LIMIT 50
"""
)

METRIC_PAIRS_SQL = with_base(
    """
SELECT 'tickets_vs_health' AS pair, user_id, CAST(support_tickets_last_90d AS DOUBLE) AS x, health_score AS y,
       health_tier AS "group", annual_revenue AS weight FROM hm
UNION ALL
SELECT 'portfolio_vs_arr', user_id, CAST(portfolio_size AS DOUBLE), annual_revenue, plan_type, health_score FROM hm
UNION ALL
SELECT 'tickets_vs_nps', user_id, CAST(support_tickets_last_90d AS DOUBLE), CAST(nps_score AS DOUBLE), plan_type, annual_revenue FROM hm
"""
)

EVENT_CALENDAR_SQL = with_base(
    """
SELECT event_id, user_id, event_ts, event_type, event_value_num, event_value_txt, d AS event_date,
       CAST(hour(timezone('UTC', event_ts)) AS INTEGER) AS hour, dayname(timezone('UTC', event_ts)) AS day_of_week
FROM evd WHERE user_id IN (SELECT user_id FROM acc)
"""
)


CSM_EFFICIENCY_SQL = with_base(
    """
SELECT csm_id, count(*) AS accounts, avg(annual_revenue) AS arr_per_account, stddev_samp(health_score) AS health_stddev
FROM hm WHERE success_manager_assigned = 1 AND csm_id IS NOT NULL
GROUP BY csm_id
"""
)


# Reference SQL by query name.
HEALTH_SCORES_WAREHOUSE_SQL = with_base(
    """,
w AS (
    SELECT p.*, a.annual_revenue AS arr, a.portfolio_size AS units, a.nps_score AS nps, a.support_tickets_last_90d AS tickets,
           property_added_count + tenant_added_count + lease_signed_count AS core,
           (SELECT max(coalesce(annual_revenue, 0)) FROM acc) AS top
    FROM parts p JOIN acc a USING (user_id)
),
s AS (
    SELECT user_id, days_to_renewal,
        0.15::DOUBLE * login_score + 0.10::DOUBLE * session_score + 0.25::DOUBLE * adoption_score + 0.20::DOUBLE * recency_score
            + 0.30::DOUBLE * CASE WHEN core = 0 THEN 25 WHEN core < 5 THEN 50 WHEN core < 10 THEN 75 ELSE 100 END AS usage_score,
        CASE WHEN top > 0 THEN 40.0::DOUBLE * arr / top END + 0.3::DOUBLE * (CASE WHEN units >= 20 THEN 100 ELSE 5 * units END) + 0.2::DOUBLE * plan_score
            + 0.1::DOUBLE * least(100, 10 * rent_payment_received_count) AS business_value_score,
        0.3::DOUBLE * (nps + 100) + 0.4::DOUBLE * CASE WHEN tickets IS NULL THEN 0 ELSE support_health END AS sentiment_score,
        0.3::DOUBLE * training_score + 0.3::DOUBLE * reporting_score + 0.4::DOUBLE * consistency_score AS engagement_score
    FROM w
),
t AS (
    SELECT *, 0.4::DOUBLE * usage_score + 0.3::DOUBLE * business_value_score + 0.2::DOUBLE * sentiment_score
        + 0.1::DOUBLE * engagement_score AS health_score
    FROM s
)
SELECT user_id, usage_score, business_value_score, sentiment_score, engagement_score, health_score,
       CASE WHEN health_score >= 80 THEN 'Green' WHEN health_score >= 60 THEN 'Yellow' ELSE 'Red' END AS health_tier,
       days_to_renewal, CASE WHEN days_to_renewal <= 90 AND health_score < 60 THEN 1 ELSE 0 END AS at_renewal_risk
FROM t
"""
)

REFERENCE_SQL = {
    "health_scores_warehouse": HEALTH_SCORES_WAREHOUSE_SQL,
    "csm_efficiency": CSM_EFFICIENCY_SQL,
    "account_browser": ACCOUNT_BROWSER_SQL,
    "event_browser": EVENT_BROWSER_SQL,
    "metric_pairs": METRIC_PAIRS_SQL,
    "event_calendar": EVENT_CALENDAR_SQL,
    "churn_lifetime_value": CHURN_LIFETIME_VALUE_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
    "metric_validation": METRIC_VALIDATION_SQL,
    "metric_percentiles": METRIC_PERCENTILES_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "daily_event_digest": DAILY_EVENT_DIGEST_SQL,
    "health_histogram": HEALTH_HISTOGRAM_SQL,
    "account_age_histogram": ACCOUNT_AGE_HISTOGRAM_SQL,
    "session_length_histogram": SESSION_LENGTH_HISTOGRAM_SQL,
    "feature_co_adoption": FEATURE_CO_ADOPTION_SQL,
    "training_impact": TRAINING_IMPACT_SQL,
    "usage_score": USAGE_SCORE_SQL,
    "business_value_score": BUSINESS_VALUE_SCORE_SQL,
    "sentiment_score": SENTIMENT_SCORE_SQL,
    "engagement_score": ENGAGEMENT_SCORE_SQL,
    "activity_trend": ACTIVITY_TREND_SQL,
    "account_profile": ACCOUNT_PROFILE_SQL,
    "engagement_recency": ENGAGEMENT_RECENCY_SQL,
    "training_engagement": TRAINING_ENGAGEMENT_SQL,
    "feature_depth": FEATURE_DEPTH_SQL,
    "activity_averages": ACTIVITY_AVERAGES_SQL,
    "training_distribution": TRAINING_DISTRIBUTION_SQL,
    "top_features": TOP_FEATURES_SQL,
    "report_type_mix": REPORT_TYPE_MIX_SQL,
    "most_active_accounts": MOST_ACTIVE_ACCOUNTS_SQL,
    "event_summary": EVENT_SUMMARY_SQL,
    "lifecycle_markers": LIFECYCLE_MARKERS_SQL,
    "recent_daily_activity": RECENT_DAILY_ACTIVITY_SQL,
    "recent_active_share": RECENT_ACTIVE_SHARE_SQL,
    "nps_by_plan": NPS_BY_PLAN_SQL,
    "adoption_kpis": ADOPTION_KPIS_SQL,
    "unassigned_high_value": UNASSIGNED_HIGH_VALUE_SQL,
    "usage_intensity": USAGE_INTENSITY_SQL,
    "churn_risk_summary": CHURN_RISK_SUMMARY_SQL,
    "churn_risk_by_health": CHURN_RISK_BY_HEALTH_SQL,
    "top_churn_risk_accounts": TOP_CHURN_RISK_ACCOUNTS_SQL,
    "retention_kpis": RETENTION_KPIS_SQL,
    "summary_stats": SUMMARY_STATS_SQL,
    "churn_threshold_tiers": CHURN_THRESHOLD_TIERS_SQL,
    "churn_drivers": CHURN_DRIVERS_SQL,
    "revenue_at_risk": REVENUE_AT_RISK_SQL,
    "top_expansion_accounts": TOP_EXPANSION_ACCOUNTS_SQL,
    "top_at_risk_accounts": TOP_AT_RISK_ACCOUNTS_SQL,
    "renewal_priority": RENEWAL_PRIORITY_SQL,
    "health_component_means": HEALTH_COMPONENT_MEANS_SQL,
    "csm_performance": CSM_PERFORMANCE_SQL,
    "csm_plan_mix": CSM_PLAN_MIX_SQL,
    "csm_kpis": CSM_KPIS_SQL,
    "breadth_distribution": BREADTH_DISTRIBUTION_SQL,
    "breadth_by_plan": BREADTH_BY_PLAN_SQL,
    "breadth_by_portfolio": BREADTH_BY_PORTFOLIO_SQL,
    "breadth_by_csm_coverage": BREADTH_BY_CSM_COVERAGE_SQL,
    "health_distribution": HEALTH_DISTRIBUTION_SQL,
    "renewal_band_grid": RENEWAL_BAND_GRID_SQL,
    "csm_workload": CSM_WORKLOAD_SQL,
    "expansion_summary": EXPANSION_SUMMARY_SQL,
    "recency_status": RECENCY_STATUS_SQL,
    "adoption_funnel": ADOPTION_FUNNEL_SQL,
    "activity_metrics": ACTIVITY_METRICS_SQL,
    "login_metrics": LOGIN_METRICS_SQL,
    "core_action_counts": CORE_ACTION_COUNTS_SQL,
    "feature_training_metrics": FEATURE_TRAINING_METRICS_SQL,
    "adoption_breadth": ADOPTION_BREADTH_SQL,
    "health_scores": HEALTH_SCORES_SQL,
    "health_kpis": HEALTH_KPIS_SQL,
    "renewal_exposure": RENEWAL_EXPOSURE_SQL,
    "top_red_accounts": TOP_RED_ACCOUNTS_SQL,
    "top_detractors": TOP_DETRACTORS_SQL,
    "churn_rule_scores": CHURN_RULE_SCORES_SQL,
}
