"""Reference SQL (DuckDB dialect) for retention, revenue, NPS, journey and profiling reports.

Written independently of the Spark operators, over views ``accounts`` and
``product_events`` as stored; used by the tests to check the operators.
"""

ACCOUNTS = "acc AS (SELECT DISTINCT * FROM accounts)"
EVENTS = """ev AS (
    SELECT DISTINCT event_id, user_id, event_ts, event_type, event_value_num, event_value_txt FROM product_events
)"""
KNOWN_EVENTS = """kev AS (SELECT * FROM ev WHERE user_id IN (SELECT user_id FROM acc))"""

COHORT_RETENTION_SQL = f"""
WITH {ACCOUNTS}, {EVENTS},
cohort AS (
    SELECT user_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           year(signup_date) * 12 + month(signup_date) AS sm
    FROM acc
),
active AS (
    SELECT DISTINCT e.user_id,
           year(timezone('UTC', e.event_ts)) * 12 + month(timezone('UTC', e.event_ts)) AS em
    FROM ev e
),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month, CAST(a.em - c.sm AS INTEGER) AS months_since_signup, count(*) AS active_users,
       s.cohort_users, 100.0 * count(*) / s.cohort_users AS retention_rate
FROM active a JOIN cohort c USING (user_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, a.em - c.sm, s.cohort_users
"""

REVENUE_RETENTION_BY_COHORT_SQL = f"""
WITH {ACCOUNTS},
x AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month,
           coalesce(annual_revenue, 0) / 12.0 AS mrr,
           is_active IS NOT DISTINCT FROM 0 AS churned
    FROM acc
)
SELECT cohort_month,
       sum(mrr) AS starting_mrr,
       sum(CASE WHEN churned THEN 0 ELSE mrr END) AS current_mrr,
       sum(CASE WHEN churned THEN mrr ELSE 0 END) AS churned_mrr,
       count(*) AS cohort_size,
       coalesce(100.0 * sum(CASE WHEN churned THEN 0 ELSE mrr END) / nullif(sum(mrr), 0), 0) AS grr,
       coalesce(100.0 * sum(CASE WHEN churned THEN 0 ELSE mrr END) / nullif(sum(mrr), 0), 0) AS nrr
FROM x GROUP BY cohort_month
"""

REVENUE_RETENTION_BY_PLAN_SQL = f"""
WITH {ACCOUNTS},
x AS (
    SELECT plan_type, coalesce(annual_revenue, 0) / 12.0 AS mrr, is_active IS NOT DISTINCT FROM 0 AS churned
    FROM acc WHERE plan_type IS NOT NULL
)
SELECT plan_type,
       sum(mrr) AS mrr,
       sum(CASE WHEN churned THEN 0 ELSE mrr END) AS retained_mrr,
       sum(CASE WHEN churned THEN mrr ELSE 0 END) AS churned_mrr,
       coalesce(100.0 * sum(CASE WHEN churned THEN 0 ELSE mrr END) / nullif(sum(mrr), 0), 0) AS grr,
       coalesce(100.0 * sum(CASE WHEN churned THEN 0 ELSE mrr END) / nullif(sum(mrr), 0), 0) AS nrr
FROM x GROUP BY plan_type
"""

CHURN_BY_PLAN_SQL = f"""
WITH {ACCOUNTS}
SELECT plan_type, count(*) AS total_users,
       count(*) FILTER (WHERE coalesce(is_active, 0) = 0) AS churned_users,
       100.0 * count(*) FILTER (WHERE coalesce(is_active, 0) = 0) / count(*) AS churn_rate
FROM acc WHERE plan_type IS NOT NULL GROUP BY plan_type
"""

ARR_BY_PLAN_SQL = f"""
WITH {ACCOUNTS}
SELECT plan_type, sum(coalesce(annual_revenue, 0)) AS total_arr, avg(coalesce(annual_revenue, 0)) AS avg_arr,
       count(*) AS user_count, min(coalesce(annual_revenue, 0)) AS min_arr, max(coalesce(annual_revenue, 0)) AS max_arr
FROM acc WHERE plan_type IS NOT NULL GROUP BY plan_type
"""

ARR_DISTRIBUTION_SQL = f"""
WITH {ACCOUNTS},
b AS (
    SELECT plan_type,
           CASE WHEN a <= 0 THEN NULL WHEN a <= 1000 THEN '<$1K' WHEN a <= 5000 THEN '$1-5K'
                WHEN a <= 10000 THEN '$5-10K' WHEN a <= 25000 THEN '$10-25K' WHEN a <= 50000 THEN '$25-50K'
                WHEN a <= 100000 THEN '$50-100K' ELSE '>$100K' END AS arr_bucket
    FROM (SELECT plan_type, coalesce(annual_revenue, 0) AS a FROM acc WHERE plan_type IS NOT NULL)
)
SELECT arr_bucket, plan_type, count(*) AS accounts FROM b WHERE arr_bucket IS NOT NULL GROUP BY arr_bucket, plan_type
"""

NPS_SEGMENTS_SQL = f"""
WITH {ACCOUNTS},
c AS (
    SELECT count(*) FILTER (WHERE nps_score > -101 AND nps_score <= 0) AS detractors,
           count(*) FILTER (WHERE nps_score > 0 AND nps_score <= 50) AS passives,
           count(*) FILTER (WHERE nps_score > 50 AND nps_score <= 100) AS promoters
    FROM acc WHERE nps_score IS NOT NULL
)
SELECT detractors, passives, promoters,
       coalesce(100.0 * (promoters - detractors) / nullif(detractors + passives + promoters, 0), 0) AS net_score
FROM c
"""

NPS_DISTRIBUTION_SQL = f"""
WITH {ACCOUNTS}
SELECT CAST(floor(nps_score / 10.0) * 10 AS INTEGER) AS nps_bucket,
       CASE WHEN nps_score >= 9 THEN 'Promoter' WHEN nps_score >= 7 THEN 'Passive' ELSE 'Detractor' END AS nps_category,
       count(*) AS customer_count, avg(nps_score) AS avg_nps_in_bucket
FROM acc WHERE nps_score IS NOT NULL GROUP BY 1, 2
"""

CSM_ROSTER_SQL = f"""
WITH {ACCOUNTS}
SELECT csm_id, CAST(row_number() OVER (ORDER BY csm_id) AS INTEGER) AS position
FROM (SELECT DISTINCT csm_id FROM acc WHERE csm_id IS NOT NULL)
"""

DAILY_EVENT_VOLUME_SQL = f"""
WITH {ACCOUNTS}, {EVENTS}, {KNOWN_EVENTS}
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, count(*) AS event_count FROM kev GROUP BY 1
"""

TOP_EVENT_TYPES_SQL = f"""
WITH {ACCOUNTS}, {EVENTS}, {KNOWN_EVENTS}
SELECT event_type, count(*) AS events FROM kev GROUP BY event_type ORDER BY events DESC, event_type LIMIT 15
"""

ACTIVITY_BY_HOUR_SQL = f"""
WITH {ACCOUNTS}, {EVENTS}, {KNOWN_EVENTS}
SELECT CAST(hour(timezone('UTC', event_ts)) AS INTEGER) AS hour, count(*) AS events FROM kev GROUP BY 1
"""

ACTIVITY_BY_WEEKDAY_SQL = f"""
WITH {ACCOUNTS}, {EVENTS}, {KNOWN_EVENTS}
SELECT dayname(timezone('UTC', event_ts)) AS day_of_week,
       CAST(isodow(timezone('UTC', event_ts)) AS INTEGER) AS weekday_order, count(*) AS events
FROM kev GROUP BY 1, 2
"""

FIRST_EVENT_SEQUENCES_SQL = f"""
WITH {ACCOUNTS}, {EVENTS}, {KNOWN_EVENTS},
r AS (SELECT user_id, event_type, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS rn FROM kev)
SELECT user_id,
       max(event_type) FILTER (WHERE rn = 1) AS first_event,
       max(event_type) FILTER (WHERE rn = 2) AS second_event,
       max(event_type) FILTER (WHERE rn = 3) AS third_event
FROM r WHERE rn <= 3 GROUP BY user_id HAVING count(*) >= 2
"""

LIFECYCLE_NET_GROWTH_SQL = f"""
WITH {ACCOUNTS}, {EVENTS}, {KNOWN_EVENTS},
s AS (SELECT signup_date AS activity_date, count(*) AS signup_count FROM acc GROUP BY 1),
c AS (
    SELECT CAST(timezone('UTC', event_ts) AS DATE) AS activity_date, count(*) AS cancellation_count
    FROM kev WHERE event_type = 'subscription_cancelled' GROUP BY 1
)
SELECT activity_date, coalesce(signup_count, 0) AS signup_count, coalesce(cancellation_count, 0) AS cancellation_count,
       coalesce(signup_count, 0) - coalesce(cancellation_count, 0) AS net_growth
FROM s FULL OUTER JOIN c USING (activity_date)
"""

CHURN_LABELS_SQL = f"""
WITH {ACCOUNTS}, {EVENTS}
SELECT user_id, 1 AS churned FROM (
    SELECT user_id FROM ev WHERE event_type = 'subscription_cancelled'
    UNION
    SELECT user_id FROM acc WHERE is_active = 0
)
"""

DATASET_OVERVIEW_SQL = f"""
WITH {ACCOUNTS}, {EVENTS}
SELECT (SELECT count(*) FROM acc) AS total_users, (SELECT count(*) FROM ev) AS total_events,
       15 AS user_attributes, (SELECT count(DISTINCT event_type) FROM ev) AS event_types
"""

PORTFOLIO_QUALITY_SQL = f"""
WITH {ACCOUNTS}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE portfolio_size IS NULL) AS null_count,
       count(*) FILTER (WHERE portfolio_size < 1) AS below_one, count(*) FILTER (WHERE portfolio_size = 0) AS zero_count,
       min(portfolio_size) AS min_size, max(portfolio_size) AS max_size
FROM acc
"""

ACCOUNT_TENURE_SQL = f"""
WITH {ACCOUNTS}
SELECT user_id, CAST(DATE '2025-08-01' - signup_date AS INTEGER) AS account_age_days,
       (DATE '2025-08-01' - signup_date) / 30.44 AS tenure_months,
       (DATE '2025-08-01' - signup_date) / 365.25 AS tenure_years
FROM acc
"""

REVENUE_RETENTION_MONTHLY_SQL = f"""
WITH {ACCOUNTS},
x AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month,
           coalesce(annual_revenue, 0) / 12.0 AS mrr,
           is_active IS NOT DISTINCT FROM 0 AS churned
    FROM acc WHERE signup_date < DATE '2025-08-01'
)
SELECT cohort_month,
       sum(CASE WHEN churned THEN 0 ELSE mrr END) AS retained_mrr,
       sum(mrr) AS mrr,
       coalesce(100.0 * sum(CASE WHEN churned THEN 0 ELSE mrr END) / nullif(sum(mrr), 0), 0) AS grr,
       coalesce(100.0 * sum(CASE WHEN churned THEN 0 ELSE mrr END) / nullif(sum(mrr), 0), 0) AS nrr
FROM x GROUP BY cohort_month
"""

PLAN_DISTRIBUTION_SQL = f"""
WITH {ACCOUNTS},
p AS (SELECT plan_type, coalesce(annual_revenue, 0) AS arr FROM acc WHERE plan_type IS NOT NULL)
SELECT plan_type,
       CASE plan_type WHEN 'premium' THEN 1 WHEN 'pro' THEN 2 WHEN 'starter' THEN 3 ELSE 4 END AS plan_order,
       count(*) AS accounts, 100.0 * count(*) / (SELECT count(*) FROM p) AS share,
       sum(arr) AS total_arr, avg(arr) AS avg_arr
FROM p GROUP BY plan_type
"""

NPS_SUMMARY_SQL = f"""
WITH {ACCOUNTS}
SELECT avg(nps_score) AS avg_nps, min(nps_score) AS min_nps, max(nps_score) AS max_nps, count(*) AS total_responses,
       count(*) FILTER (WHERE nps_score >= 9) AS promoters,
       count(*) FILTER (WHERE nps_score BETWEEN 7 AND 8) AS passives,
       count(*) FILTER (WHERE nps_score <= 6) AS detractors
FROM acc WHERE nps_score IS NOT NULL
"""

HIGH_SUPPORT_ACCOUNTS_SQL = f"""
WITH {ACCOUNTS}
SELECT count(*) AS accounts, avg(nps_score) AS avg_nps FROM acc WHERE support_tickets_last_90d > 10
"""

RENEWAL_PROXIMITY_SQL = f"""
WITH {ACCOUNTS}
SELECT user_id, CAST(renewal_due_date - DATE '2025-08-01' AS INTEGER) AS days_to_renewal,
       CASE WHEN renewal_due_date IS NULL THEN NULL
            WHEN renewal_due_date - DATE '2025-08-01' <= 30 THEN 'Immediate'
            WHEN renewal_due_date - DATE '2025-08-01' <= 90 THEN 'Near-term'
            WHEN renewal_due_date - DATE '2025-08-01' <= 180 THEN 'Mid-term'
            ELSE 'Long-term' END AS renewal_window
FROM acc
"""

EVENTS_YEAR_OVER_YEAR_SQL = f"""
WITH {ACCOUNTS}, {EVENTS}, {KNOWN_EVENTS},
t AS (SELECT max(event_ts) AS t FROM kev),
p AS (
    SELECT CASE WHEN event_ts >= t - INTERVAL 365 DAY THEN 'current'
                WHEN event_ts >= t - INTERVAL 730 DAY THEN 'previous' END AS period, user_id
    FROM kev, t
)
SELECT x.period, count(p.user_id) AS events, count(DISTINCT p.user_id) AS accounts
FROM (VALUES ('current'), ('previous')) x(period) LEFT JOIN p ON p.period = x.period
GROUP BY x.period
"""

JOURNEY_TRANSITIONS_SQL = f"""
WITH {ACCOUNTS}, {EVENTS}, {KNOWN_EVENTS},
r AS (SELECT user_id, event_type, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS rn FROM kev),
s AS (
    SELECT user_id, max(event_type) FILTER (WHERE rn = 1) AS e1, max(event_type) FILTER (WHERE rn = 2) AS e2,
           max(event_type) FILTER (WHERE rn = 3) AS e3
    FROM r WHERE rn <= 3 GROUP BY user_id HAVING count(*) >= 2
)
SELECT step, source, target, count(*) AS accounts FROM (
    SELECT 1 AS step, e1 AS source, e2 AS target FROM s
    UNION ALL SELECT 2, e2, e3 FROM s WHERE e3 IS NOT NULL
) GROUP BY step, source, target
"""


# Reference SQL by query name.
# Segment labels per account, from the account fields as stored and the event profile.
SEGMENT_CTES = f"""
WITH {ACCOUNTS}, {EVENTS},
ep AS (
    SELECT a.user_id, count(e.event_id) AS total_events,
           count(DISTINCT e.event_type) FILTER (WHERE e.event_type NOT LIKE '%login%') AS event_diversity
    FROM acc a LEFT JOIN ev e USING (user_id)
    GROUP BY a.user_id
),
seg AS (
    SELECT a.*, ep.total_events, ep.event_diversity,
           CASE WHEN a.portfolio_size BETWEEN 0 AND 1 THEN '1 unit'
                WHEN a.portfolio_size BETWEEN 2 AND 5 THEN '2-5 units'
                WHEN a.portfolio_size BETWEEN 6 AND 10 THEN '6-10 units'
                WHEN a.portfolio_size > 10 THEN '10+ units' END AS portfolio_group,
           CASE WHEN ep.total_events BETWEEN 0 AND 15 THEN 'Low (<15 events)'
                WHEN ep.total_events BETWEEN 16 AND 30 THEN 'Medium (15-30 events)'
                WHEN ep.total_events > 30 THEN 'High (30+ events)' END AS engagement_level,
           CASE WHEN a.support_tickets_last_90d = 0 THEN '0 tickets'
                WHEN a.support_tickets_last_90d = 1 THEN '1 ticket'
                WHEN a.support_tickets_last_90d BETWEEN 2 AND 4 THEN '2-4 tickets'
                WHEN a.support_tickets_last_90d BETWEEN 5 AND 10 THEN '5-10 tickets'
                WHEN a.support_tickets_last_90d > 10 THEN '11+ tickets' END AS ticket_range,
           CASE WHEN a.annual_revenue > 0 AND a.annual_revenue <= 5000 THEN 'Low ARR (<$5k)'
                WHEN a.annual_revenue > 5000 AND a.annual_revenue <= 15000 THEN 'Mid ARR ($5k-$15k)'
                WHEN a.annual_revenue > 15000 THEN 'High ARR ($15k+)' END AS arr_group,
           CASE WHEN ep.event_diversity BETWEEN 0 AND 4 THEN '0-4 events'
                WHEN ep.event_diversity BETWEEN 5 AND 7 THEN '5-7 events'
                WHEN ep.event_diversity > 7 THEN '7+ events' END AS event_diversity_group,
           CASE WHEN a.is_active = 1 THEN 'Active' WHEN a.is_active = 0 THEN 'Inactive'
                WHEN a.is_active IS NULL THEN 'Unknown' END AS active_status
    FROM acc a JOIN ep USING (user_id)
)
"""

ACCOUNT_SEGMENTS_SQL = SEGMENT_CTES + """
SELECT user_id, portfolio_group, engagement_level, ticket_range, arr_group, event_diversity_group, active_status FROM seg
"""

SEGMENT_DISTRIBUTIONS_SQL = SEGMENT_CTES + """
, d AS (
    SELECT 'portfolio_group' AS dimension, portfolio_group AS value FROM seg
    UNION ALL SELECT 'plan_type', plan_type FROM seg
    UNION ALL SELECT 'engagement_level', engagement_level FROM seg
    UNION ALL SELECT 'ticket_range', ticket_range FROM seg
    UNION ALL SELECT 'arr_group', arr_group FROM seg
    UNION ALL SELECT 'event_diversity_group', event_diversity_group FROM seg
    UNION ALL SELECT 'active_status', active_status FROM seg
)
SELECT dimension, value, count(*) AS accounts FROM d WHERE value IS NOT NULL GROUP BY dimension, value
"""

SEGMENT_SIZES_SQL = SEGMENT_CTES + """
, s AS (SELECT portfolio_group || ' → ' || plan_type AS segment FROM seg WHERE portfolio_group IS NOT NULL AND plan_type IS NOT NULL)
SELECT segment, count(*) AS accounts, 100.0 * count(*) / (SELECT count(*) FROM s) AS share FROM s GROUP BY segment
"""

SEGMENT_PATHS_SQL = SEGMENT_CTES + """
, c AS (
    SELECT * FROM seg
    WHERE portfolio_group IS NOT NULL AND plan_type IS NOT NULL AND engagement_level IS NOT NULL AND active_status IS NOT NULL
)
SELECT portfolio_group, plan_type, engagement_level, active_status, count(*) AS accounts,
       100.0 * count(*) / (SELECT count(*) FROM c) AS share,
       coalesce(sum(annual_revenue), 0) AS total_arr, avg(annual_revenue) AS avg_arr
FROM c GROUP BY portfolio_group, plan_type, engagement_level, active_status
"""

EVENT_TYPE_REACH_SQL = f"""
WITH {ACCOUNTS}, {EVENTS}, {KNOWN_EVENTS}
SELECT event_type, count(*) AS occurrences, count(DISTINCT user_id) AS accounts
FROM kev WHERE event_type NOT LIKE '%login%'
GROUP BY event_type
"""

DIVERSITY_IMPACT_SQL = SEGMENT_CTES + """
SELECT event_diversity_group, count(*) AS customer_count, 100.0 * count(*) / (SELECT count(*) FROM seg) AS pct_of_customers,
       sum(annual_revenue) AS total_arr, avg(annual_revenue) AS avg_arr,
       100.0 * count(*) FILTER (WHERE is_active = 1) / count(*) AS active_rate,
       avg(nps_score)::DOUBLE AS avg_nps, avg(support_tickets_last_90d)::DOUBLE AS avg_support_tickets
FROM seg GROUP BY event_diversity_group
"""

SUPPORT_LOAD_SQL = SEGMENT_CTES + """
, c AS (SELECT * FROM seg WHERE engagement_level IS NOT NULL AND ticket_range IS NOT NULL AND active_status IS NOT NULL),
g AS (
    SELECT 'engagement_level' AS grouping, engagement_level AS value, support_tickets_last_90d AS t FROM c
    UNION ALL SELECT 'ticket_range', ticket_range, support_tickets_last_90d FROM c
    UNION ALL SELECT 'active_status', active_status, support_tickets_last_90d FROM c
    UNION ALL SELECT 'overall', 'all', support_tickets_last_90d FROM c
)
SELECT grouping, value, sum(t)::BIGINT AS total_tickets, avg(t)::DOUBLE AS avg_tickets, count(*) AS accounts
FROM g GROUP BY grouping, value
"""


ACCOUNT_TIMELINE_SQL = f"""
WITH {ACCOUNTS}, {EVENTS}, {KNOWN_EVENTS},
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC) AS position FROM kev)
SELECT user_id, event_id, CAST(position AS INTEGER) AS position,
       strftime(timezone('UTC', event_ts), '%Y-%m-%d %H:%M:%S') AS event_time,
       event_type, event_value_num, event_value_txt
FROM r WHERE position <= 100
"""

# Segment paths, as in SEGMENT_PATHS_SQL, as a CTE ``paths``.
PATHS_CTES = SEGMENT_CTES + """
, c AS (
    SELECT * FROM seg
    WHERE portfolio_group IS NOT NULL AND plan_type IS NOT NULL AND engagement_level IS NOT NULL AND active_status IS NOT NULL
),
paths AS (
    SELECT portfolio_group, plan_type, engagement_level, active_status, count(*) AS accounts,
           coalesce(sum(annual_revenue), 0) AS total_arr
    FROM c GROUP BY portfolio_group, plan_type, engagement_level, active_status
)
"""

TOP_SEGMENT_PATHS_SQL = PATHS_CTES + """
, keyed AS (SELECT *, concat_ws('|', portfolio_group, plan_type, engagement_level, active_status) AS k FROM paths),
a AS (SELECT 'by_accounts' AS ranking, row_number() OVER (ORDER BY accounts DESC, k) AS rank, * FROM keyed),
b AS (SELECT 'by_arr' AS ranking, row_number() OVER (ORDER BY total_arr DESC, k) AS rank, * FROM keyed)
SELECT ranking, CAST(rank AS INTEGER) AS rank, portfolio_group, plan_type, engagement_level, active_status, accounts, total_arr
FROM a WHERE rank <= 10
UNION ALL
SELECT ranking, CAST(rank AS INTEGER), portfolio_group, plan_type, engagement_level, active_status, accounts, total_arr
FROM b WHERE rank <= 3
"""

INACTIVE_PATH_SUMMARY_SQL = PATHS_CTES + """
SELECT count(*) FILTER (WHERE active_status = 'Inactive') AS inactive_paths,
       coalesce(sum(accounts) FILTER (WHERE active_status = 'Inactive'), 0)::BIGINT AS inactive_accounts,
       coalesce(100.0 * sum(accounts) FILTER (WHERE active_status = 'Inactive') / nullif(sum(accounts), 0), 0) AS inactive_share,
       coalesce(sum(total_arr) FILTER (WHERE active_status = 'Inactive'), 0) AS inactive_arr
FROM paths
"""

ENGAGEMENT_LEVEL_STATS_SQL = SEGMENT_CTES + """
SELECT engagement_level, count(*) AS accounts, avg(total_events)::DOUBLE AS mean_events,
       min(total_events) AS min_events, max(total_events) AS max_events
FROM seg GROUP BY engagement_level
"""

COHORT_RETENTION_FIRST_YEAR_SQL = f"""
WITH cr AS ({COHORT_RETENTION_SQL})
SELECT strftime(cohort_month, '%Y-%m') AS cohort, cohort_users, months_since_signup AS month, active_users,
       round(retention_rate, 2) AS retention_rate
FROM cr WHERE months_since_signup <= 12
"""

LATEST_COHORT_MATRIX_SQL = f"""
WITH cr AS ({COHORT_RETENTION_SQL}),
latest AS (SELECT DISTINCT cohort_month FROM cr ORDER BY cohort_month DESC LIMIT 12),
span AS (
    SELECT min(months_since_signup) AS lo, max(months_since_signup) AS hi
    FROM cr WHERE cohort_month IN (SELECT cohort_month FROM latest)
),
grid AS (
    SELECT l.cohort_month, CAST(o.k AS INTEGER) AS months_since_signup
    FROM latest l, span, range(span.lo, span.hi + 1) o(k)
)
SELECT g.cohort_month, g.months_since_signup, cr.retention_rate
FROM grid g LEFT JOIN cr USING (cohort_month, months_since_signup)
"""

REVENUE_RETENTION_OVERALL_SQL = f"""
WITH {ACCOUNTS},
x AS (SELECT coalesce(annual_revenue, 0) / 12.0 AS mrr, is_active IS NOT DISTINCT FROM 0 AS churned FROM acc)
SELECT coalesce(100.0 * sum(CASE WHEN churned THEN 0 ELSE mrr END) / nullif(sum(mrr), 0), 0) AS overall_grr,
       coalesce(100.0 * sum(CASE WHEN churned THEN 0 ELSE mrr END) / nullif(sum(mrr), 0), 0) AS overall_nrr
FROM x
"""

PORTFOLIO_ARR_CORRELATION_SQL = f"""
WITH {ACCOUNTS},
p AS (SELECT CAST(portfolio_size AS DOUBLE) AS x, annual_revenue AS y FROM acc
      WHERE portfolio_size IS NOT NULL AND annual_revenue IS NOT NULL)
SELECT count(*) AS pairs,
       CASE WHEN count(*) < 2 OR stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS correlation
FROM p
"""


SEGMENT_FLOW_EDGES_SQL = SEGMENT_CTES + """
, c AS (
    SELECT *, CASE WHEN is_active = 0 THEN 'Inactive (No ARR)' ELSE arr_group END AS arr_stage FROM seg
    WHERE portfolio_group IS NOT NULL AND plan_type IS NOT NULL AND engagement_level IS NOT NULL
      AND ticket_range IS NOT NULL AND active_status IS NOT NULL AND arr_group IS NOT NULL
),
e AS (
    SELECT 1 AS stage, portfolio_group AS source, plan_type AS target, annual_revenue, support_tickets_last_90d FROM c
    UNION ALL SELECT 2, plan_type, engagement_level, annual_revenue, support_tickets_last_90d FROM c
    UNION ALL SELECT 3, engagement_level, ticket_range, annual_revenue, support_tickets_last_90d FROM c
    UNION ALL SELECT 4, ticket_range, active_status, annual_revenue, support_tickets_last_90d FROM c
    UNION ALL SELECT 5, active_status, arr_stage, annual_revenue, support_tickets_last_90d FROM c
)
SELECT stage, source, target, count(*) AS accounts, sum(annual_revenue) AS arr, sum(support_tickets_last_90d)::BIGINT AS tickets
FROM e GROUP BY stage, source, target
"""

SUPPORT_FLOW_EDGES_SQL = SEGMENT_CTES + """
, c AS (SELECT * FROM seg WHERE engagement_level IS NOT NULL AND ticket_range IS NOT NULL AND active_status IS NOT NULL),
e AS (
    SELECT 1 AS stage, engagement_level AS source, ticket_range AS target, annual_revenue, support_tickets_last_90d FROM c
    UNION ALL SELECT 2, ticket_range, active_status, annual_revenue, support_tickets_last_90d FROM c
)
SELECT stage, source, target, sum(support_tickets_last_90d)::BIGINT AS tickets, count(*) AS accounts, sum(annual_revenue) AS arr
FROM e GROUP BY stage, source, target
"""

DIVERSITY_FLOW_EDGES_SQL = SEGMENT_CTES + """
, c AS (
    SELECT coalesce(portfolio_group, 'Unknown') AS pg, coalesce(plan_type, 'Unknown') AS pl,
           coalesce(event_diversity_group, 'Unknown') AS dg, coalesce(active_status, 'Unknown') AS st,
           CASE WHEN is_active = 0 THEN 'Inactive (No ARR)' ELSE coalesce(arr_group, 'Unknown') END AS ag,
           annual_revenue
    FROM seg
),
e AS (
    SELECT 1 AS stage, pg AS source, pl AS target, annual_revenue FROM c
    UNION ALL SELECT 2, pl, dg, annual_revenue FROM c
    UNION ALL SELECT 3, dg, st, annual_revenue FROM c
    UNION ALL SELECT 4, st, ag, annual_revenue FROM c
)
SELECT stage, source, target, count(*) AS accounts, sum(annual_revenue) AS arr FROM e GROUP BY stage, source, target
"""

DIVERSITY_LIFT_SQL = f"""
WITH di AS ({DIVERSITY_IMPACT_SQL}),
t AS (SELECT * FROM di WHERE event_diversity_group = '7+ events'),
mid AS (SELECT * FROM di WHERE event_diversity_group = '5-7 events'),
b AS (SELECT * FROM di WHERE event_diversity_group = '0-4 events')
SELECT (SELECT avg_arr FROM t) - (SELECT avg_arr FROM b) AS arr_lift,
       100.0 * ((SELECT avg_arr FROM t) / nullif((SELECT avg_arr FROM b), 0) - 1) AS arr_lift_pct,
       (SELECT active_rate FROM t) - (SELECT active_rate FROM b) AS active_rate_gap,
       (SELECT avg_nps FROM t) - (SELECT avg_nps FROM b) AS nps_gap,
       (SELECT avg_arr FROM mid) - (SELECT avg_arr FROM b) AS middle_minus_bottom_arr,
       (SELECT avg_arr FROM t) - (SELECT avg_arr FROM mid) AS top_minus_middle_arr
"""


REVENUE_PER_PROPERTY_SQL = f"""
WITH {ACCOUNTS},
v AS (
    SELECT plan_type, coalesce(annual_revenue, 0) / portfolio_size AS value
    FROM acc WHERE portfolio_size > 0 AND plan_type IS NOT NULL
),
q AS (
    SELECT plan_type, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM v GROUP BY plan_type
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.plan_type, f.n, f.q1, f.median, f.q3,
       min(v.value) FILTER (WHERE v.value >= f.lo) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS outliers
FROM f JOIN v USING (plan_type)
GROUP BY f.plan_type, f.n, f.q1, f.median, f.q3
"""

EVENT_STREAM_DAILY_COUNTS_SQL = f"""
WITH {EVENTS}
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, event_type, count(*) AS events FROM ev GROUP BY 1, 2
"""

EVENT_STREAM_ACCOUNT_ACTIVITY_SQL = f"""
WITH {EVENTS}
SELECT user_id, count(*) AS total_events, count(*) FILTER (WHERE event_type = 'login') AS logins,
       min(event_ts) AS first_activity, max(event_ts) AS last_activity
FROM ev GROUP BY user_id
"""

EVENT_STREAM_INGEST_SQL = """
SELECT DISTINCT event_id, user_id, event_ts, event_type, event_value_num, event_value_txt, ingested_at FROM product_events
"""


EVENT_PROFILE_SQL = f"""
WITH {ACCOUNTS}, {EVENTS},
per_type AS (SELECT user_id, event_type, count(*) AS n FROM ev GROUP BY user_id, event_type),
per_user AS (
    SELECT user_id, map_from_entries(list((event_type, n))) AS breakdown, sum(n) AS total,
           count(*) FILTER (WHERE event_type NOT LIKE '%login%') AS diversity
    FROM per_type GROUP BY user_id
),
span AS (SELECT user_id, min(event_ts) AS lo, max(event_ts) AS hi FROM ev GROUP BY user_id)
SELECT a.user_id,
       CAST(timezone('UTC', s.lo) AS DATE) AS first_event_date,
       CAST(timezone('UTC', s.hi) AS DATE) AS last_event_date,
       coalesce(p.total, 0)::BIGINT AS total_events,
       coalesce(p.breakdown, MAP {{}}::MAP(VARCHAR, BIGINT)) AS event_type_breakdown,
       CAST(coalesce(DATE '2025-08-01' - CAST(timezone('UTC', s.hi) AS DATE), 999) AS INTEGER) AS days_since_last_event,
       CAST(coalesce(p.diversity, 0) AS INTEGER) AS event_diversity
FROM acc a LEFT JOIN per_user p USING (user_id) LEFT JOIN span s USING (user_id)
"""


# Per portfolio group and plan; doubles rounded to 2 decimals; per-type totals over the twelve known types.
SEGMENT_STATISTICS_SQL = SEGMENT_CTES + """
, last AS (SELECT user_id, max(event_ts) AS hi FROM ev GROUP BY user_id),
tc AS (
    SELECT user_id,
           count(*) FILTER (WHERE event_type = 'login') AS login_n,
           count(*) FILTER (WHERE event_type = 'property_added') AS property_added_n,
           count(*) FILTER (WHERE event_type = 'tenant_added') AS tenant_added_n,
           count(*) FILTER (WHERE event_type = 'lease_signed') AS lease_signed_n,
           count(*) FILTER (WHERE event_type = 'rent_payment_received') AS rent_payment_received_n,
           count(*) FILTER (WHERE event_type = 'maintenance_request_created') AS maintenance_request_created_n,
           count(*) FILTER (WHERE event_type = 'report_generated') AS report_generated_n,
           count(*) FILTER (WHERE event_type = 'feature_adopted') AS feature_adopted_n,
           count(*) FILTER (WHERE event_type = 'training_attended') AS training_attended_n,
           count(*) FILTER (WHERE event_type = 'support_ticket_created') AS support_ticket_created_n,
           count(*) FILTER (WHERE event_type = 'nps_response_submitted') AS nps_response_submitted_n,
           count(*) FILTER (WHERE event_type = 'subscription_cancelled') AS subscription_cancelled_n
    FROM ev GROUP BY user_id
),
s AS (
    SELECT seg.*, CAST(coalesce(DATE '2025-08-01' - CAST(timezone('UTC', last.hi) AS DATE), 999) AS DOUBLE) AS idle,
           tc.* EXCLUDE (user_id)
    FROM seg LEFT JOIN last USING (user_id) LEFT JOIN tc USING (user_id)
    WHERE portfolio_group IS NOT NULL AND plan_type IS NOT NULL
)
SELECT portfolio_group, plan_type, count(*) AS accounts,
       round(sum(annual_revenue), 2) AS arr_sum, round(avg(annual_revenue), 2) AS arr_mean,
       round(quantile_cont(annual_revenue, 0.5), 2) AS arr_median, round(min(annual_revenue), 2) AS arr_min,
       round(max(annual_revenue), 2) AS arr_max,
       round(avg(portfolio_size), 2) AS portfolio_mean, round(quantile_cont(portfolio_size, 0.5), 2) AS portfolio_median,
       CAST(min(portfolio_size) AS DOUBLE) AS portfolio_min, CAST(max(portfolio_size) AS DOUBLE) AS portfolio_max,
       round(avg(idle), 2) AS idle_days_mean, round(quantile_cont(idle, 0.5), 2) AS idle_days_median,
       min(idle) AS idle_days_min, max(idle) AS idle_days_max,
       round(avg(nps_score), 2) AS nps_mean, round(quantile_cont(nps_score, 0.5), 2) AS nps_median,
       round(stddev_samp(nps_score), 2) AS nps_std,
       CAST(sum(support_tickets_last_90d) AS DOUBLE) AS tickets_sum, round(avg(support_tickets_last_90d), 2) AS tickets_mean,
       round(quantile_cont(support_tickets_last_90d, 0.5), 2) AS tickets_median,
       CAST(max(support_tickets_last_90d) AS DOUBLE) AS tickets_max,
       CAST(sum(total_events) AS DOUBLE) AS events_sum, round(avg(total_events), 2) AS events_mean,
       round(quantile_cont(total_events, 0.5), 2) AS events_median,
       count(*) FILTER (WHERE is_active = 1) AS active_accounts,
       round(100.0 * count(*) FILTER (WHERE is_active = 1) / count(*), 2) AS active_rate,
       coalesce(sum(login_n), 0)::BIGINT AS login_total,
       coalesce(sum(property_added_n), 0)::BIGINT AS property_added_total,
       coalesce(sum(tenant_added_n), 0)::BIGINT AS tenant_added_total,
       coalesce(sum(lease_signed_n), 0)::BIGINT AS lease_signed_total,
       coalesce(sum(rent_payment_received_n), 0)::BIGINT AS rent_payment_received_total,
       coalesce(sum(maintenance_request_created_n), 0)::BIGINT AS maintenance_request_created_total,
       coalesce(sum(report_generated_n), 0)::BIGINT AS report_generated_total,
       coalesce(sum(feature_adopted_n), 0)::BIGINT AS feature_adopted_total,
       coalesce(sum(training_attended_n), 0)::BIGINT AS training_attended_total,
       coalesce(sum(support_ticket_created_n), 0)::BIGINT AS support_ticket_created_total,
       coalesce(sum(nps_response_submitted_n), 0)::BIGINT AS nps_response_submitted_total,
       coalesce(sum(subscription_cancelled_n), 0)::BIGINT AS subscription_cancelled_total
FROM s GROUP BY portfolio_group, plan_type
"""


TRAINING_EFFECT_SQL = f"""
WITH {ACCOUNTS}, {EVENTS},
e AS (SELECT user_id, event_type, CAST(timezone('UTC', event_ts) AS DATE) AS d FROM ev),
a AS (
    SELECT user_id, plan_type, signup_date, date_trunc('month', signup_date) AS m,
           (SELECT min(d) FROM e WHERE e.user_id = acc.user_id AND event_type = 'training_attended') AS t
    FROM acc WHERE plan_type IS NOT NULL
),
pairs AS (
    SELECT x.user_id, x.plan_type, x.t, p.user_id AS peer FROM a x JOIN a p USING (plan_type, m)
    WHERE p.t IS NULL AND x.t >= x.signup_date + 30 AND x.t <= DATE '2025-07-01'
),
wanted AS (SELECT DISTINCT user_id AS who, t FROM pairs UNION SELECT DISTINCT peer, t FROM pairs),
changes AS (
    SELECT who, t, count(*) FILTER (WHERE d > t AND d <= t + 30) - count(*) FILTER (WHERE d < t AND d >= t - 30) AS change
    FROM wanted LEFT JOIN e ON e.user_id = who GROUP BY who, t
),
compared AS (
    SELECT p.user_id, p.plan_type, any_value(own.change) AS own, avg(other.change) AS peers
    FROM pairs p JOIN changes own ON own.who = p.user_id AND own.t = p.t JOIN changes other ON other.who = p.peer AND other.t = p.t
    GROUP BY p.user_id, p.plan_type
)
SELECT plan_type, count(*) AS trained_accounts, avg(own) AS trained_change, avg(peers) AS peer_change,
       avg(own) - avg(peers) AS effect
FROM compared GROUP BY plan_type
"""

REFERENCE_SQL = {
    "training_effect": TRAINING_EFFECT_SQL,
    "segment_statistics": SEGMENT_STATISTICS_SQL,
    "event_profile": EVENT_PROFILE_SQL,
    "revenue_per_property": REVENUE_PER_PROPERTY_SQL,
    "event_stream_daily_counts": EVENT_STREAM_DAILY_COUNTS_SQL,
    "event_stream_account_activity": EVENT_STREAM_ACCOUNT_ACTIVITY_SQL,
    "event_stream_ingest": EVENT_STREAM_INGEST_SQL,
    "segment_flow_edges": SEGMENT_FLOW_EDGES_SQL,
    "support_flow_edges": SUPPORT_FLOW_EDGES_SQL,
    "diversity_flow_edges": DIVERSITY_FLOW_EDGES_SQL,
    "diversity_lift": DIVERSITY_LIFT_SQL,
    "account_timeline": ACCOUNT_TIMELINE_SQL,
    "top_segment_paths": TOP_SEGMENT_PATHS_SQL,
    "inactive_path_summary": INACTIVE_PATH_SUMMARY_SQL,
    "engagement_level_stats": ENGAGEMENT_LEVEL_STATS_SQL,
    "cohort_retention_first_year": COHORT_RETENTION_FIRST_YEAR_SQL,
    "latest_cohort_matrix": LATEST_COHORT_MATRIX_SQL,
    "revenue_retention_overall": REVENUE_RETENTION_OVERALL_SQL,
    "portfolio_arr_correlation": PORTFOLIO_ARR_CORRELATION_SQL,
    "account_segments": ACCOUNT_SEGMENTS_SQL,
    "segment_distributions": SEGMENT_DISTRIBUTIONS_SQL,
    "segment_sizes": SEGMENT_SIZES_SQL,
    "segment_paths": SEGMENT_PATHS_SQL,
    "event_type_reach": EVENT_TYPE_REACH_SQL,
    "diversity_impact": DIVERSITY_IMPACT_SQL,
    "support_load": SUPPORT_LOAD_SQL,
    "revenue_retention_monthly": REVENUE_RETENTION_MONTHLY_SQL,
    "plan_distribution": PLAN_DISTRIBUTION_SQL,
    "nps_summary": NPS_SUMMARY_SQL,
    "high_support_accounts": HIGH_SUPPORT_ACCOUNTS_SQL,
    "renewal_proximity": RENEWAL_PROXIMITY_SQL,
    "events_year_over_year": EVENTS_YEAR_OVER_YEAR_SQL,
    "journey_transitions": JOURNEY_TRANSITIONS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "revenue_retention_by_cohort": REVENUE_RETENTION_BY_COHORT_SQL,
    "revenue_retention_by_plan": REVENUE_RETENTION_BY_PLAN_SQL,
    "churn_by_plan": CHURN_BY_PLAN_SQL,
    "arr_by_plan": ARR_BY_PLAN_SQL,
    "arr_distribution": ARR_DISTRIBUTION_SQL,
    "nps_segments": NPS_SEGMENTS_SQL,
    "nps_distribution": NPS_DISTRIBUTION_SQL,
    "csm_roster": CSM_ROSTER_SQL,
    "daily_event_volume": DAILY_EVENT_VOLUME_SQL,
    "top_event_types": TOP_EVENT_TYPES_SQL,
    "activity_by_hour": ACTIVITY_BY_HOUR_SQL,
    "activity_by_weekday": ACTIVITY_BY_WEEKDAY_SQL,
    "first_event_sequences": FIRST_EVENT_SEQUENCES_SQL,
    "lifecycle_net_growth": LIFECYCLE_NET_GROWTH_SQL,
    "churn_labels": CHURN_LABELS_SQL,
    "dataset_overview": DATASET_OVERVIEW_SQL,
    "portfolio_quality": PORTFOLIO_QUALITY_SQL,
    "account_tenure": ACCOUNT_TENURE_SQL,
}
