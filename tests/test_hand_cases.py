"""Hand-computed cases on small tables built here (all values are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import adoption as A
from pulseboard.operators import churn as CH
from pulseboard.operators import journeys as J
from pulseboard.operators import retention as R
from pulseboard.operators import revenue as V
from pulseboard.operators import segments as G
from pulseboard.operators import workload as M
from pulseboard.operators.features import event_profile
from pulseboard.operators.master import master_table
from pulseboard.sources.inputs import ACCOUNT_SCHEMA, EVENT_SCHEMA, distinct_events

UTC = dt.timezone.utc


def ts(y, mo, d, h=12, mi=0):
    return dt.datetime(y, mo, d, h, mi, tzinfo=UTC)


def account(uid, **kw):
    row = {
        "user_id": uid,
        "signup_date": dt.date(2024, 1, 15),
        "plan_type": "starter",
        "portfolio_size": 10,
        "annual_revenue": 1200.0,
        "is_active": 1,
        "nps_score": 0,
        "support_tickets_last_90d": 0,
        "success_manager_assigned": 0,
        "csm_id": None,
        "renewal_due_date": dt.date(2025, 9, 30),
    }
    row.update(kw)
    return tuple(row[f.name] for f in ACCOUNT_SCHEMA.fields)


def event(eid, uid, when, etype, num=None, txt=None):
    return (eid, uid, when, etype, num, txt)


def accounts_df(spark, rows):
    return spark.createDataFrame(rows, ACCOUNT_SCHEMA)


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_account_without_events_documented_profile(spark):
    acc = accounts_df(spark, [account(1)])
    m = master_table(acc, events_df(spark, [])).collect()[0]
    assert m.days_since_last_activity == 999
    assert m.usage_score == pytest.approx(0.0)
    assert m.business_value_score == pytest.approx(65.5)
    assert m.sentiment_score == pytest.approx(70.0)
    assert m.engagement_score == pytest.approx(0.0)
    assert m.health_score == pytest.approx(33.65)
    assert m.health_tier == "Red"
    assert m.at_renewal_risk == 1


def test_account_without_events_dashboard_profile(spark):
    acc = accounts_df(spark, [account(1)])
    m = master_table(acc, events_df(spark, []), prof="dashboard").collect()[0]
    assert m.days_since_last_activity == 0
    assert m.usage_score == pytest.approx(27.5)
    assert m.sentiment_score == pytest.approx(62.0)
    assert m.health_score == pytest.approx(43.05)


@pytest.mark.parametrize(
    "core, want",
    [(0, 0.0), (1, 25.0), (5, 50.0), (10, 75.0), (11, 100.0)],
)
def test_core_usage_steps(spark, core, want):
    acc = accounts_df(spark, [account(1)])
    ev = events_df(spark, [event(i, 1, ts(2025, 7, 20), "property_added") for i in range(core)])
    m = master_table(acc, ev).collect()[0]
    assert m.core_usage_score == want


@pytest.mark.parametrize("idle, want", [(6, 100.0), (7, 100.0), (30, 60.0), (90, 20.0), (91, 0.0)])
def test_recency_steps(spark, idle, want):
    acc = accounts_df(spark, [account(1)])
    day = dt.date(2025, 8, 1) - dt.timedelta(days=idle)
    ev = events_df(spark, [event(1, 1, ts(day.year, day.month, day.day), "login", 5.0)])
    m = master_table(acc, ev).collect()[0]
    assert m.days_since_last_activity == idle
    assert m.recency_score == want


@pytest.mark.parametrize("tickets, want", [(0, 100.0), (1, 80.0), (2, 80.0), (5, 60.0), (20, 20.0), (21, 0.0)])
def test_support_steps(spark, tickets, want):
    acc = accounts_df(spark, [account(1, support_tickets_last_90d=tickets)])
    m = master_table(acc, events_df(spark, [])).collect()[0]
    assert m.support_health == want


def test_windows_and_future_events(spark):
    acc = accounts_df(spark, [account(1)])
    ev = events_df(
        spark,
        [
            event(1, 1, ts(2025, 7, 1, 12), "login", 10.0),  # 31 days back: outside the 30-day window
            event(2, 1, ts(2025, 8, 1, 12), "login", 20.0),  # after the snapshot: counted, idle 0
            event(2, 1, ts(2025, 8, 1, 12), "login", 20.0),  # a redelivered copy
        ],
    )
    m = master_table(acc, distinct_events(ev)).collect()[0]
    assert m.total_events == 2
    assert m.events_30d == 1 and m.logins_30d == 1
    assert m.avg_session_30d == 20.0 and m.avg_session_length == 15.0
    assert m.days_since_last_activity == 0


def test_breadth_example(spark):
    acc = accounts_df(spark, [account(1)])
    ev = events_df(
        spark,
        [
            event(1, 1, ts(2025, 7, 1), "feature_adopted", txt="auto_pay"),
            event(2, 1, ts(2025, 7, 2), "feature_adopted", txt="auto_pay"),
            event(3, 1, ts(2025, 7, 3), "feature_adopted", txt="other_feature"),
            event(4, 1, ts(2025, 7, 4), "lease_signed"),
            event(5, 1, ts(2025, 7, 5), "login", 3.0),
        ],
    )
    m = master_table(acc, ev).collect()[0]
    assert m.features_adopted == 3 and m.unique_features == 2
    assert m.total_features_adopted == 2
    assert m.features_list == "auto_pay, lease_signed"
    assert m.adoption_breadth_score == "2"


def test_journey_example(spark):
    rows = []
    eid = 0
    for uid, steps in ((1, ["login", "property_added", "tenant_added"]), (2, ["login", "property_added", "tenant_added"]), (3, ["login", "property_added", "lease_signed"])):
        for i, s in enumerate(steps):
            eid += 1
            rows.append(event(eid, uid, ts(2025, 7, 1, 10 + i), s))
    edges = {(r.step, r.source, r.target): r.accounts for r in J.journey_transitions(J.first_event_sequences(events_df(spark, rows))).collect()}
    assert edges == {
        (1, "login", "property_added"): 3,
        (2, "property_added", "tenant_added"): 2,
        (2, "property_added", "lease_signed"): 1,
    }


def test_equal_timestamps_order_by_event_id(spark):
    rows = [event(2, 1, ts(2025, 7, 1), "b"), event(1, 1, ts(2025, 7, 1), "a")]
    seq = J.first_event_sequences(events_df(spark, rows)).collect()[0]
    assert (seq.first_event, seq.second_event, seq.third_event) == ("a", "b", None)


def test_cohort_example(spark):
    acc = accounts_df(spark, [account(1, signup_date=dt.date(2025, 1, 31)), account(2, signup_date=dt.date(2025, 1, 31))])
    ev = events_df(spark, [event(1, 1, ts(2024, 12, 31), "login"), event(2, 1, ts(2025, 2, 1), "login")])
    got = {(r.months_since_signup, r.active_users, r.retention_rate) for r in R.cohort_retention(acc, ev).collect()}
    assert got == {(-1, 1, 50.0), (1, 1, 50.0)}


def test_revenue_retention_example(spark):
    acc = accounts_df(spark, [account(1, annual_revenue=1200.0), account(2, annual_revenue=3600.0, is_active=0)])
    r = R.revenue_retention_by_cohort(acc).collect()[0]
    assert (r.starting_mrr, r.current_mrr, r.churned_mrr) == (400.0, 100.0, 300.0)
    assert r.grr == pytest.approx(25.0) and r.nrr == pytest.approx(25.0)


def test_unassigned_high_value_example(spark):
    acc = accounts_df(
        spark,
        [
            account(1, annual_revenue=100.0),
            account(2, annual_revenue=200.0),
            account(3, annual_revenue=300.0),
            account(4, annual_revenue=10000.0, success_manager_assigned=1, csm_id="CSM1"),
        ],
    )
    rows = M.unassigned_high_value(acc).collect()
    assert [(r.user_id, r.high_value_count) for r in rows] == [(3, 1)]


def test_arr_buckets_are_right_closed(spark):
    acc = accounts_df(spark, [account(1, annual_revenue=0.0), account(2, annual_revenue=1000.0), account(3, annual_revenue=1001.0)])
    got = {r.arr_bucket: r.accounts for r in V.arr_distribution(acc).collect()}
    assert got == {"<$1K": 1, "$1-5K": 1}


def test_rule_churn_renewal_terms(spark):
    acc = accounts_df(
        spark,
        [
            account(1, renewal_due_date=dt.date(2025, 8, 16)),
            account(2, renewal_due_date=dt.date(2025, 8, 1)),
            account(3, renewal_due_date=dt.date(2025, 6, 2)),
            account(4, renewal_due_date=None),
        ],
    )
    m = master_table(acc, events_df(spark, []), prof="dashboard")
    got = {r.user_id: (round(r.churn_probability, 6), r.churn_risk_tier) for r in CH.churn_rule_scores(m, "dashboard").collect()}
    # all accounts idle 0 under the dashboard profile, so only the renewal term counts
    assert got[1] == (0.075, "Low")
    assert got[2] == (0.15, "Low")
    assert got[3] == (0.45, "Medium")
    assert got[4] == (0.15, "Low")


def test_co_adoption_is_symmetric_with_zero_diagonal(spark):
    acc = accounts_df(spark, [account(1), account(2)])
    ev = events_df(
        spark,
        [
            event(1, 1, ts(2025, 7, 1), "feature_adopted", txt="auto_pay"),
            event(2, 1, ts(2025, 7, 1), "lease_signed"),
            event(3, 2, ts(2025, 7, 1), "lease_signed"),
        ],
    )
    cells = {(r.feature_a, r.feature_b): r.accounts for r in A.feature_co_adoption(master_table(acc, ev)).collect()}
    assert len(cells) == 100
    assert all(cells[(a, b)] == cells[(b, a)] for a, b in cells)
    assert all(cells[(a, a)] == 0 for a, _ in cells)
    assert cells[("auto_pay", "lease_signed")] == 1


def test_breadth_distribution_has_all_labels(spark):
    acc = accounts_df(spark, [account(1)])
    got = {r.adoption_breadth_score: r.accounts for r in A.breadth_distribution(master_table(acc, events_df(spark, []))).collect()}
    assert got == {"0": 1, "1": 0, "2": 0, "3": 0, "4": 0, "5+": 0}


def test_flow_edges_conserve_accounts(spark, sf001):
    from pulseboard.plans.tables import Tables

    t = Tables(spark, sf001)
    edges = G.segment_flow_edges(t.segments).toPandas()
    for stage in range(2, 6):
        into = edges[edges.stage == stage - 1].groupby("target").accounts.sum()
        out = edges[edges.stage == stage].groupby("source").accounts.sum()
        assert into.sort_index().equals(out.sort_index())
    div = G.diversity_flow_edges(t.segments).toPandas()
    total = t.accounts.count()
    assert all(div[div.stage == s].accounts.sum() == total for s in range(1, 5))


def test_support_load_counts_each_ticket_once(spark, sf001):
    from pulseboard.plans.tables import Tables

    load = G.support_load(Tables(spark, sf001).segments).toPandas()
    overall = load[load.grouping == "overall"].total_tickets.iloc[0]
    for g in ("engagement_level", "ticket_range", "active_status"):
        assert load[load.grouping == g].total_tickets.sum() == overall


def test_event_profile_breakdown(spark):
    acc = accounts_df(spark, [account(1), account(2)])
    ev = events_df(
        spark,
        [event(1, 1, ts(2025, 7, 30), "login"), event(2, 1, ts(2025, 7, 31), "Login"), event(3, 1, ts(2025, 7, 31), "subscription_cancelled")],
    )
    rows = {r.user_id: r for r in event_profile(acc, ev).collect()}
    assert rows[1].event_type_breakdown == {"login": 1, "Login": 1, "subscription_cancelled": 1}
    assert rows[1].event_diversity == 2 and rows[1].days_since_last_event == 1
    assert rows[2].total_events == 0 and rows[2].days_since_last_event == 999 and rows[2].event_type_breakdown == {}


def test_daily_digest_formats_and_overflow(spark):
    rows = [event(i, 1, ts(2025, 7, 1, 8, i), "rent_payment_received") for i in range(14)]
    d = J.daily_event_digest(events_df(spark, rows)).collect()[0]
    assert d.total_events == 14 and d.more_events == 2 and len(d.first_events) == 12
    assert d.first_events[0] == "Rent Payment Received (08:00)"


def test_lifecycle_net_growth_is_not_cumulative(spark):
    acc = accounts_df(spark, [account(1, signup_date=dt.date(2025, 7, 1)), account(2, signup_date=dt.date(2025, 7, 1))])
    ev = events_df(spark, [event(1, 1, ts(2025, 7, 1), "subscription_cancelled"), event(2, 1, ts(2025, 7, 2), "subscription_cancelled")])
    got = {r.activity_date: (r.signup_count, r.cancellation_count, r.net_growth) for r in J.lifecycle_net_growth(acc, ev).collect()}
    assert got == {dt.date(2025, 7, 1): (2, 1, 1), dt.date(2025, 7, 2): (0, 1, -1)}


def test_repartitioning_does_not_change_master(spark, sf001):
    from pulseboard.sources.inputs import read_accounts, read_events

    acc, ev = read_accounts(spark, sf001), read_events(spark, sf001)
    a = master_table(acc, ev).select("user_id", "health_score", "features_list").orderBy("user_id").collect()
    b = master_table(acc.repartition(7), ev.repartition(13, "event_type")).select("user_id", "health_score", "features_list").orderBy("user_id").collect()
    assert a == b


def test_one_master_row_per_account_and_scores_in_range(spark, odd_dir):
    from pulseboard.plans.tables import Tables

    m = Tables(spark, odd_dir).master
    assert m.count() == m.select("user_id").distinct().count()
    bad = m.where((F.col("health_score") < 0) | (F.col("health_score") > 100)).count()
    assert bad == 0


def test_browse_pages_do_not_overlap(spark, sf001):
    from pulseboard.operators.browse import browse_events, browse_users
    from pulseboard.plans.tables import Tables

    t = Tables(spark, sf001)
    p1 = [r.user_id for r in browse_users(t.scored, order=[F.col("annual_revenue").desc()], page=1).collect()]
    p2 = [r.user_id for r in browse_users(t.scored, order=[F.col("annual_revenue").desc()], page=2).collect()]
    assert len(p1) == 50 and len(p2) == 50 and not set(p1) & set(p2)
    first = browse_events(t.events, page=1, size=5).collect()
    assert len(first) == 5 and first[0].event_ts >= first[-1].event_ts
    assert len(browse_users(t.scored).columns) == 15


def test_events_between_includes_end_date(spark):
    ev = events_df(spark, [event(1, 1, ts(2025, 7, 1, 0, 0), "a"), event(2, 1, ts(2025, 7, 2, 23, 59), "b"), event(3, 1, ts(2025, 7, 3, 0, 0), "c")])
    got = sorted(r.event_type for r in J.events_between(ev, dt.date(2025, 7, 1), dt.date(2025, 7, 2)).collect())
    assert got == ["a", "b"]


def test_nan_revenue_reads_as_null(spark):
    from pulseboard.sources.inputs import distinct_accounts

    # made-up accounts: one carries a NaN revenue, which must not become the largest ARR
    acc = distinct_accounts(accounts_df(spark, [account(1, annual_revenue=1000.0), account(2, annual_revenue=float("nan"))]))
    rows = {r.user_id: r for r in master_table(acc, events_df(spark, [])).collect()}
    assert rows[1].arr_score == pytest.approx(100.0)
    assert rows[2].annual_revenue == 0.0 and rows[2].arr_score == pytest.approx(0.0)
