"""The journey page, its preset ranges and the case file of one account."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import journeys as J
from pulseboard.operators.journeys_sql import ACCOUNT_CASE_FILE_SQL, REFERENCE_SQL
from pulseboard.plans import journeys as jobs
from pulseboard.plans.tables import Tables
from tests.helpers import assert_same_rows, duckdb_frame

JOBS = {"journey_page": jobs.journey_page, "journey_ranges": jobs.journey_ranges}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, data_dir).toPandas(), duckdb_frame(REFERENCE_SQL[name], data_dir))


def test_page_without_events_has_a_summary_of_zeros(spark, odd_dir):
    page = jobs.journey_page(spark, odd_dir, jobs.Selection(start=dt.date(1999, 1, 1), end=dt.date(1999, 1, 2)))
    assert {r.item: r.value for r in page.where("panel = 'summary'").collect()} == dict.fromkeys(
        ["total_events", "unique_users", "avg_events", "date_range_days", "unique_event_types", "last_7_days"], 0.0
    )
    assert {r.panel for r in page.select("panel").distinct().collect()} == {"summary", "signup"}


def test_trailing_range_on_other_reports(spark, sf001):
    all_days = jobs.journey_ranges(spark, sf001).where("date_range = '30' and panel = 'day'").agg(F.sum("value")).first()[0]
    chosen = jobs.Selection(last_days=30)
    assert jobs.daily_event_volume(spark, sf001, chosen).agg(F.sum("event_count")).first()[0] == all_days
    plan = jobs.daily_event_volume(spark, sf001, chosen)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_ts" in plan


def test_case_file(spark, sf001):
    row = jobs.account_case_file(spark, sf001)
    own = Tables(spark, sf001).events.where("user_id = 10001")
    fields = [c for c in row.columns if c not in ("event_type_breakdown", "recent_events")]
    assert_same_rows(row.select(*fields).toPandas(), duckdb_frame(ACCOUNT_CASE_FILE_SQL, sf001))
    found = row.first()
    assert found.event_type_breakdown == {r.event_type: r["count"] for r in own.groupBy("event_type").count().collect()}
    latest = own.orderBy(F.desc("event_ts"), F.desc("event_id")).limit(100).collect()
    assert [e.event_id for e in found.recent_events] == [e.event_id for e in latest]
    assert jobs.account_case_file(spark, sf001, -1).count() == 0


def test_case_file_of_an_account_without_events(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    silent = tables.accounts.join(tables.events, "user_id", "left_anti").first()
    if silent is None:
        pytest.skip("every account has events")
    row = jobs.account_case_file(spark, odd_dir, silent.user_id).first()
    assert (row.total_events, row.event_type_breakdown, row.recent_events) == (0, {}, [])


def test_ranges_share_one_table_of_counts_and_cut_days_at_the_hour(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(J, "materialize", lambda df, name: stored.append(name) or df)
    latest = dt.datetime(2025, 7, 31, 12, tzinfo=dt.timezone.utc)
    ages = [0, 7, 7.1, 30, 30.1, 40]
    rows = [(i, 1, latest - dt.timedelta(days=age), "login") for i, age in enumerate(ages)]
    events = spark.createDataFrame(rows, "event_id long, user_id long, event_ts timestamp, event_type string")
    accounts = spark.createDataFrame([(1, dt.date(2025, 1, 1))], "user_id long, signup_date date")
    pages = J.journey_ranges(accounts, events, J.fixed_latest(events), (30,)).where(F.col("panel").isin("day", "recent_day"))
    totals = pages.groupBy("date_range", "panel").agg(F.sum("value")).collect()
    assert sorted(map(tuple, totals)) == [("30", "day", 4.0), ("30", "recent_day", 2.0), ("all", "day", 6.0), ("all", "recent_day", 2.0)]
    assert stored == ["journey-days"]
