"""Journey reports over a date range, one account or a segment, and what their plans read."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pulseboard.plans import features, journeys
from pulseboard.plans.journeys import Selection
from pulseboard.plans.tables import Tables

START, END = dt.date(2025, 6, 1), dt.date(2025, 6, 30)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "selection",
    [
        Selection(start=START, end=END),
        Selection(user_id=10001),
        Selection(status="active"),
        Selection(plan_type="pro", health_tier="Red"),
        Selection(start=START, end=END, user_id=10001, status="active"),
        Selection(start=START, plan_type="premium", status="active"),
    ],
)
def test_each_selection_counts_only_its_events(spark, sf001, selection):
    t = Tables(spark, sf001)
    accounts = t.master
    for column, value in (("plan_type", selection.plan_type), ("health_tier", selection.health_tier), ("user_id", selection.user_id)):
        accounts = accounts if value is None else accounts.where(F.col(column) == value)
    if selection.status:
        accounts = accounts.where("is_active = 1")
    day = F.to_date("event_ts")
    events = t.known_events.join(accounts.select("user_id"), "user_id")
    events = events.where(day.between(selection.start or dt.date(1970, 1, 1), selection.end or dt.date(2100, 1, 1)))
    want = {(r[0], r[1]) for r in events.groupBy(day).count().collect()}
    assert want
    assert {tuple(r) for r in journeys.daily_event_volume(spark, sf001, selection).collect()} == want
    assert journeys.event_summary(spark, sf001, selection).first().total_events == sum(n for _, n in want)


def test_timeline_of_one_account_is_its_part_of_all_timelines(spark, sf001):
    everyone = journeys.account_timeline(spark, sf001).where("user_id = 10001").collect()
    alone = journeys.account_timeline(spark, sf001, Selection(user_id=10001))
    assert "EqualTo(user_id,10001)" in _plan(alone)
    assert sorted(alone.collect()) == sorted(everyone) and len(everyone) == 100


def test_type_and_date_conditions_reach_the_scan(spark, sf001):
    assert "EqualTo(event_type,login)" in _plan(features.login_metrics(spark, sf001))
    assert "EqualTo(event_type,subscription_cancelled)" in _plan(journeys.lifecycle_net_growth(spark, sf001))
    assert "GreaterThanOrEqual(event_ts,2025-06-01" in _plan(journeys.first_event_sequences(spark, sf001, Selection(start=START)))


def test_events_are_limited_per_account_before_they_are_shuffled_by_account(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(journeys.first_event_sequences(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # a plan lists an operator above its input
    by_account = re.search(r"Exchange hashpartitioning\(user_id", plan).start()
    assert re.search(r"WindowGroupLimit[^\n]*Partial", plan[by_account:])
