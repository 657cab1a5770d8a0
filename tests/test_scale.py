"""What keeps jobs small on large logs: where rows meet, and how much a task reads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.operators.features import event_aggregates, feature_event_rows
from pulseboard.session import INITIAL_PARTITIONS, TASK_INPUT_SETTINGS, limit_task_input, shuffle_tasks

EVENTS = "event_id long, user_id long, event_ts timestamp, event_type string, event_value_num double, event_value_txt string"


@pytest.fixture
def settings(spark):
    """Sets session settings for one test."""
    before = {}

    def change(name, value):
        before.setdefault(name, spark.conf.get(name, None))
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_events_of_an_account_and_month_meet_in_one_task(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    start = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    rows = [(i, i % 2, start + dt.timedelta(hours=i), "login", 1.0, None) for i in range(300)]
    found = feature_event_rows(spark.createDataFrame(rows + rows[:20], EVENTS))
    placed = found.select("user_id", F.spark_partition_id().alias("task"))
    tasks = placed.groupBy("user_id").agg(F.count("*"), F.count_distinct("task"))
    assert sorted(map(tuple, tasks.collect())) == [(0, 150, 1), (1, 150, 1)]


@pytest.mark.parametrize("profile", ["documented", "dashboard"])
def test_first_day_of_a_window_is_active_only_by_events_inside_it(spark, profile):
    """The documented window of 30 days begins with midnight of July 2, the dashboard's just after midnight of July 1."""
    first = dt.datetime(2025, 7, 2 if profile == "documented" else 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2025, 7, 20, 9, tzinfo=dt.timezone.utc)
    outside = first - dt.timedelta(microseconds=1) if profile == "documented" else first
    inside = first if profile == "documented" else first + dt.timedelta(microseconds=1)
    rows = [(1, 1, outside, "login", None, None), (2, 1, inside, "login", None, None), (3, 1, late, "login", None, None)]
    rows += [(4, 2, outside, "login", None, None), (5, 2, late, "login", None, None)]
    found = event_aggregates(spark.createDataFrame(rows, EVENTS), dt.date(2025, 8, 1), profile)
    active = {r["user_id"]: r["active_days_30d"] for r in found.collect()}
    assert active == {1: 2, 2: 1}


def test_a_task_reads_little_unless_the_session_says_otherwise(spark, settings):
    files, shuffled = TASK_INPUT_SETTINGS
    settings(files, None)
    settings(shuffled, "48m")
    limit_task_input(spark)
    assert (spark.conf.get(files), spark.conf.get(shuffled)) == ("16m", "48m")


def test_shuffles_of_a_large_log_are_cut_into_more_parts(spark, settings, tmp_path):
    settings(INITIAL_PARTITIONS, None)
    settings("spark.sql.shuffle.partitions", "2")
    with open(tmp_path / "log.parquet", "wb") as log:
        log.truncate(80 << 20)
    limit_task_input(spark, str(tmp_path / "none.parquet"))
    assert shuffle_tasks(spark) == 2
    limit_task_input(spark, str(tmp_path / "log.parquet"))
    assert shuffle_tasks(spark) == 10
    settings("spark.sql.shuffle.partitions", "40")
    assert shuffle_tasks(spark) == 40
