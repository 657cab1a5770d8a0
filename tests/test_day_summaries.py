"""Estimates over spans of months against exact figures from the log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pulseboard.sources.day_summaries import DaySummaries, month_span_estimates


def test_new_days_are_added_and_late_events_counted_on_request(spark, tmp_path):
    # Made-up events, one a day; the last one came late for its day.
    day = lambda n: dt.datetime(2025, 1, n, 12, tzinfo=dt.timezone.utc)
    rows = [(n, n % 3, day(n), "login", float(n)) for n in range(1, 11)] + [(99, 7, day(2), "login", 99.0)]
    log = spark.createDataFrame(rows, "event_id long, user_id long, event_ts timestamp, event_type string, event_value_num double")
    store = DaySummaries(spark, str(tmp_path / "days"))
    store.add(lambda wanted: log.where(wanted & (F.col("event_id") < 6)))
    before = {p.name for p in (tmp_path / "days").glob("*.parquet")}
    read = []
    store.add(lambda wanted: read.append(log.where(wanted)) or read[0])
    assert {r.event_id for r in read[0].collect()} == {6, 7, 8, 9, 10} and before < {p.name for p in (tmp_path / "days").glob("*.parquet")}
    assert store.days().agg(F.sum("events")).first()[0] == 10
    store.add(log.where, again=[dt.date(2025, 1, 2)])
    (span,) = month_span_estimates(store.days()).collect()
    assert (span.events, span.active_accounts, span.p90_session) == (11, 4, 10.0)
