"""The event table that the stream keeps: each event once, however late it or its copies arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pulseboard.streaming import events as S


def _deliver(spark, folder, days_by_id):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, i % 3, start + dt.timedelta(days=day), "login", 5.0, None, start) for i, day in days_by_id]
    spark.createDataFrame(rows, S.RAW_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_events_are_kept_and_late_copies_are_not(spark, tmp_path):
    source, table, progress = (str(tmp_path / name) for name in ("log", "table", "progress"))
    _deliver(spark, source, [(1, 0), (1, 0), (2, 100), (3, 200)])
    S.start_event_ingest(spark, source, table, progress).awaitTermination()
    _deliver(spark, source, [(1, 0), (4, 3), (4, 3), (5, 201), (3, 200)])
    S.start_event_ingest(spark, source, table, progress).awaitTermination()
    S.start_event_ingest(spark, source, table, progress).awaitTermination()
    found = S.ingested_events(spark, table)
    assert found.columns == ["event_id", "user_id", "event_ts", "event_type", "event_value_num", "event_value_txt", "ingested_at"]
    assert sorted(r["event_id"] for r in found.collect()) == [1, 2, 3, 4, 5]

    days, counted = str(tmp_path / "days"), str(tmp_path / "counted")
    S.start_daily_counts(spark, table, days, counted).awaitTermination()
    assert S.latest_batch(spark, days).agg(F.sum("events")).first()[0] == 5
