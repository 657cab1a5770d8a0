"""Sources, sinks, models and streams: round trips, laws and restarts."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pulseboard.plans import io as io_jobs
from pulseboard.plans import streaming as stream_jobs
from pulseboard.sources import csv_ingest as CI
from pulseboard.sources.inputs import read_table


def _write_drop_as_csv(drop: pd.DataFrame, fields, folder: str) -> None:
    for name, part in drop.groupby("file_name"):
        part = part.sort_values("line_no")
        part[list(fields)].to_csv(os.path.join(folder, name), index=False)


def test_csv_drop_line_numbers_survive_file_splits(spark, odd_dir):
    drop = read_table(spark, odd_dir, "account_upload").toPandas()
    # the drop's own line numbers are consecutive within each file here
    folder = tempfile.mkdtemp(prefix="drop-")
    drop = drop.sort_values(["file_name", "line_no"]).copy()
    drop["line_no"] = drop.groupby("file_name").cumcount() + 2
    _write_drop_as_csv(drop, CI.ACCOUNT_FIELDS, folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = CI.read_csv_drop(spark, folder, CI.ACCOUNT_FIELDS).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = drop.fillna("")
    got = got.fillna("")
    key = ["file_name", "line_no"]
    merged = want.merge(got, on=key, suffixes=("_w", "_g"))
    assert len(merged) == len(want) == len(got)
    assert (merged["user_id_w"] == merged["user_id_g"]).all()


def test_account_typing_rules(spark):
    # made-up drop lines covering the accepted and rejected layouts
    cols = list(CI.ACCOUNT_FIELDS) + ["file_name", "line_no"]
    base = ["", "", "starter", "5", "1200.5", "1", "10", "0", "0", "", ""]
    lines = []

    def line(uid, signup, file_name, line_no, **kw):
        row = dict(zip(CI.ACCOUNT_FIELDS, base))
        row.update(user_id=uid, signup_date=signup, **kw)
        lines.append(tuple(row[c] for c in CI.ACCOUNT_FIELDS) + (file_name, line_no))

    line("1", "03/04/2025", "a.csv", 2)
    line(" 2 ", "2025-04-03", "a.csv", 3, is_active="True", nps_score="150")
    line("3", "04/13/2025", "a.csv", 4, annual_revenue="1,234", is_active="junk")
    line("4", "junk", "a.csv", 5)
    line("x5", "03/04/2025", "a.csv", 6)
    line("6", "31/02/2025", "a.csv", 7)
    line("1", "03/04/2025", "b.csv", 2, plan_type="pro")
    drop = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in CI.ACCOUNT_FIELDS) + ", file_name string, line_no int")
    typed, quarantine = CI.type_accounts(drop)
    rows = {r.user_id: r for r in typed.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].signup_date == dt.date(2025, 4, 3) and rows[1].plan_type == "pro"
    assert rows[2].signup_date == dt.date(2025, 4, 3) and rows[2].is_active == 1 and rows[2].nps_score is None
    assert rows[3].signup_date == dt.date(2025, 4, 13) and rows[3].annual_revenue is None and rows[3].is_active is None
    assert rows[1].annual_revenue == 1200.5
    assert {(r.line_no, r.reason) for r in quarantine.collect()} == {
        (5, "invalid signup_date"),
        (6, "invalid user_id"),
        (7, "invalid signup_date"),
    }


def test_event_typing_keeps_latest_delivery(spark):
    schema = ", ".join(f"{c} string" for c in CI.EVENT_FIELDS) + ", file_name string, line_no int"
    drop = spark.createDataFrame(
        [
            ("7", "1", "01/07/2025 9:05", "login", "abc", "", "a.csv", 2),
            ("7", "1", "01/07/2025 09:05:00", "Login ", "5", "", "b.csv", 3),
            ("8", "", "2025-07-01 10:00:00", "login", "1", "", "a.csv", 3),
            ("9", "2", "31/06/2025 10:00:00", "login", "1", "", "a.csv", 4),
        ],
        schema,
    )
    typed, quarantine = CI.type_events(drop)
    rows = typed.collect()
    assert len(rows) == 1 and rows[0].event_type == "Login " and rows[0].event_value_num == 5.0
    assert rows[0].event_ts == dt.datetime(2025, 7, 1, 9, 5)
    assert {r.reason for r in quarantine.collect()} == {"invalid user_id", "invalid event_ts"}


def test_event_export_writes_title_case_header(spark, sf001):
    table = io_jobs.event_csv_export(spark, sf001)
    first = table.first()
    assert first.event_ts == table.agg(F.max("event_ts")).first()[0]
    from pulseboard.session import work_dir

    path = work_dir(spark, "event_export", key=sf001)
    header = spark.read.text(path).first()[0]
    assert header == "Event Id,User Id,Event Ts,Event Type,Event Value Num,Event Value Txt"


def test_snapshot_refresh_reuses_fresh_outputs(spark, sf001):
    first = {r.dataset: r.row_count for r in io_jobs.snapshot_refresh(spark, sf001).collect()}
    second = {r.dataset: r.row_count for r in io_jobs.snapshot_refresh(spark, sf001).collect()}
    assert first == second
    assert set(first) == {"master", "cohorts", "predictions", "events", "users", "summary"}
    from pulseboard.session import work_dir

    folder = f"{work_dir(spark, 'snapshots', key=sf001)}/master/manifests"
    manifests = spark.read.option("recursiveFileLookup", "true").json(folder).count()
    assert manifests == 1


def test_stream_ingest_restart_gives_same_table(spark, sf001):
    first = stream_jobs.event_stream_ingest(spark, sf001)
    n1 = first.count()
    second = stream_jobs.event_stream_ingest(spark, sf001)
    assert second.count() == n1 == second.select("event_id").distinct().count()
    distinct_ids = read_table(spark, sf001, "product_events").select("event_id").distinct().count()
    assert n1 == distinct_ids


def _assert_same(got, want, key):
    g = got.toPandas().sort_values(key).reset_index(drop=True)
    w = want.toPandas()[list(g.columns)].sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(g, w, check_dtype=False)


def test_stream_aggregates_equal_batch(spark, sf001):
    daily = stream_jobs.event_stream_daily_counts(spark, sf001)
    events = read_table(spark, sf001, "product_events").dropDuplicates(["event_id"])
    batch = events.groupBy(F.to_date("event_ts").alias("event_date"), "event_type").agg(F.count(F.lit(1)).alias("events"))
    _assert_same(daily, batch, ["event_date", "event_type"])
    acts = stream_jobs.event_stream_account_activity(spark, sf001)
    want = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_type") == "login").alias("logins"),
        F.min("event_ts").alias("first_activity"),
        F.max("event_ts").alias("last_activity"),
    )
    _assert_same(acts, want, ["user_id"])


def test_no_python_udf_in_plans(spark, sf001):
    from pulseboard.plans import features, health, journeys, segments

    for job in (features.master_table, health.health_kpis, journeys.daily_event_digest, segments.segment_flow_edges):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_master_reads_the_event_log_once(spark, sf001):
    from pulseboard.operators.master import master_table
    from pulseboard.sources.inputs import read_accounts, read_events

    plan = master_table(read_accounts(spark, sf001), read_events(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("product_events.parquet") == 1


def test_summary_and_cohorts_are_stored_for_fast_reads(spark, odd_dir):
    from pulseboard.plans import retention, revenue

    summary = revenue.summary_stats(spark, odd_dir).collect()
    assert len(summary) == 1
    assert revenue.stored_summary(spark, odd_dir).collect() == summary
    cohorts = retention.cohort_retention(spark, odd_dir)
    stored = retention.stored_cohort_retention(spark, odd_dir)
    key = ["cohort_month", "months_since_signup"]
    assert sorted(map(tuple, cohorts.collect())) == sorted(map(tuple, stored.collect()))
    assert stored.groupBy(*key).count().where("count > 1").count() == 0


def _event_read_schemas(df) -> list[str]:
    import re

    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"product_events\.parquet[^\n]*?ReadSchema: (struct<[^>]*>)", plan)


def test_narrow_reports_read_only_their_event_columns(spark, sf001):
    from pulseboard.operators.retention import cohort_retention
    from pulseboard.plans import journeys
    from pulseboard.plans.tables import Tables

    schemas = _event_read_schemas(journeys.top_event_types(spark, sf001))
    assert schemas and all("event_value_txt" not in s and "event_value_num" not in s for s in schemas)
    # distinct (account, month) pairs need neither the event id nor the payloads
    t = Tables(spark, sf001)
    assert _event_read_schemas(cohort_retention(t.accounts, t.event_log)) == ["struct<user_id:bigint,event_ts:timestamp>"]
