"""CSV columns found by their header, scores that need no events, and models that follow their inputs."""

import logging
import os
import shutil
import tempfile

from pyspark.sql import functions as F
from pulseboard.plans import health, profiling
from pulseboard.plans.tables import Tables
from pulseboard.sources import csv_ingest as CI
from pulseboard.sources.io import load_inputs


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_columns_are_read_by_name_in_every_file(spark):
    folder = tempfile.mkdtemp(prefix="by-name-")
    # made-up files: other orders of columns, one column more, one less
    _write(folder, "a.csv", "signup_date,user_id,plan_type\n01/02/2025,7,pro\n02/02/2025,8, premium\n")
    _write(folder, "b.csv", "plan_type,note,user_id\nstarter,hello,9\n")
    drop = CI.read_csv_drop(spark, folder, ("user_id", "signup_date", "plan_type"))
    assert sorted(map(tuple, drop.collect())) == [
        ("7", "01/02/2025", "pro", "a.csv", 2),
        ("8", "02/02/2025", " premium", "a.csv", 3),
        ("9", None, "starter", "b.csv", 2),
    ]


def test_wide_csv_files_and_equal_names(spark):
    folder = tempfile.mkdtemp(prefix="csv-wide-")
    # made-up files: 90 other columns come first, quoted commas, a blank line, one name in two folders
    others = ",".join(f"x{i}" for i in range(90))
    for day, user in ((1, "7"), (2, "8")):
        os.mkdir(f"{folder}/day={day}")
        _write(f"{folder}/day={day}", "f.csv", f'{others},user_id,plan_type\n{"," * 90}{user},"pro, old"\n\n{"," * 90}{user}0,\n')
    drop = CI.read_csv_drop(spark, f"{folder}/*", ("user_id", "plan_type"))
    assert sorted(map(tuple, drop.collect())) == [("7", "pro, old", "f.csv", 2), ("70", None, "f.csv", 4), ("8", "pro, old", "f.csv", 2), ("80", None, "f.csv", 4)]


def test_inputs_load_from_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-inputs-")
    # made-up account and event
    _write(folder, "accounts.csv", "plan_type,user_id,signup_date\npro,7,2025-02-01\n")
    _write(folder, "product_events.csv", "event_type,event_ts,event_id,user_id\nlogin,2025-03-01 10:00:00,1,7\n")
    accounts, events, source = load_inputs(spark, folder, file_format="csv")
    assert source == "files"
    assert [(r.user_id, r.plan_type) for r in accounts.collect()] == [(7, "pro")]
    assert [(r.event_id, r.user_id, r.event_type, r.event_ts.isoformat()) for r in events.selectExpr(
        "event_id", "user_id", "event_type", "to_timestamp_ntz(event_ts) event_ts").collect()] == [(1, 7, "login", "2025-03-01T10:00:00")]


def test_account_scores_do_not_read_events(spark, sf001):
    master = Tables(spark, sf001).master
    for job in (health.business_value_score, health.sentiment_score):
        scores = job(spark, sf001)
        assert "event" not in scores._jdf.queryExecution().optimizedPlan().toString()
        want = {tuple(r) for r in master.select(*scores.columns).collect()}
        assert {tuple(r) for r in scores.collect()} == want


def test_account_browser_filters_and_sorts(spark, sf001):
    page = profiling.account_browser(spark, sf001, F.col("plan_type") == "pro", [F.col("annual_revenue").desc()], size=20).collect()
    revenue = [r.annual_revenue for r in page]
    assert len(page) == 20 and {r.plan_type for r in page} == {"pro"} and revenue == sorted(revenue, reverse=True)
    top = Tables(spark, sf001).master.where("plan_type = 'pro'").agg(F.max("annual_revenue")).first()[0]
    assert revenue[0] == top
