"""Choice of a churn model, quarterly forecasts and snapshots that follow the model."""

import datetime as dt

import pytest

from pulseboard.operators import ml as ML
from pulseboard.plans import io as io_jobs
from pulseboard.session import work_dir
from pulseboard.sources.io import read_snapshot


def test_model_learns_only_from_outcomes_known_on_the_day(spark):
    """Made-up rows: one cutoff whose 90 days end on the day, one a day later."""
    table = spark.createDataFrame([(dt.date(2025, 1, 1), 1), (dt.date(2025, 1, 2), 1)], "cutoff_date date, churned_90d int")
    assert [r.cutoff_date for r in ML.forecast_training_rows(table, dt.date(2025, 4, 1)).collect()] == [dt.date(2025, 1, 1)]


def test_snapshots_follow_the_model(spark, sf001):
    found = {r.dataset: r for r in io_jobs.model_snapshot_refresh(spark, sf001).collect()}
    assert set(found) == {"master", "cohorts", "predictions", "events", "users", "summary"}
    assert found["master"].high_risk_users == found["predictions"].high_risk_users == found["summary"].high_risk_users > 0
    assert found["events"].high_risk_users is None and found["predictions"].row_count == found["users"].row_count
    folder = f"{work_dir(spark, 'model_snapshots', key=sf001)}/predictions"
    before = {r.user_id: r.churn_probability for r in read_snapshot(spark, folder).collect()}
    io_jobs.model_snapshot_refresh(spark, sf001, force=True)
    after = {r.user_id: r.churn_probability for r in read_snapshot(spark, folder).collect()}
    assert after == pytest.approx(before)


def test_too_many_plan_values_are_an_error(spark):
    plans = spark.range(4).selectExpr("cast(id as string) AS plan_type")
    assert ML.plan_values(plans, 4) == ["0", "1", "2", "3"]
    with pytest.raises(ValueError):
        ML.plan_values(plans, 3)
