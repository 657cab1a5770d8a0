"""The views defined in SQL files, against values computed by hand for made-up accounts."""

import datetime as dt

import pytest

from pulseboard.plans import io as jobs
from pulseboard.sources.inputs import ACCOUNT_SCHEMA
from tests.test_hand_cases import account, ts


@pytest.fixture()
def folder(spark, tmp_path):
    accounts = [
        account(1, plan_type="premium", portfolio_size=20, nps_score=100),
        account(2, portfolio_size=None),
        account(3, annual_revenue=0.0, portfolio_size=0, nps_score=-100, support_tickets_last_90d=50),
    ]
    rows = [
        (1, 1, ts(2025, 7, 29), "login", 30.0, None), (2, 1, ts(2025, 7, 29), "property_added", None, None),
        (3, 1, ts(2025, 1, 1), "feature_adopted", None, "auto_pay"), (3, 1, ts(2025, 1, 1), "feature_adopted", None, "auto_pay"),
    ]
    schema = "event_id long, user_id long, event_ts timestamp, event_type string, event_value_num double, event_value_txt string, ingested_at timestamp"
    spark.createDataFrame(accounts, ACCOUNT_SCHEMA).write.parquet(str(tmp_path / "accounts.parquet"))
    spark.createDataFrame([(*r, r[2]) for r in rows], schema).write.parquet(str(tmp_path / "product_events.parquet"))
    return str(tmp_path)


def test_user_metrics_view(spark, folder):
    found = {r.user_id: r for r in jobs.user_metrics_view(spark, folder).collect()}
    one, two = found[1], found[2]
    assert (one.total_events, one.events_30d, one.properties_added, one.avg_session_length_30d) == (3, 2, 1, 30.0)
    assert (one.unique_features_adopted, one.adopted_features, one.days_since_last_activity) == (1, "auto_pay", 3)
    assert (two.total_events, two.adopted_features, two.days_since_last_activity, two.portfolio_size) == (0, None, 999, None)
    assert one.days_to_renewal == (dt.date(2025, 9, 30) - dt.date(2025, 8, 1)).days
