"""Features and health on past days, and metrics refreshed from deliveries of events."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import history as H
from pulseboard.operators.history_sql import REFERENCE_SQL
from pulseboard.sources.deliveries import DailyStore
from pulseboard.sources.inputs import ACCOUNT_SCHEMA, read_accounts, read_events, read_raw_events
from tests.helpers import assert_same_rows


def test_later_events_and_later_snapshots_change_no_earlier_row(spark, odd_dir):
    accounts, events = read_accounts(spark, odd_dir), read_events(spark, odd_dir)
    cutoffs = H.month_starts(dt.date(2025, 1, 1), dt.date(2025, 4, 1))
    before = H.daily_activity(events.where(F.col("event_ts") < F.lit(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc))))
    known_then = H.health_history(accounts, before, cutoffs[:3]).toPandas()
    known_now = H.health_history(accounts, H.daily_activity(events), cutoffs).where("snapshot_date <= '2025-03-01'").toPandas()
    assert_same_rows(known_then, known_now)


def test_deliveries_cut_anywhere_and_sent_again(spark, odd_dir, tmp_path):
    """Each event arrives in two deliveries here, and one delivery is offered twice."""
    events = read_raw_events(spark, odd_dir)
    store = DailyStore(spark, str(tmp_path / "store"))
    assert store.take_in("first", events.where("event_id % 3 != 0"))
    assert store.take_in("second", events.where("event_id % 3 != 1"))
    assert not store.take_in("second", events)
    once = H.daily_activity(read_events(spark, odd_dir))
    sums = ["user_id", "day", *H.DAILY_SUMS, "last_ts"]
    assert_same_rows(store.days().select(*sums).toPandas(), once.select(*sums).toPandas())


def test_a_delivery_without_its_ledger_entry_is_not_seen(spark, odd_dir, tmp_path, monkeypatch):
    from pulseboard.sources import deliveries

    events = read_raw_events(spark, odd_dir)
    store = DailyStore(spark, str(tmp_path / "store"))
    store.take_in("first", events.where("event_id % 2 = 0"))
    before = store.days().count()

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(deliveries, "write_small_file", stop)
        with pytest.raises(OSError):
            store.take_in("second", events)
    assert store.days().count() == before
    assert store.take_in("second", events)
    assert store.days().agg(F.sum("events")).first()[0] == read_events(spark, odd_dir).count()


def test_a_day_and_a_feature_that_came_in_two_deliveries_count_once(spark, tmp_path):
    at = lambda hour: dt.datetime(2025, 7, 20, hour, tzinfo=dt.timezone.utc)
    schema = "event_id long, user_id long, event_ts timestamp, event_type string, event_value_num double, event_value_txt string"
    store = DailyStore(spark, str(tmp_path / "store"))
    store.take_in("first", spark.createDataFrame([(1, 7, at(8), "feature_adopted", None, "a"), (2, 7, at(9), "login", 5.0, None)], schema))
    store.take_in("second", spark.createDataFrame([(3, 7, at(10), "feature_adopted", None, "a"), (4, 7, at(11), "feature_adopted", None, "b")], schema))
    accounts = spark.createDataFrame([(7, dt.date(2024, 1, 1), "pro", 3, 100.0, 1, 10, 0, 0, None, None)], ACCOUNT_SCHEMA)
    assert store.parts().count() == 2
    found = H.current_metrics(accounts, store.parts(), dt.date(2025, 8, 1)).first()
    assert (found["total_events"], found["active_days_30d"], found["unique_features"], found["last_activity"].hour) == (4, 1, 2, 11)
