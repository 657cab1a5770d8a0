"""Cleaning of the event log month by month."""

from pyspark.sql import functions as F

from pulseboard.sources.event_cleaning import CleanLog, cleaned_events
from pulseboard.sources.inputs import read_accounts, read_raw_events
from tests.helpers import assert_same_rows


def test_cleaning_again_changes_nothing(spark, odd_dir):
    accounts = read_accounts(spark, odd_dir)
    once = cleaned_events(read_raw_events(spark, odd_dir), accounts)
    assert_same_rows(cleaned_events(once, accounts).toPandas(), once.toPandas())


def test_only_changed_months_are_cleaned(spark, odd_dir, tmp_path):
    accounts, events = read_accounts(spark, odd_dir), read_raw_events(spark, odd_dir)
    month = F.date_format("event_ts", "yyyy-MM")
    months = sorted(r[0] for r in events.select(month).distinct().collect())
    store = CleanLog(spark, str(tmp_path))
    assert store.update(events, accounts) == months
    assert store.update(events, accounts) == []
    # One month loses its events and another gets shouted type names.
    later = events.where(month != months[0]).withColumn("event_type", F.when(month == months[3], F.upper("event_type")).otherwise(F.col("event_type")))
    assert store.update(later, accounts) == [months[0], months[3]]
    assert_same_rows(store.read().toPandas(), cleaned_events(later, accounts).toPandas())
    assert store.read("quarantine").where("reject_reason is null").count() == store.read("clean").where("reject_reason is not null").count() == 0
    assert store.read("quarantine").count() + store.read("clean").count() == store.read().count()
