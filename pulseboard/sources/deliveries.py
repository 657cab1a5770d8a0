"""Daily activity kept up to date from new deliveries of events only.

Each delivery is reduced to its daily rows (:func:`pulseboard.operators.history.daily_activity`)
and to the ids of its events, and both are stored under a new key.  Sums
over all deliveries come from the daily rows, so no event is read twice.  The ids
recognise an event that an earlier delivery brought already; they are stored by event
month, and only the months of the new events are looked through.

A delivery counts once its entry in the ledger is written, after all its data.  A run
that stops before leaves nothing that readers see, and can be repeated.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.features import feature_event_rows
from pulseboard.operators.history import DAILY_SCHEMA, daily_activity, merged_days
from pulseboard.session import ensure_utc, materialize
from pulseboard.sources.io import write_small_file


class DailyStore:
    """Daily rows of all deliveries taken in so far, below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        ensure_utc(spark)
        self.spark, self.folder = spark, folder.rstrip("/")

    def taken(self) -> dict[str, str]:
        """Name and key of each delivery taken in."""
        try:
            entries = self.spark.read.schema("name string, key string").json(f"{self.folder}/ledger")
            return {row["name"]: row["key"] for row in entries.collect()}
        except AnalysisException:
            return {}

    def _read(self, what: str, schema: str) -> DataFrame:
        paths = [f"{self.folder}/{what}/delivery={key}" for key in self.taken().values()]
        return self.spark.read.option("basePath", f"{self.folder}/{what}").schema(schema).parquet(*paths)

    def take_in(self, name: str, raw_events: DataFrame) -> bool:
        """Add a delivery of events as they came, copies included; False if ``name`` was taken in before."""
        taken = self.taken()
        if name in taken:
            return False
        month = F.date_format("event_ts", "yyyy-MM").alias("month")
        events = feature_event_rows(raw_events)
        if taken:
            # One value a month, so the list stays short however large the delivery is.
            months = [row["month"] for row in raw_events.select(month).distinct().collect()]
            known = self._read("ids", "event_id long, month string, delivery string")
            events = events.join(known.where(F.col("month").isin(months)).select("event_id"), "event_id", "left_anti")
        events = materialize(events, "new-events")
        key = uuid.uuid4().hex
        events.select("event_id", month).hint("rebalance", "month").write.partitionBy("month").parquet(f"{self.folder}/ids/delivery={key}")
        daily_activity(events).write.parquet(f"{self.folder}/days/delivery={key}")
        write_small_file(self.spark, f"{self.folder}/ledger/{key}.json", json.dumps({"name": name, "key": key}) + "\n")
        return True

    def parts(self) -> DataFrame:
        """One row per account, day and delivery."""
        return self._read("days", DAILY_SCHEMA)

    def days(self) -> DataFrame:
        """One row per account and day over all deliveries."""
        return merged_days(self.parts())
