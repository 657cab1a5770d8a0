"""The clean event log: one row per event, names unified, unusable events set aside with a reason.

The clean and the quarantine table are written together in one pass over the log, as
two folders with a folder for each event month.  A ledger keeps for each month where
its current version lies and a fingerprint of what it was made from, so a later run
cleans only months whose events have changed.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.session import ensure_utc
from pulseboard.sources.inputs import EVENT_COLUMNS
from pulseboard.sources.io import write_small_file

CLEAN, QUARANTINE = "clean", "quarantine"
#: Fingerprint of a month that the log no longer has.
GONE = "gone"


def cleaned_events(raw_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per ``event_id`` with unified names and a reject_reason, null for usable events.

    Event types, and the names of features and trainings, lose outer spaces and upper case.  Rejected are events of
    an ``unknown_type`` or of an ``unknown_account``.
    """
    etype = F.lower(F.trim("event_type"))
    named = F.col("event_type").isin(C.FEATURE_ADOPTED, C.TRAINING_ATTENDED)
    events = raw_events.select(*EVENT_COLUMNS, "ingested_at").dropDuplicates(["event_id"]).withColumn("event_type", etype)
    known = accounts.select("user_id", F.lit(True).alias("_known"))
    reason = F.when(~F.col("event_type").isin(*C.EVENT_TYPES), "unknown_type").when(F.col("_known").isNull(), "unknown_account")
    return events.join(known, "user_id", "left").select(
        "event_id",
        "user_id",
        "event_ts",
        "event_type",
        "event_value_num",
        F.when(named, F.lower(F.trim("event_value_txt"))).otherwise(F.col("event_value_txt")).alias("event_value_txt"),
        "ingested_at",
        reason.alias("reject_reason"),
    )


class CleanLog:
    """The clean and the quarantine table below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        ensure_utc(spark)
        self.spark, self.folder = spark, folder.rstrip("/")

    def months(self) -> dict[str, dict]:
        """Version and fingerprint of each event month, as its newest ledger entry has them."""
        try:
            entries = self.spark.read.schema("at long, version string, months map<string,string>").json(f"{self.folder}/ledger")
            rows = sorted(entries.collect(), key=lambda row: row["at"])
        except AnalysisException:
            return {}
        return {month: {"version": row["version"], "mark": mark} for row in rows for month, mark in row["months"].items()}

    def update(self, raw_events: DataFrame, accounts: DataFrame) -> list[str]:
        """Clean the months whose events or accounts have changed since the last run, and return them."""
        month = F.date_format("event_ts", "yyyy-MM")
        people = accounts.agg(F.count("*"), F.bit_xor(F.xxhash64("user_id"))).first()
        content = F.xxhash64(*EVENT_COLUMNS, "ingested_at")
        marks = raw_events.groupBy(month.alias("month")).agg(F.count("*").alias("n"), F.sum(content.cast("decimal(20,0)")).alias("total")).collect()
        now = {row["month"]: f"{row['n']} {row['total']} {people[0]} {people[1]}" for row in marks}
        before = self.months()
        now |= {month: GONE for month in before if month not in now}
        changed = sorted(m for m, mark in now.items() if m not in before or before[m]["mark"] != mark)
        if changed:
            version = uuid.uuid4().hex
            rows = cleaned_events(raw_events.where(month.isin(changed)), accounts).withColumns(
                {"kind": F.when(F.col("reject_reason").isNull(), CLEAN).otherwise(QUARANTINE), "event_month": month}
            )
            rows.hint("rebalance", "kind", "event_month").write.partitionBy("kind", "event_month").parquet(f"{self.folder}/version={version}")
            entry = {"at": time.time_ns(), "version": version, "months": {m: now[m] for m in changed}}
            write_small_file(self.spark, f"{self.folder}/ledger/{version}.json", json.dumps(entry) + "\n")
        return changed

    def read(self, kind: str | None = None) -> DataFrame:
        """The ``clean`` or the ``quarantine`` table, or both together."""
        current = [(m, entry["version"]) for m, entry in self.months().items() if entry["mark"] != GONE]
        versions = sorted({version for _, version in current})
        schema = "event_id long, user_id long, event_ts timestamp, event_type string, event_value_num double, event_value_txt string, ingested_at timestamp, reject_reason string, version string, kind string, event_month string"
        if not versions:
            return self.spark.createDataFrame([], schema).drop("version", "kind", "event_month")
        rows = self.spark.read.option("basePath", self.folder).schema(schema).parquet(*(f"{self.folder}/version={v}" for v in versions))
        chosen = F.concat_ws(" ", "event_month", "version").isin([f"{m} {v}" for m, v in current])
        return rows.where(chosen if kind is None else chosen & (F.col("kind") == kind)).drop("version", "kind", "event_month")
