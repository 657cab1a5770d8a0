"""One small stored summary per day of the event log, from which any span of days or months is answered.

A summary holds the day's number of events, a HyperLogLog sketch of its accounts and a KLL sketch of its
session lengths.  Sketches merge, so a span costs a few kilobytes a day however large the log is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.columns import ts_lit, utc_date
from pulseboard.session import ensure_utc

SCHEMA = "day date, events long, sessions long, accounts binary, session_lengths binary, batch long"
#: Standard error of distinct accounts: 0.8 %.
ACCOUNT_BITS = 14
#: Error of a session length's rank: about 0.3 %.
SESSION_ITEMS = 1000


def _midnight(day: dt.date) -> Column:
    return ts_lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def summarise_days(events: DataFrame) -> DataFrame:
    """One row per UTC day of ``events`` (one row per event); rows without a time have no day."""
    length = F.when(F.col("event_type") == "login", F.col("event_value_num"))
    return (
        events.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.count(length).alias("sessions"),
            F.hll_sketch_agg("user_id", ACCOUNT_BITS).alias("accounts"),
            F.kll_sketch_agg_double(length, SESSION_ITEMS).alias("session_lengths"),
        )
    )


class DaySummaries:
    """The summaries below ``folder``.  Days are only ever added; of a day summarised twice, the later summary counts."""

    def __init__(self, spark: SparkSession, folder: str):
        ensure_utc(spark)
        self.spark, self.folder = spark, folder

    def _stored(self) -> DataFrame:
        try:
            return self.spark.read.schema(SCHEMA).parquet(self.folder)
        except AnalysisException:
            return self.spark.createDataFrame([], SCHEMA)

    def add(self, events_where: Callable[[Column], DataFrame], again: Sequence[dt.date] = ()) -> None:
        """Summarise the days after the last stored one, and those of ``again``, to which late events came.

        ``events_where`` gives the events that meet a condition on ``event_ts``, so older days are not read.
        """
        last, batch = self._stored().agg(F.max("day"), F.coalesce(F.max("batch"), F.lit(0))).first()
        wanted = F.lit(True) if last is None else F.col("event_ts") >= _midnight(last + dt.timedelta(days=1))
        for day in again:
            wanted |= (F.col("event_ts") >= _midnight(day)) & (F.col("event_ts") < _midnight(day + dt.timedelta(days=1)))
        new = summarise_days(events_where(wanted)).withColumn("batch", F.lit(batch + 1).cast("long"))
        new.write.mode("append").parquet(self.folder)

    def days(self) -> DataFrame:
        """The valid summary of each day."""
        latest = F.max_by(F.struct("events", "sessions", "accounts", "session_lengths"), "batch").alias("latest")
        return self._stored().groupBy("day").agg(latest).select("day", "latest.*")


def month_span_estimates(days: DataFrame) -> DataFrame:
    """Events, active accounts and session lengths of every span of months between the first and the last of ``days``.

    One row per first and last month (each as its first day), spans without events included.  Days are merged into
    months first, so the work on spans depends on the length of the calendar only.
    """
    months = days.groupBy(F.trunc("day", "month").cast("date").alias("month")).agg(
        F.sum("events").alias("events"),
        F.sum("sessions").alias("sessions"),
        F.hll_union_agg("accounts").alias("accounts"),
        F.kll_merge_agg_double("session_lengths", SESSION_ITEMS).alias("session_lengths"),
    )
    ends = months.agg(F.min("month").alias("begin"), F.max("month").alias("end")).where("begin IS NOT NULL")
    until = lambda start, end: F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    spans = ends.select("end", until("begin", "end").alias("first_month")).select("first_month", until("first_month", "end").alias("last_month"))
    begin, end = ends.select("begin").scalar(), ends.select("end").scalar()
    covered = months.select("*", until(begin, F.col("month")).alias("first_month")).select("*", until(F.col("month"), end).alias("last_month"))
    merged = covered.groupBy("first_month", "last_month").agg(
        F.sum("events").alias("events"),
        F.sum("sessions").alias("sessions"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
        F.kll_merge_agg_double("session_lengths", SESSION_ITEMS).alias("session_lengths"),
    )
    quantile = lambda q: F.when(F.col("sessions") > 0, F.kll_sketch_get_quantile_double("session_lengths", F.lit(q)))
    return spans.join(merged, ["first_month", "last_month"], "left").select(
        "first_month",
        "last_month",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("active_accounts", F.lit(0)).cast("long").alias("active_accounts"),
        quantile(0.5).alias("median_session"),
        quantile(0.9).alias("p90_session"),
    )
