"""Jobs: journeys and event timelines over events of known accounts.

Every journey job takes a :class:`Selection` of the events it covers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.functions.columns import utc_date
from pulseboard.operators import browse as B
from pulseboard.operators import journeys as J
from pulseboard.operators.health import HEALTH_COLUMNS
from pulseboard.plans.tables import Tables
from pulseboard.session import materialize
from pulseboard.sources.inputs import distinct_events, known_account_events


@dataclass(frozen=True)
class Selection:
    """Events from ``start`` to ``end`` (both days included) of one account or of the accounts of a segment.

    ``last_days`` keeps the events of that many days up to the latest event of any known account.  What is left out
    does not restrict; by default all events of known accounts are covered.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    last_days: int | None = None
    user_id: int | None = None
    status: str | None = None
    plan_type: str | None = None
    health_tier: str | None = None
    csm_id: str | None = None

    def accounts_of(self, accounts: DataFrame) -> DataFrame:
        return accounts if self.user_id is None else accounts.where(F.col("user_id") == self.user_id)

    def segment_of(self, master: DataFrame) -> DataFrame:
        return J.filter_segment(self.accounts_of(master), self.status, self.plan_type, self.health_tier, self.csm_id)


EVERYTHING = Selection()


def event_date() -> Column:
    return utc_date("event_ts").alias("event_date")


class _Chosen:
    """The tables that a selection covers."""

    def __init__(self, spark: SparkSession, data_dir: str, selection: Selection):
        self.tables = Tables(spark, data_dir)
        self.selection = selection

    def segment(self) -> DataFrame:
        """Master rows of the chosen accounts."""
        return self.selection.segment_of(self.tables.master)

    def accounts(self) -> DataFrame:
        chosen = self.selection
        accounts = chosen.accounts_of(self.tables.accounts)
        if (chosen.status, chosen.plan_type, chosen.health_tier, chosen.csm_id) == (None,) * 4:
            return accounts
        return accounts.join(self.segment().select("user_id"), "user_id", "left_semi")

    def log(self) -> DataFrame:
        """The log as stored, in the chosen days and of the chosen account if there is one."""
        log = J.events_between(self.tables.event_log, self.selection.start, self.selection.end)
        if self.selection.last_days is not None:
            known_days = known_account_events(self.tables.daily, self.tables.accounts)
            log = log.where(J.within_days(J.fixed_latest(known_days, "last_ts"), self.selection.last_days))
        return self.selection.accounts_of(log)

    def events(self, condition: Column | None = None) -> DataFrame:
        """One row per event of :meth:`log`; all conditions reach the scan."""
        return distinct_events(self.log() if condition is None else self.log().where(condition))

    def keep(self, per_account: DataFrame) -> DataFrame:
        """The rows of chosen accounts, of events or of what events were reduced to."""
        return known_account_events(per_account, self.accounts())

    def known(self, condition: Column | None = None) -> DataFrame:
        return self.keep(self.events(condition))

    def counts(self, *keys: Column | str, condition: Column | None = None) -> DataFrame:
        """The number ``n`` of chosen events per account and ``keys``; only these counts are joined to the accounts."""
        return self.keep(self.events(condition).groupBy("user_id", *keys).agg(F.count(F.lit(1)).alias("n")))

    def latest(self) -> Column:
        """The time of the latest chosen event."""
        per_account = self.log().groupBy("user_id").agg(F.max("event_ts").alias("event_ts"))
        return J.latest_event_ts(self.keep(per_account))


def most_active_accounts(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    t = Tables(spark, data_dir)
    return J.most_active_accounts(t.events, t.accounts, t.master.select(*HEALTH_COLUMNS), n)


def segment_roster(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    chosen = _Chosen(spark, data_dir, selection)
    return J.segment_roster(chosen.segment(), chosen.events())


def segment_summary(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    chosen = _Chosen(spark, data_dir, selection)
    return J.segment_summary(chosen.segment(), chosen.tables.accounts, chosen.events(F.col("event_type") == C.CANCELLED))


def account_profile(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    chosen = _Chosen(spark, data_dir, selection)
    health = chosen.tables.master.select(*HEALTH_COLUMNS)
    return J.account_profile(chosen.accounts(), health, chosen.events(F.col("event_type") == C.CANCELLED))


def event_summary(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    chosen = _Chosen(spark, data_dir, selection)
    return J.event_summary(chosen.keep(J.account_days(chosen.events())), chosen.latest())


def daily_event_volume(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    return J.daily_event_volume(_Chosen(spark, data_dir, selection).counts(event_date()))


def daily_event_digest(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING, n: int = 12) -> DataFrame:
    chosen = _Chosen(spark, data_dir, selection)
    return chosen.keep(J.daily_event_digest(chosen.events(), n))


def lifecycle_markers(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    chosen = _Chosen(spark, data_dir, selection)
    return J.lifecycle_markers(chosen.accounts(), chosen.events())


def top_event_types(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING, n: int = 15) -> DataFrame:
    return J.top_event_types(_Chosen(spark, data_dir, selection).counts("event_type"), n)


def first_event_sequences(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    chosen = _Chosen(spark, data_dir, selection)
    return chosen.keep(J.first_event_sequences(chosen.events()))


def journey_transitions(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    return J.journey_transitions(first_event_sequences(spark, data_dir, selection))


def activity_by_weekday(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    return J.activity_by_weekday(_Chosen(spark, data_dir, selection).counts(event_date()))


def activity_by_hour(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    hour = F.hour("event_ts").cast("int").alias("hour")
    return J.activity_by_hour(_Chosen(spark, data_dir, selection).counts(hour))


def recent_daily_activity(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING, days: int = 7) -> DataFrame:
    """Events per day over the ``days`` days up to the latest chosen event."""
    chosen = _Chosen(spark, data_dir, selection)
    recent = chosen.counts(event_date(), condition=J.within_days(chosen.latest(), days))
    return J.daily_event_volume(recent).withColumnRenamed("event_count", "events")


def account_timeline(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING, n: int = 100) -> DataFrame:
    chosen = _Chosen(spark, data_dir, selection)
    return chosen.keep(J.account_timeline(chosen.events(), n))


def lifecycle_net_growth(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    chosen = _Chosen(spark, data_dir, selection)
    return J.lifecycle_net_growth(chosen.accounts(), chosen.known(F.col("event_type") == C.CANCELLED))


def events_year_over_year(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    chosen = _Chosen(spark, data_dir, selection)
    return J.events_year_over_year(chosen.keep(J.yearly_counts(chosen.events(), chosen.latest())))


def approx_daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active accounts per day over all events."""
    return J.approx_daily_active_accounts(Tables(spark, data_dir).event_log)


#: The inactive pro accounts of poor health in the first half of 2025.
LOST_PRO_ACCOUNTS = Selection(dt.date(2025, 1, 1), dt.date(2025, 6, 30), status="inactive", plan_type="pro", health_tier="Red")
#: Preset ranges of the journey page, in days up to the latest event.
PRESET_RANGES = (30, 90, 180, 365)


def _page_events(chosen: _Chosen) -> DataFrame:
    """The chosen events without payloads, stored so that all panels share one scan of the log."""
    return materialize(chosen.known().select("event_id", "user_id", "event_ts", "event_type"), "journey-events")


def journey_page(spark: SparkSession, data_dir: str, selection: Selection = LOST_PRO_ACCOUNTS) -> DataFrame:
    """The whole journey page for one choice of accounts and days: panel, item and value."""
    chosen = _Chosen(spark, data_dir, selection)
    events = _page_events(chosen)
    return J.journey_page(chosen.accounts(), events, J.fixed_latest(events))


def journey_ranges(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING, ranges: Sequence[int] = PRESET_RANGES) -> DataFrame:
    """The journey page for the last 30, 90, 180 and 365 days and for all time, by date_range."""
    chosen = _Chosen(spark, data_dir, selection)
    events = _page_events(chosen)
    return J.journey_ranges(chosen.accounts(), events, J.fixed_latest(events), ranges)


def account_case_file(spark: SparkSession, data_dir: str, user_id: int = 10001, n: int = 100) -> DataFrame:
    """Profile, health, event counts and the ``n`` latest events of one account, for a support call.

    Events come from a copy of the log sorted by account, whose file statistics let a call read only the account's
    own part.  The copy is stored once for each state of the inputs.
    """
    chosen = _Chosen(spark, data_dir, Selection(user_id=user_id))
    events = chosen.tables.events_by_account.where(F.col("user_id") == user_id)
    profile = J.account_profile(chosen.accounts(), chosen.tables.master.select(*HEALTH_COLUMNS), events)
    return J.case_files(profile, events, n)


def event_browser(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = EVERYTHING,
    where: Column | None = None,
    order: Sequence[Column] | None = None,
    page: int = 1,
    size: int = 50,
) -> DataFrame:
    """One page of the event browser over events of known accounts, newest first unless ``order`` says otherwise."""
    return B.browse_events(_Chosen(spark, data_dir, selection).known(), where, order, page, size)


def event_calendar(spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Events of known accounts with their UTC date, hour and weekday name."""
    return J.event_calendar(_Chosen(spark, data_dir, selection).known())
