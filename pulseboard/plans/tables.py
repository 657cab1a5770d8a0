"""Lazily built inputs shared by the jobs of one run.

A :class:`Tables` object reads a data folder holding ``accounts.parquet`` and
``product_events.parquet`` and exposes the de-duplicated inputs and the derived
tables (master, rule-scored master, event profile, segments) as lazy
DataFrames.  Nothing is computed until an action runs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from pulseboard import config as C
from pulseboard.operators.churn import churn_rule_scores
from pulseboard.operators.features import event_profile, idle_days
from pulseboard.operators.history import daily_activity
from pulseboard.operators.master import master_table
from pulseboard.operators.segments import segmented_accounts
from pulseboard.operators.features import feature_event_rows
from pulseboard.session import limit_task_input, materialize, stored_version, work_dir
from pulseboard.sources.inputs import (
    ACCOUNTS_TABLE,
    EVENTS_TABLE,
    distinct_events,
    known_account_events,
    read_accounts,
    read_events,
    read_raw_events,
    table_path,
)
from pulseboard.sources.io import publish, read_snapshot


class Tables:
    """Inputs and derived tables of one data folder.

    The stored master table is shared by all :class:`Tables` of the same
    session, folder, snapshot day and profile, so a run of several reports
    builds it once.  Once an input file changes, the next :class:`Tables`
    builds it anew.
    """

    _stored_masters: dict = {}
    _stored_days: dict = {}

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: dt.date = C.AS_OF_DATE,
        profile: str = "documented",
    ):
        limit_task_input(spark, table_path(data_dir, EVENTS_TABLE))
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.profile = profile

    @cached_property
    def accounts(self) -> DataFrame:
        """One row per account, fields as stored."""
        return read_accounts(self.spark, self.data_dir)

    @cached_property
    def events(self) -> DataFrame:
        """One row per event, all accounts."""
        return read_events(self.spark, self.data_dir)

    def events_where(self, condition: Column) -> DataFrame:
        """One row per event that meets ``condition``, all accounts.

        Copies of an event meet it together, so it applies before the
        de-duplication and reaches the scan.
        """
        return distinct_events(self.event_log.where(condition))

    @cached_property
    def event_log(self) -> DataFrame:
        """The event log as stored, redeliveries included.

        For results that a repeated copy of an event cannot change (distinct
        pairs, minima, maxima, approximate distinct counts): they skip the
        event-level de-duplication shuffle and read only the columns they use.
        """
        return read_raw_events(self.spark, self.data_dir)

    @cached_property
    def known_events(self) -> DataFrame:
        """One row per event of an account present in the account table."""
        return known_account_events(self.events, self.accounts)

    def input_version(self) -> tuple:
        """Differs once the files of either input change."""
        return tuple(stored_version(self.spark, table_path(self.data_dir, name)) for name in (ACCOUNTS_TABLE, EVENTS_TABLE))

    def _master_key(self) -> tuple:
        folder = self.data_dir.rstrip("/")
        return (self.spark.sparkContext.applicationId, folder, self.input_version(), self.as_of, str(self.profile))

    @cached_property
    def master(self) -> DataFrame:
        """The master table, stored once in the checkpoint folder and read from there."""
        key = self._master_key()
        stored = Tables._stored_masters.get(key)
        if stored is None:
            stored = materialize(
                master_table(self.accounts, self.feature_events, self.as_of, self.profile), "master"
            )
            Tables._stored_masters[key] = stored
        return stored

    @cached_property
    def daily(self) -> DataFrame:
        """Activity per account and day, stored once like the master table."""
        key = self._master_key()[:3]
        if key not in Tables._stored_days:
            Tables._stored_days[key] = materialize(daily_activity(self.feature_events), "account-days")
        return Tables._stored_days[key]

    @cached_property
    def events_by_account(self) -> DataFrame:
        """One row per event, stored in the order of accounts, so that a filter on ``user_id`` skips most files.

        Ranges are cut by account and time, so the events of a very busy account spread over several files.
        """
        folder = work_dir(self.spark, "events-by-account", key=f"{self.data_dir} {self.input_version()}")
        try:
            return read_snapshot(self.spark, folder)
        except FileNotFoundError:
            ordered = self.events.repartitionByRange("user_id", "event_ts").sortWithinPartitions("user_id", "event_ts")
            return publish(ordered, folder)

    @classmethod
    def forget_stored(cls) -> None:
        """Drop the shared references to stored master and daily tables."""
        cls._stored_masters.clear()
        cls._stored_days.clear()

    @cached_property
    def feature_events(self) -> DataFrame:
        """One row per event with only the payloads the features read.

        Payload text is kept for feature and training events only and numbers
        for logins and payments, before de-duplication, so long free-text
        payloads are not shuffled.  Copies stay identical, so de-duplicating
        after the projection is exact.
        """
        return feature_event_rows(read_raw_events(self.spark, self.data_dir))

    @cached_property
    def scored(self) -> DataFrame:
        """The master table with the rule-based churn probability and tier."""
        return churn_rule_scores(self.master, self.profile)

    @cached_property
    def event_profile(self) -> DataFrame:
        return event_profile(self.accounts, self.events, self.as_of)

    @cached_property
    def segments(self) -> DataFrame:
        return segmented_accounts(self.accounts, self.event_profile)

    @cached_property
    def idle(self) -> DataFrame:
        """Accounts as stored with ``idle_days`` (999 without events)."""
        return idle_days(self.accounts, self.event_log, self.as_of)

    def selected(self, status: str = "all") -> DataFrame:
        """Master rows of ``all``, ``active`` (is_active = 1) or ``inactive`` (0 or null) accounts."""
        from pulseboard.operators.health import filter_status

        return filter_status(self.master, status)

    def selected_events(self, condition: Column, status: str = "all") -> DataFrame:
        """Events that meet ``condition`` of the selected accounts (semi join)."""
        chosen = self.accounts if status == "all" else self.selected(status)
        return known_account_events(self.events_where(condition), chosen)
