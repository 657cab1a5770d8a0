"""Jobs: executive, revenue and NPS reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import revenue as V
from pulseboard.plans.tables import Tables
from pulseboard.session import work_dir
from pulseboard.sources.io import publish, read_snapshot


def _summary_dir(spark: SparkSession, data_dir: str) -> str:
    return work_dir(spark, "summary", key=data_dir)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline row and store it, so dashboards read it with :func:`stored_summary`."""
    t = Tables(spark, data_dir)
    return publish(V.summary_stats(t.scored, t.accounts), _summary_dir(spark, data_dir))


def stored_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored headline row of ``data_dir`` (one small Parquet read)."""
    return read_snapshot(spark, _summary_dir(spark, data_dir))


def plan_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.plan_distribution(Tables(spark, data_dir).accounts)


def arr_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.arr_by_plan(Tables(spark, data_dir).accounts)


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.revenue_at_risk(Tables(spark, data_dir).master)


def expansion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.expansion_summary(Tables(spark, data_dir).master)


def top_expansion_accounts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return V.top_expansion_accounts(Tables(spark, data_dir).master, n)


def arr_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.arr_distribution(Tables(spark, data_dir).accounts)


def revenue_per_property(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.revenue_per_property(Tables(spark, data_dir).accounts)


def recent_active_share(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    return V.recent_active_share(Tables(spark, data_dir).idle, days)


def nps_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.nps_by_plan(Tables(spark, data_dir).accounts)


def nps_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.nps_segments(Tables(spark, data_dir).accounts)


def nps_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.nps_summary(Tables(spark, data_dir).accounts)


def nps_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.nps_distribution(Tables(spark, data_dir).accounts)


def high_support_accounts(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    return V.high_support_accounts(Tables(spark, data_dir).accounts, threshold)
