"""Jobs: cohort and revenue retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import retention as R
from pulseboard.plans.tables import Tables
from pulseboard.session import work_dir
from pulseboard.sources.io import publish, read_snapshot


def _cohort_dir(spark: SparkSession, data_dir: str) -> str:
    return work_dir(spark, "cohorts", key=data_dir)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort table and store it; the cohort reports read the stored table."""
    t = Tables(spark, data_dir)
    # distinct (account, month) pairs absorb redelivered events, so the raw log is read
    return publish(R.cohort_retention(t.accounts, t.event_log), _cohort_dir(spark, data_dir))


def stored_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored cohort table of ``data_dir``."""
    return read_snapshot(spark, _cohort_dir(spark, data_dir))


def cohort_retention_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cohort_retention_first_year(cohort_retention(spark, data_dir))


def latest_cohort_matrix(spark: SparkSession, data_dir: str, last: int = 12) -> DataFrame:
    return R.latest_cohort_matrix(cohort_retention(spark, data_dir), last)


def retention_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.retention_kpis(t.scored, t.as_of)


def churn_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.churn_by_plan(Tables(spark, data_dir).accounts)


def account_age_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return R.account_age_histogram(Tables(spark, data_dir).accounts, bins)


def revenue_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_retention_by_cohort(Tables(spark, data_dir).accounts)


def revenue_retention_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_retention_overall(Tables(spark, data_dir).accounts)


def revenue_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_retention_monthly(Tables(spark, data_dir).accounts)


def revenue_retention_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_retention_by_plan(Tables(spark, data_dir).accounts)
