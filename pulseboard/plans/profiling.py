"""Jobs: profiling, data quality and per-account labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from pulseboard.operators import browse as B
from pulseboard.operators import profiling as P
from pulseboard.operators.features import activity_metrics
from pulseboard.plans.tables import Tables
from pulseboard.sources.inputs import ACCOUNTS_TABLE, EVENTS_TABLE, read_table


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.dataset_overview(t.accounts, t.events)


def null_profile(spark: SparkSession, data_dir: str, table: str = ACCOUNTS_TABLE) -> DataFrame:
    """Null counts of a table as stored (repeated rows included)."""
    if table not in (ACCOUNTS_TABLE, EVENTS_TABLE):
        raise ValueError(f"table must be {ACCOUNTS_TABLE} or {EVENTS_TABLE}")
    return P.null_profile(read_table(spark, data_dir, table), table)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(Tables(spark, data_dir).accounts)


def portfolio_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.portfolio_quality(Tables(spark, data_dir).accounts)


def portfolio_arr_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation(Tables(spark, data_dir).accounts, "portfolio_size", "annual_revenue")


def metric_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.metric_validation(t.scored, activity_metrics(t.events), t.accounts)


def metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.metric_percentiles(Tables(spark, data_dir).master)


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_metric_percentiles(Tables(spark, data_dir).master)


def renewal_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.renewal_proximity(Tables(spark, data_dir).accounts)


def usage_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.usage_intensity(Tables(spark, data_dir).master)


def recency_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.recency_status(Tables(spark, data_dir).idle)


def training_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.training_impact(Tables(spark, data_dir).master)


def account_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.account_tenure(Tables(spark, data_dir).accounts)


def account_browser(
    spark: SparkSession,
    data_dir: str,
    where: Column | None = None,
    order: Sequence[Column] | None = None,
    page: int = 1,
    size: int = 50,
) -> DataFrame:
    """One page of the account browser over the scored master table, by user id unless ``order`` says otherwise."""
    return B.browse_users(Tables(spark, data_dir).scored, where, order, page, size)


def metric_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-level points of the standard scatter views, stacked by view."""
    return B.standard_metric_pairs(Tables(spark, data_dir).master)
