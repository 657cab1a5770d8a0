"""Jobs: adoption and engagement (``status``: all, active or inactive accounts)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.operators import adoption as A
from pulseboard.operators import training
from pulseboard.plans.tables import Tables


def adoption_kpis(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return A.adoption_kpis(Tables(spark, data_dir).selected(status))


def breadth_distribution(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return A.breadth_distribution(Tables(spark, data_dir).selected(status))


def breadth_by_plan(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return A.breadth_by_plan(Tables(spark, data_dir).selected(status))


def breadth_by_portfolio(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return A.breadth_by_portfolio(Tables(spark, data_dir).selected(status))


def breadth_by_csm_coverage(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return A.breadth_by_csm_coverage(Tables(spark, data_dir).selected(status))


def feature_co_adoption(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return A.feature_co_adoption(Tables(spark, data_dir).selected(status))


def adoption_funnel(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return A.adoption_funnel(Tables(spark, data_dir).selected(status))


def engagement_recency(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return A.engagement_recency(Tables(spark, data_dir).selected(status))


def top_features(spark: SparkSession, data_dir: str, status: str = "all", n: int = 10) -> DataFrame:
    return A.top_features(Tables(spark, data_dir).selected_events(F.col("event_type") == C.FEATURE_ADOPTED, status), n)


def session_length_histogram(spark: SparkSession, data_dir: str, status: str = "all", bins: int = 30) -> DataFrame:
    return A.session_length_histogram(Tables(spark, data_dir).selected(status), bins)


def training_distribution(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return A.training_distribution(Tables(spark, data_dir).selected(status))


def report_type_mix(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return A.report_type_mix(Tables(spark, data_dir).selected_events(F.col("event_type") == C.REPORT_GENERATED, status))


def activity_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.activity_averages(Tables(spark, data_dir).master)


def training_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.training_engagement(Tables(spark, data_dir).master)


def feature_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.feature_depth(Tables(spark, data_dir).master)


def training_effect(spark: SparkSession, data_dir: str, span: int = 30) -> DataFrame:
    """Change of activity around the first training beside that of untrained accounts, by plan.

    Only trainings whose following ``span`` days the log covers count.
    """
    t = Tables(spark, data_dir)
    return training.training_effect(t.accounts, t.daily, t.as_of - dt.timedelta(days=span + 1), span)
