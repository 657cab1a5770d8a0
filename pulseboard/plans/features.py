"""Jobs: per-account feature tables and the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.operators import features as U
from pulseboard.plans.tables import Tables


def master_table(spark: SparkSession, data_dir: str, profile: str = "documented") -> DataFrame:
    """One wide row per account with all features, component scores, health and renewal risk."""
    t = Tables(spark, data_dir, profile=profile)
    return t.master.drop("adopted_items")


def activity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.activity_metrics(Tables(spark, data_dir).events)


def login_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.login_metrics(Tables(spark, data_dir).events_where(F.col("event_type") == C.LOGIN))


def core_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.core_action_counts(Tables(spark, data_dir).events_where(F.col("event_type").isin(*C.CORE_ACTIONS)))


def feature_training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    named = F.col("event_type").isin(C.FEATURE_ADOPTED, C.TRAINING_ATTENDED)
    return U.feature_training_metrics(Tables(spark, data_dir).events_where(named))


def adoption_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return U.adoption_breadth(t.accounts, t.events)


def event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).event_profile


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return U.activity_trend(t.accounts, t.events)
