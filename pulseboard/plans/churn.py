"""Jobs: rule-based churn risk and churn reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import churn as CH
from pulseboard.plans.tables import Tables


def churn_rule_scores(spark: SparkSession, data_dir: str, profile: str = "documented") -> DataFrame:
    return Tables(spark, data_dir, profile=profile).scored.select("user_id", "churn_probability", "churn_risk_tier")


def churn_rule_scores_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule churn with the interactive application's formulas (``dashboard`` profile)."""
    return churn_rule_scores(spark, data_dir, "dashboard")


def churn_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.churn_risk_summary(Tables(spark, data_dir).scored)


def churn_threshold_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.churn_threshold_tiers(Tables(spark, data_dir).master)


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return CH.churn_labels(t.accounts, t.event_log)


def top_churn_risk_accounts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return CH.top_churn_risk_accounts(Tables(spark, data_dir).scored, n)


def churn_lifetime_value(spark: SparkSession, data_dir: str, years: float = 3.0) -> DataFrame:
    return CH.lifetime_value(Tables(spark, data_dir).scored, years)


def churn_risk_by_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.churn_risk_by_health(Tables(spark, data_dir).scored)


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.churn_drivers(Tables(spark, data_dir).master)
