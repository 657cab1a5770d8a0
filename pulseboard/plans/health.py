"""Jobs: health components, scores and health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import health as H
from pulseboard.operators.features import account_features
from pulseboard.operators.master import account_scores, max_arr
from pulseboard.plans.tables import Tables


def usage_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.component_table(Tables(spark, data_dir).master, "usage")


def business_value_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.component_table(account_scores(Tables(spark, data_dir).accounts), "business_value")


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.component_table(account_scores(Tables(spark, data_dir).accounts), "sentiment")


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.component_table(Tables(spark, data_dir).master, "engagement")


def health_scores(spark: SparkSession, data_dir: str, profile: str = "documented") -> DataFrame:
    return Tables(spark, data_dir, profile=profile).master.select(*H.HEALTH_COLUMNS)


def health_scores_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health scores with the interactive application's formulas (``dashboard`` profile)."""
    return health_scores(spark, data_dir, "dashboard")


def health_scores_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health scores with the warehouse's formulas, to compare with its view account by account."""
    t = Tables(spark, data_dir)
    features = account_features(t.accounts, t.feature_events, t.as_of, "warehouse", zero_fill_accounts=False)
    return H.warehouse_health(features, max_arr(t.accounts))


def health_kpis(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return H.health_kpis(Tables(spark, data_dir).selected(status))


def health_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.health_distribution(Tables(spark, data_dir).master)


def health_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return H.health_histogram(Tables(spark, data_dir).master, bins)


def health_component_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.health_component_means(Tables(spark, data_dir).master)


def renewal_band_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.renewal_band_grid(Tables(spark, data_dir).master)


def top_red_accounts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return H.top_red_accounts(Tables(spark, data_dir).master, n)


def top_detractors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return H.top_detractors(Tables(spark, data_dir).master, n)


def top_at_risk_accounts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return H.top_at_risk_accounts(Tables(spark, data_dir).master, n)


def renewal_priority(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return H.renewal_priority(Tables(spark, data_dir).master, n)


def renewal_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.renewal_exposure(Tables(spark, data_dir).master)
