"""Jobs: customer segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import segments as G
from pulseboard.plans.tables import Tables


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.account_segments(Tables(spark, data_dir).segments)


def segment_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.segment_distributions(Tables(spark, data_dir).segments)


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.segment_sizes(Tables(spark, data_dir).segments)


def segment_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.segment_statistics(Tables(spark, data_dir).segments)


def engagement_level_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.engagement_level_stats(Tables(spark, data_dir).segments)


def segment_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.segment_paths(Tables(spark, data_dir).segments)


def top_segment_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.top_segment_paths(segment_paths(spark, data_dir))


def inactive_path_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.inactive_path_summary(segment_paths(spark, data_dir))


def segment_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.segment_flow_edges(Tables(spark, data_dir).segments)


def support_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.support_flow_edges(Tables(spark, data_dir).segments)


def support_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.support_load(Tables(spark, data_dir).segments)


def event_type_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.event_type_reach(Tables(spark, data_dir).segments)


def diversity_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.diversity_flow_edges(Tables(spark, data_dir).segments)


def diversity_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.diversity_impact(Tables(spark, data_dir).segments)


def diversity_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.diversity_lift(diversity_impact(spark, data_dir))
