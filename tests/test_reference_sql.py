"""Each query with reference SQL gives the same rows in Spark and in DuckDB."""

import pytest

from pulseboard.operators import features_sql, reports_sql
from pulseboard.plans import io as io_jobs
from pulseboard.sources import ingest_sql
from pulseboard.plans import adoption, churn, features, health, journeys, profiling, retention, revenue, segments, streaming, workload
from tests.helpers import assert_same_rows, duckdb_frame

JOBS = {
    "activity_metrics": features.activity_metrics,
    "login_metrics": features.login_metrics,
    "core_action_counts": features.core_action_counts,
    "feature_training_metrics": features.feature_training_metrics,
    "adoption_breadth": features.adoption_breadth,
    "health_scores": health.health_scores,
    "health_scores_warehouse": health.health_scores_warehouse,
    "training_effect": adoption.training_effect,
    "health_kpis": health.health_kpis,
    "renewal_exposure": health.renewal_exposure,
    "top_red_accounts": health.top_red_accounts,
    "top_detractors": health.top_detractors,
    "churn_rule_scores": churn.churn_rule_scores,
    "cohort_retention": retention.cohort_retention,
    "revenue_retention_by_cohort": retention.revenue_retention_by_cohort,
    "revenue_retention_by_plan": retention.revenue_retention_by_plan,
    "churn_by_plan": retention.churn_by_plan,
    "arr_by_plan": revenue.arr_by_plan,
    "arr_distribution": revenue.arr_distribution,
    "nps_segments": revenue.nps_segments,
    "nps_distribution": revenue.nps_distribution,
    "csm_roster": workload.csm_roster,
    "daily_event_volume": journeys.daily_event_volume,
    "top_event_types": journeys.top_event_types,
    "activity_by_hour": journeys.activity_by_hour,
    "activity_by_weekday": journeys.activity_by_weekday,
    "first_event_sequences": journeys.first_event_sequences,
    "lifecycle_net_growth": journeys.lifecycle_net_growth,
    "churn_labels": churn.churn_labels,
    "dataset_overview": profiling.dataset_overview,
    "portfolio_quality": profiling.portfolio_quality,
    "account_tenure": profiling.account_tenure,
    "health_distribution": health.health_distribution,
    "renewal_band_grid": health.renewal_band_grid,
    "csm_workload": workload.csm_workload,
    "expansion_summary": revenue.expansion_summary,
    "recency_status": profiling.recency_status,
    "adoption_funnel": adoption.adoption_funnel,
    "revenue_retention_monthly": retention.revenue_retention_monthly,
    "plan_distribution": revenue.plan_distribution,
    "nps_summary": revenue.nps_summary,
    "high_support_accounts": revenue.high_support_accounts,
    "renewal_proximity": profiling.renewal_proximity,
    "events_year_over_year": journeys.events_year_over_year,
    "journey_transitions": journeys.journey_transitions,
    "churn_risk_summary": churn.churn_risk_summary,
    "churn_risk_by_health": churn.churn_risk_by_health,
    "top_churn_risk_accounts": churn.top_churn_risk_accounts,
    "retention_kpis": retention.retention_kpis,
    "summary_stats": revenue.summary_stats,
    "churn_threshold_tiers": churn.churn_threshold_tiers,
    "churn_drivers": churn.churn_drivers,
    "revenue_at_risk": revenue.revenue_at_risk,
    "top_expansion_accounts": revenue.top_expansion_accounts,
    "top_at_risk_accounts": health.top_at_risk_accounts,
    "renewal_priority": health.renewal_priority,
    "health_component_means": health.health_component_means,
    "csm_performance": workload.csm_performance,
    "csm_plan_mix": workload.csm_plan_mix,
    "csm_kpis": workload.csm_kpis,
    "breadth_distribution": adoption.breadth_distribution,
    "breadth_by_plan": adoption.breadth_by_plan,
    "breadth_by_portfolio": adoption.breadth_by_portfolio,
    "breadth_by_csm_coverage": adoption.breadth_by_csm_coverage,
    "engagement_recency": adoption.engagement_recency,
    "training_engagement": adoption.training_engagement,
    "feature_depth": adoption.feature_depth,
    "activity_averages": adoption.activity_averages,
    "training_distribution": adoption.training_distribution,
    "top_features": adoption.top_features,
    "report_type_mix": adoption.report_type_mix,
    "most_active_accounts": journeys.most_active_accounts,
    "event_summary": journeys.event_summary,
    "lifecycle_markers": journeys.lifecycle_markers,
    "recent_daily_activity": journeys.recent_daily_activity,
    "recent_active_share": revenue.recent_active_share,
    "nps_by_plan": revenue.nps_by_plan,
    "adoption_kpis": adoption.adoption_kpis,
    "unassigned_high_value": workload.unassigned_high_value,
    "usage_intensity": profiling.usage_intensity,
    "account_segments": segments.account_segments,
    "segment_distributions": segments.segment_distributions,
    "segment_sizes": segments.segment_sizes,
    "segment_paths": segments.segment_paths,
    "event_type_reach": segments.event_type_reach,
    "diversity_impact": segments.diversity_impact,
    "support_load": segments.support_load,
    "usage_score": health.usage_score,
    "business_value_score": health.business_value_score,
    "sentiment_score": health.sentiment_score,
    "engagement_score": health.engagement_score,
    "activity_trend": features.activity_trend,
    "account_profile": journeys.account_profile,
    "account_timeline": journeys.account_timeline,
    "top_segment_paths": segments.top_segment_paths,
    "inactive_path_summary": segments.inactive_path_summary,
    "engagement_level_stats": segments.engagement_level_stats,
    "cohort_retention_first_year": retention.cohort_retention_first_year,
    "latest_cohort_matrix": retention.latest_cohort_matrix,
    "revenue_retention_overall": retention.revenue_retention_overall,
    "portfolio_arr_correlation": profiling.portfolio_arr_correlation,
    "health_histogram": health.health_histogram,
    "account_age_histogram": retention.account_age_histogram,
    "session_length_histogram": adoption.session_length_histogram,
    "feature_co_adoption": adoption.feature_co_adoption,
    "training_impact": profiling.training_impact,
    "segment_flow_edges": segments.segment_flow_edges,
    "support_flow_edges": segments.support_flow_edges,
    "diversity_flow_edges": segments.diversity_flow_edges,
    "diversity_lift": segments.diversity_lift,
    "segment_summary": journeys.segment_summary,
    "metric_validation": profiling.metric_validation,
    "metric_percentiles": profiling.metric_percentiles,
    "describe_numeric": profiling.describe_numeric,
    "null_profile": profiling.null_profile,
    "daily_event_digest": journeys.daily_event_digest,
    "revenue_per_property": revenue.revenue_per_property,
    "event_stream_daily_counts": streaming.event_stream_daily_counts,
    "event_stream_account_activity": streaming.event_stream_account_activity,
    "event_stream_ingest": streaming.event_stream_ingest,
    "churn_lifetime_value": churn.churn_lifetime_value,
    "account_browser": profiling.account_browser,
    "event_browser": journeys.event_browser,
    "metric_pairs": profiling.metric_pairs,
    "event_calendar": journeys.event_calendar,
    "clean_event_log": io_jobs.clean_event_log,
    "csv_source_refresh": io_jobs.csv_source_refresh,
    "account_csv_ingest": io_jobs.account_csv_ingest,
    "event_csv_ingest": io_jobs.event_csv_ingest,
    "event_profile": features.event_profile,
    "segment_statistics": segments.segment_statistics,
    "csm_efficiency": workload.csm_efficiency,
}

REFERENCE = {**features_sql.REFERENCE_SQL, **reports_sql.REFERENCE_SQL, **ingest_sql.REFERENCE_SQL}


def test_every_reference_has_a_job():
    assert set(REFERENCE) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    got = JOBS[name](spark, sf001).toPandas()
    want = duckdb_frame(REFERENCE[name], sf001)
    assert_same_rows(got, want)


@pytest.mark.parametrize(
    "name",
    ["health_scores", "health_scores_warehouse", "training_effect", "churn_rule_scores", "activity_metrics", "adoption_breadth", "cohort_retention", "summary_stats", "csm_performance", "churn_drivers", "breadth_distribution", "account_csv_ingest", "event_csv_ingest", "clean_event_log", "csv_source_refresh",
     "segment_statistics", "describe_numeric", "metric_percentiles", "revenue_per_property", "training_impact",
     "event_profile", "daily_event_digest", "csm_roster", "unassigned_high_value", "adoption_kpis"],
)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = JOBS[name](spark, odd_dir).toPandas()
    want = duckdb_frame(REFERENCE[name], odd_dir)
    assert_same_rows(got, want)
