"""Jobs: success-manager workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.functions.columns import fill_zero
from pulseboard.operators import workload as M
from pulseboard.operators.features import ACCOUNT_NUMERICS
from pulseboard.operators.health import filter_status
from pulseboard.plans.tables import Tables


def csm_workload(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return M.csm_workload(Tables(spark, data_dir).selected(status))


def csm_plan_mix(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return M.csm_plan_mix(Tables(spark, data_dir).selected(status))


def csm_performance(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return M.csm_performance(Tables(spark, data_dir).selected(status))


def _accounts_zero_filled(t: Tables) -> DataFrame:
    """Stored accounts with null numerics as 0 (no event features are needed)."""
    return fill_zero(t.accounts, ACCOUNT_NUMERICS)


def csm_kpis(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    return M.csm_kpis(filter_status(_accounts_zero_filled(Tables(spark, data_dir)), status))


def unassigned_high_value(spark: SparkSession, data_dir: str, median_of: str = "unassigned") -> DataFrame:
    return M.unassigned_high_value(_accounts_zero_filled(Tables(spark, data_dir)), median_of)


def csm_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.csm_roster(Tables(spark, data_dir).accounts)


def csm_efficiency(spark: SparkSession, data_dir: str, status: str = "all") -> DataFrame:
    """ARR per account and health spread per success manager."""
    return M.csm_efficiency(Tables(spark, data_dir).selected(status))
