"""The master table: one wide row per account with every feature and score."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard import config as C
from pulseboard.functions.columns import fill_zero
from pulseboard.operators.features import ACCOUNT_NUMERICS, account_features
from pulseboard.operators.health import (
    add_health_scores,
    business_columns,
    business_component,
    sentiment_columns,
    sentiment_component,
)


def max_arr(accounts: DataFrame) -> F.Column:
    """Largest ARR over all accounts, as a scalar subquery (null ARR counts as 0)."""
    return accounts.agg(F.max(F.coalesce(F.col("annual_revenue"), F.lit(0.0)))).scalar()


def master_table(
    accounts: DataFrame,
    events: DataFrame,
    as_of: dt.date = C.AS_OF_DATE,
    prof="documented",
) -> DataFrame:
    """Accounts with dates, activity, login, core-action, adoption, training and
    breadth features, the four component scores, health score, tier and renewal risk.

    ``accounts`` is one row per account and ``events`` one row per event.  The
    plan scans the event log once: one fused aggregate, one join on ``user_id``,
    then projections.  Null account numerics are 0; ``days_to_renewal`` stays
    null when the renewal date is unknown.
    """
    feats = account_features(accounts, events, as_of, prof)
    return add_health_scores(feats, max_arr(accounts), prof)


def account_scores(accounts: DataFrame) -> DataFrame:
    """Accounts with the business-value and sentiment scores, which need no events; null numerics count as 0."""
    prof = C.profile("documented")
    business = business_columns(max_arr(accounts))
    del business["payment_score"]
    m = fill_zero(accounts, ACCOUNT_NUMERICS).withColumns({**business, **sentiment_columns(prof)})
    return m.withColumns({"business_value_score": business_component(prof), "sentiment_score": sentiment_component()})
