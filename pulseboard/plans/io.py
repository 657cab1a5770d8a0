"""Jobs: CSV drop ingest, exports, warehouse loads, ad-hoc SQL, SQL-file views and snapshots."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache, reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.churn import churn_labels as churn_label_table
from pulseboard.operators.churn import churn_rule_scores
from pulseboard.operators.features import account_features
from pulseboard.operators.health import add_health_scores
from pulseboard.operators.master import master_table, max_arr
from pulseboard.operators.ml import model_table
from pulseboard.operators.revenue import summary_stats
from pulseboard.operators.retention import cohort_retention
from pulseboard.plans.ml import fit_churn_model
from pulseboard.plans.tables import Tables
from pulseboard.session import materialize, work_dir
from pulseboard.sources import csv_ingest as CI
from pulseboard.sources import io as IO
from pulseboard.sources.event_cleaning import CleanLog
from pulseboard.sources.inputs import read_table

log = logging.getLogger(__name__)

ACCOUNT_UPLOAD_TABLE = "account_upload"
EVENT_UPLOAD_TABLE = "event_upload"


def _ingest_accounts(spark: SparkSession, drop: DataFrame, out_dir: str) -> DataFrame:
    typed, quarantine = CI.type_accounts(drop)
    info = CI.write_ingest(typed, quarantine, out_dir)
    log.info("account drop: %d rejected lines quarantined at %s", info["rejected"], info["quarantine"])
    return spark.read.parquet(info["table"])


def _ingest_events(spark: SparkSession, drop: DataFrame, out_dir: str) -> DataFrame:
    typed, quarantine = CI.type_events(drop)
    typed = typed.withColumn("event_month", F.date_format("event_ts", "yyyy-MM"))
    info = CI.write_ingest(typed, quarantine, out_dir, partition_by=("event_month",))
    log.info("event drop: %d rejected lines quarantined at %s", info["rejected"], info["quarantine"])
    return spark.read.parquet(info["table"]).drop("event_month")


def account_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the delivered account drop, quarantine bad lines and store the account table."""
    drop = read_table(spark, data_dir, ACCOUNT_UPLOAD_TABLE)
    return _ingest_accounts(spark, drop, work_dir(spark, "account_ingest", key=data_dir))


def event_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the delivered event drop, drop repeated deliveries and store events by month."""
    drop = read_table(spark, data_dir, EVENT_UPLOAD_TABLE)
    return _ingest_events(spark, drop, work_dir(spark, "event_ingest", key=data_dir))


def csv_source_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity, health and churn risk of every account of the CSV drops, from the two drops alone.

    Both drops are ingested first, which stores their bad lines with a reason; the scored table is stored as well.
    """
    accounts, events = account_csv_ingest(spark, data_dir), event_csv_ingest(spark, data_dir)
    scored = churn_rule_scores(materialize(master_table(accounts, events), "csv-master"))
    uploaded = accounts.select("user_id", F.col("annual_revenue").alias("_revenue"))
    table = scored.join(uploaded, "user_id").withColumn("annual_revenue", F.col("_revenue")).select(
        "user_id",
        "plan_type",
        "annual_revenue",
        "total_events",
        "days_since_last_activity",
        "health_score",
        "health_tier",
        "days_to_renewal",
        "at_renewal_risk",
        "churn_probability",
        "churn_risk_tier",
    )
    return IO.publish(table, work_dir(spark, "csv_accounts", key=data_dir))


def ingest_account_files(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """The same ingest from header CSV files (file name and line number recovered)."""
    return _ingest_accounts(spark, CI.read_csv_drop(spark, csv_path, CI.ACCOUNT_FIELDS), out_dir)


def ingest_event_files(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    return _ingest_events(spark, CI.read_csv_drop(spark, csv_path, CI.EVENT_FIELDS), out_dir)


def clean_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the months of the log that have changed, and return all events with their reject_reason."""
    t = Tables(spark, data_dir)
    store = CleanLog(spark, work_dir(spark, "clean_events", key=data_dir))
    changed = store.update(t.event_log, t.accounts)
    log.info("cleaned %d changed months below %s", len(changed), store.folder)
    return store.read()


def event_export_table(events: DataFrame) -> DataFrame:
    """Events for download: stored values, timestamp as text, newest first (ties by id)."""
    return events.orderBy(F.col("event_ts").desc(), F.col("event_id").asc()).select(
        "event_id",
        "user_id",
        F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss").alias("event_ts"),
        "event_type",
        "event_value_num",
        "event_value_txt",
    )


def event_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table as CSV with Title Case headers; return the exported rows."""
    table = event_export_table(Tables(spark, data_dir).events)
    path = IO.export_csv(table, work_dir(spark, "event_export", key=data_dir))
    log.info("events exported to %s", path)
    return table


def warehouse_settings(spark: SparkSession) -> dict | None:
    """Warehouse connection from session settings ``pulseboard.warehouse.*``, if configured."""
    url = spark.conf.get("pulseboard.warehouse.url", None)
    if not url:
        return None
    options = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(f"pulseboard.warehouse.{key}", None)
        if value:
            options[key] = value
    return {
        "url": url,
        "accounts_table": spark.conf.get("pulseboard.warehouse.accounts_table", "accounts"),
        "events_table": spark.conf.get("pulseboard.warehouse.events_table", "product_events"),
        "options": options,
    }


def warehouse_input_load(spark: SparkSession, data_dir: str, fallback_to_files: bool = False) -> DataFrame:
    """Load both inputs and report what was loaded from where.

    The source is the configured warehouse, or the files if none is configured.  A warehouse that cannot
    be read is an error unless ``fallback_to_files`` is set.
    """
    settings = warehouse_settings(spark)
    accounts, events, source = IO.load_inputs(spark, data_dir, settings, fallback_to_files)
    rows = []
    for name, df in (("accounts", accounts), ("product_events", events)):
        rows.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(source).alias("source"),
                "row_count",
                F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
            )
        )
    return rows[0].unionByName(rows[1])


DEFAULT_ADHOC_QUERY = """
SELECT a.plan_type,
       count(DISTINCT a.user_id) AS accounts,
       count(e.event_id)         AS events
FROM accounts a
LEFT JOIN product_events e ON a.user_id = e.user_id
GROUP BY a.plan_type
ORDER BY accounts DESC, a.plan_type
"""


def adhoc_sql(spark: SparkSession, data_dir: str, query: str = DEFAULT_ADHOC_QUERY) -> DataFrame:
    """Run an analyst's SQL over the views ``accounts`` and ``product_events`` (one row per key)."""
    t = Tables(spark, data_dir)
    return IO.run_sql(spark, query, accounts=t.accounts, product_events=t.events)


def _sql_file(name: str) -> str:
    return resources.files("pulseboard.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _sql_view(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """The query of the SQL file ``name`` over ``table``, which the file calls ``features``; also kept as a view."""
    view = IO.run_sql(spark, _sql_file(name), features=table)
    view.createOrReplaceTempView(name)
    return view


def user_metrics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account features under the names of the warehouse, unknown account values left null."""
    t = Tables(spark, data_dir)
    return _sql_view(spark, "user_metrics_view", account_features(t.accounts, t.events, t.as_of, "warehouse", zero_fill_accounts=False))


def health_scores_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health under the ``warehouse`` profile, best first; an account with an unknown input has no score."""
    t = Tables(spark, data_dir)
    features = account_features(t.accounts, t.events, t.as_of, "warehouse", zero_fill_accounts=False)
    return _sql_view(spark, "health_scores_view", add_health_scores(features, max_arr(t.accounts), "warehouse"))


def churn_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, component scores and churn label of accounts at least 30 days old."""
    t = Tables(spark, data_dir)
    return model_table(t.master, churn_label_table(t.accounts, t.event_log))


def _snapshot_builders(t: Tables, scored: Callable[[], DataFrame], master: Callable[[], DataFrame]) -> dict:
    """How each stored data set is built; ``scored`` gives the master table with churn probability and tier."""
    return {
        "master": (master, ()),
        "cohorts": (lambda: cohort_retention(t.accounts, t.events), ()),
        "predictions": (lambda: scored().select("user_id", "churn_probability", "churn_risk_tier"), ()),
        "events": (lambda: t.events.withColumn("event_month", F.date_format("event_ts", "yyyy-MM")), ("event_month",)),
        "users": (lambda: t.accounts, ()),
        "summary": (lambda: summary_stats(scored(), t.accounts), ()),
    }


def snapshot_refresh(spark: SparkSession, data_dir: str, force: bool = False, max_age_hours: float = 24.0) -> DataFrame:
    """Rebuild and store master, cohorts, predictions, events, users and the summary row unless still fresh.

    Returns one row per dataset with the row count of its current version.
    """
    if force:
        Tables.forget_stored()
    t = Tables(spark, data_dir)
    builders = _snapshot_builders(t, lambda: t.scored, lambda: t.master.drop("adopted_items"))
    return IO.refresh_snapshots(spark, builders, work_dir(spark, "snapshots", key=data_dir), max_age_hours, force)


def model_snapshot_refresh(
    spark: SparkSession, data_dir: str, force: bool = False, retrain: bool = False, max_age_hours: float = 24.0
) -> DataFrame:
    """:func:`snapshot_refresh` with the trained forest's churn probability and tier instead of the rules'.

    The model is trained once a calendar quarter, or with ``retrain``, which also rebuilds every data set.  Returns the
    row count of each data set and, where it holds churn tiers, its number of accounts at high risk.
    """
    if force or retrain:
        Tables.forget_stored()
    t = Tables(spark, data_dir)
    out_dir = work_dir(spark, "model_snapshots", key=data_dir)

    @cache
    def scored() -> DataFrame:
        scores = fit_churn_model(spark, data_dir, "forest", refit=retrain, same_quarter=True).scored()
        scores = scores.select("user_id", "churn_probability", "churn_risk_tier")
        return materialize(t.master.drop("adopted_items").join(scores, "user_id", "left"), "model-scores")

    counts = IO.refresh_snapshots(spark, _snapshot_builders(t, scored, scored), out_dir, max_age_hours, force or retrain)
    high = F.count_if(F.col("churn_risk_tier") == "High").alias("high_risk_users")
    stored = {name: IO.read_snapshot(spark, f"{out_dir}/{name}") for name in ("master", "predictions", "summary")}
    figures = [stored["master"].agg(high), stored["predictions"].agg(high), stored["summary"].select("high_risk_users")]
    named = [rows.select(F.lit(name).alias("dataset"), "high_risk_users") for name, rows in zip(stored, figures)]
    return counts.join(reduce(DataFrame.union, named), "dataset", "left")
