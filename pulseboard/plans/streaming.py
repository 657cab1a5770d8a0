"""Jobs: streaming ingest and streaming aggregates over the product event log.

Each job runs its streams until all available input is processed
(``availableNow``) and returns the stored result.  Checkpoints and tables live
below ``spark.checkpoint.dir``, keyed by the input folder, so running a job
again resumes from its checkpoint and gives the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.session import ensure_utc, is_folder, limit_task_input, work_dir
from pulseboard.sources.inputs import EVENTS_TABLE, table_path
from pulseboard.streaming import events as S


def _paths(spark: SparkSession, data_dir: str) -> dict:
    base = work_dir(spark, "event_batches", key=data_dir)
    table = table_path(data_dir, EVENTS_TABLE)
    limit_task_input(spark, table)
    folder = is_folder(spark, table)
    return {
        "source": table if folder else data_dir.rstrip("/"),
        "glob": "*.parquet" if folder else f"{EVENTS_TABLE}.parquet",
        "table": f"{base}/events",
        "daily": f"{base}/daily_counts",
        "accounts": f"{base}/account_activity",
        "ckpt": f"{base}/_checkpoints",
    }


def _ingest(spark: SparkSession, p: dict) -> None:
    ensure_utc(spark)
    q = S.start_event_ingest(spark, p["source"], p["table"], f"{p['ckpt']}/ingest", file_glob=p["glob"])
    q.awaitTermination()


def event_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into the de-duplicated event table; return that table."""
    p = _paths(spark, data_dir)
    _ingest(spark, p)
    return S.ingested_events(spark, p["table"])


def event_stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming events per (event day, type) over the de-duplicated event table."""
    p = _paths(spark, data_dir)
    _ingest(spark, p)
    S.start_daily_counts(spark, p["table"], p["daily"], f"{p['ckpt']}/daily_counts").awaitTermination()
    return S.latest_batch(spark, p["daily"])


def event_stream_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming per-account running totals over the de-duplicated event table."""
    p = _paths(spark, data_dir)
    _ingest(spark, p)
    S.start_account_activity(spark, p["table"], p["accounts"], f"{p['ckpt']}/account_activity").awaitTermination()
    return S.current_account_activity(spark, p["accounts"])
