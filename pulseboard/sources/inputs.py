"""Readers of the two inputs: the account dimension and the product event log.

Both inputs may contain exact redeliveries.  Rows that share ``user_id`` in the
account table, or ``event_id`` in the event log, are copies; the readers keep one
of each with ``dropDuplicates`` on the key.  That aggregate keeps only the
columns a job reads, so the Parquet scan is pruned to them, and its partial
phase collapses a key repeated very often before the shuffle.  (A job that
reads every column, like the master table's feature rows, takes ``distinct()``
over the whole row instead: equal rows make it exact, and its hash aggregate
beats the sort-based aggregate that string buffers force on ``dropDuplicates``.)
The ingestion time is not projected, so a redelivery stamped with another
ingestion time is still a copy.  NaN in a double column reads as null: Spark
orders NaN above every number, so one NaN revenue would otherwise become the
largest ARR that every business-value score is divided by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.session import ensure_utc

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("signup_date", T.DateType(), False),
        T.StructField("plan_type", T.StringType()),
        T.StructField("portfolio_size", T.IntegerType()),
        T.StructField("annual_revenue", T.DoubleType()),
        T.StructField("is_active", T.IntegerType()),
        T.StructField("nps_score", T.IntegerType()),
        T.StructField("support_tickets_last_90d", T.IntegerType()),
        T.StructField("success_manager_assigned", T.IntegerType()),
        T.StructField("csm_id", T.StringType()),
        T.StructField("renewal_due_date", T.DateType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("event_ts", T.TimestampType(), False),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("event_value_num", T.DoubleType()),
        T.StructField("event_value_txt", T.StringType()),
    ]
)

ACCOUNT_COLUMNS = [f.name for f in ACCOUNT_SCHEMA.fields]
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

ACCOUNTS_TABLE = "accounts"
EVENTS_TABLE = "product_events"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, as stored."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}")


def nan_as_null(c: str) -> Column:
    """A double column with NaN read as null."""
    return F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)


def _typed_columns(schema: T.StructType) -> list:
    return [nan_as_null(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in schema.fields]


def distinct_accounts(raw: DataFrame) -> DataFrame:
    """One row per ``user_id``; repeated rows are copies."""
    require_columns(raw, ACCOUNT_COLUMNS, "account table")
    return raw.select(*_typed_columns(ACCOUNT_SCHEMA)).dropDuplicates(["user_id"])


def distinct_events(raw: DataFrame) -> DataFrame:
    """One row per ``event_id``; redelivered rows are copies."""
    require_columns(raw, EVENT_COLUMNS, "event table")
    return raw.select(*_typed_columns(EVENT_SCHEMA)).dropDuplicates(["event_id"])


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_accounts(read_table(spark, data_dir, ACCOUNTS_TABLE))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_events(read_table(spark, data_dir, EVENTS_TABLE))


def read_raw_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCOUNTS_TABLE)


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENTS_TABLE)


def known_account_events(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Events of accounts present in the account table (a left semi join)."""
    return events.join(accounts.select("user_id"), "user_id", "left_semi")
