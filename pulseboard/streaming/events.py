"""Structured Streaming over the product event log.

Pipeline (each stage is its own restartable query with its own checkpoint):

1. :func:`start_event_ingest` reads the raw log as a file stream and appends
   each event once to a Parquet table, partitioned by micro-batch and event
   month.  An event is new if neither its batch nor the table has its
   ``event_id``; only the months of the batch are looked through.  So no event
   comes too late, and a redelivery is recognised however late it comes.  A
   batch that was stopped part way is written anew under its number, so a restart
   from the checkpoint neither loses nor repeats an event.
2. :func:`start_daily_counts` streams that de-duplicated table and keeps
   counts per (event day, type).  A late event updates its own event day.  The
   state is one row per day and type, so the complete result is rewritten each
   micro-batch (idempotently, per batch id).
3. :func:`start_account_activity` streams the same table and keeps running
   per-account totals in update mode; each micro-batch writes the changed
   accounts under its batch id, and readers keep the newest row per account.

The streams that count read the table between runs of the ingest, not during one.

Their state (one row per day and type, or per account) lives in the RocksDB
state store unless the session names another provider: it keeps state on
executor disk instead of the JVM heap and uploads changes to the checkpoint
folder.  Spark records the provider and the number of state partitions
(``spark.sql.shuffle.partitions``) in the checkpoint at the first start, so size
the latter for the peak volume before starting a new query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseboard.session import shuffle_tasks
from pulseboard.sources.inputs import EVENT_COLUMNS

STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a provider."""
    if not spark.conf.get(STATE_STORE_PROVIDER, None):
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


RAW_EVENT_SCHEMA = (
    "event_id bigint, user_id bigint, event_ts timestamp, event_type string, "
    "event_value_num double, event_value_txt string, ingested_at timestamp"
)
TABLE_SCHEMA = RAW_EVENT_SCHEMA + ", batch bigint, event_month string"


def raw_event_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """The raw event log as a stream of newly arriving Parquet files in folder ``source``, oldest first.

    ``file_glob`` restricts the stream to matching file names in that folder.
    """
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def distinct_batch(raw: DataFrame) -> DataFrame:
    """One row per ``event_id`` of a micro-batch, with its ``event_month``.

    Copies of an event share its time, so they meet in the one shuffle that also brings the rows of a month together:
    a month is dealt to a tenth as many tasks as a shuffle has parts, each of which writes one file for it.
    """
    share = max(1, shuffle_tasks(raw.sparkSession) // 10)
    month = F.coalesce(F.date_format("event_ts", "yyyy-MM"), F.lit("unknown"))
    rows = raw.select(*EVENT_COLUMNS, "ingested_at", month.alias("event_month"), F.pmod(F.hash("event_id"), F.lit(share)).alias("_share"))
    return rows.repartition("event_month", "_share").dropDuplicates(["event_month", "_share", "event_id"]).drop("_share")


def start_event_ingest(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    def append(batch: DataFrame, batch_id: int) -> None:
        events = distinct_batch(batch)
        if batch_id > 0:
            # one value a month, so the list stays short however large the batch is
            months = [row["event_month"] for row in events.select("event_month").distinct().collect()]
            stored = batch.sparkSession.read.schema(TABLE_SCHEMA).parquet(table_dir)
            known = stored.where((F.col("batch") != batch_id) & F.col("event_month").isin(months))
            events = events.join(known.select("event_id"), "event_id", "left_anti")
        events.write.mode("overwrite").partitionBy("event_month").parquet(f"{table_dir}/batch={batch_id}")

    return (
        raw_event_stream(spark, source, max_files_per_trigger, file_glob)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )


def ingested_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The de-duplicated event table written by :func:`start_event_ingest`."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table_dir).drop("batch", "event_month")


def _table_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.readStream.schema(TABLE_SCHEMA).parquet(table_dir)


def start_daily_counts(spark: SparkSession, table_dir: str, result_dir: str, checkpoint_dir: str) -> StreamingQuery:
    use_disk_state(spark)
    counts = (
        _table_stream(spark, table_dir)
        .groupBy(F.to_date("event_ts").alias("event_date"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/batch={batch_id}")

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def latest_batch(spark: SparkSession, result_dir: str) -> DataFrame:
    """Rows of the newest complete batch written by a complete-mode query."""
    all_batches = spark.read.parquet(result_dir)
    # the batch number is a partition column, so this reads only folder names
    newest = all_batches.agg(F.max("batch")).first()[0]
    return all_batches.where(F.col("batch") == F.lit(newest)).drop("batch")


def start_account_activity(spark: SparkSession, table_dir: str, result_dir: str, checkpoint_dir: str) -> StreamingQuery:
    use_disk_state(spark)
    totals = (
        _table_stream(spark, table_dir)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(F.col("event_type") == F.lit("login")).alias("logins"),
            F.min("event_ts").alias("first_activity"),
            F.max("event_ts").alias("last_activity"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/batch={batch_id}")

    return (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def current_account_activity(spark: SparkSession, result_dir: str) -> DataFrame:
    """Newest row per account over all update batches (a grouped max, no window)."""
    changes = spark.read.parquet(result_dir)
    latest = changes.groupBy("user_id").agg(
        F.max_by(F.struct("total_events", "logins", "first_activity", "last_activity"), F.col("batch")).alias("r")
    )
    return latest.select("user_id", "r.total_events", "r.logins", "r.first_activity", "r.last_activity")
