"""Warehouse loads, ad-hoc SQL, CSV exports and stored snapshots."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.sources.csv_ingest import ACCOUNT_FIELDS, EVENT_FIELDS, read_csv_drop, type_accounts, type_events
from pulseboard.sources.inputs import distinct_accounts, distinct_events, read_table


# --- warehouse --------------------------------------------------------------------


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def read_warehouse_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Full scan of one warehouse table over JDBC, with lower-cased column names.

    With ``partition_column`` the scan is split into ``num_partitions`` range
    reads between the column's minimum and maximum, which are asked from the
    warehouse first, so no single connection streams the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
        b = (
            spark.read.format("jdbc")
            .option("url", url)
            .option("dbtable", bounds_query)
            .options(**(options or {}))
            .load()
            .collect()[0]
        )
        if b[0] is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(b[0]))
                .option("upperBound", str(int(b[1]) + 1))
                .option("numPartitions", str(num_partitions))
            )
    return lower_case_columns(reader.load())


def load_inputs(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse: Mapping[str, object] | None = None,
    fallback_to_files: bool = False,
    file_format: str = "parquet",
) -> tuple[DataFrame, DataFrame, str]:
    """(accounts, events, source), de-duplicated, from a warehouse or from a folder of files.

    The folder holds ``accounts`` and ``product_events`` as Parquet, or as CSV with
    headers (``file_format="csv"``), each a file or a folder of files; unusable
    CSV lines are left out (:mod:`pulseboard.sources.csv_ingest` lists them).

    ``warehouse`` holds ``url``, ``accounts_table``, ``events_table`` and
    optional ``options``.  When the warehouse cannot be read and
    ``fallback_to_files`` is set, the folder ``data_dir`` is used
    instead; the fallback is never silent otherwise.
    """
    if warehouse:
        try:
            opts = dict(warehouse.get("options") or {})
            accounts = read_warehouse_table(spark, warehouse["url"], warehouse["accounts_table"], opts, "user_id")
            events = read_warehouse_table(spark, warehouse["url"], warehouse["events_table"], opts, "event_id")
            return distinct_accounts(accounts), distinct_events(events), "warehouse"
        except Exception:
            if not (fallback_to_files and data_dir):
                raise
    if not data_dir:
        raise ValueError("no warehouse and no data folder given")
    if file_format == "csv":
        folder = data_dir.rstrip("/")
        accounts, _ = type_accounts(read_csv_drop(spark, f"{folder}/accounts.csv", ACCOUNT_FIELDS))
        events, _ = type_events(read_csv_drop(spark, f"{folder}/product_events.csv", EVENT_FIELDS))
        return accounts, events, "files"
    accounts = lower_case_columns(read_table(spark, data_dir, "accounts"))
    events = lower_case_columns(read_table(spark, data_dir, "product_events"))
    return distinct_accounts(accounts), distinct_events(events), "files"


# --- ad-hoc SQL ---------------------------------------------------------------------


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a temporary view under its keyword name and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


# --- exports ------------------------------------------------------------------------


def display_header(name: str) -> str:
    """``event_value_num`` -> ``Event Value Num``."""
    return " ".join(w[:1].upper() + w[1:] for w in name.split("_"))


def export_csv(df: DataFrame, path: str, display_headers: bool = True) -> str:
    """Write ``df`` as header CSV files (nulls as empty fields), keeping its row order and all spaces in values."""
    out = df.toDF(*[display_header(c) for c in df.columns]) if display_headers else df
    out.write.mode("overwrite").options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return path


# --- snapshots ----------------------------------------------------------------------

MANIFESTS = "manifests"


def _latest_manifest(spark: SparkSession, dataset_dir: str) -> dict | None:
    try:
        rows = spark.read.option("recursiveFileLookup", "true").json(f"{dataset_dir}/{MANIFESTS}").orderBy(F.col("finished_at").desc()).limit(1).collect()
    except AnalysisException:
        return None
    return rows[0].asDict() if rows else None


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file through Hadoop, so it lands on the cluster's shared storage.

    The text goes to a hidden name first (Spark readers skip names starting
    with ``_``) and is renamed into place, so readers never see a partial file.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    hidden = jvm.org.apache.hadoop.fs.Path(target.getParent(), "_" + target.getName())
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hidden, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(hidden, target):
        raise OSError(f"could not publish {path}")


def write_snapshot(df: DataFrame, dataset_dir: str, run_id: str, partition_by: tuple = (), count_rows: bool = True) -> dict:
    """Write one dataset version and then publish it with a manifest.

    The data goes to a fresh version folder; only after it is complete is a
    manifest (version path, row count, finish time) added.  Readers follow the
    newest manifest, so a run stopped part way leaves the previous complete
    version readable, and a rerun writes a new version instead of appending.
    Without ``count_rows`` the manifest's row count is null and no counting
    job runs.
    """
    spark = df.sparkSession
    version_dir = f"{dataset_dir}/v={run_id}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_dir)
    rows = spark.read.parquet(version_dir).count() if count_rows else None
    manifest = {
        "path": version_dir,
        "row_count": rows,
        "finished_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "run_id": run_id,
    }
    stamp = manifest["finished_at"].replace(":", "")
    write_small_file(spark, f"{dataset_dir}/{MANIFESTS}/{stamp}-{run_id}.json", json.dumps(manifest) + "\n")
    return manifest


def read_snapshot(spark: SparkSession, dataset_dir: str) -> DataFrame:
    m = _latest_manifest(spark, dataset_dir)
    if m is None:
        raise FileNotFoundError(f"no complete snapshot in {dataset_dir}")
    return spark.read.parquet(m["path"])


def publish(df: DataFrame, dataset_dir: str, partition_by: tuple = ()) -> DataFrame:
    """Store ``df`` as a new complete version of ``dataset_dir`` and read it back from there.

    Later readers get the stored rows with :func:`read_snapshot` without
    recomputing them.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)  # few files in each folder, large folders split
    manifest = write_snapshot(df, dataset_dir, uuid.uuid4().hex[:12], partition_by, count_rows=False)
    return df.sparkSession.read.parquet(manifest["path"])


def refresh_snapshots(
    spark: SparkSession,
    builders: Mapping[str, tuple[Callable[[], DataFrame], tuple]],
    out_dir: str,
    max_age_hours: float = 24.0,
    force: bool = False,
) -> DataFrame:
    """Rebuild each dataset whose newest manifest is missing or older than ``max_age_hours``.

    ``builders`` maps a dataset name to (a function building its DataFrame,
    partition columns).  Returns one row per dataset: name and row count of
    its current version.
    """
    run_id = uuid.uuid4().hex[:12]
    now = dt.datetime.now(dt.timezone.utc)
    results = []
    for name, (build, partition_by) in builders.items():
        dataset_dir = f"{out_dir}/{name}"
        current = None if force else _latest_manifest(spark, dataset_dir)
        fresh = current is not None and now - dt.datetime.fromisoformat(current["finished_at"]) < dt.timedelta(
            hours=max_age_hours
        )
        if not fresh:
            current = write_snapshot(build(), dataset_dir, run_id, partition_by)
        results.append((name, int(current["row_count"])))
    return spark.createDataFrame(results, "dataset string, row_count bigint")

