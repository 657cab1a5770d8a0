"""Session helpers: time zone, shared work folders and a local session builder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Dates and hours of events are UTC calendar values; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


TASK_INPUT_SETTINGS = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def shuffle_tasks(spark: SparkSession) -> int:
    """The number of parts into which a shuffle is cut before small ones are put together."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(INITIAL_PARTITIONS, None) or 0))


def limit_task_input(spark: SparkSession, *paths: str) -> None:
    """Let a task read 16 MB of files or shuffled rows, unless the session sets other sizes.

    Event rows take about twenty times their compressed size once they are grouped, so this keeps a task's memory to a
    few hundred MB.  Shuffled rows are at most about twice as large as the files at ``paths`` that they come from, so
    shuffles are cut into at least one part for each 8 MB of these; Spark puts small parts together again.
    """
    for size in TASK_INPUT_SETTINGS:
        if not spark.conf.get(size, None):
            spark.conf.set(size, "16m")
    parts = sum(stored_size(spark, path) for path in paths) // (8 << 20)
    if parts > shuffle_tasks(spark):
        spark.conf.set(INITIAL_PARTITIONS, str(parts))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that store tables, models, stream checkpoints or cut lineage write
    below it.  On a cluster it must be set to storage every executor can
    reach.  Only a local-mode session without the setting gets a fresh
    temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a shared folder for stored outputs "
                "(spark.checkpoint.dir or SparkContext.setCheckpointDir)"
            )
        root = tempfile.mkdtemp(prefix="pulseboard-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame, name: str = "stored", **options: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint folder and continue from it.

    Used for intermediate tables read by several branches of one plan (the
    master table feeds both scores and their global maxima), so the event log
    is scanned once.  Lineage is cut, so a lost executor re-reads the stored
    table instead of recomputing from the raw log, and later readers get
    column pruning on the stored columns.  ``options`` go to the Parquet writer.
    """
    return store_and_read(df, name, **options)[0]


def store_and_read(df: DataFrame, name: str = "stored", **options: str) -> tuple[DataFrame, str]:
    """:func:`materialize`, also returning the new folder so its maker can remove it when done."""
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/{uuid.uuid4().hex}"
    df.write.options(**options).mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def remove_stored(spark: SparkSession, path: str) -> None:
    """Delete a folder written by :func:`store_and_read` in this run (through Hadoop, so shared storage works)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stored_size(spark: SparkSession, path: str) -> int:
    """Bytes of the files below ``path``, 0 if there are none."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0


def stored_version(spark: SparkSession, path: str) -> tuple:
    """Size, number of files and latest change below ``path``, which differ once its data change."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    total = fs.getContentSummary(hpath)
    latest = max((s.getModificationTime() for s in fs.listStatus(hpath)), default=0)
    return total.getLength(), total.getFileCount(), latest


def work_dir(spark: SparkSession, name: str, key: str | None = None) -> str:
    """A stable folder for one job's outputs below :func:`checkpoint_root`.

    ``key`` (typically the input location) separates the outputs of different
    inputs, so a rerun over the same input finds its earlier outputs.
    """
    suffix = "" if key is None else "-" + hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/pulseboard/{name}{suffix}"


def local_session(app_name: str = "pulseboard", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
