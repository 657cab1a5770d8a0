"""Typed ingest of account and event CSV drops, with a quarantine of bad lines.

A drop is a set of header CSV files whose fields are text exactly as in the
file.  :func:`read_csv_drop` reads such files by header and recovers each
record's ``file_name`` and 1-based ``line_no`` (the header is line 1) without
funnelling a file through one task: rows are numbered inside each file split,
and split offsets come from a small table with one row per split.

:func:`type_accounts` and :func:`type_events` turn a drop (from files or from a
table holding the same text columns plus ``file_name`` and ``line_no``) into
typed tables.  Lines whose key or required date is unusable are quarantined
with a reason; optional fields that do not parse become null and never reject
a line.  Repeated deliveries of a key keep the line with the greatest
``(file_name, line_no)``, chosen by an aggregate with a map-side partial phase.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.session import ensure_utc, materialize

ACCOUNT_FIELDS = (
    "user_id",
    "signup_date",
    "plan_type",
    "portfolio_size",
    "annual_revenue",
    "is_active",
    "nps_score",
    "support_tickets_last_90d",
    "success_manager_assigned",
    "csm_id",
    "renewal_due_date",
)

EVENT_FIELDS = ("event_id", "user_id", "event_ts", "event_type", "event_value_num", "event_value_txt")

# Accepted date layouts, tried in order: day-first, ISO, then month-first.
DATE_FORMATS = ("d/M/yyyy", "yyyy-MM-dd", "M/d/yyyy")

# Accepted timestamp layouts, tried in order (one-digit day, month and hour allowed).
TIMESTAMP_FORMATS = ("d/M/yyyy H:mm:ss", "d/M/yyyy H:mm", "yyyy-M-d H:mm:ss")

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
KEY_PATTERN = r"^[0-9]+$"


def read_csv_drop(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read header CSV files, all fields as text, with file name and line number.

    Each file's own header says where its columns are, however many it has; a column that it lacks is null.  Lines
    are numbered inside each file split; a stored table with one row per split (its file, start offset, line count
    and first line) gives the offsets and the headers, so line numbers are exact and no window spans a whole file.
    Files are told apart by their full path.  Records are assumed not to contain line breaks inside quoted fields.
    """
    ensure_utc(spark)
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    per_split = lines.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"), F.min_by("value", "_rid").alias("_top")
    )
    splits = materialize(per_split, "csv-splits")
    of_file = Window.partitionBy("_path").orderBy("_block")
    offsets = splits.select(
        "_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(of_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.first("_top").over(of_file).alias("_header"),
    )
    # A header has at most one column more than it has commas.
    width = 1 + (offsets.agg(F.max(F.length(F.regexp_replace("_header", "[^,]", "")))).first()[0] or 0)
    schema = ", ".join(f"_c{i} string" for i in range(width))

    def cells(line: str) -> Column:
        parsed = F.from_csv(line, schema)
        return F.array(*[parsed[f"_c{i}"] for i in range(width)])

    offsets = offsets.withColumn("_header", F.transform(cells("_header"), lambda name: F.lower(F.trim(name))))
    line_no = (F.col("_off") + F.col("_rid") - F.col("_first") + F.lit(1)).cast("int")
    rows = lines.join(offsets, ["_path", "_block"]).withColumn("line_no", line_no)
    rows = rows.where((F.col("line_no") > 1) & (F.trim("value") != "")).withColumn("_cells", cells("value"))
    found = [F.get("_cells", F.array_position("_header", F.lit(f)).cast("int") - 1).alias(f) for f in fields]
    return rows.select(*found, "file_name", "line_no")


def _blank_to_null(c: str) -> Column:
    return F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c))


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """First format that parses the whole (trimmed) text; impossible dates give null."""
    t = F.trim(text)
    return F.coalesce(*[F.to_date(F.try_to_timestamp(t, F.lit(f))) for f in formats])


def parse_timestamp(text: Column, formats: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    t = F.trim(text)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in formats])


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_key(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(KEY_PATTERN), t.try_cast("bigint"))


def parse_flag(text: Column) -> Column:
    t = F.lower(F.trim(text))
    return F.when(t.isin("1", "true"), F.lit(1)).when(t.isin("0", "false"), F.lit(0))


def _latest_per_key(typed: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: the line with the greatest (file_name, line_no)."""
    order = F.struct("file_name", "line_no")
    best = typed.groupBy(key).agg(F.max_by(F.struct(*columns), order).alias("_r"))
    return best.select(key, *[F.col("_r")[c].alias(c) for c in columns])


def type_accounts(drop: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed accounts, quarantine) from an account drop of text fields."""
    d = drop.withColumns({c: _blank_to_null(c) for c in ACCOUNT_FIELDS})
    nps = parse_int(F.col("nps_score"))
    typed = d.select(
        "file_name",
        "line_no",
        parse_key(F.col("user_id")).alias("user_id"),
        parse_date(F.col("signup_date")).alias("signup_date"),
        F.col("plan_type"),
        parse_int(F.col("portfolio_size")).alias("portfolio_size"),
        parse_double(F.col("annual_revenue")).alias("annual_revenue"),
        parse_flag(F.col("is_active")).alias("is_active"),
        F.when(nps.between(-100, 100), nps).alias("nps_score"),
        parse_int(F.col("support_tickets_last_90d")).alias("support_tickets_last_90d"),
        parse_int(F.col("success_manager_assigned")).alias("success_manager_assigned"),
        F.col("csm_id"),
        parse_date(F.col("renewal_due_date")).alias("renewal_due_date"),
    )
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("invalid user_id"))
        .when(F.col("signup_date").isNull(), F.lit("invalid signup_date"))
    )
    flagged = typed.withColumn("reason", reason)
    quarantine = flagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    valid = flagged.where(F.col("reason").isNull()).drop("reason")
    accounts = _latest_per_key(valid, "user_id", [c for c in ACCOUNT_FIELDS if c != "user_id"])
    return accounts.select(*ACCOUNT_FIELDS), quarantine


def type_events(drop: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed events, quarantine) from an event drop of text fields."""
    d = drop.withColumns({c: _blank_to_null(c) for c in EVENT_FIELDS})
    typed = d.select(
        "file_name",
        "line_no",
        parse_key(F.col("event_id")).alias("event_id"),
        parse_key(F.col("user_id")).alias("user_id"),
        parse_timestamp(F.col("event_ts")).alias("event_ts"),
        F.col("event_type"),
        parse_double(F.col("event_value_num")).alias("event_value_num"),
        F.col("event_value_txt"),
    )
    reason = (
        F.when(F.col("event_id").isNull(), F.lit("invalid event_id"))
        .when(F.col("user_id").isNull(), F.lit("invalid user_id"))
        .when(F.col("event_ts").isNull(), F.lit("invalid event_ts"))
    )
    flagged = typed.withColumn("reason", reason)
    quarantine = flagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    valid = flagged.where(F.col("reason").isNull()).drop("reason")
    events = _latest_per_key(valid, "event_id", [c for c in EVENT_FIELDS if c != "event_id"])
    return events.select(*EVENT_FIELDS), quarantine


def write_ingest(typed: DataFrame, quarantine: DataFrame, out_dir: str, partition_by: Sequence[str] = ()) -> dict:
    """Write the typed table and the quarantine as Parquet; return paths and the reject count."""
    writer = typed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{out_dir}/table")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    spark = typed.sparkSession
    rejected = spark.read.parquet(f"{out_dir}/quarantine").count()
    return {"table": f"{out_dir}/table", "quarantine": f"{out_dir}/quarantine", "rejected": rejected}
