"""Exact order statistics and percentiles without gathering a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task, so a group holding a third of all rows is held by one task.  Here equal
values are counted first (with a partial aggregate), the counted values are
dealt to ranges in the order of group and value, and a value's ranks follow
from the rows of its group in earlier ranges plus a running count inside its
own.  A large group spreads over many ranges, and any number of groups works.

The counted values are stored once, so that every reader sees the same ranges,
and removed once the answers are checkpointed.  Percentiles interpolate linearly
between neighbouring order statistics, as Spark's ``percentile`` and ``median`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.session import checkpoint_root, remove_stored, store_and_read


def _counted_values(df: DataFrame, value: str, by: Sequence[str], ranges: int | None) -> DataFrame:
    """``_g`` (the group keys), ``_v``, its row count ``_c`` and the range ``_p`` it was dealt to."""
    group = F.struct(*by) if by else F.lit(0)
    values = df.select(group.alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = values.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    dealt = counted.repartitionByRange(*([ranges] if ranges else []), "_g", "_v")
    return dealt.withColumn("_p", F.spark_partition_id())


def _ranked_values(counted: DataFrame) -> DataFrame:
    """``_g``, ``_v``, the 0-based ranks ``_from`` up to but not including ``_to`` that it holds, and the group's rows ``_n``."""
    of_group = Window.partitionBy("_g")
    earlier = of_group.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    # one row per group and range that holds some of it
    sums = counted.groupBy("_g", "_p").agg(F.sum("_c").alias("_s"))
    offsets = sums.select("_g", "_p", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_off"), F.sum("_s").over(of_group).alias("_n"))
    upto = Window.partitionBy("_g", "_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counted.withColumn("_cum", F.sum("_c").over(upto))
    to = F.col("_off") + F.col("_cum")
    return running.join(offsets, ["_g", "_p"]).select("_g", "_v", (to - F.col("_c")).alias("_from"), to.alias("_to"), "_n")


def _value_at(rank: Column) -> Column:
    return F.max(F.when((F.col("_from") <= rank) & (rank < F.col("_to")), F.col("_v")))


def _answers(df: DataFrame, value: str, by: Sequence[str], ranges: int | None, aggregates: Sequence[Column]) -> DataFrame:
    """``aggregates`` over the ranked values of each group, checkpointed."""
    spark = df.sparkSession
    checkpoint_root(spark)
    counted, stored = store_and_read(_counted_values(df, value, by, ranges), "order-statistics")
    try:
        return _ranked_values(counted).groupBy("_g").agg(*aggregates).checkpoint()
    finally:
        remove_stored(spark, stored)


def exact_group_percentiles(
    df: DataFrame, value: str, by: Sequence[str], percentages: Sequence[float], ranges: int | None = None
) -> DataFrame:
    """Per-group exact percentiles as rows ``by..., percentile, value`` (groups with values only).

    ``ranges`` sets how many ranges the values are dealt to; by default Spark chooses.
    """
    points = []
    for p in percentages:
        at = F.lit(float(p) / 100.0) * (F.col("_n") - 1)
        low, high = _value_at(F.floor(at)), _value_at(F.ceil(at))
        share = F.max(at - F.floor(at))
        points.append(F.struct(F.lit(float(p)).alias("percentile"), (low + share * (high - low)).alias("value")))
    found = _answers(df, value, by, ranges, [F.array(*points).alias("_points")])
    return found.select(*[F.col("_g")[c].alias(c) for c in by], F.inline("_points"))


def exact_order_statistics(df: DataFrame, column: str, ranks: Sequence[int], ranges: int | None = None) -> dict[int, float]:
    """The ``k``-th smallest (0-based) non-null value of ``column`` for each ``k`` in ``ranks`` that exists."""
    wanted = sorted(set(ranks))
    if not wanted:
        return {}
    row = _answers(df, column, [], ranges, [_value_at(F.lit(k)).alias(f"k{i}") for i, k in enumerate(wanted)]).first()
    return {} if row is None else {k: row[f"k{i}"] for i, k in enumerate(wanted) if row[f"k{i}"] is not None}


def exact_percentiles_global(df: DataFrame, column: str, percentages: Sequence[float]) -> dict[float, float | None]:
    """Percentiles over all rows with linear interpolation (as ``percentile``); None when empty."""
    found = {r["percentile"]: r["value"] for r in exact_group_percentiles(df, column, [], percentages).collect()}
    return {p: found.get(float(p)) for p in percentages}


def exact_median(df: DataFrame, column: str) -> float | None:
    return exact_percentiles_global(df, column, [50.0])[50.0]


def pivot_percentiles(rows: DataFrame, by: Sequence[str], names: dict) -> DataFrame:
    """One row per group with a column per percentage: ``names`` maps percentage to column name."""
    return rows.groupBy(*by).agg(
        *[F.max(F.when(F.col("percentile") == F.lit(float(p)), F.col("value"))).alias(c) for p, c in names.items()]
    )
