"""DataFrame-level helpers: shares, histograms, top-k and percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share_of_total(df: DataFrame, count_col: str, out: str = "share", digits: int | None = None) -> DataFrame:
    """Add ``out`` = 100 * count / (sum of count over all rows), 0 when the sum is 0.

    The total is an uncorrelated scalar subquery, so no single-partition window
    is needed however many groups there are.
    """
    total = df.agg(F.sum(count_col)).scalar()
    share = F.coalesce(F.try_divide(F.col(count_col) * F.lit(100.0), total.cast("double")), F.lit(0.0))
    if digits is not None:
        share = F.round(share, digits)
    return df.withColumn(out, share)


def top_k(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` (planned as a bounded TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)


def equal_width_histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the smallest and largest value.

    ``bin = floor((v - lo) / w) + 1`` capped at ``bins`` so the maximum falls in
    the last bin; when all values are equal every row is in bin 1 and ``w`` is 0.
    Null values are left out.  Bounds are over all rows (not per ``by`` group),
    so the groups share one set of bins.  Returns ``by..., bin, bin_low,
    bin_high, accounts`` for non-empty bins.
    """
    vals = df.where(F.col(value).isNotNull())
    # both bounds from one scalar aggregate, so the input is scanned once for them
    bounds = vals.agg(F.struct(F.min(F.col(value).cast("double")).alias("lo"), F.max(F.col(value).cast("double")).alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    w = (hi - lo) / F.lit(float(bins))
    v = F.col(value).cast("double")
    bin_no = F.when(w == 0, F.lit(1)).otherwise(
        F.least(F.floor((v - lo) / w).cast("int") + 1, F.lit(bins))
    )
    counted = vals.withColumn("bin", bin_no).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("accounts"))
    return counted.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * w).alias("bin_low"),
        (lo + F.col("bin") * w).alias("bin_high"),
        "accounts",
    )


def exact_percentiles(df: DataFrame, value: str, percentages: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics.

    Returns ``by..., percentile, value`` with one row per group and requested
    percentage, computed without holding a group's values in one task (see
    :mod:`pulseboard.functions.quantiles`).
    """
    from pulseboard.functions.quantiles import exact_group_percentiles

    return exact_group_percentiles(df, value, list(by), percentages)


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with the 1-based position of each row in ``order``, without a single-partition window.

    Rows are range-partitioned and sorted by ``order`` and stored, so the
    partition of every row is fixed; a row's position is the number of rows in
    earlier partitions plus its index inside its own partition.  The offsets
    come from one count per partition, a table bounded by the partition count.
    Rows that tie in ``order`` get distinct positions in an arbitrary order.
    """
    from pyspark.sql import Window

    from pulseboard.session import materialize

    ranked = df.orderBy(*order).select("*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    stored = materialize(ranked, "positions")
    earlier = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        stored.groupBy("_p")
        .agg(F.count(F.lit(1)).alias("_c"))
        .select("_p", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off"))
    )
    # monotonically_increasing_id holds the partition id above bit 33 and the row index below
    index = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return stored.join(F.broadcast(offsets), "_p").select(*df.columns, (F.col("_off") + index + F.lit(1)).alias(name))
