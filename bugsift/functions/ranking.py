"""Dense numbering of rows in a global order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsift.session import durable


def dense_index(
    df: DataFrame,
    order: list[Column],
    name: str = "index",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row when ``df`` is sorted by ``order``.

    The order must be total (no two rows compare equal). Rows are range
    partitioned by the order keys, so every task sorts one slice of similar
    size; the slice is checkpointed so that the per-slice counts and the
    per-slice positions come from the same partitioning, and a running total
    of slice sizes (one row per slice) turns local positions into global ones.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sliced = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_slice").cast("long"), 33))
    )
    sliced = durable(sliced)
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    # One row per slice: a window over it is tiny.
    starts = sizes.withColumn(
        "_start",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_slice", "_start")
    return (
        sliced.join(F.broadcast(starts), "_slice")
        .withColumn(name, (F.col("_start") + F.col("_local")).cast("int"))
        .drop("_slice", "_local", "_start")
    )
