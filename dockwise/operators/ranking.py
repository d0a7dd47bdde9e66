"""Dense 1..n positions over a global order without a single-task window.

A window with no partition moves every row into one task.  Here the rows
are range-partitioned by the order (a distributed sort), each row gets its
partition's offset (a running count over the small per-partition count
table) plus its place inside the partition.  The sorted data is checkpointed
once so both passes see the same partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    positions to be reproducible.
    """
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ordered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    # One row per partition: the running count is over a table as small as
    # the partition count, not over the data.
    offsets = per_part.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    placed = ordered.join(F.broadcast(offsets), "_part")
    pos = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mono") - F.col("_first")) + 1
    return placed.withColumn(name, pos.cast("int")).drop("_part", "_mono", "_first", "_before")
