"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.session import run_folder


def _written(df: DataFrame) -> DataFrame:
    """Cut the lineage at a table in the shared work folder."""
    path = run_folder(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it is connected with.

    ``links`` has two columns of one orderable type, a row per link; direction
    and repeats don't matter.  Returns ``node`` and ``root``.  Each round hangs
    every node below the smallest of its neighbours and writes the links to
    the shared work folder, so the plan stays short; rounds grow with the
    logarithm of the longest chain.
    """
    a, b = links.columns
    edges = _written(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(lowest, "u")
            .where("v != m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionAll(lowest.select("u", F.col("m").alias("v")))
        )
        edges = _written(small.distinct())
        # Links only ever move to smaller nodes: an unchanged table is final.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        state = now
