"""Finding where two copies of the raw status table differ, and repairing one.

Both copies are folded into digests of short ranges of fetches.  Digests add
up, so wider ranges are compared first and only unequal ones are opened.
Records are read and counted only in the short ranges that differ.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = ["fetch_id", "record_index"]
# Fetches per range, as powers of two: widest first.
RANGES = (26, 16, 6)


def _range(bits: int) -> F.Column:
    return F.shiftright("fetch_id", bits)


def range_digests(table: DataFrame) -> DataFrame:
    """Rows and digest of every shortest range (``fetch_id`` is its first).  Copies of a record count each."""
    first = F.shiftleft(_range(RANGES[-1]), RANGES[-1]).alias("fetch_id")
    return table.groupBy(first).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*RECORD).cast("decimal(38,0)")).alias("digest"))


def unequal_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """The shortest ranges, by number, in which two tables of digests differ."""
    minus = right.select("fetch_id", (-F.col("rows")).alias("rows"), (-F.col("digest")).alias("digest"))
    both = left.unionAll(minus).checkpoint()
    for bits in RANGES:
        differ = both.groupBy(_range(bits).alias("range")).agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest"))
        unequal = differ.where("rows != 0 OR digest != 0").select("range").checkpoint()
        both = both.join(unequal, _range(bits) == F.col("range"), "left_semi")
    return unequal


def copy_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Fetches of which ``copy`` lacks records or holds some too often.

    Returns ``fetch_id``, the rows of both, ``lost_rows`` and ``doubled_rows``.
    """
    unequal = unequal_ranges(range_digests(source), range_digests(copy))

    def counted(table: DataFrame, here: int) -> DataFrame:
        inside = table.select(*RECORD).join(F.broadcast(unequal), _range(RANGES[-1]) == F.col("range"), "left_semi")
        return inside.select(*RECORD, F.lit(here).alias("a"), F.lit(1 - here).alias("b"))

    records = counted(source, 1).unionAll(counted(copy, 0)).groupBy(*RECORD).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    return records.groupBy("fetch_id").agg(
        F.sum("a").alias("source_rows"), F.sum("b").alias("copy_rows"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("lost_rows"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("doubled_rows"),
    ).where("lost_rows > 0 OR doubled_rows > 0")


def repaired(source: DataFrame, copy: DataFrame, differences: DataFrame,
             conform: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``copy`` with all rows of the differing fetches taken from ``source`` again.

    ``conform`` turns source rows into the form that the copy keeps them in.
    The ids of the differing fetches go to every task, so that neither table is shuffled.
    """
    fetches = F.broadcast(differences.select("fetch_id"))
    again = conform(source.join(fetches, "fetch_id", "left_semi"))
    return copy.join(fetches, "fetch_id", "left_anti").unionByName(again).select(*copy.columns)
