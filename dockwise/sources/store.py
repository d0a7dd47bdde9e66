"""Stored tables on Parquet: replace, append, guarded refresh, copy, create,
keyed upsert by date partition and key-ordered writes.

A stored table is a folder of Parquet files, read back with a declared
schema.  These functions run the actions; the transforms that feed them stay
lazy.  Nothing here collects more than a count, a mark or the list of dates
an upsert touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The order of rows in the files of station-hour tables.
STATION_HOUR = ("station_id", "hour_ts")


class MissingTable(Exception):
    """A logical name or path that resolves to no stored table."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on whatever file system the cluster uses."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """True when a file or folder matches the glob ``pattern``."""
    fs, hpath = _fs_path(spark, pattern)
    return bool(fs.globStatus(hpath))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema.

    A folder that exists but holds no data files reads as zero rows with the
    declared columns; a path that does not exist raises :class:`MissingTable`.
    """
    if not exists(spark, path):
        raise MissingTable(path)
    return spark.read.schema(schema).parquet(path)


def replace(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table's rows and schema with ``df`` (no empty-input guard).

    ``df`` must not read ``path`` itself; use :func:`upsert` for that.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` in one write; the first append creates the table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_counted(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append ``df`` in one write and return how many rows it wrote,
    counted by an observation on the write itself (no second pass)."""
    seen = Observation("append")
    append(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(seen.get["rows"])


def guarded_replace(df: DataFrame, path: str) -> bool:
    """Replace the table with ``df`` unless ``df`` is empty.  True if written."""
    if df.isEmpty():
        return False
    replace(df, path)
    return True


def copy_table(df: DataFrame, path: str, mode: str = "replace") -> bool:
    """Copy ``df`` to ``path`` in ``replace`` or ``append`` mode.

    An empty source leaves the target as it is in both modes; replace creates
    the target when it is absent.  True if anything was written.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    if df.isEmpty():
        return False
    if mode == "replace":
        replace(df, path)
    else:
        append(df, path)
    return True


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` unless ``path`` exists.  True if created."""
    if exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.parquet(path)
    return True


def upsert(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    key: str | Sequence[str],
    partition_col: str,
    schema: T.StructType,
    sort_cols: Sequence[str] = STATION_HOUR,
    touched: Sequence | None = None,
) -> None:
    """Keyed upsert into a date-partitioned table.

    Rows of ``new`` replace stored rows with the same ``key`` (one column or several, without nulls); all other
    stored rows survive.  Only the partitions that ``new`` touches are
    rewritten (dynamic partition overwrite), so the cost follows the batch,
    not the table.  ``new`` is checkpointed once because it feeds the list of
    touched dates, the anti join and the union.  A caller that keeps the rows
    behind ``new`` itself gives their partitions as ``touched``, which saves
    the checkpoint.  Reruns with the same ``new`` leave the same table.  Each date is written to few files, sorted by
    ``sort_cols``; only a date too large for one task is split.  Assumes one
    writer at a time.
    """

    def ordered(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", partition_col).sortWithinPartitions(partition_col, *sort_cols)

    if touched is None:
        new = new.checkpoint(eager=True)
    if not exists(spark, path):
        ordered(new).write.partitionBy(partition_col).parquet(path)
        return
    if touched is None:
        touched = [r[0] for r in new.select(partition_col).distinct().collect()]
    if not touched:
        return
    stored = read_stored(spark, path, schema).where(F.col(partition_col).isin(touched))
    key = [key] if isinstance(key, str) else list(key)
    kept = stored.join(new.select(*key), key, "left_anti")
    merged = kept.unionByName(new.select(*stored.columns))
    (
        ordered(merged).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def key_ordered_write(
    df: DataFrame, path: str, partition_col: str, sort_cols: Sequence[str]
) -> None:
    """Write ``df`` partitioned by ``partition_col``, each file sorted by ``sort_cols``.

    Range partitioning on (partition, keys) keeps tasks balanced even when
    one date holds most rows, and each file covers a narrow key range, so
    Parquet min/max statistics skip row groups on key filters.
    """
    ordered = df.repartitionByRange(partition_col, *sort_cols).sortWithinPartitions(
        partition_col, *sort_cols
    )
    ordered.write.mode("overwrite").partitionBy(partition_col).parquet(path)
