"""Alerts for stations that have fallen silent, kept from a stream.

What is remembered of a station are its stretches: times in which it was read
again and again without a silence in between.  New readings extend stretches,
join two of them or begin another, and the gaps between them are the silences.
Adding a reading twice changes nothing and order doesn't matter, so late rows,
replayed triggers and restarts all lead to the same alerts.

Every trigger also looks at the stations it has no rows of: an alert is due
once any station has been read after the time at which this one counts as
silent.  Silences that rows can no longer change move to a table that only
grows; stretches from before them are forgotten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockwise import schemas
from dockwise.functions import timeutil
from dockwise.sources import store

HOUR = dt.timedelta(hours=1)
MAX_LATE = dt.timedelta(hours=48)
_TIMES = ("last_seen", "silent_from", "seen_again")
ALERT = T.StructType([T.StructField("station_id", T.StringType()), *(T.StructField(c, T.TimestampType()) for c in _TIMES)])
RECENT = T.StructType([
    *ALERT, T.StructField("first_seen", T.TimestampType()), T.StructField("alert", T.BooleanType()),
    T.StructField("batch", T.LongType()), T.StructField("slot", T.IntegerType()),
])


def joined_stretches(seen: DataFrame, silence: dt.timedelta = HOUR) -> DataFrame:
    """Join pieces (``station_id``, ``first_seen``, ``last_seen``) no further apart than ``silence``.

    A window holds one station's readings of one trigger and its recent
    stretches, however many rows the station has.
    """
    order = Window.partitionBy("station_id").orderBy("first_seen", "last_seen")
    before = F.max("last_seen").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_seen") > F.col("before") + F.lit(silence), F.lit(True)).cast("int")
    numbered = seen.withColumn("before", before).withColumn("begins", begins).withColumn(
        "stretch", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("station_id", "stretch").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).drop("stretch")


def _recent(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """What the last trigger left (the last one before ``before``, if given)."""
    path = f"{folder}/recent"
    if not store.exists(spark, path):
        return spark.createDataFrame([], RECENT)
    left = store.read_stored(spark, path, RECENT)
    if before is not None:
        left = left.where(F.col("batch") < before)
    return left.where(F.col("batch") == F.lit(left.agg(F.max("batch")).first()[0]))


def watch_batch(rows: DataFrame, batch_id: int, folder: str, silence: dt.timedelta = HOUR,
                max_late: dt.timedelta = MAX_LATE) -> None:
    """Bring the alerts in ``folder`` up to one more batch of status rows."""
    spark = rows.sparkSession
    late = F.col("loaded_at") > F.col("fetched_at") + F.lit(max_late)
    readings = rows.where(F.col("station_id").isNotNull() & ~late).groupBy("station_id", "fetched_at").agg(
        F.max("loaded_at").alias("loaded_at")).checkpoint()
    # Rows still to come were fetched after this.
    loaded = timeutil.scalar(readings, F.max("loaded_at"))
    fixed = F.lit(None if loaded is None else loaded - max_late).cast("timestamp")
    pieces = readings.select("station_id", F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"))
    known = _recent(spark, folder, batch_id).select(*pieces.columns)
    again = F.lead("first_seen").over(Window.partitionBy("station_id").orderBy("first_seen"))
    stretches = joined_stretches(pieces.unionAll(known), silence).withColumns(
        {"seen_again": again, "silent_from": F.col("last_seen") + F.lit(silence)}).checkpoint()
    newest = F.lit(timeutil.scalar(stretches, F.max("last_seen"))).cast("timestamp")
    settled = F.coalesce(F.col("seen_again") <= fixed, F.lit(False))
    _overwrite(stretches.where(settled).select(*ALERT.names, F.lit(batch_id).cast("long").alias("batch")), f"{folder}/settled", "batch")
    recent = stretches.where(~settled).withColumns({
        "alert": F.col("seen_again").isNotNull() | (F.col("silent_from") < newest),
        "batch": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % 2)})
    # Two slots take turns: what a trigger reads stays until the one after it.
    _overwrite(recent.select(*RECENT.names), f"{folder}/recent", "slot")


def _overwrite(df: DataFrame, path: str, partition: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def read_silences(spark: SparkSession, folder: str) -> DataFrame:
    """All silences: ``last_seen`` before, ``silent_from``, and ``seen_again``, null while the silence lasts."""
    recent = _recent(spark, folder).where("alert").select(*ALERT.names)
    path = f"{folder}/settled"
    if not store.exists(spark, path):
        return recent
    return recent.unionAll(store.read_stored(spark, path, ALERT).select(*ALERT.names))


def start_silence_watch(spark: SparkSession, landing: str, folder: str, checkpoint: str, silence: dt.timedelta = HOUR,
                        files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the watch over status files landed in the order they were loaded.

    A station is silent if more than ``silence`` passes after a reading
    without another.  Rows without a station id, and rows loaded more than
    48 hours after they were fetched, are ignored.
    """
    status = (
        spark.readStream.schema(schemas.STATUS_SNAPSHOTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )
    writer = status.select("station_id", "fetched_at", "loaded_at").writeStream.foreachBatch(
        lambda df, batch: watch_batch(df, batch, folder, silence)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")).start()
