"""Steps between a station's consecutive readings, without sorting a whole
station in one task.

Readings are ordered inside each (station, hour), so a hub station with a large
share of all rows is spread over its hours.  Pairs inside an hour are summed
there; only an hour's first and last reading go on to a window over the
station, which then has one row per hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.metrics import hour_floor
from dockwise.operators.latest import latest_per_key

HOUR_US = 3_600_000_000

# What happened between a reading and the next one: measure name to value.
Measures = Callable[[Column, Column], dict[str, Column]]


def hourly_steps(status: DataFrame, measures: Measures) -> DataFrame:
    """Per station and hour, what its readings add up to.

    A station has one reading per fetched_at: the row with the highest
    fetch_id, then record_index.  Rows without a station or a time are left out.  A
    reading is a struct of ``at`` (epoch microseconds), ``bikes`` and ``docks``.

    Returns ``station_id``, ``hour_ts``, every measure summed over the pairs inside the
    hour, the hour's ``last`` reading and the station's ``next`` one after it
    (NULL when there is none).
    """
    rows = status.where("station_id IS NOT NULL AND fetched_at IS NOT NULL").select(
        "station_id", hour_floor("fetched_at").alias("hour_ts"), "fetched_at", "fetch_id", "record_index",
        "num_bikes_available", "num_docks_available",
    ).repartition("station_id", "hour_ts")
    one_each = latest_per_key(rows, ["station_id", "hour_ts", "fetched_at"], ["fetch_id", "record_index"])
    reading = F.struct(
        F.unix_micros("fetched_at").alias("at"),
        F.col("num_bikes_available").alias("bikes"),
        F.col("num_docks_available").alias("docks"),
    )
    in_hour = Window.partitionBy("station_id", "hour_ts").orderBy("fetched_at")
    pairs = one_each.select(
        "station_id", "hour_ts", reading.alias("now"), F.lead(reading).over(in_hour).alias("then")
    )
    paired = F.col("then").isNotNull()
    sums = [
        F.coalesce(F.sum(F.when(paired, value)), F.lit(0)).alias(name)
        for name, value in measures(F.col("now"), F.col("then")).items()
    ]
    hourly = pairs.groupBy("station_id", "hour_ts").agg(*sums, F.min("now").alias("first"), F.max("now").alias("last"))
    by_hour = Window.partitionBy("station_id").orderBy("hour_ts")
    return hourly.withColumn("next", F.lead("first").over(by_hour)).drop("first")
