"""Demand behind the hourly fact: how much of the fleet is out on rides, and
when a station's usual number of bikes changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.plans import dashboard, models
from dockwise.session import prepare
from dockwise.sources import raw


def _known_hours(fact: DataFrame) -> DataFrame:
    return fact.where((F.col("station_id") != "") & F.col("avg_bikes_available").isNotNull())


# Fleet utilization ----------------------------------------------------------

def fleet_utilization(fact: DataFrame, systems: DataFrame) -> DataFrame:
    """The share of each system's fleet that is away from its stations, by hour.

    ``systems`` has one ``system_id`` per ``station_id``.  An hour that a
    station skips between two others has its last known bikes.  The fleet is
    the most bikes at stations in any hour of the day.
    """
    following = F.lead("hour_ts").over(Window.partitionBy("station_id").orderBy("hour_ts"))
    one = F.expr("INTERVAL 1 HOUR")
    filled = _known_hours(fact).withColumn("following", following).select(
        "station_id", F.col("avg_bikes_available").alias("bikes"),
        F.explode(F.sequence("hour_ts", F.coalesce(F.col("following") - one, "hour_ts"), one)).alias("hour_ts"),
    )
    hours = filled.join(systems, "station_id").groupBy("system_id", "hour_ts").agg(
        F.count(F.lit(1)).alias("stations"), dashboard.exact_sum("bikes").alias("docked_bikes"))
    fleet = F.max("docked_bikes").over(Window.partitionBy("system_id", F.to_date("hour_ts")))
    away = (F.col("fleet_bikes") - F.col("docked_bikes")) / F.when(F.col("fleet_bikes") != 0, F.col("fleet_bikes"))
    return hours.withColumn("fleet_bikes", fleet).withColumn("utilization", F.when(away < 1e-9, 0.0).otherwise(away))


def run_fleet_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Utilization of every system in every hour."""
    prepare(spark)
    status = raw.status(spark, source_dir)
    systems = status.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.min("system_id").alias("system_id"))
    return fleet_utilization(models.hourly_fact(status), systems)


# Lasting shifts -------------------------------------------------------------

SHORTEST = 48  # hours that a segment needs to be split
CERTAIN = 1.63  # the cumulative sum of pure noise stays below this in 99 of 100 cases


def split_points(deviations: np.ndarray) -> list[int]:
    """Where a series changes its level: the first positions of all segments after the first.

    Each segment is split where the cumulative sum of its differences from
    its mean strays furthest from zero, if that is further than noise goes.
    """
    found, segments = [], [(0, len(deviations))]
    while segments:
        start, end = segments.pop()
        part, n = deviations[start:end], end - start
        spread = part.std() if n >= SHORTEST else 0.0
        if spread <= 1e-9:
            continue
        sums = np.abs(np.cumsum(part - part.mean())[:-1])
        k = int(sums.argmax())
        if sums[k] > CERTAIN * spread * np.sqrt(n):
            found.append(start + k + 1)
            segments += [(start, start + k + 1), (start + k + 1, end)]
    return sorted(found)


def _station_shifts(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("hour_ts")
    deviations = rows["deviation"].to_numpy()
    at = split_points(deviations)
    means = [part.mean() for part in np.split(deviations, at)]
    return pd.DataFrame({"station_id": rows["station_id"].iloc[0], "shift_hour": rows["hour_ts"].iloc[at], "change": np.diff(means)})


def demand_shifts(fact: DataFrame) -> DataFrame:
    """Hours from which a station held lastingly more or fewer bikes, beyond its daily pattern.

    A task holds one station's hours, at most 24 a day, however many
    snapshots they come from.
    """
    rows = _known_hours(fact)
    usual = F.avg("avg_bikes_available").over(Window.partitionBy("station_id", F.hour("hour_ts")))
    deviations = rows.select("station_id", "hour_ts", (F.col("avg_bikes_available") - usual).alias("deviation"))
    return deviations.groupBy("station_id").applyInPandas(
        _station_shifts, "station_id string, shift_hour timestamp, change double")


def run_demand_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lasting shifts of all stations."""
    prepare(spark)
    return demand_shifts(models.hourly_fact(raw.status(spark, source_dir)))
