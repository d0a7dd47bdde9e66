"""Dashboard queries over the occupancy report: time selector, hour slice,
status counts, network totals, station table, map layer, critical lists and
trends.

The default hour is the latest one.  It is read once as a scalar (a mark)
and applied as a literal range on fetched_at, so the filter reaches the
Parquet scan and only that hour's row groups are read before the fact is
aggregated.  The dimension still needs the whole catalog (a station's
current record can be old).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.functions import metrics as M
from dockwise.functions import timeutil
from dockwise.operators.ranking import global_positions
from dockwise.plans import models
from dockwise.session import prepare
from dockwise.sources import raw

ONE_HOUR = dt.timedelta(hours=1)


def exact_sum(c: str) -> F.Column:
    """Sum of doubles through an exact decimal, so the total does not depend
    on how rows are split across tasks."""
    return F.sum(F.col(c).cast("decimal(38,18)")).cast("double")


def latest_hour(status: DataFrame) -> dt.datetime | None:
    """The latest report hour: the hour of the largest fetched_at (a scalar)."""
    return timeutil.scalar(status, M.hour_floor(F.max("fetched_at")))


def fact_with_system(status: DataFrame) -> DataFrame:
    """The hourly fact plus system_id, the smallest system_id among the
    station-hour's snapshots, computed in the same aggregation."""
    rows = status.select(
        F.coalesce(F.col("station_id"), F.lit("")).alias("station_id"),
        M.hour_floor("fetched_at").alias("hour_ts"),
        "num_bikes_available", "num_docks_available", "last_reported", "system_id",
    )
    grouped = rows.groupBy("station_id", "hour_ts").agg(
        F.avg("num_bikes_available").alias("avg_bikes_available"),
        F.avg("num_docks_available").alias("avg_docks_available"),
        F.max("last_reported").alias("last_reported_ts"),
        F.min("system_id").alias("system_id"),
    )
    return grouped.withColumn(
        "station_id_hour_ts", M.station_hour_key("station_id", "hour_ts")
    )


def report_with_system(spark: SparkSession, source_dir: str, status: DataFrame | None = None) -> DataFrame:
    """The report with each station-hour's system_id carried along."""
    prepare(spark)
    status = status if status is not None else raw.status(spark, source_dir)
    fact = fact_with_system(status)
    dim = models.dim_station(raw.catalog(spark, source_dir))
    return models.station_report(fact, dim, keep=("system_id",))


def hour_slice(spark: SparkSession, source_dir: str, hour: dt.datetime | None = None,
               with_system: bool = False) -> DataFrame:
    """Report rows of one hour (default: the latest), columns unchanged."""
    prepare(spark)
    status = raw.status(spark, source_dir)
    if hour is None:
        hour = latest_hour(status)
    if hour is None:
        status = status.where(F.lit(False))
    else:
        status = status.where(
            (F.col("fetched_at") >= F.lit(hour)) & (F.col("fetched_at") < F.lit(hour + ONE_HOUR))
        )
    if with_system:
        return report_with_system(spark, source_dir, status)
    fact = models.hourly_fact(status)
    dim = models.dim_station(raw.catalog(spark, source_dir))
    return models.station_report(fact, dim)


# Queries over a report or a slice -----------------------------------------

def available_hours(fact: DataFrame) -> DataFrame:
    """Every hour with its station count, the latest one flagged.

    The report has the fact's rows, so neither it nor the dimension is needed.
    The one window holds a row per hour.
    """
    hours = fact.groupBy("hour_ts").agg(F.count(F.lit(1)).alias("stations"))
    latest = F.max("hour_ts").over(Window.partitionBy(F.lit(0)))
    return hours.withColumn("is_latest", F.coalesce(F.col("hour_ts") == latest, F.lit(False)))


def status_counts(slice_: DataFrame) -> DataFrame:
    """Always three rows, one per status, with share of the slice."""
    counts = slice_.agg(
        *[F.count_if(F.col("station_status") == s).alias(f"n{i}") for i, s in enumerate(M.STATUSES)],
        F.count(F.lit(1)).alias("total"),
    )
    pairs = ", ".join(f"'{s}', n{i}" for i, s in enumerate(M.STATUSES))
    long = counts.selectExpr(f"stack({len(M.STATUSES)}, {pairs}) AS (station_status, stations)", "total")
    return long.select(
        "station_status",
        F.col("stations").cast("bigint").alias("stations"),
        F.when(F.col("total") > 0, F.col("stations") / F.col("total")).otherwise(F.lit(0.0)).alias("share"),
        M.status_color(F.col("station_status")).alias("point_color"),
    )


def network_totals(slice_: DataFrame) -> DataFrame:
    """Distinct stations and summed bikes, docks and capacity of a slice."""
    return slice_.agg(
        F.count_distinct("station_id").alias("stations"),
        exact_sum("available_bikes").alias("bikes"),
        exact_sum("available_docks").alias("docks"),
        F.sum("capacity").alias("capacity"),
    )


def station_breakdown(slice_: DataFrame) -> DataFrame:
    """Station table, emptiest first: dense positions 1..n."""
    rows = slice_.select(
        "station_id", "station_name", "capacity", "available_bikes", "occupancy",
        "occupancy_rate", "station_status",
    )
    placed = global_positions(rows, [F.col("occupancy_rate").asc_nulls_last(), F.col("station_id").asc()])
    return placed.select("position", *rows.columns)


def map_points(slice_: DataFrame, limit: int = 1000,
               viewport: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Map layer: positioned stations, largest first, within an optional
    (min_lat, max_lat, min_lon, max_lon) viewport and a row limit (top-k)."""
    pts = slice_.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    if viewport is not None:
        min_lat, max_lat, min_lon, max_lon = viewport
        pts = pts.where(F.col("lat").between(min_lat, max_lat) & F.col("lon").between(min_lon, max_lon))
    top = pts.orderBy(F.col("capacity").desc_nulls_last(), F.col("station_id").asc()).limit(limit)
    return top.select("station_id", "station_name", "lat", "lon", "capacity", "station_status", "point_color")


def critical_stations(slice_: DataFrame,
                      statuses: Sequence[str] = (M.CRITICAL_EMPTY, M.CRITICAL_FULL)) -> DataFrame:
    """Slice rows whose status is one of ``statuses``."""
    return slice_.where(F.col("station_status").isin(list(statuses))).select(
        "station_id", "station_name", "station_status", "capacity", "available_bikes",
        "available_docks", "occupancy_rate", "lat", "lon",
    )


def _status_counts_by(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    return report.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(F.col("station_status") == M.CRITICAL_EMPTY).alias("critical_empty"),
        F.count_if(F.col("station_status") == M.NORMAL).alias("normal"),
        F.count_if(F.col("station_status") == M.CRITICAL_FULL).alias("critical_full"),
        exact_sum("available_bikes").alias("bikes"),
    )


def hourly_trend(report: DataFrame) -> DataFrame:
    """Per hour: stations in each status and total available bikes."""
    return _status_counts_by(report, ["hour_ts"])


def system_hourly_health(report_sys: DataFrame) -> DataFrame:
    """Per system and hour: stations in each status and the critical share."""
    counts = _status_counts_by(report_sys, ["system_id", "hour_ts"]).drop("bikes")
    share = (F.col("critical_empty") + F.col("critical_full")) / F.col("stations")
    return counts.withColumn("critical_share", share)


def top_critical_stations(report: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stations with the most critically empty hours (a top-k)."""
    per_station = report.groupBy("station_id").agg(
        F.max("station_name").alias("station_name"),
        F.count_if(F.col("station_status") == M.CRITICAL_EMPTY).alias("critical_empty_hours"),
        F.count_if(F.col("station_status") == M.CRITICAL_FULL).alias("critical_full_hours"),
        F.count(F.lit(1)).alias("hours"),
    )
    order = [F.col("critical_empty_hours").desc(), F.col("station_id").asc()]
    top = per_station.orderBy(*order).limit(n)
    # At most n rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "rank", "station_id", "station_name", "critical_empty_hours", "critical_full_hours", "hours"
    )


# Jobs ----------------------------------------------------------------------

def run_available_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour selector over all snapshots."""
    prepare(spark)
    return available_hours(models.hourly_fact(raw.status(spark, source_dir)))


def run_latest_hour_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report rows of the latest hour."""
    return hour_slice(spark, source_dir)


def run_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations per status in the latest hour."""
    return status_counts(hour_slice(spark, source_dir))


def run_network_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Network totals for the latest hour."""
    return network_totals(hour_slice(spark, source_dir))


def run_station_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranked station table for the latest hour, emptiest first."""
    return station_breakdown(hour_slice(spark, source_dir))


def run_map_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map layer for the latest hour, at most 1,000 points."""
    return map_points(hour_slice(spark, source_dir), limit=1000)


def run_critical_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critically empty and full stations of the latest hour."""
    return critical_stations(hour_slice(spark, source_dir))


def run_hourly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Network trend per hour."""
    return hourly_trend(models.report_from_tables(spark, source_dir))


def run_system_hourly_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-system health per hour."""
    return system_hourly_health(report_with_system(spark, source_dir))


def run_top_critical_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 stations with the most critically empty hours."""
    return top_critical_stations(models.report_from_tables(spark, source_dir))
