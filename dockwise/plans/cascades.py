"""Outages that spread: critical episodes of neighbouring stations, linked in
space and time, with the station where each began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.operators.components import connected_components
from dockwise.operators.nearest import EARTH_RADIUS_KM, pairs_within
from dockwise.plans import analytics, models


def episode_links(episodes: DataFrame, near: DataFrame) -> DataFrame:
    """Links that join all ``episodes`` (with lat, lon) that touch, directly or over others.

    At one place and hour, every episode is linked with the first of them, and
    only these first ones with those of ``near`` places.  Two episodes first
    share an hour when one of them starts, so only such hours look around.
    """
    hours = episodes.select(
        "lat", "lon", "station_status", F.struct("start_hour", "station_id").alias("episode"),
        F.explode(F.sequence("start_hour", "end_hour", F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"),
    )
    at = ["lat", "lon", "station_status", "hour_ts"]
    firsts = hours.groupBy(*at).agg(
        F.min("episode").alias("first"), F.max(F.col("episode.start_hour") == F.col("hour_ts")).alias("starting"))
    starts = hours.where("episode.start_hour = hour_ts")
    same_place = starts.join(firsts, at).select(F.col("episode").alias("a"), F.col("first").alias("b"))
    others = firsts.select(
        F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "station_status", "hour_ts", F.col("first").alias("other"))
    around = (
        firsts.where("starting").join(near, ["lat", "lon"])
        .join(others, ["near_lat", "near_lon", "station_status", "hour_ts"])
        .select(F.col("first").alias("a"), F.col("other").alias("b"))
    )
    return same_place.unionAll(around)


def outage_cascades(report: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """Largest sets of critical episodes that are linked by touching.

    Two episodes touch when they have the same status and an hour in common
    at stations at most ``radius_km`` apart.  Stations without a usable
    position have no neighbours.  An episode is named by its first hour and
    station, so the smallest name of a set is where it began.
    """
    located = report.where("lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)")
    places = located.groupBy("station_id").agg(F.min(F.struct("lat", "lon")).alias("place"))
    episodes = analytics.critical_episodes(located).join(places, "station_id").select(
        "*", "place.lat", "place.lon").drop("place").checkpoint(eager=True)
    near = pairs_within(episodes.select("lat", "lon").distinct(), radius_km, EARTH_RADIUS_KM)
    members = connected_components(episode_links(episodes, near))
    return (
        episodes.withColumn("node", F.struct("start_hour", "station_id")).join(members, "node")
        .groupBy("root", "station_status").agg(
            F.max("end_hour").alias("end_hour"), F.count(F.lit(1)).alias("episodes"),
            F.countDistinct("station_id").alias("stations"), F.sum("hours").alias("station_hours"))
        .select(F.col("root.station_id").alias("origin_station_id"), F.col("root.start_hour").alias("start_hour"),
                "station_status", "end_hour", "episodes", "stations", "station_hours")
    )


def run_outage_cascades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outage cascades over the report built from the raw tables."""
    return outage_cascades(models.report_from_tables(spark, source_dir))
