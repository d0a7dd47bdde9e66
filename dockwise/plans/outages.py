"""What riders lose to imbalance: minutes without bikes or docks, the rentals
and returns missed meanwhile, and areas where no station could help out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.functions import metrics as M
from dockwise.operators.nearest import EARTH_RADIUS_KM, pairs_within
from dockwise.operators.readings import HOUR_US, hourly_steps
from dockwise.plans import models
from dockwise.session import prepare
from dockwise.sources import raw

MINUTE_US = 60_000_000.0


def _held(reading: Column, span: Column) -> dict[str, Column]:
    """Microseconds of ``span`` in all, without a bike and without a free dock."""
    none = F.lit(0).cast("bigint")
    return {
        "observed": span,
        "empty": F.when(reading["bikes"] == 0, span).otherwise(none),
        "full": F.when(reading["docks"] == 0, span).otherwise(none),
    }


def stockout_minutes(status: DataFrame) -> DataFrame:
    """Per station and UTC day: minutes observed, without a bike and without a free dock.

    A reading holds until the station's next one, but for an hour at most;
    the last one holds for no time.  Time is split at midnight.
    """
    hourly = hourly_steps(status, lambda now, then: _held(now, then["at"] - now["at"]))
    last, following = F.col("last"), F.col("next")
    until = F.when(following.isNotNull(), F.least(following["at"], last["at"] + HOUR_US)).otherwise(last["at"])
    day = F.to_date("hour_ts")
    midnight = F.unix_micros(F.date_add(day, 1).cast("timestamp"))

    def part(on: Column, values: dict[str, Column]) -> Column:
        return F.struct(on.alias("day"), *(v.alias(name) for name, v in values.items()))

    names = ("observed", "empty", "full")
    parts = hourly.select("station_id", F.inline(F.array(
        part(day, {name: F.col(name) for name in names}),
        part(day, _held(last, F.least(until, midnight) - last["at"])),
        part(F.date_add(day, 1), _held(last, F.greatest(until - midnight, F.lit(0)))),
    )))
    daily = parts.groupBy("station_id", "day").agg(*(F.sum(name).alias(name) for name in names))
    return daily.where("observed > 0").select(
        "station_id", "day", *((F.col(name) / MINUTE_US).alias(f"{name}_minutes") for name in names)
    )


def _taken(now: Column, then: Column, kind: str) -> dict[str, Column]:
    """How far the count of ``kind`` fell in a step, and how long the step lasted
    with some or with none of it at the start."""
    known = now[kind].isNotNull() & then[kind].isNotNull() & (then["at"] - now["at"] <= HOUR_US)
    span = then["at"] - now["at"]
    none = F.lit(0).cast("bigint")
    return {
        f"{kind}_taken": F.when(known, F.greatest(now[kind] - then[kind], F.lit(0))).otherwise(none).cast("bigint"),
        f"{kind}_some": F.when(known & (now[kind] != 0), span).otherwise(none),
        f"{kind}_none": F.when(known & (now[kind] == 0), span).otherwise(none),
    }


def lost_rentals(status: DataFrame) -> DataFrame:
    """Per station: rentals and returns seen, and those lost while it was empty or full.

    Losses are the time without bikes (or docks) at the station's usual rate for
    that hour of the day, or at its overall rate for hours without one.
    """
    def both(now: Column, then: Column) -> dict[str, Column]:
        return _taken(now, then, "bikes") | _taken(now, then, "docks")

    hourly = hourly_steps(status, both)
    across = both(F.col("last"), F.col("next"))
    per_hour_of_day = hourly.groupBy("station_id", F.hour("hour_ts").alias("hour")).agg(
        *(F.sum(F.col(name) + value).alias(name) for name, value in across.items())
    )

    def totals(kind: str) -> list[Column]:
        taken, some, none = (F.col(f"{kind}_{x}") for x in ("taken", "some", "none"))
        usual = F.when(some > 0, taken / F.when(some > 0, some) * none)
        return [
            F.sum(taken).alias(f"{kind}_taken"), F.sum(some).alias(f"{kind}_some"), F.sum(none).alias(f"{kind}_none"),
            F.coalesce(F.sum(usual), F.lit(0.0)).alias(f"{kind}_usual"),
            F.sum(F.when(some == 0, none).otherwise(F.lit(0))).alias(f"{kind}_unrated"),
        ]

    per_station = per_hour_of_day.groupBy("station_id").agg(*totals("bikes"), *totals("docks"))

    def seen(kind: str) -> Column:
        return F.col(f"{kind}_some") + F.col(f"{kind}_none") > 0

    def lost(kind: str) -> Column:
        some = F.when(F.col(f"{kind}_some") > 0, F.col(f"{kind}_some"))
        return F.col(f"{kind}_usual") + F.col(f"{kind}_taken") / some * F.col(f"{kind}_unrated")

    return per_station.where(seen("bikes") | seen("docks")).select(
        "station_id",
        F.when(seen("bikes"), F.col("bikes_taken")).alias("rentals"), lost("bikes").alias("lost_rentals"),
        F.when(seen("docks"), F.col("docks_taken")).alias("returns"), lost("docks").alias("lost_returns"),
    )


def area_outages(report: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """Station-hours that were critical together with every neighbour in ``radius_km``.

    Stations at one position share their neighbours, so positions are compared,
    not stations, and once for all hours.
    """
    located = report.where("lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)").select(
        "station_id", "hour_ts", "station_status", "lat", "lon").checkpoint(eager=True)
    places = located.groupBy("lat", "lon", "hour_ts").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(F.col("station_status") == M.CRITICAL_EMPTY).alias("empty"),
        F.count_if(F.col("station_status") == M.CRITICAL_FULL).alias("full"),
    )
    near = pairs_within(located.select("lat", "lon").distinct(), radius_km, EARTH_RADIUS_KM)
    # A place whose own stations differ cannot qualify, so it needs no neighbours.
    uniform = places.where("stations = empty OR stations = full").select("lat", "lon", "hour_ts")
    others = places.withColumnsRenamed({"lat": "near_lat", "lon": "near_lon"})
    around = uniform.join(near, ["lat", "lon"]).join(others, ["near_lat", "near_lon", "hour_ts"]).groupBy(
        "lat", "lon", "hour_ts").agg(*(F.sum(c).alias(c) for c in ("stations", "empty", "full")))
    alike = around.where("stations = empty OR stations = full")
    return located.join(alike, ["lat", "lon", "hour_ts"]).select(
        "station_id", "hour_ts", "station_status", (F.col("stations") - 1).alias("neighbours"))


# Jobs ----------------------------------------------------------------------

def run_stockout_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily minutes without bikes or docks from the raw status table."""
    prepare(spark)
    return stockout_minutes(raw.status(spark, source_dir))


def run_lost_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals and returns lost, from the raw status table."""
    prepare(spark)
    return lost_rentals(raw.status(spark, source_dir))


def run_area_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area outages over the report built from the raw tables."""
    return area_outages(models.report_from_tables(spark, source_dir))
