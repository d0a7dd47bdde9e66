"""Operational analytics over the raw tables and the report: critical
episodes, daily summaries, stale and late data, feed reliability, coverage,
capacity mismatches, attribute history, daily profiles, outages,
approximate statistics and the nearest empty station for a full one.

Every aggregation over the status table groups by keys that a hub station
shares with many rows, so all of them are algebraic aggregates that combine
map-side before the shuffle.  Windows partition by station over at most one
row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.functions import metrics as M
from dockwise.operators.latest import latest_per_key
from dockwise.operators.nearest import nearest_in_group
from dockwise.operators.runs import change_versions, consecutive_runs, missing_periods
from dockwise.plans import dashboard, models
from dockwise.session import prepare
from dockwise.sources import raw

LATE_AFTER_S = 3600
STALE_AFTER_S = 3600


def _seconds_between(later: str, earlier: str) -> F.Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def critical_episodes(report: DataFrame) -> DataFrame:
    """Runs of consecutive hours a station stayed critically empty or full."""
    runs = consecutive_runs(report, ["station_id"], "hour_ts", "station_status")
    return runs.where(F.col("station_status").isin(M.CRITICAL_EMPTY, M.CRITICAL_FULL)).select(
        "station_id", "station_status",
        F.col("start").alias("start_hour"), F.col("end").alias("end_hour"),
        F.col("periods").alias("hours"),
    )


def station_daily_summary(report: DataFrame) -> DataFrame:
    """Per station and UTC day: hours, critical hours and the rate's mean, min and max."""
    return report.groupBy("station_id", F.to_date("hour_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("station_status") == M.CRITICAL_EMPTY).alias("critical_empty_hours"),
        F.count_if(F.col("station_status") == M.CRITICAL_FULL).alias("critical_full_hours"),
        F.avg("occupancy_rate").alias("mean_rate"),
        F.min("occupancy_rate").alias("min_rate"),
        F.max("occupancy_rate").alias("max_rate"),
    )


def stale_reports(status: DataFrame, threshold_s: int = STALE_AFTER_S) -> DataFrame:
    """Stations whose own report time lags the fetch by more than the threshold."""
    rows = status.where(F.col("station_id").isNotNull() & F.col("last_reported").isNotNull()).select(
        "station_id", (M.epoch_seconds(F.col("fetched_at")) - F.col("last_reported")).alias("age")
    )
    per_station = rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("age") > threshold_s).alias("stale_rows"),
        F.max("age").alias("max_age"),
    )
    return per_station.where(F.col("stale_rows") > 0)


def feed_availability(fetch_log: DataFrame) -> DataFrame:
    """Per system, feed and day: attempts, successes, timeouts and mean latency."""
    latency_ms = (F.unix_micros("finished_at") - F.unix_micros("requested_at")) / F.lit(1000.0)
    daily = fetch_log.groupBy("system_id", "feed", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("attempt") == 1).alias("scheduled"),
        F.count_if(F.col("http_status") == 200).alias("succeeded"),
        F.count_if(F.col("http_status").isNull()).alias("timeouts"),
        F.avg(latency_ms).alias("mean_latency_ms"),
    )
    availability = F.when(F.col("scheduled") > 0, F.col("succeeded") / F.col("scheduled"))
    return daily.select(
        "system_id", "feed", "day", "attempts", "scheduled", "succeeded", "timeouts",
        availability.alias("availability"), "mean_latency_ms",
    )


def station_coverage(status: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stations present in only one of the status and catalog tables, with row counts."""
    s = status.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("status_rows"))
    c = catalog.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("catalog_rows"))
    both = s.join(c, "station_id", "full_outer")
    return both.where(F.col("status_rows").isNull() | F.col("catalog_rows").isNull()).select(
        "station_id",
        F.col("status_rows").isNotNull().alias("in_status"),
        F.col("catalog_rows").isNotNull().alias("in_catalog"),
        F.coalesce("status_rows", F.lit(0)).alias("status_rows"),
        F.coalesce("catalog_rows", F.lit(0)).alias("catalog_rows"),
    )


def capacity_mismatch(status: DataFrame, dim: DataFrame) -> DataFrame:
    """Stations whose reported free docks exceed catalogued capacity.

    Status rows are first counted per (station, free docks) value, which
    collapses the table to at most a few dozen rows per station before the
    join with the dimension."""
    per_value = status.where(
        F.col("station_id").isNotNull() & F.col("num_docks_available").isNotNull()
    ).groupBy("station_id", "num_docks_available").agg(F.count(F.lit(1)).alias("n"))
    caps = dim.where(F.col("capacity").isNotNull()).select("station_id", "capacity")
    joined = per_value.join(caps, "station_id")
    over = F.col("num_docks_available") > F.col("capacity")
    per_station = joined.groupBy("station_id", "capacity").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(over, F.col("n")).otherwise(F.lit(0))).alias("over_rows"),
        F.max(F.col("num_docks_available") - F.col("capacity")).alias("max_excess"),
    )
    return per_station.where(F.col("over_rows") > 0).select(
        "station_id", "capacity", F.col("rows").cast("bigint"), F.col("over_rows").cast("bigint"),
        "max_excess",
    )


def station_attribute_history(catalog: DataFrame) -> DataFrame:
    """Validity intervals of each station's name, capacity and position."""
    per_fetch = latest_per_key(
        catalog.select("station_id", "fetched_at", "record_index", "name", "capacity", "lat", "lon"),
        ["station_id", "fetched_at"], ["record_index"],
        columns=["station_id", "fetched_at", "name", "capacity", "lat", "lon"],
    )
    return change_versions(per_fetch, ["station_id"], "fetched_at", ["name", "capacity", "lat", "lon"])


def station_systems(status: DataFrame) -> DataFrame:
    """A station's system: the smallest system_id among its snapshots (NULL
    station ids read as '', as in the fact)."""
    return status.groupBy(
        F.coalesce(F.col("station_id"), F.lit("")).alias("station_id")
    ).agg(F.min("system_id").alias("system_id"))


def hour_of_day_profile(report: DataFrame, systems: DataFrame, bike_systems: DataFrame) -> DataFrame:
    """Each station's mean rate and empty share by local hour of day."""
    zones = systems.join(bike_systems.select("system_id", "timezone"), "system_id", "left")
    local = report.join(zones.select("station_id", "timezone"), "station_id", "left").select(
        "station_id",
        F.hour(F.from_utc_timestamp(F.col("hour_ts"), F.col("timezone"))).alias("local_hour"),
        "occupancy_rate", "station_status",
    )
    return local.groupBy("station_id", "local_hour").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("occupancy_rate").alias("mean_rate"),
        (F.count_if(F.col("station_status") == M.CRITICAL_EMPTY) / F.count(F.lit(1)))
        .alias("critical_empty_share"),
    )


def late_arrivals(status: DataFrame, threshold_s: int = LATE_AFTER_S) -> DataFrame:
    """Per system and day: rows, rows loaded more than the threshold late, worst delay."""
    rows = status.select(
        "system_id", F.to_date("fetched_at").alias("day"),
        _seconds_between("loaded_at", "fetched_at").alias("delay"),
    )
    return rows.groupBy("system_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > threshold_s).alias("late_rows"),
        F.max("delay").alias("max_delay_s"),
    )


def station_outage_gaps(fact: DataFrame) -> DataFrame:
    """Runs of hours without status between a station's first and last hour."""
    gaps = missing_periods(fact, ["station_id"], "hour_ts")
    return gaps.withColumnRenamed("missing", "missing_hours")


def approx_stations_per_hour(status: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting stations per hour (HLL), with exact row counts."""
    rows = status.where(F.col("station_id").isNotNull())
    return rows.groupBy(M.hour_floor("fetched_at").alias("hour_ts")).agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("stations_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_occupancy_quantiles(report_sys: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the rate per system and day."""
    rows = report_sys.where(F.col("occupancy_rate").isNotNull())
    q = rows.groupBy("system_id", F.to_date("hour_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("occupancy_rate", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("system_id", "day", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def feed_latency_quantiles(fetch_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile response time per system and feed."""
    latency_ms = (F.unix_micros("finished_at") - F.unix_micros("requested_at")) / F.lit(1000.0)
    rows = fetch_log.where(F.col("finished_at").isNotNull()).select(
        "system_id", "feed", latency_ms.alias("latency_ms"))
    q = rows.groupBy("system_id", "feed").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.percentile_approx("latency_ms", [0.5, 0.95], accuracy).alias("q"),
    )
    return q.select("system_id", "feed", "attempts", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p95_ms"))


def vehicle_type_availability(status: DataFrame) -> DataFrame:
    """Hourly mean available vehicles per station and vehicle type."""
    rows = status.where(
        F.col("station_id").isNotNull() & F.col("vehicle_types_available").isNotNull()
    ).select(
        "station_id", M.hour_floor("fetched_at").alias("hour_ts"),
        F.explode("vehicle_types_available").alias("vt"),
    )
    return rows.groupBy("station_id", "hour_ts", F.col("vt.vehicle_type_id").alias("vehicle_type_id")).agg(
        F.avg("vt.count").alias("mean_count"),
        F.count(F.lit(1)).alias("samples"),
    )


def nearest_empty_for_full(slice_sys: DataFrame) -> DataFrame:
    # Both sides come from the same slice: compute it once.
    """For each critically full station, the nearest critically empty one of its system."""
    located = slice_sys.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "system_id", "station_id", "lat", "lon", "station_status").checkpoint(eager=True)
    full = located.where(F.col("station_status") == M.CRITICAL_FULL).select(
        F.col("system_id").alias("group"), F.col("station_id").alias("left_id"), "lat", "lon")
    empty = located.where(F.col("station_status") == M.CRITICAL_EMPTY).select(
        F.col("system_id").alias("group"), F.col("station_id").alias("right_id"), "lat", "lon")
    pairs = nearest_in_group(full, empty)
    return pairs.select(
        F.col("left_id").alias("full_station_id"), F.col("right_id").alias("empty_station_id"),
        F.col("group").alias("system_id"), "distance_km",
    )


def current_station_status(status: DataFrame) -> DataFrame:
    """The latest status record of every station, with its report age."""
    cols = ["station_id", "system_id", "fetched_at", "record_index", "num_bikes_available",
            "num_ebikes_available", "num_docks_available", "is_installed", "is_renting",
            "is_returning", "last_reported"]
    latest = latest_per_key(
        status.where(F.col("station_id").isNotNull()).select(*cols),
        ["station_id"], ["fetched_at", "record_index"], columns=cols,
    )
    return latest.select(
        *[c for c in cols if c != "record_index"],
        (M.epoch_seconds(F.col("fetched_at")) - F.col("last_reported")).alias("age_seconds"),
    )


def system_daily_kpis(report_sys: DataFrame, fetch_log: DataFrame, status: DataFrame) -> DataFrame:
    """Per system and UTC day: station-hours in each status, mean rate, feed
    availability and the share of late rows.

    Each source is brought down to one row per system and day first; a
    system-day found in any of them gets a row.
    """
    def in_status(label: str) -> F.Column:
        return F.count_if(F.col("station_status") == label)

    hours = report_sys.groupBy("system_id", F.to_date("hour_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("station_hours"),
        in_status(M.CRITICAL_EMPTY).alias("critical_empty"),
        in_status(M.NORMAL).alias("normal"),
        in_status(M.CRITICAL_FULL).alias("critical_full"),
        F.avg("occupancy_rate").alias("mean_rate"),
    )
    feeds = feed_availability(fetch_log).select("system_id", "day", "scheduled", "succeeded")
    late = late_arrivals(status).select("system_id", "day", "rows", "late_rows")
    parts = hours.unionByName(feeds, allowMissingColumns=True).unionByName(late, allowMissingColumns=True)

    def share(part: str, whole: str) -> F.Column:
        total = F.sum(whole)
        return F.sum(part) / F.when(total > 0, total)

    return parts.groupBy("system_id", "day").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c)
          for c in ("station_hours", "critical_empty", "normal", "critical_full")),
        F.max("mean_rate").alias("mean_rate"),
        share("succeeded", "scheduled").alias("feed_availability"),
        share("late_rows", "rows").alias("late_share"),
    )


# Jobs ----------------------------------------------------------------------

def run_critical_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critical episodes over the report built from the raw tables."""
    return critical_episodes(models.report_from_tables(spark, source_dir))


def run_station_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily station summary over the report built from the raw tables."""
    return station_daily_summary(models.report_from_tables(spark, source_dir))


def run_stale_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stale reports in the raw status table."""
    prepare(spark)
    return stale_reports(raw.status(spark, source_dir))


def run_feed_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed availability from the fetch log."""
    prepare(spark)
    return feed_availability(raw.fetch_log(spark, source_dir))


def run_station_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage gaps between the status and catalog tables."""
    prepare(spark)
    return station_coverage(raw.status(spark, source_dir), raw.catalog(spark, source_dir))


def run_capacity_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations reporting more free docks than their current capacity."""
    prepare(spark)
    return capacity_mismatch(raw.status(spark, source_dir),
                             models.dim_station(raw.catalog(spark, source_dir)))


def run_station_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute history from the catalog."""
    prepare(spark)
    return station_attribute_history(raw.catalog(spark, source_dir))


def run_hour_of_day_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour-of-day profile in each system's local time."""
    prepare(spark)
    status = raw.status(spark, source_dir)
    return hour_of_day_profile(models.report_from_tables(spark, source_dir), station_systems(status),
                               raw.bike_systems(spark, source_dir))


def run_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late arrivals in the raw status table."""
    prepare(spark)
    return late_arrivals(raw.status(spark, source_dir))


def run_station_outage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outage gaps in the hourly fact."""
    prepare(spark)
    return station_outage_gaps(models.hourly_fact(raw.status(spark, source_dir)))


def run_approx_stations_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct stations per hour."""
    prepare(spark)
    return approx_stations_per_hour(raw.status(spark, source_dir))


def run_approx_occupancy_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate rate quantiles per system and day."""
    return approx_occupancy_quantiles(dashboard.report_with_system(spark, source_dir))


def run_feed_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate feed latency quantiles."""
    prepare(spark)
    return feed_latency_quantiles(raw.fetch_log(spark, source_dir))


def run_vehicle_type_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly availability per vehicle type."""
    prepare(spark)
    return vehicle_type_availability(raw.status(spark, source_dir))


def run_nearest_empty_for_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest empty station for each full one in the latest hour."""
    return nearest_empty_for_full(dashboard.hour_slice(spark, source_dir, with_system=True))


def run_current_station_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """The live board of current station status."""
    prepare(spark)
    return current_station_status(raw.status(spark, source_dir))


def station_net_flow(report: DataFrame) -> DataFrame:
    """Hour-over-hour change of a station's mean available bikes and free
    docks, for consecutive hours: a demand signal (bikes leaving or
    arriving) that the occupancy snapshot alone does not show."""
    w = Window.partitionBy("station_id").orderBy("hour_ts")
    prev_hour = F.lag("hour_ts").over(w)
    consecutive = prev_hour == F.col("hour_ts") - F.expr("INTERVAL 1 HOUR")
    return report.select(
        "station_id", "hour_ts",
        F.when(consecutive, F.col("available_bikes") - F.lag("available_bikes").over(w)).alias("bikes_change"),
        F.when(consecutive, F.col("available_docks") - F.lag("available_docks").over(w)).alias("docks_change"),
        consecutive.alias("consecutive"),
    ).where(F.col("consecutive")).drop("consecutive")


def run_station_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour-over-hour net flow of bikes per station."""
    return station_net_flow(models.report_from_tables(spark, source_dir))


def run_system_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily summary of every system."""
    return system_daily_kpis(dashboard.report_with_system(spark, source_dir),
                             raw.fetch_log(spark, source_dir), raw.status(spark, source_dir))
