"""The models as views: nothing is stored, every read sees the raw tables as
they are at that moment.

A view made from a DataFrame keeps the list of files it was planned with.
These are defined by SQL text over the table's folder instead, which Spark
resolves anew, files included, each time the view is read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from dockwise import schemas
from dockwise.functions import metrics as M
from dockwise.functions.text import is_complex
from dockwise.plans.models import DIM_TEXT_COLUMNS


def _define(spark: SparkSession, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def define_dim_station(spark: SparkSession, name: str, catalog_path: str) -> None:
    """View ``name``: the current record of every station in the catalog at ``catalog_path``."""
    attributes = schemas.DIM_STATION_COLUMNS[1:]
    scalars = [c for c in attributes if not is_complex(schemas.STATION_CATALOG[c].dataType)]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["fetched_at", "record_index", *scalars])
    columns = ", ".join(
        f"IF({c} IS NULL OR {c} = 'None', '', {c}) AS {c}" if c in DIM_TEXT_COLUMNS else c for c in attributes
    )
    _define(spark, name, f"""
        SELECT station_id, {columns} FROM (
            SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {order}) AS newest
            FROM parquet.`{catalog_path}`)
        WHERE newest = 1""")


def define_hourly_fact(spark: SparkSession, name: str, status_path: str) -> None:
    """View ``name``: hourly means of the status table at ``status_path``."""
    _define(spark, name, f"""
        SELECT *, md5(concat(station_id, '|', date_format(hour_ts, '{M.HOUR_TEXT_FORMAT}'))) AS station_id_hour_ts
        FROM (
            SELECT coalesce(station_id, '') AS station_id, date_trunc('hour', fetched_at) AS hour_ts,
                   avg(num_bikes_available) AS avg_bikes_available,
                   avg(num_docks_available) AS avg_docks_available,
                   max(last_reported) AS last_reported_ts
            FROM parquet.`{status_path}` GROUP BY 1, 2)""")


def define_station_report(spark: SparkSession, name: str, fact: str, dim: str) -> None:
    """View ``name``: the occupancy report over the views ``fact`` and ``dim``."""
    colors = " ".join(f"WHEN '{status}' THEN '{color}'" for status, color in M.STATUS_COLORS.items())
    _define(spark, name, f"""
        SELECT station_id, hour_ts, station_id_hour_ts, station_name, short_name, lat, lon, capacity,
               available_bikes, available_docks, occupancy, occupancy_rate, last_reported_ts,
               CASE WHEN occupancy_rate <= {M.EMPTY_AT}D THEN '{M.CRITICAL_EMPTY}'
                    WHEN occupancy_rate >= {M.FULL_AT}D THEN '{M.CRITICAL_FULL}'
                    ELSE '{M.NORMAL}' END AS station_status,
               CASE station_status {colors} END AS point_color
        FROM (
            SELECT f.*, d.name AS station_name, d.short_name, d.lat, d.lon, d.capacity,
                   avg_bikes_available AS available_bikes, avg_docks_available AS available_docks,
                   capacity - avg_docks_available AS occupancy,
                   IF(capacity > 0, rint(occupancy / IF(capacity > 0, capacity, NULL) * 100D * 100D) / 100D + 0D, 0D)
                       AS occupancy_rate
            FROM {fact} f LEFT JOIN {dim} d ON f.station_id = d.station_id)""")
