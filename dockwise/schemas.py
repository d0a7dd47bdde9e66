"""Declared schemas of the raw tables and of the feed records.

Reading with a declared schema skips inference (no footer sampling at scale)
and makes an empty folder readable with the right columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

VEHICLE_TYPES = T.ArrayType(
    T.StructType(
        [
            T.StructField("vehicle_type_id", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    )
)

RENTAL_URIS = T.StructType(
    [T.StructField("android", T.StringType()), T.StructField("ios", T.StringType())]
)

STATUS_SNAPSHOTS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("record_index", T.IntegerType()),
        T.StructField("system_id", T.StringType()),
        T.StructField("num_bikes_available", T.LongType()),
        T.StructField("num_ebikes_available", T.LongType()),
        T.StructField("num_bikes_disabled", T.LongType()),
        T.StructField("num_docks_available", T.LongType()),
        T.StructField("num_docks_disabled", T.LongType()),
        T.StructField("is_installed", T.LongType()),
        T.StructField("is_renting", T.LongType()),
        T.StructField("is_returning", T.LongType()),
        T.StructField("last_reported", T.LongType()),
        T.StructField("vehicle_types_available", VEHICLE_TYPES),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

STATION_CATALOG = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("record_index", T.IntegerType()),
        T.StructField("system_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("rental_methods", T.ArrayType(T.StringType())),
        T.StructField("rental_uris", RENTAL_URIS),
        T.StructField("station_type", T.StringType()),
        T.StructField("external_id", T.StringType()),
        T.StructField("eightd_has_key_dispenser", T.BooleanType()),
        T.StructField("electric_bike_surcharge_waiver", T.BooleanType()),
        T.StructField("has_kiosk", T.BooleanType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

FETCH_LOG = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("system_id", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("response_bytes", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("feed_last_updated", T.LongType()),
        T.StructField("ttl", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

FEED_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("system_id", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

BIKE_SYSTEMS = T.StructType(
    [
        T.StructField("system_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("gbfs_version", T.StringType()),
        T.StructField("status_interval_s", T.IntegerType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("feed_url", T.StringType()),
        T.StructField("center_lat", T.DoubleType()),
        T.StructField("center_lon", T.DoubleType()),
    ]
)

RAW_TABLES = {
    "status_snapshots": STATUS_SNAPSHOTS,
    "station_catalog": STATION_CATALOG,
    "fetch_log": FETCH_LOG,
    "feed_documents": FEED_DOCUMENTS,
    "bike_systems": BIKE_SYSTEMS,
}

# Logical warehouse names of the two raw feed tables and the stored tables
# that hold them.
LOGICAL_NAMES = {
    "raw_station_status": "status_snapshots",
    "raw_station_info": "station_catalog",
}

# Records of the status feed as they appear inside data.stations.  The is_*
# flags are read as text because systems publish them as true/false or 1/0.
STATUS_RECORD = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("num_bikes_available", T.StringType()),
        T.StructField("num_ebikes_available", T.StringType()),
        T.StructField("num_bikes_disabled", T.StringType()),
        T.StructField("num_docks_available", T.StringType()),
        T.StructField("num_docks_disabled", T.StringType()),
        T.StructField("is_installed", T.StringType()),
        T.StructField("is_renting", T.StringType()),
        T.StructField("is_returning", T.StringType()),
        T.StructField("last_reported", T.StringType()),
        T.StructField("vehicle_types_available", T.StringType()),
    ]
)

INFO_RECORD = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lon", T.StringType()),
        T.StructField("capacity", T.StringType()),
        T.StructField("rental_methods", T.StringType()),
        T.StructField("rental_uris", T.StringType()),
        T.StructField("station_type", T.StringType()),
        T.StructField("external_id", T.StringType()),
        T.StructField("eightd_has_key_dispenser", T.StringType()),
        T.StructField("electric_bike_surcharge_waiver", T.StringType()),
        T.StructField("has_kiosk", T.StringType()),
    ]
)

DIM_STATION_COLUMNS = [
    "station_id", "name", "short_name", "region_id", "lat", "lon", "capacity",
    "rental_methods", "station_type", "external_id", "eightd_has_key_dispenser",
    "electric_bike_surcharge_waiver",
]

HOURLY_FACT_COLUMNS = [
    "station_id", "hour_ts", "avg_bikes_available", "avg_docks_available",
    "last_reported_ts", "station_id_hour_ts",
]

STATION_REPORT_COLUMNS = [
    "station_id", "hour_ts", "station_id_hour_ts", "station_name", "short_name",
    "lat", "lon", "capacity", "available_bikes", "available_docks", "occupancy",
    "occupancy_rate", "last_reported_ts", "station_status", "point_color",
]

DIM_STATION = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("rental_methods", T.ArrayType(T.StringType())),
        T.StructField("station_type", T.StringType()),
        T.StructField("external_id", T.StringType()),
        T.StructField("eightd_has_key_dispenser", T.BooleanType()),
        T.StructField("electric_bike_surcharge_waiver", T.BooleanType()),
    ]
)

# Stored fact and report tables carry hour_date, the UTC date of hour_ts, as
# their partition column.
HOURLY_FACT_TABLE = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("hour_ts", T.TimestampType()),
        T.StructField("avg_bikes_available", T.DoubleType()),
        T.StructField("avg_docks_available", T.DoubleType()),
        T.StructField("last_reported_ts", T.LongType()),
        T.StructField("station_id_hour_ts", T.StringType()),
        T.StructField("hour_date", T.DateType()),
    ]
)

STATION_REPORT_TABLE = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("hour_ts", T.TimestampType()),
        T.StructField("station_id_hour_ts", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("available_bikes", T.DoubleType()),
        T.StructField("available_docks", T.DoubleType()),
        T.StructField("occupancy", T.DoubleType()),
        T.StructField("occupancy_rate", T.DoubleType()),
        T.StructField("last_reported_ts", T.LongType()),
        T.StructField("station_status", T.StringType()),
        T.StructField("point_color", T.StringType()),
        T.StructField("hour_date", T.DateType()),
    ]
)

# The raw status table as the refresh stores it: partitioned by fetch_date
# (the UTC date of fetched_at, for pruning) and load_id (the identity of the
# batch of landed documents that produced the rows).
RAW_STATUS_TABLE = T.StructType(STATUS_SNAPSHOTS.fields + [
    T.StructField("fetch_date", T.DateType()),
    T.StructField("load_id", T.StringType()),
])
