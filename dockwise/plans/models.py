"""The three models: station dimension, hourly availability fact and the
occupancy report.

Plan shape at scale: the fact is one aggregation on (station_id, hour) that
combines map-side, so a hub station's many rows shrink to one partial row per
map task before the shuffle.  The dimension keeps the latest record per
station with a window group limit that also runs before the shuffle.  The report joins them on station_id; Catalyst and
adaptive execution broadcast the dimension only while its measured size is
under the broadcast threshold and fall back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.functions import metrics as M
from dockwise.functions.text import clean_text
from dockwise.operators.latest import latest_per_key
from dockwise.session import prepare, run_folder
from dockwise.sources import raw, store

DIM_TEXT_COLUMNS = ("name", "short_name", "region_id", "station_type", "external_id")


def dim_station(catalog: DataFrame) -> DataFrame:
    """Current record of every station: latest fetched_at, then highest
    record_index.  Text attributes have NULL and 'None' turned into ''."""
    needed = ["station_id", "fetched_at", "record_index"] + schemas.DIM_STATION_COLUMNS[1:]
    current = latest_per_key(
        catalog.select(*needed), ["station_id"], ["fetched_at", "record_index"],
        columns=schemas.DIM_STATION_COLUMNS,
    )
    return current.select(
        *[
            clean_text(F.col(c)).alias(c) if c in DIM_TEXT_COLUMNS else F.col(c)
            for c in schemas.DIM_STATION_COLUMNS
        ]
    )


def hourly_fact(status: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per station and UTC hour: mean bikes and docks over all snapshots and
    the latest report time.  A NULL station_id is read as ''.
    ``by`` names further columns to group by, which come first."""
    rows = status.select(
        *by,
        F.coalesce(F.col("station_id"), F.lit("")).alias("station_id"),
        M.hour_floor("fetched_at").alias("hour_ts"),
        "num_bikes_available",
        "num_docks_available",
        "last_reported",
    )
    grouped = rows.groupBy(*by, "station_id", "hour_ts").agg(
        F.avg("num_bikes_available").alias("avg_bikes_available"),
        F.avg("num_docks_available").alias("avg_docks_available"),
        F.max("last_reported").alias("last_reported_ts"),
    )
    return grouped.select(
        *by,
        *schemas.HOURLY_FACT_COLUMNS[:-1],
        M.station_hour_key("station_id", "hour_ts").alias("station_id_hour_ts"),
    )


def station_report(fact: DataFrame, dim: DataFrame, basis: str = "docks",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Each fact row with station attributes, occupancy, rate, status and colour.

    ``basis="docks"`` (the default) counts occupancy as capacity minus free
    docks; ``basis="bikes"`` counts available bikes instead.
    ``keep`` names extra fact columns to carry to the end of each row.
    """
    attrs = dim.select(
        "station_id",
        F.col("name").alias("station_name"),
        "short_name",
        "lat",
        "lon",
        "capacity",
    )
    return rate_report(fact.join(attrs, "station_id", "left"), basis, keep)


def rate_report(joined: DataFrame, basis: str = "docks", keep: tuple[str, ...] = ()) -> DataFrame:
    """Report columns from fact rows that already carry the station
    attributes (station_name, short_name, lat, lon, capacity)."""
    if basis not in ("docks", "bikes"):
        raise ValueError("basis must be 'docks' or 'bikes'")
    bikes = F.col("avg_bikes_available")
    docks = F.col("avg_docks_available")
    cap = F.col("capacity")
    occupancy = bikes if basis == "bikes" else cap - docks
    rated = joined.select(
        "station_id",
        "hour_ts",
        "station_id_hour_ts",
        "station_name",
        "short_name",
        "lat",
        "lon",
        "capacity",
        bikes.alias("available_bikes"),
        docks.alias("available_docks"),
        occupancy.cast("double").alias("occupancy"),
        M.occupancy_rate(occupancy, cap).alias("occupancy_rate"),
        "last_reported_ts",
        *keep,
    )
    with_status = rated.withColumn("station_status", M.station_status(F.col("occupancy_rate")))
    out = with_status.withColumn("point_color", M.status_color(F.col("station_status")))
    return out.select(*schemas.STATION_REPORT_COLUMNS, *keep)


def with_hour_date(df: DataFrame) -> DataFrame:
    """Add hour_date, the UTC date of hour_ts, the partition column of stored
    fact and report tables."""
    return df.withColumn("hour_date", F.to_date("hour_ts"))


# Stored tables -------------------------------------------------------------

def write_dim(dim: DataFrame, path: str) -> None:
    """Replace the stored dimension table."""
    store.replace(dim, path)


def write_keyed(df: DataFrame, path: str) -> None:
    """Replace a stored fact or report table: partitioned by hour_date and
    ordered by (station_id, hour_ts) in every file."""
    store.key_ordered_write(with_hour_date(df), path, "hour_date", ["station_id", "hour_ts"])


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored fact table (without its partition column)."""
    return store.read_stored(spark, path, schemas.HOURLY_FACT_TABLE).select(
        *schemas.HOURLY_FACT_COLUMNS
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored report table (without its partition column)."""
    return store.read_stored(spark, path, schemas.STATION_REPORT_TABLE).select(
        *schemas.STATION_REPORT_COLUMNS
    )


def read_dim(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored dimension table."""
    return store.read_stored(spark, path, schemas.DIM_STATION)


# Jobs ----------------------------------------------------------------------

def report_from_tables(spark: SparkSession, source_dir: str, basis: str = "docks") -> DataFrame:
    """The occupancy report as one lazy plan over the raw tables."""
    prepare(spark)
    fact = hourly_fact(raw.status(spark, source_dir))
    dim = dim_station(raw.catalog(spark, source_dir))
    return station_report(fact, dim, basis)


def build_dim_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the dimension from the catalog, replace the stored table, read it back."""
    prepare(spark)
    path = f"{run_folder(spark, 'dim_station')}/dim_station"
    write_dim(dim_station(raw.catalog(spark, source_dir)), path)
    return read_dim(spark, path)


def build_hourly_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact from all snapshots, write it keyed and read it back."""
    prepare(spark)
    path = f"{run_folder(spark, 'hourly_fact')}/hourly_fact"
    write_keyed(hourly_fact(raw.status(spark, source_dir)), path)
    return read_fact(spark, path)


def _build_report(spark: SparkSession, source_dir: str, basis: str) -> DataFrame:
    prepare(spark)
    folder = run_folder(spark, f"station_report_{basis}")
    dim_path, fact_path, report_path = (
        f"{folder}/dim_station", f"{folder}/hourly_fact", f"{folder}/station_report"
    )
    write_dim(dim_station(raw.catalog(spark, source_dir)), dim_path)
    write_keyed(hourly_fact(raw.status(spark, source_dir)), fact_path)
    report = station_report(read_fact(spark, fact_path), read_dim(spark, dim_path), basis)
    write_keyed(report, report_path)
    return read_report(spark, report_path)


def build_station_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write dimension and fact, join the stored tables into the report, write
    it keyed and read it back.  The join reads the stored dimension, whose
    file size lets the planner decide on a broadcast."""
    return _build_report(spark, source_dir, "docks")


def build_station_report_bike_basis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report variant whose occupancy is the available bikes."""
    return _build_report(spark, source_dir, "bikes")
