"""The declared data checks on the models and checks on the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise.functions import metrics as M
from dockwise.operators import quality as Q
from dockwise.plans import models
from dockwise.session import prepare, run_folder
from dockwise.sources import raw

# Columns the models read from each raw feed table.
REQUIRED_COLUMNS = {
    "station_catalog": [
        "station_id", "name", "lat", "lon", "capacity", "short_name", "region_id",
        "rental_methods", "station_type", "external_id", "eightd_has_key_dispenser",
        "electric_bike_surcharge_waiver",
    ],
    "status_snapshots": [
        "station_id", "num_bikes_available", "num_docks_available", "is_installed",
        "is_renting", "is_returning", "last_reported", "fetched_at",
    ],
}

# Station types a catalog may hold.
STATION_TYPES = ("classic", "lightweight", "virtual")


def model_checks(dim: DataFrame, fact: DataFrame, report: DataFrame) -> list[DataFrame]:
    """The eleven declared checks on the dimension, fact and report."""
    key = ["station_id_hour_ts", "station_id", "hour_ts"]
    return [
        Q.not_null(dim, "dim_station", ["station_id"]),
        Q.unique(dim, "dim_station", "station_id"),
        Q.not_null(fact, "hourly_fact", key),
        Q.unique(fact, "hourly_fact", "station_id_hour_ts"),
        Q.not_null(report, "station_report", key),
        Q.unique(report, "station_report", "station_id_hour_ts"),
        Q.accepted_values(report, "station_report", "station_status", M.STATUSES),
    ]


def check_suite(spark: SparkSession, source_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Build and write the three models, then run the checks on the stored tables."""
    prepare(spark)
    folder = run_folder(spark, "check_suite")
    dim_path, fact_path, report_path = (f"{folder}/{t}" for t in ("dim_station", "hourly_fact", "station_report"))
    models.write_dim(models.dim_station(raw.catalog(spark, source_dir)), dim_path)
    models.write_keyed(models.hourly_fact(raw.status(spark, source_dir)), fact_path)
    dim, fact = models.read_dim(spark, dim_path), models.read_fact(spark, fact_path)
    models.write_keyed(models.station_report(fact, dim), report_path)
    report = models.read_report(spark, report_path)
    return Q.run_suite(model_checks(dim, fact, report), fail_on_error)


def _column_results(df: DataFrame) -> DataFrame:
    return df.select("column_name", "failures", "passed")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null check on the status table's key and measure columns."""
    prepare(spark)
    status = raw.status(spark, source_dir)
    cols = ["station_id", "fetched_at", "num_bikes_available", "num_docks_available"]
    return _column_results(Q.not_null(status, "status_snapshots", cols))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniqueness check on the landed documents' identifiers."""
    prepare(spark)
    docs = raw.feed_documents(spark, source_dir)
    return _column_results(
        Q.unique(docs, "feed_documents", "doc_id").unionByName(Q.unique(docs, "feed_documents", "fetch_id"))
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station types outside the accepted list, with row counts."""
    prepare(spark)
    return Q.unaccepted_values(raw.catalog(spark, source_dir), "station_type", STATION_TYPES)


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns against the schemas stored in the files."""
    rows = []
    for table, required in REQUIRED_COLUMNS.items():
        schema = spark.read.parquet(raw.table_path(source_dir, table)).schema
        rows += [(table, c, present) for c, present in Q.required_columns(schema, required)]
    out = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("present", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, out)


def failing_not_null_rows(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    """The status rows failing the not-null check on ``column``."""
    return Q.not_null_rows(raw.status(spark, source_dir), column)


def repeated_document_values(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    """Repeated values of a landed-document identifier."""
    return Q.repeated_values(raw.feed_documents(spark, source_dir), column).select(
        column, F.col("rows"))
