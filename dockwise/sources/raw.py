"""Scans of the raw tables by name, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise import schemas


def table_path(source_dir: str, name: str) -> str:
    """Location of raw table ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan raw table ``name`` with its declared schema.

    Column pruning and filters reach the Parquet scan, so callers select and
    filter as late as they like.
    """
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(source_dir, name))


def status(spark: SparkSession, source_dir: str) -> DataFrame:
    """The status snapshots table."""
    return read_raw(spark, source_dir, "status_snapshots")


def catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The station catalog table."""
    return read_raw(spark, source_dir, "station_catalog")


def fetch_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fetch log table."""
    return read_raw(spark, source_dir, "fetch_log")


def feed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed feed documents table."""
    return read_raw(spark, source_dir, "feed_documents")


def bike_systems(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bike systems table."""
    return read_raw(spark, source_dir, "bike_systems")
