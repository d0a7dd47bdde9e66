"""Shaping raw tables for a flat warehouse: complex-column detection and
JSON serialisation, type conformance, text cleaning and sort-key checks.

All of it is one projection per table; which columns to serialise is decided
from the schema, without scanning data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise import schemas
from dockwise.functions import text
from dockwise.session import prepare, run_folder
from dockwise.sources import raw, store

STATUS_SORT_KEY = ("station_id", "fetched_at")


class NullSortKey(Exception):
    """A sort-key column holds NULL, which a non-nullable key refuses."""


def detect_complex_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level list, map and struct columns of the raw tables, from the
    schemas stored in the files (footers only)."""
    rows = []
    for name in schemas.RAW_TABLES:
        schema = spark.read.parquet(raw.table_path(source_dir, name)).schema
        for f in schema.fields:
            kind = text.complex_kind(f.dataType)
            if kind:
                rows.append((name, f.name, kind))
    out = T.StructType([T.StructField(c, T.StringType()) for c in ("table_name", "column_name", "kind")])
    return spark.createDataFrame(rows, out)


def null_sort_keys(df: DataFrame, keys=STATUS_SORT_KEY,
                   record_key=("fetch_id", "record_index")) -> DataFrame:
    """One row per distinct (record, key column) where the key is NULL."""
    parts = [
        df.where(F.col(k).isNull()).select(*record_key, F.lit(k).alias("column_name"))
        for k in keys
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates()


def require_sort_keys(df: DataFrame, keys=STATUS_SORT_KEY) -> DataFrame:
    """Pass rows through, failing the task on a NULL sort key (checked inside
    the write, without a separate pass)."""
    return df.select(
        *[
            F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL sort key {c}"))).otherwise(F.col(c)).alias(c)
            if c in keys else F.col(c)
            for c in df.columns
        ]
    )


def write_with_sort_keys(df: DataFrame, path: str, keys=STATUS_SORT_KEY) -> None:
    """Clean text, conform types and append, refusing NULL sort keys."""
    cleaned = text.conform_types(text.clean_text_columns(df))
    store.append(require_sort_keys(cleaned, keys).sortWithinPartitions(*keys), path)


# Jobs ----------------------------------------------------------------------

def run_detect_complex_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """List, map and struct columns of the raw tables."""
    return detect_complex_columns(spark, source_dir)


def run_complex_to_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status snapshots with the vehicle-type list as compact JSON."""
    prepare(spark)
    return text.complex_to_json(raw.status(spark, source_dir))


def run_complex_to_json_spaced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows with lists and records as spaced JSON."""
    prepare(spark)
    return text.complex_to_json(raw.catalog(spark, source_dir), spaced=True)


def run_conform_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows cast to the warehouse type families."""
    prepare(spark)
    return text.conform_types(raw.catalog(spark, source_dir))


def run_clean_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows with NULL and 'None' text turned into ''."""
    prepare(spark)
    return text.clean_text_columns(raw.catalog(spark, source_dir))


def run_require_sort_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List NULL sort keys as given, then write the cleaned table, which
    refuses any NULL key that cleaning leaves."""
    prepare(spark)
    status = raw.status(spark, source_dir)
    write_with_sort_keys(status, f"{run_folder(spark, 'raw_station_status')}/raw_station_status")
    return null_sort_keys(status)
