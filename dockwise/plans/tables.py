"""Raw-table maintenance and stored-table operations: compaction of double
appends, latest record per document key, duplicate and load audits, schema
probes, high-water marks, incremental raw loads, declared reads, replace,
append, guarded refresh, copy, create-if-absent, materialisation, keyed
upsert and key-ordered writes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise import schemas
from dockwise.functions import text, timeutil
from dockwise.operators.latest import distinct_records, latest_per_key
from dockwise.plans import models, views
from dockwise.session import prepare, run_folder
from dockwise.sources import raw, store

RECORD_KEY = ["fetch_id", "record_index"]


# Scalars -------------------------------------------------------------------

def midpoint_hour(status: DataFrame) -> dt.datetime:
    """The hour halfway between the earliest and latest fetched_at (UTC)."""
    lo, hi = timeutil.scalars(status, F.min("fetched_at"), F.max("fetched_at"))
    return (lo + (hi - lo) / 2).replace(minute=0, second=0, microsecond=0)


def high_water_mark(spark: SparkSession, path: str, schema: T.StructType = schemas.STATUS_SNAPSHOTS
                    ) -> dt.datetime | None:
    """Largest fetched_at stored at ``path``; None when the table is missing
    or holds no rows.  Any other failure propagates: it is not an empty mark."""
    if not store.exists(spark, path):
        return None
    return timeutil.scalar(store.read_stored(spark, path, schema), F.max("fetched_at"))


# Raw-table operators ------------------------------------------------------

def _in_repeated(status: DataFrame) -> tuple[DataFrame, list[F.Column]]:
    """The keys of records stored more than once, and the condition that joins them to ``status``.

    Records are counted by their two key columns alone.  The repeated keys are
    stored, so that the planner knows their size.
    """
    spark = status.sparkSession
    path = run_folder(spark, "repeated-records")
    repeated = status.groupBy(*RECORD_KEY).count().where("count > 1")
    repeated.select(*(F.col(c).alias(f"repeated_{c}") for c in RECORD_KEY)).write.parquet(path)
    return spark.read.parquet(path), [F.col(c).eqNullSafe(F.col(f"repeated_{c}")) for c in RECORD_KEY]


def without_copies(status: DataFrame) -> DataFrame:
    """Each record once.  Only repeated records are shuffled whole, unless they are very many."""
    repeated, same = _in_repeated(status)
    once = status.join(repeated, same, "left_anti")
    return once.unionAll(distinct_records(status.join(repeated, same, "left_semi"), RECORD_KEY))


def duplicate_snapshots(status: DataFrame) -> DataFrame:
    """Records stored more than once, with their copy count and whether all
    copies are equal in every column (NULL equal to NULL).

    Whole rows are read and compared only for records that are repeated.  A
    record is identical when all its rows fold into a single version.
    """
    status = status.join(*_in_repeated(status), "left_semi")
    whole = F.struct(*[F.col(c) for c in status.columns])
    versions = status.groupBy(*RECORD_KEY, whole.alias("row")).agg(F.count(F.lit(1)).alias("n"))
    per_record = versions.groupBy(*RECORD_KEY).agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("row.station_id").alias("station_id"),
        F.min("row.fetched_at").alias("fetched_at"),
    )
    return per_record.select(
        *RECORD_KEY, "station_id", "fetched_at", "copies", (F.col("versions") == 1).alias("identical"),
    )


def keep_latest_per_key(status: DataFrame) -> DataFrame:
    """Last record of each station within each document."""
    return latest_per_key(status, ["fetch_id", "station_id"], ["record_index"], columns=status.columns)


def load_audit(fetch_log: DataFrame, status: DataFrame) -> DataFrame:
    """Per status fetch attempt: records reported against rows landed."""
    landed = status.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_distinct("record_index").alias("distinct_records"),
    )
    attempts = fetch_log.where(F.col("feed") == "station_status").select(
        "fetch_id", "system_id", "attempt", "requested_at", "http_status", "records")
    joined = attempts.join(landed, "fetch_id", "left")
    rows = F.coalesce("rows_loaded", F.lit(0))
    distinct = F.coalesce("distinct_records", F.lit(0))
    return joined.select(
        "fetch_id", "system_id", "attempt", "requested_at", "http_status", "records",
        rows.alias("rows_loaded"), distinct.alias("distinct_records"),
        (rows - distinct).alias("copies"),
        (F.col("records") - distinct).alias("missing"),
        (rows == 0).alias("empty"),
    )


def schema_probe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column count and emptiness of each raw table: schema from the file
    footers, emptiness from a one-row probe."""
    rows = []
    for name in schemas.RAW_TABLES:
        df = spark.read.parquet(raw.table_path(source_dir, name))
        rows.append((name, len(df.schema.fields), df.isEmpty()))
    out = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("column_count", T.IntegerType()),
        T.StructField("is_empty", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, out)


def read_logical(spark: SparkSession, source_dir: str, logical_name: str) -> DataFrame:
    """Read a raw table by its logical warehouse name with its declared schema."""
    stored = schemas.LOGICAL_NAMES.get(logical_name, logical_name)
    if stored not in schemas.RAW_TABLES:
        raise store.MissingTable(logical_name)
    return store.read_stored(spark, raw.table_path(source_dir, stored), schemas.RAW_TABLES[stored])


def incremental_append(spark: SparkSession, staging: DataFrame, target_path: str) -> DataFrame | None:
    """Append the staging rows fetched after the target's mark, in one write.

    The mark is a literal by the time the filter is built, so it reaches the
    staging scan as a pushed filter.  Returns the appended rows (read back
    from the target), or None when nothing was newer.
    """
    mark = high_water_mark(spark, target_path)
    new = staging if mark is None else staging.where(F.col("fetched_at") > F.lit(mark))
    if new.isEmpty():
        return None
    store.append(new, target_path)
    back = store.read_stored(spark, target_path, schemas.STATUS_SNAPSHOTS)
    return back if mark is None else back.where(F.col("fetched_at") > F.lit(mark))


def created_definition(spark: SparkSession, schema: T.StructType, path: str,
                       sort_key=("station_id", "fetched_at")) -> DataFrame:
    """Create the table at ``path`` when absent and describe its definition."""
    definition = text.conformed_schema(schema, not_null=sort_key)
    store.create_if_absent(spark, path, definition)
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(definition.fields)]
    out = T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, out)


def materialize_dim(spark: SparkSession, catalog_path: str, name: str, path: str, materialized: str = "table"
                    ) -> DataFrame:
    """The station dimension of the catalog at ``catalog_path``: stored as a table at
    ``path``, or as view ``name``, which follows later changes of the catalog."""
    if materialized == "table":
        store.replace(models.dim_station(store.read_stored(spark, catalog_path, schemas.STATION_CATALOG)), path)
        return models.read_dim(spark, path)
    if materialized == "view":
        views.define_dim_station(spark, name, catalog_path)
        return spark.table(name)
    raise ValueError("materialized must be 'table' or 'view'")


def load_undeclared(spark: SparkSession, sources: dict[str, DataFrame], folder: str) -> DataFrame:
    """Store tables without a declared schema by the general type rules and list what was stored.

    Each table goes to ``folder`` under its name; lists become JSON text.
    Returns one row per stored column: its type, the table's rows, its NULLs and
    the null items inside its JSON arrays.
    """
    listed = []
    for name, df in sources.items():
        stored_schema = text.conformed_schema(df.schema)
        store.replace(text.conform_types(df), f"{folder}/{name}")
        stored = store.read_stored(spark, f"{folder}/{name}", stored_schema)
        lists = {f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)}

        def null_items(column: str) -> F.Column:
            items = F.from_json(F.col(column), "array<string>")
            return F.sum(F.coalesce(F.size(F.filter(items, lambda x: x.isNull())), F.lit(0)))

        described = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("stored_type"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(f.name).isNull()).alias("nulls"),
                F.coalesce(null_items(f.name) if f.name in lists else F.lit(0), F.lit(0)).cast("bigint")
                .alias("null_items"),
            )
            for f in stored_schema.fields
        ]
        listed.append(stored.agg(F.array(*described).alias("columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionAll, listed)


# Jobs ----------------------------------------------------------------------

def run_dedupe_raw_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the raw status table without repeated copies."""
    prepare(spark)
    path = f"{run_folder(spark, 'raw_station_status')}/raw_station_status"
    compact = without_copies(raw.status(spark, source_dir))
    store.replace(compact.sortWithinPartitions("station_id", "fetched_at"), path)
    return store.read_stored(spark, path, schemas.STATUS_SNAPSHOTS)


def run_keep_latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last record of each station within each status document."""
    prepare(spark)
    return keep_latest_per_key(raw.status(spark, source_dir))


def run_duplicate_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status records stored more than once."""
    prepare(spark)
    return duplicate_snapshots(raw.status(spark, source_dir))


def run_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per status fetch attempt: records reported against rows landed."""
    prepare(spark)
    return load_audit(raw.fetch_log(spark, source_dir), raw.status(spark, source_dir))


def run_schema_probe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column count and emptiness of each raw table."""
    return schema_probe(spark, source_dir)


def run_high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The status table's largest fetched_at and its row count."""
    prepare(spark)
    return raw.status(spark, source_dir).agg(
        F.max("fetched_at").alias("mark"), F.count(F.lit(1)).alias("rows"))


def run_incremental_raw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all snapshots; the target starts with those loaded before the
    midpoint hour; append what is newer than its mark."""
    prepare(spark)
    staging = raw.status(spark, source_dir)
    target = f"{run_folder(spark, 'raw_station_status')}/raw_station_status"
    store.append(staging.where(F.col("loaded_at") < F.lit(midpoint_hour(staging))), target)
    appended = incremental_append(spark, staging, target)
    return appended if appended is not None else staging.where(F.lit(False))


def run_read_declared_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw status table read by its logical name."""
    prepare(spark)
    return read_logical(spark, source_dir, "raw_station_status")


def run_replace_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill the target with an early fact, then replace it with the full one."""
    prepare(spark)
    status = raw.status(spark, source_dir)
    path = f"{run_folder(spark, 'hourly_fact')}/hourly_fact"
    cut = midpoint_hour(status)
    store.replace(models.hourly_fact(status.where(F.col("loaded_at") < F.lit(cut))), path)
    store.replace(models.hourly_fact(status), path)
    return spark.read.parquet(path).select(*schemas.HOURLY_FACT_COLUMNS)


def run_append_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append two batches split at the midpoint hour to a new table."""
    prepare(spark)
    status = raw.status(spark, source_dir)
    path = f"{run_folder(spark, 'raw_station_status')}/raw_station_status"
    cut = F.lit(midpoint_hour(status))
    store.append(status.where(F.col("loaded_at") < cut), path)
    store.append(status.where(F.col("loaded_at") >= cut), path)
    return store.read_stored(spark, path, schemas.STATUS_SNAPSHOTS)


def catalog_window(catalog: DataFrame, end: dt.datetime, hours: int = 24) -> DataFrame:
    """Catalog rows fetched in the ``hours`` before ``end``, ``end`` included."""
    start = end - dt.timedelta(hours=hours)
    return catalog.where((F.col("fetched_at") > F.lit(start)) & (F.col("fetched_at") <= F.lit(end)))


def guarded_info_refresh(source: DataFrame, path: str) -> bool:
    """Replace the raw information table with the cleaned, conformed source,
    unless the source is empty."""
    return store.guarded_replace(text.conform_types(text.clean_text_columns(source)), path)


def run_guarded_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh from the last day of the catalog over a target built from the
    day before it."""
    prepare(spark)
    catalog = raw.catalog(spark, source_dir)
    latest = timeutil.scalar(catalog, F.max("fetched_at"))
    path = f"{run_folder(spark, 'raw_station_info')}/raw_station_info"
    guarded_info_refresh(catalog_window(catalog, latest - dt.timedelta(hours=24)), path)
    guarded_info_refresh(catalog_window(catalog, latest), path)
    return spark.read.parquet(path)


def run_copy_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the fetch log into a target that already holds rows, replacing them."""
    prepare(spark)
    log = raw.fetch_log(spark, source_dir)
    path = f"{run_folder(spark, 'fetch_log_copy')}/fetch_log"
    store.copy_table(log.where(F.col("attempt") > 1), path, mode="append")
    store.copy_table(log, path, mode="replace")
    return store.read_stored(spark, path, schemas.FETCH_LOG)


def run_create_table_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the conformed raw status table if absent; describe it."""
    prepare(spark)
    schema = spark.read.parquet(raw.table_path(source_dir, "status_snapshots")).schema
    path = f"{run_folder(spark, 'raw_station_status')}/raw_station_status"
    return created_definition(spark, schema, path)


def run_materialize_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension materialised as a table."""
    prepare(spark)
    path = f"{run_folder(spark, 'dim_station')}/dim_station"
    return materialize_dim(spark, raw.table_path(source_dir, "station_catalog"), "dim_station", path)


def run_report_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Define the models as views over half-filled raw tables, load the rest of the
    data, and read the report view."""
    prepare(spark)
    folder, run = run_folder(spark, "report_views"), uuid.uuid4().hex[:12]
    status, catalog = raw.status(spark, source_dir), raw.catalog(spark, source_dir)
    status_path, catalog_path = f"{folder}/raw_station_status", f"{folder}/raw_station_info"
    cut = F.lit(midpoint_hour(status))
    early = F.coalesce(F.col("loaded_at") < cut, F.lit(False))
    store.append(status.where(early), status_path)
    store.replace(catalog.where(F.col("fetched_at") < cut), catalog_path)
    fact, dim, report = f"hourly_fact_{run}", f"dim_station_{run}", f"station_report_{run}"
    views.define_hourly_fact(spark, fact, status_path)
    views.define_dim_station(spark, dim, catalog_path)
    views.define_station_report(spark, report, fact, dim)
    store.append(status.where(~early), status_path)
    store.replace(catalog, catalog_path)
    return spark.table(report)


def run_keyed_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact of early-loaded rows, then upsert the fact of the rest."""
    prepare(spark)
    status = raw.status(spark, source_dir)
    cut = F.lit(midpoint_hour(status))
    path = f"{run_folder(spark, 'hourly_fact')}/hourly_fact"
    models.write_keyed(models.hourly_fact(status.where(F.col("loaded_at") < cut)), path)
    new = models.with_hour_date(models.hourly_fact(status.where(F.col("loaded_at") >= cut)))
    store.upsert(spark, new, path, "station_id_hour_ts", "hour_date", schemas.HOURLY_FACT_TABLE)
    return models.read_fact(spark, path)


def run_key_ordered_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact written by date, key-ordered in each file, read back."""
    prepare(spark)
    path = f"{run_folder(spark, 'hourly_fact')}/hourly_fact"
    models.write_keyed(models.hourly_fact(raw.status(spark, source_dir)), path)
    return store.read_stored(spark, path, schemas.HOURLY_FACT_TABLE)


def run_jdbc_staging_transfer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all snapshots in an embedded in-memory database in batches, read
    them back in chunks of at most 20,000 rows, keep the result as a table
    and drop the database."""
    from dockwise.sources import jdbc

    prepare(spark)
    status = raw.status(spark, source_dir)
    url = jdbc.embedded_url()
    try:
        jdbc.write_staging(status, url, "RAW_STATION_STATUS")
        back = jdbc.read_staging(spark, url, "RAW_STATION_STATUS")
        back = back.select(*text.complex_to_json(status).columns)
        path = f"{run_folder(spark, 'staging_copy')}/raw_station_status"
        store.replace(back, path)
    finally:
        jdbc.drop_embedded(spark, url)
    return spark.read.parquet(path)
