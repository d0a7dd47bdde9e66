"""Stored-table operations: replace, append, guarded refresh, copy, create,
upsert, declared reads and marks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.plans import models, tables
from dockwise.sources import raw, store

H = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def fact_rows(spark, rows):
    df = spark.createDataFrame(rows, "station_id string, hour_ts timestamp, b double")
    return models.with_hour_date(df.select(
        "station_id", "hour_ts", F.col("b").alias("avg_bikes_available"),
        F.col("b").alias("avg_docks_available"), F.lit(None).cast("bigint").alias("last_reported_ts"),
        models.M.station_hour_key("station_id", "hour_ts").alias("station_id_hour_ts")))


def test_upsert_replaces_keys_and_keeps_the_rest(spark, folder):
    path = f"{folder}/fact"
    day2 = H + dt.timedelta(days=1)
    stored = fact_rows(spark, [("a", H, 1.0), ("a", H + dt.timedelta(hours=1), 2.0), ("b", day2, 3.0)])
    store.upsert(spark, stored, path, "station_id_hour_ts", "hour_date", schemas.HOURLY_FACT_TABLE)
    new = fact_rows(spark, [("a", H, 9.0), ("c", H, 4.0)])
    store.upsert(spark, new, path, "station_id_hour_ts", "hour_date", schemas.HOURLY_FACT_TABLE)
    store.upsert(spark, new, path, "station_id_hour_ts", "hour_date", schemas.HOURLY_FACT_TABLE)
    got = sorted((r.station_id, r.hour_ts.hour, r.avg_bikes_available)
                 for r in models.read_fact(spark, path).collect())
    assert got == [("a", H.hour, 9.0), ("a", H.hour + 1, 2.0), ("b", H.hour, 3.0), ("c", H.hour, 4.0)]


def test_upserted_dates_stay_sorted_and_compact(spark, folder):
    path = f"{folder}/fact"
    for value in (1.0, 2.0, 3.0):
        rows = [(f"s{i * 7 % 50:02}", H + dt.timedelta(hours=i % 3), value) for i in range(int(value), 150, 2)]
        store.upsert(spark, fact_rows(spark, rows).repartition(8), path, "station_id_hour_ts", "hour_date",
                     schemas.HOURLY_FACT_TABLE)
    files = {}
    for r in spark.read.parquet(path).select(F.input_file_name().alias("f"), "station_id", "hour_ts").collect():
        files.setdefault(r.f, []).append((r.station_id, r.hour_ts))
    assert len(files) == 1
    assert all(rows == sorted(rows) for rows in files.values())


def test_guarded_replace_and_copy(spark, folder):
    path = f"{folder}/t"
    full = spark.createDataFrame([(1,), (2,)], "x int")
    empty = full.where("x > 5")
    assert store.guarded_replace(full, path)
    assert not store.guarded_replace(empty, path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 2]
    assert not store.copy_table(empty, path, "append")
    assert store.copy_table(full, path, "append")
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 1, 2, 2]
    assert store.copy_table(full.where("x = 1"), path, "replace")
    assert [r.x for r in spark.read.parquet(path).collect()] == [1]
    with pytest.raises(ValueError):
        store.copy_table(full, path, "merge")


def test_replace_without_guard_empties_the_table(spark, folder):
    path = f"{folder}/t"
    store.replace(spark.createDataFrame([(1,)], "x int"), path)
    store.replace(spark.createDataFrame([], "y string"), path)
    assert spark.read.parquet(path).count() == 0


def test_create_if_absent_and_declared_reads(spark, folder):
    path = f"{folder}/raw"
    assert store.create_if_absent(spark, path, schemas.STATUS_SNAPSHOTS)
    assert not store.create_if_absent(spark, path, schemas.STATUS_SNAPSHOTS)
    empty = store.read_stored(spark, path, schemas.STATUS_SNAPSHOTS)
    assert empty.count() == 0 and empty.columns == schemas.STATUS_SNAPSHOTS.fieldNames()
    with pytest.raises(store.MissingTable):
        store.read_stored(spark, f"{folder}/nothing", schemas.STATUS_SNAPSHOTS)


def test_high_water_mark(spark, folder, small):
    path = f"{folder}/raw"
    assert tables.high_water_mark(spark, path) is None
    store.create_if_absent(spark, path, schemas.STATUS_SNAPSHOTS)
    assert tables.high_water_mark(spark, path) is None
    status = tables.raw.status(spark, small)
    store.append(status, path)
    latest = status.agg(F.max("fetched_at")).first()[0].replace(tzinfo=dt.timezone.utc)
    assert tables.high_water_mark(spark, path) == latest


def test_incremental_append_is_idempotent(spark, folder, small):
    status = tables.raw.status(spark, small)
    path = f"{folder}/raw"
    first = tables.incremental_append(spark, status, path)
    assert first.count() == status.count()
    assert tables.incremental_append(spark, status, path) is None
    assert store.read_stored(spark, path, schemas.STATUS_SNAPSHOTS).count() == status.count()


def test_read_logical_names(spark, small):
    assert tables.read_logical(spark, small, "raw_station_info").count() > 0
    with pytest.raises(store.MissingTable):
        tables.read_logical(spark, small, "no_such_table")


def test_key_ordered_files(spark, small):
    df = tables.run_key_ordered_write(spark, small)
    files = df.select(F.input_file_name().alias("f"), "station_id", "hour_ts").collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r.f, []).append((r.station_id, r.hour_ts))
    for rows in by_file.values():
        assert rows == sorted(rows)


def test_view_follows_its_source_and_table_does_not(spark, folder):
    def station(name, hour):
        row = {f.name: None for f in schemas.STATION_CATALOG.fields}
        row |= {"station_id": name, "record_index": 0, "name": name, "capacity": hour,
                "fetched_at": dt.datetime(2024, 5, 1, hour)}
        return spark.createDataFrame([tuple(row.values())], schemas.STATION_CATALOG)

    def capacities(df):
        return {r.station_id: r.capacity for r in df.collect()}

    catalog = f"{folder}/catalog"
    store.append(station("a", 1), catalog)
    tables.materialize_dim(spark, catalog, "dim_followed", f"{folder}/dim", "view")
    stored = tables.materialize_dim(spark, catalog, "dim_followed", f"{folder}/dim", "table")
    assert capacities(spark.table("dim_followed")) == capacities(stored) == {"a": 1}
    store.append(station("a", 2).unionByName(station("b", 3)), catalog)
    assert capacities(spark.table("dim_followed")) == {"a": 2, "b": 3}
    store.replace(station("c", 4), catalog)
    assert capacities(spark.table("dim_followed")) == {"c": 4}
    assert capacities(stored) == {"a": 1}


def test_only_repeated_records_are_shuffled_whole(spark, small):
    status = raw.status(spark, small)
    twice = status.where("fetch_id % 5 = 0")
    compact = tables.without_copies(status.unionAll(twice))
    plan = compact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2
    assert compact.exceptAll(status.dropDuplicates(["fetch_id", "record_index"])).isEmpty()
    assert compact.count() == status.select("fetch_id", "record_index").distinct().count()
