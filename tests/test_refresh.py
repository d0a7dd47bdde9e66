"""The hourly refresh over two batches keeps the fact equal to a
recomputation from its own raw table, and repair mode gives the same."""

import pytest
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.plans import models, refresh
from dockwise.session import run_folder
from dockwise.sources import raw, store


def rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


def two_batches(spark, src, recompute):
    docs = raw.feed_documents(spark, src)
    lo, hi = docs.agg(F.min("landed_at"), F.max("landed_at")).first()
    first = docs.where(F.col("landed_at") < F.lit(lo + (hi - lo) / 2))
    folder = run_folder(spark, "refresh_two")
    refresh.hourly_refresh(spark, first, folder, recompute=recompute)
    report = refresh.hourly_refresh(spark, docs, folder, recompute=recompute)
    return folder, report


def test_two_batches_keep_fact_consistent(spark, data_root):
    src = f"{data_root}/sf0.01"
    folder, report = two_batches(spark, src, "hours")
    stored_raw = store.read_stored(spark, f"{folder}/raw_station_status", schemas.RAW_STATUS_TABLE)
    assert stored_raw.groupBy("fetch_id", "record_index").count().where("count > 1").count() == 0
    fact = models.read_fact(spark, f"{folder}/hourly_fact")
    assert rows(fact) == rows(models.hourly_fact(stored_raw.drop("fetch_date", "load_id")))
    assert report.count() == fact.count()
    # The same input again changes nothing.
    before = rows(report)
    again = refresh.hourly_refresh(spark, raw.feed_documents(spark, src), folder)
    assert rows(again) == before


def test_repair_mode_gives_the_same_fact(spark, data_root):
    src = f"{data_root}/sf0.01"
    by_hours, _ = two_batches(spark, src, "hours")
    by_dates, _ = two_batches(spark, src, "dates")
    assert rows(models.read_fact(spark, f"{by_hours}/hourly_fact")) == \
        rows(models.read_fact(spark, f"{by_dates}/hourly_fact"))


def test_second_identical_status_load_appends_nothing(spark, data_root):
    src = f"{data_root}/sf0.01"
    docs = raw.feed_documents(spark, src)
    path = f"{run_folder(spark, 'load')}/raw_station_status"
    first = refresh.load_status_feed(spark, docs, path)
    n = first.count()
    assert n > 0
    assert refresh.load_status_feed(spark, docs, path) is None
    stored = store.read_stored(spark, path, schemas.RAW_STATUS_TABLE)
    assert stored.count() == n
    assert stored.groupBy("fetch_id", "record_index").count().where("count > 1").count() == 0


def test_rows_of_a_stopped_load_count_for_nothing(spark, small, monkeypatch):
    docs = raw.feed_documents(spark, small)
    lo, hi = docs.agg(F.min("landed_at"), F.max("landed_at")).first()
    first = docs.where(F.col("landed_at") < F.lit(lo + (hi - lo) / 2))
    path = f"{run_folder(spark, 'stopped')}/raw_station_status"

    def stop(*_):
        raise refresh.StopRun

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "finish_load", stop)
        try:
            refresh.load_status_feed(spark, first, path)
        except refresh.StopRun:
            pass
    # More documents land before the rerun, so the batch has another name.
    refresh.load_status_feed(spark, docs, path)
    clean = f"{run_folder(spark, 'clean')}/raw_station_status"
    refresh.load_status_feed(spark, docs, clean)
    assert rows(refresh.loaded_status(spark, path).drop("load_id", "loaded_at")) == \
        rows(refresh.loaded_status(spark, clean).drop("load_id", "loaded_at"))


@pytest.mark.parametrize("write", ["raw_station_status", "dim_station", "hourly_fact", "station_report"])
def test_a_later_run_finishes_what_a_stopped_one_left(spark, small, write):
    docs = raw.feed_documents(spark, small)
    lo, hi = docs.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    first = docs.where(F.col("fetched_at") < F.lit(lo + (hi - lo) / 2))

    def stop(done):
        if done == write:
            raise refresh.StopRun

    folder, clean = run_folder(spark, "stopped"), run_folder(spark, "clean")
    with pytest.raises(refresh.StopRun):
        refresh.hourly_refresh(spark, first, folder, observer=stop)
    # More documents land before the next run.
    report = refresh.hourly_refresh(spark, docs, folder)
    assert rows(report) == rows(refresh.hourly_refresh(spark, docs, clean))
    for table in ("hourly_fact", "dim_station"):
        assert rows(spark.read.parquet(f"{folder}/{table}")) == rows(spark.read.parquet(f"{clean}/{table}"))


def test_new_documents_alone_keep_stored_stations(spark, small):
    docs = raw.feed_documents(spark, small)
    info = docs.where("feed = 'station_information'")
    folder = run_folder(spark, "apart")
    refresh.hourly_refresh(spark, info, folder)
    one = info.orderBy(F.desc("fetched_at"), "doc_id").limit(1)
    refresh.hourly_refresh(spark, docs.where("feed = 'station_status'").unionByName(one), folder)
    whole = run_folder(spark, "whole")
    refresh.hourly_refresh(spark, docs, whole)
    assert rows(models.read_report(spark, f"{folder}/station_report")) == \
        rows(models.read_report(spark, f"{whole}/station_report"))
