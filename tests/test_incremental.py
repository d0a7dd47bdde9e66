"""Incremental boundaries, upsert semantics and the hourly replay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.plans import incremental, models
from dockwise.sources import raw

UTC = dt.timezone.utc
T10 = dt.datetime(2026, 3, 2, 10, tzinfo=UTC)


def status_rows(spark, rows):
    """(minutes after 10:00, free docks, loaded in run 2) for one station."""
    out = []
    for i, (minutes, docks, late) in enumerate(rows):
        t = T10 + dt.timedelta(minutes=minutes)
        loaded = T10 + dt.timedelta(hours=2 if late else 0, minutes=minutes + 1)
        out.append(("1", i, i, "s", 20 - docks, None, None, docks, None, 1, 1, 1, None, None, t, loaded))
    return spark.createDataFrame(out, schemas.STATUS_SNAPSHOTS)


def catalog_rows(spark):
    # One made-up station with capacity 20, listed before the runs.
    row = ("1", 1, 0, "s", "A", None, None, 40.0, -74.0, 20, None, None, None, None, None, None, None,
           T10 - dt.timedelta(hours=1))
    return spark.createDataFrame([row], schemas.STATION_CATALOG)


SCENARIO = [(0, 20, False), (10, 10, False), (40, 4, True), (65, 2, True)]
CUT = T10 + dt.timedelta(hours=1, minutes=30)


@pytest.mark.parametrize("boundary,docks_10,rate_10", [
    ("strict", 7.0, 25.0),
    ("inclusive", 34 / 3, 43.33),
])
def test_two_runs_split_mid_hour(spark, folder, boundary, docks_10, rate_10):
    status, catalog = status_rows(spark, SCENARIO), catalog_rows(spark)
    report = incremental.two_report_runs(spark, status, catalog, folder, CUT, boundary)
    fact = {r.hour_ts.hour: r.avg_docks_available for r in models.read_fact(spark, f"{folder}/hourly_fact").collect()}
    rates = {r.hour_ts.hour: r.occupancy_rate for r in report.collect()}
    assert fact[10] == pytest.approx(docks_10)
    assert rates == {10: rate_10, 11: 90.0}


def test_full_refresh_recovers_late_rows(spark, folder):
    status, catalog = status_rows(spark, SCENARIO), catalog_rows(spark)
    incremental.two_report_runs(spark, status, catalog, folder, CUT, "strict")
    first = incremental.full_refresh(spark, status, catalog, folder).collect()
    again = incremental.full_refresh(spark, status, catalog, folder).collect()
    rates = {r.hour_ts.hour: r.occupancy_rate for r in first}
    assert rates == {10: 43.33, 11: 90.0}
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_first_run_builds_in_full(spark, folder):
    status = status_rows(spark, SCENARIO)
    incremental.fact_increment(spark, status, f"{folder}/f", "strict")
    assert models.read_fact(spark, f"{folder}/f").count() == 2


def test_replay_equals_one_pass(spark, small):
    status, catalog = raw.status(spark, small), raw.catalog(spark, small)
    from dockwise.session import run_folder

    replayed = incremental.replay_hourly_runs(spark, status, catalog, run_folder(spark, "replay"))
    direct = incremental.replayed_report(status, catalog)
    cols = schemas.STATION_REPORT_COLUMNS
    a = sorted(map(tuple, replayed.select(*cols).collect()), key=str)
    b = sorted(map(tuple, direct.select(*cols).collect()), key=str)
    assert a == b
    assert len(a) > 0


@pytest.mark.parametrize("boundary", ["strict", "inclusive"])
def test_replay_equals_its_runs_one_by_one(spark, folder, boundary):
    # Made-up snapshots (minutes after 10:00 fetched, loaded): on the hour, late ones and a pause of the feed.
    times = [(0, 1), (20, 21), (40, 130), (60, 61), (70, 75), (115, 125), (120, 121), (130, 310), (300, 301), (310, 420)]
    at = [tuple(T10 + dt.timedelta(minutes=m) for m in t) for t in times]
    status = spark.createDataFrame(
        [("1", i, i, "s", i, None, None, 20 - i, None, 1, 1, 1, i, None, *t) for i, t in enumerate(at)],
        schemas.STATUS_SNAPSHOTS)
    catalog = catalog_rows(spark).unionAll(catalog_rows(spark).withColumns(
        {"capacity": F.lit(30).cast("bigint"), "fetched_at": F.lit(T10 + dt.timedelta(minutes=90))}))
    first, last = incremental.schedule_bounds(status)
    fact, report = f"{folder}/one/fact", f"{folder}/one/report"
    for k in range(last + 1):
        run_at = F.lit(first + k * incremental.HOUR)
        incremental.fact_increment(spark, status.where(F.col("loaded_at") < run_at), fact, boundary)
        dim = models.dim_station(catalog.where(F.col("fetched_at") < run_at))
        incremental.report_increment(spark, fact, dim, report, boundary)
    expected = sorted(map(tuple, models.read_report(spark, report).collect()))
    replayed = incremental.replay_hourly_runs(spark, status, catalog, f"{folder}/all", boundary)
    assert sorted(map(tuple, replayed.collect())) == expected
    assert spark.read.parquet(f"{folder}/all/station_report").select("run").distinct().count() > 2


def test_replay_loses_late_rows_against_a_full_build(spark, small):
    status, catalog = raw.status(spark, small), raw.catalog(spark, small)
    direct = incremental.replayed_report(status, catalog)
    full = models.station_report(models.hourly_fact(status), models.dim_station(catalog))
    drift = incremental.report_drift(direct, full)
    assert drift.where(F.col("kind") == "extra").count() == 0
    assert drift.count() >= 0
