"""Rebalancing plans respect every surplus and deficit; the forecast beats
the majority baseline on held-out hours."""

import datetime as dt

from pyspark.sql import functions as F

from dockwise.plans import dashboard, models, operations
from dockwise.sources import raw


def test_transfers_respect_needs(spark, data_root):
    src = f"{data_root}/sf0.01"
    slice_sys = dashboard.hour_slice(spark, src, with_system=True)
    needs = {r.station_id: r for r in operations.station_needs(slice_sys).collect()}
    moves = operations.rebalancing_transfers(slice_sys).collect()
    assert moves
    out, into, per_system = {}, {}, {}
    for m in moves:
        assert m.bikes > 0 and m.distance_km >= 0
        assert needs[m.from_station_id].system_id == needs[m.to_station_id].system_id == m.system_id
        out[m.from_station_id] = out.get(m.from_station_id, 0) + m.bikes
        into[m.to_station_id] = into.get(m.to_station_id, 0) + m.bikes
        per_system[m.system_id] = per_system.get(m.system_id, 0) + m.bikes
    assert all(out[s] <= needs[s].surplus for s in out)
    assert all(into[s] <= needs[s].deficit for s in into)
    for system in per_system:
        surplus = sum(n.surplus for n in needs.values() if n.system_id == system)
        deficit = sum(n.deficit for n in needs.values() if n.system_id == system)
        assert per_system[system] == min(surplus, deficit)


def test_transfers_on_a_made_up_system(spark):
    # Two full and two empty stations invented for the test.
    rows = [("x", "f1", 40.0, -74.0, 20, 20.0, "Critical Full"),
            ("x", "f2", 40.1, -74.0, 20, 19.0, "Critical Full"),
            ("x", "e1", 40.0, -74.01, 20, 0.0, "Critical Empty"),
            ("x", "e2", 40.1, -74.01, 20, 1.0, "Critical Empty")]
    df = spark.createDataFrame(rows, "system_id string, station_id string, lat double, lon double, "
                                     "capacity bigint, occupancy double, station_status string")
    got = sorted((m.from_station_id, m.to_station_id, m.bikes)
                 for m in operations.rebalancing_transfers(df).collect())
    # Surpluses 3 and 2, deficits 3 and 2: the path pairs neighbours.
    assert sum(b for _, _, b in got) == 5
    assert ("f1", "e1", 3) in got and ("f2", "e2", 2) in got


def test_bikes_leave_a_town_only_when_it_cannot_use_them(spark):
    # Two towns 55 km apart, invented for the test, with 20 docks a station.
    # North has 3 bikes too many and lacks 6; south has 6 too many and lacks 3.
    full, empty = (20.0, "Critical Full"), (0.0, "Critical Empty")
    rows = [("x", "n1", 40.501, -74.001, 20, *full), ("x", "n2", 40.502, -74.002, 20, *empty),
            ("x", "n3", 40.503, -74.003, 20, *empty), ("x", "s1", 40.001, -74.001, 20, *full),
            ("x", "s2", 40.002, -74.002, 20, *full), ("x", "s3", 40.003, -74.003, 20, *empty)]
    df = spark.createDataFrame(rows, "system_id string, station_id string, lat double, lon double, "
                                     "capacity bigint, occupancy double, station_status string")
    moves = operations.rebalancing_transfers(df).collect()
    assert sum(m.bikes for m in moves if m.distance_km < 1) == 6
    assert sum(m.bikes for m in moves if m.distance_km > 50) == 3
    assert sum(m.bikes for m in moves) == 9


def test_forecast_beats_majority_on_held_out_hours(spark, data_root):
    report = models.report_from_tables(spark, f"{data_root}/sf0.01")
    lo, hi = report.agg(F.min("hour_ts"), F.max("hour_ts")).first()
    split = lo + (hi - lo) * 0.7
    accuracy, majority = operations.holdout_accuracy(report, split)
    assert accuracy > majority


def test_forecast_scores_each_station_once(spark, small):
    report = models.report_from_tables(spark, small)
    out = operations.stockout_forecast(report, raw.status(spark, small)).collect()
    ids = [r.station_id for r in out]
    assert len(ids) == len(set(ids)) and "" not in ids
    assert all(0.0 <= r.p_empty_next <= 1.0 for r in out)
    assert {r.hour_ts for r in out} == {report.agg(F.max("hour_ts")).first()[0]}
    assert all(r.forecast_hour - r.hour_ts == dt.timedelta(hours=1) for r in out)


def test_forecast_keeps_stations_not_polled_since_the_full_hour(spark, small):
    # Made-up snapshots that end at 09:02; "stopped" was last read over an hour before.
    reads = [("new", "09:02"), ("new", "08:40"), ("due", "08:45"), ("due", "07:45"), ("slow", "08:02"), ("stopped", "08:01")]
    status = spark.createDataFrame([(s, f"2026-03-02 {t}:00", 3, 7, 0) for s, t in reads],
                                   "station_id string, fetched_at string, num_bikes_available int, "
                                   "num_docks_available int, last_reported bigint")
    status = status.withColumn("fetched_at", F.to_timestamp("fetched_at"))
    report = models.station_report(models.hourly_fact(status), models.dim_station(raw.catalog(spark, small)))
    got = operations.stockout_forecast(report, status).select("station_id", F.hour("hour_ts")).collect()
    assert sorted(map(tuple, got)) == [("due", 8), ("new", 9), ("slow", 8)]
