"""Outage cascades against reference SQL, and on stations made up for the test."""

import datetime as dt

import pytest

from dockwise.plans import cascades
from dockwise.plans.cascades_sql import OUTAGE_CASCADES_SQL
from tests.compare import assert_same

FIRST = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_equals_reference_sql(spark, data_root, tables):
    src = f"{data_root}/{tables}"
    assert_same(cascades.run_outage_cascades(spark, src), OUTAGE_CASCADES_SQL, src)


def test_long_chains_are_one_cascade_and_the_rest_stays_apart(spark):
    rows = []

    def outage(station, lat, start, hours, status="Critical Empty", lon=10.0):
        rows.extend((station, FIRST + dt.timedelta(hours=start + h), status, lat, lon) for h in range(hours))

    for i in range(40):  # each station takes over in the last hour of the one before, 440 m away
        outage(f"c{i:02}", 50 + i * 0.004, i, 2)
    outage("full", 50.001, 0, 5, "Critical Full")  # another status
    outage("later", 50.0, 2, 3)  # at the first station's place, after it, while its neighbour is empty
    outage("far", 51.0, 0, 5)
    outage("nowhere", 0.0, 0, 5, lon=0.0)
    for station in ("p", "q", "r"):  # one place, each overlapping only the next
        outage(station, 40.0, 2 * "pqr".index(station), 3)
    report = spark.createDataFrame(rows, "station_id string, hour_ts timestamp, station_status string, lat double, lon double")
    got = {(r.origin_station_id, r.episodes, r.stations, r.station_hours) for r in cascades.outage_cascades(report).collect()}
    assert got == {("c00", 41, 41, 83), ("p", 3, 3, 9)}
