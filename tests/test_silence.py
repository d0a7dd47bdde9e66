"""Silences kept trigger by trigger equal those found over all rows at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockwise.sources import raw
from dockwise.streaming import silence
from dockwise.streaming.silence_sql import SILENT_STATIONS_SQL
from tests.compare import assert_same

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("hours", [5, 17])
def test_equals_reference_sql_however_split(spark, small, folder, hours):
    status = raw.status(spark, small).withColumn("part", F.floor(F.unix_seconds("loaded_at") / (hours * 3600))).cache()
    for i, part in enumerate(sorted(r[0] for r in status.select("part").distinct().collect())):
        batch = status.where(F.col("part") == part).drop("part")
        silence.watch_batch(batch, i, folder)
        if i % 2:  # the same trigger again, as after a stop
            silence.watch_batch(batch, i, folder)
    assert_same(silence.read_silences(spark, folder), SILENT_STATIONS_SQL, small)


def test_alerts_are_raised_withdrawn_and_split(spark, folder):
    # Made-up readings: minutes after noon at which each was fetched and loaded.
    def watch(batch, *reads):
        at = [(s, NOON + dt.timedelta(minutes=f), NOON + dt.timedelta(minutes=l)) for s, f, l in reads]
        rows = spark.createDataFrame(at, "station_id string, fetched_at timestamp, loaded_at timestamp")
        silence.watch_batch(rows, batch, folder)
        epoch = NOON.timestamp()
        found = silence.read_silences(spark, folder).select("station_id", F.unix_seconds("last_seen"), F.unix_seconds("seen_again"))
        return {(s, (a - epoch) / 60, b and (b - epoch) / 60) for s, a, b in found.collect()}

    assert watch(0, ("a", 0, 0), ("b", 0, 0)) == set()
    assert watch(1, ("b", 60, 60)) == set()  # exactly one hour is no silence
    assert watch(2, ("b", 61, 61)) == {("a", 0, None)}  # raised without a row of its own
    assert watch(3, (None, 400, 400)) == {("a", 0, None)}
    assert watch(4, ("a", 200, 200)) == {("a", 0, 200), ("b", 61, None)}
    assert watch(5, ("a", 90, 210), ("b", 110, 210), ("b", 170, 210)) == {("a", 0, 90), ("a", 90, 200)}
    assert watch(6, ("a", 45, 215), ("a", 145, 215), ("b", 1, 5000)) == set()


def test_settled_silences_are_read_with_recent_ones(spark, folder):
    # Made-up readings; the last is so late that the first silence can no longer change.
    hours = [0, 5, 6, 100]
    for batch, hour in enumerate(hours):
        at = NOON + dt.timedelta(hours=hour)
        rows = spark.createDataFrame([("a", at, at)], "station_id string, fetched_at timestamp, loaded_at timestamp")
        silence.watch_batch(rows, batch, folder)
    found = silence.read_silences(spark, folder).select(F.unix_seconds("last_seen"), F.unix_seconds("seen_again")).collect()
    assert {tuple((t - NOON.timestamp()) / 3600 for t in r) for r in found} == {(0, 5), (6, 100)}
