"""Custom operators against brute force on small made-up inputs."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from dockwise.operators.asof import latest_before
from dockwise.operators.latest import latest_per_key
from dockwise.operators.nearest import nearest_in_group
from dockwise.operators.ranking import global_positions
from dockwise.operators.runs import change_versions, consecutive_runs, missing_periods

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def _haversine(a, b, c, d, r=6371.0088):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(7)
    # Made-up points: a dense city, a sparse region, the antimeridian, a pole
    # and a group with no right-hand points.
    pts = []
    for g, (lat0, lon0, spread) in enumerate([(40.7, -74.0, 0.05), (10.0, 20.0, 30.0),
                                              (0.0, 179.95, 0.2), (89.9, 0.0, 0.05)]):
        for i in range(60):
            pts.append((f"g{g}", f"p{g}-{i:03d}", lat0 + rnd.uniform(-spread, spread),
                        ((lon0 + rnd.uniform(-spread, spread) + 180) % 360) - 180, i % 3 == 0))
    pts.append(("lonely", "q", 1.0, 1.0, False))
    left = [(g, i, la, lo) for g, i, la, lo, is_right in pts if not is_right]
    right = [(g, i, la, lo) for g, i, la, lo, is_right in pts if is_right]
    ldf = spark.createDataFrame(left, "group string, left_id string, lat double, lon double")
    rdf = spark.createDataFrame(right, "group string, right_id string, lat double, lon double")
    got = {r.left_id: (r.right_id, r.distance_km) for r in nearest_in_group(ldf, rdf).collect()}
    for g, i, la, lo in left:
        cands = [(_haversine(la, lo, rla, rlo), rid) for rg, rid, rla, rlo in right if rg == g]
        if not cands:
            assert i not in got
            continue
        d, rid = min(cands)
        assert got[i][0] == rid
        assert got[i][1] == pytest.approx(d, rel=1e-9)


def test_global_positions(spark):
    rows = [(f"s{i:03d}", float(i % 7) if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, v double").repartition(5)
    got = global_positions(df, [F.col("v").asc_nulls_last(), F.col("id")]).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0.0, r[0]))
    assert [r.id for r in sorted(got, key=lambda r: r.position)] == [r[0] for r in expected]
    assert sorted(r.position for r in got) == list(range(1, 201))


def test_latest_before(spark):
    events = spark.createDataFrame([
        ("a", T0, 0, "v0"), ("a", T0, 1, "v1"), ("a", T0 + dt.timedelta(hours=2), 0, "v2"),
        ("b", T0 + dt.timedelta(hours=5), 0, "w"),
    ], "k string, t timestamp, i int, v string")
    probes = spark.createDataFrame([
        ("a", T0), ("a", T0 + dt.timedelta(hours=1)), ("a", T0 + dt.timedelta(hours=2)),
        ("a", T0 + dt.timedelta(hours=3)), ("b", T0), ("c", T0),
    ], "k string, at timestamp")
    got = {(r.k, r.at.replace(tzinfo=UTC)): r.v
           for r in latest_before(events, probes, "k", "t", "at", ["v"], "i").collect()}
    assert got == {
        ("a", T0): None,
        ("a", T0 + dt.timedelta(hours=1)): "v1",
        ("a", T0 + dt.timedelta(hours=2)): "v1",
        ("a", T0 + dt.timedelta(hours=3)): "v2",
        ("b", T0): None,
        ("c", T0): None,
    }


def test_latest_per_key(spark):
    df = spark.createDataFrame([
        ("a", 1, 0, "old"), ("a", 2, 0, "new"), ("a", 2, 0, "new"), ("b", 1, 3, "x"), ("b", 1, 1, "y"),
        (None, 1, 0, "n"),
    ], "k string, t int, i int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "i"]).collect()}
    assert got == {"a": "new", "b": "x", None: "n"}


def hours(*hs):
    return [T0 + dt.timedelta(hours=h) for h in hs]


def test_consecutive_runs(spark):
    rows = [("s", t, st) for t, st in zip(hours(0, 1, 2, 4, 5, 6), ["E", "E", "N", "E", "E", "F"])]
    df = spark.createDataFrame(rows, "s string, t timestamp, st string")
    got = sorted((r.st, r.start.hour, r.end.hour, r.periods) for r in consecutive_runs(df, ["s"], "t", "st").collect())
    assert got == [("E", 0, 1, 2), ("E", 4, 5, 2), ("F", 6, 6, 1), ("N", 2, 2, 1)]


def test_missing_periods(spark):
    df = spark.createDataFrame([("s", t) for t in hours(0, 1, 4, 5, 7)], "s string, t timestamp")
    got = sorted((r.gap_start.hour, r.gap_end.hour, r.missing) for r in missing_periods(df, ["s"], "t").collect())
    assert got == [(2, 3, 2), (6, 6, 1)]


def test_change_versions(spark):
    rows = [("s", t, n) for t, n in zip(hours(0, 3, 6, 9, 12), ["A", "A", None, None, "A"])]
    df = spark.createDataFrame(rows, "s string, t timestamp, n string")
    got = sorted((r.valid_from.hour, r.valid_to.hour if r.valid_to else None, r.n)
                 for r in change_versions(df, ["s"], "t", ["n"]).collect())
    assert got == [(0, 6, "A"), (6, 12, None), (12, None, "A")]
