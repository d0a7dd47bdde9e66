"""Occupancy, rounded rate, status, colour and key on hand-made cases."""

import pytest
from pyspark.sql import functions as F

from dockwise.functions import metrics as M
from dockwise.plans import models

# capacity, mean docks, expected occupancy, rate, status (made up for the test)
CASES = [
    (20, 18.0, 2.0, 10.0, "Critical Empty"),
    (20, 2.0, 18.0, 90.0, "Critical Full"),
    (19, 17.0, 2.0, 10.53, "Normal"),
    (19, 2.0, 17.0, 89.47, "Normal"),
    (25000, 22499.0, 2501.0, 10.0, "Critical Empty"),
    (32, 31.0, 1.0, 3.12, "Critical Empty"),
    (20, 25.0, -5.0, -25.0, "Critical Empty"),
    (0, 0.0, 0.0, 0.0, "Critical Empty"),
    (None, 5.0, None, 0.0, "Critical Empty"),
    (20, None, None, None, "Normal"),
]


def test_rate_and_status_edge_cases(spark):
    df = spark.createDataFrame(
        [(str(i), c, d) for i, (c, d, *_rest) in enumerate(CASES)],
        "station_id string, capacity bigint, docks double",
    )
    fact = df.select(
        "station_id", F.lit(None).cast("timestamp").alias("hour_ts"), F.lit("k").alias("station_id_hour_ts"),
        F.lit(1.0).alias("avg_bikes_available"), F.col("docks").alias("avg_docks_available"),
        F.lit(None).cast("bigint").alias("last_reported_ts"),
    )
    dim = df.select("station_id", F.lit("n").alias("name"), F.lit("s").alias("short_name"),
                    F.lit(1.0).alias("lat"), F.lit(1.0).alias("lon"), "capacity")
    got = {r.station_id: r for r in models.station_report(fact, dim).collect()}
    for i, (_, _, occ, rate, status) in enumerate(CASES):
        row = got[str(i)]
        assert row.occupancy == occ
        assert row.occupancy_rate == rate
        assert row.station_status == status
        assert row.point_color == M.STATUS_COLORS[status]


def test_negative_zero_rate_is_zero(spark):
    df = spark.createDataFrame([(20, 20.0)], "capacity bigint, docks double")
    (rate,) = df.select(M.occupancy_rate(F.col("capacity") - F.col("docks"), F.col("capacity"))).first()
    assert rate == 0.0 and str(rate) == "0.0"


def test_status_thresholds(spark):
    df = spark.createDataFrame([(10.0,), (90.0,), (50.0,), (None,)], "rate double")
    got = [r[0] for r in df.select(M.station_status(F.col("rate"))).collect()]
    assert got == ["Critical Empty", "Critical Full", "Normal", "Normal"]


def test_bike_basis_example(spark):
    # 15 bikes at capacity 20 give 75.0 and Normal (made up for the test).
    fact = spark.createDataFrame(
        [("1", None, "k", 15.0, 3.0, None)],
        "station_id string, hour_ts timestamp, station_id_hour_ts string, avg_bikes_available double, "
        "avg_docks_available double, last_reported_ts bigint")
    dim = spark.createDataFrame([("1", "A", "a", 1.0, 1.0, 20)],
                                "station_id string, name string, short_name string, lat double, lon double, capacity bigint")
    row = models.station_report(fact, dim, basis="bikes").first()
    assert (row.occupancy, row.occupancy_rate, row.station_status) == (15.0, 75.0, "Normal")


def test_station_hour_key(spark):
    df = spark.createDataFrame([("1", "2025-11-05 10:00:00")], "s string, h string")
    (key,) = df.select(M.station_hour_key(F.col("s"), F.to_timestamp("h"))).first()
    assert key == "e7ee3eec4186e3f4cdf3466de69de274"


def test_key_of_null_station_is_null(spark):
    df = spark.createDataFrame([(None, "2025-11-05 10:00:00")], "s string, h string")
    assert df.select(M.station_hour_key(F.col("s"), F.to_timestamp("h"))).first()[0] is None


@pytest.mark.parametrize("x,expected", [(10.005, 10.01), (0.125, 0.12), (0.135, 0.14), (-2.5, -2.5),
                                        (3.125, 3.12)])
def test_round_half_even_on_doubles(spark, x, expected):
    # Ties are judged on the scaled double: 0.125 * 100 is exactly 12.5 (to
    # even: 12), while 10.005 * 100 is 1000.5000000000001 (up: 1001).
    (got,) = spark.createDataFrame([(x,)], "x double").select(M.round_half_even(F.col("x"))).first()
    assert got == expected


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    (d,) = df.select(M.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()
    assert d == pytest.approx(111.195, abs=0.01)
