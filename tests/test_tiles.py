"""Map tiles rolled up from finer ones equal a direct count."""

import math

from pyspark.sql import functions as F

from dockwise.plans import tiles
from dockwise.plans.tiles_sql import MAP_TILES_SQL
from tests.compare import assert_same


def test_tiles_equal_reference_sql(spark, small):
    assert_same(tiles.run_map_tiles(spark, small), MAP_TILES_SQL, small)


def test_stations_off_the_map_are_left_out(spark):
    # Made-up positions: only the first two are on the map.
    places = [(85.0511, -180.0), (-85.0511, 179.999), (85.06, 0.0), (0.0, 180.0), (math.nan, 0.0), (0.0, math.nan), (None, 0.0)]
    report = spark.createDataFrame([(*p, "Normal", None, 0.1) for p in places],
                                   "lat double, lon double, station_status string, capacity bigint, available_bikes double")
    got = tiles.map_tiles(report.withColumn("hour_ts", F.timestamp_seconds(F.lit(0))), deepest=3).collect()
    assert {(r.zoom, r.tile_x, r.tile_y, r.stations, r.capacity) for r in got if r.zoom} == {
        (z, x, y, 1, 0) for z in (1, 2, 3) for x, y in ((0, 0), (2**z - 1, 2**z - 1))}
    assert [(r.stations, r.normal, r.available_bikes) for r in got if not r.zoom] == [(2, 2, 0.2)]
