"""Map layers for every zoom level: stations counted by tile and status.

Tiles nest, four to one, so only the finest level is counted from the report.
Coarser levels are added up from the finest level of a few zooms below, which
holds far fewer rows than the report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.functions import metrics as M
from dockwise.plans import models
from dockwise.session import prepare

DEEPEST = 16
NORTHERNMOST = 85.0511  # where the square world map ends
ZOOMS_AT_ONCE = 6
TILE = ["hour_ts", "zoom", "tile_x", "tile_y"]
COUNTS = {M.CRITICAL_EMPTY: "critical_empty", M.NORMAL: "normal", M.CRITICAL_FULL: "critical_full"}
SUMS = ["stations", *COUNTS.values(), "capacity", "available_bikes"]


def finest_tiles(report: DataFrame, zoom: int = DEEPEST) -> DataFrame:
    """Report rows counted by hour and tile of one zoom; rows off the map are left out."""
    east = (F.col("lon") + 180) / 360
    south = (1 - F.asinh(F.tan(F.radians("lat"))) / F.pi()) / 2
    on_map = F.col("lat").between(-NORTHERNMOST, NORTHERNMOST) & (F.col("lon") >= -180) & (F.col("lon") < 180)
    placed = report.where(on_map).select(
        "hour_ts", F.lit(zoom).alias("zoom"),
        F.floor(east * 2**zoom).cast("int").alias("tile_x"), F.floor(south * 2**zoom).cast("int").alias("tile_y"),
        F.lit(1).alias("stations"), *((F.col("station_status") == s).cast("int").alias(c) for s, c in COUNTS.items()),
        F.coalesce("capacity", F.lit(0)).alias("capacity"),
        # Exact, so that no total depends on the order of rows.
        F.coalesce("available_bikes", F.lit(0)).cast("decimal(38,18)").alias("available_bikes"),
    )
    return placed.groupBy(*TILE).agg(*(F.sum(c).alias(c) for c in SUMS))


def coarser_tiles(tiles: DataFrame, zooms: range) -> DataFrame:
    """The tiles of lower ``zooms`` from all tiles of one higher zoom."""
    rows = tiles.withColumn("up_to", F.explode(F.array(*map(F.lit, zooms))))
    inside = [F.expr(f"shiftright({c}, zoom - up_to)").alias(c) for c in ("tile_x", "tile_y")]
    return rows.select("hour_ts", F.col("up_to").alias("zoom"), *inside, *SUMS).groupBy(*TILE).agg(
        *(F.sum(c).alias(c) for c in SUMS))


def map_tiles(report: DataFrame, deepest: int = DEEPEST) -> DataFrame:
    """Counts and sums for every hour, zoom from 0 to ``deepest`` and tile that holds a station."""
    levels, lowest = [finest_tiles(report, deepest).checkpoint()], deepest
    while lowest:
        zooms = range(max(lowest - ZOOMS_AT_ONCE, 0), lowest)
        levels.append(coarser_tiles(levels[-1].where(F.col("zoom") == lowest), zooms).checkpoint())
        lowest = zooms[0]
    return reduce(DataFrame.unionAll, levels).withColumn("available_bikes", F.col("available_bikes").cast("double"))


def run_map_tiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tiles of all report hours."""
    prepare(spark)
    return map_tiles(models.report_from_tables(spark, source_dir))
