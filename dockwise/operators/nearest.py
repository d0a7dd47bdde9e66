"""Exact nearest neighbour within a group on the sphere, without all pairs.

Right-hand points are bucketed into latitude/longitude grid cells.  Each
left point looks only at the 3x3 block of cells around its own.  Any point
outside the block is at least a guaranteed distance away (the smaller of the
latitude margin and the distance to the meridian that bounds the block), so
a best candidate closer than that is exact.  Points not settled at one cell
size move to a grid four times coarser; the few left after the coarsest
grid are compared with every right point of their group.  Each level's
unsettled rows are checkpointed, so the levels do not recompute each other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.metrics import haversine_km

EARTH_RADIUS_KM = 6371.0088


def _cells(lat: F.Column, lon: F.Column, size: float) -> tuple[F.Column, F.Column]:
    n_lon = int(math.ceil(360.0 / size))
    cy = F.floor((lat + 90.0) / size).cast("int")
    cx = F.pmod(F.floor((lon + 180.0) / size).cast("int"), F.lit(n_lon))
    return cy, cx


def _best(cands: DataFrame, left_cols: list[str]) -> DataFrame:
    return cands.groupBy(*left_cols).agg(
        F.min(F.struct(F.col("distance_km"), F.col("right_id"))).alias("best")
    )


def nearest_in_group(
    left: DataFrame,
    right: DataFrame,
    radius_km: float = EARTH_RADIUS_KM,
    base_cell_deg: float = 0.0125,
    factor: int = 4,
    max_cell_deg: float = 45.0,
) -> DataFrame:
    """For each ``left`` row (group, left_id, lat, lon), the ``right`` row
    (group, right_id, lat, lon) of the same group at the smallest
    great-circle distance; ties go to the smaller right_id.  Left rows whose
    group has no right row are absent.  Returns group, left_id, right_id,
    distance_km."""
    left_cols = ["group", "left_id", "lat", "lon"]
    # Both inputs are read at every level: materialise them once.
    r = right.select("group", "right_id", F.col("lat").alias("rlat"), F.col("lon").alias("rlon"))
    r = r.checkpoint(eager=True)
    # Without a target in its group a point would go through every level in vain.
    todo = left.select(*left_cols).join(r.select("group").distinct(), "group", "left_semi").checkpoint(eager=True)
    settled: list[DataFrame] = []
    size = base_cell_deg
    while size <= max_cell_deg:
        ry, rx = _cells(F.col("rlat"), F.col("rlon"), size)
        rcells = r.select("*", ry.alias("cy"), rx.alias("cx"))
        ly, lx = _cells(F.col("lat"), F.col("lon"), size)
        n_lon = int(math.ceil(360.0 / size))
        block = F.array(
            *[
                F.struct((ly + dy).alias("cy"), F.pmod(lx + dx, F.lit(n_lon)).alias("cx"))
                for dy in (-1, 0, 1)
                for dx in (-1, 0, 1)
            ]
        )
        probes = todo.select(*left_cols, F.inline(block))
        cands = probes.join(rcells, ["group", "cy", "cx"]).select(
            *left_cols,
            "right_id",
            haversine_km(F.col("lat"), F.col("lon"), F.col("rlat"), F.col("rlon"), radius_km)
            .alias("distance_km"),
        )
        best = _best(cands, left_cols)
        margin = math.sin(min(math.radians(size), math.pi / 2))
        guard = F.lit(radius_km) * F.asin(F.cos(F.radians(F.col("lat"))) * F.lit(margin))
        sure = F.col("best.distance_km") < guard * F.lit(1 - 1e-9)
        graded = todo.join(best, left_cols, "left").withColumn("sure", F.coalesce(sure, F.lit(False)))
        graded = graded.checkpoint(eager=True)
        settled.append(graded.where("sure").select(*left_cols, "best"))
        todo = graded.where(~F.col("sure")).select(*left_cols)
        if todo.isEmpty():
            break
        size *= factor
    else:
        # Whatever no grid settled: compare with all right points of its group.
        cands = todo.join(r, "group").select(
            *left_cols,
            "right_id",
            haversine_km(F.col("lat"), F.col("lon"), F.col("rlat"), F.col("rlon"), radius_km)
            .alias("distance_km"),
        )
        settled.append(_best(cands, left_cols))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select(
        "group", "left_id", F.col("best.right_id").alias("right_id"),
        F.col("best.distance_km").alias("distance_km"),
    )


def pairs_within(places: DataFrame, distance_km: float, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Every pair of ``places`` (distinct lat, lon) at most ``distance_km`` apart,
    each place with itself included.  Returns lat, lon, near_lat, near_lon.

    Places are put into cubes of that size inside the sphere.  A straight line
    is never longer than the way over the surface, so a partner is always in
    one of the 27 cubes around, also near the poles and the date line.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    side = distance_km * (1 + 1e-9) + 1e-6
    cube = dict(zip(("x", "y", "z"), (F.floor(a * F.lit(radius_km / side)) for a in axes)))
    placed = places.select("lat", "lon", *(c.alias(name) for name, c in cube.items()))
    steps = (-1, 0, 1)
    around = F.array(*(
        F.struct((F.col("x") + i).alias("x"), (F.col("y") + j).alias("y"), (F.col("z") + k).alias("z"))
        for i in steps for j in steps for k in steps
    ))
    near = placed.withColumnsRenamed({"lat": "near_lat", "lon": "near_lon"})
    return placed.select("lat", "lon", F.inline(around)).join(near, ["x", "y", "z"]).where(
        haversine_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"), radius_km) <= distance_km
    ).select("lat", "lon", "near_lat", "near_lon")
