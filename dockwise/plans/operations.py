"""Operational planning on top of the report: truck moves that rebalance
critical stations, and a next-hour stock-out forecast.

Rebalancing: in the selected hour, a critically full station has a surplus
(bikes to take away until its rate is below the full threshold) and a
critically empty one a deficit (bikes to bring until its rate is above the
empty threshold).  Of all plans that move as many bikes as can be used, the one
with the least total distance is found by auction, for every system in a task
of its own.  A task holds the critical stations of one system in one hour: a
few thousand at most, whatever the volume of snapshots.

Forecast: each station-hour with a next hour in the report is a training
example.  Its features are the rounded rate in 5-point bins and the trend
from the previous hour (down, flat, up or unknown); the model is the
smoothed share of examples in each (bin, trend) cell whose next hour was
critically empty.  The model has a fixed number of cells, so it is joined
to the stations by broadcast.  Stations are scored in their own newest hour
if their last snapshot is at most an hour older than the newest of all, so that
data ending just after the full hour keeps the stations not polled again yet.
Others have stopped reporting.  The hour a forecast is for is never fully past.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.functions import metrics as M
from dockwise.operators.transport import auction
from dockwise.plans import dashboard
from dockwise.sources import raw

RATE_BIN = 5.0
MIN_BIN, MAX_BIN = -20.0, 120.0
SMOOTHING = 2.0


# Rebalancing --------------------------------------------------------------

def station_needs(slice_sys: DataFrame, empty_at: float = M.EMPTY_AT, full_at: float = M.FULL_AT
                  ) -> DataFrame:
    """Whole bikes each critical station must lose (surplus) or gain
    (deficit) to come back inside the normal band."""
    cap = F.col("capacity")
    occ = F.round(F.col("occupancy")).cast("bigint")
    keep_at_most = (F.ceil(cap * F.lit(full_at / 100.0)) - 1).cast("bigint")
    need_at_least = (F.floor(cap * F.lit(empty_at / 100.0)) + 1).cast("bigint")
    usable = slice_sys.where(
        (cap > 0) & F.col("occupancy").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    return usable.select(
        "system_id", "station_id", "lat", "lon", "station_status",
        F.when(F.col("station_status") == M.CRITICAL_FULL, F.greatest(occ - keep_at_most, F.lit(0)))
        .otherwise(F.lit(0)).alias("surplus"),
        F.when(F.col("station_status") == M.CRITICAL_EMPTY, F.greatest(need_at_least - occ, F.lit(0)))
        .otherwise(F.lit(0)).alias("deficit"),
    )


TRANSFERS = "system_id string, from_station_id string, to_station_id string, bikes long, distance_km double"


def _system_moves(stations: pd.DataFrame, tolerance_km: float) -> pd.DataFrame:
    """The moves within one system."""
    stations = stations.sort_values("station_id")
    full, empty = stations[stations["surplus"] > 0], stations[stations["deficit"] > 0]
    bidders, places = (full, "surplus"), (empty, "deficit")
    if full["surplus"].sum() > empty["deficit"].sum():
        bidders, places = places, bidders

    def on_sphere(side: pd.DataFrame) -> np.ndarray:
        lat, lon = np.radians(side["lat"].to_numpy()), np.radians(side["lon"].to_numpy())
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)

    here, there = on_sphere(bidders[0]), on_sphere(places[0])

    def distance(i: int) -> np.ndarray:
        chord = np.sqrt(((there - here[i]) ** 2).sum(axis=1))
        return 2 * M.EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1))

    moves = auction(*(side[amount].tolist() for side, amount in (bidders, places)), distance, tolerance_km)
    ids = [side["station_id"].tolist() for side, _ in (bidders, places)]
    rows = [(ids[0][i], ids[1][j], bikes, distance(i)[j]) for i, j, bikes in moves]
    ends = ["from_station_id", "to_station_id"] if bidders[0] is full else ["to_station_id", "from_station_id"]
    return pd.DataFrame(rows, columns=[*ends, "bikes", "distance_km"]).assign(system_id=stations["system_id"].iloc[0])


def rebalancing_transfers(slice_sys: DataFrame, tolerance_km: float = 0.05) -> DataFrame:
    """Moves (system_id, from_station_id, to_station_id, bikes, distance_km).

    The total distance of all bikes is at most ``tolerance_km`` per bike above
    the least possible.
    """
    needs = station_needs(slice_sys).drop("station_status").where("surplus > 0 OR deficit > 0")
    return needs.groupBy("system_id").applyInPandas(lambda rows: _system_moves(rows, tolerance_km), TRANSFERS)


def run_rebalancing_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves for the latest hour of the report."""
    return rebalancing_transfers(dashboard.hour_slice(spark, source_dir, with_system=True))


# Forecast -----------------------------------------------------------------

def _features(report: DataFrame) -> DataFrame:
    w = Window.partitionBy("station_id").orderBy("hour_ts")
    hour = F.expr("INTERVAL 1 HOUR")
    prev_rate = F.when(F.lag("hour_ts").over(w) == F.col("hour_ts") - hour, F.lag("occupancy_rate").over(w))
    next_empty = F.when(
        F.lead("hour_ts").over(w) == F.col("hour_ts") + hour,
        F.lead("station_status").over(w) == M.CRITICAL_EMPTY,
    )
    rate = F.col("occupancy_rate")
    rate_bin = F.least(F.greatest(F.floor(rate / RATE_BIN) * RATE_BIN, F.lit(MIN_BIN)), F.lit(MAX_BIN))
    trend = (
        F.when(rate.isNull() | prev_rate.isNull(), F.lit("unknown"))
        .when(rate < prev_rate - 1.0, F.lit("down"))
        .when(rate > prev_rate + 1.0, F.lit("up"))
        .otherwise(F.lit("flat"))
    )
    return report.select(
        "station_id", "hour_ts", "occupancy_rate", "station_status",
        F.coalesce(rate_bin, F.lit(-999.0)).alias("rate_bin"), trend.alias("trend"),
        next_empty.alias("next_empty"),
    )


def fit_stockout_model(features: DataFrame) -> DataFrame:
    """Smoothed next-hour stock-out share per (rate_bin, trend) cell."""
    labeled = features.where(F.col("next_empty").isNotNull())
    prior = labeled.agg(F.avg(F.col("next_empty").cast("double")).alias("prior"))
    cells = labeled.groupBy("rate_bin", "trend").agg(
        F.count(F.lit(1)).alias("examples"),
        F.sum(F.col("next_empty").cast("int")).alias("positives"),
    )
    return cells.crossJoin(F.broadcast(prior)).select(
        "rate_bin", "trend", "examples",
        ((F.col("positives") + F.lit(SMOOTHING) * F.col("prior"))
         / (F.col("examples") + F.lit(SMOOTHING))).alias("p_empty_next"),
    )


def score(features: DataFrame, model: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score station-hours; the model has a fixed, small number of cells."""
    scored = features.join(F.broadcast(model), ["rate_bin", "trend"], "left")
    p = F.coalesce(F.col("p_empty_next"), F.lit(0.0))
    return scored.withColumn("p_empty_next", p).withColumn("predicted_empty", p >= F.lit(threshold))


def stockout_forecast(report: DataFrame, status: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The newest hour of every station still reporting, scored for a stock-out in the next hour.

    ``status`` has the snapshots that the report was built from.
    """
    feats = _features(report).checkpoint(eager=True)
    model = fit_stockout_model(feats)
    last = status.groupBy("station_id").agg(F.max("fetched_at").alias("last_read")).checkpoint(eager=True)
    newest = last.agg(F.max("last_read").alias("newest"))  # one row
    reporting = (
        last.crossJoin(F.broadcast(newest))
        .where(F.col("last_read") >= F.col("newest") - F.expr("INTERVAL 1 HOUR"))
        .select("station_id", M.hour_floor("last_read").alias("hour_ts"))
    )
    # Snapshots without a station id train the model but are not a station.
    current = feats.join(reporting, ["station_id", "hour_ts"]).where(F.col("station_id") != "")
    return score(current, model, threshold).select(
        "station_id", "hour_ts",
        (F.col("hour_ts") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
        "occupancy_rate", "station_status", "trend", "p_empty_next", "predicted_empty",
    )


def run_stockout_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-hour stock-out forecast from the report built from the raw tables."""
    from dockwise.plans import models

    return stockout_forecast(models.report_from_tables(spark, source_dir), raw.status(spark, source_dir))


def holdout_accuracy(report: DataFrame, split_hour, threshold: float = 0.5) -> tuple[float, float]:
    """Accuracy on the examples at or after ``split_hour`` of a model fit on
    the earlier ones, and the accuracy of always predicting the majority."""
    feats = _features(report).where(F.col("next_empty").isNotNull()).checkpoint(eager=True)
    train = feats.where(F.col("hour_ts") < F.lit(split_hour))
    test = feats.where(F.col("hour_ts") >= F.lit(split_hour))
    scored = score(test, fit_stockout_model(train), threshold)
    acc, base = scored.agg(
        F.avg((F.col("predicted_empty") == F.col("next_empty")).cast("double")),
        F.avg(F.col("next_empty").cast("double")),
    ).first()
    return float(acc), float(max(base, 1 - base))


