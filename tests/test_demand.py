"""Utilization against reference SQL; shifts against planted ones and a plain search."""

import datetime as dt
import statistics

import numpy as np

from dockwise.plans import demand
from dockwise.plans.demand_sql import FLEET_UTILIZATION_SQL
from tests.compare import assert_same


def test_utilization_equals_reference_sql(spark, data_root):
    src = f"{data_root}/sf0.01"
    assert_same(demand.run_fleet_utilization(spark, src), FLEET_UTILIZATION_SQL, src)


def plain_search(values, start=0):
    if len(values) < 48 or statistics.pstdev(values) <= 1e-9:
        return []
    mean, best, at, total = statistics.fmean(values), 0, 0, 0
    for k, value in enumerate(values[:-1], 1):
        total += value - mean
        if abs(total) > best + 1e-9:
            best, at = abs(total), k
    if best <= 1.63 * statistics.pstdev(values) * len(values) ** 0.5:
        return []
    return [*plain_search(values[:at], start), start + at, *plain_search(values[at:], start + at)]


def test_splits_equal_a_plain_search_and_noise_is_left_alone():
    rng = np.random.default_rng(1)
    alarms = 0
    for _ in range(300):
        noise = rng.normal(size=200)
        alarms += bool(demand.split_points(noise))
        steps = noise + np.repeat(rng.integers(0, 5, size=4), 50)
        assert demand.split_points(steps) == plain_search(steps.tolist())
    assert alarms <= 9  # 1 in 100 is expected


def test_planted_shift_is_found_behind_a_daily_pattern(spark):
    # A made-up station that gains four bikes at noon of the sixth day, and one that only has a daily pattern.
    first = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(s, first + dt.timedelta(hours=h), 10.0 * (h % 24 > 12) + (4.0 if s == "grown" and h >= 132 else 0.0))
            for s in ("grown", "steady") for h in range(240)]
    fact = spark.createDataFrame(rows, "station_id string, hour_ts timestamp, avg_bikes_available double")
    (found,) = demand.demand_shifts(fact).collect()
    assert found.station_id == "grown" and found.shift_hour.replace(tzinfo=dt.timezone.utc) == first + dt.timedelta(hours=132)
    assert 3.5 < found.change < 4.5
