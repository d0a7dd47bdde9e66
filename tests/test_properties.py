"""Properties: incremental runs over in-order input equal a full rebuild,
a rerun changes nothing, and the rate matches an independent computation."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockwise.functions import metrics as M
from dockwise.plans import incremental, models
from dockwise.session import run_folder
from dockwise.sources import raw

HOUR = dt.timedelta(hours=1)


def in_order_status(spark, small):
    """Snapshots loaded within minutes of their fetch: input in order."""
    status = raw.status(spark, small)
    late = F.unix_micros("loaded_at") - F.unix_micros("fetched_at")
    return status.where(late < F.lit(10 * 60 * 1_000_000)).withColumn("loaded_at", F.col("fetched_at"))


def rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


@pytest.mark.parametrize("fraction", [0.2, 0.55, 0.9])
def test_inclusive_runs_equal_full_rebuild(spark, small, fraction):
    status = in_order_status(spark, small)
    catalog = raw.catalog(spark, small)
    lo, hi = status.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    cut = lo + (hi - lo) * fraction
    folder = run_folder(spark, "prop")
    # The dimension is unchanged between the runs: use the whole catalog in both.
    fact_path, report_path = f"{folder}/hourly_fact", f"{folder}/station_report"
    dim = models.dim_station(catalog)
    incremental.fact_increment(spark, status.where(F.col("loaded_at") < F.lit(cut)), fact_path, "inclusive")
    incremental.report_increment(spark, fact_path, dim, report_path, "inclusive")
    incremental.fact_increment(spark, status, fact_path, "inclusive")
    incremental.report_increment(spark, fact_path, dim, report_path, "inclusive")
    full = models.station_report(models.hourly_fact(status), dim)
    got = rows(models.read_report(spark, report_path))
    assert got == rows(full)
    # A rerun on the same input changes nothing.
    incremental.fact_increment(spark, status, fact_path, "inclusive")
    incremental.report_increment(spark, fact_path, dim, report_path, "inclusive")
    assert rows(models.read_report(spark, report_path)) == got


def expected_rate(occupancy, capacity):
    if capacity is None or capacity <= 0:
        return 0.0
    if occupancy is None:
        return None
    p = occupancy / capacity * 100
    scaled = p * 100
    r = math.floor(scaled)
    diff = scaled - r
    if diff > 0.5 or (diff == 0.5 and r % 2 == 1):
        r += 1
    return r / 100 + 0.0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 400)),
                          st.one_of(st.none(), st.floats(-50, 500, allow_nan=False))),
                min_size=1, max_size=40))
def test_rate_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "capacity bigint, docks double")
    occ = F.col("capacity") - F.col("docks")
    got = [r[0] for r in df.select(M.occupancy_rate(occ, F.col("capacity"))).collect()]
    want = [expected_rate(None if c is None or d is None else c - d, c) for c, d in pairs]
    assert got == want
