"""Approximate statistics stay within their stated error of the exact ones."""

import math

from pyspark.sql import functions as F

from dockwise.plans import analytics, dashboard, summaries
from dockwise.sources import raw


def test_distinct_stations_within_five_percent(spark, small):
    est = analytics.approx_stations_per_hour(raw.status(spark, small))
    status = raw.status(spark, small).where(F.col("station_id").isNotNull())
    exact = status.groupBy(F.date_trunc("hour", "fetched_at").alias("hour_ts")).agg(
        F.count_distinct("station_id").alias("n"), F.count(F.lit(1)).alias("rows"))
    joined = est.join(exact, "hour_ts").collect()
    assert len(joined) == exact.count() == est.count()
    for r in joined:
        assert abs(r.stations_estimate - r.n) <= 0.05 * r.n
        assert r.rows == exact.where(F.col("hour_ts") == r.hour_ts).first().rows


def _within_rank(values, value, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(rank - target) <= slack for rank in ranks)


def test_occupancy_quantiles_rank_error(spark, small):
    rs = dashboard.report_with_system(spark, small).where(F.col("occupancy_rate").isNotNull())
    got = analytics.approx_occupancy_quantiles(dashboard.report_with_system(spark, small)).collect()
    groups = {}
    for r in rs.select("system_id", F.to_date("hour_ts").alias("day"), "occupancy_rate").collect():
        groups.setdefault((r.system_id, r.day), []).append(r.occupancy_rate)
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.system_id, r.day)]
        assert r.rows == len(values)
        assert _within_rank(values, r.p50, 0.5) and _within_rank(values, r.p90, 0.9)


def test_latency_quantiles_rank_error(spark, small):
    log = raw.fetch_log(spark, small)
    got = analytics.feed_latency_quantiles(log).collect()
    ms = (F.unix_micros("finished_at") - F.unix_micros("requested_at")) / 1000.0
    groups = {}
    for r in log.where(F.col("finished_at").isNotNull()).select("system_id", "feed", ms.alias("ms")).collect():
        groups.setdefault((r.system_id, r.feed), []).append(r.ms)
    for r in got:
        values = groups[(r.system_id, r.feed)]
        assert r.attempts == len(values)
        assert _within_rank(values, r.p50_ms, 0.5) and _within_rank(values, r.p95_ms, 0.95)


def test_ranges_of_days_from_summaries(spark, data_root):
    src = f"{data_root}/sf0.01"
    report = dashboard.report_with_system(spark, src).where(F.col("occupancy_rate").isNotNull())
    rows = report.select("system_id", F.to_date("hour_ts").alias("day"), "station_id", "occupancy_rate").collect()
    got = summaries.run_date_range_levels(spark, src).collect()
    days = {(r.system_id, r.day) for r in rows}
    assert {(r.system_id, r.from_day, r.to_day) for r in got} == {
        (s, a, b) for s, a in days for t, b in days if s == t and a <= b}
    assert len(got) == len({(r.system_id, r.from_day, r.to_day) for r in got})
    for r in got:
        inside = [x for x in rows if x.system_id == r.system_id and r.from_day <= x.day <= r.to_day]
        exact = len({x.station_id for x in inside})
        assert r.rows == len(inside) and abs(r.stations_estimate - exact) <= 0.05 * exact
        rates = [x.occupancy_rate for x in inside]
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            low, high = sum(x < value for x in rates) + 1, sum(x <= value for x in rates)
            slack, rank = max(1, 0.02 * len(rates)), math.ceil(q * len(rates))
            assert low - slack <= rank <= high + slack and value in rates
