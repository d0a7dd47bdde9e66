"""Planted differences between two copies are found, and little else is opened."""

from pyspark.sql import functions as F

from dockwise.plans import reconcile
from dockwise.sources import raw


def test_planted_differences_are_found_and_repaired(spark, small):
    source = raw.status(spark, small)
    fetches = [r[0] for r in source.select("fetch_id").distinct().orderBy("fetch_id").collect()]
    a, b, c = fetches[3], fetches[len(fetches) // 2], fetches[-3]
    kept = source.where(~((F.col("fetch_id") == a) & (F.col("record_index") == 0)))
    copy = kept.unionAll(source.where(F.col("fetch_id") == b)).unionAll(source.where(F.col("fetch_id") == c).limit(1))
    n = {r.fetch_id: r["count"] for r in source.groupBy("fetch_id").count().collect()}
    lost = source.count() - kept.count()
    found = reconcile.copy_differences(source, copy)
    assert {tuple(r) for r in found.collect()} == {
        (a, n[a], n[a] - lost, lost, 0), (b, n[b], 2 * n[b], 0, n[b]), (c, n[c], n[c] + 1, 0, 1)}
    opened = reconcile.unequal_ranges(reconcile.range_digests(source), reconcile.range_digests(copy)).collect()
    assert {r.range for r in opened} == {x >> 6 for x in (a, b, c)}
    mended = reconcile.repaired(source, copy, found)
    assert reconcile.copy_differences(source, mended).isEmpty()
    assert mended.exceptAll(source).isEmpty()


def test_repair_shuffles_neither_table(spark, small):
    source = raw.status(spark, small)
    found = reconcile.copy_differences(source, source.where("record_index > 0")).checkpoint()
    plan = reconcile.repaired(source, source, found)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
