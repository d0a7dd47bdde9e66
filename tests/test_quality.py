"""Checks pass on good tables and fail on deliberately broken ones."""

import pytest
from pyspark.sql import functions as F

from dockwise.operators import quality as Q
from dockwise.plans import models
from dockwise.plans.quality import model_checks
from dockwise.sources import raw


def built(spark, small):
    fact = models.hourly_fact(raw.status(spark, small))
    dim = models.dim_station(raw.catalog(spark, small))
    return dim, fact, models.station_report(fact, dim)


def test_suite_passes_on_built_tables(spark, small):
    result = Q.run_suite(model_checks(*built(spark, small)), fail_on_error=True)
    rows = result.collect()
    assert len(rows) == 11 and all(r.passed for r in rows)


def test_suite_fails_on_broken_tables(spark, small):
    dim, fact, report = built(spark, small)
    # Broken on purpose: a repeated station, a NULL key and an unknown status.
    broken_dim = dim.unionByName(dim.limit(1))
    broken_fact = fact.unionByName(fact.limit(1).withColumn("station_id_hour_ts", F.lit(None).cast("string")))
    broken_report = report.unionByName(report.limit(1).withColumn("station_status", F.lit("Empty-ish")))
    checks = model_checks(broken_dim, broken_fact, broken_report)
    failures = {(r.table_name, r.column_name, r.check_name): r.failures
                for r in Q.run_suite(checks).collect() if not r.passed}
    assert failures == {
        ("dim_station", "station_id", "unique"): 1,
        ("hourly_fact", "station_id_hour_ts", "not_null"): 1,
        ("station_report", "station_status", "accepted_values"): 1,
        # The re-added report row also repeats its key.
        ("station_report", "station_id_hour_ts", "unique"): 1,
    }
    with pytest.raises(Q.ChecksFailed):
        Q.run_suite(checks, fail_on_error=True)


def test_failing_rows_and_values(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "classic"), (3, "Classic ")], "id int, t string")
    assert Q.not_null_rows(df, "t").count() == 1
    assert [r.id for r in Q.repeated_values(df, "id").collect()] == [2]
    got = {r.value: r.rows for r in Q.unaccepted_values(df, "t", ["classic"]).collect()}
    assert got == {"a": 1, "Classic ": 1}
    assert Q.required_columns(df.schema, ["id", "x"]) == [("id", True), ("x", False)]
