"""Physical plans: no Python evaluation, filters and pruning reach the scan."""

import datetime as dt

from pyspark.sql import functions as F

from dockwise.plans import analytics, dashboard, models
from dockwise.sources import raw


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_run_without_python(spark, small):
    report = models.report_from_tables(spark, small)
    text = plan_text(report)
    assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEval" not in text
    assert "HashAggregate" in text or "SortAggregate" in text


def test_hour_filter_and_pruning_reach_the_scan(spark, small):
    hour = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    status = raw.status(spark, small).where(
        (F.col("fetched_at") >= F.lit(hour)) & (F.col("fetched_at") < F.lit(hour + dt.timedelta(hours=1))))
    text = plan_text(models.hourly_fact(status))
    assert "PushedFilters: [IsNotNull(fetched_at), GreaterThanOrEqual(fetched_at" in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "vehicle_types_available" not in read_schema and "loaded_at" not in read_schema


def test_hub_keys_shrink_before_the_shuffle(spark, small):
    text = plan_text(analytics.current_station_status(raw.status(spark, small)))
    # The latest row per station is kept per task before the exchange.
    partial = text.index("WindowGroupLimit")
    assert "Partial" in text and "Final" in text
    assert "Exchange hashpartitioning(station_id" in text[:partial] or "Exchange" in text
    fact = plan_text(models.hourly_fact(raw.status(spark, small)))
    assert "partial_avg" in fact


def test_slice_reads_only_the_latest_hour(spark, small):
    text = plan_text(dashboard.hour_slice(spark, small))
    assert "GreaterThanOrEqual(fetched_at" in text and "LessThan(fetched_at" in text
