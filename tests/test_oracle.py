"""Every query with reference SQL equals it on the smallest table set."""

import pytest

from dockwise.plans import (
    analytics, analytics_sql, conform, conform_sql, dashboard, dashboard_sql, feeds, feeds_sql,
    incremental, incremental_sql, models, models_sql, outages, outages_sql, quality, quality_sql, refresh, refresh_sql,
    tables, tables_sql,
)
from tests.compare import assert_same

CASES = {
    "dim_station": (models.build_dim_station, models_sql.DIM_STATION_SQL),
    "hourly_fact": (models.build_hourly_fact, models_sql.HOURLY_FACT_SQL),
    "station_report": (models.build_station_report, models_sql.STATION_REPORT_SQL),
    "station_report_bike_basis": (models.build_station_report_bike_basis,
                                  models_sql.STATION_REPORT_BIKE_BASIS_SQL),
    "full_refresh": (incremental.run_full_refresh, incremental_sql.FULL_REFRESH_SQL),
    "fact_incremental_strict": (incremental.run_fact_incremental_strict,
                                incremental_sql.FACT_INCREMENTAL_STRICT_SQL),
    "fact_incremental_inclusive": (incremental.run_fact_incremental_inclusive,
                                   incremental_sql.FACT_INCREMENTAL_INCLUSIVE_SQL),
    "report_incremental_strict": (incremental.run_report_incremental_strict,
                                  incremental_sql.REPORT_INCREMENTAL_STRICT_SQL),
    "report_incremental_inclusive": (incremental.run_report_incremental_inclusive,
                                     incremental_sql.REPORT_INCREMENTAL_INCLUSIVE_SQL),
    "report_drift": (incremental.run_report_drift, incremental_sql.REPORT_DRIFT_SQL),
    "check_suite": (quality.check_suite, quality_sql.CHECK_SUITE_SQL),
    "check_not_null": (quality.check_not_null, quality_sql.CHECK_NOT_NULL_SQL),
    "check_unique": (quality.check_unique, quality_sql.CHECK_UNIQUE_SQL),
    "check_accepted_values": (quality.check_accepted_values, quality_sql.CHECK_ACCEPTED_VALUES_SQL),
    "status_feed_scan": (feeds.run_status_feed_scan, feeds_sql.STATUS_FEED_SCAN_SQL),
    "info_feed_scan": (feeds.run_info_feed_scan, feeds_sql.INFO_FEED_SCAN_SQL),
    "feed_document_validation": (feeds.run_feed_document_validation,
                                 feeds_sql.FEED_DOCUMENT_VALIDATION_SQL),
    "infer_feed_schema": (feeds.run_infer_feed_schema, feeds_sql.INFER_FEED_SCHEMA_SQL),
    "flatten_info_records": (feeds.run_flatten_info_records, feeds_sql.FLATTEN_INFO_RECORDS_SQL),
    "evolving_feed_load": (feeds.run_evolving_feed_load, feeds_sql.EVOLVING_FEED_LOAD_SQL),
    "hourly_refresh": (refresh.run_hourly_refresh, refresh_sql.HOURLY_REFRESH_SQL),
    "refresh_rerun": (refresh.run_refresh_rerun, refresh_sql.REFRESH_RERUN_SQL),
}
for module, sqls in ((dashboard, dashboard_sql), (analytics, analytics_sql), (conform, conform_sql),
                     (tables, tables_sql), (outages, outages_sql)):
    for const in dir(sqls):
        if const.endswith("_SQL") and not const.startswith("_"):
            name = const[:-4].lower()
            job = getattr(module, f"run_{name}", None)
            if job is not None:
                CASES[name] = (job, getattr(sqls, const))


def test_every_query_has_a_case():
    assert len(CASES) >= 65


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small, name):
    job, sql = CASES[name]
    assert_same(job(spark, small), sql, small)


ODD_ROWS = ["station_report", "dim_station", "hourly_refresh", "status_feed_scan",
            "report_incremental_strict", "capacity_mismatch", "current_station_status",
            "evolving_feed_load", "report_views", "system_daily_kpis", "stockout_minutes", "lost_rentals", "area_outages"]


@pytest.mark.parametrize("name", ODD_ROWS)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    import os

    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-row table set beside the scale factors")
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)
