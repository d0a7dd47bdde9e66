"""Reference SQL (DuckDB dialect) for the checks."""

from dockwise.plans.models_sql import DIM_STATION_SQL, HOURLY_FACT_SQL, STATION_REPORT_SQL

CHECK_SUITE_SQL = f"""
WITH dim AS ({DIM_STATION_SQL}), fact AS ({HOURLY_FACT_SQL}), report AS ({STATION_REPORT_SQL}),
results AS (
    SELECT 'dim_station' AS table_name, 'station_id' AS column_name, 'not_null' AS check_name,
           count(*) FILTER (WHERE station_id IS NULL) AS failures FROM dim
    UNION ALL SELECT 'dim_station', 'station_id', 'unique',
           (SELECT count(*) FROM (SELECT station_id FROM dim WHERE station_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'hourly_fact', 'station_id_hour_ts', 'not_null',
           count(*) FILTER (WHERE station_id_hour_ts IS NULL) FROM fact
    UNION ALL SELECT 'hourly_fact', 'station_id', 'not_null',
           count(*) FILTER (WHERE station_id IS NULL) FROM fact
    UNION ALL SELECT 'hourly_fact', 'hour_ts', 'not_null',
           count(*) FILTER (WHERE hour_ts IS NULL) FROM fact
    UNION ALL SELECT 'hourly_fact', 'station_id_hour_ts', 'unique',
           (SELECT count(*) FROM (SELECT station_id_hour_ts FROM fact
                                  WHERE station_id_hour_ts IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'station_report', 'station_id_hour_ts', 'not_null',
           count(*) FILTER (WHERE station_id_hour_ts IS NULL) FROM report
    UNION ALL SELECT 'station_report', 'station_id', 'not_null',
           count(*) FILTER (WHERE station_id IS NULL) FROM report
    UNION ALL SELECT 'station_report', 'hour_ts', 'not_null',
           count(*) FILTER (WHERE hour_ts IS NULL) FROM report
    UNION ALL SELECT 'station_report', 'station_id_hour_ts', 'unique',
           (SELECT count(*) FROM (SELECT station_id_hour_ts FROM report
                                  WHERE station_id_hour_ts IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'station_report', 'station_status', 'accepted_values',
           (SELECT count(DISTINCT station_status) FROM report WHERE station_status IS NOT NULL
              AND station_status NOT IN ('Critical Empty', 'Normal', 'Critical Full')))
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM results
"""

CHECK_NOT_NULL_SQL = """
SELECT column_name, failures, failures = 0 AS passed FROM (
    SELECT 'station_id' AS column_name, count(*) FILTER (WHERE station_id IS NULL) AS failures
    FROM status_snapshots
    UNION ALL SELECT 'fetched_at', count(*) FILTER (WHERE fetched_at IS NULL) FROM status_snapshots
    UNION ALL SELECT 'num_bikes_available', count(*) FILTER (WHERE num_bikes_available IS NULL)
    FROM status_snapshots
    UNION ALL SELECT 'num_docks_available', count(*) FILTER (WHERE num_docks_available IS NULL)
    FROM status_snapshots)
"""

CHECK_UNIQUE_SQL = """
SELECT column_name, failures, failures = 0 AS passed FROM (
    SELECT 'doc_id' AS column_name,
           (SELECT count(*) FROM (SELECT doc_id FROM feed_documents WHERE doc_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'fetch_id',
           (SELECT count(*) FROM (SELECT fetch_id FROM feed_documents WHERE fetch_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)))
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT station_type AS value, count(*) AS rows FROM station_catalog
WHERE station_type IS NOT NULL AND station_type NOT IN ('classic', 'lightweight', 'virtual')
GROUP BY 1
"""
