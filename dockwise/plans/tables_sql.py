"""Reference SQL (DuckDB dialect) for the raw-table and stored-table queries."""

from dockwise.plans.models_sql import DIM_STATION_SQL, HOURLY_FACT_SQL, STATION_REPORT_SQL

_STATUS_COLUMNS = """station_id, fetch_id, record_index, system_id, num_bikes_available,
       num_ebikes_available, num_bikes_disabled, num_docks_available, num_docks_disabled,
       is_installed, is_renting, is_returning, last_reported, vehicle_types_available,
       fetched_at, loaded_at"""

# The midpoint hour: earliest fetched_at plus half the span, truncated to the hour.
MIDPOINT_HOUR_SQL = """(SELECT date_trunc('hour', (min(fetched_at) + (max(fetched_at) - min(fetched_at)) / 2)
                            AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' FROM status_snapshots)"""

DEDUPE_RAW_STATUS_SQL = f"""
SELECT {_STATUS_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, record_index) AS rn FROM status_snapshots)
WHERE rn = 1
"""

KEEP_LATEST_PER_KEY_SQL = f"""
SELECT {_STATUS_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, station_id ORDER BY record_index DESC) AS rn
    FROM status_snapshots)
WHERE rn = 1
"""

DUPLICATE_SNAPSHOTS_SQL = """
SELECT fetch_id, record_index, min(station_id) AS station_id, min(fetched_at) AS fetched_at,
       count(*) AS copies,
       count(DISTINCT (station_id, system_id, num_bikes_available, num_ebikes_available,
                       num_bikes_disabled, num_docks_available, num_docks_disabled, is_installed,
                       is_renting, is_returning, last_reported, vehicle_types_available,
                       fetched_at, loaded_at)) = 1 AS identical
FROM status_snapshots GROUP BY 1, 2 HAVING count(*) > 1
"""

LOAD_AUDIT_SQL = """
WITH landed AS (SELECT fetch_id, count(*) AS n, count(DISTINCT record_index) AS d
                FROM status_snapshots GROUP BY 1)
SELECT f.fetch_id, f.system_id, f.attempt, f.requested_at, f.http_status, f.records,
       coalesce(l.n, 0) AS rows_loaded, coalesce(l.d, 0) AS distinct_records,
       coalesce(l.n, 0) - coalesce(l.d, 0) AS copies, f.records - coalesce(l.d, 0) AS missing,
       coalesce(l.n, 0) = 0 AS empty
FROM fetch_log f LEFT JOIN landed l USING (fetch_id)
WHERE f.feed = 'station_status'
"""

SCHEMA_PROBE_SQL = """
SELECT 'status_snapshots' AS table_name, 16 AS column_count,
       (SELECT count(*) = 0 FROM status_snapshots) AS is_empty
UNION ALL SELECT 'station_catalog', 18, (SELECT count(*) = 0 FROM station_catalog)
UNION ALL SELECT 'fetch_log', 12, (SELECT count(*) = 0 FROM fetch_log)
UNION ALL SELECT 'feed_documents', 7, (SELECT count(*) = 0 FROM feed_documents)
UNION ALL SELECT 'bike_systems', 11, (SELECT count(*) = 0 FROM bike_systems)
"""

HIGH_WATER_MARK_SQL = "SELECT max(fetched_at) AS mark, count(*) AS rows FROM status_snapshots"

INCREMENTAL_RAW_LOAD_SQL = f"""
WITH mark AS (SELECT max(fetched_at) AS m FROM status_snapshots
              WHERE loaded_at < {MIDPOINT_HOUR_SQL})
SELECT {_STATUS_COLUMNS} FROM status_snapshots, mark
WHERE mark.m IS NULL OR fetched_at > mark.m
"""

READ_DECLARED_TABLE_SQL = f"SELECT {_STATUS_COLUMNS} FROM status_snapshots"

APPEND_TABLE_SQL = READ_DECLARED_TABLE_SQL

REPLACE_TABLE_SQL = HOURLY_FACT_SQL

KEYED_UPSERT_SQL = f"""
WITH cut AS (SELECT {MIDPOINT_HOUR_SQL} AS r),
old_rows AS (SELECT status_snapshots.* FROM status_snapshots, cut WHERE loaded_at < cut.r),
new_rows AS (SELECT status_snapshots.* FROM status_snapshots, cut WHERE loaded_at >= cut.r),
stored AS ({HOURLY_FACT_SQL.replace('FROM status_snapshots', 'FROM old_rows')}),
fresh AS ({HOURLY_FACT_SQL.replace('FROM status_snapshots', 'FROM new_rows')})
SELECT * FROM fresh
UNION ALL
SELECT * FROM stored WHERE station_id_hour_ts NOT IN (SELECT station_id_hour_ts FROM fresh)
"""

KEY_ORDERED_WRITE_SQL = f"""
SELECT *, CAST(hour_ts AS DATE) AS hour_date FROM ({HOURLY_FACT_SQL})
"""

GUARDED_REFRESH_SQL = """
WITH latest AS (SELECT max(fetched_at) AS t FROM station_catalog),
src AS (SELECT c.* FROM station_catalog c, latest
        WHERE c.fetched_at > latest.t - INTERVAL 24 HOUR AND c.fetched_at <= latest.t)
SELECT CASE WHEN station_id IS NULL OR station_id = 'None' THEN '' ELSE station_id END AS station_id,
       fetch_id, record_index,
       CASE WHEN system_id IS NULL OR system_id = 'None' THEN '' ELSE system_id END AS system_id,
       CASE WHEN name IS NULL OR name = 'None' THEN '' ELSE name END AS name,
       CASE WHEN short_name IS NULL OR short_name = 'None' THEN '' ELSE short_name END AS short_name,
       CASE WHEN region_id IS NULL OR region_id = 'None' THEN '' ELSE region_id END AS region_id,
       lat, lon, capacity, CAST(to_json(rental_methods) AS VARCHAR) AS rental_methods,
       CAST(to_json(rental_uris) AS VARCHAR) AS rental_uris,
       CASE WHEN station_type IS NULL OR station_type = 'None' THEN '' ELSE station_type END
           AS station_type,
       CASE WHEN external_id IS NULL OR external_id = 'None' THEN '' ELSE external_id END
           AS external_id,
       CAST(eightd_has_key_dispenser AS TINYINT) AS eightd_has_key_dispenser,
       CAST(electric_bike_surcharge_waiver AS TINYINT) AS electric_bike_surcharge_waiver,
       CAST(has_kiosk AS TINYINT) AS has_kiosk, fetched_at
FROM src
"""

COPY_TABLE_SQL = "SELECT * FROM fetch_log"

CREATE_TABLE_IF_ABSENT_SQL = """
SELECT * FROM (VALUES
    (1, 'station_id', 'string', false), (2, 'fetch_id', 'bigint', true),
    (3, 'record_index', 'int', true), (4, 'system_id', 'string', true),
    (5, 'num_bikes_available', 'bigint', true), (6, 'num_ebikes_available', 'bigint', true),
    (7, 'num_bikes_disabled', 'bigint', true), (8, 'num_docks_available', 'bigint', true),
    (9, 'num_docks_disabled', 'bigint', true), (10, 'is_installed', 'bigint', true),
    (11, 'is_renting', 'bigint', true), (12, 'is_returning', 'bigint', true),
    (13, 'last_reported', 'bigint', true), (14, 'vehicle_types_available', 'string', true),
    (15, 'fetched_at', 'timestamp', false), (16, 'loaded_at', 'timestamp', false))
    AS t(position, column_name, data_type, nullable)
"""

MATERIALIZE_MODEL_SQL = DIM_STATION_SQL

JDBC_STAGING_TRANSFER_SQL = """
SELECT station_id, fetch_id, record_index, system_id, num_bikes_available, num_ebikes_available,
       num_bikes_disabled, num_docks_available, num_docks_disabled, is_installed, is_renting,
       is_returning, last_reported, CAST(to_json(vehicle_types_available) AS VARCHAR)
           AS vehicle_types_available, fetched_at, loaded_at
FROM status_snapshots
"""

REPORT_VIEWS_SQL = STATION_REPORT_SQL
