"""Reference SQL (DuckDB dialect) for the analytics queries with an exact
answer.  The approximate statistics are tested against exact ranks instead."""

from dockwise.plans.models_sql import DIM_STATION_SQL, HOURLY_FACT_SQL, STATION_REPORT_SQL

_REPORT = f"report AS ({STATION_REPORT_SQL})"

CRITICAL_EPISODES_SQL = f"""
WITH {_REPORT},
marked AS (
    SELECT station_id, hour_ts, station_status,
           CASE WHEN lag(hour_ts) OVER w IS NULL
                  OR hour_ts - lag(hour_ts) OVER w <> INTERVAL 1 HOUR
                  OR lag(station_status) OVER w IS DISTINCT FROM station_status
                THEN 1 ELSE 0 END AS starts
    FROM report WINDOW w AS (PARTITION BY station_id ORDER BY hour_ts)),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY station_id ORDER BY hour_ts
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM marked)
SELECT station_id, min(station_status) AS station_status, min(hour_ts) AS start_hour,
       max(hour_ts) AS end_hour, count(*) AS hours
FROM numbered
GROUP BY station_id, run_id
HAVING min(station_status) IN ('Critical Empty', 'Critical Full')
"""

STATION_DAILY_SUMMARY_SQL = f"""
WITH {_REPORT}
SELECT station_id, CAST(hour_ts AS DATE) AS day, count(*) AS hours,
       count(*) FILTER (WHERE station_status = 'Critical Empty') AS critical_empty_hours,
       count(*) FILTER (WHERE station_status = 'Critical Full') AS critical_full_hours,
       avg(occupancy_rate) AS mean_rate, min(occupancy_rate) AS min_rate,
       max(occupancy_rate) AS max_rate
FROM report GROUP BY 1, 2
"""

STALE_REPORTS_SQL = """
WITH aged AS (
    SELECT station_id, CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) - last_reported AS age
    FROM status_snapshots WHERE station_id IS NOT NULL AND last_reported IS NOT NULL)
SELECT station_id, count(*) AS rows, count(*) FILTER (WHERE age > 3600) AS stale_rows,
       max(age) AS max_age
FROM aged GROUP BY station_id HAVING count(*) FILTER (WHERE age > 3600) > 0
"""

FEED_AVAILABILITY_SQL = """
SELECT system_id, feed, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS attempts,
       count(*) FILTER (WHERE attempt = 1) AS scheduled,
       count(*) FILTER (WHERE http_status = 200) AS succeeded,
       count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
       CASE WHEN count(*) FILTER (WHERE attempt = 1) > 0
            THEN count(*) FILTER (WHERE http_status = 200) / count(*) FILTER (WHERE attempt = 1)
       END AS availability,
       avg((epoch_us(finished_at) - epoch_us(requested_at)) / 1000.0) AS mean_latency_ms
FROM fetch_log GROUP BY 1, 2, 3
"""

STATION_COVERAGE_SQL = """
WITH s AS (SELECT station_id, count(*) AS n FROM status_snapshots
           WHERE station_id IS NOT NULL GROUP BY 1),
     c AS (SELECT station_id, count(*) AS n FROM station_catalog
           WHERE station_id IS NOT NULL GROUP BY 1)
SELECT coalesce(s.station_id, c.station_id) AS station_id,
       s.n IS NOT NULL AS in_status, c.n IS NOT NULL AS in_catalog,
       coalesce(s.n, 0) AS status_rows, coalesce(c.n, 0) AS catalog_rows
FROM s FULL OUTER JOIN c ON s.station_id = c.station_id
WHERE s.n IS NULL OR c.n IS NULL
"""

CAPACITY_MISMATCH_SQL = f"""
WITH dim AS ({DIM_STATION_SQL})
SELECT s.station_id, d.capacity, count(*) AS rows,
       count(*) FILTER (WHERE s.num_docks_available > d.capacity) AS over_rows,
       max(s.num_docks_available - d.capacity) AS max_excess
FROM status_snapshots s JOIN dim d ON s.station_id = d.station_id
WHERE s.num_docks_available IS NOT NULL AND d.capacity IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE s.num_docks_available > d.capacity) > 0
"""

STATION_ATTRIBUTE_HISTORY_SQL = """
WITH per_fetch AS (
    SELECT station_id, fetched_at, name, capacity, lat, lon FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, fetched_at
                                     ORDER BY record_index DESC) AS rn
        FROM station_catalog) WHERE rn = 1),
marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1
                     OR lag(name) OVER w IS DISTINCT FROM name
                     OR lag(capacity) OVER w IS DISTINCT FROM capacity
                     OR lag(lat) OVER w IS DISTINCT FROM lat
                     OR lag(lon) OVER w IS DISTINCT FROM lon THEN 1 ELSE 0 END AS starts
    FROM per_fetch WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at)),
versions AS (SELECT station_id, fetched_at AS valid_from, name, capacity, lat, lon
             FROM marked WHERE starts = 1)
SELECT station_id, valid_from,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS valid_to,
       name, capacity, lat, lon
FROM versions
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {_REPORT},
systems AS (SELECT coalesce(station_id, '') AS station_id, min(system_id) AS system_id
            FROM status_snapshots GROUP BY 1),
zoned AS (
    SELECT r.station_id,
           CAST(hour(timezone(b.timezone, r.hour_ts AT TIME ZONE 'UTC')) AS INTEGER) AS local_hour,
           r.occupancy_rate, r.station_status
    FROM report r LEFT JOIN systems s USING (station_id)
    LEFT JOIN bike_systems b ON b.system_id = s.system_id)
SELECT station_id, local_hour, count(*) AS days, avg(occupancy_rate) AS mean_rate,
       count(*) FILTER (WHERE station_status = 'Critical Empty') / count(*) AS critical_empty_share
FROM zoned GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
WITH d AS (
    SELECT system_id, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day,
           CAST(floor((epoch_us(loaded_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay
    FROM status_snapshots)
SELECT system_id, day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_rows,
       max(delay) AS max_delay_s
FROM d GROUP BY 1, 2
"""

STATION_OUTAGE_GAPS_SQL = f"""
WITH fact AS ({HOURLY_FACT_SQL}),
steps AS (SELECT station_id, hour_ts,
                 lag(hour_ts) OVER (PARTITION BY station_id ORDER BY hour_ts) AS prev
          FROM fact)
SELECT station_id, prev + INTERVAL 1 HOUR AS gap_start, hour_ts - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(hour_ts) - epoch(prev)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM steps WHERE prev IS NOT NULL AND hour_ts - prev > INTERVAL 1 HOUR
"""

VEHICLE_TYPE_AVAILABILITY_SQL = """
WITH e AS (
    SELECT station_id, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_ts,
           unnest(vehicle_types_available) AS vt
    FROM status_snapshots
    WHERE station_id IS NOT NULL AND vehicle_types_available IS NOT NULL)
SELECT station_id, hour_ts, vt.vehicle_type_id AS vehicle_type_id, avg(vt.count) AS mean_count,
       count(*) AS samples
FROM e GROUP BY 1, 2, 3
"""

NEAREST_EMPTY_FOR_FULL_SQL = f"""
WITH {_REPORT},
latest AS (SELECT max(hour_ts) AS h FROM report),
systems AS (SELECT coalesce(station_id, '') AS station_id,
                   date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_ts,
                   min(system_id) AS system_id
            FROM status_snapshots GROUP BY 1, 2),
slice AS (SELECT r.*, s.system_id FROM report r JOIN latest ON r.hour_ts = latest.h
          JOIN systems s USING (station_id, hour_ts)
          WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL),
pairs AS (
    SELECT f.station_id AS full_station_id, e.station_id AS empty_station_id, f.system_id,
           2 * 6371.0088 * asin(least(1.0, sqrt(
               pow(sin((radians(e.lat) - radians(f.lat)) / 2), 2)
               + cos(radians(f.lat)) * cos(radians(e.lat))
                 * pow(sin((radians(e.lon) - radians(f.lon)) / 2), 2)))) AS distance_km
    FROM slice f JOIN slice e ON f.system_id = e.system_id
    WHERE f.station_status = 'Critical Full' AND e.station_status = 'Critical Empty')
SELECT full_station_id, empty_station_id, system_id, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY full_station_id
                                 ORDER BY distance_km, empty_station_id) AS rn
    FROM pairs) WHERE rn = 1
"""

CURRENT_STATION_STATUS_SQL = """
SELECT station_id, system_id, fetched_at, num_bikes_available, num_ebikes_available,
       num_docks_available, is_installed, is_renting, is_returning, last_reported,
       CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) - last_reported AS age_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY station_id
                                   ORDER BY fetched_at DESC, record_index DESC) AS rn
      FROM status_snapshots WHERE station_id IS NOT NULL)
WHERE rn = 1
"""

STATION_NET_FLOW_SQL = f"""
WITH {_REPORT},
steps AS (
    SELECT station_id, hour_ts,
           lag(hour_ts) OVER w AS prev_hour,
           available_bikes - lag(available_bikes) OVER w AS bikes_change,
           available_docks - lag(available_docks) OVER w AS docks_change
    FROM report WINDOW w AS (PARTITION BY station_id ORDER BY hour_ts))
SELECT station_id, hour_ts, bikes_change, docks_change FROM steps
WHERE prev_hour = hour_ts - INTERVAL 1 HOUR
"""

SYSTEM_DAILY_KPIS_SQL = f"""
WITH {_REPORT},
systems AS (SELECT coalesce(station_id, '') AS station_id,
                   date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_ts, min(system_id) AS system_id
            FROM status_snapshots GROUP BY 1, 2),
events AS (
    SELECT system_id, CAST(hour_ts AS DATE) AS day, station_status, occupancy_rate AS rate,
           NULL AS ok, NULL AS scheduled, NULL AS late
    FROM report JOIN systems USING (station_id, hour_ts)
    UNION ALL
    SELECT system_id, CAST(requested_at AT TIME ZONE 'UTC' AS DATE), NULL, NULL,
           coalesce(http_status = 200, false), coalesce(attempt = 1, false), NULL FROM fetch_log
    UNION ALL
    SELECT system_id, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), NULL, NULL, NULL, NULL,
           floor((epoch_us(loaded_at) - epoch_us(fetched_at)) / 1000000) > 3600 FROM status_snapshots)
SELECT system_id, day, count(station_status) AS station_hours,
       count(*) FILTER (WHERE station_status = 'Critical Empty') AS critical_empty,
       count(*) FILTER (WHERE station_status = 'Normal') AS normal,
       count(*) FILTER (WHERE station_status = 'Critical Full') AS critical_full,
       avg(rate) AS mean_rate,
       count(*) FILTER (WHERE ok) / nullif(count(*) FILTER (WHERE scheduled), 0) AS feed_availability,
       count(*) FILTER (WHERE late) / nullif(count(late), 0) AS late_share
FROM events GROUP BY 1, 2
"""
