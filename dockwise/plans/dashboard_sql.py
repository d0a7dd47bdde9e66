"""Reference SQL (DuckDB dialect) for the dashboard queries."""

from dockwise.plans.models_sql import STATION_REPORT_SQL

_REPORT = f"report AS ({STATION_REPORT_SQL})"
_SLICE = f"""{_REPORT},
latest AS (SELECT max(hour_ts) AS h FROM report),
slice AS (SELECT report.* FROM report, latest WHERE report.hour_ts = latest.h)"""

# The report with each station-hour's smallest system_id among its snapshots.
_SYSTEMS = """station_hour_system AS (
    SELECT coalesce(station_id, '') AS station_id,
           date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_ts,
           min(system_id) AS system_id
    FROM status_snapshots GROUP BY 1, 2)"""

AVAILABLE_HOURS_SQL = f"""
WITH {_REPORT}
SELECT hour_ts, count(*) AS stations,
       hour_ts = (SELECT max(hour_ts) FROM report) AS is_latest
FROM report GROUP BY hour_ts
"""

LATEST_HOUR_SLICE_SQL = f"WITH {_SLICE} SELECT * FROM slice"

STATUS_COUNTS_SQL = f"""
WITH {_SLICE},
statuses(station_status, point_color) AS (
    VALUES ('Critical Empty', '#FF0000'), ('Normal', '#32CD32'), ('Critical Full', '#1E90FF'))
SELECT s.station_status,
       (SELECT count(*) FROM slice WHERE slice.station_status = s.station_status) AS stations,
       CASE WHEN (SELECT count(*) FROM slice) > 0
            THEN (SELECT count(*) FROM slice WHERE slice.station_status = s.station_status)
                 / (SELECT count(*) FROM slice)
            ELSE 0.0 END AS share,
       s.point_color
FROM statuses s
"""

NETWORK_TOTALS_SQL = f"""
WITH {_SLICE}
SELECT count(DISTINCT station_id) AS stations,
       CAST(sum(CAST(available_bikes AS DECIMAL(38, 18))) AS DOUBLE) AS bikes,
       CAST(sum(CAST(available_docks AS DECIMAL(38, 18))) AS DOUBLE) AS docks,
       sum(capacity) AS capacity
FROM slice
"""

STATION_BREAKDOWN_SQL = f"""
WITH {_SLICE}
SELECT CAST(row_number() OVER (ORDER BY occupancy_rate ASC NULLS LAST, station_id ASC) AS INTEGER)
           AS position,
       station_id, station_name, capacity, available_bikes, occupancy, occupancy_rate,
       station_status
FROM slice
"""

MAP_POINTS_SQL = f"""
WITH {_SLICE}
SELECT station_id, station_name, lat, lon, capacity, station_status, point_color
FROM slice WHERE lat IS NOT NULL AND lon IS NOT NULL
ORDER BY capacity DESC NULLS LAST, station_id ASC
LIMIT 1000
"""

CRITICAL_STATIONS_SQL = f"""
WITH {_SLICE}
SELECT station_id, station_name, station_status, capacity, available_bikes, available_docks,
       occupancy_rate, lat, lon
FROM slice WHERE station_status IN ('Critical Empty', 'Critical Full')
"""

HOURLY_TREND_SQL = f"""
WITH {_REPORT}
SELECT hour_ts, count(*) AS stations,
       count(*) FILTER (WHERE station_status = 'Critical Empty') AS critical_empty,
       count(*) FILTER (WHERE station_status = 'Normal') AS normal,
       count(*) FILTER (WHERE station_status = 'Critical Full') AS critical_full,
       CAST(sum(CAST(available_bikes AS DECIMAL(38, 18))) AS DOUBLE) AS bikes
FROM report GROUP BY hour_ts
"""

SYSTEM_HOURLY_HEALTH_SQL = f"""
WITH {_REPORT}, {_SYSTEMS}
SELECT s.system_id, r.hour_ts, count(*) AS stations,
       count(*) FILTER (WHERE station_status = 'Critical Empty') AS critical_empty,
       count(*) FILTER (WHERE station_status = 'Normal') AS normal,
       count(*) FILTER (WHERE station_status = 'Critical Full') AS critical_full,
       (count(*) FILTER (WHERE station_status = 'Critical Empty')
        + count(*) FILTER (WHERE station_status = 'Critical Full')) / count(*) AS critical_share
FROM report r JOIN station_hour_system s USING (station_id, hour_ts)
GROUP BY 1, 2
"""

TOP_CRITICAL_STATIONS_SQL = f"""
WITH {_REPORT},
per_station AS (
    SELECT station_id, max(station_name) AS station_name,
           count(*) FILTER (WHERE station_status = 'Critical Empty') AS critical_empty_hours,
           count(*) FILTER (WHERE station_status = 'Critical Full') AS critical_full_hours,
           count(*) AS hours
    FROM report GROUP BY station_id)
SELECT CAST(row_number() OVER (ORDER BY critical_empty_hours DESC, station_id ASC) AS INTEGER)
           AS rank,
       station_id, station_name, critical_empty_hours, critical_full_hours, hours
FROM per_station
ORDER BY critical_empty_hours DESC, station_id ASC
LIMIT 20
"""
