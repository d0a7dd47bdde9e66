"""Reference SQL (DuckDB dialect) for the log of restated station-hours."""

RESTATED_HOURS_SQL = """
WITH rows AS (
  SELECT coalesce(station_id, '') AS station_id, date_trunc('hour', fetched_at) AS hour_ts,
         date_trunc('hour', loaded_at) AS restated_at, num_bikes_available AS bikes, num_docks_available AS docks
  FROM status_snapshots),
late AS (
  SELECT station_id, hour_ts, restated_at, count(*) AS rows_added FROM rows
  WHERE restated_at >= hour_ts + INTERVAL 2 HOUR GROUP BY ALL)
SELECT l.station_id, l.hour_ts, l.restated_at, l.rows_added,
       avg(r.bikes) FILTER (r.restated_at < l.restated_at) AS old_bikes, avg(r.bikes) AS new_bikes,
       avg(r.docks) FILTER (r.restated_at < l.restated_at) AS old_docks, avg(r.docks) AS new_docks
FROM late l JOIN rows r ON r.station_id = l.station_id AND r.hour_ts = l.hour_ts AND r.restated_at <= l.restated_at
GROUP BY ALL
"""
