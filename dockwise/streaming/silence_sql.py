"""Reference SQL (DuckDB dialect) for the silences of all stations, over all rows at once."""

SILENT_STATIONS_SQL = """
WITH readings AS (
  SELECT DISTINCT station_id, fetched_at FROM status_snapshots
  WHERE station_id IS NOT NULL AND loaded_at <= fetched_at + INTERVAL 48 HOUR),
followed AS (
  SELECT station_id, fetched_at AS last_seen, fetched_at + INTERVAL 1 HOUR AS silent_from,
         lead(fetched_at) OVER (PARTITION BY station_id ORDER BY fetched_at) AS seen_again
  FROM readings)
SELECT * FROM followed
WHERE seen_again > silent_from
   OR seen_again IS NULL AND silent_from < (SELECT max(fetched_at) FROM readings)
"""
