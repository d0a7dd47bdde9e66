"""Reference SQL (DuckDB dialect) for the share of the fleet that is out on rides."""

from dockwise.plans.models_sql import HOURLY_FACT_SQL

FLEET_UTILIZATION_SQL = f"""
WITH fact AS ({HOURLY_FACT_SQL}),
known AS (
  SELECT station_id, hour_ts, avg_bikes_available AS bikes,
         lead(hour_ts) OVER (PARTITION BY station_id ORDER BY hour_ts) AS following
  FROM fact WHERE station_id <> '' AND avg_bikes_available IS NOT NULL),
systems AS (SELECT station_id, min(system_id) AS system_id FROM status_snapshots GROUP BY station_id),
filled AS (
  SELECT station_id, bikes,
         unnest(generate_series(hour_ts, coalesce(following - INTERVAL 1 HOUR, hour_ts), INTERVAL 1 HOUR)) AS hour_ts
  FROM known),
hours AS (
  SELECT system_id, hour_ts, count(*) AS stations, sum(bikes) AS docked_bikes
  FROM filled JOIN systems USING (station_id) GROUP BY ALL),
fleets AS (
  SELECT *, max(docked_bikes) OVER (PARTITION BY system_id, date_trunc('day', hour_ts)) AS fleet_bikes FROM hours)
SELECT *, CASE WHEN fleet_bikes = 0 THEN NULL
               WHEN (fleet_bikes - docked_bikes) / fleet_bikes < 1e-9 THEN 0
               ELSE (fleet_bikes - docked_bikes) / fleet_bikes END AS utilization
FROM fleets
"""
