"""Reference SQL (DuckDB dialect) for outage cascades."""

from dockwise.plans.analytics_sql import CRITICAL_EPISODES_SQL
from dockwise.plans.models_sql import DIM_STATION_SQL

OUTAGE_CASCADES_SQL = f"""
WITH RECURSIVE episodes AS MATERIALIZED (
    SELECT e.*, d.lat, d.lon, row_number() OVER (ORDER BY start_hour, e.station_id) AS n
    FROM ({CRITICAL_EPISODES_SQL}) e JOIN ({DIM_STATION_SQL}) d ON d.station_id = e.station_id
    WHERE d.lat IS NOT NULL AND d.lon IS NOT NULL AND NOT (d.lat = 0 AND d.lon = 0)),
links AS MATERIALIZED (
    SELECT a.n AS a, b.n AS b FROM episodes a JOIN episodes b
    ON a.n <> b.n AND a.station_status = b.station_status
    AND a.start_hour <= b.end_hour AND b.start_hour <= a.end_hour AND abs(a.lat - b.lat) < 0.01
    AND 2 * 6371.0088 * asin(least(1.0, sqrt(
            pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
              * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) <= 0.5),
reach AS (
    SELECT n, n AS root FROM episodes
    UNION
    SELECT l.b, r.root FROM reach r JOIN links l ON l.a = r.n WHERE r.root < l.b),
sets AS (SELECT n, min(root) AS root FROM reach GROUP BY n)
SELECT any_value(o.station_id) AS origin_station_id, any_value(o.start_hour) AS start_hour,
       any_value(o.station_status) AS station_status, max(e.end_hour) AS end_hour, count(*) AS episodes,
       count(DISTINCT e.station_id) AS stations, CAST(sum(e.hours) AS BIGINT) AS station_hours
FROM sets s JOIN episodes e ON e.n = s.n JOIN episodes o ON o.n = s.root
GROUP BY s.root HAVING count(*) > 1
"""
