"""Reference SQL (DuckDB dialect) for the map tiles: each level counted directly."""

from dockwise.plans.models_sql import STATION_REPORT_SQL

MAP_TILES_SQL = f"""
WITH report AS ({STATION_REPORT_SQL})
SELECT hour_ts, z::INTEGER AS zoom,
       floor((lon + 180) / 360 * 2 ** z)::INTEGER AS tile_x,
       floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ** z)::INTEGER AS tile_y,
       count(*) AS stations,
       count(*) FILTER (station_status = 'Critical Empty') AS critical_empty,
       count(*) FILTER (station_status = 'Normal') AS normal,
       count(*) FILTER (station_status = 'Critical Full') AS critical_full,
       coalesce(sum(capacity), 0)::BIGINT AS capacity, coalesce(sum(available_bikes), 0) AS available_bikes
FROM report, range(17) AS zooms(z)
WHERE lat BETWEEN -85.0511 AND 85.0511 AND lon >= -180 AND lon < 180 AND NOT isnan(lat) AND NOT isnan(lon)
GROUP BY ALL
"""
