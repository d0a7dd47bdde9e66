"""Reference SQL (DuckDB dialect) for the three models, over the raw tables
registered as views under their own names.  Tests compare the Spark models
with these statements."""

# Hour of a timestamp, truncated in UTC, and its text form for the key.
_HOUR = "date_trunc('hour', fetched_at AT TIME ZONE 'UTC')"

HOURLY_FACT_SQL = f"""
SELECT coalesce(station_id, '') AS station_id,
       {_HOUR} AS hour_ts,
       avg(num_bikes_available) AS avg_bikes_available,
       avg(num_docks_available) AS avg_docks_available,
       max(last_reported) AS last_reported_ts,
       md5(coalesce(station_id, '') || '|' || strftime({_HOUR}, '%Y-%m-%d %H:00:00'))
           AS station_id_hour_ts
FROM status_snapshots
GROUP BY 1, 2
"""

DIM_STATION_SQL = """
SELECT station_id,
       CASE WHEN name IS NULL OR name = 'None' THEN '' ELSE name END AS name,
       CASE WHEN short_name IS NULL OR short_name = 'None' THEN '' ELSE short_name END AS short_name,
       CASE WHEN region_id IS NULL OR region_id = 'None' THEN '' ELSE region_id END AS region_id,
       lat, lon, capacity, rental_methods,
       CASE WHEN station_type IS NULL OR station_type = 'None' THEN '' ELSE station_type END
           AS station_type,
       CASE WHEN external_id IS NULL OR external_id = 'None' THEN '' ELSE external_id END
           AS external_id,
       eightd_has_key_dispenser, electric_bike_surcharge_waiver
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY station_id ORDER BY fetched_at DESC, record_index DESC) AS rn
    FROM station_catalog
) WHERE rn = 1
"""


def report_select(fact: str, dim: str, occupancy: str = "d.capacity - f.avg_docks_available") -> str:
    """Report rows over a fact relation and a dimension relation (CTE names);
    ``occupancy`` is the SQL expression of occupancy in terms of ``f`` (fact)
    and ``d`` (dimension)."""
    return f"""
SELECT *, CASE station_status WHEN 'Critical Empty' THEN '#FF0000'
                              WHEN 'Critical Full' THEN '#1E90FF'
                              WHEN 'Normal' THEN '#32CD32' END AS point_color
FROM (
    SELECT *, CASE WHEN occupancy_rate <= 10 THEN 'Critical Empty'
                   WHEN occupancy_rate >= 90 THEN 'Critical Full'
                   ELSE 'Normal' END AS station_status
    FROM (
        SELECT f.station_id, f.hour_ts, f.station_id_hour_ts, d.name AS station_name,
               d.short_name, d.lat, d.lon, d.capacity,
               f.avg_bikes_available AS available_bikes,
               f.avg_docks_available AS available_docks,
               CAST({occupancy} AS DOUBLE) AS occupancy,
               CASE WHEN d.capacity > 0
                    THEN round_even(({occupancy}) / d.capacity * 100 * 100, 0) / 100 + 0.0
                    ELSE 0.0 END AS occupancy_rate,
               f.last_reported_ts
        FROM {fact} f LEFT JOIN {dim} d ON f.station_id = d.station_id))
"""


def report_sql(occupancy: str) -> str:
    """Report over the fact and dimension CTEs; ``occupancy`` is the SQL
    expression of occupancy in terms of ``f`` (fact) and ``d`` (dimension)."""
    return f"""
WITH fact AS ({HOURLY_FACT_SQL}), dim AS ({DIM_STATION_SQL}),
rated AS (
    SELECT f.station_id, f.hour_ts, f.station_id_hour_ts, d.name AS station_name,
           d.short_name, d.lat, d.lon, d.capacity,
           f.avg_bikes_available AS available_bikes,
           f.avg_docks_available AS available_docks,
           CAST({occupancy} AS DOUBLE) AS occupancy,
           CASE WHEN d.capacity > 0
                THEN round_even(({occupancy}) / d.capacity * 100 * 100, 0) / 100 + 0.0
                ELSE 0.0 END AS occupancy_rate,
           f.last_reported_ts
    FROM fact f LEFT JOIN dim d ON f.station_id = d.station_id
), classified AS (
    SELECT *, CASE WHEN occupancy_rate <= 10 THEN 'Critical Empty'
                   WHEN occupancy_rate >= 90 THEN 'Critical Full'
                   ELSE 'Normal' END AS station_status
    FROM rated
)
SELECT *, CASE station_status WHEN 'Critical Empty' THEN '#FF0000'
                              WHEN 'Critical Full' THEN '#1E90FF'
                              WHEN 'Normal' THEN '#32CD32' END AS point_color
FROM classified
"""


STATION_REPORT_SQL = report_sql("d.capacity - f.avg_docks_available")
STATION_REPORT_BIKE_BASIS_SQL = report_sql("f.avg_bikes_available")
