"""Reference SQL (DuckDB dialect) for the outage queries."""

from dockwise.plans.models_sql import STATION_REPORT_SQL

# One reading per station and fetched_at, with the station's next one.
_READINGS = """readings AS (
    SELECT station_id, epoch_us(fetched_at) AS t, num_bikes_available AS bikes, num_docks_available AS docks,
           lead(epoch_us(fetched_at)) OVER w AS next_t, lead(num_bikes_available) OVER w AS next_bikes,
           lead(num_docks_available) OVER w AS next_docks
    FROM (SELECT *, row_number() OVER (PARTITION BY station_id, fetched_at
                                       ORDER BY fetch_id DESC, record_index DESC) AS rn
          FROM status_snapshots WHERE station_id IS NOT NULL)
    WHERE rn = 1 WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at))"""

STOCKOUT_MINUTES_SQL = f"""
WITH {_READINGS},
held AS (SELECT *, least(next_t, t + 3600000000) AS until, t // 86400000000 AS d
         FROM readings WHERE next_t IS NOT NULL),
parts AS (
    SELECT station_id, d, least(until, (d + 1) * 86400000000) - t AS us, bikes, docks FROM held
    UNION ALL
    SELECT station_id, d + 1, until - (d + 1) * 86400000000, bikes, docks FROM held
    WHERE until > (d + 1) * 86400000000)
SELECT station_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, sum(us) / 60e6 AS observed_minutes,
       coalesce(sum(us) FILTER (WHERE bikes = 0), 0) / 60e6 AS empty_minutes,
       coalesce(sum(us) FILTER (WHERE docks = 0), 0) / 60e6 AS full_minutes
FROM parts GROUP BY 1, 2
"""


def _losses(kind: str) -> str:
    """Per station: what was taken of ``kind``, and what was lost for lack of it."""
    return f"""(
    WITH steps AS (SELECT station_id, (t // 3600000000) % 24 AS h, (next_t - t) / 60e6 AS minutes,
                          {kind} = 0 AS lacking, greatest({kind} - next_{kind}, 0) AS taken
                   FROM readings
                   WHERE next_t - t <= 3600000000 AND {kind} IS NOT NULL AND next_{kind} IS NOT NULL),
    hours AS (SELECT station_id, h, sum(taken) FILTER (WHERE NOT lacking)
                                    / sum(minutes) FILTER (WHERE NOT lacking) AS rate
              FROM steps GROUP BY 1, 2),
    stations AS (SELECT station_id, sum(taken) FILTER (WHERE NOT lacking)
                                    / sum(minutes) FILTER (WHERE NOT lacking) AS rate
                 FROM steps GROUP BY 1)
    SELECT s.station_id, CAST(sum(taken) AS BIGINT) AS taken,
           CASE WHEN any_value(a.rate) IS NOT NULL
                THEN coalesce(sum(coalesce(b.rate, a.rate) * minutes) FILTER (WHERE lacking), 0) END AS lost
    FROM steps s JOIN hours b USING (station_id, h) JOIN stations a ON a.station_id = s.station_id
    GROUP BY 1)"""


LOST_RENTALS_SQL = f"""
WITH {_READINGS}
SELECT coalesce(b.station_id, d.station_id) AS station_id, b.taken AS rentals, b.lost AS lost_rentals,
       d.taken AS returns, d.lost AS lost_returns
FROM {_losses('bikes')} b FULL JOIN {_losses('docks')} d ON b.station_id = d.station_id
"""

AREA_OUTAGES_SQL = f"""
WITH located AS MATERIALIZED (
    SELECT station_id, hour_ts, station_status, lat, lon FROM ({STATION_REPORT_SQL})
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
stations AS (SELECT DISTINCT station_id, lat, lon FROM located),
near AS MATERIALIZED (
    SELECT a.station_id, b.station_id AS other FROM stations a JOIN stations b
    ON a.station_id <> b.station_id AND abs(a.lat - b.lat) < 0.01
    AND 2 * 6371.0088 * asin(least(1.0, sqrt(
            pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
              * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) <= 0.5),
around AS (
    SELECT n.station_id, o.hour_ts, count(*) AS neighbours, min(o.station_status) AS lowest,
           max(o.station_status) AS highest
    FROM near n JOIN located o ON o.station_id = n.other GROUP BY 1, 2)
SELECT l.station_id, l.hour_ts, l.station_status, coalesce(a.neighbours, 0) AS neighbours
FROM located l LEFT JOIN around a USING (station_id, hour_ts)
WHERE l.station_status <> 'Normal'
  AND (a.neighbours IS NULL OR (a.lowest = l.station_status AND a.highest = l.station_status))
"""
