"""Reference SQL (DuckDB dialect) for the two-run incremental scenarios, the
full refresh and the drift between them.  R is the midpoint hour."""

from dockwise.plans.models_sql import DIM_STATION_SQL, HOURLY_FACT_SQL, STATION_REPORT_SQL, report_select
from dockwise.plans.tables_sql import MIDPOINT_HOUR_SQL


def _fact_over(rel: str) -> str:
    return HOURLY_FACT_SQL.replace("FROM status_snapshots", f"FROM {rel}")


def fact_runs_sql(op: str) -> str:
    """CTEs: run1 (fact of rows loaded before R) and fact2 (after run 2)."""
    return f"""
cut AS (SELECT {MIDPOINT_HOUR_SQL} AS r),
early AS (SELECT s.* FROM status_snapshots s, cut WHERE s.loaded_at < cut.r),
run1 AS ({_fact_over('early')}),
m AS (SELECT max(hour_ts) AS m FROM run1),
later AS (SELECT s.* FROM status_snapshots s, m
          WHERE m.m IS NULL OR (s.fetched_at AT TIME ZONE 'UTC') {op} m.m),
fresh AS ({_fact_over('later')}),
fact2 AS (SELECT * FROM fresh UNION ALL
          SELECT * FROM run1 WHERE station_id_hour_ts NOT IN (SELECT station_id_hour_ts FROM fresh))"""


FACT_INCREMENTAL_STRICT_SQL = f"WITH {fact_runs_sql('>')} SELECT * FROM fact2"
FACT_INCREMENTAL_INCLUSIVE_SQL = f"WITH {fact_runs_sql('>=')} SELECT * FROM fact2"


def report_runs_sql(op: str) -> str:
    dim1 = DIM_STATION_SQL.replace("FROM station_catalog", "FROM early_catalog")
    return f"""{fact_runs_sql(op)},
early_catalog AS (SELECT c.* FROM station_catalog c, cut WHERE c.fetched_at < cut.r),
dim1 AS ({dim1}),
dim2 AS ({DIM_STATION_SQL}),
report1 AS ({report_select('run1', 'dim1')}),
n AS (SELECT max(hour_ts) AS n FROM report1),
fact2_new AS (SELECT fact2.* FROM fact2, n WHERE n.n IS NULL OR fact2.hour_ts {op} n.n),
report_new AS ({report_select('fact2_new', 'dim2')}),
report2 AS (SELECT * FROM report_new UNION ALL
            SELECT * FROM report1
            WHERE station_id_hour_ts NOT IN (SELECT station_id_hour_ts FROM report_new))"""


REPORT_INCREMENTAL_STRICT_SQL = f"WITH {report_runs_sql('>')} SELECT * FROM report2"
REPORT_INCREMENTAL_INCLUSIVE_SQL = f"WITH {report_runs_sql('>=')} SELECT * FROM report2"

FULL_REFRESH_SQL = STATION_REPORT_SQL

REPORT_DRIFT_SQL = f"""
WITH {report_runs_sql('>')},
full_report AS ({STATION_REPORT_SQL})
SELECT coalesce(i.station_id, f.station_id) AS station_id, coalesce(i.hour_ts, f.hour_ts) AS hour_ts,
       CASE WHEN i.station_id IS NULL THEN 'missing' WHEN f.station_id IS NULL THEN 'extra'
            ELSE 'stale' END AS kind,
       i.occupancy_rate AS inc_rate, f.occupancy_rate AS full_rate,
       i.station_status AS inc_status, f.station_status AS full_status
FROM report2 i FULL OUTER JOIN full_report f
  ON i.station_id = f.station_id AND i.hour_ts = f.hour_ts
WHERE i.station_id IS NULL OR f.station_id IS NULL
   OR i.available_bikes IS DISTINCT FROM f.available_bikes
   OR i.available_docks IS DISTINCT FROM f.available_docks
   OR i.capacity IS DISTINCT FROM f.capacity
   OR i.occupancy_rate IS DISTINCT FROM f.occupancy_rate
   OR i.station_status IS DISTINCT FROM f.station_status
"""
