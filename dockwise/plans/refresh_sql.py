"""Reference SQL (DuckDB dialect) for the refresh: the report built from the
valid landed documents, one document per fetch."""

from dockwise.plans.feeds_sql import INFO_FEED_SCAN_SQL, STATUS_FEED_SCAN_SQL
from dockwise.plans.models_sql import DIM_STATION_SQL, HOURLY_FACT_SQL, report_select

# One landed document per fetch: the earliest landed valid copy.
_ONCE = """(doc_id IN (SELECT doc_id FROM (
    SELECT doc_id, row_number() OVER (PARTITION BY fetch_id ORDER BY landed_at, doc_id) AS rn
    FROM feed_documents WHERE {valid}) WHERE rn = 1))"""

_VALID = """CASE WHEN json_valid(body)
    THEN coalesce(json_type(body, '$.data.stations') = 'ARRAY', false) ELSE false END"""

# A predicate on feed_documents: the document is its fetch's first valid copy.
FIRST_VALID_COPY_SQL = _ONCE.format(valid=_VALID)

HOURLY_REFRESH_SQL = f"""
WITH status_recs AS ({STATUS_FEED_SCAN_SQL.replace("WHERE feed = 'station_status'", f"WHERE {FIRST_VALID_COPY_SQL} AND feed = 'station_status'")}),
info_recs AS ({INFO_FEED_SCAN_SQL.replace("WHERE feed = 'station_information'", f"WHERE {FIRST_VALID_COPY_SQL} AND feed = 'station_information'")}),
fact AS ({HOURLY_FACT_SQL.replace('FROM status_snapshots', 'FROM status_recs')}),
dim AS ({DIM_STATION_SQL.replace('FROM station_catalog', 'FROM info_recs')})
{report_select('fact', 'dim')}
"""

REFRESH_RERUN_SQL = HOURLY_REFRESH_SQL
