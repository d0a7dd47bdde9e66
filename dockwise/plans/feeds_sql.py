"""Reference SQL (DuckDB dialect) for the feed-document queries."""

_VALID = """CASE WHEN json_valid(body)
    THEN coalesce(json_type(body, '$.data.stations') = 'ARRAY', false) ELSE false END"""


def elements_sql(feed: str) -> str:
    return f"""
docs AS (SELECT doc_id, fetch_id, system_id, fetched_at, body FROM feed_documents
         WHERE feed = '{feed}' AND {_VALID}),
elems AS (
    SELECT doc_id, fetch_id, system_id, fetched_at,
           unnest(CAST(json_extract(body, '$.data.stations') AS JSON[])) AS e,
           unnest(range(CAST(json_array_length(body, '$.data.stations') AS BIGINT))) AS i
    FROM docs)"""


def _int(f: str) -> str:
    return (f"CASE WHEN json_type(e, '$.{f}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract(e, '$.{f}') AS BIGINT) END AS {f}")


def _text(f: str) -> str:
    return f"CASE WHEN json_type(e, '$.{f}') = 'VARCHAR' THEN json_extract_string(e, '$.{f}') END AS {f}"


def _flag(f: str) -> str:
    return (f"CASE json_type(e, '$.{f}') "
            f"WHEN 'BOOLEAN' THEN CAST(CAST(json_extract(e, '$.{f}') AS BOOLEAN) AS BIGINT) "
            f"WHEN 'BIGINT' THEN CAST(json_extract(e, '$.{f}') AS BIGINT) "
            f"WHEN 'UBIGINT' THEN CAST(json_extract(e, '$.{f}') AS BIGINT) END AS {f}")


def _bool(f: str) -> str:
    return (f"CASE WHEN json_type(e, '$.{f}') = 'BOOLEAN' "
            f"THEN CAST(json_extract(e, '$.{f}') AS BOOLEAN) END AS {f}")


def _double(f: str) -> str:
    return (f"CASE WHEN json_type(e, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract(e, '$.{f}') AS DOUBLE) END AS {f}")


STATUS_FEED_SCAN_SQL = f"""
WITH {elements_sql('station_status')}
SELECT doc_id, fetch_id, system_id, CAST(i AS INTEGER) AS record_index, {_text('station_id')},
       {_int('num_bikes_available')}, {_int('num_ebikes_available')}, {_int('num_bikes_disabled')},
       {_int('num_docks_available')}, {_int('num_docks_disabled')},
       {_flag('is_installed')}, {_flag('is_renting')}, {_flag('is_returning')},
       {_int('last_reported')},
       CASE WHEN json_type(e, '$.vehicle_types_available') = 'ARRAY'
            THEN CAST(json_extract(e, '$.vehicle_types_available')
                      AS STRUCT(vehicle_type_id VARCHAR, count BIGINT)[]) END
           AS vehicle_types_available,
       fetched_at
FROM elems
"""

INFO_FEED_SCAN_SQL = f"""
WITH {elements_sql('station_information')}
SELECT doc_id, fetch_id, system_id, CAST(i AS INTEGER) AS record_index, {_text('station_id')},
       {_text('name')}, {_text('short_name')}, {_text('region_id')}, {_double('lat')},
       {_double('lon')}, {_int('capacity')},
       CASE WHEN json_type(e, '$.rental_methods') = 'ARRAY'
            THEN CAST(json_extract(e, '$.rental_methods') AS VARCHAR[]) END AS rental_methods,
       CASE WHEN json_type(e, '$.rental_uris') = 'OBJECT'
            THEN {{'android': json_extract_string(e, '$.rental_uris.android'),
                  'ios': json_extract_string(e, '$.rental_uris.ios')}} END AS rental_uris,
       {_text('station_type')}, {_text('external_id')}, {_bool('eightd_has_key_dispenser')},
       {_bool('electric_bike_surcharge_waiver')}, {_bool('has_kiosk')}, fetched_at
FROM elems
"""

FEED_DOCUMENT_VALIDATION_SQL = f"""
SELECT doc_id, fetch_id, system_id, feed, landed_at,
       CASE WHEN json_valid(body) THEN 'missing_stations' ELSE 'malformed_json' END AS reason
FROM feed_documents WHERE NOT ({_VALID})
"""

INFER_FEED_SCHEMA_SQL = f"""
WITH {elements_sql('station_status')},
kv AS (SELECT unnest(json_keys(e)) AS k, e FROM elems),
typed AS (SELECT k, json_type(e, '$."' || k || '"') AS t FROM kv),
counts AS (
    SELECT k, count(*) AS present_in, count(*) FILTER (WHERE t <> 'NULL') AS n,
           count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT')) AS n_int,
           count(*) FILTER (WHERE t = 'DOUBLE') AS n_num,
           count(*) FILTER (WHERE t = 'BOOLEAN') AS n_bool,
           count(*) FILTER (WHERE t = 'ARRAY') AS n_arr,
           count(*) FILTER (WHERE t = 'OBJECT') AS n_obj
    FROM typed GROUP BY k)
SELECT k AS field_name,
       CASE WHEN n = 0 THEN 'string' WHEN n_int = n THEN 'bigint'
            WHEN n_int + n_num = n THEN 'double' WHEN n_bool = n THEN 'boolean'
            WHEN n_arr = n THEN 'array' WHEN n_obj = n THEN 'struct' ELSE 'string' END
           AS inferred_type,
       present_in
FROM counts
"""

FLATTEN_INFO_RECORDS_SQL = (
    "SELECT doc_id, fetch_id, system_id, record_index, station_id, name, short_name, region_id, "
    "lat, lon, capacity, rental_methods, rental_uris.android AS \"rental_uris.android\", "
    "rental_uris.ios AS \"rental_uris.ios\", station_type, external_id, eightd_has_key_dispenser, "
    "electric_bike_surcharge_waiver, has_kiosk, fetched_at FROM (" + INFO_FEED_SCAN_SQL + ")"
)

EVOLVING_FEED_LOAD_SQL = f"""
WITH docs AS (SELECT feed, date_trunc('hour', landed_at) AS hour, body FROM feed_documents WHERE {_VALID}),
elems AS (SELECT feed, hour, unnest(CAST(json_extract(body, '$.data.stations') AS JSON[])) AS e FROM docs),
kv AS (SELECT feed, hour, unnest(json_keys(e)) AS k, e FROM elems),
typed AS (SELECT feed, hour, k, json_type(e, '$."' || k || '"') AS t FROM kv),
kinds AS (SELECT feed, hour, k,
    CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN 'bigint' WHEN t = 'DOUBLE' THEN 'double' WHEN t = 'BOOLEAN' THEN 'boolean'
         WHEN t = 'ARRAY' THEN 'array' WHEN t = 'OBJECT' THEN 'struct' ELSE 'string' END AS kind
    FROM typed WHERE t <> 'NULL'),
loads AS (SELECT DISTINCT feed, k, hour FROM kinds),
after AS (
    SELECT l.feed, l.k, l.hour, list_sort(list(DISTINCT kind)) AS kinds
    FROM loads l JOIN (SELECT DISTINCT * FROM kinds) x ON x.feed = l.feed AND x.k = l.k AND x.hour <= l.hour
    GROUP BY ALL),
types AS (SELECT feed, k, hour,
    CASE WHEN len(kinds) = 1 THEN kinds[1] WHEN kinds = ['bigint', 'double'] THEN 'double' ELSE 'string' END AS type FROM after),
ends AS (SELECT feed, k, min(hour) AS first_load, arg_min(type, hour) AS first_type, arg_max(type, hour) AS stored_type
    FROM types GROUP BY ALL)
SELECT feed, k AS field_name, first_load, first_type, stored_type,
       (SELECT min(hour) FROM types t WHERE t.feed = ends.feed AND t.k = ends.k AND t.type = stored_type) AS typed_since,
       (SELECT count(*) FROM kinds x WHERE x.feed = ends.feed AND x.k = ends.k) AS non_null
FROM ends
"""
