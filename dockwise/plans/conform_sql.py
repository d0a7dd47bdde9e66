"""Reference SQL (DuckDB dialect) for the shaping queries."""

_STATUS_SCALARS = """station_id, fetch_id, record_index, system_id, num_bikes_available,
       num_ebikes_available, num_bikes_disabled, num_docks_available, num_docks_disabled,
       is_installed, is_renting, is_returning, last_reported"""

COMPLEX_TO_JSON_SQL = f"""
SELECT {_STATUS_SCALARS}, CAST(to_json(vehicle_types_available) AS VARCHAR) AS vehicle_types_available,
       fetched_at, loaded_at
FROM status_snapshots
"""

# Spaced JSON built field by field: one space after each separator.
_SPACED_METHODS = """CASE WHEN rental_methods IS NULL THEN NULL
     ELSE '[' || coalesce(array_to_string(list_transform(rental_methods,
                 lambda x: coalesce(CAST(to_json(x) AS VARCHAR), 'null')), ', '), '') || ']' END"""
_SPACED_URIS = """CASE WHEN rental_uris IS NULL THEN NULL
     ELSE '{"android": ' || coalesce(CAST(to_json(rental_uris.android) AS VARCHAR), 'null')
          || ', "ios": ' || coalesce(CAST(to_json(rental_uris.ios) AS VARCHAR), 'null') || '}' END"""

COMPLEX_TO_JSON_SPACED_SQL = f"""
SELECT station_id, fetch_id, record_index, system_id, name, short_name, region_id, lat, lon,
       capacity, {_SPACED_METHODS} AS rental_methods, {_SPACED_URIS} AS rental_uris,
       station_type, external_id, eightd_has_key_dispenser, electric_bike_surcharge_waiver,
       has_kiosk, fetched_at
FROM station_catalog
"""

CONFORM_TYPES_SQL = """
SELECT station_id, fetch_id, record_index, system_id, name, short_name, region_id, lat, lon,
       capacity, CAST(to_json(rental_methods) AS VARCHAR) AS rental_methods,
       CAST(to_json(rental_uris) AS VARCHAR) AS rental_uris, station_type, external_id,
       CAST(eightd_has_key_dispenser AS TINYINT) AS eightd_has_key_dispenser,
       CAST(electric_bike_surcharge_waiver AS TINYINT) AS electric_bike_surcharge_waiver,
       CAST(has_kiosk AS TINYINT) AS has_kiosk, fetched_at
FROM station_catalog
"""

_CLEAN = "CASE WHEN {c} IS NULL OR {c} = 'None' THEN '' ELSE {c} END AS {c}"

CLEAN_TEXT_SQL = f"""
SELECT {_CLEAN.format(c='station_id')}, fetch_id, record_index, {_CLEAN.format(c='system_id')},
       {_CLEAN.format(c='name')}, {_CLEAN.format(c='short_name')}, {_CLEAN.format(c='region_id')},
       lat, lon, capacity, rental_methods, rental_uris, {_CLEAN.format(c='station_type')},
       {_CLEAN.format(c='external_id')}, eightd_has_key_dispenser, electric_bike_surcharge_waiver,
       has_kiosk, fetched_at
FROM station_catalog
"""

REQUIRE_SORT_KEYS_SQL = """
SELECT DISTINCT fetch_id, record_index, 'station_id' AS column_name
FROM status_snapshots WHERE station_id IS NULL
UNION
SELECT DISTINCT fetch_id, record_index, 'fetched_at' FROM status_snapshots WHERE fetched_at IS NULL
"""

DETECT_COMPLEX_COLUMNS_SQL = """
SELECT 'status_snapshots' AS table_name, 'vehicle_types_available' AS column_name, 'array' AS kind
UNION ALL SELECT 'station_catalog', 'rental_methods', 'array'
UNION ALL SELECT 'station_catalog', 'rental_uris', 'struct'
"""
