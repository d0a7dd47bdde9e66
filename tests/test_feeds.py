"""Feed documents: validation, typed records, duplicates and inference."""

import datetime as dt

from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.sources import feeds

T0 = dt.datetime(2026, 3, 2, 10, 0, 5, 250000, tzinfo=dt.timezone.utc)

# Landed bodies made up for the test: a valid one with flags as booleans and
# a station listed twice, one with flags as numbers and wrong-typed values,
# a truncated one, one without data.stations, one with trailing text and a
# second landing of the first fetch.
BODIES = [
    (1, 100, "s1", "station_status",
     '{"data": {"stations": [{"station_id": "a", "num_bikes_available": 3, "is_renting": true,'
     ' "is_installed": false, "x": 1}, {"station_id": "a", "num_bikes_available": 4}]}}'),
    (2, 101, "s2", "station_status",
     '{"data":{"stations":[{"station_id":7,"num_bikes_available":"5","num_docks_available":2.5,'
     '"is_renting":1,"last_reported":1772409728,"vehicle_types_available":[{"vehicle_type_id":"e",'
     '"count":2}]}]}}'),
    (3, 102, "s1", "station_status", '{"data": {"stations": [{"station_id": "b"'),
    (4, 103, "s1", "station_status", '{"error": "rate limited"}'),
    (5, 104, "s1", "station_status", '{"data": {"stations": []}} trailing'),
    (6, 100, "s1", "station_status",
     '{"data": {"stations": [{"station_id": "a", "num_bikes_available": 3, "is_renting": true,'
     ' "is_installed": false, "x": 1}, {"station_id": "a", "num_bikes_available": 4}]}}'),
    (7, 105, "s1", "station_information",
     '{"data": {"stations": [{"station_id": "a", "name": "Caf\\u00e9 ", "lat": 40, "lon": -74.5,'
     ' "capacity": 20, "rental_methods": ["KEY"], "rental_uris": {"ios": "x"},'
     ' "eightd_has_key_dispenser": "yes"}]}}'),
    (8, 106, "s1", "station_status", '{"data": {"stations": []}}'),
]


def docs(spark):
    rows = [(d, f, s, feed, T0 + dt.timedelta(minutes=d), T0 + dt.timedelta(minutes=d, seconds=30), b)
            for d, f, s, feed, b in BODIES]
    return spark.createDataFrame(rows, schemas.FEED_DOCUMENTS)


def test_invalid_documents_have_reasons(spark):
    got = {r.doc_id: r.reason for r in feeds.invalid_documents(docs(spark)).collect()}
    assert got == {3: "malformed_json", 4: "missing_stations", 5: "malformed_json"}


def test_status_records_are_typed(spark):
    rows = feeds.status_records(docs(spark)).orderBy("doc_id", "record_index").collect()
    assert [(r.doc_id, r.record_index) for r in rows] == [(1, 0), (1, 1), (2, 0), (6, 0), (6, 1)]
    first, second, typed = rows[0], rows[1], rows[2]
    assert (first.station_id, first.num_bikes_available, first.is_renting, first.is_installed) == ("a", 3, 1, 0)
    assert second.is_renting is None and second.num_bikes_available == 4
    # A number where text is expected, text where a count is expected and a
    # fraction where an integer is expected all give NULL.
    assert typed.station_id is None and typed.num_bikes_available is None
    assert typed.num_docks_available is None and typed.is_renting == 1
    assert typed.last_reported == 1772409728
    assert [tuple(v) for v in typed.vehicle_types_available] == [("e", 2)]


def test_one_document_per_fetch(spark):
    rows = feeds.status_records(docs(spark), once_per_fetch=True).collect()
    assert sorted({r.doc_id for r in rows}) == [1, 2]


def test_info_records(spark):
    (r,) = feeds.info_records(docs(spark)).collect()
    assert r.name == "Café " and r.lat == 40.0 and r.lon == -74.5 and r.capacity == 20
    assert r.rental_methods == ["KEY"] and tuple(r.rental_uris) == (None, "x")
    assert r.eightd_has_key_dispenser is None


def test_schema_inference(spark):
    got = {r.field_name: (r.inferred_type, r.present_in)
           for r in feeds.infer_record_schema(docs(spark)).collect()}
    assert got["station_id"] == ("string", 5)
    assert got["num_bikes_available"] == ("string", 5)  # numbers and one text value
    assert got["is_renting"] == ("string", 3)           # true in one document, 1 in another
    assert got["is_installed"] == ("boolean", 2)
    assert got["vehicle_types_available"] == ("array", 1)
    assert got["num_docks_available"] == ("double", 1)
    assert got["x"] == ("bigint", 2)


def test_strict_reads_fail_on_invalid_documents(spark):
    import pytest

    valid_only = docs(spark).where("doc_id in (1, 2)")
    assert feeds.status_records(valid_only, strict=True).count() == 3
    with pytest.raises(Exception, match="cannot load document"):
        feeds.status_records(docs(spark), strict=True).collect()
    # Valid JSON without data.stations fails too; it must not read as zero rows.
    with pytest.raises(Exception, match="missing_stations"):
        feeds.status_records(docs(spark).where("doc_id = 4"), strict=True).collect()


def _expected(value, kind):
    """The typed value a field should give, by its JSON type."""
    if kind == "int":
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if kind == "text":
        return value if isinstance(value, str) else None
    if kind == "flag":
        if isinstance(value, bool):
            return int(value)
        return value if isinstance(value, int) else None
    raise AssertionError(kind)


def test_round_trip_of_generated_records(spark):
    import json

    from hypothesis import given, settings
    from hypothesis import strategies as st

    scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                        st.floats(-1e3, 1e3, allow_nan=False, allow_infinity=False).filter(lambda f: f != int(f)),
                        st.text(max_size=8))
    record = st.fixed_dictionaries({}, optional={
        "station_id": scalars, "num_bikes_available": scalars, "is_renting": scalars, "extra": scalars})

    @settings(max_examples=15, deadline=None)
    @given(st.lists(record, min_size=0, max_size=6))
    def check(recs):
        # Generated records, made up for the test, serialised by Python.
        body = json.dumps({"data": {"stations": recs}}, ensure_ascii=bool(len(recs) % 2))
        df = spark.createDataFrame([(1, 1, "s", "station_status", T0, T0, body)], schemas.FEED_DOCUMENTS)
        got = sorted(feeds.status_records(df).collect(), key=lambda r: r.record_index)
        assert [r.record_index for r in got] == list(range(len(recs)))
        for r, rec in zip(got, recs):
            assert r.station_id == _expected(rec.get("station_id"), "text")
            assert r.num_bikes_available == _expected(rec.get("num_bikes_available"), "int")
            assert r.is_renting == _expected(rec.get("is_renting"), "flag")

    check()


def test_closing_bracket_and_wrong_nested_types(spark):
    # Made-up documents: trailing brackets, and values of the wrong type inside lists and objects.
    station = ('{"station_id":"a","vehicle_types_available":[{"vehicle_type_id":"x","count":"3"},'
               '{"vehicle_type_id":5,"count":2.7},7]}')
    good = '{"data":{"stations":[' + station + "]}}"
    rows = [(i, i, "s", "station_status", body) for i, body in enumerate([good, good + "]", good + "] junk", good + ",1"])]
    docs = spark.createDataFrame(rows, "doc_id long, fetch_id long, system_id string, feed string, body string")
    docs = docs.withColumns({"fetched_at": F.current_timestamp(), "landed_at": F.current_timestamp()})
    assert {r.doc_id: r.reason for r in feeds.invalid_documents(docs).collect()} == dict.fromkeys([1, 2, 3], "malformed_json")
    found = feeds.status_records(docs).first().vehicle_types_available
    assert [v and tuple(v) for v in found] == [("x", None), (None, None), None]
