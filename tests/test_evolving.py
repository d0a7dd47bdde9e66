"""Records of a feed whose fields come, go and change type stay readable as one table."""

import datetime as dt
import json

from dockwise.sources import evolving

HOUR = dt.datetime(2026, 3, 2, 9, tzinfo=dt.timezone.utc)
DOCS = "doc_id bigint, fetch_id bigint, system_id string, feed string, fetched_at timestamp, landed_at timestamp, body string"


def documents(spark, loads):
    # Made-up feed bodies: one document per hour.
    rows = []
    for i, (hour, stations) in enumerate(loads):
        at = HOUR + dt.timedelta(hours=hour, minutes=5)
        body = stations if isinstance(stations, str) else json.dumps({"data": {"stations": stations}})
        rows.append((i, i, "s", "station_status", at, at, body))
    return spark.createDataFrame(rows, DOCS)


LOADS = [
    (0, [{"station_id": 7, "bikes": 3, "open": True, "system_id": "inner"}, {"station_id": 8, "bikes": None}]),
    (1, [{"station_id": "x1", "bikes": 2.5, "open": 1, "Bikes": [1, "two"], "odd.name `q`": {"a": 1}}]),
    (2, "not json"),
    (3, [{"station_id": "x2", "new": None}, "no record"]),
]


def test_earlier_values_keep_their_content_in_the_latest_type(spark, folder):
    # Loaded in two runs, one of them repeated.
    evolving.load(documents(spark, LOADS[:1]), folder)
    for _ in range(2):
        evolving.load(documents(spark, LOADS[1:]), folder)
    types = evolving.latest_types(spark, folder)["station_status"]
    assert types == {"Bikes": "array", "bikes": "double", "odd.name `q`": "struct", "open": "string",
                     "station_id": "string", "system_id": "string"}
    table = evolving.read_as_one(spark, folder, types, "station_status")
    assert table.columns[-6:] == ["Bikes", "bikes_2", "odd.name `q`", "open", "station_id", "system_id_2"]
    got = sorted(tuple(r) for r in table.select("station_id", "bikes_2", "open", "system_id_2", "system_id").collect() if r[0])
    assert got == [("7", 3.0, "true", "inner", "s"), ("8", None, None, None, "s"), ("x1", 2.5, "1", None, "s"), ("x2", None, None, None, "s")]
    assert table.count() == 5  # the element that is no object is kept as well

    report = {r.field_name: (r.first_type, r.stored_type, r.typed_since.hour, r.non_null)
              for r in evolving.field_report(spark, folder).collect()}
    assert report["station_id"] == ("bigint", "string", 10, 4)
    assert report["bikes"] == ("bigint", "double", 10, 2)
    assert report["open"] == ("boolean", "string", 10, 2)
    assert "new" not in report
    rejected = spark.read.parquet(f"{folder}/rejected").collect()
    assert [r.reason for r in rejected] == ["malformed_json"]


def test_no_documents_give_no_fields(spark, folder):
    evolving.load(documents(spark, LOADS).limit(0), folder)
    assert evolving.field_report(spark, folder).isEmpty()
