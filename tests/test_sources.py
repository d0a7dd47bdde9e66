"""Flattening, landed JSON files and counted appends."""

import os

from dockwise.functions.text import flatten_records
from dockwise.sources import feeds, store


def test_flatten_nested_records(spark):
    df = spark.createDataFrame(
        [(1, ("x", ("y", [1, 2])), None), (2, None, {"k": "v"})],
        "id int, uris struct<ios:string, deep:struct<a:string, l:array<int>>>, m map<string,string>")
    out = flatten_records(df)
    assert out.columns == ["id", "uris.ios", "uris.deep.a", "uris.deep.l", "m"]
    rows = [tuple(r) for r in out.orderBy("id").collect()]
    assert rows == [(1, "x", "y", [1, 2], None), (2, None, None, None, {"k": "v"})]


def test_landed_json_files(spark, folder):
    local = folder.replace("file:", "")
    os.makedirs(f"{local}/landed/s1", exist_ok=True)
    # Two made-up landed bodies: one valid, one truncated.
    with open(f"{local}/landed/s1/a.json", "w") as fh:
        fh.write('{"data": {"stations": [{"station_id": "1", "num_bikes_available": 2}]}}')
    with open(f"{local}/landed/s1/b.json", "w") as fh:
        fh.write('{"data": {"stations": [')
    docs = feeds.landed_files(spark, f"{local}/landed/*/*.json", "station_status")
    assert {r.system_id for r in docs.collect()} == {"s1"}
    recs = feeds.status_records(docs).collect()
    assert [(r.station_id, r.num_bikes_available) for r in recs] == [("1", 2)]
    assert [r.reason for r in feeds.invalid_documents(docs).collect()] == ["malformed_json"]


def test_append_counted(spark, folder):
    df = spark.range(7).toDF("x")
    assert store.append_counted(df, f"{folder}/t") == 7
    assert store.append_counted(df, f"{folder}/t") == 7
    assert spark.read.parquet(f"{folder}/t").count() == 14
