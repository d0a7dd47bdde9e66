"""JSON serialisation, cleaning and type conformance on hand-made rows."""

from pyspark.sql import types as T

from dockwise.functions import text


def test_json_of_nested_values(spark):
    df = spark.createDataFrame(
        [([0.5, float("nan"), None], {"dock: 7, north": [1]}, (None, float("nan"))), ([], {}, None), (None, None, (["x"], 2.0))],
        "rates array<double>, docks map<string,array<int>>, seen struct<tags:array<string>,rate:double>",
    )
    got = [tuple(r) for r in text.complex_to_json(df, spaced=True).collect()]
    assert got == [
        ("[0.5, null, null]", '{"dock: 7, north": [1]}', '{"tags": null, "rate": null}'),
        ("[]", "{}", None),
        (None, None, '{"tags": ["x"], "rate": 2.0}'),
    ]


def test_local_timestamps_stay_timestamps(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-02 10:00:00' AS t")
    assert text.conform_types(df).schema["t"].dataType == T.TimestampType()


def test_separators_inside_strings_are_left_alone(spark):
    # Made-up values with commas, colons, quotes and backslashes.
    df = spark.createDataFrame([(["a,b", 'c:"d"', "e\\", None],)], "x array<string>")
    got = text.complex_to_json(df, spaced=True).first()[0]
    assert got == '["a,b", "c:\\"d\\"", "e\\\\", null]'


def test_compact_json_keeps_nulls_and_non_ascii(spark):
    df = spark.createDataFrame([([("é/ü", None)],), ([],), (None,)],
                               "v array<struct<vehicle_type_id:string,count:bigint>>")
    got = [r[0] for r in text.complex_to_json(df).collect()]
    assert got == ['[{"vehicle_type_id":"é/ü","count":null}]', "[]", None]


def test_clean_text(spark):
    df = spark.createDataFrame([(None, 1), ("None", 2), ("None Street", 3), ("none", 4), (" None", 5)],
                               "s string, n int")
    got = [tuple(r) for r in text.clean_text_columns(df).orderBy("n").collect()]
    assert got == [("", 1), ("", 2), ("None Street", 3), ("none", 4), (" None", 5)]


def test_conform_types(spark):
    df = spark.createDataFrame([(True, 1.5, ["A"], 3), (False, None, None, None), (None, 2.0, [], 4)],
                               "b boolean, f float, a array<string>, i int")
    out = text.conform_types(df)
    assert [f.dataType for f in out.schema.fields] == [T.ByteType(), T.DoubleType(), T.StringType(),
                                                      T.IntegerType()]
    assert [tuple(r) for r in out.collect()] == [(1, 1.5, '["A"]', 3), (0, None, None, None),
                                                 (None, 2.0, "[]", 4)]


def test_conformed_schema_marks_keys_and_timestamps(spark):
    schema = T.StructType([T.StructField("station_id", T.StringType()),
                           T.StructField("n", T.LongType()),
                           T.StructField("t", T.TimestampType())])
    out = text.conformed_schema(schema, not_null=["station_id"])
    assert [f.nullable for f in out.fields] == [False, True, False]


def test_complex_kind(spark):
    assert text.complex_kind(T.MapType(T.StringType(), T.StringType())) == "map"
    assert text.complex_kind(T.StringType()) is None
