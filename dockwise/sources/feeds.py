"""Scans of landed GBFS feed documents: validation, record extraction with
declared field types, and schema inference for unknown feeds.

Each body is parsed once into a Variant.  It is wrapped in a list with an end
mark behind it; unless exactly the body and the mark come back, the body held
trailing text, a second value or a closing bracket of its own, which a plain
parse would accept, and counts as malformed.  A valid document must be an
object whose ``data.stations`` is an array; other documents are set aside
with a reason instead of silently giving zero rows.  Each field is taken
only when its JSON type is the declared one (an integer where a count is
expected, a string where text is), so a wrong-typed value gives NULL rather
than a silent cast.  Everything runs in the JVM; a document's records are
produced by one ``posexplode``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MALFORMED = "malformed_json"
MISSING_STATIONS = "missing_stations"
END_MARK = "end of landed document"

STATUS_COUNT_FIELDS = (
    "num_bikes_available", "num_ebikes_available", "num_bikes_disabled",
    "num_docks_available", "num_docks_disabled", "last_reported",
)
STATUS_FLAG_FIELDS = ("is_installed", "is_renting", "is_returning")
INFO_TEXT_FIELDS = ("name", "short_name", "region_id", "station_type", "external_id")
INFO_BOOL_FIELDS = ("eightd_has_key_dispenser", "electric_bike_surcharge_waiver", "has_kiosk")
DOC_COLUMNS = ("doc_id", "fetch_id", "system_id")
KINDS = ("int", "num", "bool", "array", "struct")  # of JSON values; the rest is text


def allow_duplicate_keys(spark) -> None:
    """Duplicate object keys are valid JSON (the last one wins)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def landed_files(spark, path: str, feed: str) -> DataFrame:
    """Landed feed files (one JSON document per file) as document rows.

    ``path`` is a folder or glob.  The file path names the document
    (doc_id is a hash of it), fetched_at and landed_at are the file's
    modification time, which the fetcher stamps when it writes the body.
    """
    files = spark.read.option("wholetext", "true").text(path).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    return files.select(
        F.xxhash64("file_path").alias("doc_id"),
        F.xxhash64("file_path").alias("fetch_id"),
        F.regexp_extract("file_path", r"([^/]+)/[^/]+$", 1).alias("system_id"),
        F.lit(feed).alias("feed"),
        F.col("modified").alias("fetched_at"),
        F.col("modified").alias("landed_at"),
        "body",
    )


def spread(docs: DataFrame) -> DataFrame:
    """Spread documents evenly over the session's shuffle partitions.

    Parsing costs far more than moving the bodies, and landed files differ
    widely in size."""
    return docs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def parsed(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body, NULL when malformed), ``stations`` (the
    records array, NULL when absent) and ``reason`` (NULL when valid).
    Documents parsed already are returned as they are.

    The body is parsed exactly once per document: the parse is produced by
    exploding a one-element array, and the optimizer never copies a
    generator's input into the filters and projections above it, as it
    would copy a plain column expression.
    """
    if "stations" in docs.columns:
        return docs
    allow_duplicate_keys(docs.sparkSession)
    marked = F.concat(F.lit("["), F.col("body"), F.lit(f',"{END_MARK}"]'))
    parse = F.try_parse_json(F.when(~F.contains("body", F.lit(END_MARK)), marked))
    once = docs.select("*", F.explode(F.array(parse)).alias("wrapped"))
    values = F.try_variant_get(F.col("wrapped"), "$", "array<variant>")
    doc = F.when(
        (F.array_size(values) == 2) & (F.try_variant_get(F.col("wrapped"), "$[1]", "string") == END_MARK),
        F.try_variant_get(F.col("wrapped"), "$[0]", "variant"),
    )
    out = once.withColumn("doc", doc).drop("wrapped")
    out = out.withColumn("stations", F.try_variant_get(F.col("doc"), "$.data.stations", "array<variant>"))
    reason = (
        F.when(F.col("doc").isNull(), F.lit(MALFORMED))
        .when(F.col("stations").isNull(), F.lit(MISSING_STATIONS))
    )
    return out.withColumn("reason", reason)


def invalid_documents(docs: DataFrame) -> DataFrame:
    """Documents that cannot be loaded, with the reason."""
    return parsed(docs).where(F.col("reason").isNotNull()).select(
        "doc_id", "fetch_id", "system_id", "feed", "landed_at", "reason"
    )


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(elem: Column, name: str) -> Column:
    return F.try_variant_get(elem, f"$.{name}", "variant")


def text_field(elem: Column, name: str) -> Column:
    """A JSON string field as text; any other JSON type gives NULL."""
    v = _field(elem, name)
    return F.when(_json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def integer_field(elem: Column, name: str) -> Column:
    """A JSON integer field as bigint; any other JSON type gives NULL."""
    v = _field(elem, name)
    return F.when(_json_type(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def number_field(elem: Column, name: str) -> Column:
    """A double from any JSON number, integers included."""
    v = _field(elem, name)
    t = _json_type(v)
    numeric = (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, F.variant_get(v, "$", "double"))


def boolean_field(elem: Column, name: str) -> Column:
    """A JSON boolean field; any other JSON type gives NULL."""
    v = _field(elem, name)
    return F.when(_json_type(v) == "BOOLEAN", F.variant_get(v, "$", "boolean"))


def flag_field(elem: Column, name: str) -> Column:
    """A 0/1 flag published either as a JSON boolean or as an integer."""
    v = _field(elem, name)
    t = _json_type(v)
    return (
        F.when(t == "BOOLEAN", F.variant_get(v, "$", "boolean").cast("bigint"))
        .when(t == "BIGINT", F.variant_get(v, "$", "bigint"))
    )


def list_field(elem: Column, name: str, item: Callable[[Column], Column]) -> Column:
    """A JSON list field with ``item`` applied to each element; any other JSON type gives NULL."""
    v = _field(elem, name)
    return F.when(_json_type(v).startswith("ARRAY"), F.transform(F.try_variant_get(v, "$", "array<variant>"), item))


def _is_object(v: Column) -> Column:
    return _json_type(v).startswith("OBJECT")


def _text_item(v: Column) -> Column:
    return F.when(_json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def _vehicle_type(v: Column) -> Column:
    typed = F.struct(text_field(v, "vehicle_type_id").alias("vehicle_type_id"), integer_field(v, "count").alias("count"))
    return F.when(_is_object(v), typed)


def rental_uris_field(elem: Column) -> Column:
    """The app links, each NULL unless it is text."""
    v = _field(elem, "rental_uris")
    return F.when(_is_object(v), F.struct(text_field(v, "android").alias("android"), text_field(v, "ios").alias("ios")))


def valid_documents(docs: DataFrame, feed: str | None = None, once_per_fetch: bool = False,
                    strict: bool = False) -> DataFrame:
    """Parsed valid documents (of ``feed`` if given); with ``once_per_fetch``
    only one landed copy of each fetch is kept.  With ``strict`` an invalid
    document fails the task that meets it instead of being left out."""
    if feed is not None:
        docs = docs.where(F.col("feed") == feed)
    docs = parsed(docs)
    if strict:
        message = F.concat(F.lit("cannot load document "), F.col("doc_id").cast("string"),
                           F.lit(": "), F.col("reason"))
        docs = docs.withColumn(
            "reason", F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.col("reason")))
    valid = docs.where(F.col("reason").isNull())
    return one_document_per_fetch(valid) if once_per_fetch else valid


def records(docs: DataFrame, feed: str, once_per_fetch: bool = False, strict: bool = False
            ) -> DataFrame:
    """One row per element of ``data.stations`` of each valid document of
    ``feed``, with its 0-based position as record_index."""
    valid = valid_documents(docs, feed, once_per_fetch, strict)
    return valid.select(
        *DOC_COLUMNS, "fetched_at",
        F.posexplode("stations").alias("record_index", "elem"),
    )


def status_records(docs: DataFrame, once_per_fetch: bool = False, strict: bool = False) -> DataFrame:
    """Typed status records of the valid station_status documents (with
    ``strict``, an invalid document fails the read)."""
    e = F.col("elem")
    return records(docs, "station_status", once_per_fetch, strict).select(
        *DOC_COLUMNS,
        F.col("record_index").cast("int").alias("record_index"),
        text_field(e, "station_id").alias("station_id"),
        *[integer_field(e, f).alias(f) for f in STATUS_COUNT_FIELDS[:5]],
        *[flag_field(e, f).alias(f) for f in STATUS_FLAG_FIELDS],
        integer_field(e, "last_reported").alias("last_reported"),
        list_field(e, "vehicle_types_available", _vehicle_type).alias("vehicle_types_available"),
        "fetched_at",
    )


def info_records(docs: DataFrame, once_per_fetch: bool = False, strict: bool = False) -> DataFrame:
    """Typed station information records of the valid documents (with
    ``strict``, an invalid document fails the read)."""
    e = F.col("elem")
    return records(docs, "station_information", once_per_fetch, strict).select(
        *DOC_COLUMNS,
        F.col("record_index").cast("int").alias("record_index"),
        text_field(e, "station_id").alias("station_id"),
        *[text_field(e, f).alias(f) for f in ("name", "short_name", "region_id")],
        number_field(e, "lat").alias("lat"),
        number_field(e, "lon").alias("lon"),
        integer_field(e, "capacity").alias("capacity"),
        list_field(e, "rental_methods", _text_item).alias("rental_methods"),
        rental_uris_field(e).alias("rental_uris"),
        text_field(e, "station_type").alias("station_type"),
        text_field(e, "external_id").alias("external_id"),
        *[boolean_field(e, f).alias(f) for f in INFO_BOOL_FIELDS],
        "fetched_at",
    )


def one_document_per_fetch(docs: DataFrame) -> DataFrame:
    """Keep one landed document per fetch_id (the earliest landed, then the
    smallest doc_id): a fetch landed twice counts once.  A window over
    fetch_id holds at most the few copies of one fetch, and the documents
    are parsed once, before it."""
    w = Window.partitionBy("fetch_id").orderBy("landed_at", "doc_id")
    return docs.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def field_kinds(records: DataFrame, record: str, *group: str) -> DataFrame:
    """Per ``group`` and top-level field name of the records: how many have the
    field (``present_in``), how many a value, and how many a value of each kind."""
    fields = records.select(*group, F.try_variant_get(record, "$", "map<string,variant>").alias("fields"))
    kv = fields.select(*group, F.explode("fields").alias("field_name", "value"))
    t = F.schema_of_variant(F.col("value"))
    typed = kv.select(
        *group, "field_name",
        F.when(F.col("value").isNull() | (t == "VOID"), F.lit("null"))
        .when(t == "BIGINT", F.lit("int"))
        .when((t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL"), F.lit("num"))
        .when(t == "BOOLEAN", F.lit("bool"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("struct"))
        .otherwise(F.lit("string")).alias("kind"),
    )
    return typed.groupBy(*group, "field_name").agg(
        F.count(F.lit(1)).alias("present_in"),
        F.count_if(F.col("kind") != "null").alias("non_null"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in KINDS],
    )


def common_type() -> Column:
    """The type that holds all values counted by :func:`field_kinds`."""
    n = F.col("non_null")
    return (
        F.when(n == 0, F.lit("string"))
        .when(F.col("int") == n, F.lit("bigint"))
        .when(F.col("int") + F.col("num") == n, F.lit("double"))
        .when(F.col("bool") == n, F.lit("boolean"))
        .when(F.col("array") == n, F.lit("array"))
        .when(F.col("struct") == n, F.lit("struct"))
        .otherwise(F.lit("string"))
    )


def infer_record_schema(docs: DataFrame, feed: str = "station_status") -> DataFrame:
    """Field names, inferred types and presence counts over the records of
    the valid documents of ``feed``."""
    return field_kinds(records(docs, feed), "elem").select("field_name", common_type().alias("inferred_type"), "present_in")


def raw_status_rows(recs: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Status records in the raw status table's columns: a NULL station_id
    becomes '', loaded_at is the time of the load."""
    loaded = loaded_at if loaded_at is not None else F.current_timestamp()
    return recs.select(
        F.coalesce(F.col("station_id"), F.lit("")).alias("station_id"),
        "fetch_id", "record_index", "system_id",
        *STATUS_COUNT_FIELDS[:5], *STATUS_FLAG_FIELDS, "last_reported",
        "vehicle_types_available", "fetched_at", loaded.alias("loaded_at"),
    )
