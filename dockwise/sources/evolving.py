"""Feeds whose fields appear or change type, kept as tables that read as one.

A load stores each record as it came, unknown fields included, and counts the
kinds of values that every field had.  The counts of all loads add up to the
field's type, which only ever widens (whole numbers, numbers, text), so no
stored file is written again when a type changes: reading gives earlier values
the latest type.  A load is one hour of landed documents.  Loading an hour
again replaces it, so an hour must be loaded whole and a failed run can be
repeated.

Stored under one folder: ``records``, ``fields`` (the counts) and ``rejected``
(documents that cannot be loaded, with the reason).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.sources import feeds, store

RECORDS = """doc_id bigint, fetch_id bigint, system_id string, fetched_at timestamp, record_index int,
    record variant, feed string, load_hour timestamp"""
FIELDS = "field_name string, " + "".join(f"{k} bigint, " for k in ("non_null", *feeds.KINDS)) + "feed string, load_hour timestamp"
REJECTED = "doc_id bigint, fetch_id bigint, system_id string, landed_at timestamp, reason string, feed string, load_hour timestamp"
PARTITIONS = ("feed", "load_hour")

# How a value of each field type is read from a stored record.  Lists and
# objects keep items of any kind; whatever has no common type becomes text.
READ_AS = {"bigint": "bigint", "double": "double", "boolean": "boolean", "string": "string",
           "array": "array<variant>", "struct": "map<string,variant>"}


def _store(rows: DataFrame, path: str) -> None:
    (rows.hint("rebalance", *PARTITIONS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(path))


def load(docs: DataFrame, path: str) -> None:
    """Store the landed documents of any number of whole hours, a load for each hour.

    A document landed twice counts twice.
    """
    docs = feeds.parsed(feeds.spread(docs)).select(
        *feeds.DOC_COLUMNS, "feed", "fetched_at", "landed_at", "stations", "reason",
        F.date_trunc("hour", "landed_at").alias("load_hour"),
    ).checkpoint(eager=True)
    _store(docs.where("reason IS NOT NULL").drop("stations", "fetched_at"), f"{path}/rejected")
    records = docs.where("reason IS NULL").select(
        *feeds.DOC_COLUMNS, "fetched_at", *PARTITIONS, F.posexplode("stations").alias("record_index", "record"))
    _store(records, f"{path}/records")
    _store(feeds.field_kinds(records, "record", *PARTITIONS).drop("present_in"), f"{path}/fields")


def schema_history(spark: SparkSession, path: str) -> DataFrame:
    """Every type a field has had and the load that gave it (``since``)."""
    counts = store.read_stored(spark, f"{path}/fields", FIELDS).where("non_null > 0")
    so_far = Window.partitionBy("feed", "field_name").orderBy("load_hour")
    sums = counts.select("feed", "field_name", "load_hour", *(F.sum(k).over(so_far).alias(k) for k in ("non_null", *feeds.KINDS)))
    return sums.groupBy("feed", "field_name", feeds.common_type().alias("type")).agg(F.min("load_hour").alias("since"))


def _column_names(fields: list[str], taken: list[str]) -> list[str]:
    """The fields as column names; one that is taken, in any case of letters, gets a number."""
    used, names = {name.lower() for name in taken}, []
    for field in fields:
        name, n = field, 1
        while name.lower() in used:
            n += 1
            name = f"{field}_{n}"
        used.add(name.lower())
        names.append(name)
    return names


def read_as_one(spark: SparkSession, path: str, types: dict[str, str], feed: str) -> DataFrame:
    """All loads of a feed as one table: where each record came from, then a
    column for each of ``types`` (field name to type) in that order.

    A whole number beyond 2^53 is rounded once its field holds fractions; the
    stored record keeps every digit.
    """
    source = [*feeds.DOC_COLUMNS, "fetched_at", "record_index", "load_hour"]
    rows = store.read_stored(spark, f"{path}/records", RECORDS).where(F.col("feed") == feed).select(
        *source, F.try_variant_get("record", "$", "map<string,variant>").alias("values"))

    def value(field: str, kind: str) -> Column:
        return F.try_variant_get(F.try_element_at("values", F.lit(field)), "$", READ_AS[kind])

    names = _column_names(list(types), source)
    return rows.select(*source, *(value(f, kind).alias(name) for (f, kind), name in zip(types.items(), names)))


def latest_types(spark: SparkSession, path: str) -> dict[str, dict[str, str]]:
    """The type of every field by feed, in the order of field names."""
    latest = schema_history(spark, path).groupBy("feed", "field_name").agg(F.max_by("type", "since").alias("type"))
    types: dict[str, dict[str, str]] = {}
    for feed, field, kind in sorted(latest.collect()):
        types.setdefault(feed, {})[field] = kind
    return types


def field_report(spark: SparkSession, path: str) -> DataFrame:
    """Per feed and field: when it came, how its type changed, and how many
    values the table of all loads has for it."""
    fields = schema_history(spark, path).groupBy("feed", "field_name").agg(
        F.min("since").alias("first_load"), F.min_by("type", "since").alias("first_type"),
        F.max_by("type", "since").alias("stored_type"), F.max("since").alias("typed_since"))
    counted = spark.createDataFrame([], "feed string, field_name string, non_null bigint")
    for feed, types in latest_types(spark, path).items():
        table = read_as_one(spark, path, types, feed)
        values = table.toDF(*(f"c{i}" for i in range(len(table.columns))))
        first = len(table.columns) - len(types)
        counts = values.agg(*(F.count(f"c{first + i}").alias(f"n{i}") for i in range(len(types))))
        counted = counted.unionAll(counts.select(F.lit(feed), F.inline(F.array(*(
            F.struct(F.lit(field).alias("field_name"), F.col(f"n{i}").alias("non_null")) for i, field in enumerate(types))))))
    return fields.join(counted, ["feed", "field_name"])
