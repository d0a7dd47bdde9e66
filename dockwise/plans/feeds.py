"""Jobs over landed feed documents: record scans, validation with a
quarantine table, and schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.session import prepare, run_folder
from dockwise.sources import evolving, feeds, raw, store


def quarantine(docs: DataFrame, path: str) -> DataFrame:
    """Append the documents that cannot be loaded, with the reason, to the
    quarantine table at ``path``; return them."""
    bad = feeds.invalid_documents(docs)
    store.append(bad, path)
    return bad


def _scan(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    prepare(spark)
    docs = feeds.parsed(feeds.spread(raw.feed_documents(spark, source_dir).where(f"feed = '{feed}'")))
    docs = docs.checkpoint(eager=True)
    quarantine(docs, f"{run_folder(spark, 'quarantine')}/rejected_documents")
    return feeds.status_records(docs) if feed == "station_status" else feeds.info_records(docs)


def run_status_feed_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed status records of the landed status documents."""
    return _scan(spark, source_dir, "station_status")


def run_info_feed_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed information records of the landed information documents."""
    return _scan(spark, source_dir, "station_information")


def run_feed_document_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed documents that cannot be loaded, kept in a quarantine table."""
    prepare(spark)
    path = f"{run_folder(spark, 'quarantine')}/rejected_documents"
    quarantine(feeds.spread(raw.feed_documents(spark, source_dir)), path)
    return spark.read.parquet(path)


def run_infer_feed_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Field names and inferred types of the landed status records."""
    prepare(spark)
    return feeds.infer_record_schema(feeds.spread(raw.feed_documents(spark, source_dir)), "station_status")


def run_flatten_info_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Information records with nested objects flattened to dotted columns
    (rental_uris.android, rental_uris.ios), lists kept whole, for stores
    without nested types."""
    from dockwise.functions.text import flatten_records

    prepare(spark)
    docs = feeds.spread(raw.feed_documents(spark, source_dir))
    return flatten_records(feeds.info_records(docs))


def run_evolving_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landed document, an hour at a time, and report how each field's type evolved."""
    prepare(spark)
    path = run_folder(spark, "evolving_feeds")
    evolving.load(raw.feed_documents(spark, source_dir), path)
    return evolving.field_report(spark, path)
