"""Recurring ingestion of landed status documents as a stream.

Each trigger takes only the documents that landed since the last one.
Invalid documents are set aside with a reason.  A fetch whose document
landed twice contributes once, however far apart the copies landed: the
fetches already ingested are kept in a small table (one row per fetch, not
per record) and new documents are anti-joined against it.  Every write of a
micro-batch goes to a partition named after the batch id, overwritten as a
whole, so replaying a batch after a failure rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockwise import schemas
from dockwise.sources import feeds, store

BATCH_COLUMN = "batch_id"
SEEN = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("doc_id", T.LongType()),
    T.StructField(BATCH_COLUMN, T.LongType()),
])


def _overwrite_batch(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN).parquet(path)
    )


def ingest_batch(docs: DataFrame, batch_id: int, raw_path: str, seen_path: str,
                 quarantine_path: str) -> None:
    """Process one micro-batch of landed documents."""
    spark = docs.sparkSession
    docs = feeds.parsed(feeds.spread(docs.where(F.col("feed") == "station_status"))).checkpoint(eager=True)
    tag = F.lit(batch_id).cast("long").alias(BATCH_COLUMN)

    bad = feeds.invalid_documents(docs)
    _overwrite_batch(bad.select("*", tag), quarantine_path)

    valid = docs.where(F.col("reason").isNull())
    # One document per fetch inside the batch, and none for fetches ingested
    # by earlier batches (this batch's own partition is ignored on replay).
    first = feeds.one_document_per_fetch(valid)
    if store.exists(spark, seen_path):
        seen = store.read_stored(spark, seen_path, SEEN).where(F.col(BATCH_COLUMN) != batch_id).select("fetch_id")
        first = first.join(seen, "fetch_id", "left_anti")
    first = first.checkpoint(eager=True)

    recs = feeds.status_records(first)
    _overwrite_batch(recs.select("*", tag), raw_path)
    _overwrite_batch(first.select("fetch_id", "doc_id", tag), seen_path)


def start_status_ingest(spark: SparkSession, landing: str, raw_path: str, seen_path: str,
                        quarantine_path: str, checkpoint: str, files_per_trigger: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream over landed document files at ``landing``
    (a folder or glob of Parquet files with the feed_documents columns),
    processed in landing order."""
    stream = (
        spark.readStream.schema(schemas.FEED_DOCUMENTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: ingest_batch(df, bid, raw_path, seen_path, quarantine_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def read_ingested(spark: SparkSession, raw_path: str) -> DataFrame:
    """The ingested status records, without the batch partition column."""
    schema = feeds.status_records(spark.createDataFrame([], schemas.FEED_DOCUMENTS)).schema
    if not store.exists(spark, raw_path):
        return spark.createDataFrame([], schema)
    return store.read_stored(spark, raw_path, schema).drop(BATCH_COLUMN)
