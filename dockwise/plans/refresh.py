"""End-to-end hourly refresh: landed feed documents to raw tables, the
dimension, the hourly fact and the report, then the data checks.

Every write is idempotent, so a run stopped at any point can simply be run
again on the same input:

* rejected documents are appended only when their doc_id is not already in
  the quarantine table;
* status rows are written into a ``load_id`` partition named after the
  batch of landed documents, and the load is then recorded as finished with
  its newest fetch time.  Marks and models read finished loads only, so rows
  of a stopped attempt count for nothing until a rerun overwrites them;
* the raw information table keeps every station's latest record over all
  batches; it and the dimension are replaced whole;
* the fact and report are recomputed for the station-hours touched by every
  finished load they don't hold yet, from all stored rows of those hours, and
  upserted (only the date partitions holding them are rewritten).  The loads
  are then recorded as applied.  So a later run also picks up what a stopped
  one left, even if more documents have landed meanwhile.  A repair mode
  rebuilds whole dates from the raw table instead.

Checks run only after all writes, on the stored tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.functions import metrics as M
from dockwise.functions import timeutil
from dockwise.operators import quality as Q
from dockwise.operators.latest import latest_per_key
from dockwise.plans import models
from dockwise.plans.quality import model_checks
from dockwise.session import prepare, run_folder
from dockwise.sources import feeds, raw, store

Observer = Callable[[str], None]
HOUR = dt.timedelta(hours=1)
KEY = "station_id_hour_ts"
LOADS = "load_id string, newest timestamp"


def batch_id(docs: DataFrame) -> str:
    """A deterministic name for a batch of landed documents."""
    n, last, digest = docs.agg(
        F.count(F.lit(1)), F.unix_micros(F.max("landed_at")), F.bit_xor(F.xxhash64("doc_id"))
    ).first()
    return f"{last if last is not None else 'none'}-{n}-{(digest or 0) & 0xFFFFFFFF:08x}"


def quarantine_new(docs: DataFrame, path: str) -> None:
    """Append rejected documents not yet in the quarantine table."""
    spark = docs.sparkSession
    bad = feeds.invalid_documents(docs)
    if store.exists(spark, path):
        bad = bad.join(store.read_stored(spark, path, bad.schema).select("doc_id"), "doc_id", "left_anti")
    bad = bad.checkpoint(eager=True)
    if not bad.isEmpty():
        store.append(bad, path)


def _load_log(spark: SparkSession, path: str) -> DataFrame:
    return store.read_stored(spark, path, LOADS) if store.exists(spark, path) else spark.createDataFrame([], LOADS)


def finished_loads(spark: SparkSession, raw_path: str) -> DataFrame:
    """The loads whose rows are complete: one ``load_id`` each."""
    return _load_log(spark, f"{raw_path}_loads").select("load_id").distinct()


def finish_load(spark: SparkSession, raw_path: str, load_id: str, newest: dt.datetime | None) -> None:
    """Record a load whose rows are all written, and the latest fetched_at among them."""
    store.append(spark.createDataFrame([(load_id, newest)], LOADS).coalesce(1), f"{raw_path}_loads")


def waiting_loads(spark: SparkSession, raw_path: str) -> list[str]:
    """Finished loads that the fact and report don't hold yet, usually one."""
    applied = _load_log(spark, f"{raw_path}_applied").select("load_id")
    return [r[0] for r in finished_loads(spark, raw_path).join(applied, "load_id", "left_anti").collect()]


def loaded_status(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw status rows of finished loads."""
    stored = store.read_stored(spark, raw_path, schemas.RAW_STATUS_TABLE)
    return stored.join(finished_loads(spark, raw_path), "load_id", "left_semi")


def status_mark(spark: SparkSession, raw_path: str) -> dt.datetime | None:
    """Largest fetched_at of the finished loads, read from the log of loads alone."""
    return timeutil.scalar(_load_log(spark, f"{raw_path}_loads"), F.max("newest"))


def _rows_of(spark: SparkSession, raw_path: str, loads: list[str]) -> DataFrame:
    stored = store.read_stored(spark, raw_path, schemas.RAW_STATUS_TABLE)
    return stored.where(F.col("load_id").isin(loads)).drop("fetch_date", "load_id")


def unread_documents(docs: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """``docs`` without the status documents up to the mark, whose bodies need no parsing."""
    return docs if mark is None else docs.where((F.col("feed") != "station_status") | (F.col("fetched_at") > F.lit(mark)))


def append_status_batch(spark: SparkSession, rows: DataFrame, raw_path: str, load_id: str) -> bool:
    """Write status rows into partition ``load_id``, in one write, and record the load.

    ``rows`` come from documents after the stored mark.  Returns False when
    there are none, or when an earlier run of the same input wrote them.
    """
    if not finished_loads(spark, raw_path).where(F.col("load_id") == F.lit(load_id)).isEmpty():
        return False
    new = rows.withColumn("fetch_date", F.to_date("fetched_at")).withColumn("load_id", F.lit(load_id))
    new = new.checkpoint(eager=True)
    newest = timeutil.scalar(new, F.max("fetched_at"))
    if newest is None:
        return False
    (
        new.repartitionByRange("fetch_date", "station_id", "fetched_at")
        .sortWithinPartitions("fetch_date", "station_id", "fetched_at")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("fetch_date", "load_id").parquet(raw_path)
    )
    finish_load(spark, raw_path, load_id, newest)
    return True


def _dates_of(rows: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in rows.select(F.to_date("fetched_at")).distinct().collect())


def _overwrite_dates(df: DataFrame, path: str) -> None:
    ordered = df.repartitionByRange("hour_date", "station_id", "hour_ts").sortWithinPartitions(
        "hour_date", "station_id", "hour_ts")
    (
        ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour_date").parquet(path)
    )


def _refresh_models(spark: SparkSession, batch: DataFrame, paths: dict[str, str], recompute: str,
                    notify: Observer | None = None) -> None:
    """Recompute the fact and report rows the new status rows affect.

    ``recompute="hours"`` (the default) recomputes every station-hour in the
    hours the batch touches, from all stored rows of those hours (earlier
    loads included), and upserts them: the work follows the batch, not the
    table.  ``recompute="dates"`` rebuilds whole dates from the raw table
    and overwrites their partitions, a repair that also restores a date
    partition lost by an interrupted commit.
    """
    notify = notify or (lambda step: None)
    stored = loaded_status(spark, paths["raw_station_status"])
    dim = models.read_dim(spark, paths["dim_station"])
    if recompute == "dates":
        dates = _dates_of(batch)
        # Partition pruning on fetch_date: only the touched dates are read.
        rows = stored.where(F.col("fetch_date").isin(dates))
        _overwrite_dates(models.with_hour_date(models.hourly_fact(rows)), paths["hourly_fact"])
        notify("hourly_fact")
        fact = models.read_fact(spark, paths["hourly_fact"]).where(F.to_date("hour_ts").isin(dates))
        _overwrite_dates(models.with_hour_date(models.station_report(fact, dim)), paths["station_report"])
        notify("station_report")
        return
    if recompute != "hours":
        raise ValueError("recompute must be 'hours' or 'dates'")
    hours = timeutil.distinct_times(batch, M.hour_floor("fetched_at"))
    dates = _dates_of(batch)
    # Date partitions and a time range reach the scan; the exact hour list
    # (one row per touched hour, a bounded list) is applied after it.
    rows = stored.where(
        F.col("fetch_date").isin(dates)
        & (F.col("fetched_at") >= F.lit(hours[0])) & (F.col("fetched_at") < F.lit(hours[-1] + HOUR))
        & M.hour_floor("fetched_at").isin(hours)
    )
    new_fact = models.with_hour_date(models.hourly_fact(rows))
    store.upsert(spark, new_fact, paths["hourly_fact"], KEY, "hour_date", schemas.HOURLY_FACT_TABLE)
    notify("hourly_fact")
    fact = models.read_fact(spark, paths["hourly_fact"]).where(
        F.to_date("hour_ts").isin(dates) & F.col("hour_ts").isin(hours))
    new_report = models.with_hour_date(models.station_report(fact, dim))
    store.upsert(spark, new_report, paths["station_report"], KEY, "hour_date", schemas.STATION_REPORT_TABLE)
    notify("station_report")


def hourly_refresh(spark: SparkSession, docs: DataFrame, folder: str, fail_on_error: bool = True,
                   observer: Observer | None = None, recompute: str = "hours") -> DataFrame:
    """One refresh from landed documents into the tables under ``folder``.

    ``observer`` is called with the name of each completed write (for
    progress reporting).  ``recompute`` chooses what the new status rows
    rebuild: the station-hours they touch (default) or whole dates (repair).
    Returns the stored report.
    """
    notify = observer or (lambda step: None)
    paths = {t: f"{folder}/{t}" for t in (
        "rejected_documents", "raw_station_info", "raw_station_status", "dim_station",
        "hourly_fact", "station_report")}
    raw_path = paths["raw_station_status"]
    load_id = batch_id(docs)
    # Parse every new body once; the quarantine and both feeds read the result.
    docs = unread_documents(docs, status_mark(spark, raw_path))
    docs = feeds.parsed(feeds.spread(docs)).checkpoint(eager=True)

    quarantine_new(docs, paths["rejected_documents"])
    notify("rejected_documents")

    info = feeds.info_records(docs, once_per_fetch=True)
    if store.exists(spark, paths["raw_station_info"]):
        # Stations that the new documents don't list keep their stored record.
        info = info.unionByName(store.read_stored(spark, paths["raw_station_info"], info.schema))
    current = latest_per_key(info, ["station_id"], ["fetched_at", "record_index"], columns=info.columns)
    current = current.checkpoint(eager=True)  # the table is read before it is replaced
    if store.guarded_replace(current, paths["raw_station_info"]):
        notify("raw_station_info")

    status = feeds.raw_status_rows(feeds.status_records(docs, once_per_fetch=True))
    append_status_batch(spark, status, raw_path, load_id)
    notify("raw_station_status")

    if store.exists(spark, paths["raw_station_info"]):
        dim_rows = models.dim_station(spark.read.parquet(paths["raw_station_info"]))
    else:
        # No information document yet: the dimension is empty, not absent.
        dim_rows = spark.createDataFrame([], schemas.DIM_STATION)
    models.write_dim(dim_rows, paths["dim_station"])
    notify("dim_station")

    loads = waiting_loads(spark, raw_path)
    if recompute == "dates":
        loads = [r[0] for r in finished_loads(spark, raw_path).collect() if r[0] in (load_id, *loads)]
    if loads:
        _refresh_models(spark, _rows_of(spark, raw_path, loads), paths, recompute, notify)
        store.append(spark.createDataFrame([(load, None) for load in loads], LOADS).coalesce(1), f"{raw_path}_applied")

    if not store.exists(spark, paths["station_report"]):
        return spark.createDataFrame([], schemas.STATION_REPORT_TABLE).select(*schemas.STATION_REPORT_COLUMNS)
    dim = models.read_dim(spark, paths["dim_station"])
    fact = models.read_fact(spark, paths["hourly_fact"])
    report = models.read_report(spark, paths["station_report"])
    Q.run_suite(model_checks(dim, fact, report), fail_on_error=fail_on_error)
    notify("checks")
    return report


def load_status_feed(spark: SparkSession, docs: DataFrame, raw_path: str) -> DataFrame | None:
    """Append the status records of landed documents newer than the raw
    table's mark (one document per fetch), in one write.  Invalid documents
    are set aside in the table ``<raw_path>_rejected``."""
    load_id = batch_id(docs)
    docs = unread_documents(docs.where(F.col("feed") == "station_status"), status_mark(spark, raw_path))
    docs = feeds.parsed(feeds.spread(docs)).checkpoint(eager=True)
    quarantine_new(docs, f"{raw_path}_rejected")
    status = feeds.raw_status_rows(feeds.status_records(docs, once_per_fetch=True))
    return _rows_of(spark, raw_path, [load_id]) if append_status_batch(spark, status, raw_path, load_id) else None


class StopRun(Exception):
    """Raised by an observer to stop a refresh part-way."""


# Jobs ----------------------------------------------------------------------

def run_hourly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One end-to-end refresh of the landed documents into fresh tables."""
    prepare(spark)
    return hourly_refresh(spark, raw.feed_documents(spark, source_dir), run_folder(spark, "refresh"))


def refresh_after_stops(spark: SparkSession, docs: DataFrame, folder: str, stop_after: list[str]
                        ) -> DataFrame:
    """Run the refresh, stopping it after each named write in turn, then run
    it to completion and once more; returns the stored report."""
    for step in stop_after:
        def stop(done: str, step: str = step) -> None:
            if done == step:
                raise StopRun(step)
        try:
            hourly_refresh(spark, docs, folder, observer=stop)
        except StopRun:
            pass
    hourly_refresh(spark, docs, folder)
    return hourly_refresh(spark, docs, folder)


def run_refresh_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh stopped after two of its writes, then run to completion and once more."""
    prepare(spark)
    docs = raw.feed_documents(spark, source_dir)
    return refresh_after_stops(spark, docs, run_folder(spark, "refresh_rerun"),
                               ["raw_station_status", "hourly_fact"])


def run_status_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed the raw table with the snapshots fetched before the first landed
    status document, then load the landed status documents after its mark."""
    prepare(spark)
    docs = raw.feed_documents(spark, source_dir)
    first_doc = timeutil.scalar(docs.where(F.col("feed") == "station_status"), F.min("fetched_at"))
    raw_path = f"{run_folder(spark, 'raw_station_status')}/raw_station_status"
    seed = raw.status(spark, source_dir).where(F.col("fetched_at") < F.lit(first_doc))
    seed.withColumn("fetch_date", F.to_date("fetched_at")).withColumn("load_id", F.lit("seed")).write \
        .partitionBy("fetch_date", "load_id").parquet(raw_path)
    finish_load(spark, raw_path, "seed", timeutil.scalar(seed, F.max("fetched_at")))
    appended = load_status_feed(spark, docs, raw_path)
    if appended is None:
        return spark.createDataFrame([], schemas.STATUS_SNAPSHOTS)
    return appended
