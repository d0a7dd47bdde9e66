"""Incremental runs of the fact and report models, full rebuilds, drift
between them and the replay of the hourly schedule over the history.

An incremental run reads the newest stored hour (one scalar), takes
only the snapshots after it -- the mark is a literal, so the filter reaches
the Parquet scan -- and upserts the touched station-hours, rewriting only
their date partitions.  ``boundary="strict"`` takes only what is after
the mark (``>``), as a plain hourly schedule does; it loses a snapshot
taken exactly on the hour and never revisits stored report hours.
``boundary="inclusive"`` (``>=``) recomputes the newest stored hour from
all of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise import schemas
from dockwise.functions import metrics as M
from dockwise.functions import timeutil
from dockwise.functions.text import clean_text
from dockwise.operators.asof import latest_before
from dockwise.operators.latest import latest_per_key
from dockwise.plans import models
from dockwise.plans.tables import midpoint_hour
from dockwise.session import prepare, run_folder
from dockwise.sources import raw, store

HOUR = dt.timedelta(hours=1)
HOUR_US = 3_600_000_000
KEY = "station_id_hour_ts"
# The run of the schedule that wrote a row.
RUN = T.StructField("run", T.IntegerType())


def _after(col: str, mark, boundary: str) -> F.Column:
    if boundary == "strict":
        return F.col(col) > F.lit(mark)
    if boundary == "inclusive":
        return F.col(col) >= F.lit(mark)
    raise ValueError("boundary must be 'strict' or 'inclusive'")


def _newest_hour(spark: SparkSession, path: str, schema) -> dt.datetime | None:
    """The newest stored hour, read from the newest date partition only."""
    if not store.exists(spark, path):
        return None
    table = store.read_stored(spark, path, schema)
    newest = table.agg(F.max("hour_date")).first()[0]
    return timeutil.scalar(table.where(F.col("hour_date") == F.lit(newest)), F.max("hour_ts"))


def fact_increment(spark: SparkSession, status: DataFrame, fact_path: str,
                   boundary: str = "inclusive") -> None:
    """One run of the fact model: a full build when nothing is stored,
    otherwise the snapshots after the newest stored hour, upserted by key."""
    mark = _newest_hour(spark, fact_path, schemas.HOURLY_FACT_TABLE)
    if mark is None:
        if not status.isEmpty():
            models.write_keyed(models.hourly_fact(status), fact_path)
        return
    new = models.hourly_fact(status.where(_after("fetched_at", mark, boundary)))
    store.upsert(spark, models.with_hour_date(new), fact_path, KEY, "hour_date",
                 schemas.HOURLY_FACT_TABLE)


def report_increment(spark: SparkSession, fact_path: str, dim: DataFrame, report_path: str,
                     boundary: str = "inclusive") -> None:
    """One run of the report model over the stored fact: a full build when
    nothing is stored, otherwise the fact hours after the newest stored
    report hour, joined to ``dim`` and upserted by key."""
    if not store.exists(spark, fact_path):
        return
    fact = models.read_fact(spark, fact_path)
    mark = _newest_hour(spark, report_path, schemas.STATION_REPORT_TABLE)
    if mark is None:
        models.write_keyed(models.station_report(fact, dim), report_path)
        return
    new = models.station_report(fact.where(_after("hour_ts", mark, boundary)), dim)
    store.upsert(spark, models.with_hour_date(new), report_path, KEY, "hour_date",
                 schemas.STATION_REPORT_TABLE)


def two_fact_runs(spark: SparkSession, status: DataFrame, fact_path: str, cut: dt.datetime,
                  boundary: str) -> DataFrame:
    """Run 1 sees the snapshots loaded before ``cut``; run 2 sees them all."""
    fact_increment(spark, status.where(F.col("loaded_at") < F.lit(cut)), fact_path, boundary)
    fact_increment(spark, status, fact_path, boundary)
    return models.read_fact(spark, fact_path)


def two_report_runs(spark: SparkSession, status: DataFrame, catalog: DataFrame, folder: str,
                    cut: dt.datetime, boundary: str) -> DataFrame:
    """Run 1 sees snapshots loaded and catalog rows fetched before ``cut``;
    run 2 sees everything.  Each run updates the fact, then the report."""
    fact_path, report_path = f"{folder}/hourly_fact", f"{folder}/station_report"
    early = F.lit(cut)
    fact_increment(spark, status.where(F.col("loaded_at") < early), fact_path, boundary)
    dim1 = models.dim_station(catalog.where(F.col("fetched_at") < early))
    report_increment(spark, fact_path, dim1, report_path, boundary)
    fact_increment(spark, status, fact_path, boundary)
    report_increment(spark, fact_path, models.dim_station(catalog), report_path, boundary)
    return models.read_report(spark, report_path)


def full_refresh(spark: SparkSession, status: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Rebuild fact and report from all snapshots, replacing both tables."""
    fact_path, report_path = f"{folder}/hourly_fact", f"{folder}/station_report"
    models.write_keyed(models.hourly_fact(status), fact_path)
    report = models.station_report(models.read_fact(spark, fact_path), models.dim_station(catalog))
    models.write_keyed(report, report_path)
    return models.read_report(spark, report_path)


def report_drift(inc: DataFrame, full: DataFrame) -> DataFrame:
    """Station-hours where an incremental report and a full rebuild differ."""
    cols = ["available_bikes", "available_docks", "capacity", "occupancy_rate", "station_status"]
    i = inc.select("station_id", "hour_ts", F.lit(True).alias("in_inc"),
                   *[F.col(c).alias(f"i_{c}") for c in cols])
    f = full.select("station_id", "hour_ts", F.lit(True).alias("in_full"),
                    *[F.col(c).alias(f"f_{c}") for c in cols])
    both = i.join(f, ["station_id", "hour_ts"], "full_outer")
    same = None
    for c in cols:
        eq = F.col(f"i_{c}").eqNullSafe(F.col(f"f_{c}"))
        same = eq if same is None else same & eq
    kind = (
        F.when(F.col("in_inc").isNull(), F.lit("missing"))
        .when(F.col("in_full").isNull(), F.lit("extra"))
        .when(~same, F.lit("stale"))
    )
    return both.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "station_id", "hour_ts", "kind",
        F.col("i_occupancy_rate").alias("inc_rate"), F.col("f_occupancy_rate").alias("full_rate"),
        F.col("i_station_status").alias("inc_status"), F.col("f_station_status").alias("full_status"),
    )


# Replay of the hourly schedule ------------------------------------------------

def schedule_bounds(status: DataFrame) -> tuple[dt.datetime, int] | None:
    """First run time H (the first whole hour after the earliest snapshot)
    and the index of the last run (the first run later than every load)."""
    lo, last_load = timeutil.scalars(status, F.min("fetched_at"), F.max("loaded_at"))
    if lo is None:
        return None
    first = lo.replace(minute=0, second=0, microsecond=0) + HOUR
    last = 0 if last_load < first else int((last_load - first) // HOUR) + 1
    return first, last


def _first_runs(status: DataFrame, first: dt.datetime) -> DataFrame:
    """The snapshots with ``k0``, the first run that sees each."""
    hours = F.floor((F.unix_micros("loaded_at") - F.unix_micros(F.lit(first))) / F.lit(HOUR_US))
    return status.withColumn("k0", F.greatest(F.lit(0), hours.cast("int") + 1))


def _run_marks(rows: DataFrame, last: int) -> DataFrame:
    """One row per run ``k`` from the first with data: ``mark``, the newest hour
    stored before it (NULL for the first, which builds in full)."""
    spark = rows.sparkSession
    per_run = rows.groupBy("k0").agg(F.max("fetched_at").alias("newest"))
    k_first = per_run.agg(F.min("k0")).first()[0]
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spark.range(k_first, last + 1).select(F.col("id").cast("int").alias("k"))
        .join(per_run.withColumnRenamed("k0", "k"), "k", "left")
        .withColumn("seen_newest", F.max("newest").over(w))
        .withColumn("mark", M.hour_floor(F.lag("seen_newest").over(Window.orderBy("k"))))
    )


def _last_runs(times: DataFrame, runs: DataFrame, boundary: str = "strict") -> DataFrame:
    """For each distinct ``t`` of ``times``, ``k_last``: the last run that takes
    what is of that time, its mark being before ``t`` (or at it, if inclusive).

    Marks grow with k, so a running max of k over marks and times sorted
    together finds it without pairing times with runs.
    """
    floor_ts = F.lit(dt.datetime(1, 1, 2, tzinfo=dt.timezone.utc))
    events = runs.select(F.coalesce("mark", floor_ts).alias("t"), F.lit(1).alias("kind"), "k")
    probes = times.select("t", F.lit(0 if boundary == "strict" else 2).alias("kind"), F.lit(None).cast("int").alias("k"))
    wk = Window.orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.unionByName(probes).withColumn("k_last", F.max("k").over(wk)).where("kind != 1").select("t", "k_last")


def _with_station_at_cutoff(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows with the station attributes as the catalog had them before ``cutoff``:
    latest fetched_at, then highest index."""
    attrs = latest_before(
        catalog.select("station_id", "fetch_id", "fetched_at", "record_index", "name",
                       "short_name", "lat", "lon", "capacity"),
        fact.select("station_id", "cutoff").distinct(), "station_id", "fetched_at", "cutoff",
        ["fetch_id", "name", "short_name", "lat", "lon", "capacity"], tie_order="record_index",
    )
    found = F.col("fetch_id").isNotNull()
    attrs = attrs.select(
        "station_id", "cutoff",
        F.when(found, clean_text(F.col("name"))).alias("station_name"),
        F.when(found, clean_text(F.col("short_name"))).alias("short_name"), "lat", "lon", "capacity",
    )
    return fact.join(attrs, ["station_id", "cutoff"], "left")


def replay_hourly_runs(spark: SparkSession, status: DataFrame, catalog: DataFrame, folder: str,
                       boundary: str = "strict") -> DataFrame:
    """Replay the hourly schedule, storing the fact and report rows that every
    run writes.  Run k at H + k hours sees the snapshots loaded and catalog
    rows fetched before it.

    A run depends on earlier ones only through the newest hour they stored,
    which follows from the load times.  So the fact rows of all runs are
    computed together and stored, then the report rows of all runs from the
    stored fact.  Rows carry their ``run``: what run k left in a table is the
    latest row of each key up to k.  A snapshot is read again by each run
    until the mark has passed it, as on the schedule.
    """
    bounds = schedule_bounds(status)
    if bounds is None:
        return spark.createDataFrame([], schemas.STATION_REPORT_TABLE).select(*schemas.STATION_REPORT_COLUMNS)
    first, last = bounds
    fact_path, report_path = f"{folder}/hourly_fact", f"{folder}/station_report"
    rows = _first_runs(status, first)
    runs = _run_marks(rows, last).select("k", "mark").checkpoint()

    # Marks are whole hours: a snapshot is after one if the hour it rounds up to is.
    hour = M.hour_floor("fetched_at")
    if boundary == "strict":
        hour = F.when(hour == F.col("fetched_at"), hour).otherwise(hour + F.expr("INTERVAL 1 HOUR"))
    rows = rows.withColumn("t", hour)
    taken = rows.join(F.broadcast(_last_runs(rows.select("t").distinct(), runs, boundary)), "t").where("k0 <= k_last")
    by_run = taken.withColumn("run", F.explode(F.sequence("k0", "k_last")))
    _store_runs(models.hourly_fact(by_run, by=("run",)), fact_path)

    fact = store.read_stored(spark, fact_path, T.StructType([*schemas.HOURLY_FACT_TABLE, RUN]))
    new = fact.join(F.broadcast(runs.withColumnRenamed("k", "run")), "run").where(
        F.col("mark").isNull() | _after("hour_ts", F.col("mark"), boundary))
    new = new.withColumn("cutoff", F.lit(first) + F.make_dt_interval(hours=F.col("run")))
    _store_runs(models.rate_report(_with_station_at_cutoff(new, catalog), keep=("run",)), report_path)
    report = store.read_stored(spark, report_path, T.StructType([*schemas.STATION_REPORT_TABLE, RUN]))
    return latest_per_key(report, [KEY], ["run"], columns=schemas.STATION_REPORT_COLUMNS)


def _store_runs(rows: DataFrame, path: str) -> None:
    store.replace(models.with_hour_date(rows).hint("rebalance", "hour_date"), path, ["hour_date"])


def replayed_report(status: DataFrame, catalog: DataFrame) -> DataFrame:
    """The report the strict hourly replay leaves, computed in one pass.

    With strict filters, the newest stored fact hour and the newest stored
    report hour before run k are both the hour of the latest snapshot loaded
    before run k-1 (M_k).  A station-hour h is last written to the report by
    the last run with M_k < h: its values are the mean over the snapshots
    loaded before that run, and its attributes the catalog as of that run.
    So the replay reduces to a small per-run table (one row per hour of the
    span), a filter on each snapshot's first visible run, the usual
    aggregation and an as-of lookup of the catalog.
    """
    bounds = schedule_bounds(status)
    if bounds is None:
        return models.station_report(models.hourly_fact(status), models.dim_station(catalog))
    first, last = bounds
    rows = _first_runs(status, first).withColumn("hour_ts", M.hour_floor("fetched_at"))
    runs = _run_marks(rows, last)
    last_run = _last_runs(rows.select(F.col("hour_ts").alias("t")).distinct(), runs).select(
        F.col("t").alias("hour_ts"), "k_last",
        (F.lit(first) + F.make_dt_interval(hours=F.col("k_last"))).alias("cutoff"))
    visible = rows.join(last_run, "hour_ts").where(F.col("k0") <= F.col("k_last"))
    fact = models.hourly_fact(visible.drop("hour_ts", "k0", "k_last", "cutoff")).join(
        last_run.select("hour_ts", "cutoff"), "hour_ts")
    return models.rate_report(_with_station_at_cutoff(fact, catalog))


# Jobs ----------------------------------------------------------------------

def _fact_job(spark: SparkSession, source_dir: str, boundary: str) -> DataFrame:
    prepare(spark)
    status = raw.status(spark, source_dir)
    path = f"{run_folder(spark, 'fact_' + boundary)}/hourly_fact"
    return two_fact_runs(spark, status, path, midpoint_hour(status), boundary)


def run_fact_incremental_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two runs of the fact split at the midpoint hour, strict filter."""
    return _fact_job(spark, source_dir, "strict")


def run_fact_incremental_inclusive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two runs of the fact split at the midpoint hour, inclusive filter."""
    return _fact_job(spark, source_dir, "inclusive")


def _report_job(spark: SparkSession, source_dir: str, boundary: str) -> DataFrame:
    prepare(spark)
    status, catalog = raw.status(spark, source_dir), raw.catalog(spark, source_dir)
    folder = run_folder(spark, "report_" + boundary)
    return two_report_runs(spark, status, catalog, folder, midpoint_hour(status), boundary)


def run_report_incremental_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two runs of fact and report split at the midpoint hour, strict filters."""
    return _report_job(spark, source_dir, "strict")


def run_report_incremental_inclusive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two runs of fact and report split at the midpoint hour, inclusive filters."""
    return _report_job(spark, source_dir, "inclusive")


def run_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed the tables with a strict incremental run, then rebuild them in full."""
    prepare(spark)
    status, catalog = raw.status(spark, source_dir), raw.catalog(spark, source_dir)
    folder = run_folder(spark, "full_refresh")
    cut = F.lit(midpoint_hour(status))
    fact_increment(spark, status.where(F.col("loaded_at") < cut), f"{folder}/hourly_fact", "strict")
    report_increment(spark, f"{folder}/hourly_fact",
                     models.dim_station(catalog.where(F.col("fetched_at") < cut)),
                     f"{folder}/station_report", "strict")
    return full_refresh(spark, status, catalog, folder)


def run_report_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the strict two-run report differs from a full rebuild."""
    inc = run_report_incremental_strict(spark, source_dir)
    return report_drift(inc, models.report_from_tables(spark, source_dir))


def run_backfill_hourly_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the hourly schedule with the strict models, storing the fact and
    report rows of every run."""
    prepare(spark)
    status, catalog = raw.status(spark, source_dir), raw.catalog(spark, source_dir)
    return replay_hourly_runs(spark, status, catalog, run_folder(spark, "backfill"), "strict")


def run_backfill_direct(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report of the strict hourly replay, computed in one pass."""
    prepare(spark)
    return replayed_report(raw.status(spark, source_dir), raw.catalog(spark, source_dir))
