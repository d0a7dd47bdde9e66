"""The hourly fact kept right as status data lands late, without reading old
rows again.

Every station-hour is stored as sums and counts.  A run reads only the rows
loaded since the last one, folds them into sums and counts of their own, and
adds these to the stored ones; the means follow by division.  Station-hours
that had been published before are logged with their old and new means.

Rows count by the UTC hour in which they were loaded.  Each stored
station-hour knows the last such hour it includes, so a run that was stopped
can be repeated: what is already added is not added again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise import schemas
from dockwise.functions import metrics as M
from dockwise.functions import timeutil
from dockwise.plans.tables import midpoint_hour
from dockwise.session import prepare, run_folder
from dockwise.sources import raw, store

STATION_HOUR = ["station_id", "hour_ts"]
SUMS = ("bikes", "n_bikes", "docks", "n_docks")
STATE = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("hour_ts", T.TimestampType()),
    *(T.StructField(c, T.LongType()) for c in (*SUMS, "last_reported_ts")),
    T.StructField("through", T.TimestampType()), T.StructField("hour_date", T.DateType()),
])
LOG = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("hour_ts", T.TimestampType()),
    T.StructField("restated_at", T.TimestampType()), T.StructField("rows_added", T.LongType()),
    *(T.StructField(c, T.DoubleType()) for c in ("old_bikes", "new_bikes", "old_docks", "new_docks")),
    T.StructField("restated_date", T.DateType()),
])
# A station-hour is published two hours after it began.
PUBLISHED_AFTER = dt.timedelta(hours=2)


def load_sums(status: DataFrame) -> DataFrame:
    """Sums and counts by station-hour and hour of loading, combined before the shuffle."""
    return status.select(
        F.coalesce("station_id", F.lit("")).alias("station_id"), M.hour_floor("fetched_at").alias("hour_ts"),
        M.hour_floor("loaded_at").alias("through"), "num_bikes_available", "num_docks_available", "last_reported",
    ).groupBy(*STATION_HOUR, "through").agg(
        F.sum("num_bikes_available").alias("bikes"), F.count("num_bikes_available").alias("n_bikes"),
        F.sum("num_docks_available").alias("docks"), F.count("num_docks_available").alias("n_docks"),
        F.max("last_reported").alias("last_reported_ts"), F.count(F.lit(1)).alias("rows_added"),
    )


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total.cast("double") / count)


def revised(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Running sums of every touched station-hour: one row for what is stored
    (without ``rows_added``) and one for each later hour of loading.

    Each has the sums before it as ``old_...``.  A station-hour has few hours
    of loading, so its window is small however many rows it has.
    """
    hours = new.select(*STATION_HOUR).distinct().withColumn("hour_date", F.to_date("hour_ts"))
    base = stored.join(hours, [*STATION_HOUR, "hour_date"], "left_semi")
    known = base.select(*STATION_HOUR, F.col("through").alias("included"))
    later = new.join(known, STATION_HOUR, "left").where("included IS NULL OR through > included").drop("included")
    rows = base.drop("hour_date").unionByName(later, allowMissingColumns=True)
    order = Window.partitionBy(*STATION_HOUR).orderBy("through")
    before, upto = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        *STATION_HOUR, "through", "rows_added",
        *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"old_{c}") for c in SUMS),
        *(F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in SUMS),
        F.max("last_reported_ts").over(upto).alias("last_reported_ts"),
        F.lead("through").over(order).isNull().alias("newest"),
    )


def revise_fact(spark: SparkSession, status: DataFrame, folder: str, until: dt.datetime | None = None) -> None:
    """Bring the stored sums up to the rows loaded before ``until``, and log restatements.

    ``until`` is a full hour; None takes all rows, once nothing more will be
    loaded.  The rows of earlier runs are filtered out at the scan, and only the
    dates that new rows belong to are read and rewritten.  The log is written
    first: a run repeated after a stop replaces its own entries.
    """
    if until is not None and (until.minute or until.second or until.microsecond):
        raise ValueError("until must be a full hour, or part of an hour's rows would be left out")
    marks = f"{folder}/revised_until"
    since = timeutil.scalar(spark.read.parquet(marks), F.max("until")) if store.exists(spark, marks) else None
    if since is not None:
        status = status.where(F.col("loaded_at") >= F.lit(since))
    if until is not None:
        status = status.where(F.col("loaded_at") < F.lit(until))
    new = load_sums(status).checkpoint()
    state = f"{folder}/fact_sums"
    dates = [r[0] for r in new.select(F.to_date("hour_ts")).distinct().collect()]
    if dates:
        store.create_if_absent(spark, state, STATE)
        stored = store.read_stored(spark, state, STATE).where(F.col("hour_date").isin(dates))
        rows = revised(stored, new).checkpoint()
        restated = rows.where(F.col("rows_added").isNotNull() & (F.col("through") >= F.col("hour_ts") + F.lit(PUBLISHED_AFTER)))
        log = restated.select(
            *STATION_HOUR, F.col("through").alias("restated_at"), "rows_added",
            _mean(F.col("old_bikes"), F.col("old_n_bikes")).alias("old_bikes"), _mean(F.col("bikes"), F.col("n_bikes")).alias("new_bikes"),
            _mean(F.col("old_docks"), F.col("old_n_docks")).alias("old_docks"), _mean(F.col("docks"), F.col("n_docks")).alias("new_docks"),
            F.to_date("through").alias("restated_date"),
        )
        store.upsert(spark, log, f"{folder}/restated_hours", [*STATION_HOUR, "restated_at"], "restated_date", LOG)
        latest = rows.where("newest").select(*(c for c in STATE.names if c != "hour_date"), F.to_date("hour_ts").alias("hour_date"))
        store.upsert(spark, latest, state, STATION_HOUR, "hour_date", STATE)
    if until is not None:
        store.append(spark.createDataFrame([(until,)], "until timestamp").coalesce(1), marks)


def read_revised_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly fact as the stored sums give it."""
    sums = store.read_stored(spark, f"{folder}/fact_sums", STATE)
    return sums.select(
        *STATION_HOUR, _mean(F.col("bikes"), F.col("n_bikes")).alias("avg_bikes_available"),
        _mean(F.col("docks"), F.col("n_docks")).alias("avg_docks_available"), "last_reported_ts",
        M.station_hour_key("station_id", "hour_ts").alias("station_id_hour_ts"),
    ).select(*schemas.HOURLY_FACT_COLUMNS)


def read_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Every late revision of a published station-hour, with its means before and after."""
    path = f"{folder}/restated_hours"
    log = store.read_stored(spark, path, LOG) if store.exists(spark, path) else spark.createDataFrame([], LOG)
    return log.drop("restated_date")


def run_restated_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the first half of the snapshots, then the rest, and return the log of restatements."""
    prepare(spark)
    status, folder = raw.status(spark, source_dir), run_folder(spark, "restated_hours")
    middle = midpoint_hour(status)
    if middle is not None:
        revise_fact(spark, status, folder, until=middle)
    revise_fact(spark, status, folder)
    return read_restatements(spark, folder)
