"""Distinct stations and typical occupancy over any range of days, from small
daily summaries instead of the report.

A summary holds two sketches per system and day: one of the station ids, one of
the occupancy rates.  Sketches of single days merge into that of a range, in
which a station counts once and the error does not grow with the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise.plans import dashboard
from dockwise.session import prepare, run_folder
from dockwise.sources import store

# 2 ** 13 registers: a standard error of 1.2 % for distinct stations.
STATION_REGISTERS = 13
# Ranks are within 0.7 % of all rows for 99 in 100 sketches.
RATE_ITEMS = 400
SUMMARIES = T.StructType([
    T.StructField("system_id", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("stations", T.BinaryType()), T.StructField("rates", T.BinaryType()), T.StructField("day", T.DateType()),
])


def daily_summaries(report_sys: DataFrame) -> DataFrame:
    """One summary per system and UTC day of the report rows with a rate."""
    rows = report_sys.where(F.col("occupancy_rate").isNotNull())
    return rows.groupBy("system_id", F.to_date("hour_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("station_id", STATION_REGISTERS).alias("stations"),
        F.kll_sketch_agg_double("occupancy_rate", RATE_ITEMS).alias("rates"),
    ).select(*SUMMARIES.names)


def store_summaries(report_sys: DataFrame, path: str) -> None:
    """Write the summaries of the days in ``report_sys``; those of other days stay."""
    daily_summaries(report_sys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("day").parquet(path)


def range_levels(summaries: DataFrame) -> DataFrame:
    """Levels of every range between two days of a system.

    For each first day, sketches are merged along the days after it, so each
    range costs one merge, whatever its length.
    """
    first = summaries.select("system_id", F.col("day").alias("from_day"))
    along = summaries.join(first, "system_id").where("day >= from_day")
    upto = Window.partitionBy("system_id", "from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = along.select(
        "system_id", "from_day", F.col("day").alias("to_day"), F.sum("rows").over(upto).alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("stations").over(upto)).cast("double").alias("stations_estimate"),
        F.kll_merge_agg_double("rates").over(upto).alias("rates"),
    )
    quantiles = {p: F.kll_sketch_get_quantile_double("rates", F.lit(q)) for p, q in (("p50", 0.5), ("p90", 0.9))}
    return merged.withColumns(quantiles).drop("rates")


def run_date_range_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the summaries of all days, then answer every range from them."""
    prepare(spark)
    path = f"{run_folder(spark, 'summaries')}/daily_summaries"
    store_summaries(dashboard.report_with_system(spark, source_dir), path)
    return range_levels(store.read_stored(spark, path, SUMMARIES))
