"""Runs of consecutive periods per entity (gaps and islands).

All windows here partition by the entity (a station) and order by time.  A
partition holds at most one row per period of the span, so its size is
bounded by the span, not by the data volume, even for a hub station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(
    df: DataFrame,
    entity: Sequence[str],
    time_col: str,
    state_col: str,
    step_seconds: int = 3600,
) -> DataFrame:
    """Maximal runs of rows with one state, each ``step_seconds`` after the last.

    A missing period or a change of state ends a run.  Returns
    ``entity..., state_col, start, end, periods``.
    """
    w = Window.partitionBy(*entity).orderBy(time_col)
    t = F.unix_micros(F.col(time_col))
    prev_t = F.lag(t).over(w)
    prev_state = F.lag(F.col(state_col)).over(w)
    starts = (
        prev_t.isNull()
        | (t - prev_t != F.lit(step_seconds * 1_000_000))
        | ~prev_state.eqNullSafe(F.col(state_col))
    )
    marked = df.select(
        *entity, F.col(time_col), F.col(state_col), starts.cast("int").alias("starts")
    )
    numbered = marked.withColumn(
        "run_id",
        F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return numbered.groupBy(*entity, "run_id").agg(
        F.first(state_col).alias(state_col),
        F.min(time_col).alias("start"),
        F.max(time_col).alias("end"),
        F.count(F.lit(1)).alias("periods"),
    ).drop("run_id")


def missing_periods(
    df: DataFrame, entity: Sequence[str], time_col: str, step_seconds: int = 3600
) -> DataFrame:
    """Runs of absent periods strictly between an entity's first and last row.

    Each gap lies between two consecutive present periods, so one ``lag``
    finds it.  Returns ``entity..., gap_start, gap_end, missing``.
    """
    w = Window.partitionBy(*entity).orderBy(time_col)
    step = F.lit(step_seconds * 1_000_000)
    t = F.unix_micros(F.col(time_col))
    prev_t = F.lag(t).over(w)
    gaps = df.select(*entity, t.alias("t"), prev_t.alias("prev_t")).where(
        F.col("prev_t").isNotNull() & (F.col("t") - F.col("prev_t") > step)
    )
    return gaps.select(
        *entity,
        F.timestamp_micros(F.col("prev_t") + step).alias("gap_start"),
        F.timestamp_micros(F.col("t") - step).alias("gap_end"),
        ((F.col("t") - F.col("prev_t")) / step - 1).cast("bigint").alias("missing"),
    )


def change_versions(
    df: DataFrame,
    entity: Sequence[str],
    time_col: str,
    attrs: Sequence[str],
) -> DataFrame:
    """Validity intervals of an entity's attributes from time-ordered records.

    Consecutive records with equal ``attrs`` (NULL equal to NULL) form one
    version; any change starts a new one, including a return to older
    values.  Returns ``entity..., valid_from, valid_to, attrs...`` with
    ``valid_to`` the next version's ``valid_from`` (NULL for the last).
    """
    w = Window.partitionBy(*entity).orderBy(time_col)
    same = None
    for a in attrs:
        eq = F.lag(F.col(a)).over(w).eqNullSafe(F.col(a))
        same = eq if same is None else (same & eq)
    first = F.row_number().over(w) == 1
    starts = (first | ~same).cast("int")
    marked = df.select(*entity, time_col, *attrs, starts.alias("starts"))
    numbered = marked.withColumn(
        "version",
        F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    versions = numbered.where(F.col("starts") == 1).select(
        *entity, F.col(time_col).alias("valid_from"), *attrs
    )
    wv = Window.partitionBy(*entity).orderBy("valid_from")
    return versions.select(
        *entity,
        "valid_from",
        F.lead("valid_from").over(wv).alias("valid_to"),
        *attrs,
    )
