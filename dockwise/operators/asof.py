"""As-of lookup: for each probe, the latest event of its key strictly
before the probe time.

Spark has no as-of join.  Joining every probe with every earlier event of
its key would emit all pairs per key; instead events and probes are unioned,
ordered by time inside each key, and a running ``last(..., ignorenulls)``
carries the latest event forward to each probe.  The cost is one shuffle by
key and a sort; a key's partition holds its events and probes, which grow
with the time span, not with the snapshot volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.operators.latest import latest_per_key


def latest_before(
    events: DataFrame,
    probes: DataFrame,
    key: str,
    event_time: str,
    probe_time: str,
    payload: Sequence[str],
    tie_order: str | None = None,
) -> DataFrame:
    """Attach to each probe the ``payload`` of the latest event with the same
    ``key`` and ``event_time < probe_time``; among events at the same time
    the largest ``tie_order`` wins.  Probes with no earlier event get NULLs.

    Returns the probe columns plus the payload columns.
    """
    probe_cols = probes.columns
    if tie_order:
        # Only the last event of a key at one time can ever be chosen: keep
        # just that one (a top-1 per key and time that also runs before the
        # shuffle), so a key's window holds one row per distinct time.
        events = latest_per_key(events, [key, event_time], [tie_order],
                                columns=[key, event_time, tie_order, *payload])
    ev = events.select(
        F.col(key).alias("_k"),
        F.col(event_time).alias("_t"),
        F.lit(1).alias("_kind"),
        (F.col(tie_order) if tie_order else F.lit(0)).cast("long").alias("_o"),
        F.struct(*[F.col(c) for c in payload]).alias("_p"),
        F.lit(None).cast(probes.select(F.struct(*[F.col(c) for c in probe_cols])).schema[0].dataType)
        .alias("_probe"),
    )
    pr = probes.select(
        F.col(key).alias("_k"),
        F.col(probe_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(0).cast("long").alias("_o"),
        F.lit(None).cast(events.select(F.struct(*[F.col(c) for c in payload])).schema[0].dataType)
        .alias("_p"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"),
    )
    # At equal times probes sort before events, so an event exactly at the
    # probe time is not "before" it.
    w = (
        Window.partitionBy("_k")
        .orderBy("_t", "_kind", "_o")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = ev.unionByName(pr).withColumn("_latest", F.last("_p", ignorenulls=True).over(w))
    hits = carried.where(F.col("_kind") == 0)
    return hits.select(
        *[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
        *[F.col(f"_latest.{c}").alias(c) for c in payload],
    )
