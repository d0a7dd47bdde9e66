"""Keys, occupancy, rounded rate, status and map colour as column expressions.

All of these are built-in expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status labels and their map colours, as the dashboard shows them.
CRITICAL_EMPTY = "Critical Empty"
NORMAL = "Normal"
CRITICAL_FULL = "Critical Full"
STATUSES = (CRITICAL_EMPTY, NORMAL, CRITICAL_FULL)
STATUS_COLORS = {CRITICAL_EMPTY: "#FF0000", CRITICAL_FULL: "#1E90FF", NORMAL: "#32CD32"}

# A rate at or below EMPTY_AT percent is critically empty, at or above
# FULL_AT percent critically full.
EMPTY_AT = 10.0
FULL_AT = 90.0

EARTH_RADIUS_KM = 6371.0088  # mean radius

HOUR_TEXT_FORMAT = "yyyy-MM-dd HH:00:00"


def hour_floor(ts: Column | str) -> Column:
    """Truncate a timestamp to its hour (session zone, UTC in this library)."""
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def station_hour_key(station_id: Column | str, hour_ts: Column | str) -> Column:
    """Surrogate key: lower-case hex MD5 of ``station_id|yyyy-MM-dd HH:00:00``.

    ``concat`` (not ``concat_ws``) so a NULL part gives a NULL key instead of
    silently dropping it.
    """
    sid = F.col(station_id) if isinstance(station_id, str) else station_id
    hour = F.col(hour_ts) if isinstance(hour_ts, str) else hour_ts
    return F.md5(F.concat(sid, F.lit("|"), F.date_format(hour, HOUR_TEXT_FORMAT)))


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even, on the binary double.

    ``rint`` rounds the scaled double exactly as IEEE does; ``round`` would
    round ties up and ``bround`` works on the decimal expansion instead.
    Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def occupancy_rate(occupancy: Column, capacity: Column) -> Column:
    """Occupancy as a percentage of capacity, rounded half-even to 2 decimals.

    Zero, negative, NULL or unmatched capacity gives 0.0; a NULL occupancy
    with a positive capacity gives NULL.  Not clamped: more free docks than
    capacity gives a negative rate.  The divisor is NULL unless positive, so
    the division can never raise under ANSI mode.
    """
    positive = F.when(capacity > 0, capacity)
    pct = occupancy / positive * F.lit(100.0)
    return F.when(capacity > 0, round_half_even(pct)).otherwise(F.lit(0.0))


def station_status(rate: Column, empty_at: float = EMPTY_AT, full_at: float = FULL_AT) -> Column:
    """Classify a rounded rate; a NULL rate is Normal."""
    return (
        F.when(rate <= empty_at, F.lit(CRITICAL_EMPTY))
        .when(rate >= full_at, F.lit(CRITICAL_FULL))
        .otherwise(F.lit(NORMAL))
    )


def status_color(status: Column) -> Column:
    """Map colour of a status label."""
    expr = F.when(status == CRITICAL_EMPTY, F.lit(STATUS_COLORS[CRITICAL_EMPTY]))
    expr = expr.when(status == CRITICAL_FULL, F.lit(STATUS_COLORS[CRITICAL_FULL]))
    expr = expr.when(status == NORMAL, F.lit(STATUS_COLORS[NORMAL]))
    return expr


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.unix_seconds(ts)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere (mean Earth radius by default)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
