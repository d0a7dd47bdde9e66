"""Time scalars read from data, exact and independent of the local zone.

Marks are collected as epoch microseconds and turned into UTC datetimes, so
a literal built from them names the same instant whatever the Python
process's zone (a naive local time is ambiguous in a daylight-saving fold).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def from_micros(micros: int | None) -> dt.datetime | None:
    """A UTC datetime from epoch microseconds (None stays None)."""
    return None if micros is None else EPOCH + dt.timedelta(microseconds=int(micros))


def scalars(df: DataFrame, *exprs: Column) -> list[dt.datetime | None]:
    """Evaluate timestamp aggregates over ``df`` in one job."""
    row = df.agg(*[F.unix_micros(e) for e in exprs]).first()
    return [from_micros(v) for v in row]


def scalar(df: DataFrame, expr: Column) -> dt.datetime | None:
    """Evaluate one timestamp aggregate over ``df``."""
    return scalars(df, expr)[0]


def distinct_times(df: DataFrame, expr: Column) -> list[dt.datetime]:
    """The distinct values of a timestamp expression (a bounded list)."""
    return sorted(from_micros(r[0]) for r in df.select(F.unix_micros(expr)).distinct().collect()
                  if r[0] is not None)
