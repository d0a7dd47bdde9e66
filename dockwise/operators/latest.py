"""Keep the latest row per key, the effect of a replacing merge.

Planned as ``row_number() = 1`` over a window by key.  Spark turns that
filter into a window group limit that also runs *before* the shuffle: each
task first keeps only its top row per key, so a key that holds a large share
of all rows (a hub station) sends one row per task to the shuffle instead of
all of its rows to one task.  Ties on the order columns are broken by the
row's other scalar columns (comparing nested values would cost a large
generated comparator for no practical gain), so the result is
deterministic, and exact copies collapse to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _scalar(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.ArrayType, T.MapType, T.StructType))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order_by`` tuple.

    ``columns`` (default: all columns of ``df``) are returned in that order.
    NULL key values form their own group, as in ``GROUP BY``.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    rest = [f.name for f in df.schema.fields
            if f.name not in keys and f.name not in order_by and _scalar(f.dataType)]
    order = [F.col(c).desc_nulls_last() for c in list(order_by) + rest]
    w = Window.partitionBy(*keys).orderBy(*order)
    best = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return best.select(*columns)


def distinct_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys`` where rows sharing the keys are exact copies.

    ``dropDuplicates`` on the keys keeps whichever copy it meets first, which
    is any of them since they are equal; it aggregates map-side too.
    """
    return df.dropDuplicates(list(keys))
