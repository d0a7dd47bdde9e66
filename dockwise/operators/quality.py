"""Data-quality checks: not-null, unique, accepted values, required columns.

Each check returns rows (table_name, column_name, check_name, failures)
computed by aggregates that combine map-side; the failing rows or values are
available on request as DataFrames.  :func:`run_suite` unions the results
and can fail the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_COLUMNS = ["table_name", "column_name", "check_name", "failures", "passed"]


class ChecksFailed(Exception):
    """Raised by :func:`run_suite` when asked to fail on any failing check."""


def not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows where each column is NULL, counted in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"f{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', f{i}" for i, c in enumerate(columns))
    long = counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, failures)")
    return _result(long, table, "not_null")


def not_null_rows(df: DataFrame, column: str) -> DataFrame:
    """The failing rows of a not-null check."""
    return df.where(F.col(column).isNull())


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` that occur in more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` that repeat, as a check result."""
    failures = repeated_values(df, column).agg(F.count(F.lit(1)).alias("failures"))
    return _result(failures.select(F.lit(column).alias("column_name"), "failures"), table, "unique")


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def accepted_values(df: DataFrame, table: str, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted``, as a check result."""
    failures = unaccepted_values(df, column, accepted).agg(F.count(F.lit(1)).alias("failures"))
    return _result(
        failures.select(F.lit(column).alias("column_name"), "failures"), table, "accepted_values"
    )


def required_columns(schema: T.StructType, required: Sequence[str]) -> list[tuple[str, bool]]:
    """(column, present) for each required column; only the schema is read."""
    names = set(schema.fieldNames())
    return [(c, c in names) for c in required]


def _result(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.lit(check).alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def run_suite(results: Sequence[DataFrame], fail_on_error: bool = False) -> DataFrame:
    """Union check results; with ``fail_on_error`` raise if any check failed.

    The result is small (one row per check), so it is materialised once and
    the failure test reads it back instead of re-running the checks.
    """
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    if fail_on_error:
        out = out.checkpoint(eager=True)
        failed = out.where(~F.col("passed")).select("table_name", "column_name", "check_name").collect()
        if failed:
            raise ChecksFailed(", ".join(".".join(map(str, r)) for r in failed))
    return out
