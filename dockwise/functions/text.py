"""Text cleaning and JSON serialisation of complex columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole values that a loader treats as a missing text value.
NULL_TOKENS = ("None",)

# Finds the next ',' or ':' that separates JSON items or keys, stepping over
# quoted strings (with escapes) so separators inside strings are left alone.
_SEPARATOR_OUTSIDE_STRINGS = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^",:]++)*+[,:])'


def clean_text(c: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL and a value that is exactly one of ``null_tokens`` become ''."""
    cond = c.isNull()
    for tok in null_tokens:
        cond = cond | (c == F.lit(tok))
    return F.when(cond, F.lit("")).otherwise(c)


def clean_text_columns(df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Apply :func:`clean_text` to every string column; other columns unchanged."""
    return df.select(
        *[
            clean_text(F.col(f.name), null_tokens).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def is_complex(dtype: T.DataType) -> bool:
    """True for list, map and struct types."""
    return isinstance(dtype, (T.ArrayType, T.MapType, T.StructType))


def complex_kind(dtype: T.DataType) -> str | None:
    """'array', 'map' or 'struct' for complex types, else None."""
    if isinstance(dtype, T.ArrayType):
        return "array"
    if isinstance(dtype, T.MapType):
        return "map"
    if isinstance(dtype, T.StructType):
        return "struct"
    return None


def without_nan(c: Column, dtype: T.DataType) -> Column:
    """NaN, which JSON cannot hold, as NULL at every depth of ``c``."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c)
    if "float" not in dtype.simpleString() and "double" not in dtype.simpleString():
        return c
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: without_nan(x, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _, x: without_nan(x, dtype.valueType))
    if isinstance(dtype, T.StructType):
        fields = [without_nan(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    return c


def to_json_text(c: Column, spaced: bool = False) -> Column:
    """Serialise a list, map or struct column to JSON text.

    Compact by default; NULL fields inside are written as ``null`` and a
    NULL value stays NULL.  ``spaced=True`` adds one space after every ','
    and ':' that separates items or keys, never inside strings.
    """
    text = F.to_json(c, {"ignoreNullFields": "false"})
    if spaced:
        text = F.regexp_replace(text, _SEPARATOR_OUTSIDE_STRINGS, "$1 ")
    return text


def complex_to_json(df: DataFrame, spaced: bool = False,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Serialise the complex columns of ``df`` (or only ``columns``) to JSON text.

    The choice is made from the schema alone, so no data is scanned for it.
    """
    chosen = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if is_complex(f.dataType)
    }
    return df.select(
        *[
            to_json_text(without_nan(F.col(f.name), f.dataType), spaced).alias(f.name) if f.name in chosen else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def warehouse_type(dtype: T.DataType) -> T.DataType:
    """The warehouse type family of a Spark type.

    Timestamps, 64-bit and 32-bit integers and doubles keep their family;
    floats widen to double; booleans become tinyint 0/1; everything else is
    text, with complex values as compact JSON.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return T.TimestampType()
    if isinstance(dtype, T.LongType):
        return T.LongType()
    if isinstance(dtype, T.IntegerType):
        return T.IntegerType()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return T.DoubleType()
    if isinstance(dtype, T.BooleanType):
        return T.ByteType()
    return T.StringType()


def conform_column(name: str, dtype: T.DataType) -> Column:
    """One column cast to its warehouse type family."""
    target = warehouse_type(dtype)
    c = F.col(name)
    if is_complex(dtype):
        return to_json_text(without_nan(c, dtype)).alias(name)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit(1).cast("tinyint")).when(~c, F.lit(0).cast("tinyint")).alias(name)
    if dtype == target:
        return c.alias(name)
    return c.cast(target).alias(name)


def conform_types(df: DataFrame) -> DataFrame:
    """Cast every column to its warehouse type family in one projection."""
    return df.select(*[conform_column(f.name, f.dataType) for f in df.schema.fields])


def conformed_schema(schema: T.StructType, not_null: Sequence[str] = ()) -> T.StructType:
    """The table definition after :func:`conform_types`; ``not_null`` columns
    and timestamps are declared non-nullable."""
    fields = []
    for f in schema.fields:
        target = warehouse_type(f.dataType)
        nullable = not (f.name in not_null or isinstance(target, T.TimestampType))
        fields.append(T.StructField(f.name, target, nullable))
    return T.StructType(fields)


def flatten_records(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested records into ``parent.child`` columns at any depth.

    Lists and maps stay whole in one column; a NULL record gives NULL
    children.  One projection of field accesses, so pruning still reaches
    the scan.
    """
    cols: list[Column] = []

    def walk(prefix: str, expr: Column, dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f"{prefix}{sep}{f.name}" if prefix else f.name, expr.getField(f.name), f.dataType)
        else:
            cols.append(expr.alias(prefix))

    for f in df.schema.fields:
        walk(f.name, F.col(f"`{f.name}`"), f.dataType)
    return df.select(*cols)
