"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.session import run_folder

# The white space that separates words: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it many times in ``body``.

    Inside a lambda, a plain expression would be evaluated again for every
    element of the array the lambda runs over.
    """
    return F.transform(F.array(value), body)[0]


def running(items: Column, start: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """The value carried along an array, after each of its elements.

    ``kind`` is the SQL type of that value.  Results are gathered in parts of
    256: adding to one long array would copy it for every element.
    """
    size, values = 256, f"array<{kind}>"

    def within(last: Column, part: Column) -> Column:
        def add(state: Column, item: Column) -> Column:
            return let(
                step(state["last"], item).cast(kind),
                lambda v: F.struct(v.alias("last"), F.concat(state["done"], F.array(v)).cast(values).alias("done")),
            )

        return F.aggregate(part, F.struct(last.alias("last"), F.array().cast(values).alias("done")), add)

    def add_part(state: Column, first: Column) -> Column:
        return let(
            within(state["last"], F.slice(items, first, F.lit(size))),
            lambda r: F.struct(r["last"].alias("last"), F.concat(state["parts"], F.array(r["done"])).cast(f"array<{values}>").alias("parts")),
        )

    nothing = F.struct(start.cast(kind).alias("last"), F.array().cast(f"array<{values}>").alias("parts"))
    firsts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(size))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(firsts, nothing, add_part, lambda state: F.flatten(state["parts"]))


def last_at_most(ordered: Column, value: Column) -> Column:
    """The last position (from 0) in an ascending array whose element is at most ``value``, by halving; -1 if none is."""
    highest_bit = F.length(F.bin(F.size(ordered).cast("long"))) - 1

    def advance(at: Column, bit: Column) -> Column:
        return let(at + F.call_function("shiftleft", F.lit(1), bit), lambda to: F.when(F.get(ordered, to) <= value, to).otherwise(at))

    return F.aggregate(F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(-1), advance)


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a column whose value is costly and used more than once.

    The optimizer copies a plain expression into every filter and projection
    above it, but never the input of a generator.
    """
    return df.select(*(c for c in df.columns if c != name), F.explode(F.array(value)).alias(name))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The runs of characters between white space; none for a blank text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t-\\r]+")).otherwise(
        F.array().cast("array<string>")
    )


def stored(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage at a table that every executor can read, so a lost
    executor costs no recomputation of what came before.
    """
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
