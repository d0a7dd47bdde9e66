"""How document filters interact: what each removes in every order.

The filters that a document fails are a mask with one bit per filter.  Every
mask maps to one wide integer with a 64-bit field for each step of each order,
set to 1 where that step removes the document.  Adding up these integers over
documents counts all steps of all orders at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.llm.columns import let, with_value, words

FIELD_BITS = 64
STEP_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
COUNTS = ("docs", "good", "toxic")


def text_failures(text: Column) -> Column:
    """The failures of a text as a mask, null read as empty.

    Bit 0: under 100 words; 1: under 80 % of them distinct; 2: over 10 % of
    the characters are A-Z; 3: holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    sizes = let(words(text), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))

    def mask(n: Column) -> Column:
        fails = (
            n["all"] < 100,
            F.lit(100) * n["distinct"] < F.lit(80) * n["all"],
            F.lit(100) * F.regexp_count(text, F.lit("[A-Z]")) > F.lit(10) * F.length(text),
            text.rlike("[#$%&*|]"),
        )
        return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))

    return let(sizes, mask)


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents by part and failures: ``part``, ``mask``, ``docs``, ``good``, ``toxic``.

    ``docs`` has ``doc_id``, ``text`` and the column ``part`` names, whose nulls
    count as the empty string.  ``mask`` is that of :func:`text_failures`, with
    bit 4 for texts equal to the text of any smaller ``doc_id``.  Rows that
    share an id and a text are no copies of each other; rows without an id are
    copies of any row that has one.  ``labels`` (``doc_id``, ``quality``, ``toxic``) tells which
    documents are good and which toxic; those it leaves out are neither.

    Texts don't move: only their SHA-256 digests do, and copies are counted
    before they meet in one task.
    """
    seen = docs.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"),
        "text",
    )
    seen = with_value(seen, "mask", text_failures(F.col("text"))).drop("text")
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    kind = ["digest", "part", "mask", "good", "toxic"]
    rows = seen.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]).groupBy("doc_id", *kind).count()
    # Per digest, only a row for each part and kind of label is left.
    groups = rows.groupBy(*kind).agg(
        F.sum("count").alias("n"), F.min("doc_id").alias("first"), F.min_by("count", "doc_id").alias("n_first")
    )
    lowest = F.min("first").over(Window.partitionBy("digest"))
    originals = F.when(F.col("lowest").isNull(), F.col("n")).when(F.col("first") == F.col("lowest"), F.col("n_first")).otherwise(0)
    split = F.array(
        F.struct(F.col("mask"), originals.alias("n")),
        F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - originals).alias("n")),
    )
    return (
        groups.withColumn("lowest", lowest)
        .select("part", "good", "toxic", F.inline(split))
        .groupBy("part", "mask")
        .agg(F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )


@lru_cache(maxsize=4)
def removals(filters: str) -> tuple[list[str], list[int]]:
    """All orders of ``filters``, and for every mask the wide integer of the steps that remove it."""
    orders = ["".join(order) for order in permutations(filters)]
    packed = [0] * (1 << len(filters))
    for mask in range(1, len(packed)):
        failed = {name for bit, name in enumerate(filters) if mask >> bit & 1}
        for i, order in enumerate(orders):
            step = next(step for step, name in enumerate(order) if name in failed)
            packed[mask] |= 1 << FIELD_BITS * (i * len(filters) + step)
    return orders, packed


def _step_rows(filters: str, masks: Sequence[int], counts: dict[str, Sequence[int]]) -> pd.DataFrame:
    """The outcome of every step of every order, from the documents counted by mask."""
    orders, packed = removals(filters)
    n = len(filters)

    def removed(weights: Sequence[int]) -> np.ndarray:
        total = sum(int(weight) * packed[mask] for mask, weight in zip(masks, weights))
        return np.frombuffer(total.to_bytes(len(orders) * n * FIELD_BITS // 8, "little"), "<i8").reshape(-1, n)

    lost = {name: removed(weights) for name, weights in counts.items()}
    at = np.array([[filters.index(name) for name in order] for order in orders])
    docs = np.array(counts["docs"], dtype="i8")
    failing = np.array([docs[[m >> bit & 1 == 1 for m in masks]].sum() for bit in range(n)])
    alone = np.array([docs[[m == 1 << bit for m in masks]].sum() for bit in range(n)])
    over_orders = np.array([lost["docs"][at == bit].sum() for bit in range(n)])
    return pd.DataFrame(
        {
            "filter_order": np.repeat(orders, n),
            "step": np.tile(np.arange(1, n + 1, dtype="i4"), len(orders)),
            "kept": (docs.sum() - lost["docs"].cumsum(axis=1)).ravel(),
            "removed": lost["docs"].ravel(),
            "redundant": (failing[at] - lost["docs"]).ravel(),
            "unique_fails": alone[at].ravel(),
            "good_lost": lost["good"].ravel(),
            "toxic_lost": lost["toxic"].ravel(),
            "shapley": over_orders[at].ravel(),
        }
    )


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """What every filter does at every step of every order.

    ``counts`` is a table like that of :func:`failure_counts`, one row per part and mask; ``filters`` has
    a letter for each bit of its masks, from the lowest.  Returns for every
    part a row per order and step: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but removed before),
    ``unique_fails`` (failing no other filter), the good and toxic documents
    lost at it, and ``shapley``: what its filter removes over all orders.  A
    part has at most one row per mask when it reaches its task, however many
    documents it has.  An empty table gives no rows.
    """

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        steps = _step_rows(filters, rows["mask"].tolist(), {name: rows[name].tolist() for name in COUNTS})
        steps.insert(0, "part", rows["part"].iloc[0])
        return steps

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in STEP_COUNTS)
    return counts.groupBy("part").applyInPandas(audit, schema)
