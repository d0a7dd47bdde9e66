"""Character spans of pattern matches, as plain column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockwise.llm.columns import last_at_most, let, running

SPAN = "struct<kind:string,rank:int,start:int,end:int,match:string>"


def find_spans(
    text: Column, pattern: str, kind: str, rank: int, accept: Callable[[Column], Column] | None = None
) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` as an array of SPAN.

    Positions count code points; the end is exclusive.  ``accept`` drops
    matches after the search, so a dropped match is not searched again.
    ``rank`` orders kinds whose spans start at the same character.
    """
    regex = F.lit(pattern)
    empty = F.array().cast(f"array<{SPAN}>")

    def located(found: Column) -> Column:
        # The text between the matches has the lengths that place each match.
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
        ends = let(
            F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, gap: gap + F.length(m)),
            lambda steps: running(steps, F.lit(0), lambda at, step: at + step, "int"),
        )

        def span(match: Column, end: Column) -> Column:
            start = end - F.length(match)
            return F.struct(
                F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), start.alias("start"), end.alias("end"), match.alias("match")
            )

        return F.zip_with(found, ends, span).cast(f"array<{SPAN}>")

    found = let(
        F.regexp_extract_all(text, regex, F.lit(0)), lambda m: F.when(F.size(m) == 0, empty).otherwise(located(m))
    )
    return F.filter(found, accept) if accept else found


def in_order(*groups: Column) -> Column:
    """One array of spans by start, then kind."""

    def keyed(s: Column) -> Column:
        return F.struct(*(s[field].alias(field) for field in ("start", "rank", "end", "kind", "match")))

    return F.array_sort(F.concat(*(F.transform(group, keyed) for group in groups)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def clear_of(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``; both are in order."""

    def clear(known: Column) -> Column:
        starts = F.transform(known, lambda o: o["start"])
        reach = running(known, F.lit(0), lambda far, o: F.greatest(far, o["end"]), "int")
        return let(
            F.struct(starts.alias("starts"), reach.alias("reach")),
            # Of the others that begin before a span ends, the furthest must end before it begins.
            lambda k: F.filter(
                spans,
                lambda s: F.coalesce(F.get(k["reach"], last_at_most(k["starts"], s["end"] - 1)) <= s["start"], F.lit(True)),
            ),
        )

    return F.when(F.size(others) == 0, spans).otherwise(let(others, clear))
