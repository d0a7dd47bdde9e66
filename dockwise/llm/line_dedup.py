"""Removing lines that many documents share.

The counts of line keys are kept like a log-structured index: sorted runs of
(hash, number of documents) in levels.  Before a batch of documents is counted,
the runs of every full level are merged into one of the next level, and keys
that have reached the threshold move to the common run.  The batch then drops
the lines known to be common by an anti-join and adds its own run to the lowest
level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.columns import WHITE_SPACE, last_at_most, let, lower_ascii, stored

RUN_SCHEMA = "line long, n_docs long"


def line_keys(text: Column, min_chars: int = 1) -> Column:
    """Hashes of a text's line keys, by position; NULL where the key is too short.

    A key is the line without white space at its ends, A-Z lower-cased.  Two
    64-bit hash values stand for equal lines.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)

    def key(line: Column) -> Column:
        return let(
            lower_ascii(F.btrim(line, F.lit(WHITE_SPACE))),
            lambda k: F.when(F.length(k) >= min_chars, F.xxhash64(k)),
        )

    return F.transform(lines, key)


class LineRuns:
    """Levelled sorted runs of line hashes with their document counts."""

    def __init__(self, spark: SparkSession, min_docs: int = 10, runs_per_level: int = 2):
        self.spark, self.min_docs, self.runs_per_level = spark, min_docs, runs_per_level
        self.levels: list[list[DataFrame]] = [[]]
        self.common = spark.createDataFrame([], RUN_SCHEMA)

    def add(self, lines: DataFrame) -> None:
        """Count a batch: ``lines`` has one row (``line``) per document and distinct key.

        A document must come in one batch only, or its lines count again.
        """
        level = 0
        while len(self.levels[level]) >= self.runs_per_level:
            self._compact(level)
            level += 1
        fresh = lines.groupBy("line").agg(F.count("*").alias("n_docs"))
        fresh = fresh.join(self.common.select("line"), "line", "left_anti")
        self.levels[0].append(self._run(fresh))

    def _run(self, df: DataFrame) -> DataFrame:
        return stored(df.sortWithinPartitions("line"), self.spark, "line-run")

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionAll, runs).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))

    def _compact(self, level: int) -> None:
        merged = self._run(self._merged(self.levels[level]))
        self.levels[level] = []
        if level + 1 == len(self.levels):
            self.levels.append([])
        found = merged.where(F.col("n_docs") >= self.min_docs)
        self.common = self._run(self.common.unionAll(found))
        self.levels[level + 1].append(merged.where(F.col("n_docs") < self.min_docs))

    def common_lines(self) -> DataFrame:
        """Every key found in ``min_docs`` documents or more, over all batches."""
        open_runs = [run for level in self.levels for run in level]
        if not open_runs:
            return self.common.select("line")
        found = self._merged(open_runs).where(F.col("n_docs") >= self.min_docs)
        return self.common.unionAll(found).select("line").distinct()


def drop_common_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    batches: int = 4,
    output: str = "line_dedup",
) -> DataFrame:
    """Remove every line whose key is found in ``min_docs`` documents or more.

    ``key`` identifies a document.  Returns the input with ``text`` replaced
    by the lines that stay (joined by newlines) and with the column ``output``
    added or replaced, a struct of ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line, which has no key with
    ``min_chars`` of 1 or more, so it stays.  A line repeated in one document counts once.  Repeated
    documents count separately: every row is a document.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    keyed = docs.select(
        F.col(key).alias("doc"), F.array_compact(F.array_distinct(line_keys(F.col(text), min_chars))).alias("lines")
    )
    lines = stored(
        keyed.select("doc", F.pmod(F.xxhash64("doc"), F.lit(batches)).alias("batch"), F.explode("lines").alias("line")),
        spark,
        "line-keys",
    )
    runs = LineRuns(spark, min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("doc", "line"))
    shared = stored(
        lines.join(runs.common_lines(), "line").groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("lines")),
        spark,
        "common-lines",
    )
    # Work columns have names of their own, whatever else the input has.  The
    # common lines by document grow with the corpus, so they are never broadcast.
    joined = docs.join(
        shared.select(F.col("doc").alias("_line_doc"), F.col("lines").alias("_line_common")).hint("merge"),
        F.col(key).eqNullSafe(F.col("_line_doc")),
        "left",
    )
    all_lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)

    def stays(key: Column) -> Column:
        return F.coalesce(F.get("_line_common", last_at_most(F.col("_line_common"), key)) != key, F.lit(True))

    kept = F.when(F.col("_line_common").isNull(), all_lines).otherwise(
        let(line_keys(F.col(text), min_chars), lambda keys: F.filter(all_lines, lambda _, i: let(F.get(keys, i), stays)))
    )
    return (
        joined.withColumn("_line_kept", kept)
        .withColumn(
            output,
            F.struct(
                F.size(all_lines).cast("long").alias("n_lines"),
                (F.size(all_lines) - F.size("_line_kept")).cast("long").alias("n_dropped"),
            ),
        )
        .withColumn(text, F.array_join("_line_kept", "\n"))
        .drop("_line_doc", "_line_common", "_line_kept")
    )
