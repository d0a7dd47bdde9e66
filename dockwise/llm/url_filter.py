"""Allowing and blocking web pages by their URL.

Fixed host and path rules decide first.  The other pages are judged by rules
mined from labelled ones: FP-growth finds combinations of URL tokens that go
with bad pages, pruning by support and confidence leaves the useful rules, and
an inverted index from a rule's rarest token finds the rules that a URL meets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm.columns import let, lower_ascii

BAD = "label:bad"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://(.*)$", 1)
    host = lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0))
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """What mining sees of a URL: at most seven tokens, so at most 127 combinations."""
    host, path = url_parts(url)
    labels = F.split(host, "\\.")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), "\\?([^=&#]+)", 1)

    def token(kind: str, value: Column) -> Column:
        return F.when(F.length(value) > 0, F.concat(F.lit(f"{kind}:"), value))

    return F.array_compact(
        F.array(
            token("host", host),
            token("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), ".")),
            token("top", F.element_at(labels, -1)),
            token("site", F.element_at(labels, 1)),
            token("section", F.regexp_extract(path, "^/([^/0-9]+)/", 1)),
            token("type", F.regexp_extract(path, "\\.([A-Za-z]{1,5})$", 1)),
            token("query", query),
        )
    )


def mine_rules(
    pages: DataFrame, bad: DataFrame, min_support: float = 0.005, min_confidence: float = 0.7, min_pages: int = 20
) -> DataFrame:
    """Token combinations that go with bad pages.

    ``pages`` has ``page_id`` and ``url``; ``bad`` has ``page_id`` and a boolean ``bad``; rows with
    a null in either are left out.  Returns ``tokens``, ``confidence``,
    ``support`` and ``rarest``, the token under which the rule is indexed.
    A combination must be in ``min_support`` of the labelled pages together
    with the bad label, and in ``min_pages`` of them, so that a few pages are no
    evidence.  This bounds the rules to 127 / ``min_support``.  A rule is
    dropped when a part of it is as reliable.
    """
    labels = bad.where("bad IS NOT NULL").select("page_id", "bad")
    labelled = pages.select("page_id", "url").join(labels, "page_id").select(
        F.concat(url_tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items")
    )
    empty = "tokens array<string>, confidence double, support double, rarest string"
    n_labelled = labelled.count()
    if n_labelled < min_pages:
        return pages.sparkSession.createDataFrame([], empty)
    support = max(min_support, min_pages / n_labelled)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(labelled)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support"
    )
    parts = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"))
    # Within the bound above, comparing rules with each other through a shared token is cheap.
    shorter = (
        rules.select("tokens", "confidence", F.explode("tokens").alias("token"))
        .join(parts.withColumn("token", F.element_at("part", 1)), "token")
        .where(
            (F.size("part") < F.size("tokens"))
            & (F.size(F.array_except("part", "tokens")) == 0)
            & (F.col("part_confidence") >= F.col("confidence"))
        )
        .select("tokens")
    )
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (
        rules.join(shorter, "tokens", "left_anti")
        .select("tokens", "confidence", "support", F.explode("tokens").alias("token"))
        .join(counts, "token")
        .groupBy("tokens", "confidence", "support")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("rarest"))
    )
    return rarest


def judge_urls(
    pages: DataFrame,
    bad: DataFrame,
    fixed: list[tuple[str, str, str]],
    min_support: float = 0.005,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Give every page a verdict by its URL.

    ``fixed`` lists (host, path, verdict).  A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest fitting rule decides.
    Pages without one are blocked when a mined rule fits, and allowed otherwise.

    ``page_id`` must be unique; a page without one meets no mined rule.  Returns the input with ``host``, ``path``,
    ``rule`` (the fixed rule, host and path joined, or null), ``verdict`` and ``confidence`` (of the
    best mined rule, or null); existing columns of those names are replaced.
    A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Without labels nothing is mined.
    """
    host, path = url_parts(F.col("url"))
    rule = verdict = F.lit(None).cast("string")
    for at, start, says in sorted(fixed, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == at) | F.endswith("host", F.lit(f".{at}"))) & F.startswith("path", F.lit(start))
        rule = F.when(fits, F.lit(at + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    # At most 127 / min_support short rows, so every task can hold the index.
    mined = F.broadcast(mine_rules(pages, bad, min_support, min_confidence).withColumnRenamed("confidence", "sure"))
    met = (
        pages.select("page_id", url_tokens(F.col("url")).alias("has"))
        .select("page_id", "has", F.explode("has").alias("rarest"))
        .join(mined, "rarest")
        .where(F.size(F.array_except("tokens", "has")) == 0)
        .groupBy("page_id")
        .agg(F.max("sure").alias("confidence"))
    )
    return (
        pages.drop("confidence")
        .join(met, "page_id", "left")
        .withColumns({"host": host, "path": path})
        .withColumns({"rule": rule, "verdict": F.coalesce(verdict, F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))})
    )
