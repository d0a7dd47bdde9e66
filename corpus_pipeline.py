"""Prepare a corpus for language-model training, from raw documents to token ids.

STAGES lists the steps in order.  Each takes the session, the documents that
the step before it kept, and the folder of stored tables; every result is
written before the next step reads it, so a stopped run loses one step at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.byte_bpe import encode, read_ranks
from dockwise.llm.columns import stored
from dockwise.llm.decontamination import find_contamination
from dockwise.llm.line_dedup import drop_common_lines
from dockwise.llm.quality_rules import clean_lines
from dockwise.llm.simhash import group_near_duplicates
from dockwise.session import prepare


def _with_text(docs: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """``docs`` with a new text, its length where that is stored, and only ``columns``."""
    new = {"text": text}
    if "n_chars" in columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return docs.withColumns(new).select(*columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail as a whole; null and blank texts fail."""
    judged = clean_lines(docs, output="_judged").where("_judged.kept")
    return _with_text(judged, docs.columns, F.col("_judged.clean_text"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten documents or more; every document stays, even if empty."""
    return _with_text(drop_common_lines(docs, output="_lines"), docs.columns, F.col("text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, keep the document with the smallest id.

    Rows that share an id are one document and stay together.
    """
    groups = group_near_duplicates(docs, shingle=4)
    first = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark, output="_found").where("NOT _found.contaminated").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by their token ids, little-endian unsigned 32-bit integers."""
    encoded = encode(docs, read_ranks())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")).drop("text")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", remove_contaminated),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = prepare(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
