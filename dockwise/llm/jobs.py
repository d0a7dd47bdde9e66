"""The operators applied to stored tables.

Each job takes ``(spark, source_dir)``, runs one operator over a whole table
with its production settings, and returns one row per record with counts and
SHA-256 digests, so that large outputs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.byte_bpe import encode_and_decode, read_ranks
from dockwise.llm.chat_format import loss_text, read_turns, training_windows
from dockwise.llm.decontamination import find_contamination
from dockwise.llm.filter_audit import audit_orders, failure_counts
from dockwise.llm.line_dedup import drop_common_lines
from dockwise.llm.packing import pack_documents
from dockwise.llm.private_data import find_private_data
from dockwise.llm.quality_rules import clean_lines
from dockwise.llm.secret_scan import find_secrets
from dockwise.llm.simhash import group_near_duplicates
from dockwise.llm.spans import count_kind, spans_text
from dockwise.llm.substring_dedup import remove_repeats
from dockwise.llm.url_filter import judge_urls, url_parts
from dockwise.session import prepare


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{source_dir}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = clean_lines(table(spark, source_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*").drop("clean_text")


def dedup_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines found in ten documents or more."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs, min_docs=10, min_chars=1).select(
        "doc_id", "line_dedup.*", _digest(F.col("text")).alias("kept_sha256")
    )


def scan_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data spans of every document."""
    found = find_private_data(table(spark, source_dir, "documents").select("doc_id", "text"))
    spans = F.col("private_data")
    firm = F.filter(spans, lambda s: s["kind"] != "contact")
    return found.select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone", "contact")),
        _digest(spans_text(firm)).alias("base_sha256"),
        spans_text(spans).alias("spans"),
    )


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credential spans of every document."""
    found = find_secrets(table(spark, source_dir, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    by_form = F.filter(spans, lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex", "entropy")),
        _digest(spans_text(by_form)).alias("base_sha256"),
        spans_text(spans).alias("spans"),
    )


def format_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe them as read back from the windows."""
    windows = training_windows(conversations)
    read = windows.select(
        "conv_id",
        "window",
        F.slice(read_turns(F.col("formatted")), F.col("n_context") + 1, F.lit(2**31 - 1)).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss")).alias("loss"),
        F.length("formatted").cast("long").alias("chars"),
    ).select(
        "conv_id",
        "window",
        F.size("turns").alias("n"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("text"),
        "loss",
        "chars",
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("window", "text", "loss"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    loss = F.array_join("parts.loss", "")
    return whole.select(
        "conv_id",
        "n_turns",
        _digest(F.array_join("parts.text", "")).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        _digest(loss).alias("loss_sha256"),
        "formatted_chars",
    )


# Pages of these hosts and paths are settled before any mined rule.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def shown_document(url: Column) -> Column:
    """The id of the document that a page shows, the number at the end of its URL's path; null without one."""
    return F.regexp_extract(url_parts(url)[1], "/([0-9]+)(/|\\.[A-Za-z]+)?$", 1).try_cast("long")


def filter_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """A verdict for every page by its URL; pages that show a document labelled as low quality or toxic train the rules."""
    pages = table(spark, source_dir, "pages").select("page_id", "url")
    labels = table(spark, source_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    bad = pages.select("page_id", shown_document(F.col("url")).alias("doc_id")).join(labels, "doc_id").select("page_id", "bad")
    return judge_urls(pages, bad, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "confidence")


def group_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of four-word shingles."""
    groups = group_near_duplicates(table(spark, source_dir, "documents").select("doc_id", "text"), shingle=4)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with the vocabulary in TOKENIZER_DIR, and decode it again."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, read_ranks()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def decontaminate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is benchmark text, in windows of 13 words."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def dedup_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur more than once."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def audit_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five document filters remove by language, in each of their 120 orders."""
    docs, labels = (table(spark, source_dir, name) for name in ("documents", "labels"))
    return audit_orders(failure_counts(docs, labels, part="lang"), "ABCDE")


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, read_ranks(), window=1024).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
