"""Removing long byte strings that occur more than once in a corpus.

A byte is removed when it lies in a string of ``length`` bytes that starts at
two places or more.  Finding those needs the suffixes of all texts in an order
that brings equal beginnings together.  Sorting every suffix at once would
take many times the corpus, so the order is built blockwise from a difference
cover:

1. Texts are packed into blocks and stored.
2. A difference cover is a set of residues such that any two positions,
   moved on by the same few bytes, both land in it.  Two equal strings
   therefore agree at a sampled position inside them.  The sampled suffixes, one
   in eleven, are looked at first: which of them occur again?
3. Only suffixes with such a sample near their beginning can repeat.  They
   are dealt to buckets by a fingerprint of their first ``length`` bytes, and each
   bucket is sorted by itself.

Order within a bucket is by fingerprint, not by letters: only equality over the
first ``length`` bytes matters here.  Each block gets back one bit for each
entry it sent, so no positions travel.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.columns import stored
from dockwise.session import run_folder

# A perfect difference set: every distance modulo 133 occurs once.
PERIOD = 133
COVER = (0, 1, 25, 30, 40, 46, 53, 96, 100, 114, 122, 131)
BLOCK_BYTES = 1 << 22
BUCKET_BYTES = 1 << 25  # text for each bucket of suffixes
ENTRIES = "bucket int, block long, entries binary, twice binary"


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2 ** 64, and their inverses."""
    base = 0x9E3779B97F4A7C15
    up, down = (np.full(size + 1, b % 2**64, np.uint64) for b in (base, pow(base, -1, 2**64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Block:
    """The texts of one block and fingerprints of their substrings."""

    def __init__(self, data: bytes, sizes: np.ndarray, digests: list[bytes], copies: dict[bytes, bool]):
        self.data, self.sizes = np.frombuffer(data, np.uint8), np.asarray(sizes, np.int64)
        self.ends = np.cumsum(self.sizes)
        n = len(self.data)
        up, self.down = _powers(1 << max(22, n.bit_length()))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:n], out=self.sums[1:])
        # Whole texts that occur again need no search; one of them stands for all.
        here, seen = Counter(digests), set()
        self.copied = np.array([here[d] > 1 or d in copies for d in digests], bool)
        stands = np.array([not (d in seen or seen.add(d)) and copies.get(d, True) for d in digests], bool)
        self.searched = np.repeat(stands, self.sizes)

    def starts(self, length: int, among: np.ndarray) -> np.ndarray:
        """The positions of ``among`` at which a searched text has ``length`` more bytes."""
        fits = self.searched.copy()
        for end, size in zip(self.ends.tolist(), self.sizes.tolist()):
            fits[max(end - length + 1, end - size) : end] = False
        return among[fits[among]]

    def fingerprints(self, at: np.ndarray, length: int) -> np.ndarray:
        value = (self.sums[at + length] - self.sums[at]) * self.down[at]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ value >> np.uint64(32)

    def samples(self, length: int) -> np.ndarray:
        """Positions in the difference cover."""
        n = len(self.data)
        among = (np.arange(0, n, PERIOD)[:, None] + np.array(COVER)).ravel()
        return self.starts(length - PERIOD + 1, among[among < n])

    def candidates(self, length: int, repeated: np.ndarray) -> np.ndarray:
        """Positions with a repeated sample among their next PERIOD positions."""
        n = len(self.data)
        marks = np.zeros(n + PERIOD + 1, np.int32)
        marks[repeated + 1] = 1
        before = np.cumsum(marks)
        return self.starts(length, np.nonzero(before[PERIOD : PERIOD + n] > before[:n])[0])


def _send(block: int, values: np.ndarray, buckets: int, short: bool) -> pd.DataFrame:
    """The distinct fingerprints of a block, sorted and cut by bucket."""
    values, counts = np.unique(values, return_counts=True)
    bits = buckets.bit_length() - 1
    cuts = np.searchsorted(values >> np.uint64(64 - bits), np.arange(buckets + 1, dtype=np.uint64)) if bits else [0, len(values)]
    # What follows the bucket's bits; half of it will do to filter samples.
    entries = (values << np.uint64(bits) >> np.uint64(32)).astype(np.uint32) if short else values
    rows = [
        (b, block, entries[i:j].tobytes(), np.packbits(counts[i:j] > 1).tobytes())
        for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:]))
        if j > i
    ]
    return pd.DataFrame(rows, columns=["bucket", "block", "entries", "twice"])


def _receive(values: np.ndarray, buckets: int, flags: dict[int, bytes]) -> np.ndarray:
    """Whether each of a block's fingerprints is repeated, from the bits that its buckets sent back."""
    distinct, inverse = np.unique(values, return_inverse=True)
    bits = buckets.bit_length() - 1
    cuts = np.searchsorted(distinct >> np.uint64(64 - bits), np.arange(buckets + 1, dtype=np.uint64)) if bits else [0, len(distinct)]
    repeated = np.zeros(len(distinct), bool)
    for bucket, packed in flags.items():
        i, j = cuts[bucket], cuts[bucket + 1]
        repeated[i:j] = np.unpackbits(np.frombuffer(packed, np.uint8), count=j - i)
    return repeated[inverse]


def _repeated_entries(sent: DataFrame, short: bool) -> DataFrame:
    """Sort each bucket and tell every block which of its entries occur again.

    A block sends an entry once, however often it has it, so a string that a
    third of all texts share adds one entry for each block.
    """

    def sort_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        kind = np.uint32 if short else np.uint64
        parts = [np.frombuffer(e, kind) for e in rows["entries"]]
        values = np.concatenate(parts)
        order = np.argsort(values, kind="stable")
        same = values[order[1:]] == values[order[:-1]]
        again = np.zeros(len(values), bool)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        found, at = [], 0
        for part, twice in zip(parts, rows["twice"]):
            local = np.unpackbits(np.frombuffer(twice, np.uint8), count=len(part)).astype(bool)
            found.append(np.packbits(again[at : at + len(part)] | local).tobytes())
            at += len(part)
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "repeated": found})

    return sent.groupBy("bucket").applyInPandas(sort_bucket, "block long, bucket int, repeated binary")


def _by_block(flags: DataFrame, name: str) -> DataFrame:
    return flags.groupBy("block").agg(F.collect_list(F.struct("bucket", "repeated")).alias(name))


def _pairs(cell: object) -> dict:
    """A collected list of two-field structs as a dictionary."""
    return {} if cell is None else {x[0]: x[1] for x in (tuple(r.values()) if isinstance(r, dict) else r for r in cell)}


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts anywhere else too.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining UTF-8 bytes, which may break a character).
    Strings never cross texts, may overlap, and are judged on the input, so
    all copies go, the first included.  Null and empty texts have no bytes;
    rows that share a key each get a row.  ``length`` must be over PERIOD.

    Equality is by 64-bit fingerprints.  Blocks are kept in the shared work folder.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be over {PERIOD}")
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(keys: list, texts: list[bytes]) -> pd.DataFrame:
            digests = [hashlib.blake2b(t, digest_size=16).digest() for t in texts]
            return pd.DataFrame(
                {"keys": [keys], "sizes": [[len(t) for t in texts]], "digests": [digests], "data": [b"".join(texts)]}
            )

        keys, texts, size = [], [], 0
        for batch in batches:
            for k, t in zip(batch["k"], batch["t"]):
                keys.append(k)
                texts.append((t or "").encode("utf-8", "surrogatepass"))
                size += len(texts[-1])
                if size >= BLOCK_BYTES or len(texts) >= BLOCK_BYTES >> 6:
                    yield block(keys, texts)
                    keys, texts, size = [], [], 0
        if keys:
            yield block(keys, texts)

    packed = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInPandas(
        pack, f"keys array<{kind}>, sizes array<long>, digests array<binary>, data binary"
    )
    # Bucketed by block, so that what is learnt about a block joins it without moving its text.
    name = f"text_blocks_{uuid.uuid4().hex}"
    (
        packed.withColumn("block", F.monotonically_increasing_id())
        .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
        .sortBy("block")
        .option("path", run_folder(spark, "text-blocks"))
        .option("compression", "zstd")
        .saveAsTable(name)
    )
    blocks = spark.table(name)
    total = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = 1 << max(5, (total // BUCKET_BYTES).bit_length())

    # Whole texts found in several blocks: the first block's copy stands for all.
    digests = blocks.select("block", F.explode(F.array_distinct("digests")).alias("digest"))
    copied = digests.groupBy("digest").agg(F.min("block").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(
        digests.join(copied, "digest")
        .groupBy("block")
        .agg(F.collect_list(F.struct("digest", (F.col("block") == F.col("first")).alias("stands"))).alias("copies")),
        spark,
        "copied-texts",
    )
    known = blocks.join(copies, "block", "left")

    def opened(row) -> Block:
        return Block(row.data, row.sizes, list(row.digests), _pairs(row.copies))

    def repeated_samples(row, block: Block) -> np.ndarray:
        at = block.samples(length)
        return at[_receive(block.fingerprints(at, length - PERIOD + 1), buckets, _pairs(row.samples))]

    def send_samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = opened(row)
                values = block.fingerprints(block.samples(length), length - PERIOD + 1)
                yield _send(row.block, values, buckets, short=True)

    def send_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = opened(row)
                at = block.candidates(length, repeated_samples(row, block))
                yield _send(row.block, block.fingerprints(at, length), buckets, short=False)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = opened(row)
                at = block.candidates(length, repeated_samples(row, block))
                starts = at[_receive(block.fingerprints(at, length), buckets, _pairs(row.suffixes))]
                edge = np.zeros(len(block.data) + 1, np.int32)
                edge[starts] += 1
                edge[starts + length] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                gone |= np.repeat(block.copied & (block.sizes >= length), block.sizes)
                rows = []
                for k, end, size in zip(row.keys, block.ends.tolist(), block.sizes.tolist()):
                    out = gone[end - size : end]
                    spans = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum())
                    rows.append((k, size, int(out.sum()), spans, block.data[end - size : end][~out].tobytes()))
                yield pd.DataFrame(rows, columns=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    samples = stored(_repeated_entries(known.mapInPandas(send_samples, ENTRIES), short=True), spark, "samples")
    known = known.join(_by_block(samples, "samples"), "block", "left")
    suffixes = stored(_repeated_entries(known.mapInPandas(send_suffixes, ENTRIES), short=False), spark, "suffixes")
    known = known.join(_by_block(suffixes, "suffixes"), "block", "left")
    return known.mapInPandas(cut, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
