"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each of 64 positions, set when over half of the
text's shingle hashes have it.  Documents are linked when their fingerprints
differ in a few bits.  Fuzzy keys from the binary Golay code find those pairs
by equality joins: a 23-bit word lies near few codewords, and two words that
differ in at most two bits share one within distance four.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.columns import stored
from dockwise.operators.components import connected_components

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MAX_BITS = 4


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased; words are what white space separates.  Repeated
    shingles count each time.  A text with fewer words than a shingle is one
    shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(first, last)), np.uint64, len(last))
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of 23-bit words by byte, and for each remainder the (up to
    six) error patterns of weight four or less that leave it."""
    generator = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
    bit = [1 << i for i in range(11)]
    for _ in range(11, 24):
        shifted = bit[-1] << 1
        bit.append(shifted ^ generator if shifted >> 11 else shifted)
    remainders = np.zeros((3, 256), np.int64)
    for byte in range(3):
        for value in range(256):
            for i in range(8):
                if value >> i & 1:
                    remainders[byte, value] ^= bit[8 * byte + i]
    errors: list[list[int]] = [[] for _ in range(2048)]
    patterns = [(0, 0, 0)]
    for _ in range(5):
        for pattern, left, _next in patterns:
            errors[left].append(pattern)
        patterns = [(p | 1 << i, s ^ bit[i], i + 1) for p, s, first in patterns for i in range(first, 23)]
    table = np.full((2048, 6), -1, np.int64)
    for left, found in enumerate(errors):
        table[left, : len(found)] = found
    return remainders, table


def near_codewords(word: np.ndarray) -> np.ndarray:
    """Numbers of the codewords within distance four of 23-bit words: one or
    six for each, padded with -1."""
    remainders, errors = _golay()
    left = remainders[0, word & 255] ^ remainders[1, word >> 8 & 255] ^ remainders[2, word >> 16]
    found = errors[left]
    return np.where(found < 0, -1, (word[:, None] ^ found) >> 11)


def _parts(fingerprints: np.ndarray) -> list[np.ndarray]:
    f = fingerprints.astype(np.uint64)
    return [(f >> np.uint64(s) & np.uint64((1 << n) - 1)).astype(np.int64) for s, n in ((0, 22), (22, 21), (43, 21))]


# Ordered pairs of the three parts: one without errors, one with two at most.
CLEAN_AND_NEAR = [(x, y) for x in range(3) for y in range(3) if x != y]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that fingerprints within four bits share one.

    The bits are cut into three parts.  If four errors leave a part clean,
    one of the other two has two at most: the clean part and a codeword near
    the other are a key.  If no part is clean, each has two at most; the last
    is cut in three sevens, of which one is clean: a codeword near each of
    the first two and these seven bits are a key.

    Returns the row numbers and the keys.
    """
    parts = _parts(fingerprints)
    near = [near_codewords(p) for p in parts]
    rows, keys = [], []

    def put(slot: int, key: np.ndarray, valid: np.ndarray) -> None:
        at = np.nonzero(valid)
        rows.append(at[0])
        keys.append(slot << 40 | key[at])

    for slot, (x, y) in enumerate(CLEAN_AND_NEAR):
        put(slot, parts[x][:, None] << 12 | near[y], near[y] >= 0)
    both = (near[0][:, :, None] << 12 | near[1][:, None, :]).reshape(len(fingerprints), 36)
    valid = ((near[0] >= 0)[:, :, None] & (near[1] >= 0)[:, None, :]).reshape(len(fingerprints), 36)
    for seven in range(3):
        put(6 + seven, both << 7 | (parts[2] >> 7 * seven & 127)[:, None], valid)
    return np.concatenate(rows), np.concatenate(keys)


def _first_shared_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The one key under which a pair of linked fingerprints is reported."""
    pa, pb = _parts(a), _parts(b)
    errors = [np.bitwise_count(x ^ y) for x, y in zip(pa, pb)]

    def shared(part: int) -> np.ndarray:
        x, y = near_codewords(pa[part]), near_codewords(pb[part])
        same = (x[:, :, None] == y[:, None, :]) & (x >= 0)[:, :, None]
        return np.where(same.any(axis=2), x, 1 << 12).min(axis=1)

    words = [shared(part) for part in range(3)]
    key = np.full(len(a), -1, np.int64)
    for slot, (x, y) in enumerate(CLEAN_AND_NEAR):
        key = np.where((key < 0) & (errors[x] == 0) & (errors[y] <= 2), slot << 40 | pa[x] << 12 | words[y], key)
    for seven in range(3):
        bits = pa[2] >> 7 * seven & 127
        clean = bits == pb[2] >> 7 * seven & 127
        key = np.where((key < 0) & clean, (6 + seven) << 40 | words[0] << 19 | words[1] << 7 | bits, key)
    return key


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for start in range(0, len(fingerprints), 4096):
            part = fingerprints[start : start + 4096]
            rows, keys = fuzzy_keys(part)
            yield pd.DataFrame({"key": keys, "fingerprint": part[rows]})


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the fingerprints of each key; rows come sorted by key."""
    key, value = np.empty(0, np.int64), np.empty(0, np.int64)

    def links(key: np.ndarray, value: np.ndarray) -> Iterator[pd.DataFrame]:
        at, apart = np.arange(len(key)), 1
        while True:
            at = at[at + apart < len(key)]
            at = at[key[at] == key[at + apart]]
            if not len(at):
                return
            a, b = value[at], value[at + apart]
            close = np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS
            a, b, under = a[close], b[close], key[at[close]]
            once = _first_shared_key(a, b) == under if len(a) else np.empty(0, bool)
            if once.any():
                yield pd.DataFrame({"a": a[once], "b": b[once]})
            apart += 1

    for batch in batches:
        key = np.concatenate([key, batch["key"].to_numpy()])
        value = np.concatenate([value, batch["fingerprint"].to_numpy()])
        done = np.searchsorted(key, key[-1]) if len(key) else 0  # the last key may go on
        yield from links(key[:done], value[:done])
        key, value = key[done:], value[done:]
    yield from links(key, value)


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """All pairs of different fingerprints within four bits, each once.

    ``fingerprints`` has one bigint column ``fingerprint``; repeats are
    dropped first, so copies cost nothing.  Returns ``a`` and ``b``.
    """
    keyed = fingerprints.distinct().mapInPandas(_keyed, "key long, fingerprint long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(_linked, "a long, b long")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """The fingerprint and group of every document.

    Returns ``key``, ``fingerprint`` (bigint, the 64 bits as a signed number)
    and ``component_id``: the smallest key among the documents reachable over
    links of four bits or fewer.  Null, empty and blank texts have fingerprint
    zero and are linked like any other.  Rows that share a key each get a row.
    """
    spark = docs.sparkSession

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        bits = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(bits.view(np.int64))

    marked = stored(docs.select(key, hashed(F.col(text)).alias("fingerprint")), spark, "fingerprints")
    groups = connected_components(link_fingerprints(marked.select("fingerprint")))
    # Copies share a fingerprint: reduce to one row for each before joining.
    firsts = marked.groupBy("fingerprint").agg(F.min(key).alias("_first"))
    rooted = firsts.join(groups, firsts["fingerprint"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "_first"
    )
    rooted = stored(rooted, spark, "fingerprint-groups")
    smallest = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")
