"""Finding benchmark passages in documents by multi-pattern search.

The patterns are all windows of consecutive words of the benchmark items.
Texts are searched in the manner of Wu and Manber: a table tells for every
block of bytes how far the nearest place that could end a match lies ahead, so most
positions are never looked at; where the distance is zero, the block's hash
selects a few patterns, and comparing them with the text decides.

A task advances many searchers at once, one for every stretch of its text,
with array operations instead of a loop over characters.

Windows are kept as positions in the benchmark's text, so the tables take about
ten times its size; each Python worker builds them once.  A benchmark too large
for that is searched in parts, and the words hit by each part are united.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.columns import stored

# Digits, letters (A-Z as a-z) and everything beyond ASCII make words; all else separates them.
WORD_BYTES = bytes(
    b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)
CHUNK = 1 << 23  # bytes of text searched at a time
HASH_BITS = 31
PART_BYTES = 32 << 20  # of benchmark text searched at a time


def normalise(text: str | None) -> bytes:
    """A text's words with one space before, between and behind them."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    return b" " + b" ".join(words) + b" " if words else b" "


def block_hashes(data: np.ndarray, block: int) -> np.ndarray:
    """The hash of the ``block`` bytes that start at every position."""
    size = len(data) - block + 1
    out = np.empty(max(size, 0), np.int32)
    for begin in range(0, size, 1 << 20):  # in steps, since whole arrays of 64-bit values would be large
        end = min(begin + (1 << 20), size)
        value = np.zeros(end - begin, np.uint64)
        for column in range(block):
            value = value << np.uint64(8) | data[begin + column : end + column].astype(np.uint64)
        out[begin:end] = _mixed(value)
    return out


def _mixed(value: np.ndarray) -> np.ndarray:
    return (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.int32)


class PatternSearch:
    """Shift and bucket tables for patterns of similar length, given as places in ``source``."""

    def __init__(self, source: bytes, hashes: np.ndarray, block: int, begins: np.ndarray, ends: np.ndarray):
        self.source, self.block, self.begins, self.ends = source, block, begins, ends
        self.shortest = int((ends - begins).min())
        self.farthest = self.shortest - block + 1
        bits = min(24, max(12, (4 * int((ends - begins).sum())).bit_length()))
        self.drop = HASH_BITS - bits
        self.shift = np.full(1 << bits, self.farthest, np.uint16 if self.farthest < 1 << 16 else np.int64)
        for ahead in range(self.farthest - 1, -1, -1):  # nearer places overwrite farther ones
            self.shift[hashes[begins + (self.farthest - 1 - ahead)] >> self.drop] = ahead
        # Patterns by the hashes of their first block and of the one that ends their common length.
        both = self._both(hashes[begins + (self.farthest - 1)], hashes[begins])
        self.order = np.argsort(both, kind="stable").astype(np.int32)
        self.bucket = both[self.order]

    @staticmethod
    def _both(last: np.ndarray, first: np.ndarray) -> np.ndarray:
        return last.astype(np.int64) << HASH_BITS | first

    def _hash_before(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The hash of the block that ends before each place."""
        value = np.zeros(len(at), np.uint64)
        for back in range(self.block, 0, -1):
            value = value << np.uint64(8) | data[at - back].astype(np.uint64)
        return _mixed(value)

    def find(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Every occurrence, as its position and the pattern's number."""
        data = np.frombuffer(text, np.uint8)
        stretch = max(4 * self.farthest, 64)
        # ``at`` is where the next possible match has its common length end.
        at = np.arange(self.shortest, len(data) + 1, stretch)
        until = np.minimum(at + stretch, len(data) + 1)
        while len(at):
            hashes = self._hash_before(data, at)
            shift = self.shift[hashes >> self.drop].astype(np.int64)
            hit = np.nonzero(shift == 0)[0]
            both = self._both(hashes[hit], self._hash_before(data, at[hit] - self.farthest + 1))
            low = np.searchsorted(self.bucket, both, "left")
            some = np.nonzero(self.bucket[np.minimum(low, len(self.bucket) - 1)] == both)[0]
            low, high = low[some], np.searchsorted(self.bucket, both[some], "right")
            for end, a, b in zip(at[hit[some]].tolist(), low.tolist(), high.tolist()):
                start = end - self.shortest
                for number in self.order[a:b].tolist():
                    if text.startswith(self.source[self.begins[number] : self.ends[number]], start):
                        yield start, number
            at = at + np.maximum(shift, 1)
            going = at < until
            at, until = at[going], until[going]


class Benchmark:
    """All windows of the benchmark items, grouped by length, with their items.

    Only the items travel to a worker; it builds the tables when first used.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.items = [(name, text) for name, text in items if len(text) > 1]
        self.window = window

    @cached_property
    def source(self) -> bytes:
        return b"\n".join(text for _, text in self.items)

    def _windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where every run of ``window`` words begins and ends, and its item; a shorter item is one run."""
        spaces = np.nonzero(np.frombuffer(self.source, np.uint8) == 32)[0].astype(np.int32)
        sizes = np.fromiter((text.count(b" ") for _, text in self.items), np.int64, len(self.items))
        item = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        last = np.cumsum(sizes) - 1
        after = last[item] - np.arange(len(spaces))  # words from here to the end of the item
        whole = (after >= self.window) | (after == sizes[item] - 1)
        begin = np.nonzero(whole)[0]
        end = begin + np.minimum(self.window, after[begin])
        return spaces[begin], spaces[end] + 1, item[begin]

    @cached_property
    def searches(self) -> list[tuple[PatternSearch, np.ndarray, np.ndarray]]:
        """A search for each doubling of length, since short patterns would
        shorten every jump, with the items of its patterns: those of pattern
        ``i`` are at ``first[i]`` to ``first[i + 1]``."""
        begins, ends, items = self._windows()
        view, data = memoryview(self.source), np.frombuffer(self.source, np.uint8)
        # Equal windows, by a 64-bit hash, are one pattern.
        names = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(begins, ends)), np.uint64, len(begins))
        order = np.argsort(names, kind="stable")
        names, begins, ends, items = names[order], begins[order], ends[order], items[order]
        doubling = np.frexp(ends - begins)[1]
        hashes: dict[int, np.ndarray] = {}
        found = []
        for size in np.unique(doubling):
            these = np.nonzero(doubling == size)[0]
            fresh = np.nonzero(np.diff(names[these], prepend=~names[these[:1]]))[0]
            of = these[fresh]
            block = min(8, int((ends[of] - begins[of]).min()))
            if block not in hashes:
                hashes[block] = block_hashes(data, block)
            search = PatternSearch(self.source, hashes[block], block, begins[of], ends[of])
            found.append((search, np.append(fresh, len(these)), items[these]))
        return found

    def judge(self, texts: list[bytes], earlier: list[tuple[bytes | None, list[str]]]) -> Iterator[tuple[int, int, list[str], bytes | None]]:
        """Words, words inside an occurrence, and items found, of each normalised text.

        ``earlier`` has the words hit and items found by other parts of the
        benchmark, which are included; the words hit are returned as bits.
        """
        # A newline never occurs in a normalised text, so no match crosses it.
        joined = b"\n".join(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.cumsum(lengths + 1) - lengths - 1
        edge = np.zeros(len(joined) + 2, np.int32)
        items: dict[int, set[int]] = {}
        for search, first, owners in self.searches:
            for start, number in search.find(joined):
                edge[start + 1] += 1
                edge[start + int(search.ends[number] - search.begins[number])] -= 1
                doc = int(np.searchsorted(begins, start, "right")) - 1
                items.setdefault(doc, set()).update(owners[first[number] : first[number + 1]].tolist())
        covered = np.cumsum(edge)[: len(joined)] > 0 if items else None
        for doc, (begin, text, (bits, names)) in enumerate(zip(begins.tolist(), texts, earlier)):
            n_words = text.count(b" ") - 1
            if doc in items:
                word_starts = np.nonzero(np.frombuffer(text, np.uint8) == 32)[0][:-1] + 1
                hit = np.packbits(covered[begin + word_starts])
                bits = (hit if bits is None else hit | np.frombuffer(bits, np.uint8)).tobytes()
                names = {*names, *(self.items[i][0] for i in items[doc])}
            n_hit = int.from_bytes(bits).bit_count() if bits else 0
            yield n_words, n_hit, sorted(names), bits


FOUND = "n_words long, n_hit long, items array<string>, hit_words binary"


def _search(docs: DataFrame, items: list[tuple[str, bytes]], text: str, window: int, output: str) -> DataFrame:
    """Add what one part of the benchmark hits to the struct column ``output``."""
    shared = docs.sparkSession.sparkContext.broadcast(Benchmark(items, window))

    @F.pandas_udf(FOUND)
    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, chunk, earlier, size = [], [], [], 0
            for body, bits, names in zip(*batch):
                chunk.append(normalise(body))
                earlier.append((bits, [] if names is None else list(names)))
                size += len(chunk[-1])
                if size >= CHUNK:
                    rows += shared.value.judge(chunk, earlier)
                    chunk, earlier, size = [], [], 0
            rows += shared.value.judge(chunk, earlier) if chunk else []
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "hit_words"])

    return docs.withColumn(output, judge(F.col(text), F.col(output)["hit_words"], F.col(output)["items"]))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    one_in: int = 20,
    output: str = "contamination",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add or replace the column ``output``: a struct of ``n_words``, ``n_hit`` (words inside
    any benchmark window), ``items`` (their ids as sorted strings) and
    ``contaminated`` (some words are hit, and at least one in ``one_in``).

    The benchmark is broadcast in parts of about ``part_bytes`` of text, one
    after the other; between parts the documents are written with what was
    found so far.  An item is never split.  An item with fewer words than
    ``window`` is one window; null and wordless items match nothing, null and
    wordless texts are never contaminated.  Repeated items are all reported.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("name"), F.col(item_text).alias("body")).distinct()
    size = items.select(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]
    parts = max(1, -(-size // part_bytes))
    found = docs.withColumn(output, F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>"))
    for part in range(parts):
        if part:
            found = stored(found, docs.sparkSession, "searched")
        mine = items.where(F.pmod(F.xxhash64("name", "body"), F.lit(parts)) == part)
        found = _search(found, [(name, normalise(body)) for name, body in mine.collect()], text, window, output)
    c = F.col(output)
    contaminated = (c["n_hit"] > 0) & (c["n_hit"] * one_in >= c["n_words"])
    return found.withColumn(output, c.dropFields("hit_words").withField("contaminated", contaminated))
