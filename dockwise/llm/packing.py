"""Packing token ids into training windows of one length.

Documents are placed one by one, as they come.  The packer counts the open
windows of every fill level and puts a document where the sum of the squared
counts grows least, which keeps many different gaps on offer.  Only documents
longer than a window are cut, and a few when open windows are joined.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern of the rank files without its look-ahead, ``\s+(?!\S)``:
# texts are cut first where that would end a match inside white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
SPACES = re.compile(r"\s\s").search
# Between the last two of several white space characters before anything else.
LAST_SPACE = re.compile(r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")
END_OF_DOCUMENT = 0
# Sequences are numbered within their task, below this many.
TASK_SEQUENCES = 1 << 40
OUTPUT_ROWS = 4096  # pieces sent back at a time


class Piece(NamedTuple):
    """Token ids of one document: ``start`` ids come before them, the whole document has ``total``."""

    key: object
    start: int
    ids: np.ndarray
    total: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def take(pieces: list[Piece], size: int) -> list[Piece]:
    """Take ``size`` ids from the end of a list of pieces, cutting the last one if need be."""
    taken = []
    while size:
        piece = pieces.pop()
        if len(piece.ids) > size:
            piece, rest = piece.cut(size)
            pieces.append(rest)
        taken.append(piece)
        size -= len(piece.ids)
    return taken


class Packer:
    """Sum-of-squares packing with a bounded number of open windows.

    Finished windows are in ``full``, lists of pieces; the caller empties it.
    """

    def __init__(self, window: int = 1024, most_open: int = 4096):
        self.window, self.most_open, self.n_open = window, most_open, 0
        self.counts = np.zeros(window + 1, dtype="i8")  # open windows by fill level; 0 and full stay 0
        self.levels: list[list[list[Piece]]] = [[] for _ in range(window)]
        self.full: list[list[Piece]] = []

    def add(self, document: Piece) -> None:
        while len(document.ids) > self.window:
            whole, document = document.cut(self.window)
            self.full.append([whole])
        size = len(document.ids)
        level = self._best_level(size)
        pieces = []
        if level:
            pieces = self.levels[level].pop()
            self.counts[level] -= 1
            self.n_open -= 1
        self._put([*pieces, document], level + size)
        if self.n_open > self.most_open:
            self._join()

    def _best_level(self, size: int) -> int:
        """The fill level, 0 for a new window, at which ``size`` ids add least to the sum of squared counts."""
        now, then = self.counts[: self.window - size + 1], self.counts[size:]
        # Level h loses a window and h + size gains one; new and full windows don't count.
        growth = 2 * (then - now) + 2
        growth[0] -= 1
        growth[-1] -= 1
        growth[1:][now[1:] == 0] = np.iinfo("i8").max
        return len(growth) - 1 - int(growth[::-1].argmin())  # of equals, the fullest

    def _put(self, pieces: list[Piece], level: int) -> None:
        if level == self.window:
            self.full.append(pieces)
        elif level:
            self.levels[level].append(pieces)
            self.counts[level] += 1
            self.n_open += 1

    def _join(self) -> int:
        """Turn open windows into full ones, cutting at most one document for each; returns the level of the one left."""
        spare = [piece for group in self.levels for pieces in group for piece in pieces]
        left = sum(len(piece.ids) for piece in spare)
        self.levels, self.n_open = [[] for _ in range(self.window)], 0
        self.counts[:] = 0
        while left >= self.window:
            self.full.append(take(spare, self.window))
            left -= self.window
        self._put(spare[::-1], left)
        return left

    def close(self) -> None:
        """Finish all windows.  The last ids go into windows whose lengths are powers of two."""
        left = self._join()
        if left:
            rest = self.levels[left].pop()[::-1]
            self.counts[left], self.n_open = 0, 0
            while left:
                size = 1 << left.bit_length() - 1
                self.full.append(take(rest, size))
                left -= size


@lru_cache(maxsize=2)
def _encoding(lines: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in lines.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text and the id that ends it; the names of special tokens are ordinary text."""
    parts = LAST_SPACE.split(text) if SPACES(text) else [text]
    ids = [encoding.encode_to_numpy(part, disallowed_special=()) for part in parts]
    return np.concatenate([*ids, [END_OF_DOCUMENT]]).astype("<u4")


def pack_documents(
    docs: DataFrame, ranks: bytes, window: int = 1024, key: str = "doc_id", text: str = "text", most_open: int = 4096
) -> DataFrame:
    """Encode documents and pack them into sequences of at most ``window`` ids.

    ``ranks`` holds the lines of a rank file; a vocabulary has a fixed size, so
    it is broadcast.  Every document is followed by the id 0.  Returns a row per
    piece of a document: ``doc_id``, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (the document's number of ids), ``sequence_id`` and
    ``offset`` (ids of the sequence before the piece).  A sequence has
    ``window`` ids or, for the last ids of a task, a power of two.

    Every task packs the documents it reads and holds at most ``most_open``
    open windows and one batch of texts, so nothing is shuffled.  A lost task
    is packed again from the same rows; store the input first if they could
    come in another order.  A null or empty text is a document of one id.
    Repeated rows are packed separately.  Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key_type = docs.schema[key].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", key_type),
            *(T.StructField(name, T.LongType()) for name in ("start", "length")),
            T.StructField("ids", T.BinaryType()),
            *(T.StructField(name, T.LongType()) for name in ("doc_tokens", "sequence_id", "offset")),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = _encoding(shared.value), Packer(window, most_open)
        sequence = TaskContext.get().partitionId() * TASK_SEQUENCES
        keys = None

        def finished() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in packer.full:
                offset = 0
                for key, start, ids, total in pieces:
                    rows.append((key, start, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            packer.full.clear()
            types = [keys, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema.names)

        for batch in batches:
            keys = batch.schema.types[0]
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(encoding, body.as_py() or "")
                packer.add(Piece(name, 0, ids, len(ids)))
                if len(packer.full) >= OUTPUT_ROWS:
                    yield finished()
        packer.close()
        if packer.full:
            yield finished()

    return docs.select(F.col(key), F.col(text)).mapInArrow(pack, schema)
