"""Byte-level BPE encoding by dynamic programming over prefixes.

The encoding of every prefix of a piece of text ends in exactly one token, and
that token is the only one that both ends there and may follow the encoding of
the shorter prefix it leaves.  An encoder that stores this last token for
every prefix can append bytes without looking back further than the longest
token, and after an edit it recomputes only until the stored tokens agree
again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_INSIDE = re.compile(r"\s (?!\S)| \Z").search
# What a Python worker remembers is bounded: encoded pieces in each of two
# generations, pairs of tokens that may or may not stand side by side, and steps
# from one beginning of a token to the next.
REMEMBERED = 150_000
PAIRS_REMEMBERED = 300_000
STEPS_REMEMBERED = 100_000
# Characters of text that are split into pieces at a time.
CHUNK = 1 << 21


class Vocabulary:
    """Token ranks, and the rule for which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self.fits: dict[int, bool] = {}
        self.steps: dict[int, tuple[int, tuple[tuple[int, int], ...]]] = {}

    @cached_property
    def ids(self) -> dict[int, bytes]:
        """Every token as a little-endian 32-bit integer."""
        return {token: token.to_bytes(4, "little") for token in self.tokens}

    @cached_property
    def _beginnings(self) -> tuple[dict[bytes, int], list[bytes]]:
        """Every beginning of a token with its number, the empty one first, and the other way round."""
        found = list(dict.fromkeys(token[:i] for token in (b"", *self.ranks) for i in range(len(token) + 1)))
        return {beginning: i for i, beginning in enumerate(found)}, found

    def step(self, state: int, byte: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        """Read one more byte.

        A state stands for the longest end of the bytes read that begins a
        token (its number times 256).  Returns the next state and every token
        that ends with this byte, the longest first, with its length.
        """
        numbers, beginnings = self._beginnings
        read = beginnings[state >> 8] + bytes([byte])
        while read not in numbers:
            read = read[1:]
        ends = (read[i:] for i in range(len(read)))
        if len(self.steps) > STEPS_REMEMBERED:
            self.steps.clear()
        found = self.steps[state | byte] = (
            numbers[read] << 8,
            tuple((len(end), self.ranks[end]) for end in ends if end in self.ranks),
        )
        return found

    @classmethod
    def load(cls, lines: bytes) -> Vocabulary:
        """Read lines of a base64 token and its rank."""
        pairs = (line.split() for line in lines.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        halves = self._halves.get(token, self)
        if halves is self:
            parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
            while len(parts) > 2:
                merges = [self.merged(a, b) for a, b in zip(parts, parts[1:])]
                at = min(range(len(merges)), key=lambda i: merges[i] if merges[i] is not None else len(self.ranks) + 256)
                parts[at : at + 2] = [merges[at]]
            halves = self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return halves

    def merged(self, left: int, right: int) -> int | None:
        return self.ranks.get(self.tokens[left] + self.tokens[right])

    def may_follow(self, left: int, right: int) -> bool:
        """Whether encoding the joined bytes gives these two tokens again.

        It does unless a merge across the boundary comes first.  Going back in
        time, the token at either edge that was made last falls apart into its
        halves; a merge across is due if its rank comes before the moment at which
        the two tokens beside the boundary stopped being there.  Of equal
        merges, the left one comes first.
        """
        key = left << 32 | right
        known = self.fits.get(key)
        if known is None:
            known, a, b, until = True, left, right, float("inf")
            tokens, rank_of = self.tokens, self.ranks.get
            while True:
                across = rank_of(tokens[a] + tokens[b])
                if across is not None and across < until:
                    known = False
                    break
                whole_a, whole_b = self.halves(a), self.halves(b)
                if whole_a is None and whole_b is None:
                    break
                if whole_b is None or whole_a is not None and a > b:
                    until, a = a, whole_a[1]
                else:
                    # An equal merge further right waits for the one across.
                    until, b = b + 0.5, whole_b[0]
            if len(self.fits) > PAIRS_REMEMBERED:
                self.fits.clear()
            self.fits[key] = known
        return known


class PrefixEncoder:
    """The encoding of one piece of text, kept for every prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []  # the last token of the prefix that ends after each byte
        self._states: list[int] = []  # what of that prefix may go on as a token
        self.append(data)

    def _extend(self, until: int) -> None:
        """Find the last tokens of the prefixes that end after ``until`` bytes or fewer."""
        last, states, at = self.last, self._states, len(self.last)
        steps, step = self.vocabulary.steps, self.vocabulary.step
        fits, may_follow = self.vocabulary.fits, self.vocabulary.may_follow
        state = states[-1] if states else 0
        for at, byte in enumerate(self.data[at:until], at):
            state, ending = steps.get(state | byte) or step(state, byte)
            for length, token in ending:
                if length > at:
                    break
                before = last[at - length]
                fit = fits.get(before << 32 | token)
                if fit or fit is None and may_follow(before, token):
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")
            last.append(token)
            states.append(state)

    def truncate(self, end: int) -> None:
        self.data = self.data[:end]
        del self.last[end:], self._states[end:]

    def append(self, data: bytes) -> None:
        self.data += data
        self._extend(len(self.data))

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of bytes ``start`` to ``end``.

        Returns how many prefixes were computed anew.  Tokens after the edit
        are taken over once as many in a row agree as the longest token has bytes.
        """
        tail, old, old_states = self.data[end:], self.last[end:], self._states[end:]
        self.truncate(start)
        self.append(data)
        done, same = len(data), 0
        self.data += tail
        at = len(self.last)
        for i, token in enumerate(old):
            if same >= self.vocabulary.longest:
                self.last += old[i:]
                self._states += old_states[i:]
                break
            self._extend(at + i + 1)
            same = same + 1 if self.last[-1] == token else 0
            done += 1
        return done

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


@lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary.load(lines)


class _Remembered(dict):
    """Token ids by text, in two generations of bounded size.

    When the newer one is full it becomes the older, from which what is still
    in use comes back.
    """

    older: dict[str, bytes] = {}

    def missing(self, wanted: set[str]) -> set[str]:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        rest = wanted.difference(self)
        for text in rest & self.older.keys():
            self[text] = self.older[text]
        return rest.difference(self.older)


class TextEncoder:
    """Encodes texts to little-endian 32-bit token ids.

    A space before a word always begins a match of the split pattern, so most
    texts are cut at spaces first, and each different word is split and
    encoded once.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.split = vocabulary, regex.compile(PIECES).findall
        self.pieces, self.words = _Remembered(), _Remembered()

    def _learn(self, pieces: set[str]) -> None:
        # In order, pieces share beginnings: only what follows is appended.
        encoder, ranks, ids = PrefixEncoder(self.vocabulary), self.vocabulary.ranks, self.vocabulary.ids
        for piece in sorted(self.pieces.missing(pieces)):
            data = piece.encode()
            token = ranks.get(data)
            if token is not None:
                self.pieces[piece] = ids[token]
                continue
            shared = 0
            for a, b in zip(encoder.data, data):
                if a != b:
                    break
                shared += 1
            encoder.truncate(shared)
            encoder.append(data[shared:])
            self.pieces[piece] = b"".join([ids[t] for t in encoder.tokens()])

    def _split_words(self, words: list[str]) -> list[str]:
        """The pieces of every word with a space before it; only the first piece of a word begins with the space."""
        joined = " ".join(["", *words])
        if SPACE_INSIDE(joined):
            return [piece for word in words for piece in self.split(" " + word)]
        return self.split(joined)

    def encode(self, texts: list[str]) -> list[bytes]:
        # A space inside a longer stretch of white space begins no match: such texts stay whole.
        cut = [[text] if SPACE_INSIDE(text) else text.split(" ") for text in texts]
        firsts = [parts.pop(0) for parts in cut]
        words = list(self.words.missing(set().union(*cut)))
        pieces, beginnings = self._split_words(words), [self.split(first) for first in firsts]
        self._learn(set(pieces).union(*beginnings))
        ids, at, coded = self.pieces, -1, []
        for piece in pieces:
            if piece[0] == " ":
                if coded:
                    self.words[words[at]] = b"".join(coded)
                at, coded = at + 1, []
            coded.append(ids[piece])
        if coded:
            self.words[words[at]] = b"".join(coded)
        return [
            b"".join([*map(ids.__getitem__, first), *map(self.words.__getitem__, parts)])
            for first, parts in zip(beginnings, cut)
        ]


def _chunks(texts: pd.Series) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    yield chunk


@lru_cache(maxsize=2)
def _encoder(lines: bytes) -> TextEncoder:
    return TextEncoder(_vocabulary(lines))


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of ``folder``, by default of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids``: the text's ids as little-endian unsigned 32-bit integers.

    Each match of PIECES is encoded separately; no special tokens.
    ``ranks`` holds the lines of a rank file; a vocabulary has a fixed size,
    so it is broadcast.  A null or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(shared.value)
        for texts in batches:
            yield pd.Series([ids for chunk in _chunks(texts) for ids in encoder.encode(chunk)], dtype=object)

    return docs.withColumn("token_ids", ids(F.col(text)))


def _decoded(tokens: dict[int, bytes], ids: bytes) -> bytes:
    return b"".join(map(tokens.__getitem__, memoryview(ids).cast("I")))


def encode_and_decode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` as :func:`encode` does, and ``decoded``, the bytes that the ids give back.

    Checks the round trip while the ids are at hand, without sending them to a second worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("token_ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        tokens = encoder.vocabulary.tokens
        for texts in batches:
            ids = [i for chunk in _chunks(texts) for i in encoder.encode(chunk)]
            yield pd.DataFrame({"token_ids": ids, "decoded": [_decoded(tokens, i) for i in ids]}, dtype=object)

    coded = docs.withColumn("_coded", both(F.col(text)))
    return coded.withColumns({"token_ids": F.col("_coded.token_ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")


def decode(encoded: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that the token ids stand for; null ids give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def data(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = _vocabulary(shared.value).tokens
        for rows in batches:
            yield pd.Series([_decoded(tokens, ids) if ids else b"" for ids in rows], dtype=object)

    return encoded.withColumn("decoded", data(F.col(ids)))
