"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Faulty ones are mended by editing their turns:
keep, change the role, delete or insert.  The cheapest edits are found turn by
turn: for each way the repaired conversation may stand so far, the best edits
are a chain of nodes that share their beginnings.  Equally cheap edits are
compared by the first letter in which they differ, found by jumping back along
both chains while hashes of what lies before tell them apart.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from dockwise.llm.columns import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
# How a repaired conversation may stand, and the role initials that lead on.
EMPTY, SYSTEM, USER, PAIRED = range(4)
LEADS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIRED, (PAIRED, "u"): USER}
ROLES = {"u": "user", "a": "assistant"}
SOUND = {"su", "ua", "au"}
# Two insertions and one more edit lead from any standing to any other, so
# what costs more than this above the best can never win.
MOST_BEHIND = 2 * COST[INSERT] + COST[INSERT]
BASE, PRIME = 257, (1 << 61) - 1


class Edits:
    """Chains of edits as linked nodes; node 0 is the empty chain."""

    def __init__(self):
        self.letter, self.depth, self.digest = [""], [0], [0]
        self.back: list[list[int]] = [[]]  # the nodes 1, 2, 4, ... letters before

    def extend(self, node: int, letter: str) -> int:
        back, step = [node], 0
        while step < len(self.back[back[-1]]):
            back.append(self.back[back[-1]][step])
            step += 1
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.digest.append((self.digest[node] * BASE + ord(letter)) % PRIME)
        self.back.append(back)
        return len(self.letter) - 1

    def _cut(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            step = (self.depth[node] - depth).bit_length() - 1
            node = self.back[node][step]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether the letters of ``a`` sort before those of ``b``."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._cut(a, depth), self._cut(b, depth)
        if self.digest[x] != self.digest[y]:
            for step in reversed(range(len(self.back[x]))):
                if step < len(self.back[x]):
                    p, q = self.back[x][step], self.back[y][step]
                    if self.digest[p] != self.digest[q]:
                        x, y = p, q
        # Equal hashes may lie: the nodes before are followed until the chains
        # are one, which is soon, since chains share their beginnings.
        first = None
        while x != y:
            if self.letter[x] != self.letter[y]:
                first = self.letter[x] < self.letter[y]
            x, y = self.back[x][0], self.back[y][0]
        return self.depth[a] < self.depth[b] if first is None else first

    def shared(self, nodes: list[int]) -> int:
        """The last node that all chains have in common."""
        common = nodes[0]
        for node in nodes[1:]:
            depth = min(self.depth[common], self.depth[node])
            x, y = self._cut(common, depth), self._cut(node, depth)
            while x != y:
                step = max((k for k in range(len(self.back[x])) if self.back[x][k] != self.back[y][k]), default=0)
                x, y = self.back[x][step], self.back[y][step]
            common = x
        return common

    def letters(self, node: int, since: int = 0) -> str:
        found = []
        while node != since:
            found.append(self.letter[node])
            node = self.back[node][0]
        return "".join(reversed(found))


class Repair:
    """The cheapest repair of one conversation, fed turn by turn.

    Turns are held only until all ways to go on agree on how to edit them,
    which is usually after a few more; ``settled`` is then called with each
    edit and the turn it leaves (None where it leaves none).
    """

    def __init__(self, settled: Callable[[str, tuple[str, str] | None], None], hold: int = 256):
        self.settled, self.hold = settled, hold
        self.edits, self.best = Edits(), {EMPTY: (0, 0)}  # standing: cost and node
        self.waiting: list[tuple[str, str]] = []
        self.stands, self.limit = EMPTY, hold
        self._insert()

    def _offer(self, best: dict, stands: int, cost: int, node: int, letter: str) -> None:
        held = best.get(stands)
        if held is None or cost <= held[0]:
            longer = self.edits.extend(node, letter)
            if held is None or cost < held[0] or self.edits.before(longer, held[1]):
                best[stands] = cost, longer

    def _insert(self) -> None:
        for stands in (EMPTY, SYSTEM, PAIRED, USER):
            if stands in self.best:
                cost, node = self.best[stands]
                for initial in ROLES:
                    if (stands, initial) in LEADS:
                        self._offer(self.best, LEADS[stands, initial], cost + COST[INSERT], node, INSERT)

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        self.waiting.append((role, text))
        best: dict[int, tuple[int, int]] = {}
        for stands, (cost, node) in self.best.items():
            self._offer(best, stands, cost + COST[DELETE], node, DELETE)
            if must_go:
                continue
            stays = cost + TRUNCATED_COST * truncated
            if (stands, role[:1]) in LEADS:
                self._offer(best, LEADS[stands, role[:1]], stays, node, KEEP)
            for initial in ROLES:
                if (stands, initial) in LEADS:
                    self._offer(best, LEADS[stands, initial], stays + COST[REROLE], node, REROLE)
        self.best = best
        self._insert()
        least = min(cost for cost, _ in self.best.values())
        self.best = {s: (cost, node) for s, (cost, node) in self.best.items() if cost <= least + MOST_BEHIND}
        if len(self.waiting) >= self.limit:
            self._settle(self.edits.shared([node for _, node in self.best.values()]))
            self.limit = max(self.hold, 2 * len(self.waiting))

    def _settle(self, node: int) -> None:
        """Apply the edits up to ``node``, and keep only what comes after."""
        turns = iter(self.waiting)
        for letter in self.edits.letters(node):
            role, text = ("", "") if letter == INSERT else next(turns)
            if letter == DELETE:
                self.settled(letter, None)
                continue
            if letter != KEEP:
                role = ROLES["a" if self.stands == USER else "u"]
            self.stands = LEADS[self.stands, role[:1]]
            self.settled(letter, (role, text))
        self.waiting = list(turns)
        kept, edits = {node: 0}, Edits()

        def copy(old: int) -> int:
            path = []
            while old not in kept:
                path.append(old)
                old = self.edits.back[old][0]
            for later in reversed(path):
                kept[later] = edits.extend(kept[old], self.edits.letter[later])
                old = later
            return kept[old]

        self.best = {stands: (cost, copy(last)) for stands, (cost, last) in self.best.items()}
        self.edits = edits

    def finish(self) -> int:
        """Settle all turns; returns the cost."""
        ends = [self.best[stands] for stands in (EMPTY, PAIRED) if stands in self.best]
        cost = min(cost for cost, _ in ends)
        nodes = [node for c, node in ends if c == cost]
        node = nodes[0] if len(nodes) == 1 or self.edits.before(*nodes) else nodes[1]
        self.best = {EMPTY: (cost, node)}
        self._settle(node)
        return cost


class Conversation:
    """Counts the faults of one conversation, read turn by turn, and repairs it.

    ``repaired`` is called with the role and text of every turn of the result.
    """

    def __init__(self, repaired: Callable[[str, str], None] | None = None):
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.n_turns, self.first, self.last = 0, None, None
        self.seen: set[bytes] = set()
        self.initial: str | None = None
        self.audit: list[str] = []
        self.digest, self.joint = hashlib.sha256(), ""
        self.repaired, self.repair = repaired, Repair(self._settled)

    def _settled(self, letter: str, turn: tuple[str, str] | None) -> None:
        self.audit.append(letter)
        if turn:
            self.digest.update(f"{self.joint}{turn[0]}:{turn[1]}".encode())
            self.joint = "\n"
            if self.repaired:
                self.repaired(*turn)

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.n_turns += 1
            self.first = turn if self.first is None else self.first
            self.last = turn
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in SOUND
        self.initial = role[:1]
        said = text.rstrip(WHITE_SPACE)
        turn_digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        blank, repeated = not said, turn_digest in self.seen
        self.seen.add(turn_digest)
        truncated = not blank and not repeated and said[-1] not in ".!?"
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += truncated
        self.repair.add(role, text, blank or repeated, truncated)

    def report(self) -> tuple:
        cost = self.repair.finish()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.n_turns
        faults = self.blank, self.duplicate, self.truncated, self.illegal
        return gaps, *faults, cost, "".join(self.audit), self.digest.hexdigest()


def _by_conversation(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation one after another, in order."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.col("turn").cast("long"), role, text)
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2048) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """The faults of every conversation, and its cheapest repair.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Turns are taken by ``turn``, nulls first, then by
    role and text.  Null roles and texts are read as one space, and a null
    ``conv_id`` is a conversation of its own.

    Every turn has at most one fault: it is ``blank`` (nothing but white
    space), else a ``duplicate`` (its role and text came before), else
    ``truncated`` (it doesn't end with ``.``, ``!`` or ``?``).  ``gaps`` counts
    the turn numbers missing between the first and the last, ``illegal`` the
    neighbouring turns whose roles may not follow each other.

    Keeping a turn is free, giving it the role user or assistant costs 1,
    deleting it 2, and inserting an empty one 5; a truncated turn that stays
    costs 5 more.  Blank and duplicate turns must go.  ``audit`` has the
    initial of each edit, the first in ASCII order among the cheapest, and
    ``repaired_sha256`` the digest of the repaired ``role:text`` lines.

    A conversation passes through its task as a stream: what is held of each
    turn is a 16-byte digest and a letter, and the turns not settled yet.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = f"{', '.join(f'{name} long' for name in counts)}, audit string, repaired_sha256 string"

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for conv_id, turns in _grouped(batches):
                conversation = Conversation()
                for _, turn, role, text in turns:
                    conversation.add(turn, role, text)
                yield conv_id, *conversation.report()

        return _batches(reports(), arrow)

    key = conversations.schema["conv_id"].dataType.simpleString()
    arrow = to_arrow_schema(T.StructType.fromDDL(f"conv_id {key}, {schema}"))
    return _by_conversation(conversations).mapInArrow(audit, f"conv_id {key}, {schema}")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation after the repair that :func:`audit_conversations` describes.

    Returns ``conv_id``, ``turn`` (counted from 0), ``role`` and ``text``;
    inserted turns have empty texts.  Conversations of which nothing is left
    have no rows.
    """
    key = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, turn long, role string, text string"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv_id, turns in _grouped(batches):
                ready: deque[tuple[str, str]] = deque()
                conversation, number = Conversation(lambda *said: ready.append(said)), count()
                for _, turn, role, text in turns:
                    conversation.add(turn, role, text)
                    while ready:
                        yield conv_id, next(number), *ready.popleft()
                conversation.report()
                for said in ready:
                    yield conv_id, next(number), *said

        return _batches(repaired(), arrow)

    return _by_conversation(conversations).mapInArrow(repair, schema)
