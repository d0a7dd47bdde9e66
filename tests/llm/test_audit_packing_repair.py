"""The filter audit, the packing and the conversation repair against
brute-force versions, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockwise.llm.byte_bpe import read_ranks
from dockwise.llm.conversation_repair import Conversation, Edits, Repair, audit_conversations, repair_conversations
from dockwise.llm.filter_audit import audit_orders, failure_counts
from dockwise.llm.packing import Packer, Piece, pack_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    rng = random.Random(5)
    texts = [None, "", "a b", "A" * 50, "A$ " * 120, " ".join(f"w{i}" for i in range(120)), " ".join(f"W{i}" for i in range(130))]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(300)]
    return [*rows, (7, rows[7][1], "en"), (None, "a b", "en"), (None, "only here", "fr"), (None, "only here", "fr")]


def test_filter_audit_equals_replay(spark):
    rows = made_up_documents()
    rng = random.Random(6)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"mask": F.lit("x"), "good": F.lit(1)})
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in audit_orders(failure_counts(docs, marks), "ABCDE").collect()}

    ids = defaultdict(set)
    for i, text, _ in rows:
        ids[text or ""].add(i)
    judged = []
    for i, text, lang in rows:
        text = text or ""
        words = WORD.findall(text)
        smaller = [x for x in ids[text] if x is not None and (i is None or x < i)]
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": bool(smaller),
        }
        judged.append((lang or "", {f for f, failed in fails.items() if failed}, *labels.get(i, (None, None))))
    parts = {part for part, *_ in judged}
    assert len(got) == len(parts) * 600
    total = Counter()
    for part in parts:
        for order in permutations("ABCDE"):
            left = [d for d in judged if d[0] == part]
            everyone = left
            for step, name in enumerate(order, 1):
                lost = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                row = got[part, "".join(order), step]
                total[part, name] += len(lost)
                failing = [d for d in everyone if name in d[1]]
                assert (row.kept, row.removed, row.redundant) == (len(left), len(lost), len(failing) - len(lost))
                assert row.unique_fails == sum(d[1] == {name} for d in everyone)
                assert (row.good_lost, row.toxic_lost) == (sum(d[2] == 1 for d in lost), sum(d[3] == 1 for d in lost))
    assert all(row.shapley == total[part, order[step - 1]] for (part, order, step), row in got.items())


def test_filter_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_orders(failure_counts(docs, labels), "ABCDE").collect() == []


@pytest.mark.parametrize("most_open", [3, 4096])
def test_packer_fills_windows(most_open):
    rng = random.Random(most_open)
    packer = Packer(window=64, most_open=most_open)
    sizes = [rng.choice([1, 7, 30, 40, 64, 65, 300]) for _ in range(500)]
    for i, size in enumerate(sizes):
        packer.add(Piece(i, 0, np.arange(size), size))
    packer.close()
    found = defaultdict(list)
    for pieces in packer.full:
        length = sum(len(p.ids) for p in pieces)
        assert length <= 64 and length & (length - 1) == 0
        for p in pieces:
            assert len(p.ids) and p.total == sizes[p.key] and p.ids[0] == p.start
            found[p.key].append(p)
    for i, size in enumerate(sizes):
        assert np.array_equal(np.concatenate([p.ids for p in sorted(found[i], key=lambda p: p.start)]), np.arange(size))


def test_packer_places_where_squares_grow_least():
    rng = random.Random(3)
    packer = Packer(window=10)
    for i in range(300):
        size = rng.randint(1, 9)
        before, now = packer.counts.copy(), {0: None}
        for level in [0, *np.flatnonzero(before)]:
            if level + size <= 10:
                after = before.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 10
                now[level] = int((after**2).sum())
        packer.add(Piece(i, 0, np.zeros(size), size))
        assert int((packer.counts**2).sum()) == min(x for x in now.values() if x is not None)


def test_packed_documents_hold_the_tokenizers_ids(spark):
    rng = random.Random(4)
    words = ["it's", "wE'll", "42", "été", "中文", "<|endoftext|>", "...", "\n", "\n\n", "  ", "\t", " ", "\x1c", "\x85", "x" * 50]
    texts = [None, "", " ", "a  b", *("".join(rng.choice([" ", "", "  "]) + rng.choice(words) for _ in range(rng.randint(1, 900))) for _ in range(40))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("ids", F.lit(1))
    pieces = pack_documents(docs, read_ranks(), window=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ids = b"".join(bytes(p.ids) for p in sorted(by_doc[i], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert {p.doc_tokens for p in by_doc[i]} == {len(expected)}
    for inside in by_sequence.values():
        at = 0
        for p in sorted(inside, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256 and at & (at - 1) == 0
    assert pack_documents(docs.limit(0), read_ranks()).collect() == []


def cheapest(turns):
    """All edit sequences that can be cheapest, searched in full: (cost, audit, repaired turns)."""
    best = None
    grammar = re.compile(r"(s?(ua)+)?")

    def walk(i, cost, audit, out):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(turns) and grammar.fullmatch("".join(r[:1] for r, _ in out)):
            best = min(best, (cost, audit, out)) if best else (cost, audit, out)
        if audit[-2:] != "II":
            for role in ("user", "assistant"):
                walk(i, cost + 5, audit + "I", [*out, (role, "")])
        if i == len(turns):
            return
        role, text, must_go, cut = turns[i]
        walk(i + 1, cost + 2, audit + "D", out)
        if not must_go:
            walk(i + 1, cost + 5 * cut, audit + "K", [*out, (role, text)])
            for new in ("user", "assistant"):
                walk(i + 1, cost + 5 * cut + 1, audit + "R", [*out, (new, text)])

    best = (2 * len(turns), "D" * len(turns), [])
    walk(0, 0, "", [])
    return best


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(8)
    cases = [list(c) for n in range(4) for c in product("sua", repeat=n)] + [[rng.choice("suax") for _ in range(6)] for _ in range(60)]
    names = {"s": "system", "u": "user", "a": "assistant", "x": "x"}
    for roles in cases:
        turns = [(names[r], str(i), rng.random() < 0.1, rng.random() < 0.2) for i, r in enumerate(roles)]
        for hold in (1, 256):
            edits, out = [], []
            repair = Repair(lambda letter, turn: (edits.append(letter), turn and out.append(turn)), hold)
            for turn in turns:
                repair.add(*turn)
            cost = repair.finish()
            assert (cost, "".join(edits), out) == cheapest(turns), turns


def test_long_conversations_settle_early():
    conversation = Conversation()
    most = 0
    for i in range(20_000):
        conversation.add(i, "assistant" if i % 2 else "user", f"turn {i}.")
        most = max(most, len(conversation.repair.waiting), len(conversation.repair.edits.letter) // 10)
    assert conversation.report()[5:7] == (0, "K" * 20_000)
    assert most <= 600


def test_chains_compare_like_strings_even_if_hashes_collide(monkeypatch):
    monkeypatch.setattr("dockwise.llm.conversation_repair.PRIME", 3)
    rng = random.Random(9)
    edits = Edits()
    nodes = {0: ""}
    for _ in range(400):
        node = rng.choice(list(nodes))
        letter = rng.choice("DIKR")
        nodes[edits.extend(node, letter)] = nodes[node] + letter
    for _ in range(3000):
        a, b = rng.choice(list(nodes)), rng.choice(list(nodes))
        if nodes[a] != nodes[b]:
            assert edits.before(a, b) == (nodes[a] < nodes[b])
        assert edits.letters(a) == nodes[a]


def test_conversation_audit_rows(spark):
    # Made-up turns.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 5, "user", "And you"), (2, 7, "assistant", None),
        (3, None, "user", " \t"), (3, None, None, "What?"),
        (None, 1, "user", "One."), (None, 2, "assistant", "Two. "),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("x"))
    got = {r.conv_id: r for r in audit_conversations(table).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello."))
    assert tuple(got[2])[1:] == (5, 1, 1, 1, 2, 8, "DDDD", digest(""))
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 1, 4, "DD", digest(""))
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:One.", "assistant:Two. "))
    repaired = repair_conversations(table).collect()
    assert sorted(r.text for r in repaired if r.conv_id == 1) == ["Be kind.", "Hello.", "Hi!"]
    assert {r.conv_id for r in repaired} == {1, None}
    assert audit_conversations(table.limit(0)).collect() == []
