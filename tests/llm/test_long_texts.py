"""Texts with very many matches or very long strings: exact results, in time that grows with the text."""

import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockwise.llm.chat_format import ROLE_END, TURN_END, TURN_START, training_windows
from dockwise.llm.columns import last_at_most, running
from dockwise.llm.jobs import format_chats
from dockwise.llm.line_dedup import drop_common_lines
from dockwise.llm.private_data import find_private_data
from dockwise.llm.secret_scan import find_secrets, highest_entropy

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def made_up_string(seed, length):
    return "".join(random.Random(seed).choices(ALPHABET, k=length))


def test_running_values_and_search(spark):
    numbers = [[], [3], *([random.Random(n).randint(-9, 9) for _ in range(n)] for n in (255, 256, 257, 1000))]
    df = spark.createDataFrame([(n, sorted(n)) for n in numbers], "a array<int>, b array<int>")
    rows = df.select(
        "a", "b", running(F.col("a"), F.lit(5), lambda x, y: x + y, "int").alias("sums"),
        F.transform(F.sequence(F.lit(-10), F.lit(10)), lambda v: last_at_most(F.col("b"), v)).alias("found"),
    ).collect()
    for a, b, sums, found in rows:
        assert sums == [5 + sum(a[: i + 1]) for i in range(len(a))]
        assert found == [sum(x <= v for x in b) - 1 for v in range(-10, 11)]


def test_entropy_equals_every_window(spark):
    strings = ["a", "ab" * 30, *(made_up_string(n, n) for n in (5, 19, 20, 21, 150))]
    got = spark.createDataFrame([(s,) for s in strings], "s string").select("s", highest_entropy(F.col("s"))).collect()
    for s, entropy in got:
        n = min(20, len(s))
        counts = [Counter(s[i : i + n]).values() for i in range(len(s) - n + 1)]
        assert entropy == pytest.approx(max(-sum(c / n * math.log2(c / n) for c in w) for w in counts), abs=1e-9)


def seconds(action):
    begun = time.time()
    return action(), time.time() - begun


def grows_with(run, size):
    """Run with half the size, then with all of it, which may take little over twice as long."""
    run(size // 20)
    _, half = seconds(lambda: run(size // 2))
    result, whole = seconds(lambda: run(size))
    assert whole < 3 * half + 3
    return result


def one_text(spark, text):
    return spark.createDataFrame([(1, text)], "doc_id long, text string")


def test_a_megabyte_without_spaces(spark):
    def run(n):
        return find_secrets(one_text(spark, made_up_string(1, n))).first().secrets

    (span,) = grows_with(run, 1_000_000)
    assert (span.kind, span.start, span.end) == ("entropy", 0, 1_000_000)


def test_a_log_of_addresses(spark):
    def run(n):
        text = "\n".join(f"10.{i >> 16}.{i >> 8 & 255}.{i & 255} é" for i in range(n))
        return text, find_private_data(one_text(spark, text)).first().private_data

    text, spans = grows_with(run, 100_000)
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer("[0-9.]+", text)]


def test_very_many_common_lines(spark):
    def run(n):
        text = "\n".join(f"line {i}" for i in range(n))
        docs = spark.createDataFrame([(i, text + f"\nown {i}") for i in range(3)], "doc_id long, text string")
        return drop_common_lines(docs, min_docs=3).collect()

    rows = grows_with(run, 100_000)
    assert {r.doc_id: r.text for r in rows} == {i: f"own {i}" for i in range(3)}


def test_no_text_holds_a_turn_marker(spark):
    # Made-up turns from the pieces that markers and escapes are made of.
    rng = random.Random(2)
    pieces = ["#", "##", "###", " ", "\\", "</turn>", "</", "turn>", "\n", ": ", "assistant"]
    said = lambda: "".join(rng.choices(pieces, k=rng.randint(0, 14)))
    turns = [(c, t, rng.choice(["user", "assistant", said()]), said()) for c in range(300) for t in range(3)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = [r.formatted for r in training_windows(table).collect()]
    assert sum(f.count(TURN_START) for f in formatted) == sum(f.count(TURN_END.strip()) for f in formatted) == len(turns)
    assert all(turn.count(TURN_START) == 1 and ROLE_END in turn for f in formatted for turn in f.split(TURN_END)[:-1])
    expected = Counter("".join(text for _, _, role, text in turns[i : i + 3] if role == "assistant") for i in range(0, 900, 3))
    assert Counter(len(x) for x in expected.elements()) == Counter(r.loss_chars for r in format_chats(table).collect())
