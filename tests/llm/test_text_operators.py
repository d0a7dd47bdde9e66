"""The text operators against brute-force versions, on small made-up rows
that include nulls, blank texts, repeats and clashing column names."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dockwise.llm.byte_bpe import PIECES, PrefixEncoder, TextEncoder, Vocabulary, decode, encode, read_ranks
from dockwise.llm.chat_format import loss_text, read_turns, token_count, training_windows
from dockwise.llm.decontamination import find_contamination
from dockwise.llm.jobs import filter_urls
from dockwise.llm.line_dedup import LineRuns, drop_common_lines, line_keys
from dockwise.llm.private_data import find_private_data
from dockwise.llm.quality_rules import clean_lines
from dockwise.llm.secret_scan import find_secrets
from dockwise.llm.simhash import group_near_duplicates, link_fingerprints
from dockwise.llm.spans import spans_text
from dockwise.llm.substring_dedup import COVER, PERIOD, remove_repeats
from dockwise.llm.url_filter import judge_urls
from dockwise.operators.components import connected_components

ODD = [None, "", " \n\t ", "one", "ä 中 \U0001f600", "a  b \n\n c\r\n", "same line\nsame line"]


def docs_of(spark, texts):
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    # quality, doc and line clash with names that operators use.
    return spark.createDataFrame(rows, "doc_id long, text string, quality string").withColumns(
        {"doc": F.lit(1), "line": F.lit(2)}
    )


def prose(seed, n_words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n_words))


def test_quality_counts_and_verdicts(spark):
    good = ". ".join(prose(i, 12) for i in range(8)) + "."
    texts = [*ODD, good, "HOME | ABOUT | NEWS | " * 30, "\n".join([good, "all rights reserved"]), "a b c. " * 40, good.upper() + "\n" + good[:80]]
    got = {r.doc_id: r.q for r in clean_lines(docs_of(spark, texts), output="q").collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        spoken = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(repeated))
        assert got[i].n_dup_lines == len(spoken) - len(set(spoken))
        assert got[i].word_chars == sum(map(len, words))
    assert [got[i].kept for i in range(len(ODD), len(texts))] == [True, False, True, False, False]
    assert got[len(ODD) + 2].clean_text == good


def test_common_lines_go_from_every_document(spark):
    texts = [*ODD, *(f"Common line \n only {i}\nCOMMON LINE" for i in range(10)), *["pair"] * 2]
    out = drop_common_lines(docs_of(spark, texts), min_docs=10).collect()
    assert len(out) == len(texts)
    for row in out:
        expected = [x for x in (texts[row.doc_id] or "").split("\n") if x.strip().lower() != "common line"]
        assert row.text == "\n".join(expected) and row.quality == "other"
        assert row.line_dedup.n_dropped == row.line_dedup.n_lines - len(expected)
    assert drop_common_lines(docs_of(spark, ["x"]).limit(0)).count() == 0


def test_line_runs_count_across_levels(spark):
    runs, counts = LineRuns(spark, min_docs=5, runs_per_level=2), Counter()
    rng = random.Random(1)
    for _ in range(5):
        batch = [rng.randint(0, 12) for _ in range(12)]
        counts.update(batch)
        runs.add(spark.createDataFrame([(x,) for x in batch], "line long"))
    assert sorted(r.line for r in runs.common_lines().collect()) == sorted(x for x, n in counts.items() if n >= 5)


def test_later_batches_know_the_common_lines(spark, monkeypatch):
    runs = []
    monkeypatch.setattr(LineRuns, "_run", lambda self, df, run=LineRuns._run: runs.append(run(self, df)) or runs[-1])
    out = drop_common_lines(docs_of(spark, [f"Common line\nonly {i}" for i in range(80)]))
    assert {r.text for r in out.collect()} == {f"only {i}" for i in range(80)}
    common = line_keys(F.lit("common line"))[0]
    # Two batches, their merged run and the common run hold the line; the last two batches drop it.
    assert [run.where(F.col("line") == common).count() for run in runs] == [1, 1, 1, 1, 0, 0]


def test_private_data_spans(spark):
    # Made-up contact data.
    texts = [*ODD, "é a.b@mail.example.com_x@y.org", "at 10.0.0.256 or 1.2.3.4.5.6.7.8", "4111 1111 1111 1111, 4111 1111 1111 1112",
             "call +1 (310) 555-4510 now", "phone (310) 555-4510", "x@" * 3000, "a.b" * 3000 + "@c" + ".d" * 5000]
    out = [r.s for r in find_private_data(docs_of(spark, texts)).orderBy("doc_id").select(spans_text(F.col("private_data")).alias("s")).collect()]
    n = len(ODD)
    assert out[:n] == [""] * n
    assert out[n : n + 4] == ["email:2:22,email:22:30", "ip:17:24,ip:25:32", "card:0:19", "phone:5:22"]
    assert out[n + 4] == "contact:6:20" and out[n + 5] == "" and out[n + 6].startswith("email:0:")


def test_secret_spans(spark):
    # Made-up credentials.
    texts = [*ODD, "API_KEY = 'abcdefghijkl' and token=short", "AKIA" + "Q" * 14 + " AKIAQQ", "0123456789abcdef0 beef",
             "key zX9wQ2kL7vB4nM1pR8tY3uJ6 end", "123e4567-E89b-12d3-a456-426614174000", "averylongordinarywordwithoutanydigits"]
    out = [r.s for r in find_secrets(docs_of(spark, texts)).orderBy("doc_id").select(spans_text(F.col("secrets")).alias("s")).collect()]
    n = len(ODD)
    assert out[:n] == [""] * n
    assert out[n:] == ["assign:0:23", "access:0:18", "hex:0:17", "entropy:4:28", "", ""]


def test_random_letters_are_secrets_and_words_are_not(spark):
    # Made-up credentials, then harmless names and paths.
    keys = ["qXvKtRzLmWpYhBnJcGdFsAeUiO", "qxvktrzlmwpyhbnjcgdfsaeuio", "data/zX9wQ2kL7vB4nM1pR8tY3uJ6", "image/zX9wQ2kL7vB4nM1pR8tY3uJ6"]
    names = ["numberOfAvailableBikesByStation", "to-be-or-not-to-be-that-is-it", "blog/2024/05/quick-brown-foxes", "Rechtschreibkorrekturen", "MAX_FORWARDED_BYTES_PER_JOB"]
    out = find_secrets(docs_of(spark, keys + names)).orderBy("doc_id").select(spans_text(F.col("secrets")).alias("s")).collect()
    assert [r.s for r in out] == [f"entropy:0:{len(k)}" for k in keys] + [""] * len(names)


def test_chats_survive_the_round_trip(spark):
    # Made-up chats whose texts hold the template's control strings.
    rng = random.Random(3)
    parts = ["### ", "</turn>\n", "\\", ": ", "assistant", "<", "word " * 30, "\n", "ä", "#"]
    rows = [(c, t, role, "".join(rng.choice(parts) for _ in range(rng.randint(0, 9))))
            for c in range(12) for t, role in enumerate(["system"] * (c % 2) + ["user", "assistant"] * rng.randint(1, 9))]
    rows += [(99, 0, None, None), (99, None, "assistant", "x"), (99, 0, "a: b", "y"), (99, 0, "a: b", "y")]
    windows = training_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=200)
    got = windows.withColumns({"turns": read_turns(F.col("formatted")), "said": loss_text(F.col("formatted"), F.col("loss"))})
    new, said, systems = defaultdict(list), defaultdict(str), defaultdict(set)
    for r in got.orderBy("conv_id", "window").collect():
        new[r.conv_id] += [tuple(t) for t in r.turns[r.n_context :]]
        said[r.conv_id] += r.said
        systems[r.conv_id].add(r.turns[0].role)
    chats = defaultdict(list)
    for c, t, role, text in rows:
        chats[c].append(((t is not None, t or 0), role or "", text or ""))
    for c, turns in chats.items():
        assert new[c] == [(role, text) for _, role, text in sorted(turns)]
        assert said[c] == "".join(text for _, role, text in sorted(turns) if role == "assistant")
        assert c == 99 or c % 2 == 0 or systems[c] == {"system"}
    assert got.groupBy("conv_id").count().agg(F.max("count")).first()[0] > 1


def test_only_a_single_long_turn_exceeds_the_token_budget(spark):
    # Made-up chats of repeated words; the numbers are the tokens of their turns.
    rng = random.Random(17)
    chats = [[600, 425, 1024, 1023], [3000, 10, 2040, 10, 10], *([rng.randint(1, 900) for _ in range(30)] for _ in range(4))]
    rows = [(c, t, "system" if c % 2 and t == 0 else "user", "word " * n) for c, chat in enumerate(chats) for t, n in enumerate(chat)]
    windows = training_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = windows.select("conv_id", "n_context", token_count(F.col("formatted")).alias("tokens"), F.size(read_turns(F.col("formatted"))).alias("n")).collect()
    assert sum(r.n - r.n_context for r in got) == len(rows)
    assert all(r.tokens <= 2048 or (r.n - r.n_context == 1 and r.n_context == r.conv_id % 2 * (r.n > 1)) for r in got)
    assert {r.conv_id for r in got if r.tokens > 2048} == {1}
    assert any(r.n_context == 3 for r in got)


def test_urls_by_fixed_and_mined_rules(spark):
    rows = [(i, f"https://{'ads' if i % 4 == 0 else 'news'}.site.example/x/{i}") for i in range(400)]
    rows += [(1000, None), (1001, "no scheme"), (1002, "http://A.Good.ORG/fr/x?q"), (1003, "http://good.org"), (1004, "x://notgood.org/fr/")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    bad = spark.createDataFrame([(i, i % 4 == 0) for i in range(200)] + [(300, None)], "page_id long, bad boolean")
    fixed = [("org", "/", "block"), ("good.org", "/fr/", "allow")]
    clashing = pages.withColumns({"bad": F.lit("x"), "rule": F.lit(1), "sure": F.lit(2)})
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(clashing, bad, fixed).collect()}
    assert all(got[i][3] == ("block" if i % 4 == 0 else "allow") for i in range(400))
    assert got[1000] == got[1001] == ("", "", None, "allow")
    assert got[1002] == ("a.good.org", "/fr/x", "good.org/fr/", "allow")
    assert got[1003] == ("good.org", "", None, "allow") and got[1004][2:] == ("org/", "block")
    assert judge_urls(pages, bad.limit(0), fixed).where("verdict = 'block'").count() == 1


def test_url_rules_learn_from_the_documents_that_pages_show(spark, folder):
    # Made-up pages: page i shows document 399 - i, and every fourth document is on a bad host.
    ends = ["", "/", ".html", "?page=2", "#top"]
    rows = [(399 - d, f"https://{'ads' if d % 4 == 0 else 'news'}.site.example/en/{d}{ends[d % 5]}") for d in range(400)]
    spark.createDataFrame([*rows, (400, "https://news.site.example/about")], "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    labels = [(d, int(d % 4 > 0), 0) for d in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = {r.page_id: r.verdict for r in filter_urls(spark, folder).collect()}
    assert got == {399 - d: "block" if d % 4 == 0 else "allow" for d in range(400)} | {400: "allow"}


def test_near_fingerprints_are_all_linked(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = base + [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for x in base for _ in range(6)]
    signed = sorted({x - (1 << 64) if x >> 63 else x for x in values})
    links = link_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()
    found = [tuple(sorted(r)) for r in links]
    expected = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert len(found) == len(set(found)) and set(found) == expected


def test_near_duplicate_groups(spark):
    long = prose(7, 400)
    texts = [*ODD, long, long.upper(), long + " tail", prose(8, 300), "one"]
    got = {r.doc_id: r for r in group_near_duplicates(docs_of(spark, texts)).collect()}
    n = len(ODD)
    assert got[n].component_id == got[n + 1].component_id == got[n + 2].component_id == n
    assert got[0].component_id == got[1].component_id == got[2].component_id == 0 and got[0].fingerprint == 0
    assert got[n + 3].component_id == n + 3 and got[n + 4].component_id == 3
    assert got[3].fingerprint & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"one", 42)


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_benchmark_windows_are_found(spark):
    items = [prose(i, n) for i, n in enumerate((30, 20, 13, 5, 1))] + [None, "...", ""]
    texts = [*ODD, f"x {items[0]}, y", prose(90, 500) + " " + items[1].upper().replace(" ", " - ")[3:], items[3], "Z " + items[4], prose(91, 3000)]
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    found = [find_contamination(docs_of(spark, texts), bench, part_bytes=size).orderBy("doc_id").collect() for size in (1 << 20, 300)]
    assert found[0] == found[1]  # in one part or several
    got = {r.doc_id: r.contamination for r in found[0]}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = defaultdict(set)
    for i, item in enumerate(items):
        words = split(item)
        for j in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[j : j + 13])].add(str(i))
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(words) - n + 1):
                if tuple(words[j : j + n]) in windows:
                    hit |= set(range(j, j + n))
                    found |= windows[tuple(words[j : j + n])]
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found))
        assert got[i].contaminated == (bool(hit) and 20 * len(hit) >= len(words))


def test_empty_benchmark_and_empty_documents(spark):
    docs, bench = docs_of(spark, ODD), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert not any(r.contamination.contaminated for r in find_contamination(docs, bench.limit(0)).collect())
    assert find_contamination(docs.limit(0), bench).isEmpty()


def test_cover_holds_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_strings_are_removed(spark):
    rng = random.Random(9)
    shared = [prose(i, 60) for i in range(20, 24)]
    texts = [*ODD, *(prose(i, 20) + rng.choice(shared)[rng.randint(0, 60) :] + prose(-i, 20) for i in range(1, 30)), "ab" * 150, shared[0], shared[0], "é" * 100, "é" * 99]
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for row in remove_repeats(docs_of(spark, texts)).collect():
        d = data[row.doc_id]
        gone = {i + k for i in range(len(d) - 199) if starts[d[i : i + 200]] > 1 for k in range(200)}
        assert (row.n_bytes, row.n_removed) == (len(d), len(gone))
        assert row.kept == bytes(b for i, b in enumerate(d) if i not in gone)
        assert row.n_spans == sum(i - 1 not in gone for i in gone)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.environ["TOKENIZER_DIR"])


def test_encoding_equals_the_public_tokenizer(spark, ranks):
    import tiktoken

    vocabulary = Vocabulary.load(ranks)
    public = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(11)
    parts = ["a", "the", " ", "  ", "\n", " \t", "\u3000", "'s", "123", "...", "é", "中", "\U0001f600", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    for text, ids in zip(texts, TextEncoder(vocabulary).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text)
    rows = decode(encode(docs_of(spark, [*ODD, "x" * 50_000]), ranks), ranks).collect()
    assert all(r.decoded == (r.text or "").encode() for r in rows)


def test_each_byte_is_one_remembered_step_to_the_tokens_that_end_there(ranks):
    import tiktoken

    vocabulary, rng = Vocabulary.load(ranks), random.Random(19)
    state, data = 0, b"then another theatre"
    for end, byte in enumerate(data, 1):
        state, ending = vocabulary.step(state, byte)
        assert [data[end - n : end] for n, _ in ending] == [data[i:end] for i in range(end) if data[i:end] in vocabulary.ranks]
    # New words are split together, unless white space at their edges would mix.
    public = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=vocabulary.ranks, special_tokens={})
    parts = ["the", "Theatre's", "a\nb", "b\n", "\tc", "", "12ab!?", "\u3000", "é中"]
    for _ in range(500):
        texts = [" ".join(rng.choices(parts, k=rng.randint(0, 4))) for _ in range(2)]
        got = TextEncoder(vocabulary).encode(texts)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [public.encode_ordinary(t) for t in texts]


def test_edits_recompute_only_what_they_touch(ranks):
    vocabulary, rng = Vocabulary.load(ranks), random.Random(13)
    for _ in range(200):
        data = "".join(rng.choice(["a", "b", "in", "the", "er", "é"]) for _ in range(rng.randint(0, 60))).encode()
        start, end = sorted(rng.randint(0, len(data)) for _ in range(2))
        new = rng.choice([b"", b"a", b"them"])
        encoder = PrefixEncoder(vocabulary, data)
        encoder.replace(start, end, new)
        assert encoder.last == PrefixEncoder(vocabulary, data[:start] + new + data[end:]).last
    long = PrefixEncoder(vocabulary, b"inthe" * 2000)
    assert long.replace(10, 11, b"x") < 500


def test_pipeline_keeps_clean_documents(spark, small):
    import corpus_pipeline

    kept = corpus_pipeline.run(spark, small)
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert 0.5 * docs.count() < kept.count() < docs.count()
    assert "token_ids" in kept.columns and hashlib.sha256(kept.first().token_ids).digest()
