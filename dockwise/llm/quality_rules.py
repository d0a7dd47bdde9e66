"""Line-first cleaning of documents.

Every line is judged by itself: navigation bars, boilerplate notices, symbol
noise, shouting and stuttering fail, and so do bits of text that neither end
nor contain a sentence.  Failing lines are removed; a document that loses too
much of its text that way is rejected as a whole, as is one that is very
short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm.columns import WHITE_SPACE, let, with_value, words

SYMBOLS = "#*$%&|<>"
BOILERPLATE = (
    "accept cookies|cookie policy|privacy policy|terms of (?:use|service)|all rights reserved"
    "|enable javascript|subscribe to our|sign up for our newsletter|share this (?:page|article|post)"
)


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_window_words(tokens: Column) -> Column:
    """Words inside a three-word window that occurs twice or more in ``tokens``.

    Windows are compared by 64-bit hashes.  Sorting (hash, position) pairs
    brings equal windows together, so the cost stays near linear for long texts.
    """

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(pairs: Column) -> Column:
        return F.filter(
            pairs,
            lambda x, i: F.coalesce(x["h"] == F.get(pairs, i + 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(pairs, i - 1)["h"], F.lit(False)),
        )

    def count(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(pairs, lambda p: F.sort_array(F.transform(repeated(p), lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            let(starts, covered)
        )

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    windows = let(
        hashes,
        lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)),
        ),
    )
    return let(windows, count)


def line_passes(line: Column) -> Column:
    """Whether one line is kept.  Blank lines pass.

    A line fails when it

    * has one symbol of ``#*$%&|<>`` or more for every five words (markup
      debris, navigation bars),
    * names a known notice (cookies, terms, newsletters) and has at most 20 words,
    * has five words or more and shouts: no lower-case letter at all,
    * has ten words or more, of which under a fifth are different,
    * has four words or more but no sentence punctuation anywhere, and no
      digits or code marks that would explain it.
    """

    def judge(w: Column) -> Column:
        n = F.size(w)
        symbols = _count_of(line, SYMBOLS) * 5 >= n
        notice = (n <= 20) & F.lower(line).rlike(BOILERPLATE)
        shouting = (n >= 5) & (F.upper(line) == line) & (F.lower(line) != line)
        stutter = (n >= 10) & (F.size(F.array_distinct(F.transform(w, lambda x: F.xxhash64(x)))) * 5 < n)
        no_sentence = (n >= 4) & ~line.rlike("[.!?;:,\\u2026\\u3002\\uff01\\uff1f0-9=(){}\"'-]")
        return (n == 0) | ~(symbols | notice | shouting | stutter | no_sentence)

    return let(words(line), judge)


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    max_lost: float = 0.5,
    min_words: int = 50,
    max_repeated: float = 0.5,
    output: str = "quality",
) -> DataFrame:
    """Judge and clean every document; one row per input row.

    Adds or replaces the column ``output``, a struct of

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
      ``n_repeat_words`` (words in three-word windows that occur twice or more),
    * ``base_failed``: under ``min_words`` words, or more than
      ``max_repeated`` of them in repeated windows,
    * ``clean_text``: the lines that pass :func:`line_passes`, in order,
    * ``kept``: not ``base_failed``, and at most ``max_lost`` of the word
      characters were lost with the failing lines.

    A null or blank text has no words and is rejected; its clean text is
    empty.  Repeated rows are judged alike.  Other columns pass through.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(body, "\n", -1)
    tokens = words(body)
    spoken = F.transform(
        F.filter(lines, lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0), lambda x: F.xxhash64(x)
    )
    counted = let(
        tokens,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _repeated_window_words(w).alias("n_repeat_words")
        ),
    )
    measured = with_value(
        docs,
        output,
        let(
            F.struct(
                counted.alias("c"),
                _count_of(body, SYMBOLS).cast("long").alias("n_symbols"),
                F.length(F.translate(body, WHITE_SPACE, "")).cast("long").alias("word_chars"),
                let(spoken, lambda s: (F.size(s) - F.size(F.array_distinct(s))).cast("long")).alias("n_dup_lines"),
                F.array_join(F.filter(lines, line_passes), "\n").alias("clean_text"),
            ),
            lambda m: F.struct(
                m["c"]["n_words"].alias("n_words"),
                m["word_chars"].alias("word_chars"),
                m["n_symbols"].alias("n_symbols"),
                m["n_dup_lines"].alias("n_dup_lines"),
                m["c"]["n_repeat_words"].alias("n_repeat_words"),
                m["clean_text"].alias("clean_text"),
                (
                    (m["c"]["n_words"] < min_words)
                    | (m["c"]["n_repeat_words"] > max_repeated * m["c"]["n_words"])
                ).alias("base_failed"),
                (
                    F.length(F.translate(m["clean_text"], WHITE_SPACE, "")) >= (1 - max_lost) * m["word_chars"]
                ).alias("enough_left"),
            ),
        ),
    )
    q = F.col(output)
    return measured.withColumn(
        output, q.withField("kept", ~q["base_failed"] & q["enough_left"]).dropFields("enough_left")
    )
