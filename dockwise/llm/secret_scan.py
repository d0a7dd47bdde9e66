"""Finding credentials in text.

Three patterns find what looks like a credential by its form: assignments to
telling names, cloud access keys and long hexadecimal runs.  Everything else
is judged by randomness: a window slides over each long unbroken string, and
the Shannon entropy of its characters is kept up to date from the one that
enters and the one that leaves.  Strings random enough for their character
class are reported unless an allow-list explains them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm.columns import let, with_value
from dockwise.llm.spans import clear_of, find_spans, in_order

ASSIGNMENT = (
    "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS_KEY = "AKIA[A-Z0-9]{14,}+"
HEX_RUN = "[0-9a-f]{16,}+"
KINDS = ("assign", "access", "hex", "entropy")

# Long unbroken strings: the candidates of the entropy test.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}+"
# Bits per character that a 20-character window must reach, by class of the string.
ENTROPY_BITS = {"[0-9]+": 9.9, "[0-9A-Fa-f-]+": 3.0, "[A-Za-z0-9]+": 3.6, "[A-Za-z0-9+/_=-]+": 3.7}
# Strings that are random or long for a known, harmless reason.
ALLOWED = (
    "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    "|[-_=+/]+"  # rules drawn with characters
    "|sha(1|256|384|512)-.*"  # integrity digests
)
# Words, paths and slugs, also dated ones, are allowed if their letters look like words.
WORDS = "[A-Za-z]++([-_/+=][A-Za-z]*+)*+|([A-Za-z]++|[0-9]{1,8}+)([-_/]([A-Za-z]++|[0-9]{1,8}+))++"
# Where a new word begins inside a run of letters, as in camelCase; random letters have one every two or three.
WORD_BREAK = "(?<=[A-Za-z])([A-Z][a-z]+|[A-Z]+(?![a-z]))"
# No word has so many consonants in a row.
UNSPEAKABLE = "(?i)[b-df-hj-np-tv-xz]{9}"


def highest_entropy(candidate: Column, window: int = 20) -> Column:
    """The highest Shannon entropy, in bits per character, of any window.

    With counts c in a window of n characters, the entropy is
    log2(n) - sum(c log2 c) / n.  Moving the window by one changes only two
    counts, so the sum is carried along with the window itself.  Shorter
    strings are one window.
    """
    n = F.least(F.lit(window), F.length(candidate))

    def cost(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def growth(within: Column, character: Column) -> Column:
        """How much the sum grows when ``character`` joins the others."""
        others = (F.length(within) - F.length(F.replace(within, character, F.lit("")))).cast("double")
        return let(others, lambda c: cost(c + 1) - cost(c))

    def slide(state: Column, enters: Column) -> Column:
        whole = F.length(state["held"]) == n
        stays = F.when(whole, F.substring(state["held"], F.lit(2), n)).otherwise(state["held"])
        lost = F.when(whole, growth(stays, F.substring(state["held"], F.lit(1), F.lit(1)))).otherwise(F.lit(0.0))
        return let(
            F.struct((state["sum"] + growth(stays, enters) - lost).alias("sum"), F.concat(stays, enters).alias("held")),
            lambda s: F.struct(
                s["sum"].alias("sum"),
                F.when(F.length(s["held"]) == n, F.least(state["least"], s["sum"])).otherwise(state["least"]).alias("least"),
                s["held"].alias("held"),
            ),
        )

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"), F.lit("").alias("held"))
    return F.aggregate(F.split(candidate, ""), start, slide, lambda s: F.log2(n.cast("double")) - s["least"] / n)


def _random_enough(candidate: Column, window: int) -> Column:
    needed = F.lit(None).cast("double")
    for pattern, bits in reversed(ENTROPY_BITS.items()):
        needed = F.when(candidate.rlike(f"^(?:{pattern})$"), F.lit(bits)).otherwise(needed)
    words = (
        candidate.rlike(f"^(?:{WORDS})$")
        & (F.regexp_count(candidate, F.lit(WORD_BREAK)) * 4 < F.length(candidate))
        & ~candidate.rlike(UNSPEAKABLE)
    )
    return F.when(candidate.rlike(f"^(?:{ALLOWED})$") | words, F.lit(False)).otherwise(highest_entropy(candidate, window) >= needed)


def find_secrets(docs: DataFrame, text: str = "text", window: int = 20) -> DataFrame:
    """Add ``secrets``: the spans of likely credentials, by start.

    Kinds are ``assign`` (the value has 12 characters or more), ``access``,
    ``hex`` and ``entropy``; the last are reported only where they overlap
    none of the others.  A null or empty text has no spans.  Repeated rows
    each get their spans.  An existing column ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    by_form = F.concat(
        find_spans(
            body, ASSIGNMENT, "assign", 0,
            lambda s: F.length(F.regexp_extract(s["match"], ASSIGNMENT, 2)) >= 12,
        ),
        find_spans(body, ACCESS_KEY, "access", 1),
        find_spans(body, HEX_RUN, "hex", 2),
    )

    def with_random(known: Column) -> Column:
        random = F.filter(clear_of(find_spans(body, CANDIDATE, "entropy", 3), known), lambda s: _random_enough(s["match"], window))
        return in_order(known, random)

    return with_value(docs, "secrets", let(in_order(by_form), with_random))
