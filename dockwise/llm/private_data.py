"""Finding personal data by weak supervision.

Emails, IP addresses, card and phone numbers with an unmistakable form are
always reported.  Looser candidates (national phone numbers, spelled-out
emails, identity and account numbers) are put to a vote: labelers look at a
candidate's form, at gazetteers and at the words before it.
Expectation-maximisation estimates how reliable each labeler is from how they
agree, without labelled data, and the resulting probabilities train a
logistic classifier that has the last word on every loose candidate.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dockwise.llm.columns import let, with_value
from dockwise.llm.spans import find_spans, in_order

# A match can start only where a run of its first characters starts, or where
# the match before it ended; saying so keeps the search linear.
EMAIL = (
    "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++"
)
IP = "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}"
CARD = "[0-9](?:[\\x20-]?[0-9])++"
PHONE = "\\+[0-9][\\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "contact")

# Loose candidates: spelled-out emails, national phone numbers, identity
# numbers in groups of 3-2-4 and international account numbers.
LOOSE = (
    "\\b[A-Za-z0-9._%+-]{1,64}\\x20?[\\[(]at[\\])]\\x20?[A-Za-z0-9-]{1,63}\\x20?(?:[\\[(]dot[\\])]|\\.)\\x20?[A-Za-z]{2,}"
    "|(?<![0-9+(-])\\([0-9]{3}\\)\\x20?[0-9]{3}[\\x20-][0-9]{4}(?![0-9-])"
    "|(?<![0-9+-])[0-9]{3}-[0-9]{2,3}-[0-9]{4}(?![0-9-])"
    "|\\b[A-Z]{2}[0-9]{2}(?:\\x20?[A-Z0-9]{4}){3,7}\\b"
)
DOMAIN_ENDS = "(com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|ch|at|be|pl|us|ca|au)"
ACCOUNT_COUNTRIES = "(AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)"
CONTEXT = (
    "phone|tel|call|fax|mobile|cell|contact|mail|write to|reach|address|ssn|social security|iban|account|passport"
    "|telefon|anruf|konto|appel|compte|correo|llam|cuenta"
)
BEFORE = 40  # characters before a candidate that the context labeler reads
VOTES = ("form", "gazetteer", "context")


def _luhn(number: Column) -> Column:
    digits = F.reverse(F.filter(F.split(number, ""), lambda c: c.rlike("^[0-9]$")))
    doubled = F.transform(
        digits,
        lambda d, i: let(d.cast("int") * (1 + i % 2), lambda x: F.when(x > 9, x - 9).otherwise(x)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _n_digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


def firm_spans(text: Column) -> Column:
    """The spans whose form alone settles it."""
    none = F.array().cast("array<struct<kind:string,rank:int,start:int,end:int,match:string>>")
    return F.concat(
        F.when(F.contains(text, F.lit("@")), find_spans(text, EMAIL, "email", 0)).otherwise(none),
        find_spans(text, IP, "ip", 1, lambda s: ~s["match"].rlike("(?:^|\\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\\.|$)")),
        find_spans(
            text, CARD, "card", 2,
            lambda s: F.when(F.length(s["match"]) >= 14, _n_digits(s["match"]).between(14, 19) & _luhn(s["match"])),
        ),
        find_spans(text, PHONE, "phone", 3, lambda s: _n_digits(s["match"]).between(10, 15)),
    )


def votes(candidate: Column, before: Column) -> Column:
    """What each labeler says about a candidate: 1 personal, 0 not, per VOTES."""
    form = candidate.rlike("^\\([2-9][0-9]{2}\\)|^[0-9]{3}-[0-9]{3}-|@|[\\[(]at[\\])]|^[A-Z]{2}[0-9]{2}|^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)")
    gazetteer = candidate.rlike(
        f"(?i:{DOMAIN_ENDS})$|^{ACCOUNT_COUNTRIES}[0-9]{{2}}|^\\(?[2-9](?!11)[0-8][0-9]\\)?[\\x20-]?[2-9]"
    )
    context = F.lower(before).rlike(CONTEXT)
    return F.struct(*(v.cast("double").alias(n) for v, n in zip((form, gazetteer, context), VOTES)))


def estimate_reliability(patterns: list[Row], rounds: int = 50) -> dict[tuple, float]:
    """Expectation-maximisation over counted vote patterns.

    ``patterns`` has one row per combination of votes with its ``count``, so
    at most 2 ** len(VOTES) rows.  Returns each combination's probability of being
    personal data.  Starts from the view that a labeler is right four times in five.
    """
    share, hit, false = 0.5, dict.fromkeys(VOTES, 0.8), dict.fromkeys(VOTES, 0.2)
    belief: dict[tuple, float] = {}
    for _ in range(rounds):
        for row in patterns:
            yes, no = math.log(share), math.log(1 - share)
            for v in VOTES:
                yes += math.log(hit[v] if row[v] else 1 - hit[v])
                no += math.log(false[v] if row[v] else 1 - false[v])
            belief[tuple(row[v] for v in VOTES)] = 1 / (1 + math.exp(no - yes))
        weight = [(row, row["count"], belief[tuple(row[v] for v in VOTES)]) for row in patterns]
        personal = sum(n * p for _, n, p in weight)
        other = sum(n * (1 - p) for _, n, p in weight)
        # One imagined vote each way keeps every rate inside (0, 1).
        share = (personal + 1) / (personal + other + 2)
        for v in VOTES:
            hit[v] = (sum(n * p for r, n, p in weight if r[v]) + 4) / (personal + 5)
            false[v] = (sum(n * (1 - p) for r, n, p in weight if r[v]) + 1) / (other + 5)
    return belief


def train_classifier(candidates: DataFrame) -> tuple[float, dict[str, float]]:
    """Intercept and weights of the span classifier.

    ``candidates`` has the vote columns.  Only their counted combinations
    leave the executors.  Without candidates the classifier is a majority vote.
    """
    patterns = candidates.groupBy(*VOTES).count().collect()
    if not patterns:
        return -1.5, dict.fromkeys(VOTES, 1.0)
    belief = estimate_reliability(patterns)
    rows = []
    for row in patterns:
        at = tuple(row[v] for v in VOTES)
        rows += [(*at, 1.0, row["count"] * belief[at] + 1e-3), (*at, 0.0, row["count"] * (1 - belief[at]) + 1e-3)]
    training = candidates.sparkSession.createDataFrame(rows, [*VOTES, "label", "weight"]).coalesce(1)
    vectors = VectorAssembler(inputCols=list(VOTES), outputCol="features").transform(training)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, standardization=False, maxIter=30).fit(vectors)
    return float(model.intercept), dict(zip(VOTES, map(float, model.coefficients)))


def find_private_data(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``private_data``: the spans of personal data, by start.

    Kinds are ``email``, ``ip``, ``card`` (14 to 19 digits with a valid check
    digit), ``phone`` (10 to 15 digits after a plus sign) and ``contact``: a
    loose candidate, clear of the others, that the classifier holds for
    personal with a probability of ``threshold`` or more.

    The vote counts are taken over all rows.  A null or empty text has no
    spans.  Repeated rows each get their spans and each have a say.  An
    existing column ``private_data`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def loose(source: Column) -> Column:
        def with_votes(s: Column) -> Column:
            start = F.greatest(s["start"] - BEFORE, F.lit(0))
            return s.withField("votes", votes(s["match"], F.substring(source, start + 1, s["start"] - start)))

        return F.transform(find_spans(source, LOOSE, "contact", 4), with_votes)

    candidates = docs.select(F.explode(loose(body)).alias("s")).select("s.votes.*")
    intercept, weights = train_classifier(candidates)
    cut = math.log(threshold / (1 - threshold))

    def personal(s: Column) -> Column:
        score = F.lit(intercept)
        for name, weight in weights.items():
            score = score + weight * s["votes"][name]
        return score >= cut

    def with_loose(firm: Column) -> Column:
        more = F.filter(loose(body), lambda s: personal(s) & ~F.exists(firm, lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])))
        return in_order(firm, F.transform(more, lambda s: s.dropFields("votes")))

    return with_value(docs, "private_data", let(firm_spans(body), with_loose))
