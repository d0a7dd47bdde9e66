"""Formatting conversations for training on the assistant's turns.

Turns are rendered with a plain-text template and packed into windows within
a token budget.  A window begins, always between turns, where the next turn
would pass what the budget leaves beside the repeated turns.  Every window
keeps the system turn and repeats a little history; the loss mask covers each
assistant turn once, in the window where it is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm.columns import let, with_value

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"


def escape(text: Column) -> Column:
    """Break up control strings so that a text cannot end or begin a turn."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.replace(text, F.lit("##"), F.lit("#\\#"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _header(role: Column) -> Column:
    # A role cannot hold the string that ends it.
    return F.concat(F.lit(TURN_START), F.replace(escape(role), F.lit(ROLE_END), F.lit(":\\ ")), F.lit(ROLE_END))


def _formatted(role: Column, text: Column) -> Column:
    return F.concat(_header(role), escape(text), F.lit(TURN_END))


def token_count(text: Column) -> Column:
    """A tokenizer-free estimate: words count by started groups of six letters,
    digits by threes, and every other sign by itself."""
    return F.regexp_count(text, F.lit("\\p{L}{1,6}|\\p{N}{1,3}|[^\\s\\p{L}\\p{N}]")).cast("long")


def _window_begins(said: Column, budget: int, history_turns: int) -> Column:
    """Where windows begin: ``at`` (from 1), and how many ``system`` and ``history`` turns are repeated there."""

    def tokens(at: Column) -> Column:
        return F.get(said, at - 1)["tokens"]

    def begin(at: Column) -> Column:
        system = F.when((at > 1) & (said[0]["role"] == "system"), 1).otherwise(0)
        needed = tokens(at) + F.when(system == 1, tokens(F.lit(1))).otherwise(0)
        room = F.least(F.lit(budget // 4), budget - needed)
        history, repeated = F.lit(0), F.lit(0).cast("long")
        before = F.lit(0).cast("long")
        for back in range(1, history_turns + 1):
            before = before + tokens(at - back)
            fits = (at - back > system) & (before <= room)
            history, repeated = F.when(fits, back).otherwise(history), F.when(fits, before).otherwise(repeated)
        return F.struct(
            (needed + repeated).alias("used"),
            F.struct(at.alias("at"), system.alias("system"), history.alias("history")).alias("begin"),
        )

    def take(state: Column, at: Column) -> Column:
        used = state["used"] + tokens(at)
        return F.when(used <= budget, F.struct(used.alias("used"), state["begins"].alias("begins"))).otherwise(
            let(begin(at), lambda b: F.struct(b["used"].alias("used"), F.concat(state["begins"], F.array(b["begin"])).alias("begins")))
        )

    # Nothing fits into the window before the first.
    none = F.struct(F.lit(budget + 1).cast("long").alias("used"), F.array().cast("array<struct<at:int,system:int,history:int>>").alias("begins"))
    return F.aggregate(F.sequence(F.lit(1), F.size(said)), none, take, lambda s: s["begins"])


def training_windows(
    conversations: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
) -> DataFrame:
    """Pack conversations into formatted windows.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Returns one row per window: ``conv_id``,
    ``window`` (ascending along the conversation), ``formatted``,
    ``n_context`` (leading turns repeated from earlier windows) and ``loss``,
    the spans of the new assistant texts in ``formatted`` (code points, end
    exclusive).

    A window has at most ``budget`` tokens as formatted, template included.
    Every window after the first begins with the conversation's first turn if
    that is a system turn, then repeats up to ``history_turns`` turns while they
    fit into a quarter of the budget; new turns fill the rest.  No turn is ever
    cut: one too long to fit beside the system turn is the only new turn of its
    window, without history, and only such a window exceeds the budget.

    Null roles and texts are empty; a null ``conv_id`` is a conversation of
    its own.  Turns are taken by ``turn``, nulls first, then by role and text;
    repeated rows are separate turns.  A task holds one conversation at a time.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), text.alias("text"), token_count(_formatted(role, text)).alias("tokens"))
    chats = conversations.select("conv_id", turn.alias("said")).groupBy("conv_id").agg(F.collect_list("said").alias("said"))
    chats = with_value(chats, "said", F.sort_array("said"))
    chats = with_value(chats, "begins", _window_begins(F.col("said"), budget, history_turns))

    def fill(begin: Column, i: Column) -> Column:
        until = F.coalesce(F.get(F.col("begins"), i + 1)["at"], F.size("said") + 1)
        first = begin["at"] - begin["history"]
        system = F.slice("said", F.lit(1), begin["system"])
        turns = F.concat(system, F.slice("said", first, until - first))
        n_context = begin["system"] + begin["history"]
        return F.struct(
            (i + 1).cast("long").alias("window"),
            F.transform(turns, lambda t, j: F.struct((j >= n_context).alias("new"), t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        )

    windows = chats.select("conv_id", F.inline(F.transform("begins", fill)))

    def render(state: Column, t: Column) -> Column:
        head, body = _header(t["role"]), escape(t["text"])
        start = state["at"] + F.length(head)
        end = start + F.length(body)
        target = t["new"] & (t["role"] == "assistant")
        return F.struct(
            (end + len(TURN_END)).alias("at"),
            F.when(target, F.concat(state["loss"], F.array(F.struct(start.alias("start"), end.alias("end")))))
            .otherwise(state["loss"])
            .cast("array<struct<start:int,end:int>>")
            .alias("loss"),
        )

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return windows.select(
        "conv_id",
        "window",
        F.array_join(
            F.transform("turns", lambda t: _formatted(t["role"], t["text"])), ""
        ).alias("formatted"),
        F.size(F.filter("turns", lambda t: ~t["new"])).alias("n_context"),
        F.aggregate("turns", empty, render, lambda s: s["loss"]).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted window, unescaped: array of (role, text)."""
    marked = F.split(formatted, TURN_END, -1)

    def parse(turn: Column) -> Column:
        cut = F.locate(ROLE_END, turn)
        return F.struct(
            unescape(F.substring(turn, F.lit(len(TURN_START) + 1), cut - len(TURN_START) - 1)).alias("role"),
            unescape(F.substring(turn, cut + len(ROLE_END), F.length(turn))).alias("text"),
        )

    return F.transform(let(marked, lambda m: F.slice(m, F.lit(1), F.size(m) - 1)), parse)


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(
        F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), ""
    )
