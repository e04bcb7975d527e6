"""Conversations as training text, with the parts to learn from marked.

A template states, as data, how each role's turns are marked, which texts count
towards the loss, and which role may follow which.  The transitions form a
finite-state machine that finds the first turn out of order.  Texts may hold the
template's own control strings; these are escaped, so that a text can never end
its turn or open another, and the turns can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import stored


@dataclass(frozen=True)
class Turn:
    """The marks before and after a role's text, and whether models learn the text."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Turns by role, and the roles that may follow each state.

    A state is the role of the latest turn, or "start".  Roles without an entry
    of their own take ``other``, with their name written between its two marks.
    At most one role has no mark before its text.
    """

    turns: dict[str, Turn]
    follows: dict[str, tuple[str, ...]]
    other: tuple[str, str, str] = ("[ROLE] ", " [TEXT] ", " [/TEXT]")
    controls: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        marks = [m.strip() for t in self.turns.values() for m in (t.before, t.after)] + [m.strip() for m in self.other]
        controls = tuple(sorted({m for m in marks if m}))
        heads = {c[0] for c in controls}
        if any(len(c) < 2 or "\\" in c or heads & set(c[1:]) for c in controls):
            raise ValueError("a mark needs two characters, no backslash, and no mark's first character further on")
        if any(not t.after.strip() for t in self.turns.values()) or sum(not t.before for t in self.turns.values()) > 1:
            raise ValueError("every turn needs a mark after it, and all but one role a mark before it")
        object.__setattr__(self, "controls", controls)


INSTRUCTIONS = Template(
    turns={
        "system": Turn("[SYS] ", " [/SYS]"),
        "user": Turn("[INST] ", " [/INST]"),
        "assistant": Turn("", "</s>", loss=True),
    },
    follows={"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def _inside(template: Template) -> tuple[str, str]:
    """Patterns for what is around a control string's second place."""
    heads = "".join(re.escape(h) for h in sorted({c[0] for c in template.controls}))
    tails = "|".join(re.escape(c[1:]) for c in template.controls)
    return f"(?<=[{heads}])", rf"(?=\\*(?:{tails}))"


def escaped(text: Column, template: Template) -> Column:
    """``text`` with one more backslash after the first character of each control string."""
    return F.regexp_replace(text, "".join(_inside(template)), r"\\")


def unescaped(text: Column, template: Template) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"\\".join(_inside(template)), "")


def turn_segments(role: Column, text: Column, template: Template) -> Column:
    """One turn as segments: its marks and its escaped text, each with a loss flag."""
    segment = lambda t, loss: F.struct(t.alias("text"), F.lit(loss).alias("loss"))
    name, middle, end = template.other
    result = F.array(
        segment(F.concat(F.lit(name), escaped(role, template), F.lit(middle)), False),
        segment(escaped(text, template), False),
        segment(F.lit(end), False),
    )
    for known, turn in template.turns.items():
        own = F.array(segment(F.lit(turn.before), False), segment(escaped(text, template), turn.loss), segment(F.lit(turn.after), False))
        result = F.when(role == known, own).otherwise(result)
    return result


def first_disorder(roles: Column, template: Template) -> Column:
    """The number, from 0, of the first turn whose role may not stand there; null if none."""
    allowed = F.array(*(F.array(F.lit(state), F.lit(role)) for state, roles in template.follows.items() for role in roles))
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("turn"), F.lit(None).cast("int").alias("wrong"))

    def step(at: Column, role: Column) -> Column:
        fits = F.array_contains(allowed, F.array(at["state"], role))
        wrong = F.coalesce(at["wrong"], F.when(~fits, at["turn"]))
        return F.struct(role.alias("state"), (at["turn"] + 1).alias("turn"), wrong.alias("wrong"))

    return F.aggregate(roles, start, step, lambda at: at["wrong"])


def format_conversations(
    turns: DataFrame, template: Template = INSTRUCTIONS,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: conv_id, disorder and segments (text, loss).

    ``disorder`` is the number of the first turn out of order, null if there is
    none; such conversations are formatted all the same, so callers decide.
    Turns go by their number, those without one first; turns that share a number
    go by role and text.  Null roles and texts count as empty, and rows without
    a conv_id form one conversation.  A conversation becomes one row, so it must
    fit a task, as it must fit a model's context.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).alias("one"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("all"))
    return whole.select(
        "conv_id",
        first_disorder(F.col("all.role"), template).alias("disorder"),
        F.flatten(F.transform("all", lambda t: turn_segments(t["role"], t["text"], template))).alias("segments"),
    )


def read_turns(formatted: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns (role, text) that a formatted conversation's whole text holds."""
    name, middle, end = template.other
    ends = "|".join(re.escape(e) for e in sorted({t.after for t in template.turns.values()} | {end}, key=len, reverse=True))
    pieces = F.split(formatted, ends)

    def turn(piece: Column) -> Column:
        make = lambda role, text: F.struct(unescaped(role, template).alias("role"), unescaped(text, template).alias("text"))
        bare = next((role for role, t in template.turns.items() if not t.before), "")
        result = make(F.lit(bare), piece)
        named = F.split(F.substring(piece, len(name) + 1, 2**31 - 1), re.escape(middle), 2)
        result = F.when(piece.startswith(name), make(F.get(named, F.lit(0)), F.get(named, F.lit(1)))).otherwise(result)
        for role, t in template.turns.items():
            if t.before:
                text = F.substring(piece, len(t.before) + 1, 2**31 - 1)
                result = F.when(piece.startswith(t.before), make(F.lit(role), text)).otherwise(result)
        return result

    # After the last turn's end mark nothing follows.
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_digests(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Format conversations, store them, and sum up what the stored text holds.

    Columns: conv_id; n_turns and turns_sha256 (role and text of every turn, a
    line feed after each) as read back; loss_chars and loss_sha256 of the texts
    to learn, unescaped and without anything between them; formatted_chars; and
    disorder, see ``format_conversations``.
    """
    kept = stored(format_conversations(turns, template), "formatted_conversations")
    text = F.array_join("segments.text", "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return kept.select("conv_id", "disorder", text.alias("whole"), learned.alias("learned")).withColumn("turns", read_turns(F.col("whole"), template)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"),
        "disorder",
    )
