"""Format conversations for training, with a loss flag on every segment.

A template states, for each role, the marks around its text and whether the
text is learned, and which role may follow which.  A finite-state machine runs
over the roles of a conversation to check the order of its turns.  Control
strings inside texts are broken up by a backslash, so a text can never open or
close a turn, and ``parse_turns`` gives back every text as it was.

Everything is built from Spark SQL functions.  A conversation is one row of the
result, so one conversation, however long, is put together in one task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    before: str
    after: str
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """Marks of each role, and the roles that may follow ``""`` (the start) and each role."""

    roles: dict[str, Role] = field(default_factory=lambda: {
        "system": Role("[SYS]", "[/SYS]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("<s>", "</s>", learned=True),
    })
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    #: Around the name of any other role, and behind its text.
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def controls(self) -> list[str]:
        """All control strings.  Each one's first character occurs nowhere else in it."""
        return [c for r in self.roles.values() for c in (r.before, r.after)] + list(self.other)


TEMPLATE = Template()


def _any(strings: list[str]) -> str:
    return "|".join(re.escape(s) for s in strings)


def escape(text: Column, template: Template = TEMPLATE) -> Column:
    """Double backslashes, and put one behind the first character of control strings."""
    heads = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in template.controls())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({heads})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _pick(role: Column, template: Template, choose, other: Column) -> Column:
    chosen = other
    for name, marks in template.roles.items():
        chosen = F.when(role == name, F.lit(choose(marks))).otherwise(chosen)
    return chosen


def _segments(turn: Column, template: Template) -> Column:
    """``text, loss`` for the mark before a turn, its text and the mark behind it."""
    role, (open_name, close_name, close) = turn["role"], template.other
    named = F.concat(F.lit(open_name), escape(role, template), F.lit(close_name))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.array(
        part(_pick(role, template, lambda r: r.before, named), F.lit(False)),
        part(escape(turn["text"], template), _pick(role, template, lambda r: r.learned, F.lit(False))),
        part(_pick(role, template, lambda r: r.after, F.lit(close)), F.lit(False)))


def _first_error(roles: Column, template: Template) -> Column:
    """Index of the first turn whose role may not follow the one before; null if all may."""
    allowed = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("turn"), F.lit(None).cast("int").alias("error"))
    step = lambda s, role: F.struct(
        role.alias("state"), (s["turn"] + 1).alias("turn"),
        F.coalesce(s["error"], F.when(~F.array_contains(allowed, F.concat(s["state"], F.lit(">"), role)), s["turn"]))
        .alias("error"))
    return F.aggregate(roles, start, step, lambda s: s["error"])


def format_conversations(
    turns: DataFrame, template: Template = TEMPLATE, *,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """``conversation, segments, formatted, first_error``, one row for each conversation.

    ``segments`` is an array of ``text`` and ``loss``; ``formatted`` is all their
    texts.  Turns go by number, unnumbered ones first, equal numbers by role and
    text, and repeated rows stay.  Null roles and texts are empty strings.  A
    conversation whose turns are out of order is formatted like any other.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), empty(role_col).alias("role"), empty(text_col).alias("text"))
    ordered = turns.groupBy(F.col(id_col).alias("conversation")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select(
        "conversation",
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
        _first_error(F.col("turns.role"), template).alias("first_error"),
    ).select("conversation", "segments", F.array_join("segments.text", "").alias("formatted"), "first_error")


def parse_turns(formatted: Column, template: Template = TEMPLATE) -> Column:
    """The ``role`` and ``text`` of every turn in a formatted conversation."""
    open_name, close_name, close = template.other
    before = f"{_any([r.before for r in template.roles.values()])}|{re.escape(open_name)}.*?{re.escape(close_name)}"
    after = _any([r.after for r in template.roles.values()] + [close])
    pattern = F.lit(f"(?s)({before})(.*?)(?:{after})")
    names = F.regexp_extract_all(formatted, pattern, F.lit(1))
    other = lambda mark: unescape(
        F.substring(mark, F.lit(len(open_name) + 1), F.length(mark) - len(open_name) - len(close_name)))

    def role(mark: Column) -> Column:
        name = other(mark)
        for known, marks in template.roles.items():
            name = F.when(mark == marks.before, F.lit(known)).otherwise(name)
        return name

    return F.zip_with(
        names, F.regexp_extract_all(formatted, pattern, F.lit(2)),
        lambda mark, text: F.struct(role(mark).alias("role"), unescape(text).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss flag, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Per conversation, digests of its turns and of the learned text, read back from the output."""
    formatted = format_conversations(turns, template)
    parsed = formatted.select("*", parse_turns(F.col("formatted"), template).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "first_error")
