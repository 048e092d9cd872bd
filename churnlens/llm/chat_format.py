"""Conversations as training text: marked turns, with a loss flag per segment.

A template says how turns are marked, whose text is learned and in which order
roles may speak.  The order is a finite-state machine that walks over the roles
of a conversation.  Strings that a tokenizer reads as control marks can occur in
what people write; there a backslash follows their first character, so a mark in
the output is always a real one, and ``read_turns`` gets every text back exactly.

Everything is built from column functions and runs inside Spark's JVM.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """How conversations are written.

    ``order`` names, for each state, the roles that may speak next and the state
    that each leads to; the walk begins in ``first_state``.  ``controls`` are all
    strings that texts must not contain unescaped, ``start`` and ``end`` included.
    """
    start: str
    end: str
    learned_roles: tuple[str, ...]
    order: dict[str, dict[str, str]]
    first_state: str
    final_states: tuple[str, ...]
    controls: tuple[str, ...]


CHAT = Template(
    start="<|im_start|>",
    end="<|im_end|>\n",
    learned_roles=("assistant",),
    order={
        "begin": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    first_state="begin",
    final_states=("answered",),
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"),
)


def _marks(template: Template, before: str) -> str:
    """A pattern for the place behind the first character of each control string,
    backslashes that are already there included; ``before`` matches that character."""
    return "|".join(before % re.escape(c[0]) + rf"(?=\\*+{re.escape(c[1:])})" for c in template.controls)


def escape(text: Column, template: Template = CHAT) -> Column:
    """Puts one more backslash behind the first character of each control string."""
    return F.regexp_replace(text, _marks(template, "%s"), r"$0\\")


def unescape(text: Column, template: Template = CHAT) -> Column:
    """Undoes ``escape``."""
    return F.regexp_replace(text, _marks(template, r"(?<=%s)\\"), "")


def _role_line(role: Column, template: Template) -> Column:
    """A role as one line, so that its text starts behind the first line break."""
    return F.replace(F.replace(escape(role, template), F.lit("~"), F.lit("~0")), F.lit("\n"), F.lit("~1"))


def _role(line: Column, template: Template) -> Column:
    return unescape(F.replace(F.replace(line, F.lit("~1"), F.lit("\n")), F.lit("~0"), F.lit("~")), template)


def _walk(turns: Column, template: Template) -> Column:
    """The state in which the roles leave the machine, and the first turn, from 1, that it doesn't allow."""
    steps = F.create_map(*(F.lit(x) for state, roles in template.order.items() for role, to in roles.items()
                           for x in (f"{state} {role}", to)))
    begin = F.struct(F.lit(template.first_state).alias("state"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("stop"))

    def step(at: Column, turn: Column) -> Column:
        # No step leads on from the empty state.
        state = F.coalesce(F.try_element_at(steps, F.concat(at["state"], F.lit(" "), turn["role"])), F.lit(""))
        seen = at["seen"] + 1
        return F.struct(state.alias("state"), seen.alias("seen"), F.coalesce(at["stop"], F.when(state == "", seen)).alias("stop"))

    return F.aggregate(turns, begin, step)


def _segments(turn: Column, template: Template) -> Column:
    """One segment for a turn that is only read; three for a learned one, with the loss on its text alone."""
    def segment(text: Column, loss: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    head = F.concat(F.lit(template.start), _role_line(turn["role"], template), F.lit("\n"))
    text, end = escape(turn["text"], template), F.lit(template.end)
    return F.when(turn["role"].isin(*template.learned_roles), F.array(segment(head, False), segment(text, True), segment(end, False))
                  ).otherwise(F.array(segment(F.concat(head, text, end), False)))


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation of a table with conv_id, turn, role and text.

    Returns conv_id; ``segments``, an array of (text, loss) that joined give the
    training text; ``in_order``, whether the machine accepts the roles; and
    ``stop``, the first turn, from 1, that it doesn't allow (null if each is
    allowed).  Conversations out of order are written all the same, so that the
    caller decides about them.

    Turns follow ``turn``, those without one last, then role and text.  A null
    role or text counts as empty, a repeated row as a turn of its own, and a row
    without conv_id as a conversation of its own.  Other columns are ignored.  A
    conversation is one row, so it must fit into a task's memory.
    """
    row = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    whole = (turns.select("conv_id", alone.alias("alone"), row.alias("turn")).groupBy("conv_id", "alone")
             .agg(F.array_sort(F.collect_list("turn")).alias("turns")).withColumn("end", _walk(F.col("turns"), template)))
    return whole.select("conv_id", F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
                        F.col("end.state").isin(*template.final_states).alias("in_order"),
                        F.col("end.stop").alias("stop"))


def training_text(segments: Column) -> Column:
    """The whole text of a conversation, as a tokenizer gets it."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: Template = CHAT) -> Column:
    """What stands under the loss mask, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")


def read_turns(text: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) of a conversation's training text."""
    def turn(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        return F.struct(_role(F.substring(line, F.lit(len(template.start) + 1), F.length(line)), template).alias("role"),
                        unescape(F.substring(part, F.length(line) + 2, F.length(part)), template).alias("text"))

    parts = F.split(text, re.escape(template.end))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)
