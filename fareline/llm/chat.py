"""Format conversations for training, with a loss mask.

A declarative template names the markers, the roles' labels, the allowed turn
order and the roles whose texts are trained on.  A finite-state machine over the
roles checks the order; every turn becomes three segments (header, text, end),
each with a loss flag.

Control strings inside texts are escaped by one backslash after their first
character, and one more wherever backslashes already stand there.  So no text
can forge a marker, and removing one backslash at each such place restores the
text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Markers, labels and turn order of a chat format.

    ``transitions`` maps a state to the roles allowed next; a role is the state
    after its turn.  A conversation is valid if it starts at ``start`` and stops
    in one of ``final``.  No marker may repeat its first character's position,
    that is, end with its own beginning.
    """

    opening: str = "### "
    label_end: str = ": "
    turn_end: str = "</turn>"
    between: str = "\n"
    other_label: str = "role="
    labels: Mapping[str, str] = field(
        default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"}
    )
    trained: tuple[str, ...] = ("assistant",)
    start: str = "start"
    final: tuple[str, ...] = ("assistant",)
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def text_controls(self) -> list[str]:
        headers = [f"{self.opening}{label}{self.label_end.rstrip()}" for label in self.labels.values()]
        return [self.turn_end, *headers, self.opening + self.other_label]


def _quoted(text: str) -> str:
    return re.sub(r"([^\w\s])", r"\\\1", text)


def escape(text: Column, controls: Iterable[str]) -> Column:
    """``text`` with every control string broken up by a backslash."""
    for c in controls:
        found = f"{_quoted(c[0])}(\\\\*){_quoted(c[1:])}"
        text = F.regexp_replace(text, found, f"{_quoted(c[0])}\\\\$1{_quoted(c[1:])}")
    return text


def unescape(text: Column, controls: Iterable[str]) -> Column:
    """The inverse of :func:`escape`."""
    for c in reversed(list(controls)):
        found = f"{_quoted(c[0])}\\\\(\\\\*){_quoted(c[1:])}"
        text = F.regexp_replace(text, found, f"{_quoted(c[0])}$1{_quoted(c[1:])}")
    return text


def is_valid_order(roles: Column, template: Template) -> Column:
    """Whether the machine accepts an array of roles."""
    steps = [F.lit(f"{state}>{role}") for state, allowed in template.transitions.items() for role in allowed]
    allowed = F.array(*steps)
    last = F.aggregate(
        roles,
        F.lit(template.start),
        lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), role)), role).otherwise(
            F.lit("refused")
        ),
    )
    return last.isin(*template.final)


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: the id, ``segments`` (``text``, ``loss``), ``formatted`` and ``valid``.

    Turns come in the order of ``turn_col``, ties by role and text; repeated rows
    stay.  A null role or text counts as empty.  Conversations in a wrong order are
    formatted too, with ``valid`` false.  Rows with a null id form one conversation.
    Other columns are not read.
    """
    row = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    grouped = turns.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    controls = template.text_controls()

    def label(role: Column) -> Column:
        known = F.when(F.lit(False), F.lit(""))
        for name, shown in template.labels.items():
            known = known.when(role == name, F.lit(shown))
        return known.otherwise(
            F.concat(F.lit(template.other_label), escape(role, [template.label_end, template.turn_end]))
        )

    def segments(turn: Column) -> Column:
        header = F.concat(F.lit(template.opening), label(turn["role"]), F.lit(template.label_end))
        return F.array(
            F.struct(header.alias("text"), F.lit(False).alias("loss")),
            F.struct(
                escape(turn["text"], controls).alias("text"), turn["role"].isin(*template.trained).alias("loss")
            ),
            F.struct(F.lit(template.turn_end + template.between).alias("text"), F.lit(False).alias("loss")),
        )

    return grouped.select(
        id_col,
        F.flatten(F.transform("turns", segments)).alias("segments"),
        is_valid_order(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
    ).select(
        id_col, "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "valid"
    )


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, as they were given."""
    end = _quoted(template.turn_end + template.between)
    pieces = F.filter(F.split(formatted, end), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        at = F.instr(piece, template.label_end)
        shown = F.substring(piece, F.lit(len(template.opening) + 1), at - 1 - len(template.opening))
        role = F.when(F.lit(False), F.lit(""))
        for name, label in template.labels.items():
            role = role.when(shown == label, F.lit(name))
        other = F.substring(shown, F.lit(len(template.other_label) + 1), F.length(shown))
        role = role.otherwise(unescape(other, [template.label_end, template.turn_end]))
        text = F.substring(piece, at + len(template.label_end), F.length(piece))
        return F.struct(role.alias("role"), unescape(text, template.text_controls()).alias("text"))

    return F.transform(pieces, turn)


def trained_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, as it was given, in order and with nothing between."""
    under = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(under, lambda s: unescape(s["text"], template.text_controls())), "")
