"""Format conversations for training from a declarative template.

A template says how each role's turns are marked, which of them the loss covers
and which role may follow which. A finite-state machine over the roles checks
the order. Control strings inside texts are broken by a backslash, so the output
can always be read back exactly. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RoleFormat:
    """Control strings around a role's text, whether the loss covers the text, and the roles that may follow."""

    begin: str
    end: str
    loss: bool
    followed_by: tuple[str, ...]


@dataclass(frozen=True)
class ChatTemplate:
    """Formats by role, the roles that may open a conversation, and the marks of any other role.

    A turn of another role, null included, is written with its name and never
    has a loss. No control string may begin with another one or hold a backslash.
    """

    roles: dict[str, RoleFormat]
    first: tuple[str, ...]
    name_begin: str = "[ROLE]"
    name_end: str = "[/ROLE]"
    other_end: str = "[/TURN]"

    @property
    def controls(self) -> list[str]:
        own = [mark for role in self.roles.values() for mark in (role.begin, role.end)]
        return [*own, self.name_begin, self.name_end, self.other_end]


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>", False, ("user",)),
        "user": RoleFormat("[INST]", "[/INST]", False, ("assistant",)),
        "assistant": RoleFormat("<s>", "</s>", True, ("user",)),
    },
    first=("system", "user"),
)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double each backslash, and put one after the first character of each control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in template.controls:
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _by_role(role: Column, template: ChatTemplate, choose, other: Column) -> Column:
    chosen = other
    for name, how in template.roles.items():
        chosen = F.when(role == name, choose(how)).otherwise(chosen)
    return chosen


def _order_is_valid(turns: Column, template: ChatTemplate) -> Column:
    """Walk the roles through the machine whose state is the last role; a step that it lacks ends in no state."""
    steps = [("", role) for role in template.first]
    steps += [(name, after) for name, how in template.roles.items() for after in how.followed_by]
    allowed = F.array(*[F.lit(f"{state}>{role}") for state, role in steps])
    state = F.aggregate(turns, F.lit(""), lambda state, turn: F.when(
        F.array_contains(allowed, F.concat(state, F.lit(">"), F.coalesce(turn["role"], F.lit("")))), turn["role"]))
    return state.isNotNull()


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, text).

    Returns conv_id; valid_order; segments, the output's pieces in order as
    (text, loss); and formatted, the pieces joined. Turns are ordered by number,
    then role and text, null first; repeated rows stay repeated. A null text is
    empty. Conversations in a wrong order are formatted like all others.
    """
    text = escape(F.coalesce("text", F.lit("")), template)
    role = F.coalesce("role", F.lit(""))
    named = F.concat(F.lit(template.name_begin), escape(role, template), F.lit(template.name_end))
    pieces = F.array(
        F.struct(_by_role(role, template, lambda how: F.lit(how.begin), named).alias("text"), F.lit(False).alias("loss")),
        F.struct(text.alias("text"), _by_role(role, template, lambda how: F.lit(how.loss), F.lit(False)).alias("loss")),
        F.struct(_by_role(role, template, lambda how: F.lit(how.end), F.lit(template.other_end)).alias("text"),
                 F.lit(False).alias("loss")))
    gathered = (turns.select("conv_id", F.struct("turn", "role", "text", pieces.alias("pieces")).alias("one"))
                .groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("turns")))
    segments = F.flatten(F.transform("turns", lambda turn: turn["pieces"]))
    return (gathered.select("conv_id", _order_is_valid(F.col("turns"), template).alias("valid_order"), segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda piece: piece["text"]), "")))


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """The turns of a formatted conversation as an array of (role, text); a null role comes back empty."""
    ends = [how.end for how in template.roles.values()] + [template.other_end]
    turn = "(?s).+?(?:" + "|".join(re.escape(end) for end in ends) + ")"

    def inner(whole: Column, begin: Column, end: str) -> Column:
        return unescape(F.substring(whole, begin + 1, F.char_length(whole) - begin - len(end)))

    def parse(whole: Column) -> Column:
        name = F.substring_index(whole, template.name_end, 1)
        begin = F.char_length(name) + len(template.name_end)
        parsed = F.struct(unescape(F.substring(name, F.lit(len(template.name_begin) + 1), F.char_length(name))).alias("role"),
                          inner(whole, begin, template.other_end).alias("text"))
        for role, how in template.roles.items():
            known = F.struct(F.lit(role).alias("role"), inner(whole, F.lit(len(how.begin)), how.end).alias("text"))
            parsed = F.when(F.startswith(whole, F.lit(how.begin)), known).otherwise(parsed)
        return parsed

    return F.transform(F.regexp_extract_all(formatted, F.lit(turn), F.lit(0)), parse)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back from the output and sum up what was read."""
    found = format_conversations(turns).withColumn("read", read_turns(F.col("formatted")))
    lines = F.transform("read", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    loss = F.transform(F.filter("segments", lambda piece: piece["loss"]), lambda piece: unescape(piece["text"]))
    found = found.withColumn("loss", F.array_join(loss, ""))
    return found.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid_order")
