"""Conversations as training texts with a loss mask.

A conversation's turns are collected, sorted and written one after another;
adjacent turns of one role share a header.  Control strings inside texts get
a backslash after their first character, which reading back removes, so no
text can open or close a turn.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
#: The template's marks and the control strings of other common chat templates.
CONTROL = (START, BODY, NEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_FIRST = "([" + "".join(re.escape(c) for c in sorted({c[0] for c in CONTROL})) + "])"
_REST = "(" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of every control string."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def format_chats(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: id, formatted, segments.

    ``segments`` cuts ``formatted`` into pieces and says of each whether its
    text is learned (``loss``): exactly the texts of ``learned_role``.  Turns
    stand in order of turn number, role and text, missing numbers first; null
    roles and texts count as empty; repeated rows stay.  A conversation is one
    output value and so must fit a task; an empty table gives no rows.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))

    def piece(text: Column, loss: Column | None = None) -> Column:
        return F.struct(text.alias("text"), (F.lit(False) if loss is None else loss).alias("loss"))

    def written(t: Column, i: Column) -> Column:
        def same_role(other: Column) -> Column:
            return F.coalesce(F.get("_turns", other)["role"] == t["role"], F.lit(False))

        head = F.when(same_role(i - 1), F.lit(NEXT)).otherwise(F.concat(F.lit(START), escape(t["role"]), F.lit(BODY)))
        tail = F.when(same_role(i + 1), F.lit("")).otherwise(F.lit(END + "\n"))
        return F.array(piece(head), piece(escape(t["text"]), t["role"] == learned_role), piece(tail))

    segments = F.flatten(F.transform("_turns", written))
    return (sorted_turns.select(id_col, segments.alias("segments"))
            .select(id_col, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: an array of (role, text)."""
    runs = F.split(formatted, re.escape(END + "\n"), -1)

    def turns(run: Column) -> Column:
        parts = F.split(run, re.escape(BODY), -1)
        role = unescape(F.substring(F.get(parts, F.lit(0)), len(START) + 1, 1 << 30))
        return F.transform(F.split(F.get(parts, F.lit(1)), re.escape(NEXT), -1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(runs, F.lit(1), F.size(runs) - 1), turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as the turns had it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
