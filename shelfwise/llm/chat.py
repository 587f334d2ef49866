"""Conversations formatted for training by a declarative template.

The template names the marks around roles and texts, the roles whose texts are
learned, and which role may follow which: a finite-state machine that checks
the order of turns.  A mark inside a text is made harmless by a backslash,
which reading back removes.  Only built-in functions run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks start with ``<|`` and end with ``|>`` plus optional white space.

    ``follows`` gives the states of the turn check: the last role ("start"
    before the first) and the roles it may be followed by.  A conversation is
    in order if it ends in one of ``last``.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("start", ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user",)),
    )
    last: tuple[str, ...] = ("assistant",)


DEFAULT_TEMPLATE = ChatTemplate()


def escape(text: Column) -> Column:
    """Add a backslash between ``<`` and ``|``, so no mark can appear."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def in_order(roles: Column, template: ChatTemplate) -> Column:
    """Whether the roles take the state machine from start to a last state."""
    steps = [f"{state}>{role}" for state, roles_after in template.follows for role in roles_after]
    state = F.aggregate(
        roles,
        F.lit("start"),
        lambda state, role: F.when(F.concat(state, F.lit(">"), role).isin(steps), role).otherwise(F.lit("wrong")),
    )
    return state.isin(list(template.last))


def format_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """One row per conversation: its id, ``segments``, ``formatted``, ``in_order``.

    ``segments`` are the pieces of the formatted text in order, each with a
    ``loss`` flag that is true for the texts of learned roles only.  Turns are
    ordered by number (null first), equal numbers by role, then text.  Null
    roles and texts count as empty; rows with a null id form one conversation.
    Conversations out of order are formatted too; repeated rows are turns of
    their own; other columns are ignored.
    """
    empty = F.lit("")
    said = turns.select(
        turns[id_col].alias("id"),
        F.struct(
            turns[turn_col].alias("turn"),
            F.coalesce(turns[role_col], empty).alias("role"),
            F.coalesce(turns[text_col], empty).alias("text"),
        ).alias("said"),
    )
    grouped = said.groupBy("id").agg(F.array_sort(F.collect_list("said")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of_turn(turn: Column) -> Column:
        head = F.concat(F.lit(template.turn), escape(turn["role"]), F.lit(template.text))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(list(template.learned))),
            segment(F.lit(template.end), F.lit(False)),
        )

    segments = grouped.select(
        "id", F.flatten(F.transform("turns", of_turn)).alias("segments"), in_order(F.col("turns.role"), template).alias("ok")
    )
    return segments.select(
        F.col("id").alias(id_col), "segments", F.array_join("segments.text", "").alias("formatted"), F.col("ok").alias("in_order")
    )


def read_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    between = F.lit(template.text)

    def turn(part: Column) -> Column:
        at = F.instr(part, between)
        text = F.substring(part, at + len(template.text), F.length(part) - at - len(template.text + template.end) + 1)
        return F.struct(unescape(F.substring(part, F.lit(1), at - 1)).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, rf"\Q{template.turn}\E")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give counts and digests of what
    was read: all turns, and the texts under the loss flags."""
    done = format_conversations(turns)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = done.select("conv_id", "formatted", "in_order", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
