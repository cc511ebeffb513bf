"""Formatting of conversations for training from a declarative template.

The template says which role may follow which, how a turn is marked and which
roles the loss is taken on.  A conversation becomes text segments, each with
its loss flag.  Control strings inside texts are escaped and can be restored.
Everything runs as column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``follows`` maps a role to the roles allowed after it; the empty role stands for the start.

    Markers must begin with ``<|`` and hold no white space.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )


# Stands for a line feed inside a role, which would otherwise end it.
_LINE_FEED = "<|lf|>"


def escape(text: Column) -> Column:
    """Break up every ``<|``, so that no control string is left; ``unescape`` restores the text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Per conversation ``conv_id, in_order, segments``, the segments as ``text`` and ``loss``.

    Joined, the segments are the formatted conversation; only the texts of
    ``loss_roles`` carry the loss.  ``in_order`` tells whether every turn may
    follow the one before it; other conversations are formatted all the same.
    NULL roles and texts count as empty.  Turns are taken by number, those
    without one first and equal ones by role and text; repeated rows are
    repeated turns.  Rows with a NULL id form one conversation.  A
    conversation becomes one value, so it must fit into a task.
    """
    rows = turns.select(
        F.col(conversation_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    in_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.lag("role", 1, "").over(in_turn)
    allowed = F.lit(False)
    for state, roles in template.follows.items():
        at = F.col("place") == 1 if state == "" else (F.col("place") > 1) & (F.col("before") == state)
        allowed = allowed | (at & F.col("role").isin(*roles))
    head = F.concat(F.lit(template.turn_start), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(_LINE_FEED)), F.lit("\n"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return (
        rows.select("conv_id", "role", "text", F.row_number().over(in_turn).alias("place"), before.alias("before"))
        .groupBy("conv_id")
        .agg(
            F.every(allowed).alias("in_order"),
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "place",
                        F.array(
                            segment(head, F.lit(False)),
                            segment(escape(F.col("text")), F.col("role").isin(*template.loss_roles)),
                            segment(F.lit(f"{template.turn_end}\n"), F.lit(False)),
                        ).alias("segments"),
                    )
                )
            ).alias("turns"),
        )
        .select("conv_id", "in_order", F.flatten(F.transform("turns", lambda t: t["segments"])).alias("segments"))
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``role`` and ``text`` of every turn, restored from a formatted conversation."""

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring_index(F.substring(turn, F.length(role) + 2, F.length(turn)), template.turn_end, 1)
        return F.struct(unescape(F.replace(role, F.lit(_LINE_FEED), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, "\\Q" + template.turn_start + "\\E")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), read)


def formatting_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What each formatted conversation holds, read back from its segments: turns and text under the loss, as digests."""
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    lost = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    turn_lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.select("conv_id", "in_order", whole.alias("whole"), lost.alias("lost"))
        .withColumn("read", read_turns(F.col("whole"), template))
        .select(
            "conv_id",
            F.size("read").cast("long").alias("n_turns"),
            F.sha2(turn_lines.cast("binary"), 256).alias("turns_sha256"),
            F.length("lost").cast("long").alias("loss_chars"),
            F.sha2(F.col("lost").cast("binary"), 256).alias("loss_sha256"),
            F.length("whole").cast("long").alias("formatted_chars"),
            "in_order",
        )
    )
