"""Conversations as training text: turns checked by a finite-state machine and set by a template.

The template says how a turn is marked, which roles may follow which, and whose words the model
learns from. Texts are escaped so that nothing a speaker says can pass for a mark, and the original
can always be read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every mark starts with this. Inside texts it is followed by one more bar, in marks by a letter.
_MARK = "<|"
_ESCAPED = "<||"
_NEWLINE_IN_ROLE = "<|n|>"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, roles under the loss, and the turn order as (state, role) to next state.

    ``opening``, the role, ``heading_end``, the text and ``closing`` make a turn. Opening and closing
    marks start with ``<|`` and a letter. A conversation starts in state ``start`` and is complete
    in one of ``final``.
    """

    opening: str = "<|im_start|>"
    heading_end: str = "\n"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "system",
            ("start", "user"): "user",
            ("system", "user"): "user",
            ("user", "assistant"): "assistant",
            ("assistant", "user"): "user",
        }
    )
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    return F.replace(text, F.lit(_MARK), F.lit(_ESCAPED))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit(_ESCAPED), F.lit(_MARK))


def _final_state(turns: Column, template: ChatTemplate) -> Column:
    """State of the machine after the last turn; null once a role came out of turn."""
    steps = F.create_map(*[F.lit(x) for (state, role), after in template.order.items() for x in (f"{state} {role}", after)])
    return F.aggregate(turns, F.lit("start"), lambda state, turn: F.try_element_at(steps, F.concat(state, F.lit(" "), turn["role"])))


def format_conversations(
    rows: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``segments`` of (text, loss), ``formatted`` and ``in_order``.

    The segments in order make up the formatted text; ``loss`` marks what the model learns from.
    Turns are sorted by number, then role and text; null numbers come first and repeated rows stay.
    A null text or role is empty. ``in_order`` is false when a role breaks the template's turn order
    or the conversation is incomplete; such conversations are formatted all the same. Rows without
    a conversation id form one conversation.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    turns = rows.groupBy(id_col).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        heading = F.concat(F.lit(template.opening), F.replace(escape(t["role"]), F.lit("\n"), F.lit(_NEWLINE_IN_ROLE)), F.lit(template.heading_end))
        return F.array(
            segment(heading, F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.closing), F.lit(False)),
        )

    return turns.select(
        id_col,
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.coalesce(_final_state(F.col("turns"), template).isin(*template.final), F.lit(False)).alias("in_order"),
    ).select(id_col, "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "in_order")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.heading_end, 1)
        before = F.length(role) + len(template.heading_end)
        text = F.substring(part, before + 1, F.length(part) - before - len(template.closing))
        return F.struct(unescape(F.replace(role, F.lit(_NEWLINE_IN_ROLE), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, rf"\Q{template.opening}\E")
    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss, in order and as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
