"""Turn chat logs into training text with a loss mask, with built-in functions only.

A log has one row per event: ``conv_id``, ``turn`` and ``message_id`` name the message and give its
place, ``sequence`` orders the events, and ``event``, ``role`` and ``text`` say what happened.

==============  ======================================================================
``message``     the message is posted with this text
``delta``       this streamed text is appended
``edit``        the author replaces the text
``regenerate``  the answer so far is discarded, and a new one starts with this text
``delete``      the message is withdrawn, unless it is posted, edited or regenerated later
==============  ======================================================================

The log is shuffled once. A conversation is handled in parts of a fixed range of turns, so even one
that holds a third of the log is spread over many tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrays_zip,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    last,
    length,
    lit,
    rank,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from hazeline.llm.lines import span

TURNS_PER_PART = 256

_REPLACING_EVENTS = ("message", "edit", "regenerate", "delete")
_PART_KEY = ["conv_id", "part"]
_MESSAGE_KEY = [*_PART_KEY, "turn", "message_id"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Inside roles and texts, a backslash is put after the first character of each of those markers,
    of each ``reserved`` string, and after each backslash. So no text can pass for a marker, and
    every text can be restored exactly.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        openers = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or openers & set(control[1:]):
                raise ValueError(
                    f"{control!r} is too short, has a backslash or can overlap another"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that must not appear inside a turn."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escaped(self, text: Column) -> Column:
        """The text with its control strings broken up."""
        starts = (
            f"{re.escape(one[0])}(?={re.escape(one[1:])})" for one in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *starts]), r"$0\\")

    def unescaped(self, text: Column) -> Column:
        """The inverse of :meth:`escaped`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Read formatted text back, as an array of ``role`` and ``text``."""
        start, middle, end = map(re.escape, self.controls[:3])
        turn = lit(f"(?s){start}(.*?){middle}(.*?){end}")
        roles, texts = (
            transform(regexp_extract_all(formatted, turn, group), self.unescaped).alias(
                name
            )
            for group, name in ((1, "role"), (2, "text"))
        )
        return arrays_zip(roles, texts)


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the :func:`final_messages`: a row per ``conv_id`` and ``part``, which are in order.

    A row has the ``formatted`` text, its ``n_turns``, and the ``loss_spans``: for each message of a
    trained role, where its text has its ``start`` and ``end``, in code points. Messages are in
    order of turn and then message id, nulls last. A conversation with no message left has no row.

    An empty text is a turn with an empty span, and a long one is never cut. Other columns are
    ignored, whatever their names.
    """
    place = [isnull("turn"), "turn", isnull("message_id"), "message_id"]
    role = template.escaped(col("role"))
    text = template.escaped(col("text"))
    head = concat(lit(template.turn_start), role, lit(template.role_end))
    turns = resolve_final_messages(events, turns_per_part).withColumns(
        {"head": head, "text": text}
    )

    size = length("head") + length("text") + len(template.turn_end)
    so_far = (
        Window.partitionBy(*_PART_KEY)
        .orderBy(*place)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = turns.withColumn(
        "text_end", F.sum(size).over(so_far) - len(template.turn_end)
    )
    own_span = span(col("text_end") - length("text"), col("text_end"))
    turn = struct(
        "text_end",
        concat("head", "text", lit(template.turn_end)).alias("rendered"),
        when(col("role").isin(*template.trained_roles), own_span).alias("loss"),
    )
    parts = placed.groupBy(*_PART_KEY).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    return parts.select(
        *_PART_KEY,
        array_join("turns.rendered", "").alias("formatted"),
        F.size("turns").cast("long").alias("n_turns"),
        array_compact("turns.loss").alias("loss_spans"),
    )


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Fold a log into each message's final ``role`` and ``text``, with its name and ``part``.

    The role is the last that any of its events gives, or else empty. A null text is empty. An event
    that is delivered twice counts once, and one of an unknown or null kind is ignored. A null
    sequence comes first; of events with the same sequence, deltas come last, and further ties go by
    their content. Null is a conversation, turn or message id like any other. No events give no
    rows.
    """
    known = events.filter(col("event").isin("delta", *_REPLACING_EVENTS)).select(
        "conv_id",
        part_of_turn(turns_per_part).alias("part"),
        "turn",
        "message_id",
        "sequence",
        "event",
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    is_delta = col("event") == "delta"
    order = "turn", "message_id", "sequence", is_delta, "event", "text", "role"
    in_order = Window.partitionBy(*_PART_KEY).orderBy(*order)
    steps = {"step": rank().over(in_order), "delivery": row_number().over(in_order)}
    numbered = known.withColumns(steps).filter("step = delivery")
    message = Window.partitionBy(*_MESSAGE_KEY).orderBy("step")
    whole = message.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # All before the last replacement is void, and is dropped before any text is gathered.
    standing = numbered.withColumns(
        {
            "void": col("step")
            < F.max(when(is_delta, 0).otherwise(col("step"))).over(whole),
            "final_role": coalesce(last("role", ignorenulls=True).over(whole), lit("")),
        }
    ).filter("NOT void")
    pieces = sort_array(collect_list(struct("step", "text")))["text"]
    folded = standing.groupBy(*_MESSAGE_KEY, col("final_role").alias("role")).agg(
        array_join(pieces, "").alias("text"),
        bool_or(col("event") == "delete").alias("deleted"),
    )
    return folded.filter("NOT deleted").drop("deleted")


def part_of_turn(turns_per_part: int = TURNS_PER_PART) -> Column:
    """The part that a ``turn`` is in. A log partitioned by conversation and this isn't shuffled."""
    return coalesce(call_function("div", "turn", lit(turns_per_part)), lit(2**63 - 1))


def masked_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate
) -> Column:
    """The texts under the loss mask, unescaped, as an array."""

    def cut(own: Column) -> Column:
        return template.unescaped(
            substring(formatted, own["start"] + 1, own["end"] - own["start"])
        )

    return transform(loss_spans, cut)
