"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from hazeline.llm.chat import ChatTemplate, resolve_final_messages, format_chats
from hazeline.llm.queries import chat_digests
from tests.llm.support import (
    assert_no_python_execution,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import make_df, group_rows, collect_dicts, collect_tuples

EVENT_SCHEMA = dict.fromkeys(["conv_id", "turn", "message_id", "sequence"], "bigint")
EVENT_SCHEMA |= dict.fromkeys(["event", "role", "text"], "string")


def make_message_events(conv_id, *turns):
    return [
        (conv_id, i, 0, 0, "message", role, text)
        for i, (role, text) in enumerate(turns)
    ]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_resolves_and_formats_event_log_with_loss_mask(spark):
    history = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", "Wh"),
        (1, "delta", None, "at?"),
        (0, "edit", None, "Hello </s>"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi "),
        (2, "message", "user", "oops"),
        (1, "delta", None, "\U0001f32b"),
        (2, "delete", None, None),
    ]
    events = [
        (7, turn, 0, sequence, *rest) for sequence, (turn, *rest) in enumerate(history)
    ]
    (row,) = collect_dicts(format_chats(make_df(spark, EVENT_SCHEMA, events[::-1])))
    assert (
        row["formatted"]
        == "<s>user<|text|>Hello <\\/s></s><s>assistant<|text|>Hi \U0001f32b</s>"
    )
    assert [row["formatted"][s["start"] : s["end"]] for s in row["loss_spans"]] == [
        "Hi \U0001f32b"
    ]


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng, texts, deleted = random.Random(1), {}, set()
    event_types = [
        "message",
        "edit",
        "regenerate",
        "delete",
        "typing",
        None,
        *["delta"] * 6,
    ]
    events = [
        (
            rng.randrange(30),
            rng.randrange(5),
            0,
            i,
            rng.choice(event_types),
            "user",
            f"{i},",
        )
        for i in range(1500)
    ]
    for conv_id, turn, _, _, event_type, _, text in events:
        if event_type == "delta":
            texts[conv_id, turn] = texts.get((conv_id, turn), "") + text
        elif event_type == "delete":
            deleted.add((conv_id, turn))
        elif event_type in ("message", "edit", "regenerate"):
            texts[conv_id, turn] = text
            deleted.discard((conv_id, turn))
    events_df = make_df(spark, EVENT_SCHEMA, rng.sample(events + events[::3], 2000))
    expected = sorted((*key, text) for key, text in texts.items() if key not in deleted)
    assert (
        collect_tuples(resolve_final_messages(events_df), "conv_id", "turn", "text")
        == expected
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[TURN]", "[TEXT]", "[/TURN]\n", ("[INST]", "</s>"))],
    ids=["default", "other"],
)
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(2)
    fragments = [*template.controls, *"\\\\<[/s>$\né", "<\\/s>", "\U0001f32b"]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [(rng.choice(["assistant", make_text()]), make_text()) for _ in range(9)]
        for _ in range(60)
    ]
    chats.append([("assistant", "long </s>\\" * 300_000)])
    events = [
        event
        for conv_id, turns in enumerate(chats)
        for event in make_message_events(conv_id, *turns)
    ]
    formatted = format_chats(
        make_df(spark, EVENT_SCHEMA, events), template, turns_per_part=4
    )
    for row in collect_dicts(formatted):
        counts = [row["formatted"].count(control) for control in template.controls]
        assert counts == [row["n_turns"]] * 3 + [0] * len(template.reserved)

    for row, turns in zip(
        collect_tuples(chat_digests(formatted, template)), chats, strict=True
    ):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row[1:5] == (
            len(turns),
            sha256_hex(full_text),
            len(loss_text),
            sha256_hex(loss_text),
        )


def test_handles_nulls_ties_and_conflicting_columns(spark):
    events = [
        (None, None, None, None, "message", None, None),
        (None, 3, None, 1, "delta", "user", "c"),
        (None, 3, None, 1, "delta", "user", "b"),
        (None, 3, None, 1, "edit", "user", "a"),
        (None, 3, None, None, "message", "user", "void"),
        (None, 3, 9, 0, "delta", "assistant", ""),
    ]
    parts = format_chats(with_clashing_columns(make_df(spark, EVENT_SCHEMA, events)))
    assert "".join(text for _, text in collect_tuples(parts, "part", "formatted")) == (
        "<s>assistant<|text|></s><s>user<|text|>abc</s><s><|text|></s>"
    )


def test_splits_large_conversation_into_bounded_parts_with_one_shuffle(spark):
    turn_df = make_df(spark, EVENT_SCHEMA, make_message_events(1, ("user", "x")))
    parts = format_chats(
        turn_df.withColumn("turn", explode(F.sequence(lit(0), lit(25_599))))
    )
    assert get_physical_plan(parts).count("Exchange") == 1
    assert_no_python_execution(chat_digests(parts))
    assert {
        size: len(group)
        for (size,), group in group_rows(collect_dicts(parts), "n_turns").items()
    } == {256: 100}


def test_rejects_template_with_forgeable_markers():
    for marker in ("#", "a\\b", "<<s>"):
        with pytest.raises(ValueError):
            ChatTemplate(turn_start=marker)


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(format_chats(make_df(spark, EVENT_SCHEMA, []))).count() == 0
