"""Tests for chat event replay and conversation rendering. All chat turns are synthetic."""

import random

from grantlake.llm.chat import (
    replay_events,
    parse_turns,
    render_conversations,
    extract_loss_span_texts,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_executed_plan, make_df, collect_sorted_rows

EVENTS_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_replay_events_matches_sequential_replay(spark):
    rng = random.Random(0)
    kinds = ["delta"] * 6 + ["message", "edit", "regenerate", "delete"]
    events = [
        (
            rng.randrange(30),
            rng.randrange(5),
            seq,
            rng.choice(kinds),
            "user",
            f"<{seq}>",
        )
        for seq in range(1500)
    ]
    messages = {}
    for conv_id, turn, _, kind, _, text in events:
        current_text = messages.get((conv_id, turn), "")
        if kind == "delete" or (kind == "delta" and current_text is None):
            messages[conv_id, turn] = None
        else:
            messages[conv_id, turn] = current_text + text if kind == "delta" else text

    delivered_events = events + rng.sample(events, 300)
    rng.shuffle(delivered_events)
    expected = [
        (*key, "user", text)
        for key, text in sorted(messages.items())
        if text is not None
    ]
    assert (
        collect_sorted_rows(
            replay_events(make_df(spark, EVENTS_SCHEMA, delivered_events))
        )
        == expected
    )


def test_renders_regenerated_response_with_loss_mask(spark):
    events = [
        (1, 0, 1, "message", "user", "Hu"),
        (1, 1, 2, "message", "assistant", "Par"),
        (1, 1, 3, "delta", None, "don?"),
        (1, 0, 4, "edit", None, "Hi \U0001f600"),
        (1, 1, 5, "regenerate", None, None),
        (1, 1, 6, "delta", None, "Hel"),
        (1, 1, 7, "delta", None, "lo"),
    ]
    messages_df = replay_events(make_df(spark, EVENTS_SCHEMA, events))
    text = "<|im_start|>user\nHi \U0001f600<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    assert collect_sorted_rows(render_conversations(messages_df)) == [
        (1, 0, 2, text, [(text.index("Hello"), 5)])
    ]
    assert collect_sorted_rows(
        render_conversations(messages_df, train_on_turn_end=True), "loss_spans.length"
    ) == [([15],)]
    assert "Python" not in get_executed_plan(render_conversations(messages_df))


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "é",
        "assistant",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(800)
    ]
    conversations = [turns[start : start + 4] for start in range(0, 800, 4)]
    rows = [
        (n, turn, *message)
        for n, conv in enumerate(conversations)
        for turn, message in enumerate(conv)
    ]
    rendered_df = render_conversations(make_df(spark, MESSAGES_SCHEMA, rows))

    parsed_df = rendered_df.select(
        "conv_id",
        parse_turns("formatted"),
        extract_loss_span_texts("formatted", "loss_spans"),
    )
    assert collect_sorted_rows(parsed_df) == [
        (n, conv, [text for role, text in conv if role == "assistant"])
        for n, conv in enumerate(conversations)
    ]
    assert {row.formatted.count("<|") for row in rendered_df.collect()} == {8}


def test_splits_long_conversation_into_parts(spark):
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        [(1, turn, "assistant", str(turn)) for turn in range(2500)],
    )
    parts_df = render_conversations(messages_df).select(
        "part", extract_loss_span_texts("formatted", "loss_spans")
    )
    assert [len(texts) for _, texts in collect_sorted_rows(parts_df)] == [
        1024,
        1024,
        452,
    ]
    assert sum((texts for _, texts in collect_sorted_rows(parts_df)), []) == list(
        map(str, range(2500))
    )


def test_handles_edge_cases(spark):
    long_text = "x" * 2_000_000
    events = [
        (None, None, None, "message", None, None),
        (1, 0, 1, "delta", "user", "b"),
        (1, 0, 1, "message", "user", "a"),
        (1, 0, 2, None, "other", "ignored"),
        (1, 0, 3, "typing", "other", "ignored"),
        (2, 0, 1, "delta", "assistant", long_text),
    ]
    events_df = with_conflicting_columns(make_df(spark, EVENTS_SCHEMA, events))
    assert collect_sorted_rows(
        render_conversations(replay_events(events_df)).select(
            "conv_id", parse_turns("formatted")
        )
    ) == [
        (None, [("", "")]),
        (1, [("user", "ab")]),
        (2, [("assistant", long_text)]),
    ]
    assert render_conversations(replay_events(events_df.limit(0))).isEmpty()
