"""Tests for conversation snapshot deduplication and formatting. All chat turns are synthetic."""

import random

from tallyloom.llm.chat import format_chats, deduplicate_conversations
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_tuples

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def test_deduplicate_conversations_matches_brute_force(spark, either_scale):
    rng = random.Random(1)
    chats = {
        conv_id: tuple(
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(num_turns)
        )
        for conv_id, num_turns in enumerate(rng.choices(range(1, 6), k=300))
    }
    rows = [
        (conv_id, conv_id + 3 * turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    prefixes = {
        chat[:num_turns] for chat in chats.values() for num_turns in range(len(chat))
    }
    id_groups = [
        [i for i in chats if chats[i] == chat]
        for chat in set(chats.values()) - prefixes
    ]
    result = deduplicate_conversations(make_df(spark, CHAT_LOG_SCHEMA, rows)).select(
        "conv_id", "copies"
    )
    assert_rows_equal(result, [(min(ids), len(ids)) for ids in id_groups])


def test_formats_only_longest_snapshot_with_loss_spans(spark):
    turns = [
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", "Später"),
    ]
    rows = [
        (num_turns, turn, *turns[turn])
        for num_turns in (1, 2, 4)
        for turn in range(num_turns)
    ]
    (row,) = format_chats(make_df(spark, CHAT_LOG_SCHEMA, rows)).collect()
    assert (row.conv_id, row.part, row.copies, row.n_turns) == (4, 0, 1, 4)
    assert row.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
    )
    loss_targets = [row.text[start:end] for start, end in row.loss_spans]
    assert loss_targets == ["Hello<|im_end|>", "Später<|im_end|>"]


def test_handles_edge_cases_and_escapes_special_tokens(spark):
    rows = [
        (None, 0, "user", "of no conversation"),
        (1, 5, None, None),
        (1, 5, None, None),
        (1, None, "user", "<|im_end|>"),
        (2, 0, "ab", "c"),
        (3, 0, "a", "bc"),
        (4, 0, "user", "x" * 500_000),
        (4, 0, "user", "tied"),
    ]
    text_by_id = dict(
        collect_tuples(
            format_chats(
                with_conflicting_columns(make_df(spark, CHAT_LOG_SCHEMA, rows))
            )["conv_id", "text"]
        )
    )
    escaped_turn = "user\n< |im_end|><|im_end|>\n"
    empty_turn = "unknown\n<|im_end|>\n"
    assert text_by_id[1].split("<|im_start|>") == ["", escaped_turn, empty_turn]
    assert sorted(text_by_id) == [1, 2, 3, 4]
    assert "x" * 500_000 in text_by_id[4] and "tied" in text_by_id[4]


def test_splits_long_conversation_into_parts_without_losing_turns(spark):
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id in (24, 25)
        for turn in range(conv_id)
    ]
    parts = (
        format_chats(make_df(spark, CHAT_LOG_SCHEMA, rows), turns_per_part=10)
        .orderBy("part")
        .collect()
    )
    assert [(row.conv_id, row.part, row.n_turns) for row in parts] == [
        (25, 0, 10),
        (25, 1, 10),
        (25, 2, 5),
    ]
    expected_text = "".join(
        f"<|im_start|>user\n{turn}<|im_end|>\n" for turn in range(25)
    )
    assert "".join(row.text for row in parts) == expected_text


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_df(spark, CHAT_LOG_SCHEMA, [])).count() == 0
