"""Round-trip tests for chat formatting. All turns built here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from leadlake.llm import chat
from leadlake.llm.chat import ChatTemplate, digest_chats, format_chats
from leadlake.llm.queries import formatted_chats
from leadlake.sources.scratch import stage
from tests.llm.support import SCHEMAS, read_shared_table
from tests.support import data_dir, make_df, collect_sorted_rows


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        digests[conv_id] = (len(turns), hashes[0], len(loss_text), hashes[1])
    return digests


def collect_digests(chats):
    return {row[0]: row[1:5] for row in collect_sorted_rows(digest_chats(chats))}


def count_turns_by_part(chats):
    return sorted(
        (row.part, len(ChatTemplate().parse(row.formatted))) for row in chats.collect()
    )


def test_shared_conversations_round_trip(spark):
    expected = reference_digests(
        row.values() for row in read_shared_table("conversations")
    )
    assert collect_digests(formatted_chats(spark, data_dir("sf0.01"))) == expected


def test_formats_text_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "né</s>"), (1, 0, "user", "😀\\")]
    [row] = format_chats(make_df(spark, rows, SCHEMAS["conversations"])).collect()
    assert (
        row.formatted
        == r"<|role|>user<|text|>😀\\</s><|role|>assistant<|text|>né<\/s></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"né<\/s>"]


def test_edge_case_turns_and_injected_control_tokens_round_trip(spark, monkeypatch):
    monkeypatch.setattr(chat, "PORTION_BYTES", 500)
    rng = random.Random(1)
    control_tokens = ChatTemplate().controls
    fragments = [
        *control_tokens,
        "\\",
        "<",
        "</s",
        "|>",
        "<\\/s>",
        "\n",
        "\0",
        "é😀",
        "a",
    ]

    def random_text():
        return rng.choice(
            [
                None,
                "",
                "".join(rng.choices(fragments, k=6)),
                "".join(rng.choices(fragments, k=30)),
            ]
        )

    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(-4, 9)]),
            rng.choice(["user", "assistant", random_text()]),
            random_text(),
        )
        for _ in range(500)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long </s> " * 300_000)]
    chats = format_chats(
        make_df(spark, rows, SCHEMAS["conversations"]), turns_per_part=4
    )
    assert collect_digests(chats) == reference_digests(rows)
    full_text = "".join(row.formatted for row in chats.collect())
    assert [full_text.count(token) for token in control_tokens] == 3 * [
        len(rows)
    ] + 3 * [0]


def test_splits_long_conversation_into_parts(spark):
    turns = spark.range(5_000).selectExpr(
        "0L AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    assert sorted(row.part for row in format_chats(turns).collect()) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("numbers", [[None], [7], [0, 1, None]])
def test_part_size_is_bounded_with_duplicate_or_null_turn_numbers(
    spark, as_if_large, numbers
):
    rows = [
        (None, numbers[n % len(numbers)], "assistant", f"line {n % 50}")
        for n in range(200)
    ]
    chats = stage(
        format_chats(make_df(spark, rows, SCHEMAS["conversations"]), turns_per_part=20)
    )
    assert count_turns_by_part(chats) == [(part, 20) for part in range(10)]
    assert collect_digests(chats) == reference_digests(rows)


def test_short_conversation_with_sparse_turn_numbers_is_not_split(spark):
    rows = [(1, turn, "user", "hi") for turn in (-(10**12), 0, 10**12, None)]
    assert count_turns_by_part(
        format_chats(make_df(spark, rows, SCHEMAS["conversations"]))
    ) == [(0, 4)]


def test_long_turns_reduce_turns_per_part(spark):
    slot_counts = [1, 1, 1, 1, 100, 1]
    rows = [
        (1, turn, "user", "x" * num_slots * chat.TURN_SLOT_BYTES)
        for turn, num_slots in enumerate(slot_counts)
    ]
    chats = format_chats(
        make_df(spark, rows, SCHEMAS["conversations"]), turns_per_part=4
    )
    assert count_turns_by_part(chats) == [(0, 2), (1, 2), (2, 1), (3, 1)]


def test_ignores_extra_columns_and_handles_empty_input(spark):
    turns = make_df(spark, [(1, 0, "user", "hi")], SCHEMAS["conversations"])
    with_conflicting_cols = turns.selectExpr(
        "*",
        *(f"1 AS {name}" for name in ("part", "turns", "size", "chat", "formatted")),
    )
    assert (
        format_chats(with_conflicting_cols).collect() == format_chats(turns).collect()
    )
    assert collect_digests(format_chats(turns.limit(0))) == {}


@pytest.mark.parametrize("closing", ["###", "$", "<|text|>", "<s>!", "a\\b"])
def test_rejects_template_vulnerable_to_token_injection(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
