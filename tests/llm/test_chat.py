"""Tests for chat formatting. All turns not read from the sample tables are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from appvitals.llm.chat import (
    TokenBudget,
    _bucket_turns,
    conversation_digests,
    format_conversations,
)
from appvitals.llm.chat_template import CONTROL_STRINGS, parse_turns
from appvitals.llm.queries import read_table
from appvitals.workspace import materialized
from tests.comparing import collect_sorted
from tests.llm.corpus import random_text, read_table_rows, add_conflicting_columns


def make_conversations_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def assert_round_trip(windows_df, rows):
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        turns_by_conv[conv_id].append((role or "", text or ""))
    expected = {}
    for conv_id, turns in turns_by_conv.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        ]
        expected[conv_id] = (len(turns), digests[0], len(assistant_text), digests[1])
    assert {
        row[0]: row[1:5] for row in collect_sorted(conversation_digests(windows_df))
    } == expected


def test_sample_round_trips(spark, sample_dir):
    windows_df = format_conversations(read_table(spark, sample_dir, "conversations"))
    assert windows_df.filter("repeated_turns > 0").count() > 0
    assert_round_trip(
        windows_df,
        read_table_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text"),
    )


def test_worked_example(spark):
    turns = [
        ("system", "be"),
        ("user", "one"),
        ("assistant", "two"),
        ("user", "three"),
        ("assistant", "four"),
    ]
    turns_df = make_conversations_df(
        spark, [(1, turn_number, *turn) for turn_number, turn in enumerate(turns)]
    )
    windows_df = format_conversations(
        turns_df, TokenBudget(tokens=13, history_turns=2, history_tokens=6)
    )
    assert collect_sorted(windows_df) == [
        (
            1,
            0,
            0,
            4,
            5,
            "<s>[SYS]be[/SYS][INST]one[/INST][REPLY]two</s>[INST]three[/INST]",
            [(39, 42)],
            13,
            False,
        ),
        (
            1,
            4,
            3,
            1,
            5,
            "<s>[SYS]be[/SYS][REPLY]two</s>[INST]three[/INST][REPLY]four</s>",
            [(55, 59)],
            13,
            False,
        ),
    ]


@given(st.lists(st.integers(2, 40), min_size=1, max_size=30), st.integers(0, 1))
def test_spans_cover_each_turn_once_and_fill_token_budget(token_counts, num_pinned):
    spans = list(
        TokenBudget(tokens=50, history_turns=2, history_tokens=15).spans(
            token_counts, num_pinned, 0
        )
    )
    assert [turn for _, start, end in spans for turn in range(start, end)] == list(
        range(len(token_counts))
    )
    for history_start, start, end in spans:
        used_tokens = (
            1 + sum(token_counts[:num_pinned]) + sum(token_counts[history_start:end])
        )
        first_new_turn = max(start, num_pinned)
        assert (
            first_new_turn - history_start <= 2
            and sum(token_counts[history_start:first_new_turn]) <= 15
        )
        assert used_tokens <= 50 or (
            history_start == first_new_turn and end <= first_new_turn + 1
        )
        assert end == len(token_counts) or used_tokens + token_counts[end] > 50


def test_control_strings_and_edge_case_rows_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "[",
        "<",
        "INST]",
        "/s>",
        "[\\INST]",
        "\n",
        "é😀",
        "$0",
        " ",
    ]
    roles = ["system", "user", "assistant", "assistant", "tool", "[TEXT]\\", None]
    rows = [
        (
            n % 20,
            n,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for n in range(400)
    ]
    rows += [
        (30, 0, "system", None),
        (31, 1, "assistant", "b"),
        (31, 1, "assistant", "a"),
        (31, 1, "assistant", "a"),
    ]
    rows += [
        (31, None, "user", "last"),
        (31, -5, "user", ""),
        (None, 0, "assistant", random_text(1, 20_000)),
    ]
    windows_df = format_conversations(
        make_conversations_df(spark, rows), TokenBudget(tokens=200, section_turns=7)
    )
    assert_round_trip(windows_df, rows)
    assert collect_sorted(windows_df.filter("over_budget"), "conv_id") == [(None,)]


def test_long_conversation_keeps_system_turn_and_history_across_sections(spark):
    rows = [
        (1, 0, "system", "rules"),
        *((1, 3 * n, ("assistant", "user")[n % 2], str(n)) for n in range(1, 3000)),
    ]
    windows_df = format_conversations(
        make_conversations_df(spark, rows), TokenBudget(tokens=100)
    )
    assert_round_trip(windows_df, rows)
    for first_turn, text in collect_sorted(
        windows_df.filter("first_turn > 0"), "first_turn", "text"
    ):
        assert [content for _, content in parse_turns(text)[:4]] == [
            "rules",
            *map(str, range(first_turn - 2, first_turn + 1)),
        ]


def test_skewed_turn_numbers_are_ranked_in_small_buckets(spark):
    rows = [
        (1, n % 2, ("assistant", "user")[n % 3 == 0], random_text(n, 1, "abcdefgé😀"))
        for n in range(20_000)
    ]
    rows += [
        (1, 0, None, None),
        (1, -1, "system", "rules"),
        (1, 5000, "user", "last"),
        (2, 0, "assistant", "other"),
    ]
    turns_df = make_conversations_df(spark, rows)
    assert (
        _bucket_turns(turns_df)
        .groupBy("conversation", "band")
        .count()
        .filter("count > 500")
        .isEmpty()
    )
    assert_round_trip(format_conversations(turns_df), rows)


def test_duplicate_and_common_prefix_turns_are_ranked_in_small_buckets(spark):
    rows = [
        (1, 0, "assistant", "the same opening" + f" {n}" * (n % 2))
        for n in range(20_000)
    ]
    turns_df = make_conversations_df(spark, rows).repartition(25)
    assert (
        _bucket_turns(turns_df)
        .groupBy("conversation", "band")
        .count()
        .filter("count > 1000")
        .isEmpty()
    )
    assert_round_trip(format_conversations(turns_df), rows)


def test_digests_are_independent_of_partitioning_and_row_order(spark):
    rows = [
        (n % 7, n, ("assistant", "user")[n % 2], random_text(n, 5)) for n in range(150)
    ]
    windows_df = materialized(
        format_conversations(make_conversations_df(spark, rows), TokenBudget(tokens=80))
    )
    for repartitioned_df in (
        windows_df.repartition(5),
        windows_df.coalesce(1).sort("conv_id", "first_turn", ascending=False),
    ):
        assert_round_trip(repartitioned_df, rows)


def test_digests_detect_missing_and_duplicate_windows(spark):
    turns_df = make_conversations_df(
        spark, [(1, n, "assistant", "one") for n in range(6)]
    )
    windows_df = materialized(
        format_conversations(turns_df, TokenBudget(tokens=7, history_turns=0))
    )
    for corrupted_df, n_turns in (
        (windows_df.filter("first_turn != 2"), 4),
        (windows_df.union(windows_df), 12),
    ):
        assert (
            sum(
                count
                for (count,) in collect_sorted(
                    conversation_digests(corrupted_df), "n_turns"
                )
            )
            == n_turns
        )


def test_empty_input(spark):
    assert (
        conversation_digests(
            format_conversations(make_conversations_df(spark, []))
        ).count()
        == 0
    )
