"""Tests for reply trees and the chat template. All messages are synthetic."""

import math
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from devpulse.llm.chat import CONTROL_STRINGS, format_chats, parse_chats
from devpulse.llm.chat_digests import digest_chats
from devpulse.llm.reply_trees import turns_to_messages, build_root_to_leaf_paths
from devpulse.session import using_settings
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.builders import with_conflicting_columns


def make_messages_df(spark, records):
    id_fields = "conv_id long, message_id long, parent_id long"
    schema = f"{id_fields}, role string, text string, score double"
    return with_conflicting_columns(make_df(spark, records, schema))


def turns(spark, records):
    turns_df = make_df(
        spark, records, "conv_id long, turn long, role string, text string"
    )
    return turns_to_messages(with_conflicting_columns(turns_df))


def test_builds_all_paths_at_any_depth_and_excludes_cycles(spark):
    rng = Random(9)
    parents = {0: None} | {n: max(n - rng.randint(1, 4), 0) for n in range(1, 100)}
    expected = []
    for leaf in parents.keys() - set(parents.values()):
        path = [leaf]
        while parents[path[-1]] is not None:
            path.append(parents[path[-1]])
        expected += [
            (1, leaf, message_id, height) for height, message_id in enumerate(path)
        ]
    cycles = {200: 201, 201: 200, 202: 200, 300: 300}
    messages_df = make_messages_df(
        spark, [(1, *edge, "user", "", 0.0) for edge in (parents | cycles).items()]
    )
    assert collect_sorted_rows(build_root_to_leaf_paths(messages_df)) == sorted(
        expected
    )


def test_ranks_branches_by_mean_score(spark):
    messages = [
        (1, 1, None, "user", "Q", None),
        (1, 2, 1, "assistant", "poor", 0.1),
        (1, 3, 1, "assistant", "good", 0.9),
        (1, 3, 1, "assistant", "good", 0.9),
        (1, 4, 1, "assistant", "as good", 0.9),
        (1, 5, 4, "user", "thanks", math.nan),
        (1, 6, 1, "assistant", "unrated", None),
        (2, 1, 99, "user", "its parent is missing", None),
        (None, 1, None, "user", "no conversation", 1.0),
        (2, None, 1, "user", "no id", 1.0),
    ]
    chats_df = format_chats(make_messages_df(spark, messages), per_tree=3)
    actual = collect_sorted_rows(
        chats_df.select("conv_id", "branch_rank", "leaf_id", "formatted", "loss_spans")
    )
    assert [row[:3] for row in actual] == [(1, 1, 5), (1, 2, 3), (1, 3, 2), (2, 1, 1)]
    formatted = "<s>user<|text|>Q</s><s>assistant<|text|>good</s>"
    assert actual[1][3:] == (formatted, [{"start": 40, "stop": 44}])


def test_texts_and_roles_round_trip_with_control_strings_escaped(spark):
    fragments = [*CONTROL_STRINGS, "\\", "<\\s>", "<", "s>", "$0", "\n", "🙂", ""]
    texts = [*map("".join, product(fragments, repeat=2)), "long " * 200_000]
    records = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(texts)
        for turn, role in enumerate([text[:20], "assistant", "assistant"])
    ]
    chats = (
        parse_chats(format_chats(turns(spark, records))).orderBy("conv_id").collect()
    )
    for chat, text in zip(chats, texts, strict=True):
        assert list(map(tuple, chat.turns)) == [
            (text[:20], text),
            *[("assistant", text)] * 2,
        ]
        assert chat.loss_text == text * 2
        assert [chat.formatted.count(marker) for marker in CONTROL_STRINGS] == [
            3,
            3,
            3,
            0,
            0,
        ]


def test_orders_null_tied_and_duplicate_turns_deterministically(spark):
    records = [
        (1, None, "a", "last"),
        (1, 5, "b", "x"),
        (1, 5, "a", None),
        *[(1, 0, None, "y")] * 2,
    ]
    chat = parse_chats(format_chats(turns(spark, records))).first()
    assert chat.turns == [("", "y"), ("", "y"), ("a", ""), ("b", "x"), ("a", "last")]
    assert chat.loss_text == "" and format_chats(turns(spark, [])).isEmpty()


def test_message_ids_are_contiguous_across_turn_buckets(spark):
    turn_numbers = [-(1 << 63), -4097, -1, *range(0, 20_000, 3), (1 << 63) - 1, None]
    records = [
        (conv_id, turn, "user", str(turn))
        for conv_id in (1, 2)
        for turn in turn_numbers
    ]
    Random(11).shuffle(records)
    messages_df = turns(spark, records).select(
        "conv_id", "message_id", "parent_id", "text"
    )
    assert collect_sorted_rows(messages_df) == [
        (conv_id, i + 1, i or None, str(turn))
        for conv_id in (1, 2)
        for i, turn in enumerate(turn_numbers)
    ]


def test_splits_long_conversations_into_parts_without_changing_digests(spark):
    messages = [("assistant" if n % 2 else "user", f"é{n}</s>") for n in range(50)]
    sizes = 1, 8, 9, 50
    records = [(size, turn, *messages[turn]) for size in sizes for turn in range(size)]
    chats_df = format_chats(turns(spark, records), part_turns=8)
    parts = collect_sorted_rows(
        chats_df.filter("conv_id = 50").select("part", "n_parts", "formatted")
    )
    assert [(part, n_parts, text.count("<s>")) for part, n_parts, text in parts] == [
        (part, 7, n_turns) for part, n_turns in enumerate([8] * 6 + [2])
    ]

    def compute_expected_digests(size: int) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages[:size])
        loss_text = "".join(text for _, text in messages[1:size:2])
        n_chars = sum(
            len(f"<s>{role}<|text|>{text}</s>") + 1 for role, text in messages[:size]
        )
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return size, size, transcript_hash, len(loss_text), loss_hash, n_chars

    with using_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "300"}):
        assert collect_sorted_rows(digest_chats(chats_df)) == list(
            map(compute_expected_digests, sizes)
        )
    assert digest_chats(chats_df.filter("conv_id = 0")).isEmpty()


def test_parse_chats_rejects_malformed_text(spark):
    schema = "formatted string, loss_spans array<struct<start: int, stop: int>>"
    assert parse_chats(make_df(spark, [(None, None)], schema)).first().turns == []
    with pytest.raises(Exception, match="No turn starts"):
        parse_chats(make_df(spark, [("<s>user", [])], schema)).collect()
