"""All conversations in this module are synthetic test data."""

import random

import pytest

from clickloom.llm import queries
from clickloom.llm.chats import ChatTemplate, format_chats
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import with_clashing_columns


def make_turns_df(spark, rows):
    return spark.createDataFrame(rows, queries.SCHEMAS["conversations"])


def brute_force_dedup(rows):
    conversations = {}
    for conv_id, _, role, text in sorted(set(rows)):
        conversations[conv_id] = (*conversations.get(conv_id, ()), (role, text))
    for turns in set(conversations.values()):
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations.values()
        ):
            duplicate_ids = [
                conv_id for conv_id, other in conversations.items() if other == turns
            ]
            text = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
            )
            loss_texts = [
                f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
            ]
            yield min(duplicate_ids), len(turns), len(duplicate_ids), text, loss_texts


def reassemble_conversations(result_df):
    conversations = {}
    for row in result_df.orderBy("conv_id", "part").collect():
        _, n_turns, _, text, loss_texts = conversations.get(
            row.conv_id, (None, 0, None, "", [])
        )
        loss_texts += [row.text[start:end] for start, end in row.loss_spans]
        conversations[row.conv_id] = (
            row.conv_id,
            n_turns + row.n_turns,
            row.n_logged,
            text + row.text,
            loss_texts,
        )
    return conversations.values()


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_matches_brute_force(spark, no_broadcast, turns_per_part):
    rng, rows = random.Random(2), []
    for conv_id in range(250):
        turn_numbers = sorted(rng.sample(range(-5, 50), rng.randint(1, 7)))
        rows += [
            (conv_id, turn, ["user", "assistant"][i % 2], rng.choice("a😀"))
            for i, turn in enumerate(turn_numbers)
        ]
    rows += rng.sample(rows, 50)
    result_df = format_chats(make_turns_df(spark, rows), turns_per_part=turns_per_part)
    assert_same_rows(reassemble_conversations(result_df), brute_force_dedup(rows))


def test_skewed_conversation_is_split_into_parts(spark):
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, size in [(1, 3000), (2, 2500)]
        for turn in range(size)
    ]
    rows += [(conv_id, 0, "user", f"other {conv_id}") for conv_id in range(3, 3000)]
    long_chats_df = format_chats(make_turns_df(spark, rows)).filter("conv_id < 3")
    assert sorted(rows_of(long_chats_df.select("conv_id", "part", "n_turns"))) == [
        (1, 0, 1024),
        (1, 1, 1024),
        (1, 2, 952),
    ]
    assert {row.n_parts for row in long_chats_df.collect()} == {3}


def test_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (1, 0, "user", None),
        (2, 7, "user", ""),
        (2, None, None, "x" * 100_000),
        (3, 0, "use", "r"),
        (None, 0, "system", "no id"),
        (4, 0, "user", "tie"),
        (4, 0, "user", "eit"),
        (5, 1, "user", "eit"),
        (5, 1, "user", "tie"),
    ]
    result_df = format_chats(
        with_clashing_columns(make_turns_df(spark, rows)), ChatTemplate("", ":", ";")
    )
    actual = {
        row.conv_id: (sorted(row.text.split(";")[:-1]), row.n_logged)
        for row in result_df.collect()
    }
    assert actual == {
        2: (["unknown:" + "x" * 100_000, "user:"], 1),
        3: (["use:r"], 1),
        None: (["system:no id"], 1),
        4: (["user:eit", "user:tie"], 2),
    }


def test_empty_table(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []


def test_query_on_generated_conversations(spark, larger_tables):
    expected = brute_force_dedup(
        rows_of(queries.read_table(spark, larger_tables, "conversations"))
    )
    assert_same_rows(
        reassemble_conversations(queries.formatted_chats(spark, larger_tables)),
        expected,
    )
