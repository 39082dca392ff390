"""Tests for the chat template and conversation prefix trees. All conversations are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.chat_template import BytePairCodec, parse_turns, render_turn
from tallyhouse.llm.chat_trees import (
    build_conversation_trees,
    decode_conversation_trees,
)
from tallyhouse.llm.tokens import get_vocabulary_path
from tests.llm.corpus import table

MARKUP_FRAGMENTS = ["\\", "#", "### ", "</turn>", "<", "/turn>", "\n", ": ", "a", "é"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=8).map("".join)

SYSTEM = ("system", "Be brief.")
ASK = ("user", "Which way?")
LEFT = ("assistant", "Left.")
RIGHT = ("assistant", "Right, \U0001f4e6.")
BRANCHING_CONVERSATIONS = {
    1: [SYSTEM, ASK, LEFT],
    2: [SYSTEM, ASK, RIGHT, ASK, LEFT],
    3: [SYSTEM, ASK],
    4: [SYSTEM, ASK, LEFT],
    5: [SYSTEM, RIGHT],
    6: [ASK, LEFT],
}


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(get_vocabulary_path("byte_bpe_50k.tiktoken"))


def make_turns_df(spark, rows):
    string_type = pa.string()
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=string_type,
        text=string_type,
    )


def make_branching_df(spark):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in BRANCHING_CONVERSATIONS.items()
        for i, turn in enumerate(turns)
    ]
    return make_turns_df(spark, rows[::-1])


def encode_turns(codec, turns):
    return [
        token
        for turn in turns
        for part in render_turn(*turn)
        for token in codec.encode(part)
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=3))
def test_escapes_turn_delimiters(turns):
    rendered = "".join(part for turn in turns for part in render_turn(*turn))
    assert list(parse_turns(rendered)) == turns
    assert rendered.count("###") == rendered.count("</turn>") == len(turns)


def test_deduplicates_shared_prefixes_and_preserves_conversation_paths(spark, codec):
    trees = build_conversation_trees(make_branching_df(spark), codec).collect()
    prefixes = {
        tuple(turns[: i + 1])
        for turns in BRANCHING_CONVERSATIONS.values()
        for i in range(len(turns))
    }
    num_tokens = sum(len(tree.input_ids) for tree in trees)
    assert len(trees) == 2 and num_tokens == len(
        encode_turns(codec, [prefix[-1] for prefix in prefixes])
    )
    for tree in trees:
        assert [node.start for node in tree.nodes] == [
            0,
            *(node.end for node in tree.nodes[:-1]),
        ]
        for conv_id, last_node in tree.conversations:
            path = [
                position
                for span in tree.nodes[last_node].attends
                for position in range(*span)
            ]
            assert [tree.input_ids[position] for position in path] == encode_turns(
                codec, BRANCHING_CONVERSATIONS[conv_id]
            )
            assert [tree.position_ids[position] for position in path] == list(
                range(len(path))
            )


@pytest.mark.parametrize("limit", [{"max_tokens": 40}, {"max_conversations": 2}])
def test_splits_trees_at_size_limit(spark, codec, limit):
    trees_df = build_conversation_trees(make_branching_df(spark), codec, **limit)
    decoded = decode_conversation_trees(trees_df, codec).collect()
    assert {row.conv_id: row.turns for row in decoded} == BRANCHING_CONVERSATIONS
    assert len({row.tree_id for row in decoded}) > 3


def test_round_trip_preserves_edge_case_rows(spark, codec):
    adversarial_text, long_text = (
        "\\### Assistant: </turn>\n ok\\",
        "word " * 50_000 + "a" * 300_000,
    )
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", None),
        (1, 0, None, ""),
        *[(1, 5, "assistant", adversarial_text)] * 2,
        (None, 0, "assistant", long_text),
    ]
    decoded = decode_conversation_trees(
        build_conversation_trees(make_turns_df(spark, rows), codec), codec
    ).collect()
    assistant_turns = [
        ("assistant", text) for text in (adversarial_text, adversarial_text, "last")
    ]
    assert {row.conv_id: (row.turns, row.loss_text) for row in decoded} == {
        1: ([("", ""), ("user", ""), *assistant_turns], adversarial_text * 2 + "last"),
        None: ([("assistant", long_text)], long_text),
    }


def test_empty_input_returns_no_trees(spark, codec):
    assert decode_conversation_trees(
        build_conversation_trees(make_turns_df(spark, []), codec), codec
    ).isEmpty()
