"""Format conversations as prefix trees so that shared leading turns are trained on only once.

Sorting conversations by their turns puts them in the depth-first order of their prefix tree. They
are range-partitioned and sorted, and each task builds trees from its own partition, so even a
system prompt shared by a third of all conversations causes no skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from tallyhouse.llm.chat_template import (
    BytePairCodec,
    parse_turns,
    render_turn,
    unescape,
)
from tallyhouse.llm.tasks import map_rows
from tallyhouse.llm.words import common_prefix_length

TREE_SCHEMA = """
    tree_id long, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, attends: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, last_node: int>>
"""
DECODED_CONVERSATION_SCHEMA = """
    conv_id long, tree_id long, turns array<struct<role: string, text: string>>,
    formatted string, loss_text string
"""


def build_conversation_trees(
    turns: DataFrame,
    codec: BytePairCodec,
    max_tokens: int = 16384,
    max_conversations: int = 1024,
) -> DataFrame:
    """Build one row per prefix tree from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``input_ids`` holds each distinct turn of the tree once, depth-first. ``position_ids`` are
    offsets within the token's own conversation, and ``loss_mask`` marks assistant text. Each turn
    is an entry in ``nodes``, whose tokens may causally attend to the spans in ``attends``: its
    ancestors and itself. ``conversations`` records each conversation's last node, and the first
    conversation's id is the ``tree_id``. A new tree is started when adding a conversation would
    exceed either limit; conversations are never split or truncated.

    A null text or role is treated as empty. Rows are ordered by turn, nulls last, then by role and
    text, and duplicate rows become repeated turns. Rows with a null ``conv_id`` form a single
    conversation. Other columns are ignored, and empty input yields empty output. Each conversation
    must fit in a task's memory.
    """
    message_columns = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    ]
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", *message_columns))
    )
    conversations = turns.groupBy(col("conv_id").cast("long").alias("conv_id")).agg(
        sorted_turns.alias("turns")
    )
    paths = conversations.withColumn(
        "path", expr("transform(turns, t -> hash(t.role, t.text))")
    )
    sort_keys = ["path", "conv_id"]
    sorted_paths = paths.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    build_trees = partial(
        _build_tree_rows,
        codec=codec,
        max_tokens=max_tokens,
        max_conversations=max_conversations,
    )
    return map_rows(
        sorted_paths.select("conv_id", "turns.role", "turns.text"),
        build_trees,
        TREE_SCHEMA,
    )


def decode_conversation_trees(trees: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last node attends to.

    Returns ``conv_id``, ``tree_id``, ``turns`` (role, text), the ``formatted`` text, and
    ``loss_text``, the unescaped text selected by the loss mask.
    """
    projected = trees.select(
        "tree_id", "input_ids", "loss_mask", "nodes", "conversations"
    )
    return map_rows(
        projected, partial(_decode_tree_rows, codec=codec), DECODED_CONVERSATION_SCHEMA
    )


class _TreeBuilder:
    """Builds a prefix tree by appending nodes along its rightmost branch."""

    def __init__(self) -> None:
        self.ids, self.positions, self.mask = [], [], []
        self.nodes, self.conversations = [], []
        self.branch: list[int] = []

    def add(
        self, conv_id: int, n_shared_turns: int, new_turns: list[tuple[list, list]]
    ) -> None:
        del self.branch[n_shared_turns:]
        for ids, mask in new_turns:
            attention_spans = (
                list(self.nodes[self.branch[-1]][2]) if self.branch else []
            )
            position_offset = sum(end - start for start, end in attention_spans)
            start, end = len(self.ids), len(self.ids) + len(ids)
            follows_parent = attention_spans and attention_spans[-1][1] == start
            attention_spans.append(
                (attention_spans.pop()[0] if follows_parent else start, end)
            )

            self.branch.append(len(self.nodes))
            self.nodes.append((start, end, attention_spans))
            self.ids += ids
            self.positions += range(position_offset, position_offset + len(ids))
            self.mask += mask
        self.conversations.append((conv_id, self.branch[-1]))

    def row(self) -> tuple:
        ids = np.array(self.ids, np.int32)
        positions = np.array(self.positions, np.int32)
        tree_id = self.conversations[0][0]
        return (
            tree_id,
            ids,
            positions,
            np.array(self.mask),
            self.nodes,
            self.conversations,
        )


def _encode_turn(
    codec: BytePairCodec, role: str, text: str
) -> tuple[list[int], list[bool]]:
    """Return ids and loss mask, encoding each part separately so no token spans a mask boundary."""
    prefix, body, suffix = map(codec.encode, render_turn(role, text))
    mask = (
        [False] * len(prefix)
        + [role == "assistant"] * len(body)
        + [False] * len(suffix)
    )
    return prefix + body + suffix, mask


def _build_tree_rows(
    rows: Iterator[tuple], codec: BytePairCodec, max_tokens: int, max_conversations: int
) -> Iterator[tuple]:
    tree = _TreeBuilder()
    previous_turns = []
    encoded = []
    for conv_id, roles, texts in rows:
        turns = list(zip(roles, texts))
        n_shared_turns = common_prefix_length(previous_turns, 0, turns, 0)
        previous_turns, encoded[n_shared_turns:] = turns, [
            _encode_turn(codec, *turn) for turn in turns[n_shared_turns:]
        ]
        n_tokens = len(tree.ids) + sum(len(ids) for ids, _ in encoded[n_shared_turns:])
        if (
            not n_shared_turns
            or n_tokens > max_tokens
            or len(tree.conversations) >= max_conversations
        ):
            if tree.conversations:
                yield tree.row()
            tree, n_shared_turns = _TreeBuilder(), 0
        tree.add(conv_id, n_shared_turns, encoded[n_shared_turns:])
    if tree.conversations:
        yield tree.row()


def _decode_tree_rows(rows: Iterator[tuple], codec: BytePairCodec) -> Iterator[tuple]:
    for tree_id, ids, mask, nodes, conversations in rows:
        for conversation in conversations:
            attention_spans = nodes[conversation["last_node"]]["attends"]
            token_indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in attention_spans]
            )
            formatted = codec.decode(ids[token_indices])
            loss_text = unescape(codec.decode(ids[token_indices[mask[token_indices]]]))
            turns = list(parse_turns(formatted))
            yield conversation["conv_id"], tree_id, turns, formatted, loss_text
