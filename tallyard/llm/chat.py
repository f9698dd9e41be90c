"""Format conversations for training as prefix trees, so that shared turns are computed once.

Conversations with a common prefix form a tree of turns, whose tokens are laid out depth first. Each
token keeps its position in the original conversations and may attend only to its ancestors, so the
model sees exactly the same context as it would for each conversation on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tallyard.llm import tasks
from tallyard.llm.spans import prefix_scan
from tallyard.llm.tokens import BYTE_BPE, Vocabulary
from tallyard.operators.membership import KeySet
from tallyard.sources.scratch import stage

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

ROWS_PER_BATCH = 128

TREE_SCHEMA_DDL = """
    token_ids array<int>, position_ids array<int>, loss_weights array<int>,
    nodes array<struct<start: int, end: int, parent: int, attends: array<array<int>>>>,
    conversations array<struct<conv_id: {id_type}, node: int>>
"""
CONVERSATION_SCHEMA_DDL = """
    conv_id {id_type}, formatted string, turns array<struct<role: string, text: string>>,
    loss_text string, n_tokens long, shared_tokens long
"""

Turn = tuple[str, str]
# A turn's token ids and its loss mask (1 for each token to train on).
EncodedTurn = tuple[np.ndarray, np.ndarray]

_TO_ESCAPE = re.compile(r"<(?=\\*\|)")
_ESCAPED = re.compile(r"<\\(?=\\*\|)")


def escape(text: str) -> str:
    """Escape each ``<|`` by inserting a backslash; already escaped sequences get one more."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


class ChatTemplate:
    """Formats a turn as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.

    The two special tokens get ids past the end of the vocabulary, so no input text can produce
    them. Tokenizers that are not byte-level are rejected because they cannot round-trip all text.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.encoder = vocabulary.encoder
        special_tokens = pa.array([START, END], pa.binary())
        self.spellings = pa.concat_arrays([self.encoder.spellings, special_tokens])
        newline_ids = self.encoder.tokenizer.encode("\n", add_special_tokens=False).ids
        self.opening = np.array([vocabulary.size], np.int32)
        self.closing = np.array([vocabulary.size + 1, *newline_ids], np.int32)

    def encode(self, turns: Iterable[Turn]) -> dict[Turn, EncodedTurn]:
        """Deduplicate the turns and encode them in one batch."""
        unique_turns = list(dict.fromkeys(turns))
        roles = list({role for role, _ in unique_turns})
        headers = [
            escape(role.replace("%", "%25").replace("\n", "%0A")) + "\n"
            for role in roles
        ]
        texts = pa.array(
            headers + [escape(text) for _, text in unique_turns], pa.string()
        )
        flat_ids, offsets = self.encoder.encode(texts)
        parts = np.split(flat_ids.view(np.int32), offsets[1:-1])
        header_ids, encoded = dict(zip(roles, parts)), {}
        for (role, text), body_ids in zip(unique_turns, parts[len(roles) :]):
            ids = np.concatenate(
                [self.opening, header_ids[role], body_ids, self.closing]
            )
            loss_mask = np.zeros(len(ids), np.int32)
            loss_mask[1 + len(header_ids[role]) : -len(self.closing)] = (
                role == TRAINED_ROLE
            )
            encoded[role, text] = ids, loss_mask
        return encoded

    def decode(self, ids: np.ndarray, weights: np.ndarray) -> tuple[str, str]:
        """Return the formatted conversation and the unescaped text of its loss-weighted tokens."""
        data, offsets = tasks.get_utf8_buffer(self.spellings.take(ids))
        raw_bytes = data.tobytes()
        loss_mask = np.concatenate([[False], weights > 0, [False]])
        spans = batched(offsets[loss_mask[1:] != loss_mask[:-1]].tolist(), 2)
        return raw_bytes.decode(), "".join(
            unescape(raw_bytes[a:b].decode()) for a, b in spans
        )

    @staticmethod
    def turns(formatted: str) -> list[Turn]:
        """Parse a formatted conversation back into its turns."""
        parts = (turn.removesuffix(END + "\n") for turn in formatted.split(START)[1:])
        pairs = (unescape(part).split("\n", 1) for part in parts)
        return [
            (role.replace("%0A", "\n").replace("%25", "%"), text)
            for role, text in pairs
        ]


class _Conversation(NamedTuple):
    conv_id: Any
    group: int | None
    turns: list[Turn]
    encoded: list[EncodedTurn]


@dataclass
class _Node:
    turn: Turn
    ids: np.ndarray
    learned: np.ndarray
    parent: int | None
    attends: list[list[int]]
    conversations: int = 0


class PrefixTree:
    """Incrementally built prefix tree. Add conversations in sorted (depth-first) order."""

    def __init__(self) -> None:
        self.nodes: list[_Node] = []
        self.path: list[int] = []
        self.conversations: list[tuple] = []
        self.tokens = 0

    def shared_path(self, turns: Sequence[Turn]) -> list[int]:
        """Return the nodes in the common prefix of ``turns`` and the last conversation added."""
        for depth, (node, turn) in enumerate(zip(self.path, turns)):
            if self.nodes[node].turn != turn:
                return self.path[:depth]
        return self.path[: len(turns)]

    def add(
        self, conv_id, turns: Sequence[Turn], encoded: Sequence[EncodedTurn]
    ) -> None:
        self.path = self.shared_path(turns)
        for turn, (ids, loss_mask) in list(zip(turns, encoded))[len(self.path) :]:
            parent = self.path[-1] if self.path else None
            spans = self.nodes[parent].attends if self.path else []
            start, self.tokens = self.tokens, self.tokens + len(ids)
            if spans and spans[-1][1] == start:
                spans, start = spans[:-1], spans[-1][0]
            self.path.append(len(self.nodes))
            self.nodes.append(
                _Node(turn, ids, loss_mask, parent, [*spans, [start, self.tokens]])
            )
        for node in self.path:
            self.nodes[node].conversations += 1
        self.conversations.append((conv_id, self.path[-1]))

    def as_row(self) -> tuple:
        ends = [node.attends[-1][1] for node in self.nodes]
        depths = [
            sum(end - start for start, end in node.attends) for node in self.nodes
        ]
        positions = [
            np.arange(depth - len(n.ids), depth) for n, depth in zip(self.nodes, depths)
        ]
        return (
            np.concatenate([node.ids for node in self.nodes]),
            np.concatenate(positions, dtype=np.int32),
            np.concatenate([node.learned * node.conversations for node in self.nodes]),
            [
                (end - len(n.ids), end, n.parent, n.attends)
                for n, end in zip(self.nodes, ends)
            ],
            self.conversations,
        )


def _iter_encoded_conversations(
    batches: tasks.Batches, template: ChatTemplate
) -> Iterator[_Conversation]:
    """Encode conversations in chunks of a few megabytes, regardless of the input batch size."""
    for batch in batches:
        turn_bytes = pc.binary_length(batch["turns"].flatten().field("text"))
        sizes = np.bincount(
            pc.list_parent_indices(batch["turns"]), turn_bytes, len(batch)
        )
        for chunk in tasks.slice_by_size(batch, sizes):
            yield from _encode_batch(chunk, template)
    tasks.release_memory()


def _encode_batch(
    batch: pa.RecordBatch, template: ChatTemplate
) -> Iterator[_Conversation]:
    flat = batch["turns"].flatten()
    all_turns = list(
        zip(flat.field("role").to_pylist(), flat.field("text").to_pylist())
    )
    encoded = template.encode(all_turns)
    turn_iter = iter(all_turns)
    columns = batch["conv_id"], batch["group"], batch["turns"].value_lengths()
    for conv_id, group, n_turns in zip(*(column.to_pylist() for column in columns)):
        turns = list(islice(turn_iter, n_turns))
        yield _Conversation(conv_id, group, turns, [encoded[turn] for turn in turns])


def _build_tree_rows(
    conversations: Iterable[_Conversation], max_tokens: int
) -> Iterator[tuple]:
    tree, tree_group = PrefixTree(), None
    for conv_id, group, turns, encoded in conversations:
        prefix_len = len(tree.shared_path(turns))
        new_tokens = sum(len(ids) for ids, _ in encoded[prefix_len:])
        exceeds_limit = new_tokens and tree.tokens + new_tokens > max_tokens
        if tree.nodes and (not prefix_len or exceeds_limit or group != tree_group):
            yield tree.as_row()
            tree = PrefixTree()
        tree.add(conv_id, turns, encoded)
        tree_group = group
    if tree.nodes:
        yield tree.as_row()


def build_prefix_trees(
    turns: DataFrame,
    tokenizer: str = BYTE_BPE,
    max_tokens: int = 8192,
    group_bytes: int = 1 << 16,
) -> DataFrame:
    """Merge rows of ``conv_id, turn, role, text`` into prefix trees and return one row per tree.

    ================= =============================================================================
    ``token_ids``     the tokens of each turn in the tree, stored once in depth-first order
    ``position_ids``  each token's position in the conversations that contain it
    ``loss_weights``  for assistant text, the number of those conversations; otherwise 0
    ``nodes``         each turn's ``start``, ``end``, ``parent``, and the token spans that it
                      ``attends`` to: those of its ancestors and, causally, its own
    ``conversations`` each ``conv_id`` with its final ``node``
    ================= =============================================================================

    Conversations with the same first turn go to one task, up to about ``group_bytes`` of text.
    Larger groups are split on later turns, so a common system prompt does not cause skew. Trees
    are capped at ``max_tokens``, but a single longer conversation is never truncated.

    A null role or text is treated as empty. Rows are ordered by ``turn`` (nulls last), then by role
    and text; duplicate rows become repeated turns. Rows with a null ``conv_id`` form one
    conversation. Empty input produces no trees. Other columns are ignored.
    """
    vocabulary = Vocabulary(turns.sparkSession, tokenizer)
    schema = _build_schema(TREE_SCHEMA_DDL, turns.schema["conv_id"].dataType)
    role, text = (
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
        for c in ("role", "text")
    )
    rows = turns.select(F.struct("conv_id").alias("key"), "turn", role, text)

    convs = rows.groupBy("key").agg(
        _collect_by_turn(F.struct("role", "text")).alias("turns")
    )
    convs = convs.join(_assign_prefix_groups(rows, group_bytes), "key", "left")
    convs = convs.select("key.conv_id", "group", "turns")
    grouped = convs.where("group IS NOT NULL").repartition("group")
    grouped = grouped.sortWithinPartitions("group", "turns", "conv_id")

    def build_trees(batches: tasks.Batches) -> tasks.Batches:
        trees = _build_tree_rows(
            _iter_encoded_conversations(batches, ChatTemplate(vocabulary)), max_tokens
        )
        return _to_record_batches(trees, schema)

    return tasks.map_batches(
        convs.where("group IS NULL").union(grouped), build_trees, schema
    )


def _collect_by_turn(value: Column) -> Column:
    """Collect ``value`` into an array ordered by ``turn``, nulls last."""
    keyed = F.struct(F.isnull("turn"), "turn", value.alias("value"))
    return F.sort_array(F.collect_list(keyed))["value"]


def _assign_prefix_groups(rows: DataFrame, group_bytes: int) -> DataFrame:
    """Assign a ``group`` to each conversation that shares its first turn, comparing only hashes.

    A prefix is a hot key if its conversations exceed ``group_bytes``. Conversations with the same
    deepest hot prefix are hash-partitioned by their next turn, so deeper shared turns stay
    co-located.
    """
    size = F.sum(F.octet_length("text") + len(START + END)).alias("size")
    hashes = F.transform(
        _collect_by_turn(F.xxhash64("role", "text")),
        lambda turn, i: F.xxhash64(turn, i),
    )
    path = prefix_scan(hashes, lambda a, b: a.bitwiseXOR(b)).alias("path")
    paths = stage(rows.groupBy("key").agg(size, path))
    prefixes = paths.select("*", F.posexplode("path").alias("depth", "prefix"))
    child_hash = F.coalesce(F.get("path", F.col("depth") + 1), F.xxhash64("key")).alias(
        "below"
    )
    prefixes = prefixes.select("key", "size", "depth", "prefix", child_hash)

    n_groups = F.ceil(F.sum("size") / group_bytes).alias("parts")
    shared = prefixes.groupBy("prefix", "depth").agg(
        n_groups, F.count("*").alias("conversations")
    )
    shared = shared.where("conversations > 1 AND (depth = 0 OR parts > 1)")
    shared = KeySet(stage(shared.select("prefix", "parts")), "prefix")
    group = F.max_by(F.xxhash64("prefix", F.pmod("below", "parts")), "depth").alias(
        "group"
    )
    return stage(shared.join(prefixes).groupBy("key").agg(group))


def read_conversations(trees: DataFrame, tokenizer: str = BYTE_BPE) -> DataFrame:
    """Reconstruct each conversation from the tokens that its final node attends to.

    Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, ``loss_text`` (the
    unescaped text with a positive loss weight), ``n_tokens``, and ``shared_tokens`` (the number of
    tokens also used by another conversation in the tree).
    """
    vocabulary = Vocabulary(trees.sparkSession, tokenizer)
    id_type = trees.schema["conversations"].dataType.elementType["conv_id"].dataType
    schema = _build_schema(CONVERSATION_SCHEMA_DDL, id_type)

    def decode_trees(batches: tasks.Batches) -> tasks.Batches:
        template = ChatTemplate(vocabulary)
        tree_iter = (tree for batch in batches for tree in batch.to_struct_array())
        return _to_record_batches(
            (row for tree in tree_iter for row in _decode_tree(tree, template)), schema
        )

    return tasks.map_batches(trees.drop("position_ids"), decode_trees, schema)


def _decode_tree(tree: pa.StructScalar, template: ChatTemplate) -> Iterator[tuple]:
    ids, weights = (
        tree[name].values.to_numpy() for name in ("token_ids", "loss_weights")
    )
    node_spans = tree["nodes"].values.field("attends")
    convs = tree["conversations"].as_py()
    conv_spans = (node_spans[conv["node"]].as_py() for conv in convs)
    paths = [
        np.concatenate([np.arange(*span) for span in spans]) for spans in conv_spans
    ]
    ref_counts = np.bincount(np.concatenate(paths))
    for conv, path in zip(convs, paths):
        formatted, loss_text = template.decode(ids[path], weights[path])
        n_shared = np.count_nonzero(ref_counts[path] > 1)
        yield conv["conv_id"], formatted, template.turns(formatted), loss_text, len(
            path
        ), n_shared


def _build_schema(ddl_template: str, id_type: DataType) -> StructType:
    return StructType.fromDDL(ddl_template.format(id_type=id_type.simpleString()))


def _to_record_batches(rows: Iterable[tuple], schema: StructType) -> tasks.Batches:
    row_type = pa.struct(to_arrow_schema(schema))
    for chunk in batched(rows, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))
