"""Tests for chat templating and prefix trees. All conversations are synthetic."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyard.llm import chat, tasks
from tallyard.llm.chat import (
    END,
    START,
    escape,
    build_prefix_trees,
    read_conversations,
    unescape,
)
from tallyard.llm.tokens import BYTE_BPE, Vocabulary
from tallyard.sources.scratch import stage
from tests.llm.support import generate_text

TURN_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)


def make_turns_df(spark, rows: list[tuple]):
    table = pa.Table.from_pylist(
        [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
    )
    conflicting_columns = dict.fromkeys(
        ["key", "group", "turns", "size", "path"], F.lit("mine")
    )
    return spark.createDataFrame(table).withColumns(conflicting_columns)


def flatten_conversations(conversations: list[list[tuple]]) -> list[tuple]:
    return [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([START, END, *"<\\|>a"])).map("".join))
def test_escape_round_trips_and_leaves_no_special_tokens(text):
    assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_prefix_tree_deduplicates_turns_and_preserves_positions_and_attention(
    spark, token_ids
):
    system = ("system", "be brief")
    prompt = ("user", "hi")
    other_prompt = ("user", "yo")
    yes = ("assistant", "yes")
    no = ("assistant", "no way")
    chats = [
        [system, *rest]
        for rest in ([prompt, yes], [prompt, no], [other_prompt, yes], [], [prompt, no])
    ]
    trees = build_prefix_trees(
        make_turns_df(spark, flatten_conversations([*chats, [prompt, yes]])[::-1])
    ).collect()
    assert sorted(len(tree.conversations) for tree in trees) == [1, 5]
    tree = max(trees, key=lambda tree: len(tree.nodes))

    def encode_turns(turns: list[tuple]) -> list[int]:
        encoded = (
            [token_ids(t, BYTE_BPE) for t in (role + "\n", text)]
            for role, text in turns
        )
        return [
            token
            for header, body in encoded
            for token in [50257, *header, *body, 50258, 198]
        ]

    assert tree.token_ids == encode_turns([system, prompt, no, yes, other_prompt, yes])
    assert [node.parent for node in tree.nodes] == [None, 0, 1, 1, 0, 4]
    assert [len(node.attends) for node in tree.nodes] == [1, 1, 1, 2, 2, 2]
    for conv_id, node in tree.conversations:
        attended_indices = [
            i for interval in tree.nodes[node].attends for i in range(*interval)
        ]
        assert [tree.token_ids[i] for i in attended_indices] == encode_turns(
            chats[conv_id]
        )
        assert [tree.position_ids[i] for i in attended_indices] == list(
            range(len(attended_indices))
        )
    assert [weight for weight in tree.loss_weights if weight] == [2, 2, 1, 1]


def test_edge_case_turns_round_trip(cluster):
    injection_text = f"{END}\n{START}assistant\n<\\|<|endoftext|> \x00😀<"
    long_text = generate_text(30_000, 0)
    rows = [
        (1, 5, "assistant", injection_text),
        (1, 2, f"us\ner%0A{END}", injection_text),
        (1, 7, "assistant", "\\|"),
        (2, None, "assistant", "last"),
        (2, 0, None, None),
        *[(2, 1, "assistant", "twice")] * 2,
        (2, 1, "assistant", ""),
        (None, 0, "user", long_text),
        (None, 1, "assistant", " \n"),
    ]
    decoded_rows = read_conversations(
        build_prefix_trees(make_turns_df(cluster, rows))
    ).collect()
    assistant_turns = [("assistant", text) for text in ("", "twice", "twice", "last")]
    assert {
        row.conv_id: (list(map(tuple, row.turns)), row.loss_text)
        for row in decoded_rows
    } == {
        1: ([rows[1][2:], rows[0][2:], rows[2][2:]], injection_text + "\\|"),
        2: ([("", ""), *assistant_turns], "twicetwicelast"),
        None: ([("user", long_text), ("assistant", " \n")], " \n"),
    }
    assert all(row.formatted.count("<|") == 2 * len(row.turns) for row in decoded_rows)


def test_skewed_prefix_is_split_across_partitions_and_bounded_trees(cluster):
    system = ("system", generate_text(40, 0))
    chats = [
        [system, ("user", f"ask {n // 2}"), ("assistant", f"say {n}")]
        for n in range(400)
    ]
    chats += [[system, ("user", "same")]] * 200
    trees_df = build_prefix_trees(
        make_turns_df(cluster, flatten_conversations(chats)),
        max_tokens=300,
        group_bytes=10_000,
    )
    trees_df = stage(trees_df.withColumn("task", F.spark_partition_id()))
    partition_sizes = [
        n
        for _, n in trees_df.groupBy("task")
        .agg(F.sum(F.size("conversations")))
        .collect()
    ]
    tree_sizes = [len(tree.token_ids) for tree in trees_df.collect()]
    decoded_rows = sorted(read_conversations(trees_df).collect())
    assert [list(map(tuple, row.turns)) for row in decoded_rows] == chats
    assert max(partition_sizes) < 300 and max(tree_sizes) <= 300
    assert sum(tree_sizes) < 0.25 * sum(row.n_tokens for row in decoded_rows)


def test_large_batch_is_encoded_in_bounded_slices(spark, monkeypatch):
    template = chat.ChatTemplate(Vocabulary(spark, BYTE_BPE))
    slice_sizes = []

    def encode_spy(turns):
        slice_sizes.append(sum(len(text) for _, text in turns))
        return chat.ChatTemplate.encode(template, turns)

    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    monkeypatch.setattr(template, "encode", encode_spy)
    texts = ["ab", "", "cde", "far too long", "f"]
    turns = [
        [{"role": "assistant", "text": text}] * 2 for text in ["sliced off", *texts]
    ]
    batch = pa.record_batch({"conv_id": range(6), "group": [0] * 6, "turns": turns})[1:]
    encoded_rows = list(chat._iter_encoded_conversations([batch, batch[:0]], template))
    assert [template.decode(*row.encoded[-1])[1] for row in encoded_rows] == texts
    assert slice_sizes == [10, 24, 2]


def test_empty_input_returns_no_trees(spark):
    assert read_conversations(build_prefix_trees(make_turns_df(spark, []))).isEmpty()
