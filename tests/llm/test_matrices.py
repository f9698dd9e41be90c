from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tallyard.llm.matrices import (
    as_matrix,
    pack_best_fit,
    build_token_matrices,
    write_token_matrices,
)
from tallyard.llm.queries import token_id_matrices
from tallyard.llm.tokens import BYTE_BPE
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, documents, generate_text

EOS_TOKEN_ID = 50256


def test_best_fit_selects_fullest_row_with_enough_capacity():
    rng = Random(0)
    for capacity in (1, 7, 64, 100):
        lengths, loads = [rng.randint(1, capacity) for _ in range(400)], Counter()
        for length, (row, offset) in zip(lengths, pack_best_fit(lengths, capacity)):
            candidate_loads = [
                load for load in loads.values() if load + length <= capacity
            ]
            assert offset == loads[row] == max(candidate_loads, default=0)
            loads[row] += length


def read_segments(output_dir: str, capacity: int) -> list[tuple]:
    """Read segments from Parquet as a data loader would, validating position IDs and padding."""
    segments = []
    for file in Path(output_dir).glob("*.parquet"):
        table = pq.read_table(file)
        assert len(set(table["shard"].to_pylist())) <= 1
        matrices = (
            as_matrix(table[name], capacity) for name in ("input_ids", "position_ids")
        )
        for row_index, (row, input_ids, position_ids) in enumerate(
            zip(table.to_pylist(), *matrices)
        ):
            n_tokens = row["n_tokens"]
            assert (row["row"], row["cu_seqlens"][0], row["cu_seqlens"][-1]) == (
                row_index,
                0,
                n_tokens,
            )
            assert (input_ids[n_tokens:] == EOS_TOKEN_ID).all() and not position_ids[
                n_tokens:
            ].any()
            for *segment_key, (start, end) in zip(
                row["doc_ids"], row["pieces"], pairwise(row["cu_seqlens"])
            ):
                assert position_ids[start:end].tolist() == list(range(end - start))
                segments.append((*segment_key, tuple(input_ids[start:end].tolist())))
    return segments


def test_sample_matrices_decode_to_original_texts(
    spark, sample, sample_documents, tokenizers, target
):
    row_count = token_id_matrices(spark, sample, target).count()
    tokens_by_doc = {row["doc_id"]: [] for row in sample_documents}
    for doc_id, _, segment in sorted(read_segments(target, 4096)):
        tokens_by_doc[doc_id] += segment
    for row in sample_documents:
        decoded = tokenizers[BYTE_BPE].decode(
            tokens_by_doc[row["doc_id"]], skip_special_tokens=False
        )
        assert decoded == row["text"] + "<|endoftext|>"
    assert sum(map(len, tokens_by_doc.values())) / (row_count * 4096) > 0.99


def test_writes_all_edge_case_rows(cluster, token_ids, target):
    docs_df = documents(cluster, EDGE_CASE_ROWS, clashing=True)
    write_token_matrices(docs_df, target, capacity=256, shard_bytes=200_000)
    expected = [
        (row["doc_id"], start // 256, tuple(ids[start : start + 256]))
        for row in EDGE_CASE_ROWS
        for ids in [[*token_ids(row["text"], BYTE_BPE), EOS_TOKEN_ID]]
        for start in range(0, len(ids), 256)
    ]
    assert to_multiset(read_segments(target, 256)) == to_multiset(expected)


def test_duplicate_rows_are_balanced_across_shards(spark):
    text = generate_text(50, 0)
    docs_df = documents(spark, [{"doc_id": 1, "text": text}] * 600)
    matrices_df = build_token_matrices(
        docs_df, capacity=512, shard_bytes=len(text) * 160
    )
    tokens_per_shard = [
        tokens for _, tokens in matrices_df.groupBy("shard").sum("n_tokens").collect()
    ]
    assert len(tokens_per_shard) == 4 and max(tokens_per_shard) < 0.35 * sum(
        tokens_per_shard
    )


def test_empty_input_returns_no_rows(spark):
    assert write_token_matrices(documents(spark, [])).isEmpty()
