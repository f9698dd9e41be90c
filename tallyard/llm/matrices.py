"""Write a corpus as matrices of token ids that a trainer can load without further preprocessing.

Documents are packed by best fit, as in Ding et al., "Fewer Truncations Improve Language Modeling"
(2024), so only documents longer than a row are split.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm import tasks
from tallyard.llm.tokens import BYTE_BPE, Vocabulary, tokenize_and_chunk
from tallyard.sources.scratch import allocate_scratch_folder

END_OF_TEXT = "<|endoftext|>"


class CapacitySegmentTree:
    """A segment tree that indexes matrix rows by remaining capacity for logarithmic-time lookup.

    There is one leaf per remaining capacity. Each node stores the maximum remaining capacity of any
    row in its subtree, so a best-fit search descends left whenever the left subtree has a fit.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.most = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def add(self, row: int, free_space: int) -> None:
        self.rows[free_space].append(row)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit row for ``length`` as ``(row, free_space)``, or None if no row fits."""
        if self.most[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most[2 * node] < length)
        free_space = node - self.leaves
        row = self.rows[free_space].pop()
        self._update(free_space)
        return row, free_space

    def _update(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.most[node] = free_space if self.rows[free_space] else 0
        while node := node // 2:
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in order, to the fullest row that fits it; return its row and offset."""
    tree = CapacitySegmentTree(capacity)
    n_rows = 0
    placements = []
    for length in lengths:
        row, free_space = tree.take_tightest(length) or (n_rows, capacity)
        n_rows = max(n_rows, row + 1)
        placements.append((row, capacity - free_space))
        tree.add(row, free_space - length)
    return placements


def build_token_matrices(
    docs: DataFrame,
    capacity: int = 4096,
    tokenizer: str = BYTE_BPE,
    end_token: str = END_OF_TEXT,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize and pack all documents into one matrix per shard; return a row per matrix row.

    ======================= =======================================================================
    ``shard``, ``row``      zero-based matrix index and row index within that matrix
    ``n_tokens``            number of token ids, excluding padding
    ``input_ids``           ``capacity`` little-endian unsigned ids, padded with ``end_token``
    ``position_ids``        same encoding; reset to 0 for each segment, and 0 for padding
    ``cu_seqlens``          0 followed by the cumulative lengths of the row's segments
    ``doc_ids``, ``pieces`` the document id and chunk index of each segment
    ======================= =======================================================================

    Ids are 16-bit if the vocabulary size and capacity allow, otherwise 32-bit. Every document ends
    with ``end_token``, and concatenating its chunks in order reproduces its ids. Chunks are
    hash-partitioned into shards of about ``shard_bytes`` of text, which bounds task memory
    regardless of source skew, duplicates or document length.

    A null or empty text becomes a one-token segment. Every row is packed, including duplicates and
    rows with a null ``doc_id``. Ties in length are broken by ``doc_id`` and chunk index. Empty
    input produces no rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer)
    end_id = vocabulary.encoder.tokenizer.token_to_id(end_token)
    if end_id is None:
        raise ValueError(f"{tokenizer} has no token {end_token}")
    id_type = "<u2" if max(vocabulary.size, capacity) <= 1 << 16 else "<u4"
    total_bytes = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    ).first()[0]
    n_shards = (total_bytes or 0) // shard_bytes + 1

    def pack(chunks: pa.Table) -> pa.Table:
        return _pack_shard(chunks, capacity, end_id, id_type)

    shard = F.pmod(
        F.xxhash64("doc_id", "piece", "ids_crc32", "copy"), F.lit(n_shards)
    ).cast("int")
    chunks_df = tokenize_and_chunk(
        docs, vocabulary, capacity, end_id, id_type
    ).withColumn("shard", shard)
    schema = f"""
        shard int, row int, n_tokens int, input_ids binary, position_ids binary,
        cu_seqlens array<int>, doc_ids array<{docs.schema["doc_id"].dataType.simpleString()}>,
        pieces array<int>
    """
    return (
        chunks_df.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack, schema)
    )


def _pack_shard(chunks: pa.Table, capacity: int, pad_id: int, id_type: str) -> pa.Table:
    tie_breakers = [
        (column, "ascending") for column in ("doc_id", "piece", "ids_crc32")
    ]
    chunks = chunks.sort_by([("length", "descending"), *tie_breakers]).combine_chunks()
    lengths = chunks["length"].to_numpy()
    rows, offsets = np.array(pack_best_fit(lengths.tolist(), capacity)).T
    segment_counts = np.bincount(rows)
    ends = (offsets + lengths).astype(np.int32)

    ids = np.full((len(segment_counts), capacity), pad_id, id_type)
    positions = np.zeros_like(ids)
    position_range = np.arange(capacity, dtype=id_type)
    for chunk, row, start, end in zip(chunks["ids"], rows, offsets, ends):
        ids[row, start:end] = np.frombuffer(chunk.as_buffer(), id_type)
        positions[row, start:end] = position_range[: end - start]

    segment_order = np.argsort(rows, kind="stable")
    list_offsets = np.cumsum([0, *segment_counts], dtype=np.int32)
    row_indices = np.arange(len(list_offsets), dtype=np.int32)
    cu_seqlens = np.insert(ends[segment_order], list_offsets[:-1], 0)
    return pa.table(
        {
            "shard": pa.repeat(chunks["shard"][0], len(segment_counts)),
            "row": row_indices[:-1],
            "n_tokens": ends[segment_order][list_offsets[1:] - 1],
            "input_ids": tasks.to_binary_array(ids.ravel(), row_indices * capacity),
            "position_ids": tasks.to_binary_array(
                positions.ravel(), row_indices * capacity
            ),
            "cu_seqlens": pa.ListArray.from_arrays(
                list_offsets + row_indices, cu_seqlens
            ),
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, chunks["doc_id"].chunk(0).take(segment_order)
            ),
            "pieces": pa.ListArray.from_arrays(
                list_offsets, chunks["piece"].chunk(0).take(segment_order)
            ),
        }
    )


def write_token_matrices(
    docs: DataFrame, output_path: str | None = None, **options
) -> DataFrame:
    """Write :func:`build_token_matrices` output as one Parquet file per matrix and read it back.

    Spark commits the files, so task retries leave no duplicates. ``output_path`` defaults to a
    scratch directory. The write fails if the directory already exists.
    """
    spark = docs.sparkSession
    matrices_df = build_token_matrices(docs, **options)
    output_path = output_path or allocate_scratch_folder(spark, "matrices")
    matrices_df.write.option("parquet.enable.dictionary", "false").parquet(output_path)
    return spark.read.schema(matrices_df.schema).parquet(output_path)


def as_matrix(column: pa.ChunkedArray, capacity: int = 4096) -> np.ndarray:
    """Decode a written ``input_ids`` or ``position_ids`` column into a matrix for training."""
    rows = column.to_pylist()
    itemsize = len(rows[0]) // capacity if rows else 2
    return np.frombuffer(b"".join(rows), f"<u{itemsize}").reshape(-1, capacity)
