"""Bin-pack documents into fixed-length sequences: dominance reduction, then best-fit decreasing.

Chunks of equal length are interchangeable, so packing is planned for the whole corpus from the
histogram of chunk lengths, which has ``capacity`` entries regardless of corpus size. Spark then
ranks the chunks and assigns them to the planned slots. No packing efficiency is lost to sharding.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.tokens import WORD_BPE, Vocabulary, tokenize_and_chunk
from tallyard.operators.ordering import assign_identity
from tallyard.sources.scratch import stage

SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "first_sequence",
    "sequences",
    "place",
    "fixed",
)


class PackingPattern(NamedTuple):
    """A layout of ``(length, count)`` pairs (``contents``) and how many ``sequences`` use it."""

    contents: tuple[tuple[int, int], ...]
    sequences: int


def pack_documents(
    docs: DataFrame, capacity: int = 4096, tokenizer: str = WORD_BPE, end_id: int = 1
) -> DataFrame:
    """Tokenize and chunk documents, then pack them into sequences of at most ``capacity`` tokens.

    Returns the columns of :func:`~tallyard.llm.tokens.tokenize_and_chunk` and those added by
    :func:`pack_pieces`. Only documents longer than ``capacity`` are split.

    A null or empty text becomes a one-token chunk. Every row is packed, including duplicates and
    rows with a null ``doc_id``. Empty input produces no rows. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer)
    return pack_pieces(
        stage(tokenize_and_chunk(docs, vocabulary, capacity, end_id)), capacity
    )


def pack_pieces(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``fixed`` to chunks with a ``length`` up to ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. ``fixed`` marks those that
    the reduction proved to be part of an optimal packing. Chunks of equal length are ordered by
    their other columns, so the result does not depend on how the input is partitioned.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in chunks_df.groupBy("length").count().collect():
        counts[length] = count
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    slots = _build_slot_table(
        counts, fixed_patterns, best_fit_decreasing(remaining_counts)
    )

    sort_columns = [
        "length",
        *(column for column in chunks_df.columns if column != "length"),
    ]
    ranked_df = assign_identity(chunks_df, sort_columns, name="rank", seed=0).rows
    rank_in_slot = F.col("rank") - F.col("first_rank")
    # Safe to broadcast: each length adds few patterns, so capacity alone bounds the slot table.
    joined_df = ranked_df.join(
        F.broadcast(chunks_df.sparkSession.createDataFrame(slots)), "length"
    )
    repeat_idx = F.call_function("div", rank_in_slot, F.col("sequences"))
    return joined_df.filter(
        (rank_in_slot >= 0) & (rank_in_slot < F.col("pieces"))
    ).select(
        *chunks_df.columns,
        (F.col("first_sequence") + rank_in_slot % F.col("sequences")).alias(
            "sequence_id"
        ),
        (F.col("place") + repeat_idx * F.col("length")).alias("offset"),
        (F.col("fixed") == 1).alias("fixed"),
    )


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Return patterns of up to three chunks from an optimal packing, and the remaining counts.

    ``counts[n]`` is the number of chunks of length ``n``, up to the capacity. This is the reduction
    of Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem"
    (1990). Removing chunks only removes alternatives, so a dominant set is fixed as many times as
    the counts allow. The reduced instance is searched again until nothing more can be fixed.
    """
    counts, patterns, prev_n_patterns = counts.copy(), [], -1
    while len(patterns) > prev_n_patterns:
        prev_n_patterns = len(patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (partners := _find_dominant_partners(counts, length)) is not None
            ):
                contents = tuple(Counter([length, *map(int, partners)]).items())
                n_sequences = min(
                    int(counts[chunk_length]) // copies
                    for chunk_length, copies in contents
                )
                for chunk_length, copies in contents:
                    counts[chunk_length] -= copies * n_sequences
                patterns.append(PackingPattern(contents, n_sequences))
    return patterns, counts


def _find_dominant_partners(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return a dominant set of up to two lengths to pack with a chunk, or None if none is found.

    A set dominates an alternative if the alternative can be partitioned into subsets that each fit
    within a distinct member of the set. Swapping them then never overfills another sequence.
    """
    free_space = len(counts) - 1 - length
    lengths = np.arange(free_space + 1)
    candidates = np.repeat(
        lengths, np.minimum(counts[: free_space + 1] - (lengths == length), 3)
    )
    if not len(candidates):
        return ()
    longest = candidates[-1]
    if longest == free_space:
        return (longest,)
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # At most two more chunks fit. Pair each candidate with the longest preceding one that fits.
    pair_indices = np.searchsorted(candidates, free_space - candidates, "right")
    pair_indices = np.minimum(pair_indices, np.arange(len(candidates))) - 1
    paired_lengths = np.where(pair_indices >= 0, candidates[pair_indices], 0)
    alternatives = paired_lengths[candidates + paired_lengths > longest]
    if not len(alternatives):
        return (longest,)
    return (
        (longest, paired_lengths[-1])
        if alternatives.max() <= paired_lengths[-1]
        else None
    )


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Assign each chunk, longest first, to the fullest sequence that fits it.

    Sequences with identical contents are filled in bulk, so runtime does not grow with the counts.
    """
    capacity = len(counts) - 1
    bins: list[tuple[int, PackingPattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            best_fit_idx = bisect_left(bins, (length,))
            if best_fit_idx < len(bins):
                free_space, (contents, n_sequences) = bins.pop(best_fit_idx)
            else:
                free_space = capacity
                contents = ()
                n_sequences = -(-n_remaining // (capacity // length))
            copies = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // copies)
            extended_pattern = PackingPattern((*contents, (length, copies)), n_filled)
            insort(bins, (free_space - copies * length, extended_pattern))
            if n_filled < n_sequences:
                insort(
                    bins, (free_space, PackingPattern(contents, n_sequences - n_filled))
                )
            n_remaining -= copies * n_filled
    return [pattern for _, pattern in bins]


def _build_slot_table(
    counts: np.ndarray,
    fixed_patterns: list[PackingPattern],
    best_fit_patterns: list[PackingPattern],
) -> pa.Table:
    """Map each length in each pattern to a range of chunk ranks, with chunks ranked by length."""
    ranks = np.cumsum(counts) - counts
    sequence_id = 0
    slots = []
    for pattern_idx, (contents, n_sequences) in enumerate(
        fixed_patterns + best_fit_patterns
    ):
        offset = 0
        for length, copies in contents:
            n_chunks = copies * n_sequences
            is_fixed = pattern_idx < len(fixed_patterns)
            slots.append(
                (
                    length,
                    ranks[length],
                    n_chunks,
                    sequence_id,
                    n_sequences,
                    offset,
                    is_fixed,
                )
            )
            ranks[length] += n_chunks
            offset += copies * length
        sequence_id += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return pa.table(dict(zip(SLOT_COLUMNS, columns)))
