import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest

from tallyard.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    reduce_by_dominance,
)
from tallyard.llm.queries import packed_sequences
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def min_sequence_count(lengths: list[int], capacity: int) -> int:
    @cache
    def search(remaining: tuple, free_capacities: tuple) -> int:
        if not remaining:
            return len(free_capacities)
        candidates = [(*free_capacities, capacity - remaining[0])] + [
            (*free_capacities[:i], free - remaining[0], *free_capacities[i + 1 :])
            for i, free in enumerate(free_capacities)
            if free >= remaining[0]
        ]
        return min(
            search(remaining[1:], tuple(sorted(candidate))) for candidate in candidates
        )

    return search(tuple(sorted(lengths, reverse=True)), ())


def expand_patterns(patterns) -> list[list[int]]:
    return [
        [length for length, count in contents for _ in range(count)]
        for contents, num_sequences in patterns
        for _ in range(num_sequences)
    ]


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, size_counts = Random(0), Counter()
    for _ in range(400):
        lengths = [rng.randint(rng.choice([1, 5, 7]), 22) for _ in range(9)]
        patterns, counts = reduce_by_dominance(np.bincount(lengths, minlength=31))
        fixed_sequences, remaining = (
            expand_patterns(patterns),
            np.repeat(np.arange(31), counts).tolist(),
        )
        assert sorted(sum(fixed_sequences, remaining)) == sorted(lengths) and all(
            sum(s) <= 30 for s in fixed_sequences
        )
        assert len(fixed_sequences) + min_sequence_count(
            remaining, 30
        ) == min_sequence_count(lengths, 30)
        size_counts.update(map(len, fixed_sequences))
    assert set(size_counts) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = Random(1)
    for _ in range(100):
        lengths, loads = rng.choices(rng.sample(range(1, 41), 6), k=120), []
        for length in sorted(lengths, reverse=True):
            best_load = max((load for load in loads if load + length <= 40), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + length)
        packed = expand_patterns(
            best_fit_decreasing(np.bincount(lengths, minlength=41))
        )
        assert sorted(map(sum, packed)) == sorted(loads)
        assert sorted(sum(packed, [])) == sorted(lengths)


def test_pattern_count_is_bounded_for_billions_of_segments():
    counts = np.append(0, np.random.default_rng(0).integers(1, 10**9, 512))
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    patterns = fixed_patterns + best_fit_decreasing(remaining_counts)
    assert len(patterns) <= 5 * 512
    assert sum(p.sequences * n for p in patterns for _, n in p.contents) == counts.sum()


def assert_valid_packing(segments, rows: list[dict], token_ids, capacity: int) -> int:
    """Validate segments and offsets, and return the number of sequences above the lower bound."""
    expected = [
        (row["doc_id"], start // capacity, start, len(segment), zlib.crc32(segment))
        for row in rows
        for ids in [np.array([*token_ids(row["text"]), 1], "<u4")]
        for start in range(0, len(ids), capacity)
        for segment in [ids[start : start + capacity]]
    ]
    segments, sequence_lengths = sorted(
        segments.collect(), key=lambda segment: segment.offset
    ), defaultdict(int)
    assert to_multiset(segment[:5] for segment in segments) == to_multiset(expected)
    for segment in segments:
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths) - -(-sum(sequence_lengths.values()) // capacity)


def test_sample_packing_is_complete_and_near_optimal(
    spark, sample, sample_documents, token_ids
):
    assert (
        assert_valid_packing(
            packed_sequences(spark, sample), sample_documents, token_ids, 4096
        )
        <= 1
    )


def test_packs_all_edge_case_rows(cluster, token_ids):
    rows = [
        *EDGE_CASE_ROWS,
        {"doc_id": 70, "text": "a " * 255},
        {"doc_id": 71, "text": "a " * 256},
    ]
    assert_valid_packing(
        pack_documents(documents(cluster, rows, clashing=True), 256),
        rows,
        token_ids,
        256,
    )


def test_tie_breaking_is_independent_of_input_partitioning(spark):
    rows = [{"doc_id": n, "text": generate_text(10, n % 3)} for n in range(40)]
    baseline_df = pack_documents(documents(spark, rows, partitions=1), 128)
    assert to_multiset(baseline_df) == to_multiset(
        pack_documents(documents(spark, rows[::-1]), 128)
    )


def test_empty_input_returns_no_rows_and_zero_capacity_raises(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(documents(spark, []), 0)
