from collections import Counter
from itertools import combinations
from random import Random

import pytest
import regex
import xxhash

from tallyard.llm import simhash
from tallyard.llm.simhash import find_near_pairs, count_neighbours, fingerprint_texts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_or_cross_join,
    to_multiset,
    documents,
    generate_text,
)
from tests.support import make_df

# Seed used by Spark's xxhash64.
SEED = 42


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    bit_weights = [0] * 64
    for term, count in Counter(
        regex.findall(simhash.TERM, (text or "").lower())
    ).items():
        length = min(len(term), 15)
        key = xxhash.xxh64_intdigest(term.encode(), SEED) & ~15 | length
        term_hash = xxhash.xxh64_intdigest(key.to_bytes(8, "little"), SEED)
        weight = length * min(count.bit_length(), 6)
        bit_weights = [
            total + (weight if term_hash >> n & 1 else -weight)
            for n, total in enumerate(bit_weights)
        ]
    return to_signed_int64(
        sum(1 << n for n, total in enumerate(bit_weights) if total > 0)
    )


def test_fingerprints_match_reference_weighted_simhash(cluster):
    docs_df = documents(cluster, EDGE_CASE_ROWS, clashing=True)
    fingerprints_df = fingerprint_texts(
        docs_df, keep=["doc_id", "weight", "a.b", "fingerprint"]
    )
    assert_no_python_or_cross_join(fingerprints_df)
    expected = [
        (row["doc_id"], "mine", "mine", reference_fingerprint(row["text"]))
        for row in EDGE_CASE_ROWS
    ]
    assert to_multiset(fingerprints_df) == to_multiset(expected)


def test_hamming_distance_increases_with_edit_size():
    words = [f"{word}{n % 7}" for n, word in enumerate(generate_text(4000, 0).split())]
    fingerprints = [
        reference_fingerprint(" ".join(words[n : n + 2000])) for n in (0, 5, 700, 2000)
    ]
    small_edit, large_edit, unrelated = (
        distance(fingerprints[0], other) for other in fingerprints[1:]
    )
    assert small_edit <= 3 < large_edit < unrelated


def generate_clustered_fingerprints() -> list[int]:
    rng = Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    flip_masks = (
        sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(500)
    )
    return [
        to_signed_int64(rng.choice([centres[2], rng.choice(centres)]) ^ mask)
        for mask in flip_masks
    ]


@pytest.mark.parametrize("radius, blocks", [(3, 6), (5, 7)])
def test_permutation_tables_find_each_near_pair_once(
    spark, monkeypatch, radius, blocks
):
    monkeypatch.setattr(simhash, "TILE", 16)
    monkeypatch.setattr(simhash, "CROWDED", 40)
    fingerprints = sorted(set(generate_clustered_fingerprints()))
    expected = [
        (a, b, d)
        for a, b in combinations(fingerprints, 2)
        if (d := distance(a, b)) <= radius
    ]
    pairs_df = find_near_pairs(make_df(spark, fingerprint=fingerprints), radius, blocks)
    assert_no_python_or_cross_join(pairs_df)
    assert to_multiset(pairs_df) == to_multiset(expected)


def test_neighbour_counts_include_duplicates(cluster):
    rows = [
        *enumerate(generate_clustered_fingerprints()),
        (None, 12345678),
        (None, 12345678),
    ]
    expected = [
        (
            doc_id,
            fingerprint,
            len(neighbour_ids) - 1,
            min((n for n in neighbour_ids if n is not None), default=None),
        )
        for doc_id, fingerprint in rows
        for neighbour_ids in [
            [other_id for other_id, other in rows if distance(fingerprint, other) <= 3]
        ]
    ]
    ids, fingerprints = map(list, zip(*rows))
    counts_df = count_neighbours(
        make_df(cluster, doc_id=ids, fingerprint=fingerprints, n_near=ids)
    )
    assert to_multiset(counts_df) == to_multiset(expected)


def test_empty_input_returns_no_rows_and_invalid_radius_raises(spark):
    assert count_neighbours(fingerprint_texts(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="radius"):
        simhash.PermutationTable().refined(radius=4, blocks=4)
