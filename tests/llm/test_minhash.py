from collections import Counter, defaultdict
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import jaccard
from tallyard.llm.minhash import (
    HASH_SPACE_SIZE,
    CirculantMinHash,
    drop_near_duplicates,
    find_near_duplicates,
    permutations,
)
from tallyard.llm.queries import near_duplicate_groups
from tallyard.llm.sql import NEAR_DUPLICATE_GROUPS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    split_words,
    to_multiset,
    make_documents,
    documents,
    generate_text,
)


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size, 0) + 1)
        if words
    }


def brute_force_groups(rows: list[dict], shingle_size: int) -> list[tuple]:
    """Group near-duplicates by exact Jaccard similarity over all pairs that share a shingle."""
    shingle_sets = [shingles(row["text"], shingle_size) for row in rows]
    inverted_index = defaultdict(list)
    groups = np.arange(len(rows))
    for i, shingle_set in enumerate(shingle_sets):
        for j, overlap in Counter(
            n for shingle in shingle_set for n in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingle_set) + len(shingle_sets[j]) - overlap
            ):
                groups[groups == groups[i]] = groups[j]
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    doc_ids = [row["doc_id"] for row in rows]
    members = [
        [doc_ids[n] for n in np.flatnonzero(groups == g) if doc_ids[n] is not None]
        for g in groups
    ]
    min_ids = [min(group, default=None) for group in members]
    return [
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for doc_id, shingle_set, min_id in zip(doc_ids, shingle_sets, min_ids)
    ]


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_signature_is_minimum_per_shift_and_estimates_jaccard_similarity():
    minhash = CirculantMinHash()
    text = generate_text(3000, 0)
    a, b = minhash.shingle_sets(
        pa.array([text, apply_random_edits(text, 150, Random(0))])
    )
    initial_perm, shifted_perms = permutations(minhash.seed, 160)
    circulant_perm = shifted_perms[:, 0]
    assert (np.sort([initial_perm, circulant_perm]) == np.arange(HASH_SPACE_SIZE)).all()
    expected = [
        circulant_perm[
            (initial_perm[a % HASH_SPACE_SIZE] + shift) % HASH_SPACE_SIZE
        ].min()
        for shift in range(160)
    ]
    assert minhash.signature(a).tolist() == expected
    similarity = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert np.mean(minhash.signature(a) == minhash.signature(b)) == pytest.approx(
        similarity, abs=0.1
    )


def test_sample_groups_match_brute_force_and_sql(spark, sample, sample_documents):
    sql_result = duckdb.read_parquet(f"{sample}/documents.parquet")
    sql_result = sql_result.query("documents", NEAR_DUPLICATE_GROUPS).fetchall()
    expected = brute_force_groups(sample_documents, 4)
    assert (
        to_multiset(near_duplicate_groups(spark, sample))
        == to_multiset(expected)
        == to_multiset(sql_result)
    )


def test_finds_near_duplicates_in_dense_clusters_chains_and_at_threshold(
    cluster, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 20 * jaccard.SET_OVERHEAD)
    rng, chain = Random(1), [generate_text(120, 1)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], rng.choice([1, 2, 2, 3]), rng))
    dense_cluster = [
        apply_random_edits(generate_text(150, 2), rng.randrange(1, 6), rng)
        for _ in range(250)
    ]
    boilerplate_texts = [
        f"{generate_text(rng.randrange(25), n)} {generate_text(90, 3)}"
        for n in range(10, 130)
    ]
    unique_words = [f"w{n}" for n in range(104)]
    borderline = [
        " ".join(unique_words),
        " ".join(unique_words[:84]),
        " ".join(unique_words[21:]),
    ]
    texts = [
        *chain,
        *dense_cluster,
        *boilerplate_texts,
        *borderline,
        *[generate_text(30, 4)] * 200,
        "A b",
        "a  B",
        "É",
        "é",
    ]
    rows = make_documents(rng.sample(texts, len(texts)))
    assert to_multiset(find_near_duplicates(documents(cluster, rows))) == to_multiset(
        brute_force_groups(rows, 5)
    )


def test_near_duplicates_and_shared_boilerplate_skip_block_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(jaccard, "_compare_blocks")
    rng, original = Random(2), generate_text(200, 0)
    edited_copies = [
        apply_random_edits(original, num_edits, rng)
        for num_edits in [0, *[1, 2, 3, 9] * 100]
    ]
    boilerplate_texts = [
        f"{generate_text(60, n)} {generate_text(100, 1)}" for n in range(10, 300)
    ]
    prefixed_copies = [f"Re: {text}" for text in boilerplate_texts[:100]]
    group_sizes = to_multiset(
        find_near_duplicates(
            documents(spark, edited_copies + boilerplate_texts + prefixed_copies)
        ).select("component_id")
    )
    assert Counter(group_sizes.values()) == {301: 1, 2: 100, 1: 290}


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    null_id_duplicate = {"doc_id": None, "text": EDGE_CASE_ROWS[8]["text"].upper()}
    same_id_near_duplicate = {
        "doc_id": 40,
        "text": EDGE_CASE_ROWS[10]["text"] + " more",
    }
    rows = make_documents(
        [*EDGE_CASE_ROWS, null_id_duplicate, same_id_near_duplicate, EDGE_CASE_ROWS[1]]
    )
    docs_df = documents(spark, rows, clashing=True)
    assert to_multiset(find_near_duplicates(docs_df)) == to_multiset(
        brute_force_groups(rows, 5)
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [*range(9), 1, None, None, 40, 40]
    assert to_multiset(deduplicated_df.select("doc_id", "version")) == to_multiset(
        (doc_id, "mine") for doc_id in expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
