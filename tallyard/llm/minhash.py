"""Find near-duplicate documents with circulant MinHash, LSH banding and exact verification.

The signature follows Li and Li, "C-MinHash: Rigorously Reducing K Permutations to Two" (2021).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm import tasks
from tallyard.llm.jaccard import find_bucket_collisions, find_verified_edges
from tallyard.operators.graph import connected_components
from tallyard.operators.membership import KeySet
from tallyard.operators.skew import skew_aware_join
from tallyard.sources.scratch import stage

# Shingles are hashed into a space of this size, over which both permutations are defined.
HASH_SPACE_SIZE = 1 << 20
SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash sketching, with the similarity threshold and banding used to find near duplicates.

    A document is represented by its set of ``words``-word shingles, after ASCII lowercasing; a
    shorter one has its whole word sequence as its only shingle. Two documents match if their
    Jaccard similarity is at least ``percent``. With the default banding, the false negative rate
    for a pair at exactly 80% is 1 in 300,000.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.values.cast(pa.binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        word_hashes = vocab_hashes[encoded.indices.to_numpy()[is_word]]
        offsets = np.concatenate([[0], np.cumsum(is_word)])[tokens.offsets.to_numpy()]
        windows = _window_hashes(word_hashes, self.words)
        for start, end in pairwise(offsets.tolist()):
            if end - start >= self.words:
                shingles = np.sort(windows[start : end - self.words + 1])
                yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
            else:
                yield _window_hashes(word_hashes[start:end], max(end - start, 1))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the C-MinHash signature. The first permutation maps shingles to indices, and
        element ``k`` is the minimum at those indices of the second permutation shifted by ``k``.
        """
        first_perm, shifted_perms = permutations(self.seed, self.bands * self.rows)
        indices = first_perm[shingles % HASH_SPACE_SIZE]
        signature = np.full(shifted_perms.shape[1], HASH_SPACE_SIZE, np.int32)
        for start in range(0, len(indices), SHINGLES_PER_BATCH):
            batch_min = shifted_perms[indices[start : start + SHINGLES_PER_BATCH]].min(
                axis=0
            )
            np.minimum(signature, batch_min, out=signature)
        return signature

    def sketch(self, texts: pa.StringArray) -> list[pa.Array]:
        """Return each text's shingle set digest (null if empty), set size and bucket per band."""
        shingle_sets = list(self.shingle_sets(texts))
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        buckets = _mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for coordinates in np.split(signatures, self.rows, axis=1):
            buckets = _mix64(buckets + coordinates)
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        digests = pa.array(
            [xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets],
            "binary",
        )
        return [digests, sizes, _to_hash_list_array(list(buckets))]

    def full_sets(self, texts: pa.StringArray) -> list[pa.Array]:
        return [_to_hash_list_array(list(self.shingle_sets(texts)))]


@lru_cache(maxsize=1)
def permutations(seed: int, shifts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view of the second with one column per circular shift."""
    rng = np.random.default_rng(seed)
    first_perm, second_perm = (
        rng.permutation(np.arange(HASH_SPACE_SIZE, dtype=np.int32)) for _ in range(2)
    )
    return first_perm, sliding_window_view(
        np.append(second_perm, second_perm[: shifts - 1]), shifts
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes = _mix64(hashes + word_hashes[offset : offset + n_windows])
    return hashes


def _to_hash_list_array(hash_arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, hash_arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(hash_arrays).view(np.int64))


DEFAULT_MINHASH = CirculantMinHash()


def find_near_duplicates(
    docs: DataFrame, minhash: CirculantMinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component, and ``kept``
    is true when the two are equal. Identical shingle sets are deduplicated before banding, so exact
    duplicates add no candidate pairs. Full sets are stored only for documents that share a bucket.

    A null text or one without words has no shingles and matches nothing. Each input row produces
    one output row, including duplicates. A null ``doc_id`` sorts last and is kept only if its
    component has no non-null id. Rows that share an id are matched only on their texts. Empty input
    produces no rows. Other columns are ignored.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _assign_components(docs, minhash).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: CirculantMinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Keep one row, with all its columns, per component found by :func:`find_near_duplicates`.

    The row with the smallest ``doc_id`` is kept. Ties, including duplicate rows, are resolved to
    exactly one row by content hash. Texts without words match nothing and are all kept. Only rows
    that may need to be dropped are shuffled.
    """
    clustered_df = _assign_components(docs, minhash).filter("component IS NOT NULL")
    fingerprints_df = stage(
        clustered_df.groupBy("component", "doc_id", "version").count()
    )
    canonical = F.min_by(
        "version", F.struct(F.isnull("doc_id"), "doc_id", "version")
    ).alias("first")
    fingerprints_df = skew_aware_join(
        fingerprints_df,
        fingerprints_df.groupBy("component").agg(canonical),
        "component",
    )
    duplicates_df = fingerprints_df.filter("version != first OR count > 1")
    duplicates_df = stage(
        duplicates_df.select("version", F.expr("version = first AS stays"))
    )

    rows_df = docs.select("doc_id", F.struct("*").alias("row"), _row_fingerprint())
    deduped_df = (
        KeySet(duplicates_df.select("version"), "version")
        .outside(rows_df)
        .drop("doc_id")
    )
    if not (
        canonical_keys_df := duplicates_df.filter("stays").select("version")
    ).isEmpty():
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduped_df = deduped_df.unionByName(
            KeySet(canonical_keys_df, "version")
            .join(rows_df)
            .groupBy("version")
            .agg(canonical_row)
        )
    return deduped_df.select("row.*")


def _row_fingerprint() -> Column:
    """Build a fingerprint of a row's id and text, either of which may be null or duplicated."""
    fingerprint = F.concat_ws(
        ":", F.xxhash64("text").cast("string"), F.col("doc_id").cast("string")
    )
    return fingerprint.alias("version")


def _assign_components(docs: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    texts_df = docs.select("doc_id", _row_fingerprint(), "text")
    added_schema = "digest binary, n_shingles long, buckets array<long>"
    sketches_df = tasks.map_texts(
        texts_df, minhash.sketch, added_schema, ["doc_id", "version"]
    )
    sketches_df = stage(sketches_df.withColumn("node", F.monotonically_increasing_id()))

    # Deduplicate identical shingle sets, using the first row of each group as its representative.
    groups = sketches_df.filter("digest IS NOT NULL").groupBy("digest")
    representative = F.min_by(F.struct("node", "version", "buckets"), "node").alias(
        "leader"
    )
    groups = groups.agg(F.min("doc_id").alias("least_id"), representative)
    groups = stage(groups.select("digest", "least_id", "leader.*"))

    candidates_df = find_bucket_collisions(groups.select("node", "buckets"))
    candidates_df = stage(candidates_df.join(groups.select("node", "version"), "node"))
    candidate_texts_df = KeySet(candidates_df.select("version"), "version").possible(
        texts_df
    )
    shingles_df = tasks.map_texts(
        candidate_texts_df, minhash.full_sets, "shingles array<long>", ["version"]
    )
    shingles_df = stage(
        shingles_df.dropDuplicates(["version"])
        .join(candidates_df, "version")
        .drop("version")
    )

    components_df = connected_components(
        find_verified_edges(shingles_df, minhash.percent)
    )
    groups = groups.select("node", "digest", "least_id").join(
        components_df, "node", "left"
    )
    groups = stage(groups.withColumn("component", F.coalesce("component", "node")))
    min_ids_df = groups.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labels_df = skew_aware_join(groups, min_ids_df, "component").select(
        "digest", "component", "component_id"
    )
    rows_df = sketches_df.select("node", "doc_id", "version", "n_shingles", "digest")
    rows_df = skew_aware_join(rows_df, labels_df, "digest")
    return rows_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))
