"""Verify LSH candidates by exact Jaccard similarity, without enumerating each bucket's pairs.

The resulting edges give the same connected components as all similar pairs in all buckets would.
Each of the three passes handles fewer sets at a higher cost per set:

1. Each bucket is represented by its most central set. A set is compared with two representatives:
   the most central one and the most frequent one across its buckets. This connects a large cluster
   of near-duplicates in a single pass.
2. In buckets that still span several clusters, a cluster can match other sets only through the
   shingles it shares with them. Pruning clusters with too few shared shingles removes the false
   positives caused by boilerplate text.
3. The remaining sets are partitioned into blocks of bounded size. Two blocks are compared in a task
   if they share a bucket with unresolved candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm import tasks
from tallyard.operators.membership import KeySet
from tallyard.operators.skew import expand_to_members, skew_aware_join
from tallyard.sources.scratch import stage

# Target block size in shingles, and the fixed overhead that each set adds to it.
BLOCK_SHINGLES, SET_OVERHEAD = 1 << 17, 1 << 10


def find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Filter rows of ``node, buckets`` to nodes that share a bucket, keeping only shared buckets.

    ``weight`` is the sum of those buckets' sizes. ``pivot`` is the highest-weight node across them,
    and ``nearest`` is the node that most often has the highest weight in one of them. Either may be
    the node itself.
    """
    entries = sketches.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = KeySet(
        stage(entries.groupBy("bucket").count().filter("count > 1")), "bucket"
    )
    buckets = F.collect_list("bucket").alias("buckets")
    weight = F.sum("count").alias("weight")
    nodes = stage(shared_buckets.join(entries).groupBy("node").agg(buckets, weight))

    entries = nodes.select("node", "weight", F.explode("buckets").alias("bucket"))
    top_nodes = entries.groupBy("bucket").agg(
        F.max(F.struct("weight", "node")).alias("heaviest")
    )
    pivot = F.max("heaviest")["node"].alias("pivot")
    nearest = F.mode("heaviest.node", deterministic=True).alias("nearest")
    ranked = skew_aware_join(entries, top_nodes, "bucket")
    return ranked.groupBy("node").agg(
        buckets, F.max("weight").alias("weight"), pivot, nearest
    )


def find_verified_edges(sets: DataFrame, min_pct: int) -> DataFrame:
    """Return edges ``a, b`` between nodes with at least ``min_pct`` percent Jaccard similarity.

    ``sets`` is the output of :func:`find_bucket_collisions` with each node's ``shingles`` added.
    """
    pairs = sets.withColumn(
        "other", F.explode(F.array_distinct(F.array("pivot", "nearest")))
    )
    targets = sets.select("node", "shingles").toDF("other", "others")
    targets = targets.join(
        pairs.filter("other != node").select("other").distinct(), "other"
    )
    overlap = F.size(F.array_intersect("shingles", "others"))
    size = F.size("shingles").cast("long")
    is_similar = (
        overlap.cast("long") * (100 + min_pct) >= (size + F.size("others")) * min_pct
    )
    # Nodes with the same label are known to be connected.
    is_edge = is_similar & (F.col("other") != F.col("node"))
    best_match = F.max_by("other", F.when(is_edge, F.col("other") == F.col("pivot")))
    candidates = skew_aware_join(pairs, targets, "other").withColumn("size", size)
    nodes = candidates.groupBy("node", "buckets", "weight", "pivot", "size")
    nodes = stage(nodes.agg(F.coalesce(best_match, "node").alias("label")))
    edges = nodes.filter("node != label").select(
        F.col("node").alias("a"), F.col("label").alias("b")
    )

    unresolved = _get_unresolved_entries(nodes, sets, min_pct)
    if unresolved.isEmpty():
        return edges
    return edges.union(_compare_blocks(stage(unresolved), sets, min_pct))


def _get_unresolved_entries(
    nodes: DataFrame, sets: DataFrame, min_pct: int
) -> DataFrame:
    """Return one row per node and bucket in which the node could still match another label."""
    entries = nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")
    entries = stage(_filter_multi_label_buckets(entries))

    labelled_sets = sets.join(
        entries.groupBy("node").agg(F.min("label").alias("label")), "node"
    )
    shingles = labelled_sets.select(
        "label", F.explode("shingles").alias("shingle")
    ).distinct()
    counts = shingles.groupBy("shingle").agg(
        F.min("label").alias("label"), F.count("*").alias("n")
    )
    unique = counts.filter("n = 1").selectExpr("label", "-1 AS n")
    shared = (
        shingles.selectExpr("label", "1 AS n")
        .union(unique)
        .groupBy("label")
        .agg(F.sum("n"))
    )

    max_overlap = F.least("size", "shared")
    min_total_size = F.col("size") + F.greatest("smallest", max_overlap)
    can_match = max_overlap * (100 + min_pct) >= min_total_size * min_pct
    candidates = skew_aware_join(
        entries, shared.toDF("label", "shared"), "label"
    ).filter(can_match)
    return _filter_multi_label_buckets(
        stage(candidates.drop("shared", "smallest", "main"))
    )


def _filter_multi_label_buckets(entries: DataFrame) -> DataFrame:
    """Keep buckets with multiple labels, adding their ``smallest`` set size and ``main`` label."""
    buckets = entries.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("divided"),
        F.min("size").alias("smallest"),
        F.max_by("label", F.struct("weight", "node")).alias("main"),
    )
    return skew_aware_join(
        entries, buckets.filter("divided").drop("divided"), "bucket", "inner"
    )


def _compare_blocks(entries: DataFrame, sets: DataFrame, min_pct: int) -> DataFrame:
    """Compare nodes that lack their bucket's main label with all other nodes in that bucket."""
    # Nodes with the same pivot tend to share buckets, so co-locate them. Nodes that matched the
    # pivot get separate blocks, because those blocks need not be compared with each other.
    blocking_key = F.xxhash64("pivot", F.col("label") == F.col("pivot")).alias("home")
    nodes = entries.select("node", "label", "size", blocking_key).distinct()
    n_blocks = F.ceil(F.sum(F.col("size") + SET_OVERHEAD) / BLOCK_SHINGLES).alias(
        "tiles"
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), "tiles")).alias("block")
    nodes = skew_aware_join(nodes, nodes.groupBy("home").agg(n_blocks), "home")
    nodes = stage(nodes.select("node", "label", block_id))

    buckets = entries.join(nodes.drop("label"), "node").groupBy("block", "bucket")
    buckets = stage(
        buckets.agg(F.bool_or(F.col("label") != F.col("main")).alias("outside"))
    )
    other_blocks = buckets.select(F.col("block").alias("other"), "bucket")
    joined = expand_to_members(buckets.filter("outside"), other_blocks, "bucket")
    pairs = joined.selectExpr(
        "least(block, other) AS a", "greatest(block, other) AS b"
    ).distinct()

    members = F.collect_list(F.struct("node", "label", "buckets", "shingles"))
    blocks = KeySet(nodes, "node").join(sets.select("node", "buckets", "shingles"))
    blocks = blocks.groupBy("block").agg(members)
    pairs = pairs.join(blocks.toDF("a", "left"), "a").join(
        blocks.toDF("b", "right"), "b"
    )

    def compare_pairs(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            block_pairs = zip(batch["left"], batch["right"])
            edges = [
                edge
                for a, b in block_pairs
                for edge in _find_block_edges(a.values, b.values, min_pct)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    return tasks.map_batches(
        pairs.select("left", "right"), compare_pairs, "a long, b long"
    )


def _find_block_edges(
    left: pa.StructArray, right: pa.StructArray, min_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield edges between the labels of two blocks, skipping labels that are already connected."""
    labels = np.concatenate([left.field("label"), right.field("label")])
    components = labels.copy()
    right_buckets = right.field("buckets").flatten().to_numpy()
    right_indices = np.repeat(
        np.arange(len(right)), right.field("buckets").value_lengths()
    )
    right_sets = [shingles.values.to_numpy() for shingles in right.field("shingles")]
    for i, (buckets, shingles) in enumerate(
        zip(left.field("buckets"), left.field("shingles"))
    ):
        shingles = shingles.values.to_numpy().view(np.uint64)
        for right_idx in np.unique(
            right_indices[np.isin(right_buckets, buckets.values)]
        ).tolist():
            j = len(left) + right_idx
            right_shingles = right_sets[right_idx].view(np.uint64)
            if components[i] != components[j]:
                candidates = shingles.take(
                    np.searchsorted(shingles, right_shingles), mode="clip"
                )
                overlap = np.count_nonzero(candidates == right_shingles)
                if (
                    overlap * (100 + min_pct)
                    >= (len(shingles) + len(right_shingles)) * min_pct
                ):
                    components[components == components[j]] = components[i]
                    yield labels[i], labels[j]
