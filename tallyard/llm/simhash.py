"""SimHash fingerprints and the search for close ones, with built-in functions only.

Fingerprints follow Charikar (2002), and the tables follow Manku et al., "Detecting Near-Duplicates
for Web Crawling" (2007).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import combinations, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.corpus import pack_columns
from tallyard.operators.membership import KeySet
from tallyard.operators.skew import skew_aware_join
from tallyard.session import get_shuffle_partitions
from tallyard.sources.scratch import stage

BITS = 64
TERM = r"[\p{L}\p{M}\p{N}]+"

# A term weighs its length, since long words are the rare ones, times one plus the whole binary
# logarithm of its count. Both factors saturate, so that no single term outvotes a text.
LENGTH_MASK, COUNT_STEPS = 15, 6

# A bucket is compared in tiles of about so many fingerprints, and split first if it is crowded.
TILE, CROWDED = 128, 8192


def fingerprint_texts(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Follow the ``keep`` columns with the 64-bit ``fingerprint`` of each whole text.

    Each distinct lower-cased term votes with its weight for the bits that its hash has set and
    against the others; a bit is set if it wins. So the fingerprint depends on the text alone. Votes
    are summed before the shuffle, which moves one short row per document.

    A tied bit is 0, and so is the fingerprint of a null text or one without terms. Each input row
    gives one row, whatever its nulls or repeats. No documents give no rows. A kept column named
    ``fingerprint`` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def term_key(term: Column) -> Column:
        length = F.least(F.length(term), F.lit(LENGTH_MASK))
        return F.xxhash64(term).bitwiseAND(~LENGTH_MASK).bitwiseOR(length)

    keys = F.sort_array(
        F.transform(F.regexp_extract_all(F.lower(text), F.lit(TERM), 0), term_key)
    )
    kept = docs.select(pack_columns(keep, without=["fingerprint"]).alias("row"), "text")
    names = kept.schema["row"].dataType.names
    fields = [F.col("row")[name].alias(f"kept{n}") for n, name in enumerate(names)]
    rows = kept.select(*fields, F.xxhash64(text).alias("text_hash"), keys.alias("keys"))
    group = rows.columns[:-1]

    def same_term(ahead: int) -> Column:
        return F.get("keys", F.col("place") + ahead).eqNullSafe(F.col("key"))

    steps = [F.when(~same_term(2**step - 1), step) for step in range(1, COUNT_STEPS)]
    weight = F.col("key").bitwiseAND(LENGTH_MASK) * F.coalesce(
        *steps, F.lit(COUNT_STEPS)
    )
    is_first = F.coalesce("place", F.lit(0)) == 0
    terms = rows.select("*", F.posexplode_outer("keys").alias("place", "key"))
    terms = terms.filter(is_first | ~same_term(-1)).select(
        *group,
        is_first.alias("is_first"),
        F.xxhash64("key").alias("hash"),
        F.coalesce(weight, F.lit(0)).alias("weight"),
    )
    ayes = (
        f"sum(weight & shiftright(shiftleft(hash, {63 - bit}), 63))"
        for bit in range(BITS)
    )
    won = (
        f"if(2 * {a} > sum(weight), shiftleft(1L, {bit}), 0L)"
        for bit, a in enumerate(ayes)
    )
    fingerprint = F.expr(
        f"aggregate(array({', '.join(won)}), 0L, (all, bit) -> all | bit)"
    )
    # Repeated rows fall into one group. That multiplies its votes, which changes no outcome.
    tallied = terms.groupBy(*group).agg(
        fingerprint.alias("fingerprint"), F.count_if("is_first").alias("copies")
    )
    each = tallied.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return each.select(*group[:-1], "fingerprint").toDF(*names, "fingerprint")


def distance(a: Column | str, b: Column | str) -> Column:
    """The number of bits in which two fingerprints differ."""
    a, b = (F.col(side) if isinstance(side, str) else side for side in (a, b))
    return F.bit_count(a.bitwiseXOR(b))


def hamming_similarity(a: Column | str, b: Column | str) -> Column:
    """The share of equal bits: 1 for equal texts, and about a half for unrelated ones."""
    return 1 - distance(a, b) / BITS


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


class PermutationTable(NamedTuple):
    """The bits of the blocks that a table's permutation brings to the ``front``.

    ``passed`` are the blocks that it passes over on the way. Of the tables that find a pair, only
    the first passes over nothing but blocks in which the two differ.
    """

    front: int = 0
    passed: tuple[int, ...] = ()

    def refined(self, radius: int, blocks: int) -> list[PermutationTable]:
        """Cut the other bits into blocks, and make a table for each choice of all but ``radius``.

        Close fingerprints differ in at most ``radius`` blocks, so they agree on some choice.
        """
        if not 0 <= radius < blocks:
            raise ValueError("The radius must be below the number of blocks")
        signed_bits = [1 << place for place in range(BITS - 1)] + [-1 << BITS - 1]
        free = [bit for bit in signed_bits if not bit & self.front]
        edges = (len(free) * block // blocks for block in range(blocks + 1))
        parts = [sum(free[start:end]) for start, end in pairwise(edges)]
        return [
            PermutationTable(
                self.front + sum(parts[block] for block in chosen),
                self.passed
                + tuple(parts[b] for b in range(chosen[-1]) if b not in chosen),
            )
            for chosen in combinations(range(blocks), blocks - radius)
        ]


def find_near_pairs(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Every pair of the distinct ``fingerprint`` values within ``radius``, once: ``a < b``.

    The default makes 20 tables with fronts of about 32 bits, which suits tens of billions of
    documents. Only fingerprints with the same front in a table are compared. A crowded bucket gets
    tables of its own over its remaining bits; that leaves about 16 bits free, and so bounds every
    bucket. Large ones are compared tile by tile, in many tasks.
    """
    first = PermutationTable().refined(radius, blocks)
    every = first + [
        finer for table in first for finer in table.refined(radius, blocks)
    ]
    described = F.lit(json.dumps([table._asdict() for table in every]))
    table = F.from_json(described, "array<struct<front long, passed array<long>>>")[
        F.col("table")
    ]

    def in_shared_buckets(rows: DataFrame, lowest_table: Column) -> DataFrame:
        numbers = F.sequence(lowest_table, lowest_table + len(first) - 1)
        rows = rows.select("fingerprint", F.explode(numbers).alias("table"))
        front = F.col("fingerprint").bitwiseAND(table.front)
        rows = rows.withColumn("bucket", F.xxhash64("table", front))
        shared = stage(rows.groupBy("bucket").count().filter("count > 1"))
        return stage(KeySet(shared, "bucket").join(rows))

    entries = in_shared_buckets(fingerprints, F.lit(0))
    is_crowded = F.col("count") > CROWDED
    if not entries.filter(is_crowded).isEmpty():
        split = in_shared_buckets(
            entries.filter(is_crowded), (F.col("table") + 1) * len(first)
        )
        entries = entries.filter(~is_crowded).union(split)

    pairs = (
        _tiled_self_join(entries).filter("a < b").filter(distance("a", "b") <= radius)
    )
    for n in range(2 * radius):
        in_block = F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(F.get(table.passed, n))
        pairs = pairs.filter(~in_block.eqNullSafe(0))
    return pairs.select("a", "b", distance("a", "b").alias("distance"))


def _tiled_self_join(entries: DataFrame) -> DataFrame:
    """Join each bucket with itself on a grid, so that no key holds more than two tiles."""
    tiles = F.ceil(F.col("count") / TILE)
    own = F.pmod(F.xxhash64("fingerprint"), tiles)
    every = F.explode(F.sequence(F.lit(0), tiles - 1))
    keys = ["table", "bucket", "row", "column"]
    tasks = get_shuffle_partitions(entries.sparkSession)
    left = entries.select("table", "bucket", own, every, "fingerprint").toDF(*keys, "a")
    right = entries.select("table", "bucket", every, own, "fingerprint").toDF(
        *keys, "b"
    )
    return left.repartition(tasks, *keys).join(right, keys)


def count_neighbours(rows: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """To stored rows with ``doc_id`` and ``fingerprint``, add ``n_near`` and ``first_near_id``.

    They are the number of other rows within ``radius``, and the smallest ``doc_id`` among those and
    the row itself, nulls aside. Equal fingerprints are searched once, so copies cost no pairs.
    Columns that already have the two names are replaced.
    """
    totals = F.sum("n_near").alias("n_near"), F.min("first_near_id").alias(
        "first_near_id"
    )
    classes = rows.groupBy("fingerprint").agg(F.count("*"), F.min("doc_id"))
    classes = stage(classes.toDF("fingerprint", "n_near", "first_near_id"))
    pairs = stage(find_near_pairs(classes, radius, blocks))
    ends = (
        pairs.select("a", "b").union(pairs.select("b", "a")).toDF("own", "fingerprint")
    )
    others = (
        skew_aware_join(ends, classes, "fingerprint")
        .drop("fingerprint")
        .toDF(*classes.columns)
    )
    equal = classes.withColumn("n_near", F.col("n_near") - 1)
    near = equal.union(others).groupBy("fingerprint").agg(*totals)
    return skew_aware_join(rows.drop("n_near", "first_near_id"), near, "fingerprint")
