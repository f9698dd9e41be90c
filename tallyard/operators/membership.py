"""Filter rows by key set membership while minimizing the shuffle of non-matching rows."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.skew import is_small, skew_aware_join
from tallyard.sources.scratch import checkpoint

# Four keys per 64-bit word and four bits per key give a false positive rate of about 1 in 200.
KEYS_PER_WORD, BITS_PER_KEY = 4, 4
# Caps the broadcast size. More keys raise the false positive rate but do not affect results.
MAX_WORDS = 1 << 22

# Batch keys are bucketed into cells of width 2^CELL_BITS and read as at most MAX_RANGES ranges.
CELL_BITS, MAX_CELLS, MAX_RANGES = 10, 4096, 32

WORD = "_bloom_word"
BITS = "_bloom_bits"
PASSES = "_bloom_passes"


class KeySet:
    """The set of ``key`` values in ``keys_df``. Materialize ``keys_df``, as it is read repeatedly.

    A small set is broadcast. A large set uses a size-bounded Bloom filter, which rules out most
    non-members during the scan so that only candidate rows reach the exact join.
    """

    def __init__(self, keys_df: DataFrame, key: str) -> None:
        self.keys, self.key = keys_df, key
        self.words = None
        if not is_small(keys_df):
            num_words = min(keys_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
            key_hash = F.xxhash64(F.col(key).try_cast(keys_df.schema[key].dataType))
            positions = (
                F.shiftright(key_hash, 6 * n).bitwiseAND(63)
                for n in range(BITS_PER_KEY)
            )
            one = F.lit(1).cast("long")
            bits = (
                F.call_function("shiftleft", one, pos.cast("int")) for pos in positions
            )
            self.mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
            self.word = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
            words_df = keys_df.groupBy(self.word.alias(WORD)).agg(
                F.bit_or(self.mask).alias(BITS)
            )
            self.words = F.broadcast(checkpoint(words_df))

    def possible(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set, plus any false positives, without a shuffle."""
        if self.words is None:
            return df.join(F.broadcast(self.keys), self.key, "left_semi")
        return self._filter(df, passing=True)

    def join(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the key set, adding the set's other columns."""
        if self.words is not None:
            return skew_aware_join(
                self.possible(df), self.keys, self.key, "inner", like=df
            )
        return skew_aware_join(df, self.keys, self.key, "inner")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set (an anti join)."""
        if self.words is None:
            return skew_aware_join(df, self.keys, self.key, "left_anti")
        false_positives_df = skew_aware_join(
            self.possible(df), self.keys, self.key, "left_anti", like=df
        )
        return self._filter(df, passing=False).unionByName(false_positives_df)

    def flag_possible(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true only for rows returned by :meth:`possible`."""
        if self.words is None:
            members_df = F.broadcast(
                self.keys.select(self.key, F.lit(True).alias(flag_col)).distinct()
            )
            return df.join(members_df, self.key, "left").withColumn(
                flag_col, F.isnotnull(flag_col)
            )
        might_contain = F.isnotnull(self.key) & F.col(BITS).bitwiseAND(
            self.mask
        ).eqNullSafe(self.mask)
        probed_df = df.join(self.words, self.word == F.col(WORD), "left")
        return probed_df.withColumn(flag_col, might_contain).drop(WORD, BITS)

    def _filter(self, df: DataFrame, passing: bool) -> DataFrame:
        return (
            self.flag_possible(df, PASSES).filter(F.col(PASSES) == passing).drop(PASSES)
        )


def prune_to_batch_keys(
    batch_df: DataFrame, table_df: DataFrame, key: str
) -> DataFrame:
    """Prune a large table to a batch's integer keys at scan time. False positives may remain.

    If the table was written with :func:`cluster_by_key`, only matching files and pages are read.
    """
    if is_small(table_df):
        return table_df
    keys_df = batch_df.select(F.col(key).cast("long")).dropna()
    return KeySet(keys_df, key).possible(
        table_df.filter(_build_key_range_filter(keys_df, key))
    )


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Cluster rows so that each Parquet file and page covers a narrow key range."""
    return (df if is_small(df) else df.repartitionByRange(key)).sortWithinPartitions(
        key
    )


def _build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a range filter covering every key in ``keys_df``, for Parquet predicate pushdown."""
    cell_rows = (
        keys_df.select(F.shiftright(key, CELL_BITS)).distinct().take(MAX_CELLS + 1)
    )
    if len(cell_rows) > MAX_CELLS:
        return F.col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
    cells = sorted(cell for (cell,) in cell_rows)
    widest_gaps = sorted(pairwise(cells), key=lambda gap: gap[0] - gap[1])[
        : MAX_RANGES - 1
    ]
    bounds = sorted(
        [*cells[:1], *(cell for gap in widest_gaps for cell in gap), *cells[-1:]]
    )
    range_filters = [
        F.col(key).between(first << CELL_BITS, ((last + 1) << CELL_BITS) - 1)
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    return reduce(or_, range_filters, F.lit(False))
