"""Joins and aggregations that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.session import get_shuffle_partitions
from tallyard.sources import files
from tallyard.sources.scratch import UNKNOWN_SIZE_BYTES, checkpoint

# Hot key detection samples this much input per shuffle partition, subject to a minimum fraction.
SAMPLE_BYTES_PER_PARTITION = 64 * 1024
LEAST_SAMPLE_SHARE = 0.001

# Target input size for a sort or aggregation task. Parquet data expands tenfold in memory.
TASK_INPUT_BYTES = 16 * 1024 * 1024
# Upper limit on the task count, unless the session has more shuffle partitions than this.
MAX_TASKS = 10_000

SALT, TILE = "_salt", "_tile"

REMEMBERED_PROBES = 256
_hot_key_cache: dict[tuple[int, int, int], dict[int, int]] = {}


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRDD"
            and leaf.rdd().getCheckpointFile().isDefined()
        ):
            total_bytes += files.get_folder_size(
                rows.sparkSession, leaf.rdd().getCheckpointFile().get()
            )
        else:
            total_bytes += leaf.stats().sizeInBytes()
    return total_bytes


def is_small(rows: DataFrame) -> bool:
    """Whether all input of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return input_bytes(rows) <= _broadcast_threshold(rows)


def _is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark will broadcast ``rows`` automatically, e.g. after column pruning."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _broadcast_threshold(rows)


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_task_count(*dfs: DataFrame, growth: float = 1) -> int | None:
    """Estimate how many tasks the largest of ``dfs`` needs to keep the input per task bounded.

    ``growth`` is the number of output rows per input row. Return None if the data fits in one task
    or its size is unknown, in which case the session's settings apply.
    """
    size_bytes = max(map(input_bytes, dfs))
    spark = dfs[0].sparkSession
    if size_bytes >= UNKNOWN_SIZE_BYTES or size_bytes * growth <= TASK_INPUT_BYTES:
        return None
    shuffle_partitions = get_shuffle_partitions(spark)
    num_tasks = min(
        ceil(size_bytes * growth / TASK_INPUT_BYTES), max(shuffle_partitions, MAX_TASKS)
    )
    return max(
        num_tasks, min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def materialize_for_stats(rows: DataFrame) -> DataFrame:
    """Materialize a result that is much smaller than its input so that its actual size is known."""
    return rows if is_small(rows) else checkpoint(rows)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if is_small(rows) else rows


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> dict[int, int]:
    """Find the keys that would overload a task, as ``{key hash: required task count}``.

    A key is hot if its share of a sample exceeds half that of an average shuffle partition, so P
    partitions have fewer than 2P hot keys. Null is treated as a regular key. Hot keys affect only
    how work is distributed, never query results, so they are cached for later joins.
    """
    if is_small(rows):
        return {}
    partitions = partitions or get_shuffle_partitions(rows.sparkSession)
    size_bytes = input_bytes(rows)
    rows = rows.select(*keys)
    cache_key = (rows.semanticHash(), size_bytes, partitions)
    if (hot_keys := _hot_key_cache.get(cache_key)) is None:
        fraction = partitions * SAMPLE_BYTES_PER_PARTITION / max(size_bytes, 1)
        sample_df = rows.sample(min(1.0, max(fraction, LEAST_SAMPLE_SHARE)), seed=0)
        counts_df = sample_df.groupBy(F.xxhash64(*keys).alias("hash")).count()
        num_tasks = F.ceil(
            F.col("count") * 2 * partitions / counts_df.agg(F.sum("count")).scalar()
        )
        hot_key_rows = (
            counts_df.select("hash", num_tasks.alias("tasks"))
            .filter("tasks > 1")
            .collect()
        )
        if len(_hot_key_cache) >= REMEMBERED_PROBES:
            _hot_key_cache.clear()
        hot_keys = _hot_key_cache[cache_key] = dict(
            sorted(hot_key_rows, key=lambda row: -row.tasks)
        )
    return hot_keys


def is_hot(keys: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    return F.xxhash64(*keys).isin(list(hot_keys))


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key, to a ``lookup_df`` with few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A lookup table known to be small
    is broadcast. Otherwise both sides are shuffled: each hot key is salted across several tasks,
    and only the lookup rows for those keys are replicated. If ``rows`` is the result of an earlier
    join, pass that join's input as ``like`` to make hot key detection cheaper.

    The salt is a hash of the first column of ``rows`` that is not a join key, which should identify
    the row. Unlike a random salt, it is deterministic across task retries.

    With ``bounded``, the shuffle partition count comes from :func:`estimate_task_count` rather than
    the session's setting.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left_cols = rows.columns
    added_cols = (
        [c for c in lookup_df.columns if c not in join_keys]
        if how in ("left", "inner")
        else []
    )
    like = rows if like is None else like
    if is_small(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    else:
        partitions = (
            estimate_task_count(like, lookup_df)
            if bounded and not _is_auto_broadcastable(lookup_df)
            else None
        )
        if hot_keys := find_hot_keys(like, join_keys, partitions):
            row_id_col = next(
                (column for column in left_cols if column not in join_keys),
                join_keys[0],
            )
            num_salts = _salt_count(rows, join_keys, hot_keys)
            rows = rows.withColumn(SALT, F.pmod(F.hash(row_id_col), num_salts))
            lookup_df = lookup_df.withColumn(
                SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            join_keys.append(SALT)
        if partitions:
            rows, lookup_df = (
                side.repartition(partitions, *join_keys) for side in (rows, lookup_df)
            )
    return rows.join(lookup_df, join_keys, how).selectExpr(
        [f"`{column}`" for column in left_cols + added_cols]
    )


def _salt_count(
    rows: DataFrame, keys: Sequence[str], hot_keys: Mapping[int, int]
) -> Column:
    """Return the salt count for a row's key. Keys are cast to their ``rows`` types for hashing."""
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    salt_counts = F.expr(
        "map({})".format(", ".join(f"{key}L, {n}" for key, n in hot_keys.items()))
    )
    return F.when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)


def reduce_groups(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    like: DataFrame | None = None,
    is_hot_key: Column | None = None,
    growth: float = 1,
) -> DataFrame:
    """Apply ``aggregate_fn``, which groups by at least ``keys``, to high-cardinality data.

    An aggregation holds all of a task's keys in memory, so rows are first repartitioned by key into
    :func:`estimate_task_count` partitions. Hot keys are aggregated separately, using the usual
    partial aggregation before the shuffle, and the two results are unioned.

    Input size and hot keys are estimated from ``like``, if given, with ``growth`` rows per input
    row. ``is_hot_key`` is a non-null predicate on ``keys`` for hot keys not visible in any input.
    """
    like = rows if like is None else like
    num_tasks = estimate_task_count(like, growth=growth)
    if not num_tasks:
        return aggregate_fn(rows)
    if is_hot_key is None:
        is_hot_key = is_hot(keys, find_hot_keys(like, keys, num_tasks))
    regular_df = aggregate_fn(rows.filter(~is_hot_key).repartition(num_tasks, *keys))
    return regular_df.unionByName(aggregate_fn(rows.filter(is_hot_key)))


def expand_to_members(
    rows: DataFrame, members_df: DataFrame, on: str, tile: int = 256
) -> DataFrame:
    """Join each row to every member of its group (many-to-many), where both sides may be large.

    Groups are split into tiles of about ``tile`` members by hashing the first non-key column of
    ``members_df``. The tile is added to the join key, spreading a large group across many tasks.
    """
    tile_counts_df = members_df.groupBy(on).agg(
        F.ceil(F.count("*") / tile).cast("int").alias("_tiles")
    )
    tile_counts_df = checkpoint(tile_counts_df.filter("_tiles > 1"))
    if tile_counts_df.isEmpty():
        return skew_aware_join(rows, members_df, on, "inner")
    num_tiles = F.coalesce("_tiles", F.lit(1))
    member_col = next(column for column in members_df.columns if column != on)
    members_df = skew_aware_join(members_df, tile_counts_df, on).withColumn(
        TILE, F.pmod(F.hash(member_col), num_tiles)
    )
    rows = skew_aware_join(rows, tile_counts_df, on).withColumn(
        TILE, F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    # The join's input may be tiny compared to its output, so its partitions must not be coalesced.
    rows = rows.repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns)
    return skew_aware_join(
        rows.drop("_tiles"), members_df.drop("_tiles"), [on, TILE], "inner"
    ).drop(TILE)
