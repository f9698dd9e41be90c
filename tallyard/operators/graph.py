"""Hierarchy traversal and connected components, in O(log depth) iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.measures import coalesce_zero
from tallyard.operators.frames import union_all
from tallyard.operators.skew import broadcast_if_small, skew_aware_join
from tallyard.sources.scratch import checkpoint

ROOTED = "rooted"
BROKEN = "broken"
CYCLIC = "cyclic"


def build_ancestor_chains(df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Build each row's ancestor chain by following ``parent_col`` with pointer doubling.

    Returns ``node``; ``chain``, the distinct existing nodes visited, starting with the node itself;
    ``ending``, one of ``rooted`` (null parent), ``broken`` (missing parent) or ``cyclic``; and
    ``next``, the parent of the last node, which for a cyclic chain is the start of the cycle.
    """
    chains_df = df.select(
        F.col(key).alias("node"),
        F.array(key).alias("chain"),
        F.col(parent_col).alias("next"),
        F.when(F.isnull(parent_col), ROOTED).alias("ending"),
    )
    ancestor_state = F.struct("chain", "next", "ending").alias("above")
    path = F.concat("chain", "above.chain")
    visited = F.array_distinct(path)
    has_cycle = F.size(visited) < F.size(path)
    status = (
        F.when(F.isnull("above"), BROKEN)
        .when(has_cycle, CYCLIC)
        .otherwise(F.col("above.ending"))
    )
    next_state_cols = [
        "node",
        F.coalesce(visited, "chain").alias("chain"),
        F.when(has_cycle, F.get(path, F.size(visited)))
        .otherwise(F.col("above.next"))
        .alias("next"),
        status.alias("ending"),
    ]
    finished_dfs = []
    while not (active_df := chains_df.filter("ending IS NULL")).isEmpty():
        lookup_df = union_all([*finished_dfs, chains_df]).select(
            F.col("node").alias("next"), ancestor_state
        )
        finished_dfs.append(chains_df.filter("ending IS NOT NULL"))
        chains_df = checkpoint(
            skew_aware_join(active_df, lookup_df, "next").select(next_state_cols)
        )
    return union_all([*finished_dfs, chains_df])


def transitive_closure(df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Pair each node with itself and its ancestors: ``descendant, ancestor, distance, in_cycle``.

    ``in_cycle`` is true if the ancestor is part of a cycle, not if it only leads into one.
    """
    cycle_start = F.when(
        F.col("ending") == CYCLIC, F.array_position("chain", F.col("next")) - 1
    )
    return (
        build_ancestor_chains(df, key, parent_col)
        .withColumn("cycle_start", cycle_start)
        .select(
            "node", "cycle_start", F.posexplode("chain").alias("distance", "ancestor")
        )
        .select(
            F.col("node").alias("descendant"),
            "ancestor",
            "distance",
            F.coalesce(F.col("distance") >= F.col("cycle_start"), F.lit(False)).alias(
                "in_cycle"
            ),
        )
    )


def find_cycles(df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return ``node, cycle`` for each node that is on a cycle or leads into one.

    ``cycle`` is the minimum node id of the node's cycle, or null if the node only leads into one.
    Uses pointer doubling and keeps one narrow row per active node.
    """
    state_df = df.select(key, parent_col, key).toDF("node", "jump", "lowest").dropna()
    counts = None
    while True:
        ancestors_df = state_df.select("node", "jump", "lowest").toDF(
            "jump", "further", "lowest_above"
        )
        state_df = checkpoint(
            skew_aware_join(state_df, ancestors_df, "jump", "inner").selectExpr(
                "node",
                "further AS jump",
                "least(lowest, lowest_above) AS lowest",
                "lowest_above < lowest AS lowered",
            )
        )
        progress_df = state_df.agg(
            F.count("*"), F.count_distinct("jump"), F.count_if("lowered")
        )
        previous_counts, (*counts, num_updated) = counts, progress_df.first()
        # Once the number of distinct jump targets stops changing, they are exactly the cycle nodes.
        if not counts[0] or (counts == previous_counts and not num_updated):
            cycle_nodes_df = (
                state_df.select("jump")
                .distinct()
                .selectExpr("jump AS node", "true AS on_cycle")
            )
            flagged_df = state_df.join(
                broadcast_if_small(cycle_nodes_df), "node", "left"
            )
            return flagged_df.selectExpr("node", "if(on_cycle, lowest, NULL) AS cycle")


def roll_up_hierarchy(
    df: DataFrame, key: str, parent_col: str, values_df: DataFrame
) -> DataFrame:
    """Sum ``values_df``, a key and a number per row, over each node and its descendants.

    Returns ``node``, its ``own`` value, and the ``members`` count and ``total`` of its subtree.
    Each cycle is broken at the parent edge of its minimum node, whose totals then apply to every
    node on the cycle. In each iteration a node adds its sums, which cover k levels, to its k-th
    ancestor, doubling the depth covered. This keeps one narrow row per node, and partial
    aggregation before the shuffle prevents skew at the roots.
    """
    cycles_df = broadcast_if_small(find_cycles(df, key, parent_col).dropna())
    nodes_df = checkpoint(
        df.select(key, parent_col)
        .toDF("node", "parent")
        .join(cycles_df, "node", "left")
        .join(values_df.toDF("node", "own"), "node", "left")
        .withColumn("own", coalesce_zero("own"))
    )
    state_df = nodes_df.selectExpr(
        "node", "if(node = cycle, NULL, parent)", "1L", "own"
    )
    state_df = state_df.toDF("node", "jump", "members", "total")
    agg_exprs = F.max("jump").alias("jump"), *(
        F.sum(c).alias(c) for c in ("members", "total")
    )
    while not (active_df := state_df.filter("jump IS NOT NULL")).isEmpty():
        jumps_df = state_df.selectExpr("node AS jump", "jump AS further")
        advanced_df = skew_aware_join(state_df, jumps_df, "jump").selectExpr(
            "node", "further AS jump", "members", "total"
        )
        contributions_df = active_df.selectExpr("jump AS node", "members", "total")
        state_df = checkpoint(
            union_all([advanced_df, contributions_df]).groupBy("node").agg(*agg_exprs)
        )
    subtree_totals_df = state_df.drop("jump").withColumnRenamed("node", "head")
    subtree_roots_df = nodes_df.select(
        "node", "own", F.coalesce("cycle", "node").alias("head")
    )
    return skew_aware_join(subtree_roots_df, subtree_totals_df, "head").drop("head")


def propagate_to_descendants(
    df: DataFrame, key: str, parent_col: str, distance_col: str
) -> DataFrame:
    """Propagate distances from the rows with a non-null ``distance_col`` to their descendants.

    Returns ``key`` and ``distance_col`` for those rows and their descendants. A row's distance is
    the minimum of its own and its parent's plus one. Uses pointer doubling and keeps one narrow row
    per node, so it handles deep hierarchies and cycles.
    """
    state_df = df.select(
        F.col(key).alias("node"),
        F.col(parent_col).alias("jump"),
        F.col(distance_col).alias("distance"),
    )
    ancestor_cols = [
        F.col("node").alias("jump"),
        F.struct("jump", "distance").alias("above"),
    ]
    updated_df = state_df.filter("distance IS NOT NULL")
    jump_length = 1
    while not updated_df.isEmpty():
        min_distance = F.least("distance", F.col("above.distance") + jump_length)
        state_df = checkpoint(
            skew_aware_join(state_df, state_df.select(ancestor_cols), "jump").select(
                "node",
                "above.jump",
                min_distance.alias("distance"),
                (~min_distance.eqNullSafe(F.col("distance"))).alias("improved"),
            )
        )
        updated_df = state_df.filter("improved")
        jump_length = jump_length * 2
    return (
        state_df.filter("distance IS NOT NULL")
        .select("node", "distance")
        .toDF(key, distance_col)
    )


def propagate_to_ancestors(
    df: DataFrame, key: str, parent_col: str, seeds_df: DataFrame
) -> DataFrame:
    """Return the distinct keys given in ``seeds_df`` and all their ancestors, as column ``key``.

    Like :func:`propagate_to_descendants`, uses pointer doubling without materializing chains.
    """
    jumps_df = df.select(key, parent_col).toDF("node", "jump").dropna()
    visited_df = checkpoint(seeds_df.toDF("node"))
    while True:
        ancestors_df = (
            skew_aware_join(jumps_df, visited_df, "node", "left_semi")
            .select("jump")
            .toDF("node")
            .distinct()
        )
        new_nodes_df = checkpoint(
            ancestors_df.join(broadcast_if_small(visited_df), "node", "left_anti")
        )
        if new_nodes_df.isEmpty():
            return visited_df.toDF(key)
        visited_df = visited_df.union(new_nodes_df)
        doubled_df = skew_aware_join(
            jumps_df, jumps_df.toDF("jump", "further"), "jump", "inner"
        )
        jumps_df = checkpoint(doubled_df.select("node", F.col("further").alias("jump")))


def group_linked_rows(links_df: DataFrame) -> DataFrame:
    """Group rows that are transitively linked by a shared value in either of two columns.

    ``links_df`` has three columns: an id and the two values. Nulls never match. Returns each ``id``
    with its ``group``, the minimum id in that group.

    Each row is linked only to the representative (minimum id) of each of its values, which avoids
    a pairwise join on common values. The row then maps to the smaller of its two representatives,
    and only representatives that other rows depend on are added to the graph.
    """
    df = links_df = checkpoint(links_df.toDF("id", "a", "b"))
    for column in ("a", "b"):
        representatives_df = (
            links_df.dropna(subset=column)
            .groupBy(column)
            .agg(F.min("id").alias("holder"))
        )
        df = skew_aware_join(df, representatives_df, column, like=links_df)
        df = df.withColumn(column, F.coalesce("holder", "id")).drop("holder")
    df = checkpoint(
        df.selectExpr("id", "least(a, b) AS node", "greatest(a, b) AS other")
    )
    referenced_df = df.selectExpr(
        "explode(array_remove(array(node, other), id)) AS other"
    ).distinct()
    edges_df = skew_aware_join(
        df.filter("node != other"), referenced_df, "other", "left_semi"
    ).drop("id")
    labelled_df = skew_aware_join(df, connected_components(edges_df), "node")
    return labelled_df.select("id", F.coalesce("component", "node").alias("group"))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node of an undirected two-column edge list with its component's minimum node.

    Returns ``node, component`` for all nodes except the minimum of each component. Alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star. No step collects a node's adjacency list.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    while True:
        edges_df = checkpoint(edges_df.filter("high != low").distinct())
        if _is_star_forest(edges_df):
            return edges_df.toDF("node", "component")
        edges_df = _small_star(checkpoint(_large_star(edges_df)))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = skew_aware_join(
        edges_df, _min_neighbours(edges_df).toDF("low", "lowest"), "low"
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours_df = _min_neighbours(edges_df)
    neighbour_edges_df = skew_aware_join(edges_df, min_neighbours_df, "high").select(
        "low", "lowest"
    )
    return min_neighbours_df.union(neighbour_edges_df).toDF("high", "low")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that is the ``high`` endpoint of an edge has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees_df.filter("is_high = 1 AND edges > 1").isEmpty()
