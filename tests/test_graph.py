from random import Random

from tallyard.operators.graph import (
    build_ancestor_chains,
    transitive_closure,
    connected_components,
    find_cycles,
    roll_up_hierarchy,
    propagate_to_descendants,
    propagate_to_ancestors,
)
from tallyard.plans.relations import reporting_paths
from tests.support import make_df, sort_rows, collect_sorted


def generate_edge_case_graph() -> dict[int, int | None]:
    """Build a 150-node chain, a 37-node cycle with a long tail, a self-loop and random edges."""
    rng = Random(2)
    parents = {node: node - 1 or None for node in range(1, 151)}
    parents |= {200 + node: 200 + (node + 1) % 37 for node in range(37)}
    parents |= {node: node - 1 for node in range(237, 260)} | {300: 300}
    return parents | {node: rng.randrange(1, 520) for node in range(400, 500)}


def walk_ancestors(parents: dict, node: int) -> tuple[list[int], int | None]:
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain, node


def nodes(spark, parents: dict, **columns):
    return make_df(spark, id=list(parents), parent=list(parents.values()), **columns)


def test_ancestor_chains_handle_any_depth_and_terminal_state(spark):
    parents = generate_edge_case_graph()
    expected = []
    for node in parents:
        chain, end = walk_ancestors(parents, node)
        chain_state = (
            "rooted" if end is None else "cyclic" if end in chain else "broken"
        )
        expected.append((node, chain, chain_state))
    chains_df = build_ancestor_chains(nodes(spark, parents), "id", "parent")
    assert collect_sorted(chains_df.drop("next")) == sort_rows(expected)


def test_transitive_closure_flags_only_ancestors_on_a_cycle(spark):
    parents = generate_edge_case_graph()
    cycle_nodes = {node for node in parents if walk_ancestors(parents, node)[1] == node}
    expected = [
        (node, ancestor, distance, ancestor in cycle_nodes)
        for node in parents
        for distance, ancestor in enumerate(walk_ancestors(parents, node)[0])
    ]
    assert collect_sorted(
        transitive_closure(nodes(spark, parents), "id", "parent")
    ) == sort_rows(expected)


def test_propagate_to_descendants_returns_minimum_distance(spark):
    parents = generate_edge_case_graph()
    seed_distances = {3: 0, 90: 200, 140: 1, 210: 0, 450: 2}
    expected = []
    for node in parents:
        chain = walk_ancestors(parents, node)[0]
        if distances := [
            hops + seed_distances[a]
            for hops, a in enumerate(chain)
            if a in seed_distances
        ]:
            expected.append((node, min(distances)))
    seeded_df = nodes(
        spark, parents, mark=[seed_distances.get(node) for node in parents]
    )
    assert collect_sorted(
        propagate_to_descendants(seeded_df, "id", "parent", "mark")
    ) == sort_rows(expected)


def test_propagate_to_ancestors_returns_chain_and_cycle_nodes_once(spark):
    parents = generate_edge_case_graph()
    seed_nodes = [120, 7, 250, 300]
    expected = {
        (node,) for start in seed_nodes for node in walk_ancestors(parents, start)[0]
    }
    result_df = propagate_to_ancestors(
        nodes(spark, parents), "id", "parent", make_df(spark, id=seed_nodes)
    )
    assert collect_sorted(result_df) == sorted(expected)


def test_connected_components_handles_long_path_hub_and_random_edges(cluster):
    rng = Random(4)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[(999, spoke) for spoke in range(500, 700)],
        (800, 800),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    components: list[set] = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    a, b = map(list, zip(*edges))
    assert collect_sorted(connected_components(make_df(cluster, a=a, b=b))) == sorted(
        expected
    )


def test_find_cycles_distinguishes_cycle_nodes_from_tail_nodes(spark):
    parents, expected = generate_edge_case_graph(), []
    for node in parents:
        chain, end = walk_ancestors(parents, node)
        if end in chain:
            expected.append((node, min(chain) if end == node else None))
    assert collect_sorted(
        find_cycles(nodes(spark, parents), "id", "parent")
    ) == sort_rows(expected)


def test_roll_up_aggregates_each_node_and_its_descendants(spark):
    parents = generate_edge_case_graph()
    chains = {node: walk_ancestors(parents, node)[0] for node in parents}
    descendants = {
        ancestor: [node for node in parents if ancestor in chains[node]]
        for ancestor in parents
    }
    nodes_df = nodes(spark, parents)
    rollup_df = roll_up_hierarchy(nodes_df, "id", "parent", nodes_df.select("id", "id"))
    assert collect_sorted(rollup_df) == sorted(
        (node, node, len(members), sum(members))
        for node, members in descendants.items()
    )


def test_long_chain_and_cycle_do_not_materialize_ancestor_arrays(spark):
    """Materializing every ancestor chain would require 1.3 billion ids."""
    size = 30_000
    parent_expr = f"if(id < {size}, id - 1, {size} + (id + 1) % {size}) AS parent"
    nodes_df = spark.range(2 * size).selectExpr("id", parent_expr)
    rollup_df = roll_up_hierarchy(
        nodes_df, "id", "parent", nodes_df.selectExpr("id", "2")
    )
    expected_condition = (
        f"members = if(node < {size}, {size} - node, {size}) AND total = 2 * members"
    )
    assert rollup_df.filter(expected_condition).count() == 2 * size

    cycle_df = nodes_df.filter(f"id >= {size}").toDF("employee_id", "manager_id")
    paths_df = reporting_paths(spark, {"employee": cycle_df})
    assert collect_sorted(paths_df.groupBy("chain_state", "path").count()) == [
        ("cyclic", None, size)
    ]
