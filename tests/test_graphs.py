"""Test connected components, hop distances and ratings against brute-force references."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from rollforward.operators.graphs import connected_components, compute_hop_distances
from rollforward.operators.ratings import compute_adjusted_ratings
from rollforward.plans.games.queries import team_strength_ratings
from rollforward.plans.web.queries import user_identity_groups
from tests.comparing import assert_same_rows, run_sql


def compute_expected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def compute_expected_ratings(games, average=0) -> list[tuple]:
    nodes = sorted({(system, node) for system, a, b, _ in games for node in (a, b)})
    matrix = np.eye(len(nodes))
    margins = np.zeros(len(nodes))
    for system, a, b, margin in games:
        pair = [nodes.index((system, a)), nodes.index((system, b))]
        matrix[np.ix_(pair, pair)] += [[1, -1], [-1, 1]]
        margins[pair] += [margin, -margin]
    ratings = np.linalg.solve(matrix, margins + average)
    return [
        (*node, int(matrix[i, i]) - 1, int(margins[i]), float(ratings[i]))
        for i, node in enumerate(nodes)
    ]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(100)] + [(2**62, 1000 + n) for n in range(100)]
    edges += [tuple(rng.sample(range(-90, 0), 2)) for _ in range(40)] * 2
    nodes_by_component = defaultdict(list)
    edges_df = spark.createDataFrame(
        [*edges, (500, 500), (501, None)], "a bigint, b bigint"
    )
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, compute_expected_components(edges))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_identity_groups_link_users_by_shared_device(spark, odd_dir):
    user_devices = run_sql(
        odd_dir,
        "SELECT DISTINCT user_id, device_id FROM web_events WHERE user_id IS NOT NULL",
    )
    expected = []
    for group in compute_expected_components(
        (user, user if device is None else str(device)) for user, device in user_devices
    ):
        users = [node for node in group if isinstance(node, int)]
        expected += [
            (user, min(users), len(users), len(group) - len(users)) for user in users
        ]
    assert_same_rows(user_identity_groups(spark, odd_dir), expected)


def test_hop_distances_break_ties_by_smallest_predecessor(spark):
    num_levels = 12

    def node_name(level, side):
        return f"{side}{999 - level}"

    groups = [["origin", node_name(1, "b"), node_name(1, "a")], ["apart", "aside"]]
    groups += [
        [node_name(n, side), node_name(n + 1, "a"), node_name(n + 1, "b")]
        for n in range(1, num_levels)
        for side in "ba"
    ]
    memberships = [
        (member, group_id)
        for group_id, members in enumerate(groups)
        for member in members
    ]
    actual = compute_hop_distances(
        spark.createDataFrame(memberships), spark.createDataFrame([("origin",)])
    )
    expected_reachable = [
        (
            node_name(level, side),
            level,
            node_name(level - 1, "a") if level > 1 else "origin",
        )
        for level in range(1, num_levels + 1)
        for side in "ab"
    ]
    assert_same_rows(
        actual,
        [
            ("origin", 0, None),
            ("apart", None, None),
            ("aside", None, None),
            *expected_reachable,
        ],
    )


def test_adjusted_ratings_for_large_and_small_components(spark):
    rng = random.Random(4)
    games = [(1, *rng.sample(range(6), 2), rng.randint(-20, 20)) for _ in range(30)]
    games += [
        (system, 10 * n, 10 * n + 1, n - 1) for n in range(1, 12) for system in (1, 2)
    ]
    symmetric_games = games + [
        (system, b, a, -margin) for system, a, b, margin in games
    ]
    results = spark.createDataFrame(
        symmetric_games, "system int, node bigint, opponent bigint, margin int"
    )
    assert_same_rows(compute_adjusted_ratings(results), compute_expected_ratings(games))


def test_team_ratings_match_exact_solution_per_season(spark, odd_dir):
    games = run_sql(
        odd_dir,
        """SELECT season, team_id_home, team_id_away, pts_home - pts_away AS margin FROM games
        WHERE season IS NOT NULL AND margin IS NOT NULL AND team_id_home <> team_id_away""",
    )
    assert_same_rows(
        team_strength_ratings(spark, odd_dir),
        compute_expected_ratings(games, average=100),
    )
