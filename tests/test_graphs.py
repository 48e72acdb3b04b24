"""Tests for connected components and greedy one-to-one matching, within and across tasks."""

import random
from collections import defaultdict

import pytest

from crossfoot.operators.assignment import match_greedily
from crossfoot.operators.components import connected_components
from crossfoot.operators.groups import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING
from tests.brute_force import cheapest_first, find_connected_components
from tests.support import assert_same_rows, create_df, settings


@pytest.mark.parametrize("task_rows", [DEFAULT_TASK_ROWS, 60])
def test_connected_components_handles_long_chains_and_high_degree_links(
    spark, task_rows
):
    rng = random.Random(7)
    rows = [
        ("big", f"chain {n}", f"step {n + offset}")
        for n in range(250)
        for offset in (0, 1)
    ]
    rows += [("big", f"crowd {n}", "one name") for n in range(150)]
    rows += [("big", "crowd 0", f"alias {n}") for n in range(150)]
    rows += [
        ("big", f"loose {rng.randrange(60)}", f"tie {rng.randrange(60)}")
        for _ in range(70)
    ]
    rows += [
        ("small", "a\x001", "x\x001"),
        ("small", "a\x002", "x\x002"),
        ("small", "", ""),
    ] * 2
    links_by_node = defaultdict(set)
    for _, node, link in rows:
        links_by_node[node].add(link)

    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        memberships_df = create_df(
            spark, "region string, node string, link string", rows
        )
        labelled_nodes = connected_components(memberships_df).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labelled_nodes:
        nodes_by_component[component].add(node)
    assert len(labelled_nodes) == len(links_by_node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_connected_components(links_by_node))
    )


@pytest.mark.parametrize("task_rows", [DEFAULT_TASK_ROWS, 10])
def test_greedy_matching_equals_sequential_reference(spark, task_rows):
    rng = random.Random(11)
    chain_edges = [(1, 500 - i, i // 2, (i + 1) // 2) for i in range(120)]
    equal_cost_edges = [
        (2, 0, left, right) for left in range(100, 111) for right in range(100, 112)
    ]
    random_pairs = sorted(
        {(rng.randrange(200, 230), rng.randrange(200, 230)) for _ in range(150)}
    )
    rows = (
        chain_edges
        + equal_cost_edges
        + [(3, rng.randrange(4), *pair) for pair in random_pairs]
    )
    rows.append((4, 2**62, -(2**63), 2**63 - 1))

    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        matches_df = match_greedily(
            create_df(spark, "region long, cost long, left long, right long", rows)
        )
        assert_same_rows(matches_df, cheapest_first(row[1:] for row in rows))
