"""Test connected components and hierarchy roll-up on graphs that are worst cases for hop-by-hop traversal."""

import random

import pytest

from tableaudit.operators import components, hierarchy
from tests.support.comparing import collect_by_key


@pytest.fixture
def passes(monkeypatch):
    """Record one entry for each table materialized by the iterative algorithms."""
    calls = []
    for module in (components, hierarchy):

        def materialize_spy(df, purpose, materialize=module.materialize):
            calls.append(purpose)
            return materialize(df, purpose)

        monkeypatch.setattr(module, "materialize", materialize_spy)
    return calls


def test_connected_components_converges_in_few_iterations_on_long_chains(frame, passes):
    shuffled = random.Random(1).sample(range(1_000, 1_300), 300)
    chains = [list(range(300)), shuffled]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    labels_df = components.connected_components(frame("a long, b long", edges))
    assert collect_by_key(labels_df, "node", "component") == {
        node: min(chain) for chain in chains for node in chain
    }
    assert len(passes) <= 11


def test_connected_components_handles_high_degree_node(frame, as_if_large):
    edges = [(150, leaf) for leaf in range(100, 200) if leaf != 150] + [
        (199, 7),
        (1, 2),
        (2, 1),
    ]
    labels_df = components.connected_components(frame("a long, b long", edges))
    assert collect_by_key(labels_df, "node", "component") == {
        1: 1,
        2: 1,
        7: 7,
        **dict.fromkeys(range(100, 200), 7),
    }


def test_equal_live_and_archive_ids_are_distinct_nodes(frame):
    links = [
        (1, 2),
        (2, 3),
        (3, 1),
        (5, 9),
        (5, 9),
        (6, 9),
        (7, 10),
        (7, 11),
        (None, 10),
        (7, None),
    ]
    groups_df = components.find_ambiguous_link_groups(
        frame("set_id long, exp_set_id long", links)
    )
    value_columns = ("min_set_id", "n_live_ids", "n_archive_ids", "n_links")
    assert collect_by_key(groups_df, "min_exp_set_id", *value_columns) == {
        9: (5, 2, 1, 3),
        10: (7, 1, 2, 2),
    }


def trace_ancestors(parents: dict, node: int) -> tuple[list[int], bool]:
    """Return the path from ``node`` through its ancestors, and whether it ends at a root."""
    path = [node]
    while (parent := parents[path[-1]]) in parents and parent not in path:
        path.append(parent)
    return path, parent not in parents


HIERARCHIES = {
    "only tops": {1: None, 2: 99},
    "a chain of 300": {node: node - 1 for node in range(300)},
    "loops with tails": {
        **{1: 1, 2: 1},
        **{10 + node: 10 + (node + 1) % 37 for node in range(37)},
        **{100 + node: 100 + (node + 1) % 8 for node in range(8)},
        **{5: 6, 6: 7, 7: 20, 3: 104, 200: None, 201: 200},
    },
    "random parents": {
        node: random.Random(node).randrange(-5, 120) for node in range(120)
    },
}


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_roll_up_matches_brute_force_ancestor_traversal(frame, passes, parents):
    paths = {node: trace_ancestors(parents, node) for node in parents}
    expected = {
        node: (
            path[-1] if has_root else None,
            len(path) - 1 if has_root else None,
            sum(other + 1 for other in parents if node in paths[other][0]),
        )
        for node, (path, has_root) in paths.items()
    }
    nodes_df = frame(
        "id long, parent_id long, weight long",
        [(node, parent, node + 1) for node, parent in parents.items()],
    )
    assert (
        collect_by_key(
            hierarchy.roll_up(nodes_df, ["weight"]), "id", "top_id", "depth", "weight"
        )
        == expected
    )
    assert len(passes) <= 11
