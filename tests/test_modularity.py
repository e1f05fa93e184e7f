"""Test label propagation against a brute-force reference that recounts all votes in every iteration."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from duedesk.operators import modularity
from duedesk.sources.scratch import materialise
from tests.support import make_dataframe, rows_of, get_shuffle_row_counts


def make_noisy_community_edges() -> list[tuple[int, int]]:
    rng, nodes = random.Random(1), range(48)
    return [
        (a, b)
        for a in nodes
        for b in nodes
        if rng.random() < (0.6 if a // 12 == b // 12 else 0.05)
    ]


def brute_force_final_rounds(edges: list[tuple[int, int]]) -> list[list[tuple]]:
    left_adjacency = defaultdict(list)
    right_adjacency = defaultdict(list)
    for left_node, right_node in edges:
        left_adjacency[left_node].append(right_node)
        right_adjacency[right_node].append(left_node)

    def get_seed_priority(right_node: int) -> tuple[int, int]:
        degree = len(right_adjacency[right_node])
        return degree if degree <= len(edges) ** 0.5 else -degree, right_node

    def update_labels(adjacency: dict, neighbour_rows: list[tuple]) -> list[tuple]:
        labels = {row[0]: row[1] for row in neighbour_rows}
        volumes = Counter()
        updated_rows = []
        for _, label, _, degree in neighbour_rows:
            volumes[label] += degree
        for node, neighbours in sorted(adjacency.items()):
            votes = Counter(map(labels.get, neighbours))
            _, label = min(
                (len(neighbours) * (volumes[label] / len(edges)) - votes[label], label)
                for label in votes
            )
            updated_rows.append((node, label, votes[label], len(neighbours)))
        return updated_rows

    left_rows, right_rows = [
        (node, max(neighbours, key=get_seed_priority), 0, len(neighbours))
        for node, neighbours in left_adjacency.items()
    ], []
    while True:
        previous_right_rows, right_rows = right_rows, update_labels(
            right_adjacency, left_rows
        )
        if [row[:2] for row in previous_right_rows] == [row[:2] for row in right_rows]:
            return [left_rows, right_rows]
        left_rows = update_labels(left_adjacency, right_rows)


def test_iterations_do_not_reshuffle_all_edges(spark):
    edges = make_noisy_community_edges()
    label_dfs = []
    edges_df = materialise(make_dataframe(spark, "a bigint, b bigint", edges))

    def detect_communities():
        label_dfs.extend(modularity.bipartite_communities(edges_df, "a", "b"))
        return label_dfs[0]

    # Adding node degrees takes one shuffle per side of the bipartite graph.
    assert get_shuffle_row_counts(spark, detect_communities).count(len(edges)) == 2
    assert list(map(rows_of, label_dfs)) == brute_force_final_rounds(edges)


def test_labels_match_reference_with_hubs_and_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(modularity, "_EDGES_PER_LIST", 8)
    monkeypatch.setattr(modularity, "_MAX_BROADCAST_LABELS", 0)
    edges = make_noisy_community_edges()
    label_dfs = modularity.bipartite_communities(
        materialise(make_dataframe(spark, "a bigint, b bigint", edges)), "a", "b"
    )
    assert list(map(rows_of, label_dfs)) == brute_force_final_rounds(edges)
