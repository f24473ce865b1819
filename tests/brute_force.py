"""Single-machine reference implementations used to verify the distributed algorithms."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def components(edges: Iterable[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Return (node, minimum node in its connected component, component size) for each node linked to another."""
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def pagerank(
    nodes: list[int], edges: Iterable[tuple[int, int]], damping: float = 0.85
) -> np.ndarray:
    """Solve for the exact PageRank scores, returned in the order of `nodes`."""
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transitions[nodes.index(target), nodes.index(source)] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0), teleport
    )


def nearest(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, int, float]]:
    """Return (id, rank, neighbour, distance) for each point's k nearest neighbours, excluding the point itself."""
    rows = []
    for query_id, vector in zip(ids, vectors):
        distances = np.sqrt(
            sum((vectors[:, axis] - value) ** 2 for axis, value in enumerate(vector))
        )
        neighbour_indices = [
            index
            for index in np.lexsort((ids, distances))[: k + 1]
            if ids[index] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[index], distances[index])
            for rank, index in enumerate(neighbour_indices, 1)
        ]
    return sorted(rows)


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance in code points."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
    return row[-1]


def standardise(values: np.ndarray) -> np.ndarray:
    """Convert each column to z-scores using the population standard deviation. Constant columns become 0."""
    has_variance = values.min(axis=0) < values.max(axis=0)
    return np.divide(
        values - values.mean(axis=0),
        values.std(axis=0),
        out=np.zeros(values.shape),
        where=has_variance,
    )


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
