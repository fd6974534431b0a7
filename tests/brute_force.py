"""Brute-force reference implementations of the operators that cannot be expressed in SQL."""

from collections import Counter
from collections.abc import Collection


def edit_distance(left: str, right: str, limit: int) -> int:
    """Return the Levenshtein distance, or some value above ``limit`` if the distance exceeds it."""
    prefix_len = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if prefix_len is None:
        return abs(len(left) - len(right))
    if limit == 0:
        return 1
    offsets = [(1, 1), (1, 0), (0, 1)]
    return 1 + min(
        edit_distance(left[prefix_len + a :], right[prefix_len + b :], limit - 1)
        for a, b in offsets
    )


def components(nodes: Collection, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def page_rank(nodes: Collection, edges: list[tuple], steps: int) -> dict:
    """Compute weighted PageRank over undirected ``(a, b, weight)`` edges."""
    directed_edges = [*edges, *[(b, a, weight) for a, b, weight in edges]]
    out_weights = Counter()
    for source, _, weight in directed_edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(steps):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in directed_edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * mass
            for node, mass in contributions.items()
        }
    return scores
