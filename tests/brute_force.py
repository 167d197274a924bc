"""Brute-force reference implementations of the library's optimised search algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations
from os.path import commonprefix


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def find_one_edit_pairs(names: Iterable[str]) -> list[tuple[str, str]]:
    pairs = combinations(sorted(names), 2)
    return [
        (left, right)
        for left, right in pairs
        if abs(len(left) - len(right)) < 2 and is_one_edit_apart(left, right)
    ]


def build_adjacency(cliques: Iterable[Iterable[Hashable]]) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for clique in cliques:
        for node in clique:
            adjacency[node].update(clique)
    return adjacency


def compute_hop_distances(
    start: Hashable, adjacency: dict[Hashable, set]
) -> dict[Hashable, int]:
    """Return the hop count from ``start`` to every reachable node, including itself, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 0.0
