"""Brute-force reference implementations of the library's distributed algorithms."""

import statistics
from collections import defaultdict


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def label_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def sigma_clip(values: list[float]) -> tuple:
    """Iteratively remove values more than three standard deviations above the mean.

    Return the input count, inlier count, number of iterations that removed values, final mean
    and final upper bound.
    """
    inliers, iterations = values, 0
    while True:
        mean = statistics.mean(inliers)
        upper_bound = mean + 3 * statistics.pstdev(inliers)
        if max(inliers) <= upper_bound:
            return len(values), len(inliers), iterations, mean, upper_bound
        inliers, iterations = [
            value for value in inliers if value <= upper_bound
        ], iterations + 1


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
