"""Minimum-cost binary labelling of a small graph, solved as a minimum cut with Dinic's max-flow algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_labels(
    unary_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Assign each node a boolean label, minimising the sum of unary and pairwise costs.

    A positive score is the cost of labelling the node false (its capacity from the source). A negative score's
    magnitude is the cost of labelling it true (its capacity to the sink). An edge ``(a, b, cost)`` incurs its cost
    when its nodes have different labels. Ties are broken in favour of the fewest true nodes.
    """
    source = len(unary_scores)
    sink = len(unary_scores) + 1
    residual = [{} for _ in range(sink + 1)]
    for node, score in enumerate(unary_scores):
        tail, head = (source, node) if score > 0 else (node, sink)
        residual[tail][head], residual[head][tail] = abs(score), 0
    for a, b, cost in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + cost
    while sink in (levels := _bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(source)]


def _bfs_levels(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    """Return the BFS level of each node reachable from the source in the residual graph."""
    levels, queue = {source: 0}, [source]
    for node in queue:
        for head, capacity in residual[node].items():
            if capacity and head not in levels:
                levels[head] = levels[node] + 1
                queue.append(head)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    """Push flow along augmenting paths in the level graph until none remain."""
    untried = {
        node: [head for head in residual[node] if levels.get(head) == level + 1]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            path_edges = list(zip(path, path[1:]))
            flow = min(residual[tail][head] for tail, head in path_edges)
            for tail, head in path_edges:
                residual[tail][head] -= flow
                residual[head][tail] += flow
            path = [source]
        elif not untried[node]:
            path.pop()
            if path:
                untried[path[-1]].pop()
        elif residual[node][untried[node][-1]]:
            path.append(untried[node][-1])
        else:
            untried[node].pop()
