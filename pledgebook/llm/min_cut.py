"""Exact binary labelling of the nodes of a small graph using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximise total ``gains`` minus the weight of the cut ``edges``.

    A positive gain is the capacity from the source to its node, a negative gain is the capacity
    from the node to the sink, and edges are undirected. Each breadth-first search pushes flow along
    all the shortest augmenting paths it finds. When none remain, the nodes still reachable from the
    source form the source side of a minimum cut, which is the smallest optimal selection.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    while True:
        reachable = [node for node, amount in enumerate(excess) if amount > 0]
        parents: dict[int, int | None] = dict.fromkeys(reachable)
        for node in reachable:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    reachable.append(neighbour)
        deficit_nodes = [node for node in reachable if excess[node] < 0]
        if not deficit_nodes:
            return [node in parents for node in range(len(excess))]
        blocked: set[int] = set()
        for target in deficit_nodes:
            _push_flow(target, parents, residual, excess, blocked)


def _push_flow(
    target: int,
    parents: dict[int, int | None],
    residual: list[dict[int, int]],
    excess: list[int],
    blocked: set[int],
) -> None:
    """Push the bottleneck flow along the BFS path to ``target``, or mark the path as blocked."""
    path, flow, node = [], -excess[target], target
    while flow and (parent := parents[node]) is not None:
        path.append((parent, node))
        flow = 0 if parent in blocked else min(flow, residual[parent][node])
        node = parent
    flow = min(flow, max(excess[node], 0))
    if not flow:
        blocked.update(child for _, child in path)
        return
    excess[node] -= flow
    excess[target] += flow
    for parent, child in path:
        residual[parent][child] -= flow
        residual[child][parent] += flow
