"""Minimum-cost binary graph labelling via maximum flow (Greig et al., 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum s-t cut.

    A positive terminal capacity connects the source to a node, and a negative one connects the node to the sink. The
    cost is the sum of the cut terminal capacities and the weights of edges between nodes with different labels.
    Ties are broken in favour of the cut with the fewest source-side nodes.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in terminal_capacities]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    # Flow never leaves a set of nodes with no residual path to the sink, so they stay on the source side.
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, source_side
            )
            if end is None:
                for node in predecessors:
                    source_side[node] = True
            else:
                _augment(start, end, predecessors, excess, residual)
    return source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict], source_side: list[bool]
) -> tuple[dict, int | None]:
    """Return the BFS predecessor map from ``start`` and the first node with residual capacity to the sink, if any."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None


def _augment(
    start: int, end: int, predecessors: dict, excess: list[int], residual: list[dict]
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
    excess[start] -= flow
    excess[end] += flow
