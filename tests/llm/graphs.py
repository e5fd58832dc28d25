"""Brute-force reference implementation of connected components."""

from collections.abc import Callable, Sequence


def min_reachable_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum ID in each node's connected component. ``has_edge`` takes two indices into ``ids``."""
    components: list[set[int]] = []
    for node in range(len(ids)):
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    min_id_by_node = {}
    for component in components:
        min_id_by_node |= dict.fromkeys(
            component, min({ids[node] for node in component} - {None}, default=None)
        )
    return [min_id_by_node[node] for node in range(len(ids))]
