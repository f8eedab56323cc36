"""Brute-force reference implementations of the library's distributed algorithms."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    delta_lat = math.radians(b[0] - a[0])
    delta_lon = math.radians(b[1] - a[1])
    lon_term = (
        math.cos(math.radians(a[0]))
        * math.cos(math.radians(b[0]))
        * math.sin(delta_lon / 2) ** 2
    )
    return (
        2 * 6371 * math.asin(min(1, math.sqrt(math.sin(delta_lat / 2) ** 2 + lon_term)))
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = neighbours[node] & unvisited
            unvisited -= discovered
            component.extend(discovered)
        components.add(frozenset(component))
    return components


def group_by_first_column(rows: Iterable[tuple]) -> dict[Hashable, list]:
    """Group rows by their first column, collecting the other columns as tuples (or scalars if there is only one)."""
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values[0] if len(values) == 1 else tuple(values))
    return groups
