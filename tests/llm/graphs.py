"""A union-find reference implementation for testing distributed connected components."""

from collections.abc import Hashable, Iterable


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the root node of its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    return {node: find_root(node) for node in parent}


def partition(component_by_node: dict) -> set[frozenset]:
    """Return the components as sets of nodes, ignoring component ids."""
    members: dict = {}
    for node, component_id in component_by_node.items():
        members.setdefault(component_id, set()).add(node)
    return set(map(frozenset, members.values()))
