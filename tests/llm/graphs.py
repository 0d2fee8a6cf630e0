"""Brute-force reference implementation of connected components."""


def find_connected_components(edges) -> dict:
    """Map each vertex in `edges` to the smallest id in its connected component."""
    components = {}
    for src, dst in edges:
        if dst not in components.setdefault(src, {src}):
            merged = components[src] | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}
