"""Pure-Python reference implementations shared across tests."""

import re


def shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right, *_ in edges:
        low, high = sorted([find_root(left), find_root(right)])
        parent[high] = low
    return {node: find_root(node) for node in parent}
