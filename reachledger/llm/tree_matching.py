"""Simple tree matching (Yang, 1991): the maximum mapping between two trees that preserves labels, parents and order."""

import json
from functools import lru_cache
from typing import NamedTuple

from reachledger.llm.dom import Layout


class Tree(NamedTuple):
    """A layout stored as parallel lists in document order. The subtree of node ``i`` spans ``i:ends[i]``."""

    labels: list[str]
    parents: list[int]
    children: list[list[int]]
    ends: list[int]
    shapes: list[int]

    def tag(self, node: int) -> str:
        return self.labels[node].partition(".")[0]


@lru_cache(maxsize=256)
def layout_text(layout: Layout) -> str:
    """Serialize a layout to JSON for storage in a table."""
    return json.dumps(layout, separators=(",", ":"))


@lru_cache(maxsize=256)
def tree_of(layout: str) -> Tree:
    tree = Tree([], [], [], [], [])

    def add_node(label: str, children: list, parent: int) -> int:
        node = len(tree.labels)
        for values, value in zip(tree, (label, parent, [], 0, 0), strict=True):
            values.append(value)
        tree.children[node].extend(add_node(*child, node) for child in children)
        tree.ends[node] = len(tree.labels)
        tree.shapes[node] = hash(
            (label, *(tree.shapes[child] for child in tree.children[node]))
        )
        return node

    add_node(*json.loads(layout), -1)
    return tree


def match_trees(left: Tree, right: Tree) -> dict[int, int]:
    """Map each matched node of ``left`` to the corresponding node of ``right``."""
    size_cache: dict[tuple[int, int], int] = {}

    def count_matches(a: int, b: int) -> int:
        if left.labels[a] != right.labels[b]:
            return 0
        subtree_hashes = left.shapes[a], right.shapes[b]
        if subtree_hashes[0] == subtree_hashes[1]:
            return left.ends[a] - a
        if subtree_hashes not in size_cache:
            size_cache[subtree_hashes] = 1 + sum(
                count_matches(*pair) for pair in align_children(a, b)
            )
        return size_cache[subtree_hashes]

    def align_children(a: int, b: int) -> list[tuple[int, int]]:
        left_nodes = left.children[a].copy()
        right_nodes = right.children[b].copy()
        pairs = []
        # Identical leading and trailing subtrees belong to an optimal matching; pair them first to shrink the DP table.
        for _ in range(2):
            left_nodes.reverse()
            right_nodes.reverse()
            while (
                left_nodes
                and right_nodes
                and left.shapes[left_nodes[-1]] == right.shapes[right_nodes[-1]]
            ):
                pairs.append((left_nodes.pop(), right_nodes.pop()))
        dp = [[0] * (len(right_nodes) + 1) for _ in range(len(left_nodes) + 1)]
        for i, x in enumerate(left_nodes):
            for j, y in enumerate(right_nodes):
                dp[i + 1][j + 1] = max(
                    dp[i][j + 1], dp[i + 1][j], dp[i][j] + count_matches(x, y)
                )
        i, j = len(left_nodes), len(right_nodes)
        while dp[i][j]:
            if dp[i][j] == dp[i - 1][j]:
                i -= 1
            elif dp[i][j] == dp[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((left_nodes[i], right_nodes[j]))
        return pairs

    matches = {}
    stack = [(0, 0)] if left.labels[0] == right.labels[0] else []
    while stack:
        a, b = stack.pop()
        matches[a] = b
        stack += align_children(a, b)
    return matches


@lru_cache(maxsize=256)
def slots(layout: str, template: str) -> list[int]:
    """Map each page node to its matching template node. Unmatched nodes inherit their parent's slot."""
    page = tree_of(layout)
    matches = match_trees(page, tree_of(template))
    node_slots = [0]
    for node in range(1, len(page.labels)):
        node_slots.append(matches.get(node, node_slots[page.parents[node]]))
    return node_slots
