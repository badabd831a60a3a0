"""Deep-shallow sorting of one bucket of suffixes.

Based on Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm" (2004).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

SHALLOW_DEPTH = 8


class _BlindTrieNode(NamedTuple):
    """An internal blind trie node. Stores the `depth` at which its strings diverge, but not their common prefix.

    Each child is either an internal node or a leaf listing the indices of identical strings. The empty key maps to
    strings that end at this depth.
    """

    depth: int
    children: dict[bytes, _BlindTrieNode | list[int]]


def deep_shallow_sort(
    strings: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> Iterator[tuple[int, int]]:
    """Yield `(index, lcp)` for each string in ascending lexicographic order.

    `lcp` is the length of the longest common prefix with the previous string, or -1 for the first string.

    Multikey quicksort partitions the strings by their first `shallow_depth` bytes. Strings that remain tied share a
    long prefix and are sorted with a blind trie, which needs only one comparison per string.
    """
    stack = [(list(range(len(strings))), 0, -1)] if strings else []
    while stack:
        indices, depth, lcp = stack.pop()
        if len(indices) == 1:
            yield indices[0], lcp
        elif depth >= shallow_depth:
            yield from _traverse_in_order(
                strings, _build_blind_trie(strings, indices), lcp
            )
        else:
            keys = [strings[index][depth : depth + 1] for index in indices]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(indices, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            if greater:
                stack.append((greater, depth, depth))
            stack.append(
                (equal, depth + 1 if pivot else shallow_depth, depth if less else lcp)
            )
            if less:
                stack.append((less, depth, lcp))


def _build_blind_trie(
    strings: Sequence[bytes], indices: list[int]
) -> _BlindTrieNode | list[int]:
    sentinel = {b"": [indices[0]]}
    for index in indices[1:]:
        string, leaf = strings[index], sentinel[b""]
        while isinstance(leaf, _BlindTrieNode):
            leaf = leaf.children.get(string[leaf.depth : leaf.depth + 1]) or next(
                iter(leaf.children.values())
            )
        closest_match = strings[leaf[0]]
        if closest_match == string:
            leaf.append(index)
            continue
        depth = _common_prefix_length(string, closest_match)
        siblings, key = sentinel, b""
        while isinstance(node := siblings[key], _BlindTrieNode) and node.depth < depth:
            siblings = node.children
            key = string[node.depth : node.depth + 1]
        if not isinstance(node, _BlindTrieNode) or node.depth > depth:
            node = siblings[key] = _BlindTrieNode(
                depth, {closest_match[depth : depth + 1]: node}
            )
        node.children[string[depth : depth + 1]] = [index]
    return sentinel[b""]


def _traverse_in_order(
    strings: Sequence[bytes], root: _BlindTrieNode | list[int], lcp: int
) -> Iterator[tuple[int, int]]:
    stack = [(root, lcp)]
    while stack:
        node, lcp = stack.pop()
        if isinstance(node, _BlindTrieNode):
            *remaining_keys, smallest_key = sorted(node.children, reverse=True)
            stack.extend((node.children[key], node.depth) for key in remaining_keys)
            stack.append((node.children[smallest_key], lcp))
        else:
            yield node[0], lcp
            yield from ((index, len(strings[index])) for index in node[1:])


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8
