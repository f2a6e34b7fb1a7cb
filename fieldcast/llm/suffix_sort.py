"""Deep-shallow suffix sorting for a single bucket (Manzini and Ferragina, 2004)."""

import numpy as np

SHALLOW_DEPTH = 64

_KEY_BYTES = 16


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )


def blind_trie_sort(suffixes: list[bytes], indices: list[int]) -> list[int]:
    """Sort the `indices` of suffixes with long common prefixes, using only one full comparison per suffix.

    An internal node is `(depth, children)`, with children keyed by the byte at that depth. A leaf is a list
    of the indices of equal suffixes.
    """
    root = {b"": indices[:1]}
    for index in indices[1:]:
        suffix, leaf = suffixes[index], root[b""]
        while isinstance(leaf, tuple):
            depth, children = leaf
            leaf = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        nearest = suffixes[leaf[0]]
        if nearest == suffix:
            leaf.append(index)
            continue
        lcp, children, label = common_prefix_length(suffix, nearest), root, b""
        while isinstance(node := children[label], tuple) and node[0] < lcp:
            children, label = node[1], suffix[node[0] : node[0] + 1]
        if not (isinstance(node, tuple) and node[0] == lcp):
            node = children[label] = lcp, {nearest[lcp : lcp + 1]: node}
        node[1][suffix[lcp : lcp + 1]] = [index]
    order, stack = [], [root[b""]]
    while stack:
        if isinstance(node := stack.pop(), tuple):
            stack += [node[1][label] for label in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def deep_shallow_sort(
    suffixes: list[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> list[int]:
    """Build the suffix array: multikey quicksort on the first `shallow_depth` bytes, then blind tries for ties."""
    order = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        indices, depth = stack.pop()
        if len(indices) <= 1:
            order += indices
        elif depth >= shallow_depth:
            order += blind_trie_sort(suffixes, indices)
        else:
            next_depth = depth + _KEY_BYTES
            keys = [suffixes[index][depth:next_depth] for index in indices]
            pivot = sorted([keys[0], keys[len(keys) // 2], keys[-1]])[1]
            less, equal, greater = [], [], []
            for index, key in zip(indices, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += [(greater, depth), (equal, next_depth), (less, depth)]
    return order


def induce_predecessors(
    lcp: np.ndarray, prev_bytes: np.ndarray, is_active: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given sorted suffixes, induce the order of those starting one byte earlier without comparing them again.

    `lcp` holds each suffix's common prefix length with the previous suffix, or 0 at the start of a group of
    comparable suffixes. Each group is stably partitioned by `prev_bytes`. Returns the new order of the active
    suffixes in non-singleton groups and their LCP values, still measured from the original start positions.
    """
    continues_group = lcp > 0
    sort_key = np.cumsum(~continues_group) * 256 + prev_bytes
    order = np.flatnonzero(is_active & (continues_group | np.roll(continues_group, -1)))
    order = order[np.argsort(sort_key[order], kind="stable")]
    same_key = np.diff(sort_key[order], prepend=-1) == 0
    induced_lcp = np.where(same_key, lcp[order], 0)
    non_adjacent = np.flatnonzero(same_key & (np.diff(order, prepend=0) > 1))
    if len(non_adjacent):
        gap_bounds = (
            np.column_stack([order[non_adjacent - 1], order[non_adjacent]]).ravel() + 1
        )
        induced_lcp[non_adjacent] = np.minimum.reduceat(np.append(lcp, 0), gap_bounds)[
            ::2
        ]
    return order, induced_lcp
