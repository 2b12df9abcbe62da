"""All links between 64-bit fingerprints within a Hamming distance, by a binary-trie self-join.

Sorted fingerprints are the leaves of a binary trie: the node at a depth is the range
of fingerprints that share that many leading bits.  Starting with each trie against
itself, pairs of nodes are followed down together while their differing bits are
added up; a pair over the distance is dropped with everything below it.  So is a pair
whose leaves are all in one component already, which keeps a large group of close
fingerprints from costing the square of its size.
"""

from __future__ import annotations

import numpy as np

BITS = 64
#: Node pairs with so few pairs of leaves are compared leaf by leaf.
FEW = 32
#: Node pairs followed at once; more are put aside, which bounds the memory.
AT_ONCE = 2**16


def _merge(component: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``component`` (the smallest index of each component) after linking leaves a[i] and b[i]."""
    while True:
        x, y = component[a], component[b]
        apart = x != y
        if not apart.any():
            return component
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent = np.arange(len(component))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(parent, above := parent[parent]):
            parent = above
        component = parent[component]


def components_within(values: np.ndarray, starts: np.ndarray, distance: int) -> np.ndarray:
    """For each leaf, the smallest index of a leaf that links of at most ``distance`` bits reach.

    ``values`` (uint64) holds one trie after another, each sorted and without
    repeats; trie k begins at ``starts[k]``.
    """
    n = len(values)
    component = np.arange(n)
    changes = np.arange(n)
    ones: dict[int, np.ndarray] = {}
    low, high = np.asarray(starts), np.append(starts[1:], n)
    several = high - low > 1
    low, high = low[several], high[several]
    todo = [(0, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > AT_ONCE:
            todo.append((depth, pairs[:, AT_ONCE:]))
            pairs = pairs[:, :AT_ONCE]
        a, a_end, b, b_end, _ = pairs
        joined = ((changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
                  & (component[a] == component[b]))
        pairs = pairs[:, ~joined]
        a, a_end, b, b_end, differing = pairs
        leaves = (a_end - a) * (b_end - b)
        few = leaves <= FEW
        if few.any():
            count, width = leaves[few], (b_end - b)[few]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            i = np.repeat(a[few], count) + nth // np.repeat(width, count)
            j = np.repeat(b[few], count) + nth % np.repeat(width, count)
            close = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= distance)
            if close.any():
                component = _merge(component, i[close], j[close])
                changes = np.concatenate([[0], np.cumsum(component[1:] != component[:-1])])
        a, a_end, b, b_end, differing = pairs[:, ~few]
        if not len(a):
            continue
        if depth not in ones:
            bit = (values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        set_bits = ones[depth]
        a_mid, b_mid = a_end - (set_bits[a_end] - set_bits[a]), b_end - (set_bits[b_end] - set_bits[b])
        itself = a == b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differing]), np.stack([a_mid, a_end, b_mid, b_end, differing]),
            np.stack([a, a_mid, b_mid, b_end, differing + 1]),
            np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, ~itself]], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= distance)]
        if below.shape[1]:
            todo.append((depth + 1, below))
    return component
