"""Hamming-distance self-join on binary tries, vectorized across many tries."""

import numpy as np

_POWERS_OF_TWO = np.uint64(1) << np.arange(64, dtype=np.uint64)
_PAIRS_PER_BATCH = 1 << 17


class BitTries:
    """Path-compressed tries over concatenated runs of distinct, ascending 64-bit keys.

    Node i < n is the leaf for key i, and node n + i is the branch that splits keys i and i + 1.
    Each node covers the keys from `first` to `last` and stores bitmasks of their shared ones and
    zeros.
    """

    def __init__(self, keys: np.ndarray, starts: np.ndarray) -> None:
        key_count = len(keys)
        self.first, self.last, self.left, self.right = np.tile(
            np.arange(key_count), (4, 2)
        )
        self.ones = np.tile(keys, 2)
        self.zeros = np.tile(~keys, 2)
        split_bits = np.searchsorted(_POWERS_OF_TWO, keys[1:] ^ keys[:-1], "right")
        split_bits[starts[1:] - 1] = -1
        self.branches = key_count + np.flatnonzero(split_bits >= 0)

        root_by_start = np.arange(key_count)
        root_by_end = np.arange(key_count)
        for bit in np.unique(split_bits[split_bits >= 0]):
            splits = np.flatnonzero(split_bits == bit)
            nodes = key_count + splits
            left = root_by_end[splits]
            right = root_by_start[splits + 1]
            self.left[nodes], self.right[nodes] = left, right
            self.first[nodes], self.last[nodes] = self.first[left], self.last[right]
            self.ones[nodes] = self.ones[left] & self.ones[right]
            self.zeros[nodes] = self.zeros[left] & self.zeros[right]
            root_by_start[self.first[nodes]] = root_by_end[self.last[nodes]] = nodes

    def differing_bits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Count the bits in which every key under `a` differs from every key under `b`.

        This lower bound on the Hamming distance tightens with depth and is exact for two leaves.
        """
        return np.bitwise_count(
            self.ones[a] & self.zeros[b] | self.zeros[a] & self.ones[b]
        )


def find_connected_components(
    keys: np.ndarray, starts: np.ndarray, budget: int
) -> np.ndarray:
    """Label each key with the lowest key index in its connected component.

    Two keys in the same trie share an edge if their Hamming distance is at most `budget`.

    Any two keys split at exactly one branch, so traversal starts from the two children of every
    branch. A node pair is pruned once it differs in too many bits, or once all its keys are known
    to be in one component. The latter avoids quadratic cost on large clusters of near-duplicates.
    """
    tries = BitTries(keys, starts)
    labels = np.arange(len(keys))
    run_ids = labels.copy()
    pending = [np.stack([tries.left[tries.branches], tries.right[tries.branches]])]
    while pending:
        pairs = pending.pop()
        if pairs.shape[1] > _PAIRS_PER_BATCH:
            pending.append(pairs[:, _PAIRS_PER_BATCH:])
            pairs = pairs[:, :_PAIRS_PER_BATCH]
        pairs = pairs[:, tries.differing_bits(*pairs) <= budget]
        first = tries.first[pairs]
        last = tries.last[pairs]
        is_unmerged = (run_ids[first] != run_ids[last]).any(axis=0)
        is_unmerged |= labels[first[0]] != labels[first[1]]
        is_leaf_pair = (first == last).all(axis=0)
        if (is_unmerged & is_leaf_pair).any():
            labels = _merge_components(labels, pairs[:, is_unmerged & is_leaf_pair])
            run_ids[1:] = np.cumsum(labels[1:] != labels[:-1])

        widths = last - first
        wider_first = np.where(widths[0] >= widths[1], pairs, pairs[::-1])
        wide, narrow = wider_first[:, is_unmerged & ~is_leaf_pair]
        if len(wide):
            pending.append(
                np.block([[tries.left[wide], tries.right[wide]], [narrow, narrow]])
            )
    return labels


def _merge_components(labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components joined by each edge, labelling each with its lowest member index."""
    while not np.array_equal(*(endpoint_labels := labels[edges])):
        np.minimum.at(labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
