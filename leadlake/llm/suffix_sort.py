"""Deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 2004) for a task's buckets.

Multikey quicksort orders the suffixes up to a shallow depth. Suffixes still tied at that depth
share a long prefix, which quicksort would rescan at every level, so each tied group is sorted with
a blind trie instead. Both steps are vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from leadlake.llm.buffers import sizes_to_offsets, concat_ranges

SHALLOW_BYTES = 32

# Quicksort compares this many bytes at a time, as one big-endian integer.
_KEY_BYTES = 8

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def compute_suffix_ranks(
    text: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's zero-based rank, ordered by bucket and then the first ``depth`` bytes.

    Tied suffixes share the lowest rank, and sorting by rank gives the suffix array. ``text`` must
    have at least ``depth`` bytes from every start offset.
    """
    order = np.argsort(buckets, kind="stable")
    _, offsets, sizes = np.unique(buckets[order], return_index=True, return_counts=True)
    shallow_depth = min(SHALLOW_BYTES, (depth - 1) // _KEY_BYTES * _KEY_BYTES)
    offsets, sizes = _multikey_quicksort(
        text, starts, order, offsets, sizes, shallow_depth
    )
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    if len(offsets):
        tied = order[concat_ranges(offsets, sizes)]
        tries = _BlindTries(
            text, starts[tied] + shallow_depth, sizes, depth - shallow_depth
        )
        ranks[tied] = np.repeat(offsets, sizes) + tries.ranks()
    return ranks


def _multikey_quicksort(
    text: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges of ``order`` in place and return those still tied after ``max_depth`` bytes."""
    padded = np.append(text, np.zeros(_KEY_BYTES, np.uint8))
    key_view = np.ndarray(len(text), ">u8", padded, strides=(1,))
    depth = np.zeros(len(offsets), np.int64)
    tied_offsets = [offsets[:0]]
    tied_sizes = [sizes[:0]]
    while len(offsets):
        tied = (sizes > 1) & (depth >= max_depth)
        unsorted = (sizes > 1) & (depth < max_depth)
        tied_offsets.append(offsets[tied])
        tied_sizes.append(sizes[tied])
        offsets = offsets[unsorted]
        sizes = sizes[unsorted]
        depth = depth[unsorted]

        slots = concat_ranges(offsets, sizes)
        range_idx = np.repeat(np.arange(len(offsets)), sizes)
        keys = key_view[starts[order[slots]] + depth[range_idx]]
        pivots = key_view[starts[order[offsets + sizes // 2]] + depth][range_idx]
        partition = 3 * range_idx + (keys >= pivots) + (keys > pivots)
        order[slots] = order[slots[np.argsort(partition, kind="stable")]]

        # Only the partition equal to the pivot advances to the next key.
        partition_sizes = np.bincount(partition, minlength=3 * len(offsets)).reshape(
            -1, 3
        )
        offsets = (
            offsets[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        depth = (depth[:, None] + [0, _KEY_BYTES, 0]).ravel()
        sizes = partition_sizes.ravel()
    return np.concatenate(tied_offsets), np.concatenate(tied_sizes)


class _BlindTries:
    """One binary trie per group of strings, whose nodes store only their branching bit position.

    Insertion descends using only those bits, compares the string in full with the leaf it reaches,
    and adds a node at the first differing bit. Inserting string i creates node i. ``_links`` holds
    two children per node, followed by the root of each trie. A leaf is encoded as the bitwise
    complement of its string index.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
    ) -> None:
        count = len(starts)
        group_offsets = sizes_to_offsets(sizes)[:-1]
        self._text = text
        self._starts = starts
        self._end = 8 * length
        self._strings = sliding_window_view(text, length)
        self._roots = 2 * count + np.repeat(np.arange(len(sizes)), sizes)
        self._links = np.concatenate([np.zeros(2 * count, np.int64), ~group_offsets])
        self._branch = np.zeros(count, np.int64)

        # Each edge accepts one insert per pass, so grow the batch with the trie's edge count.
        index_in_group = np.arange(count) - np.repeat(group_offsets, sizes)
        pending = np.flatnonzero(index_in_group)
        index_limit = 1
        while len(pending):
            index_limit = min(2 * index_limit, count)
            in_batch = index_in_group[pending] < index_limit
            pending = np.concatenate(
                [self._insert(pending[in_batch]), pending[~in_batch]]
            )

    def ranks(self) -> np.ndarray:
        """Return, for each string, the number of strings in its group that sort before it."""
        string_ids = np.arange(len(self._starts))
        node = self._links[self._roots]
        ranks, left_counts = np.zeros((2, len(string_ids)), np.int64)
        while len(string_ids := string_ids[node >= 0]):
            node = node[node >= 0]
            side = self._side(string_ids, node)
            np.add.at(left_counts, node, 1 - side)
            ranks[string_ids] += side * left_counts[node]
            node = self._links[2 * node + side]
        return ranks

    def _insert(self, string_ids: np.ndarray) -> np.ndarray:
        """Insert at most one string per edge and return the strings that must be retried."""
        leaves = ~self._links[
            self._descend(string_ids, np.full(len(string_ids), self._end))
        ]
        diff_bits = self._first_difference(string_ids, leaves)
        is_new = diff_bits < self._end
        string_ids = string_ids[is_new]
        diff_bits = diff_bits[is_new]
        edges, selected = np.unique(
            self._descend(string_ids, diff_bits), return_index=True
        )
        node = string_ids[selected]
        self._branch[node] = diff_bits[selected]
        side = self._side(node, node)
        self._links[2 * node + side] = ~node
        self._links[2 * node + 1 - side] = self._links[edges]
        self._links[edges] = node
        return np.delete(string_ids, selected)

    def _descend(self, string_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return each string's edge to a leaf or the first node branching at or past its limit."""
        edges = self._roots[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            node = self._links[edges[active]]
            can_descend = (node >= 0) & (self._branch[node] < bit_limits[active])
            active = active[can_descend]
            node = node[can_descend]
            edges[active] = 2 * node + self._side(string_ids[active], node)
        return edges

    def _side(self, string_ids: np.ndarray, node: np.ndarray) -> np.ndarray:
        bit = self._branch[node]
        return (
            self._text[self._starts[string_ids] + (bit >> 3)] >> (7 - (bit & 7))
        ) & 1

    def _first_difference(
        self, string_ids: np.ndarray, other_ids: np.ndarray
    ) -> np.ndarray:
        xor = (
            self._strings[self._starts[string_ids]]
            ^ self._strings[self._starts[other_ids]]
        )
        byte_idx = (xor != 0).argmax(axis=1)
        bits = xor[np.arange(len(string_ids)), byte_idx]
        return np.where(bits > 0, 8 * byte_idx + _LEADING_ZEROS[bits], self._end)
