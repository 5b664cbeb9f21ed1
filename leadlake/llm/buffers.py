"""Helpers for processing Arrow columns as flat NumPy arrays, in batches that limit task memory."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 2 * 1024**2


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with these sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into a single array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_batch_slices(sizes: np.ndarray, size_limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``size_limit`` by at most their last row."""
    _, batch_starts = np.unique(
        sizes_to_offsets(sizes)[:-1] // size_limit, return_index=True
    )
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(sizes)])
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split texts into contiguous slices of about ``PORTION_BYTES`` each."""
    return iter_batch_slices(pc.binary_length(texts).to_numpy(), PORTION_BYTES)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize on whitespace, returning the ASCII-lowercased words and each word's row index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    return (
        words.filter(is_non_empty),
        word_lists.value_parent_indices().filter(is_non_empty).to_numpy(),
    )
