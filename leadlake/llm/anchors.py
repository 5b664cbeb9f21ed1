"""Content-defined chunking that puts identical byte windows in chunks with the same anchor.

A window's anchor (minimizer) is its short substring with the lowest hash, taking the leftmost on
ties, as in winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003). It depends only on the window's
content. Adjacent windows usually share an anchor, and each such run of windows forms a chunk.
"""

from collections.abc import Iterator

import numpy as np

_WINDOWS_AT_ONCE = 1 << 15

# Odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The low bits of each hash are replaced with its position, so the minimum also yields the argmin.
_POSITION_MASK = np.uint64((1 << 24) - 1)


def get_anchor_length(length: int) -> int:
    """Return the anchor length. Longer anchors match less by chance; shorter give fewer chunks."""
    return max(length // 4, 1)


def find_anchored_chunks(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield the chunks of the texts delimited by ``offsets``, in batches of a few thousand.

    Each array has five rows: the text index, the anchor hash, the chunk's offset in ``data``, its
    window count, and the anchor's offset within the chunk.
    """
    anchor_length = get_anchor_length(length)
    split_points = np.sort(np.concatenate([offsets, offsets - length + 1]))
    for batch_start in range(0, len(data) - length + 1, _WINDOWS_AT_ONCE):
        hashes = _substring_hashes(
            data[batch_start : batch_start + _WINDOWS_AT_ONCE + length - 1],
            anchor_length,
        )
        packed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_hashes, length - anchor_length + 1)

        is_chunk_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_chunk_start[
            split_points[
                slice(
                    *np.searchsorted(
                        split_points, [batch_start, batch_start + len(is_chunk_start)]
                    )
                )
            ]
            - batch_start
        ] = True
        chunk_starts = np.flatnonzero(is_chunk_start)
        anchor_starts = (minimizers[chunk_starts] & _POSITION_MASK).astype(np.int64)
        text_indices = (
            np.searchsorted(offsets, batch_start + chunk_starts, side="right") - 1
        )
        window_counts = np.diff(chunk_starts, append=len(is_chunk_start))
        chunks = np.stack(
            [
                text_indices,
                hashes[anchor_starts].view(np.int64),
                batch_start + chunk_starts,
                window_counts,
                anchor_starts - chunk_starts,
            ]
        )
        yield chunks[
            :, batch_start + chunk_starts + length <= offsets[text_indices + 1]
        ]


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the increments that grow a span from 1 to ``width``, at most doubling it each time."""
    span = 1
    while span < width:
        step = min(span, width - span)
        span += step
        yield step


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = data.astype(np.uint64) + 1
    for step in _doubling_steps(width):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (mixed ^ mixed >> 32) + hashes[step:]
    return hashes * _HASH_MULTIPLIER


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
