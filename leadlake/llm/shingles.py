"""Word shingling, MinHash signatures, and exact Jaccard comparison within a candidate block."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from leadlake.llm.buffers import (
    split_lowercase_words,
    sizes_to_offsets,
    concat_ranges,
    iter_text_slices,
)

# The signature prefilter drops a pair only if its agreement is this many standard deviations below
# the expected agreement of a pair exactly at the similarity threshold.
SIGNATURE_SLACK = 6

# Shingles hashed per batch, sized so that their values for all hash functions fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters for near-duplicate detection.

    Texts match if the Jaccard similarity of their ``words``-word shingles is at least ``percent``
    percent. A signature has ``bands * rows`` hash values. Two sets with similarity s share no band
    with probability (1 - s ** rows) ** bands, which by default is 1 in 8 million at the threshold.
    """

    words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5

    def __post_init__(self) -> None:
        if min(self.words, self.bands, self.rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Words, bands and rows must be positive, and percent from 1 to 100."
            )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature values for two sets to be compared exactly."""
        threshold = self.percent / 100
        num_hashes = self.bands * self.rows
        stddev = math.sqrt(num_hashes * threshold * (1 - threshold))
        return math.floor(num_hashes * threshold - SIGNATURE_SLACK * stddev)

    def links(self, intersection_size, size, other_size):
        """Return whether two sets meet the Jaccard threshold. Accepts arrays or Spark columns."""
        return (100 + self.percent) * intersection_size >= self.percent * (
            size + other_size
        )


def _seeded_odd_integers(count: int, seed: int) -> np.ndarray:
    """Return pseudorandom odd integers that are stable across processes and versions."""
    return np.array(
        [xxhash.xxh64_intdigest(b"%d" % i, seed) | 1 for i in range(count)], np.uint64
    )


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words has a single shingle, or none if it has no words.
    """
    multipliers = _seeded_odd_integers(shingle_size, seed=1)
    for row_slice in iter_text_slices(texts):
        words, text_indices = split_lowercase_words(texts[row_slice])
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        word_hashes = word_hashes[encoded.indices.to_numpy()]
        word_counts = np.bincount(
            text_indices, minlength=row_slice.stop - row_slice.start
        )
        for start, end in pairwise(sizes_to_offsets(word_counts)):
            hashes = word_hashes[start:end]
            if len(hashes):
                hashes = np.sort(np.correlate(hashes, multipliers[: len(hashes)]))
                hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
            yield hashes


def _iter_sets_with_signatures(
    texts: pa.Array, config: MinHashConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each shingle set and its MinHash signature, using universal hashing.

    The hash functions have the form (a * x + b) mod 2 ** 32.
    """
    num_hashes = config.bands * config.rows
    a, b = (
        _seeded_odd_integers(num_hashes, seed).astype(np.uint32)[:, None]
        for seed in (2, 3)
    )
    for shingles in iter_shingle_sets(texts, config.words):
        signature = np.full(num_hashes, 2**32 - 1, np.uint32)
        x = (shingles >> 32).astype(np.uint32)
        for start in range(0, len(x), _SHINGLE_BATCH_SIZE):
            hashed = a * x[start : start + _SHINGLE_BATCH_SIZE]
            hashed += b
            np.minimum(signature, hashed.min(axis=1), out=signature)
        yield shingles.view(np.int64), signature.view(np.int32)


def compute_lsh_sketches(texts: pa.Array, config: MinHashConfig) -> pa.Array:
    """Return each text's ``n_shingles``, 128-bit ``set_key`` and LSH band hashes (``buckets``)."""
    multipliers = _seeded_odd_integers(config.bands * config.rows, seed=4).view(
        np.int64
    )
    sizes, keys, buckets = [], [], []
    for shingles, signature in _iter_sets_with_signatures(texts, config):
        sizes.append(len(shingles))
        keys.append(xxhash.xxh3_128_digest(shingles))
        buckets.append((signature * multipliers).reshape(config.bands, -1).sum(axis=1))
    return pa.StructArray.from_arrays(
        [sizes, keys, buckets], ["n_shingles", "set_key", "buckets"]
    )


def compute_shingles_and_signatures(texts: pa.Array, config: MinHashConfig) -> pa.Array:
    """Return each text's ``shingles`` and MinHash ``signature``."""
    shingles, signatures = zip(*_iter_sets_with_signatures(texts, config))
    return pa.StructArray.from_arrays([shingles, signatures], ["shingles", "signature"])


def find_component_edges(block: pa.Table, config: MinHashConfig) -> pa.Table:
    """Return edges from each ``component`` (``a``) to the smallest connected component (``b``).

    Pairs within the block are prefiltered by ``signature``, then verified on their full
    ``shingles``. Rows whose components are already merged are not compared. Self-edges are omitted.
    """
    component = block["component"].to_numpy().copy()
    signatures = (
        block["signature"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    shingle_sets = block["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    encoded = shingle_sets.flatten().dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    last_seen_row = np.full(len(encoded.dictionary), -1)
    for row in range(1, len(block)):
        candidates = np.flatnonzero(component[:row] != component[row])
        agreement = (signatures[candidates] == signatures[row]).sum(axis=1)
        candidates = candidates[agreement >= config.min_agreement]
        if not len(candidates):
            continue
        last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
        in_row = (
            last_seen_row[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        overlap = np.add.reduceat(
            in_row, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        to_merge = component[
            np.append(
                candidates[config.links(overlap, sizes[row], sizes[candidates])], row
            )
        ]
        component[np.isin(component, to_merge)] = to_merge.min()
    edges = pa.table({"a": block["component"], "b": component})
    return edges.filter(edges["a"].to_numpy() != component)
