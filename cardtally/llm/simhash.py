"""64-bit SimHash fingerprints and exact search within a Hamming radius.

The search follows Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012). If two
fingerprints differ in at most r bits, at least one of their m blocks differs in at most r // m bits. Probing each
block with up to that many bits flipped therefore produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cardtally.llm.arrays import (
    find_equal_pairs,
    sizes_to_offsets,
    concat_ranges,
    slices_by_weight,
)

NUM_BLOCKS = 8
SHINGLES_PER_BATCH = 1 << 15
COMPARISONS_PER_BATCH = 1 << 21

_POPCOUNT_TABLE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(
    axis=1
)


def compute_fingerprints(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the fingerprint of each non-empty window of integer-weighted shingles, as a row of eight bytes."""
    fingerprints = np.empty((len(starts), NUM_BLOCKS), np.uint8)
    for batch in slices_by_weight(sizes, SHINGLES_PER_BATCH):
        indices = concat_ranges(starts[batch], sizes[batch])
        bits = np.unpackbits(
            shingles[indices].view(np.uint8).reshape(-1, NUM_BLOCKS), axis=1
        ).view(np.int8)
        bit_sums = np.add.reduceat(
            (2 * bits - 1) * weights[indices, None], sizes_to_offsets(sizes[batch])[:-1]
        )
        fingerprints[batch] = np.packbits(bit_sums > 0, axis=1)
    return fingerprints


class HammingIndex:
    """A multi-index over fingerprints, keyed by group id, byte position and byte value."""

    def __init__(self, fingerprints: np.ndarray, group_ids: np.ndarray) -> None:
        keys = _block_keys(fingerprints, group_ids).ravel()
        order = np.argsort(keys)
        self._prints = fingerprints
        self._keys = keys[order]
        self._entries = order // NUM_BLOCKS
        self._largest_group = np.bincount(group_ids).max(initial=0)

    def within(
        self, fingerprints: np.ndarray, group_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (query index, entry index, Hamming distance) for same-group pairs at most ``radius`` apart."""
        flip_masks = np.flatnonzero(_POPCOUNT_TABLE <= radius // NUM_BLOCKS)
        batch_size = max(
            1,
            COMPARISONS_PER_BATCH
            // (NUM_BLOCKS * max(len(flip_masks), self._largest_group)),
        )
        for start in range(0, len(fingerprints), batch_size):
            batch = slice(start, start + batch_size)
            probes = (
                _block_keys(fingerprints[batch], group_ids[batch])[:, :, None]
                ^ flip_masks
            )
            probe_idx, key_idx = find_equal_pairs(probes.ravel(), self._keys)
            query_idx = start + probe_idx // probes[0].size
            entry_idx = self._entries[key_idx]
            distance = (
                _POPCOUNT_TABLE[fingerprints[query_idx] ^ self._prints[entry_idx]]
                .sum(axis=1)
                .astype(np.int64)
            )
            matches = np.column_stack([query_idx, entry_idx, distance])[
                distance <= radius
            ]
            yield from dict.fromkeys(map(tuple, matches.tolist()))


def _block_keys(fingerprints: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return (
        group_ids[:, None] * NUM_BLOCKS + np.arange(NUM_BLOCKS)
    ) * 256 + fingerprints
