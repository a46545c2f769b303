"""Tokenize batches of texts into words and word shingles, represented as 64-bit hashes.

Hashes are used in place of the strings. Two different strings collide with a probability of 1 in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardtally.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    slices_by_weight,
)

# Texts are processed in slices of about this size to keep temporary arrays small.
SLICE_BYTES = 1 << 19


class Texts(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of texts, each terminated by a line feed."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """A tokenized batch of texts: each word's hash and byte range, and the ``offsets`` of each text's words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return np.asarray(pc.binary_length(texts).fill_null(0), np.int64)


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[pa.Array | pa.ChunkedArray]:
    """Iterate over consecutive slices of about ``SLICE_BYTES`` without splitting any text."""
    return (
        texts[rows] for rows in slices_by_weight(byte_lengths(texts) + 1, SLICE_BYTES)
    )


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Encode each text as UTF-8, treating null as an empty string."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def concatenate(texts: list[bytes]) -> Texts:
    """Concatenate texts into one buffer, terminating each with a line feed."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return Texts(
        np.frombuffer(b"\n".join([*texts, b""]), np.uint8), sizes_to_offsets(sizes + 1)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 starting at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in eight-byte chunks. Spans must be non-empty."""
    sizes = ends - starts
    chunk_counts = (sizes + 7) >> 3
    offsets = sizes_to_offsets(chunk_counts)
    chunk_idx = concat_ranges(0, chunk_counts)
    chunks = sliding_uint64_view(data)[np.repeat(starts, chunk_counts) + 8 * chunk_idx]
    chunks[offsets[1:] - 1] <<= (8 * (-sizes & 7)).astype(np.uint64)
    return mix64(
        segment_sums(
            mix64(chunks + GOLDEN_RATIO_64 * (chunk_idx + 1).view(np.uint64)), offsets
        )
        + sizes.view(np.uint64)
    )


def find_words(texts: Texts, word_mask: np.ndarray) -> Words:
    """Extract each contiguous run of bytes in ``word_mask`` as a word. The mask must exclude line feeds."""
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return Words(
        hash_spans(texts.data, starts, ends),
        starts,
        ends,
        np.searchsorted(starts, texts.offsets),
    )


def lower_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    lowered = concatenate([text.lower() for text in encode_utf8(texts)])
    return find_words(lowered, ~is_space(lowered.data))


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` words, in order, and the offsets of each text's shingles.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    padded_offsets = sizes_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[
        np.arange(len(words.hashes))
        + width * offsets_to_segment_ids(words.offsets).astype(np.int64)
    ] = words.hashes
    combined = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(width):
        combined *= GOLDEN_RATIO_64
        combined += padded[position : position + len(combined)]
    return mix64(combined[concat_ranges(padded_offsets[:-1], shingle_counts)]).view(
        np.int64
    ), sizes_to_offsets(shingle_counts)
