"""Content-defined chunking of texts, and re-encoding at the boundaries of separately encoded chunks."""

from __future__ import annotations

import numpy as np

from cardtally.llm import words
from cardtally.llm.arrays import mix64, sizes_to_offsets, concat_ranges, sum_by_key
from cardtally.llm.byte_bpe import Codec

HASH_WINDOW = 32

_GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint32)
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


class ChunkedTexts:
    """UTF-8 texts split into chunks with an average size of ``avg_chunk_bytes``.

    A chunk ends where the rolling Gear hash of the last ``HASH_WINDOW`` bytes falls below a threshold, unless that
    would split a character. Cut points depend only on nearby bytes, so repeated passages are chunked the same way.
    """

    def __init__(self, texts: list[bytes], avg_chunk_bytes: int) -> None:
        self._bytes = b"".join(texts)
        self._data = np.frombuffer(self._bytes, np.uint8)
        self._offsets = sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts))
        )
        hashes = _GEAR_TABLE.take(self._data)
        window_size = 1
        while window_size < HASH_WINDOW:
            hashes[window_size:] += hashes[:-window_size] << np.uint32(window_size)
            window_size *= 2
        cuts = np.flatnonzero(hashes[:-1] <= (2**32 - 1) // avg_chunk_bytes) + 1
        # Keep only the first of closely spaced cut points, such as those in a run of one repeated byte.
        cuts = cuts[np.diff(cuts, prepend=-avg_chunk_bytes) > avg_chunk_bytes // 16]
        self._cuts = sum_by_key(
            np.concatenate([self._offsets, cuts[self._data[cuts] & 0xC0 != 0x80]])
        )[0]

    def chunks(self) -> list[bytes]:
        """Return the chunks of all texts, in order."""
        return self._spans(self._cuts[:-1], self._cuts[1:])

    def join(
        self, encoded_chunks: list[np.ndarray], codec: Codec
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge encoded chunks into token ids and per-text offsets, identical to encoding each text in full.

        Tokens next to a cut point may be wrong, so the surrounding span is extended token by token to the nearest
        safe boundary on each side and re-encoded. Safe boundaries, where all encodings agree, are the start and end
        of a text and the starts of whitespace runs: no word crosses one or depends on the text beyond it.
        """
        ids = np.concatenate([np.empty(0, np.int32), *encoded_chunks])
        token_offsets = sizes_to_offsets(codec.token_bytes[ids])
        candidates = token_offsets[1:-1]
        candidates = candidates[words.is_space(self._data[candidates])]
        safe_offsets = sum_by_key(
            np.concatenate(
                [
                    self._offsets,
                    candidates[~_IS_WHITESPACE_END_BYTE[self._data[candidates - 1]]],
                ]
            )
        )[0]

        end_indices = np.searchsorted(safe_offsets, self._cuts)
        end_indices = sum_by_key(end_indices[safe_offsets[end_indices] != self._cuts])[
            0
        ]
        starts = safe_offsets[end_indices - 1]
        ends = safe_offsets[end_indices]
        reencoded = codec.encode(self._spans(starts, ends))

        token_starts = np.searchsorted(token_offsets, starts)
        token_ends = np.searchsorted(token_offsets, ends)
        sizes = np.fromiter(map(len, reencoded), np.int64, len(reencoded))
        insert_at = token_starts - sizes_to_offsets(token_ends - token_starts)[:-1]
        unchanged_ids = np.delete(
            ids, concat_ranges(token_starts, token_ends - token_starts)
        )
        ids = np.insert(
            unchanged_ids,
            np.repeat(insert_at, sizes),
            np.concatenate([np.empty(0, np.int32), *reencoded]),
        )
        shifts = sizes_to_offsets(sizes - (token_ends - token_starts))[
            np.searchsorted(ends, self._offsets, side="right")
        ]
        return ids, np.searchsorted(token_offsets, self._offsets) + shifts

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [
            self._bytes[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
