"""Text style features for any language with whitespace-separated words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cardtally.llm import words
from cardtally.llm.arrays import distinct_per_segment, segment_sums, to_list_array

# ASCII character classes, each of which produces one ratio feature.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_feeds": "\n",
    "punctuation": ".,;:?'\"()-",
    "exclamations": "!",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (
    *CHARACTER_CLASSES,
    "words_without_letters",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    "brevity",
)
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 25


def extract_text_features(text: Column) -> Column:
    """Compute ``FEATURES`` over the full text as an array of ratios in [0, 1]. Null texts are treated as empty."""

    @arrow_udf("array<float>")
    def compute_features(texts: pa.Array) -> pa.Array:
        ratios = np.concatenate(
            [
                np.empty((0, len(FEATURES))),
                *map(_measure, words.iter_text_slices(texts)),
            ]
        )
        return to_list_array(
            ratios.astype(np.float32).ravel(), len(FEATURES) * np.arange(len(texts) + 1)
        )

    return compute_features(text)


def _measure(batch: pa.Array) -> np.ndarray:
    texts = words.concatenate(words.encode_utf8(batch))
    data = texts.data
    tokens = words.find_words(texts, ~words.is_space(data))
    lines = words.find_words(texts, data != ord("\n"))

    lowercased = data | 0x20
    letter_cumsum = np.zeros(len(data) + 1, np.int32)
    np.cumsum(
        (data >= 0x80) | ((lowercased >= ord("a")) & (lowercased <= ord("z"))),
        out=letter_cumsum[1:],
    )
    has_letters = letter_cumsum[tokens.ends] > letter_cumsum[tokens.starts]
    word_bytes = tokens.ends - tokens.starts
    repeats_previous = np.append(tokens.hashes == np.roll(tokens.hashes, 1), False)
    repeats_previous[tokens.offsets] = False

    word_counts = np.diff(tokens.offsets)
    word_masks = (
        ~has_letters,
        has_letters & (word_bytes <= SHORT_WORD_BYTES),
        word_bytes >= LONG_WORD_BYTES,
        repeats_previous[:-1],
    )
    return np.column_stack(
        [
            _character_ratios(texts),
            *(
                segment_sums(mask, tokens.offsets) / np.maximum(word_counts, 1)
                for mask in word_masks
            ),
            _duplicate_ratio(tokens.hashes, tokens.offsets),
            _duplicate_ratio(*words.hash_shingles(tokens, 3)),
            _duplicate_ratio(lines.hashes, lines.offsets),
            1 / np.sqrt(1 + word_counts),
        ]
    )


def _character_ratios(texts: words.Texts) -> np.ndarray:
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), 1):
        class_by_byte[list(characters.encode())] = class_id
    class_ids = np.frombuffer(
        bytearray(texts.data).translate(class_by_byte.tobytes()), np.uint8
    )
    class_ids[texts.offsets[1:] - 1] = 0
    indices = np.flatnonzero(class_ids)
    class_ids, offsets = class_ids[indices], np.searchsorted(indices, texts.offsets)
    counts = np.column_stack(
        [
            segment_sums(class_ids == i, offsets)
            for i in range(1, len(CHARACTER_CLASSES) + 1)
        ]
    )
    return counts / np.diff(texts.offsets)[:, None]


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    return (counts - np.diff(distinct_per_segment(hashes, offsets)[1])) / np.maximum(
        counts, 1
    )
