"""Detect benchmark contamination in training documents.

Each document is scanned with sliding windows that have the same word count as a benchmark item; a shorter document
is a single window. A window's SimHash fingerprint is looked up among the items of the same size, and every item
within the Hamming radius is verified with the exact weighted Jaccard similarity of their shingles. Shingles are
IDF-weighted over the whole benchmark, so boilerplate shared by many items contributes little.

Each window is trimmed to the passage most similar to the item, so surrounding text does not affect the score.

A passage can only reach similarity t if it contains a fraction t of the item's weight. Prefix sums select the windows
whose overlap with items of the same size meets this bound for the lowest-weight item, and only those candidates are
fingerprinted. Identical windows within a document are deduplicated, keeping the first, so repetitive text adds no
extra cost.

Fingerprints of similar texts can fall outside any radius. To avoid false negatives, candidates are also compared with
every item they share a *key* shingle with, unless they cannot beat the best match so far. An item's keys are its rarest
shingles, enough that the rest make up less than a fraction t of its weight, so every match must contain one.

The corpus is never shuffled. The benchmark is broadcast in size-bounded parts, with one corpus scan per part.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    inline,
    octet_length,
    shiftright,
)

from cardtally.llm import words
from cardtally.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct_per_segment,
    find_equal_pairs,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sum_by_key,
    to_list_array,
)
from cardtally.llm.parts import collect_in_parts
from cardtally.llm.simhash import HammingIndex, compute_fingerprints
from cardtally.operators.shaping import union_all
from cardtally.scratch import materialize

# A shingle's *slot* is the top SLOT_BITS bits of its hash. Weights are stored per slot to bound the table size.
SLOT_BITS = 24
# Weights are integer multiples of this unit, so sums are exact and identical windows get identical fingerprints.
WEIGHT_UNIT = 1 / 64

# UTF-8 byte sequences for Latin-1 symbols, general punctuation, and CJK spaces, commas and full stops.
_WIDE_PUNCTUATION = re.compile(
    rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\x82]"
)
_WORD_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "distance": pa.int32(),
        "similarity": pa.float64(),
    }
)
_MATCHES_SCHEMA = "array<struct<item_id: long, first_word: long, n_words: long, distance: int, similarity: double>>"


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. A passage matches if it is no longer than the item and its similarity is at least ``threshold``.

    Words are case-insensitive runs of letters and digits. Shingles have ``width`` words; a shorter item is a
    single shingle and must match exactly. Windows within ``radius`` bits of an item are compared first, and the
    benchmark is broadcast in parts of ``part_bytes``. These last two settings do not affect the results.
    """

    threshold: float = 0.8
    width: int = 5
    radius: int = 15
    part_bytes: int = 8 << 20


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    Each row has the document id, the ``item_id``, and the zero-based ``first_word``, ``n_words``, Hamming ``distance``
    and ``similarity`` of the most similar passage (the earliest on a tie). Texts are never truncated, and a text
    shorter than the item is compared as is. Null texts and texts without words match nothing. Ids may be null.
    Duplicate documents are each reported, while duplicate items are deduplicated. Other columns are ignored.
    """
    match_columns = _find_matches_by_part(col(text_column), benchmark, config)
    return union_all(
        materialize(docs.select(id_column, inline(matches)))
        for matches in match_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows in which ``find_benchmark_leaks`` finds a match, preserving all columns."""
    for part_idx, matches in enumerate(
        _find_matches_by_part(col(text_column), benchmark, config)
    ):
        docs = materialize(docs) if part_idx else docs
        docs = docs.filter(F.size(matches) == 0)
    return docs


def _find_matches_by_part(
    text: Column, benchmark: DataFrame, config: MatchConfig
) -> Iterator[Column]:
    """Yield one array column per benchmark part, holding the matches found in ``text``."""
    items = (
        benchmark.selectExpr("CAST(item_id AS long)", "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    sc = benchmark.sparkSession.sparkContext
    counts = sc.broadcast((items.count(), _count_shared_shingles(items, config.width)))
    for part in collect_in_parts(items, octet_length("text") + 8, config.part_bytes):
        yield _find_matches(text, sc.broadcast(part), counts, config)


def _count_shared_shingles(items: DataFrame, width: int) -> pa.Table:
    """Return each ``slot`` with a shared shingle and the item count (``holders``) of its most frequent shingle."""

    @arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        return to_list_array(
            *distinct_per_segment(*words.hash_shingles(_tokenize(texts), width))
        )

    shared = (
        items.select(explode(extract_shingles("text")).alias("hash"))
        .groupBy("hash")
        .count()
        .filter("count > 1")
    )
    by_slot = shared.groupBy(
        shiftright("hash", 64 - SLOT_BITS).cast("int").alias("slot")
    )
    return by_slot.agg(F.max("count").alias("holders")).toArrow().sort_by("slot")


def _find_matches(
    text: Column, items: Broadcast, counts: Broadcast, config: MatchConfig
) -> Column:
    @arrow_udf(_MATCHES_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = _build_indexes_by_width(
            items.value, _ShingleWeights(*counts.value), config
        )
        for batch in batches:
            batch_matches = []
            for texts in words.iter_text_slices(batch):
                doc_words = _tokenize(texts)
                matches_by_doc = [[] for _ in range(len(texts))]
                for index in indexes:
                    for doc_idx, match in index.search(doc_words):
                        matches_by_doc[doc_idx].append(match)
                batch_matches += matches_by_doc
            yield pa.array(batch_matches, pa.list_(_MATCH_ARROW_TYPE))

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter inferred from this column.
    return search.asNondeterministic()(text)


def _tokenize(batch: pa.Array | pa.ChunkedArray) -> words.Words:
    texts = words.concatenate(
        [
            text.decode(errors="replace").casefold().encode()
            for text in words.encode_utf8(batch)
        ]
    )
    normalized = _WIDE_PUNCTUATION.sub(
        lambda match: b" " * len(match[0]), texts.data.tobytes()
    )
    return words.find_words(
        texts, np.frombuffer(normalized.translate(_WORD_BYTES), bool)
    )


def _shingles_to_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - SLOT_BITS)).astype(np.int32)


def _build_indexes_by_width(
    items: pa.Table, weights: _ShingleWeights, config: MatchConfig
) -> list[_ItemIndex]:
    widths = np.minimum(np.diff(_tokenize(items["text"]).offsets), config.width)
    distinct_widths = np.unique(widths[widths > 0]).tolist()
    return [
        _ItemIndex(items.filter(widths == width), width, weights, config)
        for width in distinct_widths
    ]


class _ShingleWeights:
    """IDF weights for a benchmark of ``n_items`` items. Shingles in at most one item get the ``rare`` weight."""

    def __init__(self, n_items: int, slot_counts: pa.Table) -> None:
        self.repeated_slots = np.asarray(slot_counts["slot"])
        item_counts = np.append(np.asarray(slot_counts["holders"]), 1)
        self._weights = np.rint(np.log1p(n_items / item_counts) / WEIGHT_UNIT).astype(
            np.int32
        )
        self.rare = self._weights[-1]

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the weight of each shingle."""
        weights = np.full(len(shingles), self.rare)
        shingle_indices, slot_indices = find_equal_pairs(
            _shingles_to_slots(shingles), self.repeated_slots
        )
        weights[shingle_indices] = self._weights[slot_indices]
        return weights


class _ItemIndex:
    """Search index of benchmark items with ``width``-word shingles. Item and window sizes are shingle counts."""

    def __init__(
        self,
        items: pa.Table,
        width: int,
        shingle_weights: _ShingleWeights,
        config: MatchConfig,
    ) -> None:
        self._ids = items["item_id"].to_pylist()
        self._width = width
        self._matching = config
        self._shingles, self._offsets = words.hash_shingles(
            _tokenize(items["text"]), width
        )
        self._weighing, self._weights = shingle_weights, shingle_weights.of(
            self._shingles
        )
        self._filter = np.zeros(1 << SLOT_BITS, bool)
        self._filter[_shingles_to_slots(self._shingles)] = self._filter[
            shingle_weights.repeated_slots
        ] = True

        sizes = np.diff(self._offsets)
        self._prints = compute_fingerprints(
            self._shingles, self._weights, self._offsets[:-1], sizes
        )
        self._by_print = HammingIndex(self._prints, sizes)
        unique_shingles, inverse, counts = np.unique(
            self._shingles, return_inverse=True, return_counts=True
        )
        packed_keys = sum_by_key(inverse << 32 | np.repeat(sizes, sizes))[0]
        self._sized_shingles = unique_shingles[packed_keys >> 32]
        self._shingle_sizes = packed_keys & 0xFFFFFFFF
        self._totals = np.diff(sizes_to_offsets(self._weights)[self._offsets])
        self._lightest = np.full(sizes.max() + 1, self._totals.max())
        np.minimum.at(self._lightest, sizes, self._totals)
        self._keys, self._key_items = self._key_shingles(counts[inverse], sizes)

    def search(self, doc_words: words.Words) -> Iterator[tuple[int, tuple]]:
        """Yield (document index, best match) for each item found in each document."""
        shingles, offsets = words.hash_shingles(doc_words, self._width)
        filter_hits = np.flatnonzero(self._filter[_shingles_to_slots(shingles)])
        weights = np.full(len(shingles), self._weighing.rare)
        weights[filter_hits] = self._weighing.of(shingles[filter_hits])
        candidate_windows = self._promising_windows(
            shingles, weights, offsets, filter_hits
        )
        doc_indices, starts, ends, sizes, overlaps = _deduplicate_windows(
            candidate_windows, shingles
        )

        @functools.cache
        def get_bag(item: int) -> Counter:
            return _build_weighted_bag(
                self._shingles, self._weights, slice(*self._offsets[item : item + 2])
            )

        best_matches = {}
        simhashes = compute_fingerprints(shingles, weights, starts, ends - starts)
        nearby = (
            (window, item)
            for window, item, _ in self._by_print.within(
                simhashes, sizes, self._matching.radius
            )
        )
        for window, item in chain(
            nearby, self._sharing_a_key(shingles, starts, ends, sizes)
        ):
            pair = (int(doc_indices[window]), item)
            start = int(starts[window])
            end = int(ends[window])
            cutoff = (
                best_matches[pair][:2]
                if pair in best_matches
                else (self._matching.threshold, -np.inf)
            )
            # If the item lacks the first shingle, dropping it improves the score, and a later window covers that case.
            if (
                min(overlaps[window] / self._totals[item], 1),
                -start,
            ) > cutoff and shingles[start] in get_bag(item):
                similarity, size = _find_best_prefix(
                    shingles[start:end], weights[start:end], get_bag(item)
                )
                if (similarity, -start) > cutoff:
                    best_matches[pair] = similarity, -start, slice(start, start + size)

        for (doc_idx, item), (similarity, _, span) in best_matches.items():
            first_word = span.start - int(offsets[doc_idx])
            size = span.stop - span.start
            span_simhash = compute_fingerprints(
                shingles, weights, np.array([span.start]), np.array([size])
            )
            distance = int(np.unpackbits(span_simhash ^ self._prints[item]).sum())
            yield doc_idx, (
                self._ids[item],
                first_word,
                size + self._width - 1,
                distance,
                similarity,
            )

    def _key_shingles(
        self, counts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted lookup keys (key shingle XOR item size) and the item index of each."""
        item_indices = offsets_to_segment_ids(self._offsets)
        rarest_first = np.lexsort((counts, item_indices))
        cum_weights = sizes_to_offsets(self._weights[rarest_first])
        suffix_weights = cum_weights[self._offsets[item_indices + 1]] - cum_weights[:-1]
        key_positions = rarest_first[
            suffix_weights / self._totals[item_indices] >= self._matching.threshold
        ]
        keys = self._shingles[key_positions] ^ sizes[item_indices[key_positions]]
        order = np.argsort(keys)
        return keys[order], item_indices[key_positions][order]

    def _sharing_a_key(
        self,
        shingles: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield (window index, item index) wherever a window contains a key shingle of an item of the same size."""
        for window, (start, end, size) in enumerate(
            zip(starts, ends, sizes, strict=True)
        ):
            _, key_indices = find_equal_pairs(
                np.unique(shingles[start:end]) ^ size, self._keys
            )
            yield from (
                (window, item) for item in set(self._key_items[key_indices].tolist())
            )

    def _promising_windows(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        filter_hits: np.ndarray,
    ) -> np.ndarray:
        """Return the document index, start, end, item size and overlap of each window that could reach the threshold.

        The overlap is the total weight of the window's shingles that occur in any item of that size.
        """
        hit_indices, entry_indices = find_equal_pairs(
            shingles[filter_hits], self._sized_shingles
        )
        hit_positions = filter_hits[hit_indices]
        hit_sizes = self._shingle_sizes[entry_indices]
        windows = [np.empty((5, 0), np.int64)]
        for size in np.unique(hit_sizes):
            starts = hit_positions[hit_sizes == size]
            doc_indices = np.searchsorted(offsets, starts, side="right") - 1
            ends = np.minimum(starts + size, offsets[doc_indices + 1])
            cum_weights = sizes_to_offsets(weights[starts])
            overlaps = cum_weights[np.searchsorted(starts, ends)] - cum_weights[:-1]
            is_candidate = overlaps / self._lightest[size] >= self._matching.threshold
            windows.append(
                np.stack(
                    [doc_indices, starts, ends, np.full(len(starts), size), overlaps]
                )[:, is_candidate]
            )
        return np.concatenate(windows, axis=1)


def _deduplicate_windows(windows: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Deduplicate each document's windows by a rolling hash of their shingle sequence, keeping the first."""
    doc_indices, starts, ends, sizes, _ = windows
    powers = np.cumprod(np.full(len(shingles), GOLDEN_RATIO_64)).view(np.int64)
    prefix_hashes = sizes_to_offsets(shingles * powers)
    keys = np.column_stack(
        [
            doc_indices,
            sizes,
            (prefix_hashes[ends] - prefix_hashes[starts]) * powers[::-1][starts],
        ]
    )
    return windows[:, np.sort(np.unique(keys, axis=0, return_index=True)[1])]


def _build_weighted_bag(
    shingles: np.ndarray, weights: np.ndarray, window: slice
) -> Counter:
    bag = Counter()
    for shingle, weight in zip(
        shingles[window].tolist(), weights[window].tolist(), strict=True
    ):
        bag[shingle] = bag.get(shingle, 0) + weight
    return bag


def _find_best_prefix(
    shingles: np.ndarray, weights: np.ndarray, item_bag: Counter
) -> tuple[float, int]:
    """Return the weighted Jaccard similarity and size of the window prefix most similar to ``item_bag``."""
    unmatched = dict(item_bag)
    intersection = 0
    union = item_bag.total()
    best = (0.0, 0)
    for size, (shingle, weight) in enumerate(
        zip(shingles.tolist(), weights.tolist(), strict=True), 1
    ):
        if unmatched.get(shingle):
            unmatched[shingle] -= weight
            intersection += weight
            if intersection / union > best[0]:
                best = intersection / union, size
        else:
            union += weight
    return best
