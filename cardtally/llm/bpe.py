"""Byte-level BPE encoding and decoding, with deduplication so that repeated passages are encoded only once.

Texts are split into content-defined chunks. A chunk shared by several document packs is assigned to one pack for
encoding, and its token ids are joined back to all of them; any other chunk is encoded once in its own pack. The
chunk boundaries are then re-encoded, so the result is identical to encoding each text in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    make_valid_utf8,
    min_by,
    xxhash64,
)

from cardtally.llm import words
from cardtally.llm.arrays import (
    from_list_array,
    slices_by_weight,
    sum_by_key,
    to_list_array,
)
from cardtally.llm.byte_bpe import Codec, Vocabulary
from cardtally.llm.chunks import ChunkedTexts
from cardtally.llm.packs import Columns, Packs
from cardtally.operators.joins import skew_join

CHUNK_BYTES = 256
# Token ids use more memory than the source text, so packs are smaller here than elsewhere.
PACK_BYTES = 4 << 20
IDS_PER_BATCH = 1 << 18


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id and token ``ids``, without added tokens, truncation or padding.

    Special token strings are encoded as special tokens. Null or empty text yields no ids, and invalid UTF-8 is
    replaced with U+FFFD. All rows are returned, including duplicates and null ids; other columns are ignored.
    ``round_trip`` adds a ``decoded`` column in the same pass, which avoids a second Python worker per task.
    """
    input_df = docs_df.select(
        col(id_column).cast("long"), make_valid_utf8(text_column)
    ).toDF("id", "text")
    packs = Packs.of(input_df, pack_bytes=PACK_BYTES)
    encoder = _PackEncoder(
        docs_df.sparkSession.sparkContext.broadcast(tuple(vocabulary)),
        chunk_bytes,
        round_trip,
    )

    # End with a shuffle so that both consumers of this DataFrame reuse the exchange instead of recomputing it.
    chunks_df = (
        packs.map(encoder.list_chunks, "chunk long")
        .filter("chunk IS NOT NULL")
        .repartition("chunk")
    )
    owner = min_by("pack", xxhash64("pack", "chunk"))
    assignments_df = (
        chunks_df.groupBy("chunk")
        .agg(owner.alias("pack"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_chunks_df = packs.map_with(
        assignments_df, encoder.encode_shared, "chunk long, ids array<int>"
    ).drop("pack")
    schema = (
        "id long, ids array<int>, decoded string"
        if round_trip
        else "id long, ids array<int>"
    )
    encoded_df = packs.map_with(
        skew_join(chunks_df, shared_chunks_df, "chunk"), encoder.encode, schema
    )
    return encoded_df.drop("pack").withColumnRenamed("id", id_column)


def decode_token_ids(
    spark: SparkSession, token_ids: Column, vocabulary: Vocabulary
) -> Column:
    """Decode an array column of token ids to text, including special tokens.

    A null array yields an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_vocabulary = spark.sparkContext.broadcast(tuple(vocabulary))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(*broadcast_vocabulary.value)
        for batch in batches:
            slices = slices_by_weight(np.diff(batch.offsets) + 1, IDS_PER_BATCH)
            yield pa.concat_arrays(
                [
                    pa.array(codec.decode(*from_list_array(batch[rows])), pa.string())
                    for rows in slices
                ]
            )

    return decode(token_ids)


@dataclass(frozen=True)
class _PackEncoder:
    """Encoder for one pack of documents. Chunks are identified across packs by a 64-bit hash."""

    vocabulary: Broadcast
    chunk_bytes: int
    round_trip: bool

    def list_chunks(self, pack: pa.Table) -> Columns:
        """Return the distinct chunk hashes in the pack."""
        return {
            "chunk": sum_by_key(
                np.concatenate(
                    [_hash_chunks(texts.chunks()) for texts in self._cut(pack)]
                )
            )[0]
        }

    def encode_shared(self, pack: pa.Table, assignments: pa.Table) -> Columns:
        """Encode the shared chunks assigned to this pack."""
        assigned = set(assignments["chunk"].to_pylist())
        chunks_by_hash = {}
        for texts in self._cut(pack):
            chunks = texts.chunks()
            chunks_by_hash |= {
                key: chunk
                for key, chunk in zip(
                    _hash_chunks(chunks).tolist(), chunks, strict=True
                )
                if key in assigned
            }
        return {
            "chunk": list(chunks_by_hash),
            "ids": Codec(*self.vocabulary.value).encode(chunks_by_hash.values()),
        }

    def encode(self, pack: pa.Table, shared_chunks: pa.Table) -> Columns:
        """Encode each document, reusing the token ids in ``shared_chunks`` and encoding other chunks locally."""
        codec = Codec(*self.vocabulary.value)
        token_ids, offsets = from_list_array(shared_chunks["ids"])
        # Key the cache by decoded text so that a hash collision cannot produce the wrong token ids.
        cache = dict(
            zip(
                map(str.encode, codec.decode(token_ids, offsets)),
                np.split(token_ids, offsets[1:-1]),
            )
        )
        encoded, decoded = [], []
        for texts in self._cut(pack):
            chunks = texts.chunks()
            uncached_chunks = [
                chunk for chunk in dict.fromkeys(chunks) if chunk not in cache
            ]
            cache.update(
                zip(uncached_chunks, codec.encode(uncached_chunks), strict=True)
            )
            ids_and_offsets = texts.join([cache[chunk] for chunk in chunks], codec)
            encoded.append(to_list_array(*ids_and_offsets))
            if self.round_trip:
                decoded.append(pa.array(codec.decode(*ids_and_offsets), pa.string()))
        columns = {"id": pack["id"], "ids": pa.chunked_array(encoded)}
        return (
            columns | {"decoded": pa.chunked_array(decoded)}
            if self.round_trip
            else columns
        )

    def _cut(self, pack: pa.Table) -> Iterator[ChunkedTexts]:
        return (
            ChunkedTexts(words.encode_utf8(texts), self.chunk_bytes)
            for texts in words.iter_text_slices(pack["text"])
        )


def _hash_chunks(chunks: list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
    ).view(np.int64)
