"""Join fine-grained document units, such as words or shingles, with corpus-wide statistics.

Exploding a corpus into one row per word shuffles many times its size, and hot keys such as "the" cause
skew. Instead, documents are batched into compressed *packs* of bounded size, and a join has three steps:

1. Each pack counts its keys and requests every distinct key once, in one row per *bucket* of keys.
2. Each bucket responds to its requests. Even a hot key arrives at most once from each pack.
3. Each pack is cogrouped with its responses to compute the per-document results.

The numbers of packs and buckets scale with the corpus, so their sizes stay bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardtally.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    run_offsets,
    to_list_array,
)
from cardtally.llm.words import byte_lengths

PACK_BYTES = 16 << 20
MIN_PACK_BYTES = 1 << 16
# Per-row overhead added to the text size, so that a pack of empty texts is bounded too.
ROW_BYTES = 64
BUCKETS_PER_PACK = 2

Columns = Mapping[str, object]
KeyCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Buckets:
    """Partitions 64-bit keys into ``count`` buckets."""

    count: int

    def arrange(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort ``keys`` by bucket, and the sorted bucket ids."""
        bucket_ids = (keys % self.count).astype(np.min_scalar_type(self.count))
        order = np.argsort(bucket_ids, kind="stable")
        return order, bucket_ids[order]

    def answers_for(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the values in a pack's ``responses``, aligned with the ``keys`` it requested."""
        response_values, _ = from_list_array(responses.sort_by("bucket")["values"])
        values = np.empty_like(response_values)
        values[self.arrange(keys)[0]] = response_values
        return values


@dataclass(frozen=True)
class Packs:
    """Rows batched into packs. Callbacks passed to the methods receive the rows of one pack as an Arrow table."""

    frame: DataFrame
    buckets: Buckets

    @classmethod
    def of(
        cls, df: DataFrame, text_column: str = "text", pack_bytes: int = PACK_BYTES
    ) -> Packs:
        """Batch ``df`` by text size into packs of about ``pack_bytes``, or the data size per core if smaller."""
        total_bytes = (
            df.agg(
                F.sum(coalesce(octet_length(text_column), lit(0)) + ROW_BYTES)
            ).first()[0]
            or 0
        )
        bytes_per_core = (
            total_bytes // df.sparkSession.sparkContext.defaultParallelism + 1
        )
        target_bytes = min(pack_bytes, max(bytes_per_core, MIN_PACK_BYTES))

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pack_id, content in enumerate(
                _bundle_batches(batches, text_column, target_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                yield pa.record_batch({"pack": [pack_id], "content": [content]})

        # Sort so that a retried task builds the same packs regardless of input order.
        packed_df = df.sortWithinPartitions(*df.columns).mapInArrow(
            pack_partition, "pack long, content binary"
        )
        return cls(
            packed_df.repartition("pack"),
            Buckets(_next_prime(BUCKETS_PER_PACK * (total_bytes // target_bytes + 1))),
        )

    def map(self, func: Callable[[pa.Table], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each pack and tag the output rows with their source ``pack`` id."""
        to_table, full_schema = _build_output_converter(schema)

        def process_pack(pack: pa.Table) -> pa.Table:
            return to_table(pack, func(_deserialise_pack(pack)))

        return self.frame.groupBy("pack").applyInArrow(process_pack, full_schema)

    def map_with(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but ``func`` also receives the rows of ``side_df`` with the same ``pack`` id."""
        to_table, full_schema = _build_output_converter(schema)

        def process_pack(pack: pa.Table, side_rows: pa.Table) -> pa.Table:
            return to_table(pack, func(_deserialise_pack(pack), side_rows))

        return (
            self.frame.groupBy("pack")
            .cogroup(side_df.groupBy("pack"))
            .applyInArrow(process_pack, full_schema)
        )

    def ask(
        self, count_keys: Callable[[pa.Table], KeyCounts], short_keys: bool = False
    ) -> DataFrame:
        """Build lookup requests from the distinct keys and counts that ``count_keys`` returns for each pack.

        With ``short_keys``, only the upper 32 bits of each key are shuffled. Keys that collide within a bucket
        are then counted together, so totals are upper bounds.
        """
        buckets = self.buckets

        def build_requests(rows: pa.Table) -> Columns:
            keys, counts = count_keys(rows)
            order, bucket_ids = buckets.arrange(keys)
            offsets = run_offsets(bucket_ids)
            request_keys = (keys >> 32).astype(np.int32) if short_keys else keys
            return {
                "bucket": bucket_ids[offsets[:-1]],
                "keys": to_list_array(request_keys[order], offsets),
                "counts": to_list_array(counts.astype(np.int32)[order], offsets),
            }

        return self.map(
            build_requests,
            f"bucket long, keys array<{'int' if short_keys else 'long'}>, counts array<int>",
        )

    def answer_from(self, requests: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Resolve requests against ``lookup_df``, which must have a double ``value`` for every requested ``key``."""

        def lookup_bucket(
            bucket_requests: pa.Table, lookup_table: pa.Table
        ) -> pa.Table:
            keys, offsets = from_list_array(bucket_requests["keys"])
            lookup_table = lookup_table.sort_by("key")
            values = np.asarray(lookup_table["value"])[
                np.searchsorted(np.asarray(lookup_table["key"]), keys)
            ]
            return bucket_requests.select(["pack", "bucket"]).append_column(
                "values", to_list_array(values, offsets)
            )

        bucketed_df = lookup_df.select(
            pmod("key", lit(self.buckets.count)).alias("bucket"), "key", "value"
        )
        cogrouped = requests.groupBy("bucket").cogroup(bucketed_df.groupBy("bucket"))
        return cogrouped.applyInArrow(
            lookup_bucket, "pack long, bucket long, values array<double>"
        )


def lookup_global_counts(requests: DataFrame) -> DataFrame:
    """Return each requested key's total count across all packs.

    Each response also includes ``bucket_keys``, the number of keys in its bucket with a positive total, and
    ``bucket_total``, the sum of those totals.
    """

    def aggregate_bucket(bucket_requests: pa.Table) -> pa.Table:
        keys, offsets = from_list_array(bucket_requests["keys"])
        _, inverse = np.unique(keys, return_inverse=True)
        totals = np.bincount(
            inverse, from_list_array(bucket_requests["counts"])[0]
        ).astype(np.int64)
        summary = {
            "bucket_keys": np.count_nonzero(totals),
            "bucket_total": totals.sum(),
        }
        columns = {
            "pack": bucket_requests["pack"],
            "bucket": bucket_requests["bucket"],
            "values": to_list_array(totals[inverse], offsets),
        }
        return pa.table(
            columns
            | {
                name: np.full(len(bucket_requests), value, np.int64)
                for name, value in summary.items()
            }
        )

    schema = "pack long, bucket long, values array<long>, bucket_keys long, bucket_total long"
    return requests.groupBy("bucket").applyInArrow(aggregate_bucket, schema)


def _bundle_batches(
    batches: Iterable[pa.RecordBatch], text_column: str, target_bytes: int
) -> Iterator[bytes]:
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        byte_offsets = sizes_to_offsets(byte_lengths(batch[text_column]) + ROW_BYTES)
        start = 0
        while start < len(batch):
            end = min(
                len(batch),
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
            )
            pending.append(batch[start:end])
            remaining_bytes -= byte_offsets[end] - byte_offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield _compress(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield _compress(pending)


def _compress(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as stream:
        for batch in batches:
            stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialise_pack(pack: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(
        pack["content"][0].as_buffer(), options=options
    ).read_all()


def _build_output_converter(
    ddl: str,
) -> tuple[Callable[[pa.Table, Columns], pa.Table], str]:
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def to_table(pack: pa.Table, columns: Columns) -> pa.Table:
        table = pa.table(dict(columns), schema)
        # Workers are reused across tasks and would otherwise retain the memory of their largest pack.
        pa.default_memory_pool().release_unused()
        return table.append_column("pack", pa.repeat(pack["pack"][0], len(table)))

    return to_table, f"{ddl}, pack long"


def _next_prime(number: int) -> int:
    """Return the next prime above ``number``. A prime bucket count distributes keys well even if they are unhashed."""
    number += 1
    while any(number % divisor == 0 for divisor in range(2, int(number**0.5) + 1)):
        number += 1
    return number
