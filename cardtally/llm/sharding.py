"""Partition a corpus into contiguous shards, minimising the size of the largest shard.

Identical texts form a group that is never split, and groups are ordered by their minimum id. Concatenating the
groups gives each one a byte range, and a shard is a contiguous run of groups. A shard capacity is feasible if
greedily filling the shards in order fits every group. Binary search finds the minimum feasible capacity.

The groups are kept in a sorted table. Filling a shard is a join that looks up the group containing its byte limit
and reads only the nearby row groups. This join costs little more for a thousand capacities than for one, so each
pass evaluates ten levels of the binary search at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    split,
    struct,
    unhex,
    when,
)

from cardtally.operators.joins import skew_join
from cardtally.operators.ordering import GroupOrder
from cardtally.scratch import materialize

CAPACITIES_PER_PASS = 1024
OFFSET_BUCKETS = 4096


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a manifest with each row's id, ``size``, ``text_crc32``, ``shard`` and ``slot`` within the shard.

    Shards and slots are zero-based. A row's size is its text's UTF-8 byte length plus one for a separator; null
    texts are treated as empty. Slots are ordered by group, then by id. A shard is empty only if there are fewer
    groups than shards. Duplicate rows each get a slot, null ids sort first, and other columns are ignored.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    rows = materialize(_compute_byte_offsets(docs, id_column, text_column))
    starts = _ByteRangeIndex(rows).shard_starts(num_shards)
    first_positions = dict(
        rows.filter(col("start").isin(starts)).select("start", "place").collect()
    )
    shard = _bisect(col("start"), starts, 0)
    slot = (
        col("place")
        - _long_array_literal([first_positions.get(start, 0) for start in starts])[
            shard
        ]
    )
    return rows.select(
        col("id").alias(id_column),
        "size",
        "text_crc32",
        shard.alias("shard"),
        slot.alias("slot"),
    )


def write_shards(
    docs: DataFrame,
    manifest: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write ids, slots and texts to a new ``shard=N`` partition per shard. File names sort in slot order."""
    text = coalesce(text_column, lit(""))
    texts = docs.select(
        struct(id_column, crc32(text).alias("text_crc32")).alias("key"),
        text.alias(text_column),
    )
    assignments = manifest.select(
        struct(id_column, "text_crc32").alias("key"), id_column, "shard", "slot"
    )
    joined = skew_join(assignments, texts.dropDuplicates(["key"]), "key").drop("key")
    sorted_docs = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _compute_byte_offsets(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Compute each row's global position (``place``) and byte offset (``start``) without shuffling the text."""
    text = coalesce(text_column, lit(""))
    rows = docs.select(
        col(id_column).alias("id"),
        unhex(sha2(text, 256)).alias("digest"),
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        monotonically_increasing_id().alias("row"),
    )
    rows = materialize(rows)
    grouped = skew_join(
        rows, rows.groupBy("digest").agg(F.min("id").alias("first_id")), "digest"
    )
    order = GroupOrder([], ["first_id", "digest", "id", "row"])
    with_offsets = order.running_sums(order.cut(grouped), end=col("size"), place=lit(1))
    return with_offsets.selectExpr(
        "id", "digest", "size", "text_crc32", "place", "end - size AS start"
    )


class _ByteRangeIndex:
    """An index of the groups' byte ranges, binned into ``OFFSET_BUCKETS`` equal-width buckets for range joins."""

    def __init__(self, rows: DataFrame) -> None:
        groups = rows.groupBy("digest").agg(
            F.min("start").alias("start"), F.max(expr("start + size")).alias("end")
        )
        self._groups = materialize(groups.select("start", "end").orderBy("start"))
        self._length, self._largest = self._groups.selectExpr(
            "nvl(max(end), 0)", "nvl(max(end - start), 0)"
        ).first()
        self._width = self._length // OFFSET_BUCKETS + 1

    def shard_starts(self, num_shards: int) -> list[int]:
        """Return the start offset of each non-empty shard."""
        greedy_starts = self._starts_under_least_capacity(num_shards)
        last_groups = self._groups.orderBy(desc("start")).limit(num_shards).collect()
        # Move a shard's start earlier where needed to leave at least one group for each later shard.
        return [
            min(start, group.start)
            for start, group in zip(greedy_starts, reversed(last_groups))
        ] or [0]

    def _starts_under_least_capacity(self, num_shards: int) -> Sequence[int]:
        avg_size = -(-self._length // num_shards)
        infeasible = max(avg_size, self._largest) - 1
        feasible = avg_size + self._largest
        while True:
            step = -(-(feasible - infeasible) // CAPACITIES_PER_PASS)
            capacities = [*range(infeasible + step, feasible, step), feasible]
            for capacity, *starts in zip(
                capacities, *self._fill(capacities, num_shards), strict=True
            ):
                if starts[-1] + capacity >= self._length:
                    feasible = capacity
                    break
                infeasible = capacity
            if feasible == infeasible + 1:
                return starts

    def _fill(self, capacities: Sequence[int], num_shards: int) -> Iterator[list[int]]:
        """Fill the shards greedily, yielding each shard's start offsets for all candidate ``capacities``."""
        starts = [0] * len(capacities)
        yield starts
        for _ in range(num_shards - 1):
            limits = [
                start + capacity
                for start, capacity in zip(starts, capacities, strict=True)
            ]
            group_starts = self._starts_across(
                [limit for limit in limits if limit < self._length]
            )
            starts = [group_starts.get(limit, self._length) for limit in limits]
            yield starts

    def _starts_across(self, limits: Sequence[int]) -> dict[int, int]:
        """Map each byte offset in ``limits`` to the start offset of the group that contains it."""
        if not limits:
            return {}
        groups = self._groups.filter(
            (col("start") <= max(limits)) & (col("end") > min(limits))
        )
        bucket = expr(
            f"explode(sequence(start DIV {self._width}, (end - 1) DIV {self._width}))"
        )
        probes = groups.sparkSession.range(1, numPartitions=1).select(
            explode(_long_array_literal(limits)).alias("limit")
        )
        probes = broadcast(
            probes.withColumn("stretch", expr(f"limit DIV {self._width}"))
        )
        matches = (
            groups.withColumn("stretch", bucket)
            .join(probes, "stretch")
            .filter("start <= limit AND limit < end")
        )
        return dict(matches.select("limit", "start").collect())


def _long_array_literal(values: Sequence[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _bisect(offset: Column, starts: Sequence[int], base_index: int) -> Column:
    """Build a binary search expression for ``base_index`` plus the index of the last start at or before ``offset``."""
    mid = len(starts) // 2
    if not mid:
        return lit(base_index)
    left = _bisect(offset, starts[:mid], base_index)
    right = _bisect(offset, starts[mid:], base_index + mid)
    return when(offset < starts[mid], left).otherwise(right)
