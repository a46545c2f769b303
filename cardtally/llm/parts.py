"""Collect an arbitrarily large query set in parts that are small enough to broadcast to every task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64


def collect_in_parts(
    df: DataFrame, row_bytes: Column, max_part_bytes: int
) -> Iterator[pa.Table]:
    """Collect ``df``, whose rows must be distinct, as one or more Arrow tables, one at a time.

    Rows are hash-partitioned. Each part is measured before it is collected, and split again unless it fits
    within ``max_part_bytes`` or has a single row.
    """
    row_hash = xxhash64(*df.columns)
    pending = [(0, 1)]
    while pending:
        remainder, modulus = pending.pop()
        part_df = df.filter(pmod(row_hash, lit(modulus)) == remainder)
        row_count, size_bytes = part_df.agg(count("*"), F.sum(row_bytes)).first()
        if row_count <= 1 or size_bytes <= max_part_bytes:
            yield part_df.toArrow()
        else:
            num_splits = min(row_count, size_bytes * 5 // (max_part_bytes * 4) + 1)
            pending += [
                (remainder + i * modulus, num_splits * modulus)
                for i in range(num_splits)
            ]
