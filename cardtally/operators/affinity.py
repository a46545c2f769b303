"""Merchant affinity: pairs of merchants that share customers.

A pair can reach the minimum support only if both merchants do. This bounds the number of candidate merchants
by the average number of merchants per customer divided by ``min_share``, regardless of the customer count.
Co-occurrences are then counted by multiplying the merchant-by-customer matrix by its transpose, one batch
of customers at a time, so the pairs in a customer's basket are never enumerated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from cardtally.operators.joins import skew_join
from cardtally.operators.shaping import drop_nulls
from cardtally.scratch import materialize

# Number of merchants per tile of the matrix product, which bounds memory use per task.
TILE_WIDTH = 1024


def count_shared_customers(
    baskets: DataFrame, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Compute ``shared_cnt`` for each merchant pair, given one array of distinct ``merchants`` per customer."""

    # Nested so that it is serialized with the task and executors do not need this package installed.
    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            basket_items = batch["merchants"].flatten()
            merchants = basket_items.unique().sort()
            row_idx = pc.list_parent_indices(batch["merchants"]).to_numpy()
            col_idx = pc.index_in(basket_items, merchants).to_numpy()

            def build_tile(start: int) -> np.ndarray:
                in_tile = (col_idx >= start) & (col_idx < start + tile_width)
                matrix = np.zeros(
                    (batch.num_rows, min(tile_width, len(merchants) - start)),
                    np.float32,
                )
                matrix[row_idx[in_tile], col_idx[in_tile] - start] = 1
                return matrix

            for start_a in range(0, len(merchants), tile_width):
                left_tile = build_tile(start_a).T
                for start_b in range(start_a, len(merchants), tile_width):
                    counts = np.triu(
                        left_tile @ build_tile(start_b), 1 + start_a - start_b
                    )
                    a, b = counts.nonzero()
                    columns = [
                        merchants.take(a + start_a),
                        merchants.take(b + start_b),
                        counts[a, b].astype(np.int64),
                    ]
                    yield pa.record_batch(
                        columns, ["merchant_a", "merchant_b", "shared_cnt"]
                    )

    partial_counts = baskets.select("merchants").mapInArrow(
        count_cooccurrences, "merchant_a string, merchant_b string, shared_cnt long"
    )
    return partial_counts.groupBy("merchant_a", "merchant_b").agg(
        F.sum("shared_cnt").alias("shared_cnt")
    )


def merchant_affinity(
    txns: DataFrame, min_customers: int = 3, min_share: float = 0.01
) -> DataFrame:
    """Return merchant pairs that share at least ``min_customers`` and ``min_share`` of all customers, with their lift."""
    customer_merchants = materialize(
        drop_nulls(txns, "cust_key").select("cust_key", "merchant").distinct()
    )
    customer_cnt = customer_merchants.select("cust_key").distinct().count()
    min_support = max(min_customers, math.ceil(Fraction(str(min_share)) * customer_cnt))

    frequent_merchants = (
        customer_merchants.groupBy("merchant")
        .count()
        .filter(col("count") >= min_support)
    )
    basket_items = skew_join(customer_merchants, frequent_merchants, "merchant")
    baskets = basket_items.groupBy("cust_key").agg(
        collect_list("merchant").alias("merchants")
    )
    lift = (
        col("shared_cnt").cast("double")
        * customer_cnt
        / (col("a_cnt").cast("double") * col("b_cnt"))
    )
    return (
        count_shared_customers(baskets)
        .filter(col("shared_cnt") >= min_support)
        .join(frequent_merchants.toDF("merchant_a", "a_cnt"), "merchant_a")
        .join(frequent_merchants.toDF("merchant_b", "b_cnt"), "merchant_b")
        .select(
            "merchant_a",
            "merchant_b",
            "shared_cnt",
            "a_cnt",
            "b_cnt",
            lift.alias("lift"),
        )
    )
