"""Tests for ordering within groups that span multiple partitions, checked against standard window functions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, spark_partition_id, when

from cardtally.operators.ordering import GroupOrder, number_rows
from tests.support import collect_multiset


@pytest.fixture(scope="module")
def rows(cluster_like):
    key_expr = "CASE WHEN id % 10 < 6 THEN 'hot' WHEN id % 10 < 9 THEN NULL ELSE string(id % 70) END AS key"
    return cluster_like.range(0, 2000, 1, 4).selectExpr(
        key_expr, "hash(id) AS place", "id % 97 - 40 AS value"
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    "kept", ["true", "key IS DISTINCT FROM 'hot' OR abs(place) > 2000000000"]
)
def test_group_order_matches_window_functions_even_with_empty_blocks(rows, keys, kept):
    order = GroupOrder(keys, ["place"])
    value = col("value")
    sparse_value = when(value % 50 == 0, value)
    blocks = order.cut(rows).filter(kept)
    window_spec = Window.partitionBy(*keys).orderBy("place")
    cases = [
        (order.running_sums(blocks, result=value), F.sum(value)),
        (order.running_least(blocks, result=sparse_value), F.min(sparse_value)),
        (order.previous(blocks, value, "result"), lag(value)),
        (order.following(blocks, value, "result"), lead(value)),
    ]
    for actual, window_fn in cases:
        assert collect_multiset(actual, "place", "result") == collect_multiset(
            rows.filter(kept).select("place", window_fn.over(window_spec))
        )


def test_hot_key_is_split_across_partitions(rows):
    partition_sizes = (
        GroupOrder(["key"], ["place"]).cut(rows).groupBy(spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 2000 / 3


def test_duplicate_rows_get_consecutive_row_numbers_across_partitions(rows):
    numbered_df = number_rows(rows.select("key"), [desc("key")], "row_no").withColumn(
        "task", spark_partition_id()
    )
    numbered_rows = numbered_df.collect()
    assert [row.row_no for row in numbered_rows] == list(range(1, 2001))
    assert [row.key for row in numbered_rows] == [
        row.key for row in rows.orderBy(desc("key")).collect()
    ]
    assert len({row.task for row in numbered_rows if row.key == "hot"}) > 1
