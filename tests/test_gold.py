"""Tests for gold table merges, change feed processing and exports."""

from __future__ import annotations

import csv
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from cardtally import schemas
from cardtally.operators import feed, gold, joins, merge
from cardtally.plans import gold as jobs
from cardtally.plans import gold_sql
from cardtally.plans.layers import Layers
from cardtally.sources.tables import Warehouse
from cardtally.streaming.live_gold import LiveGold
from tests.support import assert_matches_sql, assert_rows_equal, collect_multiset, frame

ROW_SCHEMA = "id int, made string, posted string"


def test_merge_inserts_updates_deletes_and_never_matches_null_keys(spark):
    target = frame(
        spark,
        ROW_SCHEMA,
        [(1, "a", "b"), (3, "c", "d"), (4, None, None), (None, "e", "f")],
    )
    source = frame(
        spark,
        ROW_SCHEMA,
        [(1, "a", None), (2, None, None), (4, None, None), (None, "e", "f")],
    )
    expected = [
        (1, "a", None, "update"),
        (2, None, None, "insert"),
        (3, "c", "d", "delete"),
        (4, None, None, "same"),
        (None, "e", "f", "delete"),
        (None, "e", "f", "insert"),
    ]
    assert_rows_equal(merge.merge_sync(target, source, ["id"]), expected)


def test_update_expressions_apply_to_matched_rows_only(spark):
    target = frame(spark, ROW_SCHEMA, [(1, "a", "b")])
    source = frame(spark, ROW_SCHEMA, [(1, "c", "d"), (2, "e", "f")])
    merged_df = merge.merge_sync(
        target,
        source,
        ["id"],
        update={"made": col("old.made"), "posted": col("new.made")},
    )
    assert_rows_equal(
        merge.apply_merge_actions(merged_df), [(1, "a", "c"), (2, "e", "f")]
    )


def test_deduplicate_by_id_matches_distinct_silver(cluster_like, awkward_dir):
    layers = Layers(cluster_like, awkward_dir)
    assert collect_multiset(
        gold.deduplicate_by_id(layers.silver())
    ) == collect_multiset(layers.distinct_silver())


def test_saturated_bloom_filter_does_not_change_results(
    cluster_like, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BLOOM_WORDS", 1)
    assert_matches_sql(
        Layers(cluster_like, awkward_dir).gold(),
        awkward_dir,
        gold_sql.GOLD_TRANSACTIONS,
    )


@pytest.mark.parametrize("keys", [[], ["a"], ["a", "a", "", None, "unknown"]])
def test_bloom_filter_preserves_null_keys_and_duplicate_counts(cluster_like, keys):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, ""), (4, None), (4, None)]
    keys_df = frame(cluster_like, "key string", zip(keys))
    filtered_df = joins.apply_bloom_filter(
        frame(cluster_like, "value int, key string", rows), keys_df, "key"
    )
    assert_rows_equal(
        filtered_df, [(value, key) for value, key in rows if key is None or key in keys]
    )


@pytest.mark.parametrize("target_rows", [[], [(1, "a", "b")]])
def test_merge_rejects_duplicate_source_keys(spark, target_rows):
    source = frame(spark, ROW_SCHEMA, [(1, "c", "d"), (1, "e", "f")])
    with pytest.raises(SparkRuntimeException, match='repeats the key {"id":1}'):
        merge.merge_sync(
            frame(spark, ROW_SCHEMA, target_rows), source, ["id"]
        ).collect()


def test_two_arrival_times_produce_two_batches_despite_skew(spark):
    messages = [{"received_at": "2021-01-01 09:00"}] + [
        {"received_at": "2021-01-02 09:00"}
    ] * 9
    assert collect_multiset(
        feed.with_arrival_batch(frame(spark, schemas.MESSAGE, messages), 2), "batch_no"
    ) == {(0,): 1, (1,): 9}


@pytest.mark.parametrize(
    "job", [jobs.gold_transactions, jobs.gold_transactions_by_count]
)
def test_gold_load_is_idempotent_and_quarantines_conflicts(
    spark, awkward_dir, warehouse, job
):
    first_run = collect_multiset(job(spark, awkward_dir, warehouse))
    assert collect_multiset(job(spark, awkward_dir, warehouse)) == first_run
    assert spark.table(f"{warehouse.namespace}.gold_txns").columns == schemas.GOLD.names

    gold_ids = {row[0] for row in first_run}
    rejected = {
        row: n
        for row, n in collect_multiset(Layers(spark, awkward_dir).silver()).items()
        if row[0] not in gold_ids
    }
    assert (
        rejected
        and collect_multiset(
            spark.table(f"{warehouse.namespace}.gold_quarantine"), *schemas.SILVER.names
        )
        == rejected
    )


def test_resync_matches_full_load_and_is_idempotent(spark, awkward_dir, warehouse):
    jobs.gold_resync(spark, awkward_dir, warehouse)
    rerun_df = jobs.gold_resync(spark, awkward_dir, warehouse)
    assert_rows_equal(
        rerun_df.filter("txn_id IS NOT NULL").select("merge_action").distinct(),
        [("same",)],
    )
    assert_matches_sql(
        spark.table(f"{warehouse.namespace}.gold_txns"),
        awkward_dir,
        gold_sql.GOLD_TRANSACTIONS,
    )


def test_out_of_order_messages_do_not_overwrite_newer_state(
    spark, awkward_dir, warehouse
):
    live_gold = LiveGold(warehouse, "live", [], Layers(spark, awkward_dir).calendar)
    live_gold.load(
        frame(spark, schemas.GOLD, [{"txn_id": "a"}, {"txn_id": "b"}, {}, {}])
    )
    unchanged_rows = [("b", None), (None, None), (None, None)]
    steps = [
        ([(5, "withdrawn", "a"), (6, "posted", None), (6, "posted", None)], []),
        ([(4, "posted", "a")], []),
        ([(7, "corrected", "a"), (1, "pending", "c")], [("a", 7), ("c", 1)]),
        ([(5, "withdrawn", "a"), (1, "pending", "c")], [("a", 7), ("c", 1)]),
    ]
    for batch_no, (messages, expected_rows) in enumerate(steps):
        batch = [
            dict(zip(("msg_id", "msg_kind", "txn_id"), message, strict=True))
            for message in messages
        ]
        live_gold.apply(frame(spark, schemas.MESSAGE, batch), batch_no)
        assert_rows_equal(
            live_gold.rows().select("txn_id", "last_msg_id"),
            unchanged_rows + expected_rows,
        )
    assert_rows_equal(
        live_gold.quarantine.rows().select("msg_id", "reject_reason"),
        [(6, "txn_id_missing")],
    )


def test_holiday_backfill_changes_only_delay_column(spark, awkward_dir, warehouse):
    changes_df = jobs.holiday_backfill(spark, awkward_dir, warehouse)
    before_df = Layers(spark, awkward_dir).gold()
    after_df = spark.table(f"{warehouse.namespace}.gold_txns")
    assert collect_multiset(after_df.drop("delay")) == collect_multiset(
        before_df.drop("delay")
    )
    assert collect_multiset(
        after_df.exceptAll(before_df), "txn_id", "delay"
    ) == collect_multiset(changes_df, "txn_id", "new_delay")
    flags_df = spark.table(f"{warehouse.namespace}.calendar_flags")
    assert_rows_equal(flags_df.filter("cal_day = '2020-08-20'"), [("2020-08-20", "Y")])


def test_report_is_ordered_across_files_and_overwrites_previous_export(
    cluster_like, empty_dir, awkward_dir
):
    warehouse = Warehouse.scratch(cluster_like)
    report_df = jobs.ordered_gold_report(cluster_like, awkward_dir, warehouse)
    row_numbers = []
    for uri in sorted(report_df.inputFiles()):
        with Path(unquote(urlparse(uri).path)).open(
            newline="", encoding="utf-8"
        ) as file:
            row_numbers += [int(row["row_no"]) for row in csv.DictReader(file)]
    assert len(report_df.inputFiles()) > 1
    assert row_numbers == list(range(1, report_df.count() + 1))

    jobs.ordered_gold_report(cluster_like, empty_dir, warehouse)
    assert cluster_like.table(f"{warehouse.namespace}.gold_report").isEmpty()
