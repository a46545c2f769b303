"""Tests for the physical plan properties that jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from cardtally import schemas
from cardtally.operators import delay, gold, panel, panel_reports
from cardtally.operators.bronze import validate_raw
from cardtally.operators.calendars import windows_as_of
from cardtally.operators.cleaning import CLEANING_METHODS, to_silver
from cardtally.operators.shaping import filter_period
from cardtally.plans import delays, estimates, learning, merchants
from cardtally.plans import gold as gold_jobs
from cardtally.plans.layers import Layers, StoredLayers
from cardtally.sources.inputs import read_input
from cardtally.sources.tables import Warehouse
from cardtally.streaming.live_panel import LivePanel
from tests.conftest import CLUSTER_LIKE_CONF
from tests.support import day, get_final_plan, frame


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with untruncated plan output and a 1 KB skewed-partition threshold."""
    session = spark.newSession()
    settings = {
        **CLUSTER_LIKE_CONF,
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def layers(large, awkward_dir):
    return Layers(large, awkward_dir)


@pytest.fixture
def writes(monkeypatch):
    """Record the final plan and row count of every DataFrame written during the test."""
    recorded = []
    for method in ("parquet", "save"):

        def record_write(
            writer, *args, write=getattr(DataFrameWriter, method), **kwargs
        ):
            recorded.append((get_final_plan(writer._df), len(writer._df.collect())))
            write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method, record_write)
    return recorded


def find_raw_txn_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "raw_txns.parquet" in line
    ]


def count_raw_txn_shuffles(plan):
    """Return the number of shuffles downstream of each ``raw_txns`` scan, in ascending order."""
    path, counts = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [node for node in path if node[0] < depth] + [(depth, line[depth:])]
        if find_raw_txn_scans(line):
            counts.append(sum(node.startswith("Exchange") for _, node in path))
    return sorted(counts)


def test_panel_uses_one_filtered_scan_and_one_shuffle(layers):
    windows = windows_as_of(layers.calendar, "2020-08-27")
    plan = get_final_plan(
        panel.periodic_panel(layers.bronze(panel.get_date_span(windows)), windows)
    )
    [scan] = find_raw_txn_scans(plan)
    assert (
        "GreaterThanOrEqual(txn_date,2018-09-02), LessThanOrEqual(txn_date,2020-08-30)"
        in scan
    )
    assert "post_date" not in scan
    assert count_raw_txn_shuffles(plan) == [1]


def test_cleaning_shuffles_no_transactions_and_evaluates_regex_once_despite_filter(
    layers,
):
    plan = get_final_plan(layers.merchant_rows())
    assert count_raw_txn_shuffles(plan) == [0] and "Python" not in plan
    assert plan.count("^TAP ") == 1


def test_silver_cleaning_is_pruned_when_description_is_not_selected(layers):
    plan = get_final_plan(layers.silver().select("cust_key", "txn_amt"))
    assert "regexp" not in plan and "Join" not in plan


@pytest.mark.parametrize("method", delay.DELAY_METHODS.values())
def test_delay_methods_use_only_broadcast_joins(layers, method):
    plan = get_final_plan(method(layers.bronze(), layers.calendar))
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}
    assert count_raw_txn_shuffles(plan) == [0]


def test_full_resync_scans_raw_txns_twice_shuffles_once_and_writes_each_row_once(
    large, data_dir, writes
):
    warehouse = Warehouse.scratch(large)
    StoredLayers(warehouse).gold.replace(
        Layers(large, data_dir, "raw_txns_prev").gold()
    )
    writes.clear()
    merged_cnt = gold_jobs.gold_resync(large, data_dir, warehouse).count()

    full_scan_plan, lookup_plan = (
        plan for plan, _ in writes if find_raw_txn_scans(plan)
    )
    assert count_raw_txn_shuffles(full_scan_plan) == [1]
    assert len(
        find_raw_txn_scans(lookup_plan)
    ) == 1 and is_bloom_filtered_before_shuffle(lookup_plan)
    assert (
        sum(row_cnt for plan, row_cnt in writes if "txn_id" in plan) < 1.1 * merged_cnt
    )


def is_bloom_filtered_before_shuffle(plan):
    """Return whether the Bloom filter is applied between the last ``raw_txns`` scan and the next shuffle."""
    above_scan = plan[: plan.rindex(find_raw_txn_scans(plan)[-1])]
    return "_word" in above_scan.rpartition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize("method", CLEANING_METHODS)
def test_conflict_candidates_are_bloom_filtered_before_cleaning(large, layers, method):
    silver = to_silver(layers.bronze(), layers.rules, method)
    plan = get_final_plan(
        gold.select_conflict_candidates(silver, frame(large, "txn_id string", [("a",)]))
    )
    after_filter, _, before_filter = plan.partition("_word")
    assert "regexp_replace" in after_filter and find_raw_txn_scans(before_filter)
    assert "regexp_replace" not in before_filter


def test_delay_report_scans_raw_txns_twice_and_bloom_filters_before_shuffle(
    large, awkward_dir
):
    plan = get_final_plan(delays.delay_distribution(large, awkward_dir))
    assert len(find_raw_txn_scans(plan)) == 2 and is_bloom_filtered_before_shuffle(plan)


def test_date_range_prunes_stored_bronze_month_partitions(large, layers):
    stored_layers = StoredLayers(Warehouse.scratch(large))
    stored_layers.store_bronze(validate_raw(layers.raw))
    period = day("2020-02-29"), day("2020-08-02")
    assert re.search(
        r"PartitionFilters: [^]]*>= 2020-02\)[^]]*<= 2020-08\)",
        get_final_plan(stored_layers.bronze_rows(period)),
    )
    assert (
        stored_layers.bronze_rows(period).count()
        == filter_period(layers.bronze(), "txn_date", *period).count()
    )


def test_lapse_model_and_panel_estimate_push_down_date_filters(
    large, awkward_dir, writes
):
    learning.customer_lapse_model(large, awkward_dir)
    plans = [plan for plan, _ in writes] + [
        get_final_plan(estimates.approx_panel_size(large, awkward_dir))
    ]
    scans = [scan for plan in plans for scan in find_raw_txn_scans(plan)]
    assert len(scans) >= 2 and all(
        "GreaterThanOrEqual(txn_date," in scan for scan in scans
    )


def test_live_panel_batch_scans_stored_transactions_once(
    large, layers, awkward_dir, writes
):
    job = LivePanel(
        Warehouse.scratch(large), layers.rules, layers.calendar, "2021-03-25"
    )
    job.rebuild(layers.gold())
    panel_base = job.panel.base.current()
    writes.clear()
    job.write_batch(read_input(large, awkward_dir, "txn_feed"), 0)
    scans = [
        line for plan, _ in writes for line in plan.splitlines() if "FileScan" in line
    ]
    assert sum("live_panel_txns_base" in scan for scan in scans) == 1
    assert job.panel.base.current() == panel_base


def test_weekly_top_merchants_applies_group_limit_before_shuffle(large, awkward_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(merchants.weekly_top_merchants(large, awkward_dir)),
    )


def test_panel_joins_split_skewed_customer_partitions(layers):
    windows = windows_as_of(layers.calendar, "2020-08-27")
    members = panel.active_customers(layers.bronze(), windows)
    assert "skew=true" in get_final_plan(
        panel_reports.panel_transactions(layers.silver(), members, windows)
    )
    assert "skew=true" in get_final_plan(
        panel_reports.merchant_panel(layers.merchant_rows(), members, windows)
    )
    assert "skew=true" in get_final_plan(
        panel.filter_by_customers(layers.bronze(), members)
    )


def test_all_shuffle_joins_split_skewed_txn_id_partitions(layers):
    for df in (
        layers.distinct_silver(),
        gold.find_conflicting_rows(layers.silver()),
        gold.find_duplicate_id_rows(layers.silver()),
    ):
        joins = re.findall(
            r"\b(?!Broadcast)\w+Join\S*",
            get_final_plan(df.select(schemas.SILVER.names)),
        )
        assert joins and all("skew=true" in join for join in joins)
