"""Tests that streaming jobs produce the same tables despite out-of-order data, failures and redelivery."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from cardtally import schemas
from cardtally.operators.feed import is_late
from cardtally.plans import streams_sql
from cardtally.plans.ingest import land_csv_files
from cardtally.plans.layers import Layers
from cardtally.scratch import materialize
from cardtally.sources.inputs import read_input
from cardtally.streaming.archive import MessageArchive
from cardtally.streaming.csv_ingest import CsvIngest
from cardtally.streaming.daily_totals import DailyTotals
from cardtally.streaming.enrichment import Enrichment
from cardtally.streaming.live_gold import GoldUpsert
from cardtally.streaming.live_panel import LivePanel
from cardtally.streaming.posting_match import PostingMatcher
from cardtally.streaming.replay import replay_feed, replay_files
from cardtally.streaming.velocity import VelocityAlerts
from tests.support import assert_matches_sql, assert_rows_equal, collect_multiset, frame

REFERENCE_QUERIES = {
    Enrichment: streams_sql.STREAM_ENRICH,
    GoldUpsert: streams_sql.STREAM_GOLD_UPSERT,
    DailyTotals: streams_sql.STREAM_DAILY_TOTALS,
    LivePanel: streams_sql.STREAM_PANEL,
    PostingMatcher: streams_sql.STREAM_POSTING_MATCH,
    VelocityAlerts: streams_sql.STREAM_VELOCITY_ALERTS,
}


@pytest.fixture(scope="module")
def feed(spark, awkward_dir):
    return read_input(spark, awkward_dir, "txn_feed")


@pytest.fixture
def make_job(spark, awkward_dir, warehouse):
    """Return a factory that creates new jobs on the same warehouse to simulate an application restart."""
    layers = Layers(spark, awkward_dir)
    lookups = (layers.rules, materialize(layers.calendar))
    args_by_class = {
        Enrichment: lookups,
        GoldUpsert: lookups,
        LivePanel: (*lookups, "2021-03-25"),
    }
    return lambda job_class, **kwargs: job_class(
        warehouse, *args_by_class.get(job_class, ()), **kwargs
    )


def inject_failure_after_writes(job):
    """Make ``job`` fail after writing its tables but before committing the batch to its checkpoint."""
    original_write = job.write_batch

    def write_and_fail(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise OSError("power cut")

    job.write_batch = write_and_fail
    return job


@pytest.mark.parametrize("kind", REFERENCE_QUERIES)
def test_output_is_unaffected_by_out_of_order_data_redelivery_and_failure(
    spark, awkward_dir, feed, make_job, kind
):
    bucket = pmod(F.hash("msg_id"), lit(3))
    job = inject_failure_after_writes(make_job(kind))
    if kind is LivePanel:
        job.rebuild(Layers(spark, awkward_dir).gold())
    feed.filter(bucket < 2).write.parquet((job.inbox / "first").path)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up()

    restarted_job = make_job(kind)
    feed.filter(bucket > 0).write.parquet((restarted_job.inbox / "second").path)
    restarted_job.catch_up()
    assert_matches_sql(restarted_job.rows(), awkward_dir, REFERENCE_QUERIES[kind])
    assert not spark.streams.active


def test_live_panel_does_not_double_count_after_failure_between_writes(
    spark, awkward_dir, feed, make_job
):
    def fail(*_):
        raise OSError("power cut")

    job = make_job(LivePanel)
    job.rebuild(Layers(spark, awkward_dir).gold())
    job.gold.store = fail
    with pytest.raises(OSError):
        job.write_batch(feed, 0)
    restarted_job = make_job(LivePanel)
    restarted_job.write_batch(feed, 0)
    assert_matches_sql(restarted_job.rows(), awkward_dir, REFERENCE_QUERIES[LivePanel])


def test_archive_reads_only_week_partitions_in_batch_range(spark, warehouse):
    def make_messages(*days):
        return frame(
            spark,
            schemas.MESSAGE,
            [{"msg_id": day, "sent_at": f"2021-03-{day:02}"} for day in days],
        )

    archive = MessageArchive(warehouse.root / "archive", "msg_id")
    archive.add(make_messages(1, 7, 8, 15, 15, 29), 0)
    assert_rows_equal(archive.around(make_messages(14)), [(8, 0)])
    assert_rows_equal(archive.around(make_messages(14), days=1), [(8, 0), (15, 0)])
    assert_rows_equal(
        archive.first_seen(make_messages(1, 2, 2, 23), 1).select("msg_id"),
        [(2,), (23,)],
    )


def test_csv_files_are_ingested_exactly_once_after_failure_and_replay(
    spark, awkward_dir, make_job
):
    lines = read_input(spark, awkward_dir, "txn_csv_lines")
    with pytest.raises(StreamingQueryException, match="power cut"):
        replay_files(
            inject_failure_after_writes(make_job(CsvIngest)),
            lines.filter("file_id >= 10"),
            deliveries=1,
        )
    job = make_job(CsvIngest)
    assert_matches_sql(
        replay_files(job, lines, deliveries=1),
        awkward_dir,
        streams_sql.STREAM_CSV_INGEST,
    )
    assert job.quarantine.rows().count() == 6


def test_csv_ingest_resolves_file_ids_when_started_on_empty_landing_folder(
    spark, awkward_dir, make_job
):
    job = make_job(CsvIngest, interval="100 milliseconds")
    query = job.start()
    try:
        query.processAllAvailable()
        for partition_dir in (
            land_csv_files(spark, awkward_dir).partitions("file_id").values()
        ):
            partition_dir.move_to(job.inbox / partition_dir.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.rows(), awkward_dir, streams_sql.STREAM_CSV_INGEST)


def test_running_job_updates_tables_as_data_arrives(feed, make_job):
    job = make_job(DailyTotals, interval="100 milliseconds")
    query = job.start()
    try:
        for name, batch_df in (("some", feed.filter("msg_id < 1000")), ("all", feed)):
            batch_df.write.parquet((job.folder / name).path)
            (job.folder / name).move_to(job.inbox / name)
            query.processAllAvailable()
            assert (
                job.rows().selectExpr("sum(on_time_cnt + late_cnt)").first()[0]
                == batch_df.distinct().count()
            )
            assert collect_multiset(job.late_messages.rows()) == collect_multiset(
                batch_df.filter(is_late()).distinct()
            )
    finally:
        query.stop()


def test_every_posted_message_is_either_enriched_or_quarantined(feed, make_job):
    job = make_job(Enrichment)
    enriched = collect_multiset(replay_feed(job, feed, deliveries=1), "msg_id")
    quarantined = collect_multiset(job.quarantine.rows(), "msg_id")
    assert quarantined and enriched + quarantined == collect_multiset(
        feed.filter("msg_kind = 'posted'").distinct(), "msg_id"
    )
