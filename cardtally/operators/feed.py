"""Change feed processing: each message upserts or withdraws one transaction.

Within a transaction, a higher ``msg_id`` means a newer message. Messages may arrive late, out
of order or more than once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
)

from cardtally import schemas
from cardtally.functions.dates import to_epoch_micros
from cardtally.operators.bronze import validate_raw
from cardtally.operators.cleaning import clean_by_fold
from cardtally.operators.delay import delay_by_seq
from cardtally.operators.merge import get_latest_per_key
from cardtally.operators.ordering import GroupOrder
from cardtally.operators.rules import Rule
from cardtally.operators.shaping import ValidationResult, conform_to_schema
from cardtally.scratch import materialize

PENDING = "pending"
POSTED = "posted"
WITHDRAWN = "withdrawn"
LATE_ARRIVAL_THRESHOLD = dt.timedelta(hours=72)


def is_late() -> Column:
    """Return whether a message took longer than ``LATE_ARRIVAL_THRESHOLD`` to arrive."""
    return col("received_at") - col("sent_at") > expr(
        f"INTERVAL {LATE_ARRIVAL_THRESHOLD.total_seconds()} SECONDS"
    )


def with_arrival_batch(feed: DataFrame, batch_cnt: int) -> DataFrame:
    """Add a zero-based ``batch_no`` that splits messages into similarly sized batches by ``received_at``.

    Messages with the same arrival time share a batch, and the latest are never in the first batch.
    """
    arrival_micros = to_epoch_micros(col("received_at"))
    quantiles = [batch_no / batch_cnt for batch_no in range(1, batch_cnt + 1)]
    batch_ends = (
        feed.agg(percentile_approx(arrival_micros, quantiles, 1000)).first()[0] or []
    )
    boundaries = [min(end, batch_ends[-1] - 1) for end in batch_ends[:-1]]
    return feed.withColumn(
        "batch_no",
        sum(
            ((arrival_micros > boundary).cast("int") for boundary in boundaries), lit(0)
        ),
    )


def validate_messages(feed: DataFrame) -> ValidationResult:
    """Cast valid messages to bronze types; reject and deduplicate those with a null txn_id or an oversized field."""
    valid, rejected = validate_raw(feed, when(col("txn_id").isNull(), "txn_id_missing"))
    return ValidationResult(valid, rejected.distinct())


def build_gold_changes(
    valid_messages: DataFrame, rules: Sequence[Rule], calendar: DataFrame
) -> DataFrame:
    """Convert each transaction's latest message to a live gold row, including withdrawals."""
    latest = get_latest_per_key(valid_messages, ["txn_id"], col("msg_id"))
    column_mapping = {
        "desc_cleaned": "txn_desc",
        "msg_id": "last_msg_id",
        "msg_kind": "last_msg_kind",
    }
    return conform_to_schema(
        delay_by_seq(clean_by_fold(latest, rules), calendar),
        schemas.LIVE_GOLD,
        rename=column_mapping,
    )


def txn_history(valid_messages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 transaction history, with each version valid from its ``sent_at`` until the next change."""
    payload = struct("msg_kind", *schemas.BRONZE.names[1:])
    txn_order = GroupOrder(["txn_id"], ["msg_id"])
    messages = txn_order.cut(valid_messages.drop("received_at").distinct())
    changes = txn_order.previous(messages, payload, "before").filter(
        ~payload.eqNullSafe(col("before"))
    )
    versions = materialize(changes.drop("before"))
    versions = txn_order.running_sums(
        txn_order.following(versions, col("sent_at"), "valid_to"), version_no=lit(1)
    )
    return versions.select(
        "txn_id",
        col("version_no").cast("int"),
        "msg_id",
        "msg_kind",
        *schemas.BRONZE.names[1:],
        col("sent_at").alias("valid_from"),
        "valid_to",
        (col("valid_to").isNull() & (col("msg_kind") != WITHDRAWN)).alias("is_current"),
    )


def match_postings(messages: DataFrame, max_wait: dt.timedelta) -> DataFrame:
    """Return one row per pending message, with its transaction's first posting (by msg_id) sent within ``max_wait``.

    A join would pair every pending message with every posting for a hot key. Instead, time is split
    into buckets of length ``max_wait``, so each wait interval spans the end of one bucket and the
    start of the next. A running minimum backwards over the first bucket and forwards over the second
    finds the posting in linear time.
    """
    wait_micros = max_wait // dt.timedelta(microseconds=1)
    is_pending = col("is_pending")
    sent_micros = col("sent")
    events = messages.filter(
        col("txn_id").isNotNull() & col("msg_kind").isin(PENDING, POSTED)
    ).select(
        "txn_id",
        "msg_id",
        "txn_amt",
        (col("msg_kind") == PENDING).alias("is_pending"),
        to_epoch_micros(col("sent_at")).alias("sent"),
    )
    scan_micros = when(
        is_pending & (col("direction") > 0), sent_micros + wait_micros
    ).otherwise(sent_micros)
    bucketed_events = (
        events.distinct()
        .withColumn("direction", explode(lit([-1, 1])))
        .withColumns(
            {
                "stretch": scan_micros - pmod(scan_micros, lit(wait_micros + 1)),
                "place": scan_micros * col("direction"),
            }
        )
    )
    scan_order = GroupOrder(
        ["txn_id", "stretch", "direction"], ["place", "is_pending", "msg_id"]
    )
    candidates = scan_order.running_least(
        scan_order.cut(bucketed_events),
        posting=when(~is_pending, struct("msg_id", "sent", "txn_amt")),
    )
    best_matches = (
        candidates.filter(is_pending)
        .groupBy("msg_id", "txn_id", "sent", "txn_amt")
        .agg(F.min("posting").alias("posting"))
    )
    return best_matches.selectExpr(
        "msg_id AS pending_msg_id",
        "txn_id",
        "posting.msg_id AS posted_msg_id",
        "(posting.sent - sent) DIV 1000000 AS wait_seconds",
        "posting.txn_amt - txn_amt AS amount_change",
    )
