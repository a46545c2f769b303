"""Expected final tables of the ``streams`` jobs, as DuckDB SQL over the whole feed."""

from cardtally.plans.gold_sql import LATEST_MESSAGES, UPSERTED_GOLD
from cardtally.plans.ingest_sql import INGEST_CSV_FILES
from cardtally.plans.layers_sql import (
    GOLD_COLUMNS,
    WINDOWS,
    bronze,
    calendar,
    panel,
    rules,
    silver,
    total,
    run_week_predicate,
)

_MESSAGES = "messages AS (SELECT DISTINCT *, received_at > sent_at + INTERVAL 72 HOUR AS is_late FROM txn_feed)"

STREAM_CSV_INGEST = INGEST_CSV_FILES

STREAM_ENRICH = f"""WITH {_MESSAGES}, {rules()}, {calendar()}, {bronze("messages")}, {silver()}
SELECT msg_id, {GOLD_COLUMNS}, is_late FROM silver WHERE msg_kind = 'posted'"""

STREAM_GOLD_UPSERT = f"""WITH {rules()}, {calendar()}, {LATEST_MESSAGES}
SELECT * FROM deciding WHERE last_msg_kind <> 'withdrawn'"""

STREAM_DAILY_TOTALS = f"""WITH {_MESSAGES}
SELECT sent_at::DATE AS sent_day, msg_kind,
    count(*) FILTER (NOT is_late) AS on_time_cnt, {total("txn_amt", "NOT is_late")} AS on_time_amt,
    count(*) FILTER (is_late) AS late_cnt, {total("txn_amt", "is_late")} AS late_amt
FROM messages GROUP BY sent_day, msg_kind"""

STREAM_PANEL = f"WITH {UPSERTED_GOLD}, {WINDOWS}, {panel(run_week_predicate('2021-03-25'), 'upserted')} SELECT * FROM panel"

STREAM_POSTING_MATCH = f"""WITH {_MESSAGES}
SELECT p.msg_id AS pending_msg_id, p.txn_id, q.msg_id AS posted_msg_id,
    date_diff('microsecond', p.sent_at, q.sent_at) // 1000000 AS wait_seconds,
    (q.txn_amt - p.txn_amt)::DECIMAL(11, 2) AS amount_change
FROM messages p LEFT JOIN (SELECT * FROM messages WHERE msg_kind = 'posted') q
    ON q.txn_id = p.txn_id AND q.sent_at BETWEEN p.sent_at AND p.sent_at + INTERVAL 14 DAY
WHERE p.msg_kind = 'pending' AND p.txn_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.msg_id ORDER BY q.msg_id) = 1"""

STREAM_VELOCITY_ALERTS = """SELECT cust_key, window_start, count(DISTINCT txn_id) AS txn_cnt,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM txn_feed WHERE msg_kind = 'pending' AND cust_key IS NOT NULL AND txn_id IS NOT NULL
) GROUP BY cust_key, window_start HAVING txn_cnt >= 5"""
