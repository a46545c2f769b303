"""DuckDB reference queries that define the expected results of the ``gold`` jobs."""

from cardtally.plans.layers_sql import (
    DELAY_BY_COUNT,
    GOLD_COLUMNS,
    HOLIDAY_COUNT,
    GOLD_CTES,
    bronze,
    calendar,
    delay,
    gold,
    silver,
)

_BOTH_EXTRACTS_CTES = f"""{GOLD_CTES}, {bronze("raw_txns_prev", "old_bronze")},
{silver("old_bronze", "old_silver")}, {gold("old_silver", "old_gold")}"""

VALID_MESSAGES = bronze(
    "(SELECT DISTINCT * FROM txn_feed WHERE txn_id IS NOT NULL)", "usable"
)

LATEST_MESSAGES = f"""{VALID_MESSAGES}, {silver("usable", "usable_silver")}, deciding AS (
    SELECT {GOLD_COLUMNS}, msg_id AS last_msg_id, msg_kind AS last_msg_kind
    FROM usable_silver QUALIFY msg_id = max(msg_id) OVER (PARTITION BY txn_id)
)"""

UPSERTED_GOLD = f"""{GOLD_CTES}, {LATEST_MESSAGES}, upserted AS (
    SELECT *, NULL::BIGINT AS last_msg_id FROM gold ANTI JOIN deciding USING (txn_id)
    UNION ALL
    SELECT * EXCLUDE (last_msg_kind) FROM deciding WHERE last_msg_kind <> 'withdrawn'
)"""

GOLD_TRANSACTIONS = f"WITH {GOLD_CTES} SELECT * FROM gold"

GOLD_TRANSACTIONS_BY_COUNT = f"""WITH {GOLD_CTES}
SELECT * REPLACE ({DELAY_BY_COUNT} AS delay), {HOLIDAY_COUNT} AS holiday_count FROM gold"""

GOLD_RESYNC = f"""WITH {_BOTH_EXTRACTS_CTES}
SELECT n.*,
    CASE WHEN o.txn_id IS NULL THEN 'insert' WHEN n IS DISTINCT FROM o THEN 'update' ELSE 'same' END AS merge_action
FROM gold n LEFT JOIN old_gold o ON n.txn_id = o.txn_id
UNION ALL
SELECT *, 'delete' FROM old_gold ANTI JOIN gold USING (txn_id)"""

_CELLS = """UNPIVOT INCLUDE NULLS (cell FOR column_name IN (txn_date, post_date, delay, txn_amt, txn_desc, cust_key))"""

EXTRACT_COLUMN_CHANGES = f"""WITH {_BOTH_EXTRACTS_CTES},
old_cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM old_gold) {_CELLS}),
new_cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM gold) {_CELLS})
SELECT txn_id, column_name, o.cell AS old_value, n.cell AS new_value
FROM old_cells o JOIN new_cells n USING (txn_id, column_name) WHERE o.cell IS DISTINCT FROM n.cell"""

GOLD_UPSERT = f"WITH {UPSERTED_GOLD} SELECT * FROM upserted"

TXN_HISTORY = f"""WITH {VALID_MESSAGES}, changes AS (
    SELECT * FROM (SELECT *, row(msg_kind, txn_date, post_date, txn_amt, txn_desc, cust_key) AS content FROM usable)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY txn_id ORDER BY msg_id)
)
SELECT txn_id, (row_number() OVER timeline)::INT AS version_no, msg_id, msg_kind, txn_date, post_date, txn_amt,
    txn_desc, cust_key, sent_at AS valid_from, lead(sent_at) OVER timeline AS valid_to,
    lead(msg_id) OVER timeline IS NULL AND msg_kind <> 'withdrawn' AS is_current
FROM changes WINDOW timeline AS (PARTITION BY txn_id ORDER BY msg_id)"""

HOLIDAY_BACKFILL = f"""WITH {GOLD_CTES}, announced AS (
    SELECT cal_day, IF(cal_day IN (SELECT holiday_date FROM holiday_notices), 'Y', is_nonworking) AS is_nonworking
    FROM work_calendar
), {calendar("announced", "new_calendar")}
SELECT * FROM (SELECT txn_id, txn_date, post_date, delay AS old_delay, {delay("new_calendar")} AS new_delay FROM gold)
WHERE old_delay <> new_delay"""

ORDERED_GOLD_REPORT = f"""WITH {GOLD_CTES}
SELECT row_number() OVER (
    ORDER BY txn_date NULLS FIRST, txn_id NULLS FIRST, post_date NULLS FIRST, txn_amt NULLS FIRST,
        txn_desc NULLS FIRST, cust_key NULLS FIRST
) AS row_no, * FROM gold"""
