"""DuckDB reference queries defining the expected output of the ``maintenance`` jobs."""

from cardtally.plans.gold_sql import TXN_HISTORY
from cardtally.plans.layers_sql import (
    FITS_COLUMN_WIDTHS,
    GOLD_CTES,
    WINDOWS,
    bronze,
    month,
    panel,
    total,
)

_STORED = {
    "bronze": "txn_amt AS amount FROM bronze",
    "bronze_quarantine": f"txn_amt FROM raw_txns WHERE NOT {FITS_COLUMN_WIDTHS}",
    "gold": "txn_amt FROM gold",
    "gold_quarantine": "txn_amt FROM silver ANTI JOIN gold USING (txn_id) WHERE txn_id IS NOT NULL",
    "panel": "total_spent_amt FROM panel",
    "panel_history": "total_spent_amt FROM panel_history",
}
_STORED_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, cust_key, false AS linked, {fragment}"
    for name, fragment in _STORED.items()
)

CUSTOMER_ERASURE = f"""WITH {GOLD_CTES}, {WINDOWS}, {panel()},
{panel("year(curr_end) = 2020", name="panel_history")}, history AS ({TXN_HISTORY}), stored AS (
    {_STORED_ROWS} UNION ALL
    SELECT 'txn_history', cust_key,
        txn_id IN (SELECT txn_id FROM history JOIN erasure_requests USING (cust_key)), txn_amt
    FROM history
), marked AS (
    SELECT *, IF(cust_key IS NULL, linked, cust_key IN (SELECT cust_key FROM erasure_requests)) IS TRUE AS erased
    FROM stored
)
SELECT table_name, count(erased) AS before_cnt, count(*) FILTER (erased) AS erased_cnt,
    count(DISTINCT cust_key) FILTER (erased) AS erased_customer_cnt, count(*) FILTER (NOT erased) AS after_cnt,
    {total("amount", "NOT erased")} AS after_amt, 0::BIGINT AS left_cnt
FROM (SELECT unnest({[*_STORED, "txn_history"]}) AS table_name) LEFT JOIN marked USING (table_name)
GROUP BY table_name"""

COMPACTED_MONTH_TOTALS = f"""WITH {bronze()}
SELECT {month("txn_date")} AS txn_month, count(DISTINCT coalesce(isodow(post_date), 0))::INT AS batch_cnt,
    count(*) AS row_cnt, count(DISTINCT cust_key) AS customer_cnt, {total("txn_amt")} AS amount_total,
    coalesce(sum(length(txn_desc)), 0)::BIGINT AS desc_chars
FROM bronze GROUP BY txn_month"""
