"""Expected results of the ``workflow`` jobs, as DuckDB SQL."""

from cardtally.plans.ingest_sql import DELIVERED_BRONZE
from cardtally.plans.layers_sql import (
    CHECKPOINT_STEPS,
    DELAY_BY_COUNT,
    DESCRIPTIONS,
    GOLD_CTES,
    WINDOWS,
    bronze,
    calendar,
    gold,
    month,
    panel,
    rules,
    silver,
    total,
    run_week_predicate,
)


def _control_totals(bronze_table: str, gold_table: str, panel_table: str) -> str:
    tables = (
        ("bronze", bronze_table, "txn_amt", "length(txn_desc)", "0"),
        ("gold", gold_table, "txn_amt", "length(txn_desc)", "delay"),
        ("panel", panel_table, "total_spent_amt", "0", "total_active_days"),
    )
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, count(*) AS row_cnt, count(DISTINCT cust_key) AS customer_cnt,
            {total(amount_col)} AS amount_total, coalesce(sum({length_expr}), 0)::BIGINT AS desc_chars,
            coalesce(sum({days_expr}), 0)::BIGINT AS day_total
        FROM {source}"""
        for name, source, amount_col, length_expr, days_expr in tables
    )


FULL_WORKFLOW = f"""WITH RECURSIVE {DELIVERED_BRONZE}, {rules()}, {calendar()}, {DESCRIPTIONS}, {CHECKPOINT_STEPS},
silver AS (SELECT * FROM bronze LEFT JOIN walked USING (txn_desc)), {gold()}, {WINDOWS}, {panel()}
{_control_totals("bronze", "gold", "panel")}"""

WORKFLOW_RESTART = f"""WITH {GOLD_CTES}, {WINDOWS}, {panel()},
{bronze("raw_txns_prev", "old_bronze")}, {silver("old_bronze", "old_silver")}, {gold("old_silver", "old_gold")},
{panel(source="old_bronze", name="old_panel")},
counted AS (SELECT * REPLACE ({DELAY_BY_COUNT} AS delay) FROM gold),
old_counted AS (SELECT * REPLACE ({DELAY_BY_COUNT} AS delay) FROM old_gold)
SELECT 'before' AS moment, * FROM ({_control_totals("old_bronze", "old_counted", "old_panel")})
UNION ALL SELECT 'stopped', * FROM ({_control_totals("bronze", "counted", "old_panel")})
UNION ALL SELECT 'resumed', * FROM ({_control_totals("bronze", "counted", "panel")})"""

RERUN_STORED_STAGES = f"""WITH RECURSIVE {bronze()}, {rules()}, {calendar()}, {DESCRIPTIONS}, {CHECKPOINT_STEPS},
silver AS (SELECT * FROM bronze LEFT JOIN walked USING (txn_desc)), {gold()}, {WINDOWS}, {panel(run_week_predicate("2020-12-24"))},
stored (table_name, slice_name, cust_key, amount, chars, days) AS (
    SELECT 'bronze', {month("txn_date")}, cust_key, txn_amt, length(txn_desc), 0 FROM bronze
    UNION ALL SELECT 'gold', {month("txn_date")}, cust_key, txn_amt, length(txn_desc), delay FROM gold
    UNION ALL SELECT 'panel', n::VARCHAR, cust_key, total_spent_amt, 0, total_active_days FROM panel
    UNION ALL SELECT 'delay_report', {month("txn_date")} AS txn_month, NULL, sum(txn_amt), 0, sum(delay)
    FROM gold WHERE delay IS NOT NULL GROUP BY txn_month, delay
)
SELECT table_name, slice_name, count(*) AS row_cnt, count(DISTINCT cust_key) AS customer_cnt,
    {total("amount")} AS amount_total, coalesce(sum(chars), 0)::BIGINT AS desc_chars,
    coalesce(sum(days), 0)::BIGINT AS day_total
FROM stored GROUP BY table_name, slice_name"""
