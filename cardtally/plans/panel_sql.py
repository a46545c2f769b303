"""Expected results of the ``panel`` jobs, as DuckDB SQL."""

from cardtally.plans.layers_sql import (
    IN_CURRENT,
    IN_PREVIOUS,
    SILVER_COLUMNS,
    PANEL_CTES,
    WINDOWS,
    bronze,
    calendar,
    panel,
    rules,
    silver,
    total,
    run_week_predicate,
)

_WINDOW_CTES = f"{bronze()}, {calendar()}, {WINDOWS}"

_MEMBERS = f"""{PANEL_CTES}, members AS (
    SELECT * FROM panel JOIN windows USING (n) WHERE curr_end = last_day_of_curr_wk
)"""

PERIODIC_PANEL = f"WITH {PANEL_CTES} SELECT * FROM panel"

WINDOW_PANEL = f"""WITH {bronze()}, {calendar()}, windows AS (
    SELECT 78::SMALLINT AS n, max(cal_day) AS curr_end, curr_end - (7 * 78 - 1) AS curr_start,
        (curr_start - INTERVAL 1 YEAR)::DATE AS prev_start, (curr_end - INTERVAL 1 YEAR)::DATE AS prev_end
    FROM calendar GROUP BY wk_seq
), {panel()} SELECT * FROM panel"""

ACTIVE_CUSTOMERS = f"WITH {PANEL_CTES} SELECT cust_key, min(n)::INT AS least_n FROM panel GROUP BY cust_key"

ORDERED_PANEL_REPORT = f"WITH {PANEL_CTES} SELECT row_number() OVER (ORDER BY n, cust_key) AS row_no, * FROM panel"

PANEL_TRANSACTIONS = f"""WITH {_MEMBERS}, {rules()}, {silver()}
SELECT n, {SILVER_COLUMNS} FROM silver JOIN members USING (cust_key) WHERE {IN_CURRENT}"""

PANEL_YEAR_ON_YEAR = f"""WITH {_MEMBERS}, both_years AS (
    SELECT cust_key, n, total_spent_amt, total_active_days, total_txn_cnt,
        sum(txn_amt)::DECIMAL(20, 2) AS prev_spent_amt, count(DISTINCT txn_date)::INT AS prev_active_days,
        count(*)::INT AS prev_txn_cnt
    FROM bronze JOIN members USING (cust_key) WHERE {IN_PREVIOUS} GROUP BY ALL
)
SELECT *,
    IF(prev_spent_amt > 0, (total_spent_amt - prev_spent_amt)::DOUBLE / prev_spent_amt::DOUBLE, NULL) AS spend_growth
FROM both_years"""

PANEL_SPEND_DECILES = f"""WITH {PANEL_CTES}
SELECT cust_key, n, total_spent_amt, row_number() OVER by_spend AS spend_rank,
    (1 + 10 * (spend_rank - 1) // count(*) OVER (PARTITION BY n))::INT AS decile,
    coalesce(sum(total_spent_amt) OVER by_spend, 0)::DECIMAL(20, 2) AS running_spent_amt
FROM panel WINDOW by_spend AS (PARTITION BY n ORDER BY total_spent_amt DESC NULLS LAST, cust_key)"""

PANEL_RESTATEMENT = f"""WITH {_WINDOW_CTES}, {bronze("raw_txns_prev", "old_bronze")},
{panel(run_week_predicate("2020-08-13"), "old_bronze", "published")}, {panel(run_week_predicate("2020-08-13"), "bronze", "restated")}
SELECT cust_key, n,
    CASE WHEN p.n IS NULL THEN 'entered' WHEN r.n IS NULL THEN 'dropped' ELSE 'restated' END AS change_kind,
    p.total_spent_amt AS old_spent_amt, r.total_spent_amt AS new_spent_amt,
    p.total_active_days AS old_active_days, r.total_active_days AS new_active_days,
    p.total_txn_cnt AS old_txn_cnt, r.total_txn_cnt AS new_txn_cnt
FROM published p FULL JOIN restated r USING (cust_key, n)
WHERE old_spent_amt IS DISTINCT FROM new_spent_amt OR old_active_days IS DISTINCT FROM new_active_days
    OR old_txn_cnt IS DISTINCT FROM new_txn_cnt"""

MERCHANT_PANEL = f"""WITH {_MEMBERS}, {rules()}, {silver()}
SELECT merchant, n,
    {total("txn_amt", IN_CURRENT)} AS curr_amt, count(*) FILTER ({IN_CURRENT}) AS curr_txn_cnt,
    count(DISTINCT cust_key) FILTER ({IN_CURRENT}) AS curr_customer_cnt,
    {total("txn_amt", IN_PREVIOUS)} AS prev_amt, count(*) FILTER ({IN_PREVIOUS}) AS prev_txn_cnt,
    count(DISTINCT cust_key) FILTER ({IN_PREVIOUS}) AS prev_customer_cnt
FROM silver JOIN members USING (cust_key)
WHERE merchant IS NOT NULL AND ({IN_CURRENT} OR {IN_PREVIOUS}) GROUP BY merchant, n"""

PANEL_BACKFILL = (
    f"WITH {_WINDOW_CTES}, {panel('year(curr_end) = 2020')} SELECT * FROM panel"
)

_YEAR_ON_YEAR_CTES = f"""{_WINDOW_CTES}, wanted AS (SELECT * FROM windows WHERE year(curr_end) = 2020),
this_year AS (SELECT curr_end, n, cust_key, sum(txn_amt) AS amt FROM bronze JOIN wanted ON {IN_CURRENT} GROUP BY ALL),
last_year AS (SELECT curr_end, n, cust_key, sum(txn_amt) AS amt FROM bronze JOIN wanted ON {IN_PREVIOUS} GROUP BY ALL)
"""

PANEL_CUSTOMER_FLOWS = f"""WITH {_YEAR_ON_YEAR_CTES}, flows AS (
    SELECT curr_end, n, CASE WHEN t.n IS NULL THEN 'lost' WHEN l.n IS NULL THEN 'gained' ELSE 'kept' END AS flow,
        IF(t.n IS NULL, l.amt, t.amt) AS amt
    FROM this_year t FULL JOIN last_year l USING (curr_end, n, cust_key) WHERE cust_key IS NOT NULL
)
SELECT curr_end AS week_end, n, count(*) FILTER (flow = 'kept') AS kept_cnt,
    count(*) FILTER (flow = 'gained') AS gained_cnt, count(*) FILTER (flow = 'lost') AS lost_cnt,
    {total("amt", "flow = 'kept'")} AS kept_amt, {total("amt", "flow = 'gained'")} AS gained_amt,
    {total("amt", "flow = 'lost'")} AS lost_amt
FROM wanted LEFT JOIN flows USING (curr_end, n) GROUP BY curr_end, n"""

PANEL_GROWTH_INDEX = f"""WITH {_YEAR_ON_YEAR_CTES}, sums AS (
    SELECT curr_end AS week_end, n, count(*) FILTER (t.n = l.n) AS panel_cnt,
        {total("t.amt", "t.n = l.n")} AS panel_amt, {total("l.amt", "t.n = l.n")} AS panel_prev_amt,
        {total("t.amt")} AS all_amt, {total("l.amt")} AS all_prev_amt
    FROM this_year t FULL JOIN last_year l USING (curr_end, n, cust_key) WHERE cust_key IS NOT NULL GROUP BY curr_end, n
)
SELECT * EXCLUDE (all_amt, all_prev_amt),
    IF(panel_prev_amt > 0, (panel_amt - panel_prev_amt)::DOUBLE / panel_prev_amt::DOUBLE, NULL) AS panel_growth,
    IF(all_prev_amt > 0, (all_amt - all_prev_amt)::DOUBLE / all_prev_amt::DOUBLE, NULL) AS portfolio_growth
FROM sums"""
