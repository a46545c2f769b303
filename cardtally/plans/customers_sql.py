"""DuckDB reference queries that define the expected results of the ``customers`` jobs."""

from cardtally.plans.layers_sql import (
    GOLD_CTES,
    SILVER_CTES,
    bronze,
    merchant,
    month,
    rules,
    silver,
    total,
)

CUSTOMER_ACTIVITY = f"""WITH {bronze()}, days AS (
    SELECT *, txn_date - lag(txn_date) OVER by_day AS gap, txn_date - (row_number() OVER by_day)::INT AS island
    FROM (SELECT DISTINCT cust_key, txn_date FROM bronze WHERE txn_date IS NOT NULL)
    WINDOW by_day AS (PARTITION BY cust_key ORDER BY txn_date)
), rhythm AS (
    SELECT cust_key, max(gap) AS gap, max(streak) AS streak
    FROM (SELECT *, count(*) OVER (PARTITION BY cust_key, island) AS streak FROM days) GROUP BY cust_key
)
SELECT cust_key, sum(txn_amt)::DECIMAL(20, 2) AS total_spent_amt, count(DISTINCT txn_date)::INT AS total_active_days,
    count(*) AS total_txn_cnt, min(txn_date) AS first_date, max(txn_date) AS last_date,
    gap::INT AS longest_gap_days, coalesce(streak, 0)::INT AS longest_streak_days
FROM bronze LEFT JOIN rhythm USING (cust_key) WHERE cust_key IS NOT NULL GROUP BY cust_key, gap, streak"""

CUSTOMER_ROLLING_SPEND = f"""WITH {bronze()}, earlier AS (
    SELECT d.cust_key, d.txn_date, d.txn_date - b.txn_date AS age, txn_amt
    FROM (SELECT DISTINCT cust_key, txn_date FROM bronze) d
    JOIN bronze b ON b.cust_key = d.cust_key AND d.txn_date - b.txn_date BETWEEN 0 AND 363
)
SELECT cust_key, txn_date, {total("txn_amt", "age = 0")} AS day_amt,
    {total("txn_amt", "age < 28")} AS amt_4w, (count(DISTINCT age) FILTER (age < 28))::INT AS active_days_4w,
    count(*) FILTER (age < 28) AS txn_cnt_4w,
    {total("txn_amt")} AS amt_52w, count(DISTINCT age)::INT AS active_days_52w, count(*) AS txn_cnt_52w
FROM earlier GROUP BY cust_key, txn_date"""

UNUSUAL_SPEND_DAYS = f"""WITH {bronze()}, days AS (
    SELECT cust_key, txn_date, {total("txn_amt")} AS day_amt FROM bronze GROUP BY cust_key, txn_date
)
SELECT d.*, count(*)::INT AS earlier_days, sum(e.day_amt)::DOUBLE / count(*) AS usual_amt
FROM days d JOIN days e ON e.cust_key = d.cust_key AND d.txn_date - e.txn_date BETWEEN 1 AND 363
GROUP BY d.cust_key, d.txn_date, d.day_amt
HAVING count(*) >= 10 AND sum(e.day_amt) > 0 AND d.day_amt * count(*) >= 10 * sum(e.day_amt)"""

COHORT_RETENTION = f"""WITH {bronze()}, dated AS (
    SELECT cust_key, txn_amt, {month("joined")} AS cohort_month,
        date_diff('month', joined, txn_date)::INT AS months_since
    FROM (
        SELECT *, min(txn_date) OVER (PARTITION BY cust_key) AS joined FROM bronze
        WHERE cust_key IS NOT NULL AND txn_date IN (SELECT cal_day FROM work_calendar)
    )
), cohorts AS (SELECT cohort_month, count(DISTINCT cust_key) AS cohort_size FROM dated GROUP BY cohort_month)
SELECT cohort_month, months_since, count(DISTINCT cust_key) AS active_cnt, cohort_size,
    count(DISTINCT cust_key) / cohort_size AS retention, {total("txn_amt")} AS total_amt
FROM dated JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

_CHARGES = """charges AS (
    SELECT * FROM silver WHERE cust_key IS NOT NULL AND merchant IS NOT NULL AND txn_date IS NOT NULL AND txn_amt > 0
)"""

_RUNS = f"""{_CHARGES}, gaps AS (
    SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY cust_key, merchant, txn_amt ORDER BY txn_date) AS gap
    FROM (SELECT DISTINCT cust_key, merchant, txn_amt, txn_date FROM charges)
), numbered AS (
    SELECT *, count(*) FILTER (gap < 27 OR gap > 33)
        OVER (PARTITION BY cust_key, merchant, txn_amt ORDER BY txn_date) AS run_no
    FROM gaps
), runs AS (
    SELECT cust_key, merchant, txn_amt,
        min(txn_date) AS first_date, max(txn_date) AS last_date, count(*)::INT AS charge_cnt
    FROM numbered GROUP BY cust_key, merchant, txn_amt, run_no HAVING count(*) >= 3
)"""

RECURRING_PAYMENTS = f"WITH {SILVER_CTES}, {_RUNS} SELECT * FROM runs"

SUBSCRIPTION_PRICE_CHANGES = f"""WITH RECURSIVE {rules()},
{bronze("(FROM raw_txns UNION ALL FROM mandate_txns)")}, {silver()}, {_RUNS}, links AS (
    SELECT cust_key, merchant, a.txn_amt AS old_amt, a.first_date AS old_first_date, a.last_date AS old_last_date,
        b.txn_amt AS new_amt, b.first_date AS change_date, b.last_date, b.charge_cnt
    FROM runs a JOIN runs b USING (cust_key, merchant)
    WHERE a.txn_amt <> b.txn_amt AND b.first_date - a.last_date BETWEEN 27 AND 33
    QUALIFY row_number()
        OVER (PARTITION BY cust_key, merchant, new_amt, change_date ORDER BY abs(new_amt - old_amt), old_amt) = 1
), walks AS (
    SELECT *, 1 AS steps, old_amt AS reached_amt, old_first_date AS reached_date FROM links
    UNION ALL
    SELECT w.* REPLACE (steps + 1 AS steps, l.old_amt AS reached_amt, l.old_first_date AS reached_date)
    FROM walks w JOIN links l
    ON (l.cust_key, l.merchant, l.new_amt, l.change_date) = (w.cust_key, w.merchant, reached_amt, reached_date)
)
SELECT cust_key, merchant, min(reached_date) AS started_on, max(steps) AS change_no,
    old_amt, old_last_date, new_amt, change_date, last_date, charge_cnt
FROM walks GROUP BY ALL"""

DOUBLE_CHARGES = f"""WITH {SILVER_CTES}, {_CHARGES}
SELECT cust_key, txn_date, merchant, txn_amt, count(DISTINCT txn_id) AS charge_cnt, min(txn_id) AS first_txn_id,
    (txn_amt * (charge_cnt - 1))::DECIMAL(20, 2) AS excess_amt
FROM charges GROUP BY cust_key, txn_date, merchant, txn_amt HAVING charge_cnt > 1"""

REFUND_MATCHING = f"""WITH {GOLD_CTES},
named AS (SELECT *, {merchant("txn_desc")} AS merchant FROM gold WHERE txn_id IS NOT NULL)
SELECT r.txn_id AS refund_id, r.cust_key, r.txn_date AS refund_date, r.txn_amt AS refund_amt,
    p.txn_id AS purchase_id, p.txn_date AS purchase_date, (r.txn_date - p.txn_date)::INT AS days_to_refund
FROM named r LEFT JOIN named p
    ON p.cust_key = r.cust_key AND p.merchant = r.merchant AND p.txn_amt = -r.txn_amt
    AND p.txn_date BETWEEN r.txn_date - 90 AND r.txn_date
WHERE r.txn_amt < 0
QUALIFY row_number() OVER (PARTITION BY r.txn_id ORDER BY p.txn_date DESC, p.txn_id) = 1"""
