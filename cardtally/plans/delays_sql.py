"""DuckDB reference queries that define the expected results of the ``delays`` jobs."""

from cardtally.plans.layers_sql import (
    DELAY_BY_COUNT,
    HOLIDAY_COUNT,
    GOLD_CTES,
    WINDOWS,
    bronze,
    calendar,
    delay,
    merchant,
    month,
    total,
)

WEEK_END = "(SELECT min(week_end) FROM week_ends WHERE week_end BETWEEN txn_date AND txn_date + 6)"

CALENDAR_POSITIONS = f"""WITH {bronze()}, {calendar()}, {WINDOWS}
SELECT txn_id, txn_date, post_date,
    (SELECT seq FROM calendar WHERE cal_day = txn_date) AS txn_seq,
    (SELECT seq FROM calendar WHERE cal_day = post_date) AS post_seq,
    EXISTS (SELECT 1 FROM calendar WHERE cal_day = txn_date AND is_nonworking = 'Y') AS nonworking_start,
    {HOLIDAY_COUNT} AS holiday_count, {WEEK_END} AS week_end
FROM bronze"""

DELAY_METHOD_DIFF = f"""WITH {bronze()}, {calendar()}, pairs AS (
    SELECT txn_date, post_date, count(*) AS txn_cnt FROM bronze
    WHERE txn_date IS NOT NULL AND post_date IS NOT NULL GROUP BY txn_date, post_date
)
SELECT * FROM (
    SELECT txn_date, post_date, {DELAY_BY_COUNT} AS delay_by_count, {delay()} AS delay_by_seq,
        CASE WHEN txn_date NOT IN (SELECT cal_day FROM calendar) OR post_date NOT IN (SELECT cal_day FROM calendar)
            THEN 'off_calendar' WHEN post_date < txn_date THEN 'backward' ELSE 'calendar_gap' END AS reason,
        txn_cnt
    FROM pairs
) WHERE delay_by_count IS DISTINCT FROM delay_by_seq"""

DELAY_DISTRIBUTION = f"""WITH {GOLD_CTES}, measured AS (
    SELECT *, {month("txn_date")} AS txn_month, cume_dist() OVER (PARTITION BY txn_month ORDER BY delay) AS share
    FROM gold JOIN calendar ON cal_day = txn_date WHERE delay IS NOT NULL
)
SELECT txn_month, delay, count(*) AS txn_cnt, {total("txn_amt")} AS total_amt,
    count(*) FILTER (is_nonworking = 'Y') AS nonworking_start_cnt, max(share) AS cumulative_share
FROM measured GROUP BY txn_month, delay"""

MERCHANT_DELAY_STATS = f"""WITH {GOLD_CTES}
SELECT merchant, count(*) AS txn_cnt, avg(delay) AS mean_delay,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_delay,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM (SELECT {merchant("txn_desc")} AS merchant, delay FROM gold)
WHERE merchant IS NOT NULL AND delay >= 0 GROUP BY merchant"""

OVERDUE_POSTINGS = f"""WITH {GOLD_CTES}, deadlines AS (
    SELECT made.cal_day AS txn_date, list(later.cal_day ORDER BY later.cal_day)[3] AS due_date
    FROM calendar made JOIN calendar later ON later.cal_day > made.cal_day AND later.is_nonworking = 'N'
    GROUP BY made.cal_day
), judged AS (
    SELECT *, IF(post_date IS NULL OR post_date > DATE '2020-12-31', 'pending', 'posted') AS posting_status,
        IF(posting_status = 'posted', post_date, DATE '2020-12-31') AS end_date
    FROM gold JOIN deadlines USING (txn_date)
)
SELECT txn_id, cust_key, txn_date, post_date, txn_amt, due_date, posting_status,
    (SELECT count(*) FROM calendar
     WHERE is_nonworking = 'N' AND cal_day > due_date AND cal_day <= end_date)::INT AS working_days_over
FROM judged WHERE end_date > due_date"""

UNPOSTED_BACKLOG = f"""WITH {GOLD_CTES}
SELECT cal_day, count(txn_date) AS open_cnt, {total("txn_amt")} AS open_amt,
    count(*) FILTER (cal_day - txn_date > 7) AS aged_cnt
FROM calendar LEFT JOIN gold ON txn_date <= cal_day AND coalesce(post_date, 'infinity'::DATE) > cal_day
GROUP BY cal_day"""

SPEND_ROLLUP = f"""WITH {GOLD_CTES}, labelled AS (
    SELECT cust_key, txn_amt, {month("txn_date")} AS month_label,
        CASE is_nonworking WHEN 'N' THEN 'working' WHEN 'Y' THEN 'nonworking' ELSE 'unknown' END AS day_label,
        CASE WHEN delay IS NULL THEN 'unknown' WHEN delay > 3 THEN 'slow' WHEN delay > 0 THEN 'normal'
            WHEN delay = 0 THEN 'same_day' ELSE 'backward' END AS speed_label
    FROM gold LEFT JOIN calendar ON cal_day = txn_date
)
SELECT coalesce(month_label, 'all') AS txn_month, coalesce(day_label, 'all') AS day_kind,
    coalesce(speed_label, 'all') AS posting_speed, count(*) AS txn_cnt, count(DISTINCT cust_key) AS customer_cnt,
    {total("txn_amt")} AS total_amt
FROM labelled GROUP BY CUBE (month_label, day_label, speed_label) HAVING count(*) > 0"""
