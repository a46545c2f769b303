"""Expected results of the ``profiling`` jobs, as DuckDB SQL."""

from cardtally.plans.layers_sql import (
    FITS_COLUMN_WIDTHS,
    SILVER_COLUMNS,
    SILVER_CTES,
    bronze,
    day,
    month,
    total,
)

PREVIEW_ROWS = """SELECT row_number() OVER (
        ORDER BY txn_id NULLS LAST, txn_date NULLS LAST, post_date NULLS LAST, txn_amt NULLS LAST,
            txn_desc NULLS LAST, cust_key NULLS LAST
    )::INT AS row_no, *, count(*) OVER () AS source_row_cnt
FROM raw_txns QUALIFY row_no <= 5"""

LARGEST_AMOUNTS = """SELECT DISTINCT txn_amt, dense_rank() OVER from_largest AS amount_rank,
    count(*) OVER (PARTITION BY txn_amt) AS txn_cnt, count(*) OVER from_largest AS rows_at_or_above,
    length(ltrim(split_part(txn_amt::VARCHAR, '.', 1), '-0'))::INT AS integer_digits
FROM raw_txns WHERE txn_amt IS NOT NULL
WINDOW from_largest AS (ORDER BY txn_amt DESC)"""

FIELD_LENGTHS = """WITH texts AS (
    UNPIVOT (SELECT * EXCLUDE (txn_amt) FROM raw_txns) ON COLUMNS(*) INTO NAME column_name VALUE text
), widths(column_name, width) AS (
    VALUES ('txn_id', 36), ('txn_date', 10), ('post_date', 10), ('txn_desc', 100), ('cust_key', 16)
)
SELECT column_name, text_length, count(*) AS row_cnt, text_length > width AS over_width,
    rank() OVER (PARTITION BY column_name ORDER BY text_length DESC)::INT AS length_rank
FROM (SELECT column_name, length(text)::INT AS text_length FROM texts) JOIN widths USING (column_name)
GROUP BY column_name, text_length, width"""

DATA_QUALITY_REPORT = f"""WITH checked AS (
    SELECT *, {day("txn_date")} AS made, {day("post_date")} AS posted, count(txn_id) OVER (PARTITION BY txn_id) AS uses
    FROM raw_txns
), counts AS (
    SELECT count(*) AS row_cnt,
        count(*) - count(txn_id) AS id_missing,
        count(*) FILTER (uses > 1) AS id_repeated,
        count(*) FILTER (NOT {FITS_COLUMN_WIDTHS}) AS too_long,
        count(*) - count(made) AS txn_date_unusable,
        count(*) - count(posted) AS post_date_unusable,
        count(*) FILTER (posted < made) AS posted_early,
        count(*) FILTER (made IS NOT NULL AND made NOT IN (SELECT cal_day FROM work_calendar)
            OR posted IS NOT NULL AND posted NOT IN (SELECT cal_day FROM work_calendar)) AS off_calendar,
        count(*) - count(txn_amt) AS amount_missing,
        count(*) FILTER (regexp_full_match(coalesce(txn_desc, ''), ' *')) AS desc_blank,
        count(*) FILTER (NOT regexp_full_match(coalesce(cust_key, ''), 'CUST[0-9]{{12}}')) AS customer_malformed
    FROM checked
)
SELECT check_name, failed_cnt, row_cnt
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (row_cnt)) INTO NAME check_name VALUE failed_cnt)"""

CALENDAR_COVERAGE = f"""WITH {bronze()}, missing AS (
    SELECT txn_date AS missing_day FROM bronze UNION SELECT post_date FROM bronze
    EXCEPT SELECT cal_day FROM work_calendar
)
SELECT missing_day,
    CASE WHEN missing_day < (SELECT min(cal_day) FROM work_calendar) THEN 'before'
        WHEN missing_day > (SELECT max(cal_day) FROM work_calendar) THEN 'after' ELSE 'inside' END AS gap_kind,
    (SELECT count(*) FROM bronze WHERE txn_date = missing_day) AS as_txn_date_cnt,
    (SELECT count(*) FROM bronze WHERE post_date = missing_day) AS as_post_date_cnt
FROM missing WHERE missing_day IS NOT NULL"""

MERGE_KEY_AUDIT = f"""WITH {SILVER_CTES}
SELECT txn_id, count(*) AS row_cnt, count(DISTINCT row({SILVER_COLUMNS})) AS version_cnt,
    concat_ws(',',
        IF(count(DISTINCT [txn_date]) > 1, 'txn_date', NULL),
        IF(count(DISTINCT [post_date]) > 1, 'post_date', NULL),
        IF(count(DISTINCT [txn_amt]) > 1, 'txn_amt', NULL),
        IF(count(DISTINCT [desc_cleaned]) > 1, 'desc_cleaned', NULL),
        IF(count(DISTINCT [cust_key]) > 1, 'cust_key', NULL)
    ) AS differing_columns
FROM silver WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) > 1"""

LAYER_RECONCILIATION = f"""WITH {SILVER_CTES}, fates AS (
    SELECT txn_date, txn_amt,
        CASE WHEN txn_id IS NULL THEN 'gold'
            WHEN count(DISTINCT row({SILVER_COLUMNS})) OVER (PARTITION BY txn_id) > 1 THEN 'conflict'
            WHEN row_number() OVER (PARTITION BY txn_id) > 1 THEN 'repeat' ELSE 'gold' END AS fate
    FROM silver
    UNION ALL
    SELECT {day("txn_date")}, txn_amt, 'too_long' FROM raw_txns WHERE NOT {FITS_COLUMN_WIDTHS}
)
SELECT {month("txn_date")} AS txn_month, count(*) AS raw_cnt, count(*) FILTER (fate = 'too_long') AS too_long_cnt,
    count(*) FILTER (fate = 'conflict') AS conflict_cnt, count(*) FILTER (fate = 'repeat') AS repeat_cnt,
    count(*) FILTER (fate = 'gold') AS gold_cnt, {total("txn_amt")} AS raw_amt,
    {total("txn_amt", "fate = 'gold'")} AS gold_amt
FROM fates GROUP BY txn_month"""
