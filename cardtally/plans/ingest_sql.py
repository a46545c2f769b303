"""DuckDB reference queries that define the expected results of the ``ingest`` jobs."""

from cardtally.plans.layers_sql import bronze, day, total

CSV_LINES = """filled AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda field: nullif(
                IF(field LIKE '"%', replace(regexp_extract(field, '"((?:[^"]|"")*)', 1), '""', '"'), field), ''
            )
        ) AS fields
    FROM txn_csv_lines WHERE NOT regexp_full_match(line_text, '[ \\t]*')
), records AS (SELECT * FROM filled WHERE NOT is_header AND len(fields) = 6)"""

DELIVERED_BRONZE = f"""{CSV_LINES}, delivered AS (
    SELECT file_id, fields[1] AS txn_id, fields[2] AS txn_date, fields[3] AS post_date,
        IF(regexp_full_match(fields[4], '-?[0-9]+([.][0-9]+)?'),
            TRY_CAST(TRY_CAST(fields[4] AS DECIMAL(30, 2)) AS DECIMAL(10, 2)), NULL) AS txn_amt,
        fields[5] AS txn_desc, fields[6] AS cust_key
    FROM records
), {bronze("delivered")}"""

INGEST_BRONZE = f"WITH {bronze()} SELECT * FROM bronze"

INGEST_CSV_FILES = f"WITH {DELIVERED_BRONZE} SELECT * FROM bronze"

APPEND_DELIVERIES = f"""WITH {DELIVERED_BRONZE}, bodies AS (
    SELECT file_id, (SELECT coalesce(list(line_text ORDER BY line_no), []) FROM filled f
                     WHERE f.file_id = files.file_id AND NOT is_header) AS body
    FROM (SELECT DISTINCT file_id FROM txn_csv_lines) files
), firsts AS (SELECT file_id, len(body) AS line_cnt, min(file_id) OVER (PARTITION BY body) AS first_file_id FROM bodies)
SELECT f.file_id, IF(f.file_id = first_file_id, 'loaded', 'resent') AS load_status, first_file_id,
    count(b.file_id) AS appended_cnt, IF(f.file_id = first_file_id, line_cnt - count(b.file_id), 0) AS rejected_cnt,
    {total("txn_amt")} AS amount_total
FROM firsts f LEFT JOIN bronze b ON b.file_id = f.file_id AND b.file_id = first_file_id
GROUP BY f.file_id, first_file_id, line_cnt"""

CSV_RAW_SCAN = f"""WITH {CSV_LINES}
SELECT file_id, fields[1] AS c0, fields[2] AS c1, fields[3] AS c2, fields[4] AS c3, fields[5] AS c4, fields[6] AS c5
FROM filled"""

CSV_TYPE_INFERENCE = f"""WITH {CSV_LINES},
columns AS (SELECT file_id, fields AS header, unnest(range(1, 7))::INT AS field_no FROM filled WHERE is_header),
cells AS (
    SELECT file_id, field_no, header[field_no] AS header_name, line_no, fields[field_no] AS cell
    FROM columns LEFT JOIN records USING (file_id)
)
SELECT file_id, field_no, header_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count({day("cell")}) THEN 'date'
        WHEN count(*) FILTER (regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
        WHEN count(*) FILTER (regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) THEN 'decimal'
        ELSE 'string'
    END AS inferred_type,
    count(line_no) AS record_cnt, count(line_no) - count(cell) AS null_cnt
FROM cells GROUP BY file_id, field_no, header_name"""
