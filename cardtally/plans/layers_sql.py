"""DuckDB common table expressions (CTEs) for the data layers, shared by the other ``*_sql`` modules.

This SQL favours obvious correctness over speed, and deliberately differs from the Spark implementation.
"""

from __future__ import annotations


def day(text_expr: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd date."""
    return (
        f"CASE WHEN regexp_full_match({text_expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text_expr} >= '0001' "
        f"THEN TRY_CAST({text_expr} AS DATE) END"
    )


def month(date_expr: str) -> str:
    """Return SQL that formats a date as yyyy-MM, or 'unknown' if it is null."""
    return f"coalesce(left({date_expr}::VARCHAR, 7), 'unknown')"


def total(amount_expr: str, condition: str = "true") -> str:
    """Return SQL that sums the amounts matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({amount_expr}) FILTER ({condition}), 0)::DECIMAL(20, 2)"


def clean_text_sql(text_expr: str, rules_cte: str = "rules") -> str:
    """Return SQL that applies every rule in ``rules_cte`` and then collapses double spaces."""
    reducer = "lambda so_far, regex: regexp_replace(so_far, regex, '', 'g')"
    return f"replace(list_reduce(list_prepend({text_expr}, (SELECT regexes FROM {rules_cte}_list)), {reducer}), '  ', ' ')"


def merchant(text_expr: str) -> str:
    """Return SQL for the merchant name of a cleaned text; DuckDB's upper() alone does not expand the sharp s to SS."""
    return f"nullif(upper(replace(trim(regexp_replace({text_expr}, ' +', ' ', 'g'), ' '), 'ß', 'ss')), '')"


FITS_COLUMN_WIDTHS = """(coalesce(length(txn_id), 0) <= 36 AND coalesce(length(rtrim(txn_desc, ' ')), 0) <= 100
    AND coalesce(length(cust_key), 0) <= 16)"""


def rules(source: str = "clean_rules", name: str = "rules") -> str:
    """Return CTEs for the valid rules in ``source``, as rows and as a single list of patterns."""
    return f"""{name} AS (
    SELECT row_number() OVER (ORDER BY priority, rule_name NULLS LAST, regex)::INT AS rule_no, *
    FROM (SELECT DISTINCT rule_name, priority, regex FROM {source})
    WHERE priority IS NOT NULL AND regex <> '' AND TRY(regexp_matches('', regex)) IS NOT NULL
), {name}_list AS (SELECT coalesce(list(regex ORDER BY rule_no), []) AS regexes FROM {name})"""


def calendar(source: str = "work_calendar", name: str = "calendar") -> str:
    """Return a CTE with one row per day in ``source``, including its non-working flag and ordinals."""
    return f"""{name} AS (
    SELECT cal_day, IF(idle, 'Y', 'N') AS is_nonworking,
        (count(*) FILTER (NOT idle) OVER (ORDER BY cal_day))::INT AS seq,
        (date_diff('day', date_trunc('week', min(cal_day) OVER ()), cal_day) // 7 + 1)::INT AS wk_seq
    FROM (SELECT cal_day, count(*) FILTER (is_nonworking = 'Y') > 0 AS idle FROM {source} GROUP BY cal_day)
)"""


def bronze(source: str = "raw_txns", name: str = "bronze") -> str:
    """Return a CTE with the typed rows of ``source`` that fit the column widths."""
    return f"""{name} AS (
    SELECT * REPLACE ({day("txn_date")} AS txn_date, {day("post_date")} AS post_date, rtrim(txn_desc, ' ') AS txn_desc)
    FROM {source} WHERE {FITS_COLUMN_WIDTHS}
)"""


def silver(source: str = "bronze", name: str = "silver") -> str:
    """Return a CTE that adds ``desc_cleaned`` and ``merchant`` to the rows of ``source``."""
    return f"""{name} AS (
    SELECT *, {merchant("desc_cleaned")} AS merchant
    FROM {source} LEFT JOIN (
        SELECT txn_desc, {clean_text_sql("txn_desc")} AS desc_cleaned FROM (SELECT DISTINCT txn_desc FROM {source})
    ) USING (txn_desc)
)"""


def delay(cte: str = "calendar") -> str:
    """Return SQL for the posting delay: the difference between the working-day ordinals of post_date and txn_date."""
    return f"(SELECT seq FROM {cte} WHERE cal_day = post_date) - (SELECT seq FROM {cte} WHERE cal_day = txn_date)"


SILVER_COLUMNS = "txn_id, txn_date, post_date, txn_amt, desc_cleaned, cust_key"
GOLD_COLUMNS = f"txn_id, txn_date, post_date, {delay()} AS delay, txn_amt, desc_cleaned AS txn_desc, cust_key"


def gold(source: str = "silver", name: str = "gold") -> str:
    """Return a CTE that builds the gold layer from the silver rows in ``source``."""
    return f"""{name} AS (
    SELECT {GOLD_COLUMNS} FROM (
        SELECT * FROM (SELECT DISTINCT {SILVER_COLUMNS} FROM {source} WHERE txn_id IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY txn_id) = 1
        UNION ALL
        SELECT {SILVER_COLUMNS} FROM {source} WHERE txn_id IS NULL
    )
)"""


HOLIDAY_COUNT = """(SELECT count(*) FROM calendar
    WHERE is_nonworking = 'Y' AND cal_day BETWEEN txn_date AND post_date)::INT"""
DELAY_BY_COUNT = f"""IF(txn_date = post_date, 0, post_date - txn_date - {HOLIDAY_COUNT}
    + (SELECT count(*) FROM calendar WHERE is_nonworking = 'Y' AND cal_day = txn_date))::INT"""

DESCRIPTIONS = """descriptions AS (
    SELECT txn_desc, count(*) AS txn_cnt FROM bronze WHERE txn_desc IS NOT NULL GROUP BY txn_desc
)"""

# The checkpoint cleaning method, one row per step. Requires WITH RECURSIVE.
CHECKPOINT_STEPS = """steps AS (
    SELECT txn_desc, 0 AS step_no, NULL::INT AS rule_no, 0 AS priority, NULL::VARCHAR AS text_before,
        txn_desc AS text_after, NULL::VARCHAR AS first_match
    FROM descriptions
    UNION ALL
    SELECT s.txn_desc, s.step_no + 1, r.rule_no, r.priority, s.text_after,
        regexp_replace(s.text_after, r.regex, '', 'g'), regexp_extract(s.text_after, r.regex)
    FROM steps s JOIN rules r ON r.priority > s.priority AND regexp_matches(s.text_after, r.regex)
    QUALIFY row_number() OVER (PARTITION BY s.txn_desc ORDER BY r.rule_no) = 1
), walked AS (
    SELECT txn_desc, replace(arg_max(text_after, step_no), '  ', ' ') AS desc_cleaned,
        max(priority) AS regex_chkpt, max(step_no) AS step_cnt
    FROM steps GROUP BY txn_desc
)"""

WINDOWS = """week_ends AS (SELECT wk_seq, max(cal_day) AS week_end FROM calendar GROUP BY wk_seq),
windows AS (
    SELECT wk_seq, n, week_end - (7 * n - 1)::INT AS curr_start, week_end AS curr_end,
        (curr_start - INTERVAL 1 YEAR)::DATE AS prev_start, (week_end - INTERVAL 1 YEAR)::DATE AS prev_end
    FROM (SELECT *, unnest([4, 9, 13, 26, 52])::SMALLINT AS n FROM week_ends)
)"""


def run_week_predicate(run_date: str) -> str:
    """Return a predicate that filters ``windows`` to those ending in the week of ``run_date``."""
    return f"date_trunc('week', curr_end) = date_trunc('week', DATE '{run_date}')"


IN_CURRENT = "txn_date BETWEEN curr_start AND curr_end"
IN_PREVIOUS = "txn_date BETWEEN prev_start AND prev_end"


def panel(
    window_filter: str = run_week_predicate("2020-08-27"),
    source: str = "bronze",
    name: str = "panel",
) -> str:
    """Return a CTE that builds the panel from ``source`` for the windows matching ``window_filter``."""
    return f"""{name} AS (
    WITH wanted AS (SELECT * FROM windows WHERE {window_filter})
    SELECT cust_key, n, curr_end AS last_day_of_curr_wk, sum(txn_amt)::DECIMAL(20, 2) AS total_spent_amt,
        count(DISTINCT txn_date)::INT AS total_active_days, count(*)::INT AS total_txn_cnt
    FROM {source} JOIN wanted ON {IN_CURRENT}
    SEMI JOIN (SELECT cust_key, n, curr_end FROM {source} JOIN wanted ON {IN_PREVIOUS}) USING (cust_key, n, curr_end)
    GROUP BY cust_key, n, curr_end
)"""


SILVER_CTES = f"{rules()}, {bronze()}, {silver()}"
GOLD_CTES = f"{SILVER_CTES}, {calendar()}, {gold()}"
PANEL_CTES = f"{bronze()}, {calendar()}, {WINDOWS}, {panel()}"
