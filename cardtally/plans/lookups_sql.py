"""DuckDB reference queries defining the expected output of the ``lookups`` jobs."""

from cardtally.plans.layers_sql import WINDOWS, calendar, rules

LOAD_RULES = f"WITH {rules()} SELECT * FROM rules"

LOAD_CALENDARS = f"WITH {calendar()} SELECT * FROM calendar"

BUILD_CALENDAR = """SELECT cal_day,
    IF(isodow(cal_day) > 5 OR cal_day IN (SELECT holiday_date FROM holiday_notices), 'Y', 'N') AS is_nonworking
FROM (SELECT unnest(generate_series(DATE '2021-05-03', DATE '2025-12-28', INTERVAL 1 DAY))::DATE AS cal_day)"""

PERIOD_BOUNDS = f"""WITH {calendar()}, {WINDOWS}
SELECT cal_day AS run_date, n, curr_start, curr_end, curr_end::VARCHAR AS curr_end_text, prev_start, prev_end
FROM calendar JOIN windows USING (wk_seq)"""
