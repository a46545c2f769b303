"""DuckDB reference queries that define the expected output of the ``cleaning`` jobs."""

from cardtally.functions.patterns import (
    COUNTRY_PATTERN,
    PHONE_PATTERN,
    POSTCODE_PATTERN,
)
from cardtally.plans.layers_sql import (
    CHECKPOINT_STEPS,
    DESCRIPTIONS,
    SILVER_COLUMNS,
    SILVER_CTES,
    bronze,
    clean_text_sql,
    rules,
)

_DESCRIPTION_CTES = f"{rules()}, {bronze()}, {DESCRIPTIONS}"

SILVER_TRANSACTIONS = f"WITH {SILVER_CTES} SELECT {SILVER_COLUMNS} FROM silver"

SILVER_BY_DICTIONARY = SILVER_TRANSACTIONS

SILVER_BY_CHECKPOINT = f"""WITH RECURSIVE {_DESCRIPTION_CTES}, {CHECKPOINT_STEPS}
SELECT {SILVER_COLUMNS}, coalesce(regex_chkpt, 0) AS regex_chkpt, coalesce(step_cnt, 0) AS step_cnt
FROM bronze LEFT JOIN walked USING (txn_desc)"""

STANDARD_CLEANING = f"""WITH {bronze()}, {DESCRIPTIONS}
SELECT *, regexp_replace(txn_desc, '{PHONE_PATTERN}', '', 'g') AS without_phones,
    regexp_replace(without_phones, '{POSTCODE_PATTERN}', '', 'g') AS without_postcodes,
    regexp_replace(without_postcodes, '{COUNTRY_PATTERN}', '', 'g') AS without_country,
    replace(without_country, '  ', ' ') AS desc_cleaned
FROM descriptions"""

APPLY_NEXT_RULE = f"""WITH RECURSIVE {_DESCRIPTION_CTES}, {CHECKPOINT_STEPS}
SELECT b.* REPLACE (coalesce(text_after, b.txn_desc) AS txn_desc), coalesce(priority, 0) AS regex_chkpt, rule_no
FROM bronze b LEFT JOIN steps s ON s.txn_desc = b.txn_desc AND step_no = 1"""

CLEAN_TO_FIXPOINT = f"""WITH RECURSIVE {_DESCRIPTION_CTES}, passes AS (
    SELECT txn_desc, txn_cnt, txn_desc AS text, 0 AS pass_no FROM descriptions
    UNION ALL
    SELECT txn_desc, txn_cnt, next_text, pass_no + 1
    FROM (SELECT *, {clean_text_sql("text")} AS next_text FROM passes) WHERE next_text <> text
)
SELECT txn_desc, arg_max(text, pass_no) AS desc_cleaned, max(pass_no) AS pass_cnt, txn_cnt
FROM passes GROUP BY txn_desc, txn_cnt"""


def _extract_field_sql(source: str, rule_name: str, output_column: str) -> str:
    return f"""SELECT * EXCLUDE (regex, remainder),
        IF(regexp_matches(remainder, regex), regexp_extract(remainder, regex), NULL) AS {output_column},
        coalesce(regexp_replace(remainder, regex, '', 'g'), remainder) AS remainder
    FROM (
        SELECT *, (SELECT arg_min(regex, rule_no) FROM rules WHERE rule_name = '{rule_name}') AS regex FROM {source}
    )"""


FIELDS = f"""whole AS (SELECT *, txn_desc AS remainder FROM descriptions),
no_phone AS ({_extract_field_sql("whole", "phone_number", "phone")}),
no_postcode AS ({_extract_field_sql("no_phone", "post_code", "postcode")}),
no_country AS ({_extract_field_sql("no_postcode", "country_suffix", "country")}),
fields AS (
    SELECT txn_desc, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone,
        replace(postcode, ' ', '') AS postcode, replace(country, ' ', '') AS country, remainder, txn_cnt
    FROM no_country
)"""

DESCRIPTION_FIELDS = f"WITH {_DESCRIPTION_CTES}, {FIELDS} SELECT * FROM fields"

RULE_CHANGE_BACKFILL = f"""WITH {_DESCRIPTION_CTES}, {rules("clean_rules_next", "next_rules")}
SELECT txn_id, txn_date, txn_desc, old_cleaned, new_cleaned
FROM bronze JOIN (
    SELECT txn_desc, {clean_text_sql("txn_desc")} AS old_cleaned, {clean_text_sql("txn_desc", "next_rules")} AS new_cleaned
    FROM descriptions
) USING (txn_desc)
WHERE old_cleaned <> new_cleaned"""

RULE_MATCHES = f"""WITH {_DESCRIPTION_CTES}
SELECT txn_desc, coalesce(rule_no, 0) AS rule_no, rule_name,
    coalesce(len(regexp_extract_all(txn_desc, regex)), 0)::INT AS match_cnt,
    coalesce(rules.rule_no = min(rules.rule_no) OVER (PARTITION BY txn_desc), false) AS is_first, txn_cnt
FROM descriptions LEFT JOIN rules ON priority > 0 AND regexp_matches(txn_desc, regex)"""

CLEANING_TRACE = f"WITH RECURSIVE {_DESCRIPTION_CTES}, {CHECKPOINT_STEPS} SELECT * FROM steps WHERE step_no > 0"

ROWS_NEEDING_CLEANING = f"""WITH {SILVER_CTES}
SELECT {SILVER_COLUMNS}, first_rule_no, rule_cnt
FROM silver JOIN (
    SELECT desc_cleaned, min(rule_no) AS first_rule_no, count(*)::INT AS rule_cnt
    FROM (SELECT DISTINCT desc_cleaned FROM silver) JOIN rules ON regexp_matches(desc_cleaned, regex)
    GROUP BY desc_cleaned
) USING (desc_cleaned)"""

RULE_EFFECTS = f"""WITH RECURSIVE {_DESCRIPTION_CTES}, turns AS (
    SELECT txn_desc, txn_cnt, 0 AS rule_no, txn_desc AS text_before, txn_desc AS text_after FROM descriptions
    UNION ALL
    SELECT txn_desc, txn_cnt, r.rule_no, text_after, regexp_replace(text_after, regex, '', 'g')
    FROM turns t JOIN rules r ON r.rule_no = t.rule_no + 1
)
SELECT rule_no, rule_name, coalesce(sum(txn_cnt), 0)::BIGINT AS rows_changed, count(txn_desc) AS descriptions_changed,
    coalesce(sum(txn_cnt * (length(text_before) - length(text_after))), 0)::BIGINT AS chars_removed,
    coalesce(sum(txn_cnt) FILTER (regexp_full_match(text_after, ' *')), 0)::BIGINT AS rows_emptied
FROM rules LEFT JOIN (SELECT * FROM turns WHERE text_before <> text_after) USING (rule_no)
GROUP BY rule_no, rule_name"""

RULE_ORDER_CONFLICTS = f"""WITH {_DESCRIPTION_CTES},
pairs AS (
    SELECT a.rule_no AS rule_a, b.rule_no AS rule_b, a.regex AS regex_a, b.regex AS regex_b
    FROM rules a JOIN rules b ON a.rule_no < b.rule_no
), touched AS (
    SELECT DISTINCT pairs.*, txn_desc, txn_cnt
    FROM descriptions JOIN rules ON regexp_matches(txn_desc, regex) JOIN pairs ON rule_no IN (rule_a, rule_b)
), conflicts AS (
    SELECT * FROM touched
    WHERE regexp_replace(regexp_replace(txn_desc, regex_a, '', 'g'), regex_b, '', 'g')
        <> regexp_replace(regexp_replace(txn_desc, regex_b, '', 'g'), regex_a, '', 'g')
)
SELECT rule_a, rule_b, coalesce(sum(txn_cnt), 0)::BIGINT AS txn_cnt, count(txn_desc) AS description_cnt,
    min(txn_desc) AS example_desc
FROM pairs LEFT JOIN conflicts USING (rule_a, rule_b) GROUP BY rule_a, rule_b"""

CLEANING_METHOD_DIFF = f"""WITH RECURSIVE {_DESCRIPTION_CTES}, {CHECKPOINT_STEPS}
SELECT * FROM (
    SELECT txn_desc, {clean_text_sql("txn_desc")} AS by_all_rules, desc_cleaned AS by_checkpoint, txn_cnt
    FROM descriptions JOIN walked USING (txn_desc)
) WHERE by_all_rules <> by_checkpoint"""
