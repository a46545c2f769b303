"""DuckDB reference queries defining the expected output of the ``merchants`` jobs."""

from cardtally.plans.cleaning_sql import FIELDS
from cardtally.plans.delays_sql import WEEK_END
from cardtally.plans.layers_sql import (
    DESCRIPTIONS,
    SILVER_CTES,
    WINDOWS,
    calendar,
    total,
)

_SALES = f"{SILVER_CTES}, sales AS (SELECT * FROM silver WHERE merchant IS NOT NULL)"

MERCHANT_DIRECTORY = f"""WITH {_SALES}
SELECT merchant, count(DISTINCT txn_desc) AS spelling_cnt, count(*) AS txn_cnt,
    count(DISTINCT cust_key) AS customer_cnt, {total("txn_amt")} AS total_amt,
    min(txn_date) AS first_date, max(txn_date) AS last_date
FROM sales GROUP BY merchant"""

WEEKLY_TOP_MERCHANTS = f"""WITH {_SALES}, {calendar()}, {WINDOWS}, weekly AS (
    SELECT week_end, merchant, {total("txn_amt")} AS total_amt, count(*) AS txn_cnt,
        count(DISTINCT cust_key) AS customer_cnt
    FROM (SELECT *, {WEEK_END} AS week_end FROM sales) WHERE week_end IS NOT NULL GROUP BY week_end, merchant
)
SELECT week_end, row_number() OVER (PARTITION BY week_end ORDER BY total_amt DESC, merchant)::INT AS spend_rank,
    * EXCLUDE (week_end)
FROM weekly QUALIFY spend_rank <= 10"""

MERCHANT_CLUSTERS = f"""WITH RECURSIVE {_SALES}, {DESCRIPTIONS}, {FIELDS},
phones AS (SELECT DISTINCT merchant, phone FROM sales JOIN fields USING (txn_desc)),
links AS MATERIALIZED (
    SELECT DISTINCT a.merchant AS one, b.merchant AS other FROM phones a JOIN phones b USING (phone)
),
sizes AS (SELECT merchant AS member, count(*) AS txn_cnt FROM sales GROUP BY merchant),
reached AS (
    SELECT member AS merchant, member FROM sizes
    UNION
    SELECT merchant, other FROM reached JOIN links ON member = one
)
SELECT merchant, first(member ORDER BY txn_cnt DESC, member) AS cluster_name, count(*) AS merchant_cnt,
    sum(txn_cnt)::BIGINT AS cluster_txn_cnt
FROM reached JOIN sizes USING (member) GROUP BY merchant"""

MERCHANT_AFFINITY = f"""WITH {_SALES}, uses AS (
    SELECT *, count(*) OVER (PARTITION BY merchant) AS own_cnt, count(DISTINCT cust_key) OVER () AS all_cnt
    FROM (SELECT DISTINCT cust_key, merchant FROM sales WHERE cust_key IS NOT NULL)
)
SELECT a.merchant AS merchant_a, b.merchant AS merchant_b, count(*) AS shared_cnt,
    a.own_cnt AS a_cnt, b.own_cnt AS b_cnt, count(*) * a.all_cnt / (a.own_cnt * b.own_cnt) AS lift
FROM uses a JOIN uses b ON a.cust_key = b.cust_key AND a.merchant < b.merchant
GROUP BY a.merchant, b.merchant, a.own_cnt, b.own_cnt, a.all_cnt HAVING count(*) >= 3 AND count(*) * 100 >= a.all_cnt"""

SIMILAR_MERCHANTS = f"""WITH {_SALES}, trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY merchant) AS size FROM (
        SELECT DISTINCT merchant, substring(merchant, unnest(range(1, length(merchant) - 1)), 3) AS trigram
        FROM (SELECT DISTINCT merchant FROM sales)
    )
)
SELECT a.merchant AS merchant_a, b.merchant AS merchant_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams a JOIN trigrams b ON a.trigram = b.trigram AND a.merchant < b.merchant
GROUP BY a.merchant, b.merchant, a.size, b.size HAVING count(*) * 10 >= 7 * (a.size + b.size - count(*))"""
