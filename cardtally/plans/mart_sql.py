"""DuckDB reference queries defining the expected output of the ``mart`` jobs."""

from cardtally.plans.layers_sql import GOLD_CTES, bronze, gold, merchant, silver


def _dimension_sql(natural_key: str, surrogate_key: str) -> str:
    return f"""(SELECT {natural_key}, row_number() OVER (ORDER BY min(load_no), {natural_key}) AS {surrogate_key}
    FROM loaded WHERE {natural_key} IS NOT NULL GROUP BY {natural_key})"""


REPORTING_MART = f"""WITH {GOLD_CTES},
{bronze("raw_txns_prev", "old_bronze")}, {silver("old_bronze", "old_silver")}, {gold("old_silver", "old_gold")},
loaded AS (
    SELECT *, {merchant("txn_desc")} AS merchant
    FROM (SELECT 1 AS load_no, * FROM old_gold UNION ALL SELECT 2, * FROM gold)
)
SELECT txn_id, txn_date, post_date, delay, txn_amt,
    coalesce(customer_no, 0) AS customer_no, cust_key, coalesce(merchant_no, 0) AS merchant_no, merchant
FROM loaded LEFT JOIN {_dimension_sql("cust_key", "customer_no")} USING (cust_key)
LEFT JOIN {_dimension_sql("merchant", "merchant_no")} USING (merchant)
WHERE load_no = 2"""
