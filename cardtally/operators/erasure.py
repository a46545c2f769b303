"""Flag rows covered by customer erasure (right to be forgotten) requests. Keys must match exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cardtally.operators.joins import skew_join


def mark_requested(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``erased``, true if cust_key is in ``requests``. Null, duplicate and unmatched requests have no effect."""
    requested_keys = requests.select("cust_key", lit(True).alias("erased")).distinct()
    return skew_join(rows, requested_keys, "cust_key", how="left").fillna(
        {"erased": False}
    )


def mark_requested_versions(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply ``mark_requested``, then flag versions with a null cust_key that share a txn_id with a flagged version."""
    flagged = mark_requested(history, requests)
    erased_txn_ids = (
        flagged.filter("erased").select("txn_id", lit(True).alias("_linked")).distinct()
    )
    joined = skew_join(flagged, erased_txn_ids, "txn_id", how="left")
    return joined.withColumn(
        "erased", expr("erased OR cust_key IS NULL AND _linked IS TRUE")
    ).drop("_linked")
