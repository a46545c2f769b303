"""Detect subscription price changes by linking runs of recurring payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, struct, when

from cardtally.operators.joins import skew_join
from cardtally.operators.ordering import GroupOrder
from cardtally.scratch import materialize

SUBSCRIPTION_KEY = ("cust_key", "merchant")


def detect_price_changes(
    runs: DataFrame, gap_days: tuple[int, int] = (27, 33)
) -> DataFrame:
    """Return one row per ``recurring_payments`` run that continues an earlier run for the same customer and merchant.

    A run continues another if it starts within ``gap_days`` of that run's end, at a different amount. If several
    earlier runs qualify, the closest in amount is chosen, with ties going to the cheaper one. ``started_on`` and
    ``change_no`` are derived by following the chain back to its first run.
    """
    chains = _resolve_chain_origins(_with_previous_run(runs, gap_days))
    return chains.selectExpr(
        *SUBSCRIPTION_KEY,
        "origin.first_date AS started_on",
        "change_no",
        "earlier.txn_amt AS old_amt",
        "earlier.last_date AS old_last_date",
        "run.txn_amt AS new_amt",
        "run.first_date AS change_date",
        "run.last_date",
        "run.charge_cnt",
    )


def _with_previous_run(runs: DataFrame, gap_days: tuple[int, int]) -> DataFrame:
    """Link each run to the qualifying earlier run that is closest in amount.

    Runs that end on a given day and their possible successors are scanned by amount, ascending and descending. This
    finds the nearest match on either side without an all-pairs join, however many runs a pooled account has.
    """
    run = struct("txn_amt", "first_date", "last_date", "charge_cnt").alias("run")
    candidates = runs.select(
        *SUBSCRIPTION_KEY,
        run,
        explode(lit([None, *range(gap_days[0], gap_days[1] + 1)])).alias("gap"),
    )
    candidates = candidates.withColumn("direction", explode(lit([1, -1]))).selectExpr(
        *SUBSCRIPTION_KEY,
        "run",
        "direction",
        "nvl(date_sub(run.first_date, gap), run.last_date) AS end_day",
        "run.txn_amt * direction AS place",
        "gap IS NULL AS ends",
    )
    scan_order = GroupOrder(
        [*SUBSCRIPTION_KEY, "end_day", "direction"], ["place", "ends"]
    )
    scanned = scan_order.running_least(
        scan_order.cut(candidates),
        passed=when(col("ends"), struct(-col("place"), "run")),
    )
    nearest_run = expr(
        "min_by(passed.run, struct(abs(passed.run.txn_amt - run.txn_amt), passed.run))"
    )
    return (
        scanned.filter("NOT ends AND passed IS NOT NULL")
        .groupBy(*SUBSCRIPTION_KEY, "run")
        .agg(nearest_run.alias("earlier"))
    )


def _resolve_chain_origins(links: DataFrame) -> DataFrame:
    """Add each chain's ``origin`` and the ``change_no`` by pointer jumping, doubling the distance every iteration."""
    chains = materialize(
        links.selectExpr("*", "earlier AS origin", "1 AS change_no", "true AS grew")
    )
    while not chains.filter("grew").isEmpty():
        ancestors = chains.selectExpr(
            *SUBSCRIPTION_KEY, "run AS origin", "origin AS beyond", "change_no AS steps"
        )
        extended_chains = skew_join(
            chains, ancestors, *SUBSCRIPTION_KEY, "origin", how="left"
        )
        update_exprs = (
            "nvl(beyond, origin) AS origin",
            "change_no + nvl(steps, 0) AS change_no",
            "steps > 0 AS grew",
        )
        chains = materialize(extended_chains.selectExpr(*links.columns, *update_exprs))
    return chains
