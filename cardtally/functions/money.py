"""Column expressions for monetary amounts, which stay exact decimals throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cardtally.schemas import AMOUNT, TOTAL

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal string, rounding HALF_UP to two places; return null on invalid input or overflow."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast(AMOUNT))


def coalesce_to_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to the ``TOTAL`` type, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Sum ``amount`` over a group, ignoring nulls and returning 0 if there are no values."""
    return coalesce_to_zero(F.sum(amount))


def sum_amount_if(condition: Column, amount: str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are no values."""
    return total(when(condition, col(amount)))


def growth_rate(amount: Column, baseline: Column) -> Column:
    """Return the relative change from ``baseline`` to ``amount``, or null unless ``baseline`` is positive."""
    return when(
        baseline > 0, (amount - baseline).cast("double") / baseline.cast("double")
    )
