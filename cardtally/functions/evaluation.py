"""Helpers that control how Spark parses and evaluates expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated once per row, even if downstream steps filter on it.

    Predicate pushdown inlines the projected expression into the filter, which doubles the cost of a
    chain of regular expressions. Spark cannot push down a filter on a generator's output column.
    """
    return explode(array(expr))


def to_sql_literal(text: str | None) -> str:
    """Return SQL for a string constant, hex-encoded so that it needs no escaping and cannot be misparsed."""
    return (
        "string(NULL)" if text is None else f"CAST(X'{text.encode().hex()}' AS STRING)"
    )
