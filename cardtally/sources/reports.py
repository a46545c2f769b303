"""Exports for the reporting layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardtally.operators.ordering import number_rows
from cardtally.sources.tables import CsvExport, Warehouse


def export_ordered_report(
    warehouse: Warehouse, name: str, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Overwrite a CSV export with ``df``, numbered by ``order_by`` with nulls first, and read it back.

    Files are written in parallel; reading them in filename order yields the rows in ``row_no`` order.
    """
    numbered_df = number_rows(df, order_by, "row_no")
    return CsvExport(warehouse, name, numbered_df.schema).replace(numbered_df)
