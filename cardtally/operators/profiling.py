"""Data profiling, data quality checks and reconciliation across layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)

from cardtally.functions.dates import month_label
from cardtally.functions.money import total, sum_amount_if
from cardtally.operators.bronze import parse_dates, width_violation
from cardtally.operators.calendars import get_calendar_range, look_up_day
from cardtally.operators.gold import find_duplicate_id_rows
from cardtally.operators.ordering import GroupOrder
from cardtally.operators.shaping import drop_nulls
from cardtally.schemas import COLUMN_WIDTHS, TOTAL

CUSTOMER_KEY_PATTERN = r"\ACUST[0-9]{12}\z"


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the ``row_cnt`` of ``df``."""
    return df.agg(count("*").alias("row_cnt"))


def preview(df: DataFrame, n: int = 5, by: Sequence[str] | None = None) -> DataFrame:
    """Return the first ``n`` rows sorted on ``by`` (default all columns, nulls last), with row numbers and total count."""
    sort_cols = [asc_nulls_last(name) for name in by or df.columns]
    row_number = F.row_number().over(Window.orderBy(*sort_cols)).alias("row_no")
    return (
        df.orderBy(*sort_cols)
        .limit(n)
        .select(row_number, "*", row_count(df).scalar().alias("source_row_cnt"))
    )


def largest_amounts(
    df: DataFrame, amount_col: str = "txn_amt", top_n: int | None = None
) -> DataFrame:
    """Return each distinct amount, or the ``top_n`` largest, with its rank, row count and number of integer digits."""
    amount = col(amount_col)
    amounts_df = (
        drop_nulls(df, amount_col).groupBy(amount_col).agg(count("*").alias("txn_cnt"))
    )
    if top_n is not None:
        amounts_df = amounts_df.orderBy(amount.desc()).limit(top_n)
    descending_order = GroupOrder([], ["negated"])
    blocks_df = descending_order.cut(amounts_df.withColumn("negated", -amount))
    ranked_df = descending_order.running_sums(
        blocks_df, amount_rank=lit(1), rows_at_or_above=col("txn_cnt")
    )
    integer_part = floor(F.abs(amount))
    num_digits = when(integer_part == 0, 0).otherwise(
        length(integer_part.cast("string"))
    )
    return ranked_df.select(
        amount_col,
        "amount_rank",
        "txn_cnt",
        "rows_at_or_above",
        num_digits.alias("integer_digits"),
    )


def field_lengths(
    df: DataFrame, widths: Mapping[str, int] = COLUMN_WIDTHS
) -> DataFrame:
    """Count rows by string length for each column in ``widths``, flagging lengths that exceed the column width."""
    length_structs = [
        struct(
            lit(name).alias("column_name"),
            length(name).alias("text_length"),
            (length(name) > width).alias("over_width"),
        )
        for name, width in widths.items()
    ]
    lengths_df = drop_nulls(df.select(inline(array(*length_structs))), "text_length")
    rank_window = Window.partitionBy("column_name").orderBy(desc("text_length"))
    return (
        lengths_df.groupBy("column_name", "text_length", "over_width")
        .agg(count("*").alias("row_cnt"))
        .withColumn("length_rank", F.row_number().over(rank_window))
        .select("column_name", "text_length", "row_cnt", "over_width", "length_rank")
    )


def data_quality_report(raw_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Validate raw data against downstream assumptions, returning one row per check with its failed row count."""
    df = parse_dates(raw_df)
    df = look_up_day(df, calendar_df, "txn_date", txn_date_listed=lit(True))
    df = look_up_day(df, calendar_df, "post_date", post_date_listed=lit(True))

    def is_missing_from_calendar(name: str) -> Column:
        return col(name).isNotNull() & col(f"{name}_listed").isNull()

    checks = {
        "id_missing": col("txn_id").isNull(),
        "too_long": width_violation().isNotNull(),
        "txn_date_unusable": col("txn_date").isNull(),
        "post_date_unusable": col("post_date").isNull(),
        "posted_early": col("post_date") < col("txn_date"),
        "off_calendar": is_missing_from_calendar("txn_date")
        | is_missing_from_calendar("post_date"),
        "amount_missing": col("txn_amt").isNull(),
        "desc_blank": col("txn_desc").isNull() | (trim("txn_desc") == ""),
        "customer_malformed": col("cust_key").isNull()
        | ~col("cust_key").rlike(CUSTOMER_KEY_PATTERN),
    }
    counts_df = df.agg(
        count("*").alias("row_cnt"),
        *(count_if(failed).alias(name) for name, failed in checks.items()),
    )
    duplicate_ids_df = (
        drop_nulls(raw_df, "txn_id").groupBy("txn_id").count().filter(col("count") > 1)
    )
    counts_df = counts_df.withColumn(
        "id_repeated", duplicate_ids_df.agg(coalesce(F.sum("count"), lit(0))).scalar()
    )
    return counts_df.unpivot("row_cnt", None, "check_name", "failed_cnt").select(
        "check_name", "failed_cnt", "row_cnt"
    )


def calendar_coverage(bronze_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Find transaction and post dates missing from the calendar, classified as before, after or inside its range."""
    dates_df = bronze_df.selectExpr(
        "stack(2, txn_date, true, post_date, false) AS (missing_day, is_txn_date)"
    )
    grouped = drop_nulls(dates_df, "missing_day").groupBy("missing_day")
    counts_df = grouped.agg(
        count_if("is_txn_date").alias("as_txn_date_cnt"),
        count_if(~col("is_txn_date")).alias("as_post_date_cnt"),
    )
    first_day, last_day = get_calendar_range(calendar_df)
    day = col("missing_day")
    gap_kind = (
        when(day < first_day, "before")
        .when(day > last_day, "after")
        .otherwise("inside")
    )
    missing_df = look_up_day(counts_df, calendar_df, day, listed=lit(True)).filter(
        col("listed").isNull()
    )
    return missing_df.select(
        day, gap_kind.alias("gap_kind"), "as_txn_date_cnt", "as_post_date_cnt"
    )


def merge_key_audit(silver_df: DataFrame) -> DataFrame:
    """Return one row per duplicated txn_id, with its row count, distinct version count and differing columns."""

    def get_name_if_differing(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return when(is_partially_null | (F.min(name) != F.max(name)), name)

    differing_cols = [
        get_name_if_differing(name) for name in silver_df.columns if name != "txn_id"
    ]
    versions_df = find_duplicate_id_rows(silver_df).groupBy(silver_df.columns).count()
    return versions_df.groupBy("txn_id").agg(
        F.sum("count").alias("row_cnt"),
        count("*").alias("version_cnt"),
        concat_ws(",", *differing_cols).alias("differing_columns"),
    )


def _summarize_dedup_losses(silver_df: DataFrame) -> DataFrame:
    row = struct(*silver_df.columns)
    copy_count = col("copies")
    grouped = find_duplicate_id_rows(silver_df).groupBy(
        "txn_id", month_label("txn_date").alias("txn_month")
    )
    duplicates_df = grouped.agg(
        count("*").alias("copies"),
        (F.min(row) == F.max(row)).alias("agree"),
        F.sum("txn_amt").alias("all_amt"),
        F.min("txn_amt").alias("one_amt"),
    )
    # An ID that spans multiple months has differing dates, so it counts as a conflict in each month.
    flagged_df = duplicates_df.withColumn(
        "kept", col("agree") & (count("*").over(Window.partitionBy("txn_id")) == 1)
    )
    is_retained = col("kept")
    return flagged_df.groupBy("txn_month").agg(
        F.sum(when(~is_retained, copy_count)).alias("conflict_cnt"),
        F.sum(when(is_retained, copy_count - 1)).alias("repeat_cnt"),
        (total("all_amt") - sum_amount_if(is_retained, "one_amt")).alias("lost_amt"),
    )


def layer_reconciliation(raw_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Reconcile monthly row counts and amounts from raw to gold, accounting for rejected and deduplicated rows."""
    is_too_long = width_violation().isNotNull()
    grouped = parse_dates(raw_df).groupBy(month_label("txn_date").alias("txn_month"))
    raw_totals_df = grouped.agg(
        count("*").alias("raw_cnt"),
        count_if(is_too_long).alias("too_long_cnt"),
        total("txn_amt").alias("raw_amt"),
        sum_amount_if(~is_too_long, "txn_amt").alias("bronze_amt"),
    )
    reconciliation_df = raw_totals_df.join(
        _summarize_dedup_losses(silver_df), "txn_month", "left"
    ).fillna(0)
    return reconciliation_df.select(
        "txn_month",
        "raw_cnt",
        "too_long_cnt",
        "conflict_cnt",
        "repeat_cnt",
        expr("raw_cnt - too_long_cnt - conflict_cnt - repeat_cnt").alias("gold_cnt"),
        "raw_amt",
        expr("bronze_amt - lost_amt").cast(TOTAL).alias("gold_amt"),
    )


def table_detail(df: DataFrame, by: str, date_col: str = "txn_date") -> DataFrame:
    """Return row count, date range, file count and bytes per value of ``by``. Requires ``stored_in`` file metadata."""
    file_stats_df = df.groupBy(by, "stored_in.path", "stored_in.size").agg(
        count("*").alias("row_cnt"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
    return file_stats_df.groupBy(by).agg(
        F.sum("row_cnt").alias("row_cnt"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count("*").alias("file_cnt"),
        F.sum("size").alias("size_bytes"),
    )


def control_totals(
    df: DataFrame,
    amount_col: str,
    text: str | None = None,
    days: str | None = None,
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Compute control totals for comparing two copies of a table, either overall or per value of ``by``."""

    def sum_as_long(value: Column | None) -> Column:
        return (lit(0) if value is None else coalesce(F.sum(value), lit(0))).cast(
            "long"
        )

    return df.groupBy(*by).agg(
        count("*").alias("row_cnt"),
        count_distinct("cust_key").alias("customer_cnt"),
        total(amount_col).alias("amount_total"),
        sum_as_long(length(text) if text else None).alias("desc_chars"),
        sum_as_long(col(days) if days else None).alias("day_total"),
    )
