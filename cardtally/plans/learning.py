"""Jobs that train a model and store its scores in the warehouse.

Predictive jobs also log their holdout metrics and store them as ``<model>_metrics``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from cardtally.functions.dates import coerce_date
from cardtally.models import (
    categories,
    completeness,
    lapse,
    posting_delay,
    segments,
    volume,
)
from cardtally.models.store import load_model, report_metrics, save_model
from cardtally.operators.calendars import week_ends
from cardtally.operators.cleaning import clean_by_fold
from cardtally.parallel import run_concurrently
from cardtally.plans.layers import Layers
from cardtally.plans.panel import TODAY, YEAR_END, YEAR_START, window_panel
from cardtally.scratch import checkpoint, materialize
from cardtally.sources.inputs import read_input
from cardtally.sources.tables import Warehouse

JOBS = (
    "merchant_category_model",
    "posting_delay_model",
    "customer_lapse_model",
    "customer_segments",
    "posting_volume_forecast",
    "posting_completeness",
)


def merchant_category_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    test_from: str = "2021-03-08",
) -> DataFrame:
    """Predict a spending category for every description, training on those labelled before ``test_from``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    layers = Layers(spark, data_dir)
    labels = read_input(spark, data_dir, "merchant_labels")
    is_train = col("labelled_on") < coerce_date(test_from)
    train_df = labels.filter(is_train)
    test_df = labels.filter(~is_train)
    model = warehouse.replace_table(
        "category_model", categories.train(train_df, layers.rules)
    )

    descriptions = materialize(
        clean_by_fold(layers.descriptions().select("txn_desc"), layers.rules)
    )
    predictions = categories.predict(model, descriptions)
    stored_df = warehouse.replace_table("description_categories", predictions)
    report_metrics(
        warehouse, "category", categories.evaluate(stored_df, train_df, test_df)
    )
    return stored_df


def posting_delay_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cut_off: str = "2020-06-30",
) -> DataFrame:
    """Predict the posting delay of each transaction made after ``cut_off``, training on those posted by that date."""
    warehouse = warehouse or Warehouse.scratch(spark)
    cut_off_date = coerce_date(cut_off)
    gold = materialize(Layers(spark, data_dir).gold().drop("txn_amt", "cust_key"))
    train_df = gold.filter(greatest("txn_date", "post_date") <= cut_off_date)
    model = warehouse.replace_table(
        "posting_delay_model", posting_delay.train(train_df)
    )

    predictions = posting_delay.predict(
        model, gold.filter(col("txn_id").isNotNull() & (col("txn_date") > cut_off_date))
    )
    scores = predictions.selectExpr(
        "txn_id", "txn_date", "delay AS actual_delay", "predicted_delay"
    )
    stored_df = warehouse.replace_table("predicted_delays", scores)
    report_metrics(warehouse, "posting_delay", posting_delay.evaluate(model, stored_df))
    return stored_df


def customer_lapse_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cut_off: str = "2020-08-30",
) -> DataFrame:
    """Predict the probability of 13 weeks of inactivity for each customer active in the year up to ``cut_off``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    cut_off_date = coerce_date(cut_off)
    bronze = Layers(spark, data_dir).bronze(lapse.get_input_period(cut_off_date))
    windows = lapse.choose_windows(bronze, cut_off_date)
    save_model(
        warehouse,
        "lapse",
        lapse.train(
            checkpoint(lapse.build_training_examples(bronze, cut_off_date, windows))
        ),
    )
    model = load_model(warehouse, "lapse", LogisticRegressionModel)

    stored_df = warehouse.replace_table(
        "lapse_scores", lapse.predict(model, bronze, cut_off_date, windows)
    )
    report_metrics(warehouse, "lapse", lapse.evaluate(stored_df))
    return stored_df


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    today: str = TODAY,
    segment_cnt: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster the 52-week panel's customers by spend and activity, and store the scaling parameters and centroids."""
    warehouse = warehouse or Warehouse.scratch(spark)
    segmentation = segments.segment_customers(
        window_panel(spark, data_dir, today, weeks=52), segment_cnt, seed
    )
    stored_df, _, _ = run_concurrently(
        spark,
        lambda: warehouse.replace_table("customer_segments", segmentation.customers),
        lambda: warehouse.replace_table(
            "segment_scaling", segmentation.scaling.coalesce(1)
        ),
        lambda: warehouse.replace_table(
            "segment_centres", segmentation.centres.coalesce(1)
        ),
    )
    return stored_df


def posting_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cut_off: str = "2020-08-30",
    horizon_days: int = 91,
) -> DataFrame:
    """Forecast the posting volume for each calendar day after ``cut_off``, alongside the actual count."""
    warehouse = warehouse or Warehouse.scratch(spark)
    cut_off_date = coerce_date(cut_off)
    layers = Layers(spark, data_dir)
    daily_counts = volume.count_daily_postings(
        layers.bronze(), layers.days, cut_off_date, horizon_days
    )
    stored_df = warehouse.replace_table(
        "posting_volume_forecast", volume.forecast(daily_counts, cut_off_date)
    )
    report_metrics(
        warehouse,
        "posting_volume",
        volume.evaluate(stored_df, daily_counts, cut_off_date, horizon_days),
    )
    return stored_df


def posting_completeness(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_day: str = YEAR_START,
    last_day: str = YEAR_END,
) -> DataFrame:
    """Estimate the unposted spend at each week end in a period, so that a recent panel can be grossed up."""
    warehouse = warehouse or Warehouse.scratch(spark)
    layers = Layers(spark, data_dir)
    end_dates = week_ends(layers.days).filter(
        col("week_end").between(coerce_date(first_day), coerce_date(last_day))
    )
    estimates = completeness.estimate_unposted(
        layers.gold(), layers.calendar, end_dates
    )
    stored_df = warehouse.replace_table("posting_completeness", estimates)
    report_metrics(warehouse, "posting_completeness", completeness.evaluate(stored_df))
    return stored_df
