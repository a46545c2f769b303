"""Customer segmentation using k-means on log-transformed, standardized panel measures."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from cardtally.operators.shaping import create_empty_df, create_local_df
from cardtally.schemas import DOUBLE, INT, LONG, STRING, record
from cardtally.scratch import checkpoint

MEASURES = ("total_spent_amt", "total_active_days", "total_txn_cnt")
SCALING_SCHEMA = record(measure=STRING, log_mean=DOUBLE, log_deviation=DOUBLE)
CENTRES_SCHEMA = record(
    segment=INT, customer_cnt=LONG, **{f"scaled_{name}": DOUBLE for name in MEASURES}
)


class Segmentation(NamedTuple):
    """Customers with their ``segment``, plus the scaling parameters and centroids needed to assign new customers."""

    customers: DataFrame
    scaling: DataFrame
    centres: DataFrame


def _log_transform(measure: str) -> Column:
    return log1p(greatest(col(measure).cast("double"), lit(0.0)))


def segment_customers(panel: DataFrame, segment_cnt: int, seed: int) -> Segmentation:
    """Cluster the customers of one panel window, numbering segments from 1 by ascending mean log spend."""
    spark = panel.sparkSession
    customers = checkpoint(panel.select("cust_key", *MEASURES))
    moments = customers.agg(
        *(
            array(avg(_log_transform(name)), stddev_pop(_log_transform(name)))
            for name in MEASURES
        )
    )
    scaling = [
        (name, mean, stddev)
        for name, (mean, stddev) in zip(MEASURES, moments.first(), strict=True)
    ]
    if any(mean is None for _, mean, _ in scaling):
        empty_customers = customers.withColumn("segment", lit(None).cast("int"))
        return Segmentation(
            empty_customers,
            create_empty_df(spark, SCALING_SCHEMA),
            create_empty_df(spark, CENTRES_SCHEMA),
        )

    scaled_cols = [
        (_log_transform(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in scaling
    ]
    customer_features = customers.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    model = KMeans(
        k=segment_cnt, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
    ).fit(customer_features)
    clustered = model.transform(customer_features)

    cluster_stats = (
        clustered.groupBy("cluster")
        .agg(count("*").alias("size"), avg(scaled_cols[0]).alias("spend"))
        .collect()
    )
    ranked_clusters = list(
        enumerate(sorted(cluster_stats, key=lambda row: (row.spend, row.cluster)), 1)
    )
    segment = coalesce(
        *(
            when(col("cluster") == row.cluster, segment_id)
            for segment_id, row in ranked_clusters
        )
    )
    centroids = model.clusterCenters()
    centroid_rows = [
        (segment_id, row.size, *centroids[row.cluster].tolist())
        for segment_id, row in ranked_clusters
    ]
    return Segmentation(
        clustered.select("cust_key", *MEASURES, segment.alias("segment")),
        create_local_df(spark, scaling, SCALING_SCHEMA),
        create_local_df(spark, centroid_rows, CENTRES_SCHEMA),
    )
