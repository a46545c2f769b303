"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than its diameter, and the edge
count never increases. A node's neighbours are only aggregated, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least

from cardtally.operators.joins import skew_join
from cardtally.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    ).filter("high > low")
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.toDF("node", "root")


def _min_neighbours(links: DataFrame, node_alias: str) -> DataFrame:
    return links.groupBy(col("high").alias(node_alias)).agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(links, _min_neighbours(links, "low"), "low", how="left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(links, _min_neighbours(links, "high"), "high")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = links.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    ).groupBy("node")
    return (
        nodes.agg((bool_or("is_high") & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
