"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Every round takes the smallest label among a node and its neighbours, then
    follows that label to its own label, so long chains shorten by halves. Only
    the number of changed nodes reaches the driver.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "labels")
    while True:
        offered = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("offered"))
        lower = labels.join(offered, labels.node == offered.a).select("node", F.least("component", "offered").alias("component"), F.col("component").alias("old"))
        lower = stored(lower, "labels")
        ahead = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        jumped = stored(lower.join(ahead, "component").select("node", F.col("next").alias("component"), "old"), "labels")
        labels = jumped.drop("old")
        if jumped.where("component <> old").isEmpty():
            return labels
