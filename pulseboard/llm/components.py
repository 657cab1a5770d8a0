"""Connected components of a table of links, by rounds of smallest labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is linked to, over undirected ``links`` (a, b).

    Every round takes the smallest label next to each node and then the label of that label, so chains
    shorten fast; star-shaped links need two or three rounds.  Each round is stored, which cuts lineage.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("to"))
        ends = labels.select(F.col("node").alias("to"), F.col("label").alias("end"))
        labels = materialize(lower.join(ends, "to", "left").select("node", "old", F.coalesce("end", "to").alias("label")), "labels")
        if labels.where("label != old").isEmpty():
            return labels.drop("old")
