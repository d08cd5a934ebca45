"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.shared import join_large, settle


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every round each node takes the smallest label around it and then
    its label's own label, which halves the way to the smallest node.
    Labels are aggregated before they are shuffled, so a node with very
    many links is no burden to one task.
    """
    both = settle(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(
        "a <> b").distinct())
    labels = settle(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("nearest")).select(
        "node", F.least("node", "nearest").alias("component")))
    while True:
        around = join_large(both, labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("nearest"))
        nearer = join_large(labels, around, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "nearest").alias("component"))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = settle(join_large(nearer, further, "component", "left").select(
            "node", "before", F.least("component", "further").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
