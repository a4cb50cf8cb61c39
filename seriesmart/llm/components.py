"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b): root is the smallest node it reaches.

    Each step takes the smallest label among the neighbours and then the label of that
    label, so long chains shrink geometrically. Every step is written to the shared folder.
    An empty edge table gives no rows.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "component-edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
        "node", F.least("node", "m").alias("root")), "component-labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("root").alias("near"))
        step = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("new"))
        step = stored(step, "component-steps")
        jump = step.select(F.col("node").alias("new"), F.col("new").alias("jumped"))
        labels = stored(step.join(jump, "new", "left").select(
            "node", F.least("new", "jumped").alias("root"), "old"), "component-labels")
        if labels.where("root <> old").isEmpty():
            return labels.select("node", "root")
        labels = labels.select("node", "root")
