"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.session import reliable_checkpoint


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); a component is named by its smallest node.

    Every round a node takes the smallest name among its neighbours, then the name of that name, so
    the number of rounds grows with the logarithm of a component's width.  Sums before the shuffles
    keep a node with many links cheap.
    """
    both = reliable_checkpoint(links.select(F.col("a").alias("node"), F.col("b").alias("near"))
                               .union(links.select("b", "a")).where("node <> near").distinct())
    names = reliable_checkpoint(both.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("component")))
    while True:
        of = names.select(F.col("node").alias("key"), F.col("component").alias("name"))
        near = both.join(of, F.col("near") == F.col("key")).groupBy("node").agg(F.min("name").alias("least"))
        closer = names.join(near, "node").withColumn("next", F.least("component", "least"))
        moved = reliable_checkpoint(closer.join(of, F.col("next") == F.col("key"), "left").select(
            "node", F.least("next", "name").alias("next"), "component"))
        names = moved.select("node", F.col("next").alias("component"))
        if moved.where("next <> component").isEmpty():
            return names
