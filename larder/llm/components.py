"""Groups of rows that links connect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.state import checkpointed


def shuffled(id: str) -> Column:
    """The id in an order without pattern, so that chains of links shrink by a share in each round."""
    return F.struct(F.xxhash64(id).alias("order"), F.col(id).alias("id"))


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``component_id``, the smallest connected id, of every id that stands in a link.

    In each round, every node takes the name of its first neighbour and links between equal names go. All rows stay
    distributed; each round is stored, so later ones don't repeat it. Links with a null end count nothing.
    """
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links = checkpointed(links.select(shuffled(a).alias("a"), shuffled(b).alias("b")).distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("name", F.col("node"))
    nodes = checkpointed(nodes)
    while not links.isEmpty():
        ends = links.select("a", "b").union(links.select("b", "a"))
        first = checkpointed(ends.groupBy(F.col("a").alias("old")).agg(F.least(F.min("b"), F.first("a")).alias("new")))
        first = first.hint("merge")  # grows with the links, so it is never sent to the driver to be broadcast
        for end in ("a", "b"):
            links = links.join(first, F.col(end) == F.col("old")).withColumn(end, F.col("new")).drop("old", "new")
        links = checkpointed(links.where("a != b").distinct())
        nodes = nodes.join(first, F.col("name") == F.col("old"), "left")
        nodes = checkpointed(nodes.select("node", F.coalesce("new", "name").alias("name")))
    smallest = nodes.groupBy("name").agg(F.min("node.id").alias("component_id"))
    return nodes.join(smallest, "name").select(F.col("node.id").alias("id"), "component_id")
