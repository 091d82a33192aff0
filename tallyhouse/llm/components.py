"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """For every linked node (columns ``a``, ``b``), ``id`` and ``component``, its smallest reachable node.

    Each pass points every node at its smallest neighbour, follows that pointer once
    more and shrinks the graph to the nodes pointed at; a star takes one pass and a chain
    a number of passes that grows with the logarithm of its length.
    """
    edges = links.select("a", "b").where("a <> b")
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = stored(
            both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("parent")), "parents"
        )
        above = nearest.select(F.col("id").alias("parent"), F.col("parent").alias("grandparent"))
        step = stored(nearest.join(above, "parent").select("id", F.col("grandparent").alias("component")), "jumps")
        if labels is None:
            labels = step
        else:
            further = step.select(F.col("id").alias("component"), F.col("component").alias("next"))
            labels = stored(
                labels.join(further, "component", "left").select("id", F.coalesce("next", "component").alias("component")),
                "labels",
            )
        ends = step.select(F.col("id").alias("a"), F.col("component").alias("from"))
        others = step.select(F.col("id").alias("b"), F.col("component").alias("to"))
        edges = stored(
            edges.join(ends, "a").join(others, "b").where("from <> to")
            .select(F.greatest("from", "to").alias("a"), F.least("from", "to").alias("b")).distinct(),
            "links",
        )
        if edges.isEmpty():
            return labels
