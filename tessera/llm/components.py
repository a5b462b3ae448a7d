"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``).

    The component is the smallest node reachable.  Each pass moves every node to
    its smallest neighbour and keeps the links between the places reached, so
    the graph shrinks until no link is left.  Links to a common node, as
    near-duplicate search makes them, take one or two passes.
    """
    between = links.filter("a <> b")
    edges = materialize(
        between.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
    )
    found = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves = materialize(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).filter("to < node"), "moves"
        )
        found = materialize(
            found.join(moves.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            ),
            "components",
        )
        moved = edges
        for end in ("a", "b"):
            moved = moved.join(moves.withColumnRenamed("node", end), end, "left").withColumn(
                end, F.coalesce("to", end)
            ).drop("to")
        edges = materialize(
            moved.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
            "links",
        )
    return found
