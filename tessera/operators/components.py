"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``).

    The component is the smallest node reachable.  Each pass moves every node to its
    smallest neighbour, and from there on as long as that moves too, in steps that
    double.  Only the links between the places reached are kept, so the number of nodes
    at least halves with each pass, in long chains as well.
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
        while True:
            further = moves.select(F.col("node").alias("to"), F.col("to").alias("_further"))
            jumped = materialize(moves.join(further, "to", "left").select("node", "to", "_further"), "moves")
            moves = jumped.select("node", F.coalesce("_further", "to").alias("to"))
            if jumped.where("_further IS NOT NULL").isEmpty():
                break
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
