"""Connected components of a graph by repeated contraction.

In each round every node points to its least neighbour (or itself) and the
edges are drawn anew between the nodes pointed to. The graph shrinks by half
or more per round, so the rounds grow with the logarithm of its size. All
joins are between stored tables, where adaptive execution can split the rows
of a node with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuellake.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``edges`` (``a``, ``b``).

    Directions and repeats don't matter; edges with a null end are ignored.
    Nodes without an edge to another node don't appear.
    """
    steps: list[DataFrame] = []
    edges = edges.where("a <> b").select("a", "b")
    edges = written(edges.unionByName(edges.selectExpr("b AS a", "a AS b")).distinct(), "edges")
    while not edges.isEmpty():
        least = written(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
        steps.append(least)
        ends = edges.join(least, "a").select(F.col("least").alias("x"), F.col("b").alias("a"))
        ends = ends.join(least, "a").select(F.col("x").alias("a"), F.col("least").alias("b"))
        edges = written(ends.where("a <> b").distinct(), "edges")
    if not steps:
        return edges.selectExpr("a AS node", "b AS component")
    found = steps[0].selectExpr("a AS node", "least AS component")
    for step in steps[1:]:
        step = step.selectExpr("a AS component", "least")
        found = found.join(step, "component", "left").select(
            "node", F.coalesce("least", "component").alias("component")
        )
    return found
