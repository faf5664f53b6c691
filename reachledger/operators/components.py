"""Connected components of a graph given as a table of edges.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The number of edges never grows, and a chain of n nodes needs about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from reachledger.operators.keyed import attach
from reachledger.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge table to its ``root``, the minimum node of its component.

    Roots have no row of their own.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    pointers = materialize(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        ).distinct()
    )
    while not _is_forest_of_stars(pointers):
        pointers = materialize(_small_star(_large_star(pointers)))
    return pointers


def _min_neighbor(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(pointers: DataFrame) -> DataFrame:
    """Replace each parent with that parent's own minimum parent, if it has one."""
    min_grandparents = _min_neighbor(pointers).withColumnRenamed("node", "root")
    return attach(pointers, min_grandparents, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(pointers: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    return (
        attach(pointers, _min_neighbor(pointers), ["node"])
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_forest_of_stars(pointers: DataFrame) -> bool:
    """Check for convergence: every node that has a parent belongs to exactly one edge."""
    endpoints = pointers.select(posexplode(array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("end").alias("end")
    )
    return degrees.filter("end = 0 AND degree > 1").isEmpty()
