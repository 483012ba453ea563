"""Connected components of a graph of any size and shape."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from tickloom.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for every non-root node in a (``left``, ``right``) edge list.

    A component's root is its smallest node. In each iteration, a node takes its smallest neighbour as its parent,
    moves its other edges to that parent and links to its grandparent (pointer jumping). The edge count never grows
    and path lengths halve, so a chain converges in O(log n) iterations. Adjacency lists are never collected, and
    adaptive query execution handles the join skew from high-degree nodes.
    """
    edges = _normalize_edges(input_edges.withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        low_parents = parents.toDF("low", "low_parent")
        edges = _normalize_edges(
            edges.join(parents, "high")
            .join(low_parents, "low", "left")
            .selectExpr(
                "if(low = parent, high, parent) AS left",
                "coalesce(low_parent, low) AS right",
                "low != parent OR low_parent IS NOT NULL AS moved",
            )
        )
    return edges.selectExpr("high AS node", "low AS root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("left", "right").alias("high"), least("left", "right").alias(
        "low"
    )
    return materialize(
        edges.filter("left != right")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
