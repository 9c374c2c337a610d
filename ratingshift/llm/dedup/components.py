"""Distributed connected components for graphs too large for a single task."""

from pyspark.sql import DataFrame

from ratingshift.functions.sql import aliased_columns
from ratingshift.sources.scratch import checkpoint_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node) for every node connected to another.

    Edges are ``node`` and ``other`` pairs in either direction, and may contain duplicates. In each iteration, a node's
    parent is the smallest neighbour less than itself. Its edge to that parent is redirected to the grandparent, and
    every other edge to the parents of its endpoints (based on Liu and Tarjan, 2019). Path lengths halve, the edge
    count never grows, and each component converges to a star. Parents are checkpointed before the join so that
    adaptive query execution can split the skewed partition at a star's centre.
    """
    edges = checkpoint_table(_orient_edges(edges, "node", "other", moved="true"))
    while edges.filter("moved").count():
        parents = checkpoint_table(
            edges.groupBy("node").agg(*aliased_columns(parent="min(other)"))
        )
        with_parents = edges.join(parents, "node").join(
            parents.toDF("other", "above"), "other", "left"
        )
        moved = "other != parent OR above IS NOT NULL"
        edges = checkpoint_table(
            _orient_edges(
                with_parents,
                "IF(other = parent, node, parent)",
                "coalesce(above, other)",
                moved,
            )
        )
    return edges.selectExpr(
        "explode(array(node, other)) AS node", "other AS component"
    ).distinct()


def _orient_edges(edges: DataFrame, src: str, dst: str, moved: str) -> DataFrame:
    oriented = edges.select(
        *aliased_columns(
            node=f"greatest({src}, {dst})", other=f"least({src}, {dst})", moved=moved
        )
    )
    return (
        oriented.filter("node != other")
        .groupBy("node", "other")
        .agg(*aliased_columns(moved="any(moved)"))
    )
