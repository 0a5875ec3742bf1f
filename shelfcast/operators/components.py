"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Edges always point from a
``node`` to a smaller ``root``. Each step is an aggregation and a join, so a high-degree node is
pre-aggregated and split like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.columns import aliased_columns
from shelfcast.functions.frames import join_null_safe, with_group_aggregates
from shelfcast.runtime import stage


def find_component_roots(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    A chain of n edges takes about log2(n) iterations. Each iteration is staged to shared storage.
    """
    edges = df.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    edges = stage(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its root."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(*aliased_columns(lowest="min(root)"))
        .withColumnRenamed("node", "root")
    )
    return join_null_safe(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reattach its other edges to that neighbour."""
    with_min_neighbour = with_group_aggregates(edges, ["node"], lowest="min(root)")
    return with_min_neighbour.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        *aliased_columns(has_root="max(has_root)", degree="count(*)")
    )
    return degrees.filter("has_root AND degree > 1").isEmpty()
