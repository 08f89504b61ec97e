"""Connected components of an edge list, computed with joins only.

Edges are two columns of vertex ids. Each result row maps an ``id`` to its ``component``, the
smallest id reachable from it. The root (smallest id) of each component has no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, nvl, when

from tallyplane.operators.joins import lookup_join
from tallyplane.workspace import ScratchSpace


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute the connected components of an edge list.

    In each iteration, a vertex takes its smallest neighbor as its parent, shortcuts to its
    grandparent and moves its other edges to the parents (Liu and Tarjan, 2019). The edge count
    never increases, and the number of iterations is roughly logarithmic in the component size.
    """
    edges = scratch.store(
        _canonicalize_edges(input_edges.toDF("a", "b"), col("a"), col("b"))
    )
    high, low, parent, low_parent = map(col, ("high", "low", "parent", "low_parent"))
    while True:
        parents = scratch.store(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = lookup_join(
            lookup_join(edges, parents, ["high"]),
            parents.toDF("low", "low_parent"),
            ["low"],
            "left",
            usage=edges.select("low", lit(1)),
        )
        if joined.filter((low != parent) | low_parent.isNotNull()).isEmpty():
            scratch.release(edges)
            return parents.toDF("id", "component")
        endpoints = when(low == parent, high).otherwise(parent), nvl(low_parent, low)
        previous_edges = edges
        edges = scratch.store(_canonicalize_edges(joined, *endpoints).distinct())
        scratch.release(previous_edges, parents)


def update_components(
    components: DataFrame, new_edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Update the components with new, materialized edges, iterating over those edges only."""
    component_edges = new_edges.toDF("a", "b")
    for endpoint_col in component_edges.columns:
        component_edges = with_component(
            component_edges, components, endpoint_col, endpoint_col
        )
    merged = connected_components(component_edges, scratch)
    return scratch.store(
        with_component(components, merged, "component").unionByName(merged)
    )


def with_component(
    df: DataFrame,
    components: DataFrame,
    id_col: str = "id",
    component_col: str = "component",
) -> DataFrame:
    """Set ``component_col`` to the component of each row's ``id_col``."""
    joined = lookup_join(df, components.toDF(id_col, "root"), [id_col], "left")
    return joined.withColumn(component_col, coalesce("root", id_col)).drop("root")


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    return df.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
