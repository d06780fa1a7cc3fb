"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from featurelab.frames import aggregate
from featurelab.llm.skew import salted_join
from featurelab.llm.staging import Stage


def connected_components(input_edges: DataFrame, stage: Stage) -> DataFrame:
    """Given edges (``node``, ``other``), label each ``node`` with its smallest reachable node as ``component``.

    Component roots are omitted from the output. A node's parent is its smallest neighbour. Each iteration reattaches
    nodes to their grandparents and all other edges to their endpoints' parents, halving path lengths until every
    component is a star (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019).
    """
    edges = _orient_edges(input_edges, col("node"), col("other"))
    while True:
        edges = stage(edges)
        endpoints = edges.selectExpr(
            "inline(array(struct(node, lower), struct(lower AS node, bigint(NULL) AS lower)))"
        )
        parents = stage(
            aggregate(
                endpoints, ["node"], parent="min(lower)", degree="count(*)"
            ).where("parent IS NOT NULL")
        )
        internal_nodes = parents.where("degree > 1").selectExpr(
            "node AS lower", "parent AS above", "degree"
        )
        if internal_nodes.isEmpty():
            return parents.selectExpr("node", "parent AS component")
        edges = salted_join(
            edges, parents, "node", count="degree", spread="lower"
        ).drop("degree")
        edges = salted_join(
            edges, internal_nodes, "lower", count="degree", spread="node", how="left"
        )
        edges = _orient_edges(
            edges, expr("if(lower = parent, node, parent)"), coalesce("above", "lower")
        )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    oriented = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    )
    return oriented.where("node <> lower").distinct()
