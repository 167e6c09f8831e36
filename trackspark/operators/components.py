"""Connected components of a graph given as a table of edges.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The iteration count is logarithmic in the length of a chain, the edge count never grows, and
no step collects a node's adjacency list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.operators.joins import join_skewed
from trackspark.scratch import stage_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node in a two-column edge table with the minimum node ID in its component.

    The result has columns ``node`` and ``component``. The minimum node of each component is omitted.
    """
    edges = (
        input_edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS component")
    )
    while True:
        edges = stage_table(
            edges.distinct()
            .sortWithinPartitions("component")
            .mapInPandas(_contract_local_components, edges.schema)
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "component")
    return join_skewed(edges, min_neighbours, ["component"]).selectExpr(
        "node", "coalesce(least, component) AS component"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    neighbour_edges = (
        join_skewed(edges, min_neighbours, ["node"])
        .where("component != least")
        .select("component", "least")
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "component")


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node has either a single edge to a smaller node or only edges from larger nodes."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS n_down), struct(component AS id, 0 AS n_down)))"
    )
    not_converged = F.expr("sum(n_down) > 0 AND count(*) > 1")
    return (
        endpoints.groupBy("id")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _contract_local_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Contract each batch of edges to one star per local component. This map-side combine saves iterations."""
    for edges in batches:
        nodes, endpoints = np.unique(
            edges[["node", "component"]].to_numpy(), return_inverse=True
        )
        endpoints = endpoints.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        is_non_root = parent != np.arange(len(nodes))
        yield pd.DataFrame(
            {"node": nodes[is_non_root], "component": nodes[parent[is_non_root]]}
        )
