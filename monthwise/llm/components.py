"""Distributed (Kiveris et al., 2014) and in-memory connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import settle
from monthwise.core.skew import join_lookup, checkpoint_and_measure


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `node` and `component` (the smallest reachable node id) for a two-column edge list.

    Large-star and small-star steps alternate until every component is a star, which takes a
    logarithmic number of rounds even for long chains. Nodes with only self-loops are omitted.
    """
    endpoints = F.greatest(*edge_list.columns).alias("high"), F.least(
        *edge_list.columns
    ).alias("low")
    edges = edge_list.select(*endpoints)
    while True:
        edges = settle(edges.filter(F.col("high") != F.col("low")).distinct())
        adjacency = (
            edges.union(edges.select("low", "high"))
            .toDF("low", "neighbour")
            .groupBy("low")
        )
        min_node = F.least(F.min("neighbour"), "low").alias("least")
        nodes = checkpoint_and_measure(
            adjacency.agg(min_node, F.count("*").alias("degree")),
            settle,
            unsettled=F.count_if(
                (F.col("least") < F.col("low")) & (F.col("degree") > 1)
            ),
        )
        if not nodes.metrics["unsettled"]:
            return nodes.frame.select("low", "least").toDF("node", "component")

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star = settle(
            join_lookup(edges, nodes, ["low"], "inner").select("high", "least")
        )
        # Small-star: connect each node and its smaller neighbours to their minimum.
        min_neighbours = checkpoint_and_measure(
            large_star.groupBy("high").agg(F.min("least").alias("low")), settle
        )
        neighbour_edges = join_lookup(
            large_star, min_neighbours, ["high"], "inner"
        ).select("least", "low")
        edges = min_neighbours.frame.union(neighbour_edges)


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the component of each node from 0 to `n_nodes` - 1."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots
