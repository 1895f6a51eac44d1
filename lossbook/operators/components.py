"""Connected components of a graph of any size and shape.

Each task first computes the components of its own edges. Components that span tasks are then merged by
alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The number of steps grows only logarithmically with the longest path.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.operators.skew import skew_join
from lossbook.sources.workspace import materialize

# How many Arrow batches of edges a task holds in memory at once.
BATCHES_PER_BLOCK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(node, other)`` with the smallest node in its component, as ``component``.

    The result is correct for any partitioning, but co-locating a component's edges reduces the work
    in the distributed steps.
    """
    local_roots = materialize(_collapse_blocks(edges))
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("anchor"))
    cross_block_edges = skew_join(
        local_roots, min_roots, "node", spread_by="root"
    ).where(F.col("root") != F.col("anchor"))
    star_forest = _converge_to_stars(
        cross_block_edges.select("root", "anchor").toDF("high", "low").distinct()
    )
    merged = skew_join(
        min_roots, star_forest.toDF("anchor", "component"), "anchor", spread_by="node"
    )
    return merged.select("node", F.coalesce("component", "anchor").alias("component"))


def _collapse_blocks(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node it is connected to within one block of edges."""

    # Nested so that it is pickled by value and executors need not import this package.
    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while block := list(itertools.islice(batches, BATCHES_PER_BLOCK)):
            codes, nodes = pd.factorize(pd.concat(block).to_numpy().ravel(), sort=True)
            endpoints = codes.reshape(-1, 2)
            parent = np.arange(len(nodes))
            while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
                np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
                endpoints = parent[endpoints]
            yield pd.DataFrame({"node": nodes, "root": nodes[parent]})

    node_type = edges.schema["node"].dataType.simpleString()
    return edges.select("node", "other").mapInPandas(
        find_local_roots, f"node {node_type}, root {node_type}"
    )


def _converge_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite ``edges(high, low)`` until each node points directly to its component's smallest node."""
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    joined = skew_join(edges, _min_neighbours(edges, "low"), "low", spread_by="high")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    joined = skew_join(edges, _min_neighbours(edges, "high"), "high", spread_by="low")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high, "lowest").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that appears as a ``high`` endpoint has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees.where((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()
