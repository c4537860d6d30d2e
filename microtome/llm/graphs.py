"""Connected components for graphs with 64-bit integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtome.operators.grouping import estimate_num_partitions
from microtome.operators.joins import salted_join
from microtome.workspace import stage

EDGE_SCHEMA = "node long, parent long"

_EDGES_PER_TASK = 1 << 20


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one ``EDGE_SCHEMA`` edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[has_parent], nodes[root[has_parent]]], ["node", "parent"]
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component.

    ``edges`` must follow ``EDGE_SCHEMA``, with each parent smaller than its node. Roots have no row
    in the result. The algorithm alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), so the number of iterations grows with
    the logarithm of the longest path. Each iteration is staged to the shared folder.
    """
    while n_edges := _count_unconverged_edges(edges := stage(edges)):
        min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("least")
        )
        reparented = salted_join(edges, min_parents, ["parent"], "left")
        reparented = reparented.select(
            "node", F.coalesce("least", "parent").alias("parent")
        )
        # Partition by node to avoid skew: a root may have any number of children, but a node has
        # at most one parent from each task.
        n_partitions = estimate_num_partitions(
            edges.sparkSession, n_edges, _EDGES_PER_TASK
        )
        edges = reparented.repartition(n_partitions, "node").mapInArrow(
            _contract_partition, EDGE_SCHEMA
        )
    return edges


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        yield build_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffered).columns)
        )


def _count_unconverged_edges(edges: DataFrame) -> int:
    """Return the edge count, or 0 once every non-root node has one parent and no children."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, upward)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("upward").alias("up"), F.count("*").alias("degree")
    )
    n_edges, is_unconverged = degrees.selectExpr(
        "sum(up)", "bool_or(up > 0 AND degree > 1)"
    ).first()
    return n_edges if is_unconverged else 0
