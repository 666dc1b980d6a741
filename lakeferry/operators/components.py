"""Connected components by iterative graph contraction.

Edges are partitioned evenly, regardless of node degree. Each task finds the local roots of
its partition. A node that appears in several partitions connects their roots, and those edges
form the much smaller graph for the next iteration. A node's edges are never grouped into one
task, so high-degree nodes do not cause skew.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from lakeferry.functions.sql import alias_exprs
from lakeferry.operators.skew import spread_join
from lakeferry.sources.scratch import materialize, materialize_measured, scratch_scope

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_TASK = 250_000


def find_min_reachable(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Return the lowest zero-based node index in each node's component.

    Uses union-find with path compression, repeating until both ends of every edge share a root.
    """
    roots = np.arange(size)
    while not np.array_equal(roots[left], roots[right]):
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the node with the lowest hash in its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
    hashes = np.concatenate(
        [edges["left_draw"].to_numpy(), edges["right_draw"].to_numpy()]
    )
    nodes, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_indices], kind="stable")
    nodes = nodes[hash_order]
    node_indices = np.argsort(hash_order)[node_indices]
    roots = find_min_reachable(*np.split(node_indices, 2), len(nodes))
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _merge_locally(edges_df: DataFrame, link_count: int, iteration: int) -> DataFrame:
    """Return each node's sorted local ``roots``, at most one per partition."""
    # Rehash on each iteration so long chains keep contracting regardless of their ID order.
    hash_exprs = alias_exprs(
        left_draw=f"xxhash64(left, {iteration})",
        right_draw=f"xxhash64(right, {iteration})",
    )
    return (
        edges_df.repartition(math.ceil(link_count / LINKS_PER_TASK), "left", "right")
        .select("left", "right", *hash_exprs)
        .mapInArrow(_find_local_roots, "node bigint, root bigint")
        .groupBy("node")
        .agg(*alias_exprs(roots="sort_array(collect_set(root))"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``left``-``right`` edges with its ``component`` representative."""
    with scratch_scope(edges_df.sparkSession) as persist_result:
        levels = []
        while True:
            edges_df = edges_df.filter("left <> right").distinct()
            edges_df, metrics = materialize_measured(
                edges_df, "links", link_count="count(*)"
            )
            if not metrics["link_count"]:
                break
            roots_df = materialize(
                _merge_locally(edges_df, metrics["link_count"], len(levels)), "roots"
            )
            levels.append(roots_df.select("node", *alias_exprs(component="roots[0]")))
            edges_df = roots_df.select(
                *alias_exprs(left="roots[0]", right="explode(roots)")
            )

        labels_df = levels.pop() if levels else edges_df.toDF("node", "component")
        for level_df in reversed(levels):
            parent_labels_df = labels_df.toDF("component", "merged_into")
            joined_df = spread_join(level_df, parent_labels_df, ["component"], "left")
            labels_df = joined_df.select(
                "node", *alias_exprs(component="coalesce(merged_into, component)")
            )
        return persist_result(labels_df)
