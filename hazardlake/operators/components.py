"""Connected components for graphs of any diameter.

In each iteration, every task contracts its own partition of the edges, and the local roots of nodes
that appear in multiple partitions are then linked. The process repeats on the much smaller graph of
roots. Each task holds at most about `edges_per_task` edges, even with high-degree nodes.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.sources.scratch import checkpoint

EDGES_PER_TASK = 500_000

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in `edges` (bigint columns `a` and `b`) with `component`, its component's minimum node ID.

    Converges in fewer iterations when adjacent nodes tend to have numerically close IDs.
    """
    remaining_edges = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    contractions = []
    while True:
        remaining_edges = checkpoint(remaining_edges.distinct())
        num_tasks = max(1, math.ceil(remaining_edges.count() / edges_per_task))
        partitioned_edges = (
            remaining_edges.repartitionByRange(num_tasks, "a", "b")
            if num_tasks > 1
            else remaining_edges.coalesce(1)
        )
        roots = checkpoint(
            partitioned_edges.mapInArrow(
                _label_local_components, "node bigint, component bigint"
            )
        )
        if num_tasks == 1:
            break
        parents = checkpoint(
            roots.groupBy("node").agg(F.min("component").alias("parent"))
        )
        contractions.append(parents)
        other_roots = roots.join(parents, "node").filter(
            F.col("component") != F.col("parent")
        )
        remaining_edges = other_roots.select(
            F.col("component").alias("a"), F.col("parent").alias("b")
        )

    for parents in reversed(contractions):
        parent_roots = parents.join(
            roots.withColumnRenamed("node", "parent"), "parent", "left"
        )
        roots = checkpoint(
            parent_roots.select(
                "node", F.coalesce("component", "parent").alias("component")
            )
        )
    return roots


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the components within one partition using minimum-root hooking and pointer jumping."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
