"""Connected components of a similarity graph, computed by repeatedly contracting blocks of edges."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import mix64
from milepost.llm.tables import store, stored
from milepost.operators.skew import join_many_to_one, get_rows_per_task

EDGE_SCHEMA = "node long, other long"


@stored
def with_leaders(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``rank`` in each member's connected component. ``node`` must be unique."""
    labelled = members.join(connected_components(edges), "node", "left")
    labelled = store(
        labelled.withColumn("component", F.coalesce("component", "node")), "members"
    )
    leaders = store(
        labelled.groupBy("component").agg(F.min("rank").alias("leader")), "leaders"
    )
    return join_many_to_one(labelled, leaders, ["component"]).drop("component")


@stored
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` (``EDGE_SCHEMA``) with its ``component``, the id of a representative node.

    Each task contracts its blocks of edges into star graphs. Stars that share a node are connected by an edge between
    their roots, and the process repeats on that smaller graph. Roots are chosen by hash, so a path shrinks by a
    constant factor per level. No task holds more than one block, regardless of component size.
    """
    block_edges = get_rows_per_task(edges.sparkSession)
    levels = []
    while True:
        stars = store(
            edges.mapInArrow(partial(_contract_blocks, block_edges), EDGE_SCHEMA),
            "stars",
        )
        roots = store(
            stars.groupBy("node").agg(F.min("other").alias("component")), "centres"
        )
        levels.append(roots)
        cross_edges = stars.join(roots, "node").filter("other != component")
        edges = store(
            cross_edges.selectExpr("other AS node", "component AS other").distinct(),
            "bridges",
        )
        if not (n_edges := edges.count()):
            break
        edges = edges.coalesce(math.ceil(n_edges / block_edges)).sortWithinPartitions(
            "other"
        )
    labels = levels.pop()
    for roots in reversed(levels):
        parent_labels = labels.selectExpr("node AS component", "component AS merged")
        merged = join_many_to_one(roots, parent_labels, ["component"], "left")
        labels = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of the given edges and the root of each node's component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    by_priority = np.argsort(mix64(nodes))
    priority = np.argsort(by_priority)
    left, right = priority[node_indices].reshape(2, -1)
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
    return nodes, nodes[by_priority[parent[priority]]]


def _contract_blocks(
    block_edges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["other"].to_numpy()]]
        )
        while buffer.shape[1] >= block_edges:
            block, buffer = np.hsplit(buffer, [block_edges])
            yield pa.record_batch(list(find_component_roots(*block)), ["node", "other"])
    if buffer.size:
        yield pa.record_batch(list(find_component_roots(*buffer)), ["node", "other"])
