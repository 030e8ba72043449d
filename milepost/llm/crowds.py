"""Dense clusters (*crowds*) of near-duplicate vectors, which would collide in every hash table.

A vector in an oversized cell (LSH bucket) is assigned to the crowd of the most central vector it shares such a cell
with, so the crowd's pairs are compared only once. Vectors within half the threshold angle of the centroid form the
crowd's *core*. By the triangle inequality all core pairs are linked, so their links are counted without comparison.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import sizes_to_offsets
from milepost.llm.tables import store, stored
from milepost.operators.skew import join_many_to_one

CELL_KEYS = ["space", "table", "cell"]

# Prevents rounding error from admitting a pair to a core when the exact cosine check would reject it.
_MARGIN = 1e-9


@stored
def find_crowds(vectors: DataFrame, crowded: DataFrame, min_cosine: float) -> DataFrame:
    """Assign each ``node`` in the ``crowded`` cells to a ``crowd`` and flag whether it is in the ``core``.

    A vector's centrality is the total ``size`` of its cells.
    """
    weights = crowded.groupBy("node").agg(F.sum("size").alias("weight"))
    pivots = (
        crowded.join(weights, "node")
        .groupBy(*CELL_KEYS)
        .agg(F.max(F.struct("weight", "node")).alias("pivot"))
    )
    pivots_by_node = join_many_to_one(
        crowded, store(pivots, "pivots"), CELL_KEYS
    ).groupBy("node")
    members = pivots_by_node.agg(F.max("pivot")["node"].alias("crowd")).join(
        vectors, "node"
    )
    unit_vector = F.arrow_udf(_normalize_vectors, "array<double>")("vector")
    members = store(
        members.select("node", "space", "copies", "crowd", unit_vector.alias("unit")),
        "members",
    )
    sums = (
        members.select("crowd", F.posexplode("unit"))
        .groupBy("crowd", "pos")
        .agg(F.sum("col").alias("col"))
    )
    centroids = sums.groupBy("crowd").agg(
        F.expr("sort_array(collect_list(struct(pos, col))).col AS centre"),
        F.expr("sqrt(sum(col * col)) AS length"),
    )
    dot_product = F.expr(
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (sum, term) -> sum + term)"
    )
    is_core = dot_product > F.col("length") * (
        math.cos(math.acos(min_cosine) / 2) + _MARGIN
    )
    with_centroids = join_many_to_one(members, store(centroids, "centres"), ["crowd"])
    return with_centroids.select(
        "node", "space", "copies", "crowd", is_core.alias("core")
    )


def count_core_links(crowds: DataFrame) -> DataFrame:
    """Return each core ``node`` with its number of ``links`` in the core and the core's representative (``other``)."""
    members = crowds.filter("core")
    cores = store(
        members.groupBy("crowd").agg(
            F.min("node").alias("other"), F.sum("copies").alias("total")
        ),
        "cores",
    )
    return join_many_to_one(members, cores, ["crowd"]).selectExpr(
        "node", "other", "total - copies AS links"
    )


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    values = vectors.flatten().to_numpy()
    sizes = vectors.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    values = values / np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes
    )
    return pa.ListArray.from_arrays(
        offsets,
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), sizes),
    )
