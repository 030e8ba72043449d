"""Topology-preserving simplification of boundary geometries.

Simplifying each region independently opens gaps between neighbours. Instead, rings are split into arcs at
junctions, the vertices where rings meet or diverge, and each arc's simplification depends only on that arc.
Every ring that shares it, in either direction and in any layer, therefore keeps the same vertices.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.geometry import GEOMETRY_TYPE
from milepost.operators.maps import explode_rings
from milepost.operators.skew import join_many_to_one
from milepost.workspace import materialize

# Pickle this module by value so that it ships with the tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FEATURE_KEY = ["layer", "ord"]


def simplify(layers: DataFrame, tolerance: float) -> DataFrame:
    """Remove vertices without shifting any boundary by more than ``tolerance``, in coordinate units.

    No vertex is moved or added, and no ring collapses. Output rings are closed.
    """

    @F.pandas_udf(GEOMETRY_TYPE)
    def simplify_udf(geometries: pd.Series, junctions: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _simplify_geometry(*feature, tolerance)
                for feature in zip(geometries, junctions)
            ],
            dtype=object,
        )

    with_junctions = layers.join(_find_junctions(layers), _FEATURE_KEY, "left")
    return with_junctions.withColumn(
        "geometry", simplify_udf("geometry", "junctions")
    ).select(*layers.columns)


def _find_junctions(layers: DataFrame) -> DataFrame:
    """Collect each feature's junctions: vertices that have different neighbours in different rings."""
    vertices = materialize(
        explode_rings(layers)
        .selectExpr(
            *_FEATURE_KEY,
            "filter(ring, (point, i) -> point != ring[pmod(i - 1, size(ring))]) AS ring",
        )
        .selectExpr("*", "posexplode(ring) AS (i, point)")
        .selectExpr(
            *_FEATURE_KEY,
            "point[0] AS x",
            "point[1] AS y",
            "xxhash64(sort_array(array(ring[pmod(i - 1, size(ring))], ring[pmod(i + 1, size(ring))]))) AS neighbours",
        ),
        "corners",
    )
    junction_coords = (
        vertices.groupBy("x", "y")
        .agg(F.expr("min(neighbours) != max(neighbours) AS fork"))
        .where("fork")
    )
    junctions = join_many_to_one(vertices, junction_coords, ["x", "y"])
    return junctions.groupBy(*_FEATURE_KEY).agg(
        F.collect_set(F.array("x", "y")).alias("junctions")
    )


def _simplify_geometry(
    geometry: np.ndarray | None, junctions: np.ndarray | None, tolerance: float
) -> list | None:
    if geometry is None:
        return None
    junction_points = _as_complex([] if junctions is None else junctions)
    simplified = (
        [
            _simplify_ring(_as_complex(ring), junction_points, tolerance)
            for ring in polygon
        ]
        for polygon in geometry
    )
    return [
        [np.column_stack([ring.real, ring.imag]).tolist() for ring in polygon]
        for polygon in simplified
    ]


def _as_complex(points: np.ndarray | list) -> np.ndarray:
    """Convert points to complex numbers so that NumPy can compare, sort and subtract them as (x, y) pairs."""
    return np.array(list(points), dtype=float).reshape(-1, 2).view(complex).ravel()


def _simplify_ring(
    ring: np.ndarray, junctions: np.ndarray, tolerance: float
) -> np.ndarray:
    vertices = ring[ring != np.roll(ring, 1)]
    if len(vertices) < 3:
        return ring
    split_indices = np.flatnonzero(np.isin(vertices, junctions))
    if not len(split_indices):
        split_indices = np.array([vertices.argmin()])
    closed_ring = np.append(
        np.roll(vertices, -split_indices[0]), vertices[split_indices[0]]
    )
    split_indices = np.append(split_indices - split_indices[0], len(vertices))
    arcs = [
        _simplify_arc(closed_ring[start : stop + 1], tolerance)[1:]
        for start, stop in zip(split_indices, split_indices[1:])
    ]
    return np.concatenate([closed_ring[:1], *arcs])


def _simplify_arc(arc: np.ndarray, tolerance: float) -> np.ndarray:
    """Simplify an arc with Douglas-Peucker, always starting from its lexicographically smaller end.

    An open arc keeps at least one interior vertex and a closed arc at least two, so no ring collapses to zero area.
    """
    if (arc[-1], arc[-2]) < (arc[0], arc[1]):
        return _simplify_arc(arc[::-1], tolerance)[::-1]
    keep_mask = np.zeros(len(arc), dtype=bool)
    keep_mask[[0, -1]] = True
    stack = [(0, len(arc) - 1, 2 if arc[0] == arc[-1] else 1)]
    while stack:
        start, stop, forced_splits = stack.pop()
        if stop - start < 2:
            continue
        offsets = arc[start + 1 : stop] - arc[start]
        chord = arc[stop] - arc[start]
        distances = np.abs(
            offsets - chord * np.clip((offsets / chord).real, 0, 1)
            if chord
            else offsets
        )
        if forced_splits > 0 or distances.max() > tolerance:
            farthest = start + 1 + distances.argmax()
            keep_mask[farthest] = True
            stack += [
                (start, farthest, forced_splits - 1),
                (farthest, stop, forced_splits - 1),
            ]
    return arc[keep_mask]
