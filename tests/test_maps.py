"""Tests for boundary reprojection, GeoJSON export, spatial overlay and simplification."""

import json
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from milepost import TransverseMercator
from milepost.operators.simplify import simplify
from milepost.plans import maps
from milepost.sources.outputs import ModelOutputs
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_tuples,
    square,
    write_tables,
    zone,
)

BRITISH_GRID = TransverseMercator(
    -2, 49, 0.9996012717, 400_000, -100_000, 6_377_563.396, 299.3249646
)


def project(lon_lat, grid=TransverseMercator()):
    """Compute the exact Transverse Mercator projection as the meridian arc at a complex latitude, without series."""
    e2 = (2 - 1 / grid.inverse_flattening) / grid.inverse_flattening
    e = np.sqrt(e2)
    lon, lat = np.radians(np.reshape(lon_lat, (-1, 2)) - [grid.central_meridian, 0]).T
    isometric = np.arctanh(np.sin(lat)) - e * np.arctanh(e * np.sin(lat)) + 1j * lon
    for _ in range(10):
        lat = np.arcsin(np.tanh(isometric + e * np.arctanh(e * np.sin(lat))))
    nodes, weights = np.polynomial.legendre.leggauss(20)
    origin = np.radians(grid.origin_latitude)
    path = origin + np.outer(lat - origin, (nodes + 1) / 2)
    arc = (1 - e2 * np.sin(path) ** 2) ** -1.5 @ weights * (lat - origin) / 2
    arc *= grid.scale * grid.semi_major_axis * (1 - e2)
    return np.column_stack(
        [grid.false_easting + arc.imag, grid.false_northing + arc.real]
    )


def read_source_features(root):
    layers = {
        "regional_council": ("council_areas", "regc2018_1"),
        "sa2": ("sa2_areas", "sa22018__1"),
    }
    return {
        (layer, row["ord"]): (row[name_col], row["geometry"])
        for layer, (table, name_col) in layers.items()
        for row in read_rows(root, table)
    }


def flatten_rings(geometry):
    return [ring for polygon in geometry or [] for ring in polygon]


def vertices(geometry):
    return np.reshape(
        [vertex for ring in flatten_rings(geometry) for vertex in ring], (-1, 2)
    )


def ring_vertex_counts(geometry):
    return geometry and [[len(ring) for ring in polygon] for polygon in geometry]


def read_written_features(folder):
    return [
        json.loads(line)
        for part in folder.glob("part-*")
        for line in part.read_text("utf-8").splitlines()
    ]


def test_reprojection_round_trips_within_one_millimetre(spark, root):
    expected = {
        (layer, ordinal, name, polygon_no, ring_no, vertex_no): vertex
        for (layer, ordinal), (name, geometry) in read_source_features(root).items()
        for polygon_no, polygon in enumerate(geometry or [])
        for ring_no, ring in enumerate(polygon)
        for vertex_no, vertex in enumerate(ring)
    }
    rows = collect_tuples(maps.reproject_boundaries(spark, root))
    assert Counter(row[:6] for row in rows) == Counter(list(expected))
    assert (
        np.abs(
            project([row[6:] for row in rows]) - [expected[row[:6]] for row in rows]
        ).max()
        < 0.001
    )


def test_reprojection_uses_configured_grid(spark, tmp_path):
    lon_lat = [[-2, 49], [1.7, 52.7], [-7.5, 60.1]]
    root = write_tables(
        tmp_path, sa2_areas=[zone(1, "A", [[project(lon_lat, BRITISH_GRID).tolist()]])]
    )
    result_df = (
        maps.reproject_boundaries(spark, root, grid=BRITISH_GRID)
        .orderBy("vertex_no")
        .select("lon", "lat")
    )
    assert np.abs(np.subtract(collect_tuples(result_df), lon_lat)).max() < 1e-8


def test_geojson_export_preserves_geometry_and_overwrites_previous_output(
    spark, root, tmp_path
):
    maps.published_boundaries(spark, root, grid=BRITISH_GRID, folder=str(tmp_path))
    exported = maps.boundary_geojson_export(spark, root, folder=str(tmp_path)).collect()
    originals = read_source_features(root)
    assert sorted((row.layer, row.ord) for row in exported) == sorted(originals)
    for row in exported:
        (name, geometry), feature = originals[row.layer, row.ord], json.loads(
            row.feature
        )
        coordinates = feature["geometry"] and feature["geometry"]["coordinates"]
        points = vertices(coordinates)
        assert (feature["type"], feature["properties"], row.region) == (
            "Feature",
            {"region": name},
            name,
        )
        assert (ring_vertex_counts(coordinates), row.vertices) == (
            ring_vertex_counts(geometry),
            len(points),
        )
        assert np.allclose(project(points), vertices(geometry), rtol=0, atol=0.001)
        assert row[-4:] == (
            (*points.min(axis=0), *points.max(axis=0)) if len(points) else (None,) * 4
        )
    for layer in ("regional_council", "sa2"):
        expected = [json.loads(row.feature) for row in exported if row.layer == layer]
        assert sorted(
            read_written_features(tmp_path / f"{layer}.geojson"), key=str
        ) == sorted(expected, key=str)
    published_rows = collect_tuples(maps.published_boundaries(spark, root))
    assert_same_rows(
        published_rows, [(row.layer, row.region, row.feature) for row in exported]
    )


def test_combined_layer_contains_all_features(spark, root, tmp_path):
    def summarise_feature(name, geometry):
        first_vertex = vertices(geometry)[:1].ravel().tolist() or [None, None]
        hole_count = sum(len(polygon[1:]) for polygon in geometry or [])
        return (
            name,
            len(geometry or []),
            hole_count,
            len(vertices(geometry)),
            *first_vertex,
        )

    rows = collect_tuples(
        maps.combine_boundary_layers(spark, root, geojson_path=str(tmp_path))
    )
    projected_rows = [
        row if row[4] is None else (*row[:4], *project(row[4:])[0].tolist())
        for row in rows
    ]
    assert_same_rows(
        projected_rows,
        [
            summarise_feature(*feature)
            for feature in read_source_features(root).values()
        ],
    )
    assert len(read_written_features(tmp_path)) == len(rows)


def test_choropleth_writes_indicator_values_as_properties(
    spark, awkward_root, tmp_path
):
    features_df = maps.indicator_map_features(spark, awkward_root, folder=str(tmp_path))
    expected = [
        row.asDict()
        for row in features_df.where("layer = 'sa2'").drop("layer", "ord").collect()
    ]
    actual = [
        feature["properties"]
        for feature in read_written_features(tmp_path / "sa2.geojson")
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def exact_edges(ring):
    return pairwise((Fraction(x), Fraction(y)) for x, y in ring + ring[:1])


def ring_centroid(ring):
    terms = [
        (x1 * y2 - x2 * y1, x1 + x2, y1 + y2)
        for (x1, y1), (x2, y2) in exact_edges(ring)
    ]
    if not (twice_area := sum(term[0] for term in terms)):
        return None, None
    return tuple(
        float(sum(term[0] * term[axis] for term in terms) / (3 * twice_area))
        for axis in (1, 2)
    )


def classify_point(ring, x, y):
    """Classify a point as on, inside or outside a ring using its winding number."""
    offsets = np.array([complex(east - x, north - y) for east, north in ring])
    rotations = np.roll(offsets, -1) * offsets.conj()
    if ((rotations.imag == 0) & (rotations.real <= 0)).any():
        return "on"
    return "inside" if round(np.angle(rotations).sum() / (2 * np.pi)) % 2 else "outside"


def covers(geometry, x, y):
    locations = (
        [classify_point(ring, x, y) for ring in polygon]
        for polygon in geometry or []
        if polygon
    )
    return any(
        exterior != "outside" and "inside" not in holes
        for exterior, *holes in locations
    )


def test_overlay_matches_brute_force_search(spark, root):
    councils = sorted(read_rows(root, "council_areas"), key=lambda row: row["ord"])
    labels = [
        (row["sa2"], row["regional_council"])
        for row in read_rows(root, "link_table")
        if row["sa2"] is not None
    ]
    expected = []
    for row in read_rows(root, "sa2_areas"):
        x, y = ring_centroid(next(iter(flatten_rings((row["geometry"] or [])[:1])), []))
        matches = (
            area["regc2018_1"]
            for area in councils
            if x is not None and covers(area["geometry"], x, y)
        )
        council = next(matches, None)
        link_councils = [label for name, label in labels if name == row["sa22018__1"]]
        conflicts = sum(
            None not in (label, council) and label != council for label in link_councils
        )
        expected.append(
            (
                row["ord"],
                row["sa22018__1"],
                x,
                y,
                council,
                len(link_councils),
                conflicts,
            )
        )
    assert_same_rows(collect_tuples(maps.zone_council_overlay(spark, root)), expected)


def test_centroid_on_exterior_or_interior_ring_is_covered(spark, tmp_path):
    centroids = {
        "corner": (0, 0),
        "top": (500, 1000),
        "rim": (400, 500),
        "hole": (500, 500),
        "beside": (-50, 1000),
    }
    root = write_tables(
        tmp_path,
        council_areas=[
            {
                "ord": 1,
                "regc2018_1": "North",
                "geometry": [[square(0, 0), square(400, 400, 200)]],
            }
        ],
        sa2_areas=[
            zone(i, name, [[square(x - 8, y - 8, 16)]])
            for i, (name, (x, y)) in enumerate(centroids.items())
        ],
    )
    covered_df = maps.zone_council_overlay(spark, root).where("council = 'North'")
    assert {row.region for row in covered_df.collect()} == {"corner", "top", "rim"}


def distances_to_ring(points, ring):
    """Return the distance from each point to the nearest edge of a closed ring."""
    points, ring = (np.array(coords) @ [1, 1j] for coords in (points, ring))
    offsets = points[:, None] - ring[:-1]
    segments = np.diff(ring)
    return np.abs(offsets - segments * np.clip((offsets / segments).real, 0, 1)).min(
        axis=1
    )


@pytest.mark.parametrize("tolerance", [100, 1e6])
def test_simplify_respects_tolerance_and_preserves_shared_borders(
    spark, root, tolerance
):
    originals = read_source_features(root)
    retained = set()
    dropped = set()
    simplified = simplify(
        maps.load_map_layers(ModelOutputs(spark, root)), tolerance
    ).collect()
    assert len(simplified) == len(originals)
    for row in simplified:
        for before, after in zip(
            flatten_rings(originals[row.layer, row.ord][1]),
            flatten_rings(row.geometry),
            strict=True,
        ):
            old_vertices = set(map(tuple, before))
            new_vertices = set(map(tuple, after))
            if len(old_vertices) >= 3:
                assert (
                    new_vertices <= old_vertices
                    and len(new_vertices) >= 3
                    and after[0] == after[-1]
                )
                assert distances_to_ring(before, after).max() <= tolerance
                retained = retained | new_vertices
                dropped = dropped | (old_vertices - new_vertices)
    assert not retained & dropped


def test_simplify_reduces_vertex_count_with_minimal_area_change(spark, sample_root):
    stats = maps.simplify_boundaries(spark, sample_root).toArrow().to_pandas()
    assert stats.vertices_after.sum() < 0.6 * stats.vertices_before.sum()
    assert stats.km2_after.sum() == pytest.approx(stats.km2_before.sum(), rel=0.001)
