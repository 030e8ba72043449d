"""Geospatial jobs for the boundary layers. GeoJSON is written to ``folder/LAYER.geojson``, one feature per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.geometry import all_vertices, area
from milepost.operators import maps
from milepost.operators.report import union_by_name
from milepost.operators.simplify import simplify
from milepost.settings import (
    BASE,
    BOUNDARIES,
    FUTURE,
    NATIONAL_GRID,
    TransverseMercator,
)
from milepost.sources import geojson
from milepost.sources.outputs import ModelOutputs
from milepost.workspace import materialize, new_checkpoint_path


def load_map_layers(outputs: ModelOutputs) -> DataFrame:
    return maps.union_layers(outputs.council_areas(), outputs.zone_areas())


def _export_layers(
    layers: DataFrame,
    properties: list[str],
    grid: TransverseMercator,
    folder: str | None,
) -> DataFrame:
    """Reproject both layers to longitude/latitude, write them as GeoJSON and return them with a ``feature`` column."""
    features = maps.reproject(layers, grid).withColumn(
        "feature", geojson.to_feature_json(*properties)
    )
    features = materialize(features, "features")
    geojson.write_layers(
        features,
        folder or new_checkpoint_path(layers.sparkSession, "geojson"),
        BOUNDARIES,
    )
    return features


def boundary_geojson_export(
    spark: SparkSession,
    root: str,
    *,
    grid: TransverseMercator = NATIONAL_GRID,
    folder: str | None = None,
) -> DataFrame:
    """Write the council and zone layers as GeoJSON, and return each feature with its extent."""
    features = _export_layers(
        load_map_layers(ModelOutputs(spark, root)), ["region"], grid, folder
    )
    return maps.with_extent(features).drop("geometry")


def published_boundaries(
    spark: SparkSession,
    root: str,
    *,
    grid: TransverseMercator = NATIONAL_GRID,
    folder: str | None = None,
) -> DataFrame:
    """Write the council and zone layers as GeoJSON, and return the features read back from the output."""
    folder = folder or new_checkpoint_path(spark, "geojson")
    _export_layers(load_map_layers(ModelOutputs(spark, root)), ["region"], grid, folder)
    lines_by_layer = {
        layer: spark.read.text(geojson.layer_path(folder, layer))
        for layer in BOUNDARIES
    }
    lines = union_by_name(
        *(df.withColumn("layer", F.lit(layer)) for layer, df in lines_by_layer.items())
    )
    return lines.selectExpr(
        "layer",
        "get_json_object(value, '$.properties.region') AS region",
        "value AS feature",
    )


def reproject_boundaries(
    spark: SparkSession, root: str, *, grid: TransverseMercator = NATIONAL_GRID
) -> DataFrame:
    """Return one row per boundary vertex, reprojected from the national grid to longitude/latitude."""
    return maps.explode_lon_lat_vertices(
        load_map_layers(ModelOutputs(spark, root)), grid
    )


def combine_boundary_layers(
    spark: SparkSession,
    root: str,
    *,
    grid: TransverseMercator = NATIONAL_GRID,
    geojson_path: str | None = None,
) -> DataFrame:
    """Write councils and zones as one GeoJSON layer, then read it back and summarize each feature."""
    geojson_path = geojson_path or new_checkpoint_path(spark, "regions-geojson")
    regions = maps.reproject(load_map_layers(ModelOutputs(spark, root)), grid)
    geojson.write_features(
        regions.withColumn("feature", geojson.to_feature_json("region")), geojson_path
    )
    return maps.summarize_geometries(geojson.read_features(spark, geojson_path))


def indicator_map_features(
    spark: SparkSession,
    root: str,
    *,
    base: str = BASE,
    future: str = FUTURE,
    grid: TransverseMercator = NATIONAL_GRID,
    folder: str | None = None,
) -> DataFrame:
    """Write the boundary features with daily car kilometres in two scenarios, for use in a choropleth map."""
    outputs = ModelOutputs(spark, root, [base, future])
    layers_with_km = maps.with_vehicle_km(
        load_map_layers(outputs), outputs.links(), outputs.volumes(["pv"]), base, future
    )
    return _export_layers(
        layers_with_km, ["region", "base_km", "future_km", "change_km"], grid, folder
    ).drop("geometry", "feature")


def simplify_boundaries(
    spark: SparkSession,
    root: str,
    *,
    tolerance_metres: float = 100.0,
    grid: TransverseMercator = NATIONAL_GRID,
    folder: str | None = None,
) -> DataFrame:
    """Write simplified boundaries for web maps, preserving shared borders between adjacent regions.

    Returns each GeoJSON feature with its vertex count and area before and after simplification.
    """

    def with_geometry_stats(layers: DataFrame, suffix: str) -> DataFrame:
        vertex_count = F.size(all_vertices("geometry")).cast("bigint")
        return layers.withColumns(
            {
                f"vertices_{suffix}": vertex_count,
                f"km2_{suffix}": area("geometry") / 1e6,
            }
        )

    simplified = with_geometry_stats(
        simplify(
            with_geometry_stats(load_map_layers(ModelOutputs(spark, root)), "before"),
            tolerance_metres,
        ),
        "after",
    )
    features = _export_layers(simplified, ["region"], grid, folder)
    return features.select(
        *maps.FEATURE_COLUMNS,
        "vertices_before",
        "vertices_after",
        "km2_before",
        "km2_after",
        "feature",
    )


def population_density(spark: SparkSession, root: str) -> DataFrame:
    """Compute residents per square kilometre for each zone, using the area of its boundary geometry."""
    outputs = ModelOutputs(spark, root)
    return maps.compute_population_density(outputs.persons(), outputs.zone_areas())


def zone_council_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Assign each zone to a council by spatial overlay, and count its links labelled with a different council."""
    outputs = ModelOutputs(spark, root)
    return maps.overlay_zones_on_councils(
        outputs.zone_areas(), outputs.council_areas(), outputs.links()
    )
