"""Newline-delimited GeoJSON. One feature per line allows layers to be written and read in parallel."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.geometry import GEOMETRY_TYPE
from milepost.session import run_concurrently
from milepost.sources.sinks import writing


def to_feature_json(*property_cols: str) -> Column:
    """Serialize a row as a Feature with ``geometry`` as a MultiPolygon, keeping null properties and geometries."""
    multipolygon = F.struct(
        F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates")
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*property_cols).alias("properties"),
        F.when(F.col("geometry").isNotNull(), multipolygon).alias("geometry"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def write_features(features: DataFrame, path: str) -> None:
    """Write the ``feature`` column as text, overwriting any previous version of the map."""
    with writing(features.select("feature"), path, replace=True) as writer:
        writer.save(format="text")


def layer_path(folder: str, layer: str) -> str:
    return f"{folder}/{layer}.geojson"


def write_layers(features: DataFrame, folder: str, layers: Sequence[str]) -> None:
    """Write each layer's features to its own ``layer_path``."""
    dfs_by_path = {
        layer_path(folder, layer): features.filter(F.col("layer") == layer)
        for layer in layers
    }
    run_concurrently(
        features.sparkSession,
        *(partial(write_features, df, path) for path, df in dfs_by_path.items()),
    )


def read_features(
    spark: SparkSession, path: str, properties_ddl: str = "region string"
) -> DataFrame:
    """Read the declared properties and the ``geometry`` of MultiPolygon features."""
    schema = f"properties struct<{properties_ddl}>, geometry struct<coordinates {GEOMETRY_TYPE}>"
    features = spark.read.json(path, schema=schema, mode="FAILFAST")
    return features.select(
        "properties.*", F.col("geometry.coordinates").alias("geometry")
    )
