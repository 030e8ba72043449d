"""Boundary map operators: reprojection, areas, spatial overlay and choropleth indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.geometry import all_vertices, area, centroid, ring_edges
from milepost.functions.projection import to_lon_lat, inverse_projection_steps
from milepost.functions.sql import literal
from milepost.operators.links import compute_daily_vehicle_km
from milepost.operators.report import union_by_name
from milepost.operators.skew import replicate_per_scenario
from milepost.settings import NATIONAL_GRID, TransverseMercator
from milepost.workspace import materialize

FEATURE_COLUMNS = ["layer", "ord", "region"]


def union_layers(councils: DataFrame, zones: DataFrame) -> DataFrame:
    """Union both maps into one table of ``layer``, ``ord``, ``region`` and ``geometry``, without merging features."""
    return union_by_name(
        councils.selectExpr(
            "'regional_council' AS layer", "ord", "regc2018_1 AS region", "geometry"
        ),
        zones.selectExpr("'sa2' AS layer", "ord", "sa22018__1 AS region", "geometry"),
    )


def reproject(
    layers: DataFrame, projection: TransverseMercator = NATIONAL_GRID
) -> DataFrame:
    """Reproject feature geometries to longitude and latitude."""
    return layers.withColumn("geometry", to_lon_lat("geometry", projection))


def explode_rings(features: DataFrame) -> DataFrame:
    """Explode ``geometry`` into one row per ``ring``, with zero-based ``polygon_no`` and ``ring_no``."""
    polygons = features.selectExpr(
        "*", "posexplode(geometry) AS (polygon_no, polygon)"
    ).drop("geometry")
    return polygons.selectExpr("*", "posexplode(polygon) AS (ring_no, ring)").drop(
        "polygon"
    )


def explode_lon_lat_vertices(
    layers: DataFrame, projection: TransverseMercator = NATIONAL_GRID
) -> DataFrame:
    """Return one row per vertex, with its position in the geometry and its longitude and latitude."""
    vertices = (
        explode_rings(layers)
        .selectExpr("*", "posexplode(ring) AS (vertex_no, point)")
        .drop("ring")
    )
    for step in inverse_projection_steps(projection):
        vertices = vertices.withColumn("point", F.expr(step))
    return vertices.selectExpr("*", "point[0] AS lon", "point[1] AS lat").drop("point")


def with_extent(features: DataFrame) -> DataFrame:
    """Add each feature's number of ``vertices`` and its longitude/latitude bounding box."""
    bbox_exprs = [
        f"array_{bound}(transform(points, point -> point[{index}])) AS {bound}_{axis}"
        for bound in ("min", "max")
        for index, axis in enumerate(("lon", "lat"))
    ]
    with_points = features.withColumn("points", all_vertices("geometry"))
    return with_points.selectExpr(
        "*", "bigint(size(points)) AS vertices", *bbox_exprs
    ).drop("points")


def summarize_geometries(features: DataFrame) -> DataFrame:
    """Return each feature's ``region``, its polygon, hole and vertex counts, and its first vertex."""
    return features.withColumn("points", all_vertices("geometry")).selectExpr(
        "region",
        "coalesce(array_size(geometry), 0) AS polygons",
        "coalesce(aggregate(geometry, 0, (holes, polygon) -> holes + greatest(size(polygon) - 1, 0)), 0) AS holes",
        "bigint(size(points)) AS vertices",
        "get(points, 0)[0] AS first_lon",
        "get(points, 0)[1] AS first_lat",
    )


def with_vehicle_km(
    layers: DataFrame, links: DataFrame, volumes: DataFrame, base: str, future: str
) -> DataFrame:
    """Add daily ``base_km``, ``future_km`` and ``change_km``; null where a network lacks the region."""
    scenarios = {"base_km": base, "future_km": future}
    km_exprs = (
        f"max(vehicle_km) FILTER (WHERE scenario = {literal(scenario)}) AS {name}"
        for name, scenario in scenarios.items()
    )
    vehicle_km = (
        compute_daily_vehicle_km(links, volumes)
        .groupBy(F.col("boundary").alias("layer"), "region")
        .agg(*map(F.expr, km_exprs))
    )
    joined = layers.join(vehicle_km, ["layer", "region"], "left")
    return joined.selectExpr(
        *layers.columns, *scenarios, "future_km - base_km AS change_km"
    )


def compute_population_density(persons: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute residents per square kilometre for every map zone and scenario, including unpopulated zones."""
    areas = (
        zones.select(
            "ord",
            "sa22018_v1",
            "sa22018__1",
            (area("geometry") / 1e6).alias("area_km2"),
        )
        .groupBy(F.col("sa22018_v1").alias("sa2"))
        .agg(
            F.max_by("sa22018__1", "ord").alias("region"),
            F.max_by("area_km2", "ord").alias("area_km2"),
        )
    )
    residents = materialize(
        persons.groupBy("scenario", "sa2").agg(F.count("*").alias("population")),
        "residents",
    )
    return (
        replicate_per_scenario(areas, residents)
        .join(residents, ["scenario", "sa2"], "left")
        .fillna({"population": 0})
        .withColumn("per_km2", F.expr("if(area_km2 > 0, population / area_km2, NULL)"))
    )


def find_covering_features(points: DataFrame, features: DataFrame) -> DataFrame:
    """Join each ``point`` at ``x``, ``y`` to the ``ord`` of every feature that covers it, boundary included.

    The point-in-polygon test casts a ray east and counts its crossings of each ring. Points and edges are bucketed
    into horizontal strips of the mean edge height, so a point is joined only to the edges in its own strip, an edge
    spans two strips on average, and no task ever holds a whole map.
    """
    edges = explode_rings(features.select("ord", "geometry")).select(
        "ord",
        "polygon_no",
        "ring_no",
        F.expr("array_min(ring)[0] AS west"),
        F.expr("array_max(ring)[0] AS east"),
        ring_edges("ring").alias("edges"),
    )
    edges = materialize(
        edges.select("*", F.inline_outer("edges")).drop("edges"), "outline-edges"
    )
    strip_height = edges.agg(F.expr("avg(abs(y2 - y1))")).first()[0] or 1.0
    strips_sql = f"sequence(floor(least(y1, y2) / {strip_height!r}D), floor(greatest(y1, y2) / {strip_height!r}D))"
    in_edge_x_range = "x BETWEEN least(x1, x2) AND greatest(x1, x2)"
    return (
        points.withColumn("strip", F.floor(F.col("y") / strip_height))
        .join(edges.withColumn("strip", F.explode(F.expr(strips_sql))), "strip")
        .filter(
            "x BETWEEN west AND east AND y BETWEEN least(y1, y2) AND greatest(y1, y2)"
        )
        .withColumn("side", F.expr("(x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)"))
        .groupBy("point", "ord", "polygon_no", "ring_no")
        .agg(
            F.expr(f"bool_or(side = 0 AND {in_edge_x_range}) AS on_ring"),
            F.expr(
                "count_if((y1 > y) != (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1 AS inside"
            ),
        )
        .groupBy("point", "ord", "polygon_no")
        .agg(
            F.expr("bool_or(ring_no = 0 AND (inside OR on_ring)) AS in_outline"),
            F.expr("bool_or(ring_no > 0 AND inside AND NOT on_ring) AS in_hole"),
        )
        .filter("in_outline AND NOT in_hole")
        .select("point", "ord")
    )


def overlay_zones_on_councils(
    zones: DataFrame, councils: DataFrame, links: DataFrame
) -> DataFrame:
    """Find the council covering each zone's centroid and count the zone's links assigned to a different council."""
    centroids = materialize(
        zones.selectExpr(
            "ord", "sa22018__1 AS region", "get(get(geometry, 0), 0) AS outline"
        )
        .select("ord", "region", centroid("outline").alias("centre"))
        .selectExpr("ord", "region", "centre.x AS centre_x", "centre.y AS centre_y"),
        "zone-centres",
    )
    zone_councils = (
        find_covering_features(
            centroids.selectExpr("ord AS point", "centre_x AS x", "centre_y AS y"),
            councils,
        )
        .join(councils.select("ord", "regc2018_1"), "ord")
        .groupBy("point")
        .agg(F.min_by("regc2018_1", "ord").alias("council"))
        .withColumnRenamed("point", "ord")
    )
    link_counts = links.groupBy(
        F.col("sa2").alias("region"), "regional_council"
    ).count()
    return (
        centroids.join(zone_councils, "ord", "left")
        .join(link_counts, "region", "left")
        .groupBy(*centroids.columns, "council")
        .agg(
            F.expr("coalesce(sum(count), 0) AS links"),
            F.expr(
                "sum(if(regional_council != council, count, 0)) AS conflicting_links"
            ),
        )
    )
