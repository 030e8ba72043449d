"""Graph analysis of the link table: connected components, congested corridors and driving times."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.hourly import zero_if_missing
from milepost.operators.graphs import (
    NODE_KEY,
    connected_components,
    compute_pairwise_times,
    compute_times_from_nearest,
)
from milepost.operators.links import (
    NULLABLE_CELL,
    LINK_KEY,
    by_period,
    clean_links,
    compute_max_period_volumes,
    select_profiles,
)
from milepost.operators.skew import join_lookup, join_many_to_one
from milepost.settings import BOUNDARIES, Periods
from milepost.workspace import materialize


def _links_to_edges(links: DataFrame) -> DataFrame:
    edges = clean_links(links).withColumnsRenamed(
        {"from_node": "tail", "to_node": "head"}
    )
    return edges.filter("tail IS NOT NULL AND head IS NOT NULL")


def _join_components(edges: DataFrame, components: DataFrame) -> DataFrame:
    return join_many_to_one(
        edges.withColumnRenamed("tail", "node"), components, NODE_KEY
    )


def find_network_components(links: DataFrame) -> DataFrame:
    """Return each network's connected components and their sizes. ``is_main`` flags the one with the most nodes."""
    component_key = ["scenario", "component"]
    edges = _links_to_edges(links)
    components = connected_components(edges, BOUNDARIES)
    component_sizes = materialize(
        _join_components(edges.select("scenario", "tail", "id", "length"), components)
        .groupBy(*component_key)
        .agg(
            F.count_distinct("id").alias("links"),
            (F.sum(zero_if_missing("length")) / 1000).alias("km"),
        )
        .join(
            components.groupBy(*component_key).agg(F.count("*").alias("nodes")),
            component_key,
        ),
        "islands",
    )
    largest = component_sizes.groupBy("scenario").agg(
        F.expr("min_by(component, struct(-nodes, component)) AS main")
    )
    joined = join_lookup(component_sizes, largest, ["scenario"])
    return joined.selectExpr(
        *component_key, "nodes", "links", "km", "component = main AS is_main"
    )


def find_congested_corridors(
    links: DataFrame, volumes: DataFrame, periods: Periods, vc_threshold: float
) -> DataFrame:
    """Group connected links above the volume/capacity threshold per period, labelled by their smallest node ID."""
    edges = _links_to_edges(links).filter("capacity > 0")
    edge_volumes = join_many_to_one(
        edges, compute_max_period_volumes(volumes, periods), LINK_KEY
    )
    congested = materialize(
        by_period(edge_volumes, periods, "volume")
        .withColumn("vc", F.expr("volume / (capacity * period_hours)"))
        .filter(F.col("vc") > vc_threshold)
        # Treat each (scenario, period) pair as a separate network.
        .withColumns(
            {
                "network": F.struct("scenario", "period"),
                "scenario": F.to_json(F.array("scenario", "period")),
            }
        ),
        "congested-links",
    )
    return (
        _join_components(congested, connected_components(congested, BOUNDARIES))
        .groupBy(
            "network.scenario", "network.period", F.col("component").alias("corridor")
        )
        .agg(
            F.count_distinct("id").alias("links"),
            (F.sum(zero_if_missing("length")) / 1000).alias("km"),
            F.max("vc").alias("peak_vc"),
        )
    )


def timed_edges(links: DataFrame, times: DataFrame, hour: int) -> DataFrame:
    """Build directed edges weighted by the minimum positive travel time in ``hour``, dropping links without one."""
    valid_times = select_profiles(times, "seconds", NULLABLE_CELL).filter(
        f"seconds_{hour} > 0"
    )
    costs = valid_times.groupBy(*LINK_KEY).agg(
        F.min(f"seconds_{hour}").alias("seconds")
    )
    edges = _links_to_edges(links).select(*LINK_KEY, "tail", "head", *BOUNDARIES)
    grouped_edges = join_many_to_one(edges, costs, LINK_KEY).groupBy(
        "scenario", "tail", "head", *BOUNDARIES
    )
    return materialize(
        grouped_edges.agg(F.min("seconds").alias("seconds")), "timed-edges"
    )


def compute_drive_time_to_centre(
    links: DataFrame, times: DataFrame, hour: int
) -> DataFrame:
    """Compute the shortest driving time from every node to the ``centre``, the zone with the most link rows."""
    centres = materialize(
        links.filter("sa2 IS NOT NULL")
        .groupBy("scenario", "sa2")
        .count()
        .groupBy("scenario")
        .agg(F.expr("min_by(sa2, struct(-count, sa2)) AS centre")),
        "centres",
    )
    edges = timed_edges(links, times, hour)
    centre_edges = join_lookup(edges, centres, ["scenario"]).filter("sa2 = centre")
    targets = materialize(
        centre_edges.selectExpr(
            "scenario", "explode(array(tail, head)) AS node"
        ).distinct(),
        "targets",
    )
    reversed_edges = edges.withColumns({"tail": F.col("head"), "head": F.col("tail")})
    drive_times = materialize(
        compute_times_from_nearest(reversed_edges, targets, BOUNDARIES), "drive-times"
    )
    return join_lookup(drive_times, centres, ["scenario"]).select(
        "scenario", "node", "centre", "seconds"
    )


def compute_zone_skims(
    links: DataFrame, times: DataFrame, hour: int, limit: float = math.inf
) -> DataFrame:
    """Compute the shortest driving time between all connected zones, each represented by its smallest tail node ID.

    The search stops at ``limit`` seconds, and pairs beyond that are omitted.
    """
    edges = timed_edges(links, times, hour)
    edges_by_zone = edges.filter("sa2 IS NOT NULL").groupBy("scenario", "sa2")
    zone_nodes = materialize(edges_by_zone.agg(F.min("tail").alias("node")), "anchors")
    return (
        compute_pairwise_times(
            edges, zone_nodes.select(*NODE_KEY).distinct(), BOUNDARIES, limit
        )
        .join(zone_nodes.withColumnRenamed("sa2", "destination"), NODE_KEY)
        .join(
            zone_nodes.selectExpr("scenario", "node AS source", "sa2 AS origin"),
            ["source", "scenario"],
        )
        .select("scenario", "origin", "destination", "seconds")
    )
