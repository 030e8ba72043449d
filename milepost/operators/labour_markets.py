"""Labour market areas: groups of neighbouring zones where most residents work and most workers live.

This follows the travel-to-work areas of Coombes and Bond (2008), with many merges per iteration. The trip log
is read once; merging operates on *interactions*, one row per pair of areas that share commuters or a border.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.geometry import ring_edges
from milepost.operators.commuting import compute_commuter_flows
from milepost.operators.maps import explode_rings
from milepost.operators.report import union_by_name
from milepost.operators.trips import explode_trip_ends
from milepost.session import run_concurrently
from milepost.settings import DEFAULTS, ReportSettings
from milepost.workspace import IterationState, materialize

_AREA_KEY = ["scenario", "zone"]
_AREA_TOTALS = {
    "commutes": "sum(sends)",
    "jobs": "sum(receives)",
    "internal": "sum(if(zone = other, sends, 0))",
}

# A flow's share of its origin's commutes times its share of its destination's jobs, summed over both directions.
_INTERACTION_STRENGTH = """
    coalesce(try_divide(pow(sends, 2), double(commutes) * other_jobs), 0)
    + coalesce(try_divide(pow(receives, 2), double(other_commutes) * jobs), 0)"""


def shared_edges(zones: DataFrame) -> DataFrame:
    """Return each shared ``edge`` per ``zone``, with ``metres``, a ``zones`` count and min/max zones as ``owners``."""
    edges = (
        explode_rings(
            zones.selectExpr("sa22018__1 AS zone", "geometry").filter(
                "zone IS NOT NULL"
            )
        )
        .select("zone", F.inline(ring_edges("ring")))
        .selectExpr(
            "zone",
            "sort_array(array(array(x1, y1), array(x2, y2))) AS edge",
            "hypot(x2 - x1, y2 - y1) AS metres",
        )
        .filter("metres > 0")
        .distinct()
    )
    edge_stats = edges.groupBy("edge").agg(
        F.expr("count(*) AS zones"), F.expr("array(min(zone), max(zone)) AS owners")
    )
    return edges.join(edge_stats.filter("zones > 1"), "edge")


def _compute_owner_borders(edges: DataFrame) -> DataFrame:
    """Compute ``border_metres`` between each ``zone`` and the ``other`` zones that own its edges, in both directions.

    This covers all adjacent pairs, except where more than three zones share an edge; see ``_with_hot_edge_borders``.
    """
    return (
        edges.withColumn("owner", F.explode("owners"))
        .filter("zone != owner")
        .selectExpr(
            "edge", "metres", "stack(2, zone, owner, owner, zone) AS (side, other)"
        )
        .distinct()
        .groupBy(F.col("side").alias("zone"), "other")
        .agg(F.sum(F.ceil("metres")).alias("border_metres"))
    )


def _with_hot_edge_borders(
    pairs: DataFrame, members: DataFrame, hot_edges: DataFrame
) -> DataFrame:
    """Add shared ``hot_edges`` as borders for interacting areas without one, without pairing all zones on an edge."""
    edges = (
        members.join(hot_edges.withColumnRenamed("zone", "sa2"), "sa2")
        .select(*_AREA_KEY, "edge", "metres")
        .distinct()
    )
    borderless_pairs = pairs.filter("zone != other AND border_metres = 0").select(
        *_AREA_KEY, "other"
    )
    other_edges = edges.selectExpr("scenario", "zone AS other", "edge")
    adjacent = borderless_pairs.join(edges, _AREA_KEY).join(
        other_edges, other_edges.columns, "left_semi"
    )
    return _aggregate_interactions(
        union_by_name(
            pairs,
            adjacent.select(
                *_AREA_KEY, "other", F.ceil("metres").alias("border_metres")
            ),
        )
    )


def build_labour_market_areas(
    trips: DataFrame,
    zones: DataFrame,
    min_containment: float,
    min_commutes: int,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Assign each zone in a scenario's trips to an ``area``, named after the member zone with the most jobs.

    Every zone starts as its own area. An area below the size or self-containment threshold merges into the neighbour
    with the strongest commuting interaction, until each area is ``self_contained`` or has no merge candidate. An area
    with no neighbour on the map, such as an island, may merge based on commuter flows alone.
    """
    viable_sql = f"commutes >= {min_commutes} AND internal >= {min_containment}D * greatest(commutes, jobs)"
    pair_state, member_state, merge_state = (
        IterationState(f"area-{label}") for label in ("ties", "members", "moves")
    )
    edges = materialize(shared_edges(zones), "shared-edges")
    hot_edges = edges.filter("zones > 3")
    has_hot_edges = not hot_edges.isEmpty()
    pairs = pair_state.advance(_build_zone_interactions(trips, edges, settings))
    members = _compute_area_totals(pairs).selectExpr(
        "scenario", "zone AS sa2", "jobs AS zone_jobs", "zone"
    )
    members = member_state.advance(members)
    while True:
        with_borders = (
            _with_hot_edge_borders(pairs, members, hot_edges)
            if has_hot_edges
            else pairs
        )
        if (
            merges := merge_state.advance(
                _resolve_merges(_select_merge_targets(with_borders, viable_sql))
            )
        ).isEmpty():
            break
        members, pairs = run_concurrently(
            trips.sparkSession,
            partial(member_state.advance, _apply_merges(merges, members, "zone")),
            partial(
                pair_state.advance,
                _aggregate_interactions(
                    _apply_merges(merges, _apply_merges(merges, pairs, "zone"), "other")
                ),
            ),
        )
    areas = members.groupBy(*_AREA_KEY).agg(
        F.expr("min_by(sa2, struct(-zone_jobs, sa2)) AS area"),
        F.expr("count(*) AS zones"),
    )
    return members.join(
        areas.join(_compute_area_totals(pairs), _AREA_KEY), _AREA_KEY
    ).selectExpr(
        "scenario",
        "sa2",
        "area",
        "zones",
        "commutes AS resident_commutes",
        "jobs",
        "internal AS internal_commutes",
        "try_divide(internal, greatest(commutes, jobs)) AS self_containment",
        f"{viable_sql} AS self_contained",
    )


def _build_zone_interactions(
    trips: DataFrame, edges: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Build the interactions between zones in a scenario's trips, including a self-pair for every zone."""
    zones = (
        explode_trip_ends(trips, ["sa2"])
        .filter("sa2 IS NOT NULL")
        .selectExpr("scenario", "sa2 AS zone")
        .distinct()
    )
    zones = materialize(zones, "modelled-zones")
    borders = zones.join(_compute_owner_borders(edges), "zone").join(
        zones.withColumnRenamed("zone", "other"), ["scenario", "other"], "left_semi"
    )
    return _aggregate_interactions(
        union_by_name(
            compute_commuter_flows(trips, settings),
            borders,
            zones.selectExpr("*", "zone AS other"),
        )
    )


def _aggregate_interactions(pairs: DataFrame) -> DataFrame:
    sums = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("sends", "receives", "border_metres")
    )
    return pairs.groupBy(*_AREA_KEY, "other").agg(*sums)


def _compute_area_totals(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_AREA_KEY).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in _AREA_TOTALS.items())
    )


def _select_merge_targets(pairs: DataFrame, viable_sql: str) -> DataFrame:
    """Select the preferred merge ``target`` for each non-viable area. A window partition has one row per area."""
    w_zone = Window.partitionBy(*_AREA_KEY)
    w_other = Window.partitionBy("scenario", "other")
    totals = {name: F.expr(sql).over(w_zone) for name, sql in _AREA_TOTALS.items()}
    return (
        pairs.withColumns(
            {
                "other_commutes": F.sum("receives").over(w_other),
                "other_jobs": F.sum("sends").over(w_other),
            }
        )
        .withColumns(
            {
                **totals,
                "has_neighbour": F.expr(
                    "bool_or(zone != other AND border_metres > 0)"
                ).over(w_zone),
            }
        )
        .filter(
            f"NOT ({viable_sql}) AND zone != other AND (border_metres > 0 OR NOT has_neighbour)"
        )
        .groupBy(*_AREA_KEY)
        .agg(
            F.expr(
                f"min_by(other, struct(-({_INTERACTION_STRENGTH}), -border_metres, other)) AS target"
            )
        )
    )


def _resolve_merges(proposals: DataFrame) -> DataFrame:
    """Return the merges to apply in this iteration, mapping each area (``zone``) to its ``target``.

    Two areas that select each other merge, along with any that select either. Any other merge is deferred if its
    target also proposes a merge, so areas grow gradually. Interaction strength is symmetric, which guarantees
    progress: there is always a mutual pair or a target with no proposal of its own.
    """
    stacked = proposals.selectExpr(
        "scenario",
        "stack(2, zone, target, NULL, target, NULL, zone) AS (host, onward, guest)",
    )
    w_target = Window.partitionBy("scenario", "host")
    return (
        stacked.withColumn("onward", F.max("onward").over(w_target))
        .withColumn("mutual", F.expr("bool_or(guest = onward)").over(w_target))
        .filter("guest IS NOT NULL AND (onward IS NULL OR mutual)")
        .selectExpr("scenario", "guest AS zone", "least(host, onward) AS target")
    )


def _apply_merges(merges: DataFrame, df: DataFrame, column: str) -> DataFrame:
    joined = df.join(
        merges.withColumnRenamed("zone", column), ["scenario", column], "left"
    )
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")
