"""Commuting patterns: regional self-containment and employment centre catchments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.residents import is_employed
from milepost.operators.demographics import AreaNames, count_by_region
from milepost.operators.report import REGION_KEY
from milepost.operators.trips import explode_trip_end_regions, commutes
from milepost.settings import DEFAULTS, ReportSettings
from milepost.workspace import IterationState, materialize


def self_containment(
    trips: DataFrame,
    persons: DataFrame,
    area_names: AreaNames,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Count internal, outbound and inbound commutes and employed residents per region."""
    is_internal = F.coalesce(
        *(
            F.when(
                F.col("boundary") == boundary,
                F.col(f"start_{boundary}") == F.col(f"end_{boundary}"),
            )
            for boundary in settings.boundaries
        )
    )
    return (
        explode_trip_end_regions(commutes(trips, settings), settings.boundaries)
        .withColumn("stays", is_internal)
        .filter("stays IS NOT NULL")
        .groupBy(*REGION_KEY)
        .agg(
            F.expr("count_if(stays AND trip_end = 'start') AS internal"),
            F.expr("count_if(NOT stays AND trip_end = 'start') AS outbound"),
            F.expr("count_if(NOT stays AND trip_end = 'end') AS inbound"),
        )
        .withColumn(
            "self_containment", F.expr("try_divide(internal, internal + outbound)")
        )
        .join(
            count_by_region(
                persons, area_names, settings.boundaries, employed=is_employed()
            ),
            REGION_KEY,
            "left",
        )
        .fillna({"employed": 0})
    )


def compute_commuter_flows(
    trips: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count commutes from ``zone`` to ``other`` (``sends``) and from ``other`` to ``zone`` (``receives``).

    Each flow, including intrazonal ones, produces two rows: one for the origin and one for the destination.
    """
    flows = (
        commutes(trips, settings).groupBy("scenario", "start_sa2", "end_sa2").count()
    )
    return flows.filter("start_sa2 IS NOT NULL AND end_sa2 IS NOT NULL").selectExpr(
        "scenario",
        "stack(2, start_sa2, end_sa2, count, 0L, end_sa2, start_sa2, 0L, count) AS (zone, other, sends, receives)",
    )


def catchments(trips: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Assign each zone to an employment ``centre`` by following its largest commuter flows.

    A zone's ``parent`` is its top destination, provided that destination has more arrivals. Roots are found by pointer
    jumping: each iteration doubles the hops followed, so the iteration count is logarithmic in the longest path.
    """
    top_destination = "min_by(other, struct(-sends, other)) FILTER (WHERE sends > 0 AND other != zone)"
    zones = materialize(
        compute_commuter_flows(trips, settings)
        .groupBy("scenario", F.col("zone").alias("sa2"))
        .agg(F.sum("receives").alias("arrivals"), F.expr(top_destination).alias("top")),
        "commuting-zones",
    )
    destinations = zones.selectExpr(
        "scenario", "sa2 AS top", "arrivals AS top_arrivals"
    )
    state = IterationState("catchments")
    paths = state.advance(
        zones.join(destinations, ["scenario", "top"], "left")
        .selectExpr(
            "scenario",
            "sa2",
            "arrivals",
            "if(top_arrivals > arrivals, top, NULL) AS parent",
        )
        .selectExpr(
            "*", "coalesce(parent, sa2) AS centre", "int(parent IS NOT NULL) AS depth"
        )
        .withColumn("settled", F.isnull("parent"))
    )
    while not paths.filter("NOT settled").isEmpty():
        ancestors = paths.selectExpr(
            "scenario", "sa2 AS centre", "struct(centre, depth, settled) AS onward"
        )
        jump_exprs = [
            "onward.centre",
            "depth + onward.depth AS depth",
            "onward.settled",
        ]
        extended_paths = paths.join(ancestors, ["scenario", "centre"]).selectExpr(
            "scenario", "sa2", "arrivals", "parent", *jump_exprs
        )
        paths = state.advance(extended_paths)
    return paths.drop("settled")
