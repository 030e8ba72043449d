"""Travel demand from the trip log: shares, distributions and origin-destination matrices.

Each function scans the log once and pre-aggregates before the shuffle, so data skew, such as a zone with a third
of all trips, adds no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.trips import distance_band_upper_bound
from milepost.operators.demographics import AreaNames, count_by_region
from milepost.operators.links import compute_daily_vehicle_km
from milepost.operators.report import (
    REGION_KEY,
    explode_boundaries,
    densify_regions,
    share_of_total,
)
from milepost.operators.trips import MEAN_HOURS, MEAN_KM, get_valid_trips
from milepost.settings import DEFAULTS, ReportSettings
from milepost.workspace import IterationState

OD_PAIR = ["start_sa2", "end_sa2"]

_ITERATIONS_PER_PLAN = 5


def _trip_end_area_columns(trip_end: str, settings: ReportSettings) -> list[str]:
    return [f"{trip_end}_{boundary}" for boundary in settings.boundaries]


def compute_mode_shares(
    trips: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute trips, kilometres and their shares per reported mode group, by origin region and overall."""
    by_area = (
        get_valid_trips(trips, settings)
        .filter(F.col("mode_group").isin(*settings.trip_modes))
        .groupBy("scenario", *_trip_end_area_columns("start", settings), "mode_group")
        .agg(F.count("*").alias("trips"), F.sum("metres").alias("metres"))
    )
    subtotals = explode_boundaries(
        by_area, settings.boundaries, prefix="start_", overall=True
    ).filter("region IS NOT NULL")
    return (
        densify_regions(subtotals, {"mode_group": settings.trip_modes})
        .fillna(0, ["trips", "metres"])
        .select(
            *REGION_KEY,
            "mode_group",
            "trips",
            F.expr("metres / 1000 AS km"),
            share_of_total("trips", *REGION_KEY).alias("trip_share"),
            share_of_total("metres", *REGION_KEY).alias("km_share"),
        )
    )


def count_trips_by_distance_band(
    trips: DataFrame, max_km: int, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count trips per mode group in right-closed 1 km bands. Out-of-range trips have null bounds."""
    return (
        get_valid_trips(trips, settings)
        .groupBy(
            "scenario",
            "mode_group",
            distance_band_upper_bound(F.col("metres") / 1000, max_km).alias("upper_km"),
        )
        .agg(F.count("*").alias("trips"))
        .selectExpr(
            "scenario", "mode_group", "upper_km - 1 AS lower_km", "upper_km", "trips"
        )
        .withColumn("share", share_of_total("trips", "scenario", "mode_group"))
    )


def compute_trip_percentiles(
    trips: DataFrame,
    percentiles: Sequence[int],
    settings: ReportSettings = DEFAULTS,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles of duration and distance per origin council and mode group.

    Uses mergeable quantile summaries: each result is an observed value, within 1 / ``accuracy`` of the true rank.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    group_key = ["scenario", "start_regional_council", "mode_group"]
    return (
        get_valid_trips(trips, settings)
        .groupBy(*group_key)
        .agg(
            F.count("*").alias("trips"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("trav_seconds", quantiles, accuracy).alias("seconds"),
            F.percentile_approx("metres", quantiles, accuracy).alias("metres"),
        )
        .select(
            *group_key,
            "trips",
            F.inline(F.arrays_zip("percentile", "seconds", "metres")),
        )
        .selectExpr(*group_key, "percentile", "trips", "seconds", "metres / 1000 AS km")
    )


def estimate_distinct_travellers(
    trips: DataFrame, settings: ReportSettings = DEFAULTS, sketch_bits: int = 14
) -> DataFrame:
    """Count arriving trips and estimate distinct travellers per region and overall.

    Builds one theta sketch per destination and rolls them up, so person ids are never shuffled. Counts are exact up
    to 2 ** ``sketch_bits``; above that, the default has a standard error of 0.8%. Duplicates and row order do not
    affect the estimates.
    """
    by_area = (
        get_valid_trips(trips, settings)
        .groupBy("scenario", *_trip_end_area_columns("end", settings))
        .agg(
            F.count("*").alias("trips"),
            F.theta_sketch_agg(F.xxhash64("person"), sketch_bits).alias("sketch"),
        )
    )
    travellers = F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits))
    return (
        explode_boundaries(by_area, settings.boundaries, prefix="end_", overall=True)
        .filter("region IS NOT NULL")
        .groupBy(*REGION_KEY)
        .agg(F.sum("trips").alias("trips"), travellers.alias("travellers"))
    )


def count_trips_in_progress(
    trips: DataFrame, step_seconds: int, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count trips in progress at each multiple of ``step_seconds``, per origin council and mode group.

    Each trip emits +1 at its first time step and -1 after its last, so its cost is independent of its
    duration. The cumulative sum then processes at most one row per time step.
    """
    group_key = ["scenario", "start_regional_council", "mode_group"]
    step_window = Window.partitionBy(*group_key).orderBy("step")
    return (
        get_valid_trips(trips, settings)
        .groupBy(
            *group_key,
            F.expr(f"ceil(dep_seconds / {step_seconds}) AS first_step"),
            F.expr(f"ceil((dep_seconds + trav_seconds) / {step_seconds}) AS end_step"),
        )
        .count()
        .selectExpr(
            *group_key,
            "stack(2, first_step, count, end_step, -count) AS (step, change)",
        )
        .groupBy(*group_key, "step")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "trips": F.sum("change").over(step_window),
                "next_step": F.lead("step").over(step_window),
            }
        )
        .filter("trips > 0")
        .selectExpr(
            *group_key, "explode(sequence(step, next_step - 1)) AS instant", "trips"
        )
        .selectExpr(*group_key, f"instant * {step_seconds} AS at_seconds", "trips")
    )


def compute_per_capita_travel(
    links: DataFrame,
    volumes: DataFrame,
    trips: DataFrame,
    persons: DataFrame,
    area_names: AreaNames,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compute daily vehicle kilometres on each region's links and trips originating there, per resident."""
    by_area = (
        get_valid_trips(trips, settings)
        .groupBy("scenario", *_trip_end_area_columns("start", settings))
        .count()
    )
    by_region = explode_boundaries(
        by_area, settings.boundaries, prefix="start_"
    ).groupBy(*REGION_KEY)
    return (
        count_by_region(
            persons, area_names, settings.boundaries, population=F.lit(True)
        )
        .filter("region IS NOT NULL")
        .join(
            compute_daily_vehicle_km(links, volumes, settings.boundaries).drop(
                "loaded"
            ),
            REGION_KEY,
            "left",
        )
        .join(by_region.agg(F.sum("count").alias("trips")), REGION_KEY, "left")
        .fillna(0, ["vehicle_km", "trips"])
        .selectExpr(
            "*",
            "vehicle_km / population AS km_per_person",
            "trips / population AS trips_per_person",
        )
    )


def od_matrix(trips: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Compute trip count, mean distance and mean time per zone pair, mode group and period. Empty cells are omitted."""
    cells = get_valid_trips(trips, settings).groupBy(
        "scenario", *OD_PAIR, "mode_group", "period"
    )
    return cells.agg(F.count("*").alias("trips"), F.expr(MEAN_KM), F.expr(MEAN_HOURS))


def find_heavy_od_pairs(trips: DataFrame, min_share: float) -> DataFrame:
    """Return the interzonal flows that account for at least ``min_share`` of a scenario's interzonal trips.

    Counts are exact: there are far fewer zone pairs than trips, so partial aggregation is as cheap as a sketch.
    """
    flows = (
        trips.filter("start_sa2 != end_sa2")
        .groupBy("scenario", *OD_PAIR)
        .agg(F.count("*").alias("trips"))
    )
    totals = flows.groupBy("scenario").agg(F.sum("trips").alias("total_trips"))
    return (
        flows.join(totals, "scenario")
        .filter(F.col("trips") / F.col("total_trips") >= min_share)
        .select("scenario", *OD_PAIR, "trips", "total_trips")
    )


def balance_od_growth(
    trips: DataFrame,
    base: str,
    future: str,
    iterations: int,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Scale the base OD matrix to the future scenario's zone totals by iterative proportional fitting (Furness).

    The trip log is aggregated into a matrix once. Each iteration scales the rows and then the columns of that matrix.
    A row or column has at most one cell per zone, regardless of the number of trips.
    """
    scenario = F.col("scenario")
    margin_windows = {
        "origin_target": Window.partitionBy("start_sa2"),
        "destination_target": Window.partitionBy("end_sa2"),
    }
    cells = (
        get_valid_trips(
            trips.filter(scenario.isin(base, future)).dropna(subset=OD_PAIR), settings
        )
        .groupBy(*OD_PAIR)
        .agg(
            F.count_if(scenario == base).alias("base_trips"),
            F.count_if(scenario == future).alias("future_trips"),
        )
        .withColumns(
            {
                target: F.sum("future_trips").over(window)
                for target, window in margin_windows.items()
            }
        )
        .filter("base_trips > 0")
        .withColumn("balanced_trips", F.col("base_trips").cast("double"))
    )
    scaling_exprs = [
        F.coalesce(
            F.col("balanced_trips")
            * F.try_divide(target, F.sum("balanced_trips").over(window)),
            F.lit(0.0),
        )
        for target, window in margin_windows.items()
    ]
    state = IterationState("od-matrix")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            cells = state.advance(cells)
        for scaling_expr in scaling_exprs:
            cells = cells.withColumn("balanced_trips", scaling_expr)
    return cells.drop(*margin_windows)
