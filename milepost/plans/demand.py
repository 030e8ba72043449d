"""Travel demand jobs that summarise trips by traveller, mode, time of day and origin-destination (OD) pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import chains, commuting, demand, labour_markets
from milepost.plans.reports import area_names
from milepost.settings import BASE, DEFAULTS, FUTURE, LONGEST_BAND_KM, ReportSettings
from milepost.sources.outputs import ModelOutputs


def _trips(spark: SparkSession, root: str, settings: ReportSettings) -> DataFrame:
    return ModelOutputs(spark, root, settings=settings).trips()


def mode_shares(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute car, public transport and active mode shares of trips and kilometres per zone, council and overall."""
    return demand.compute_mode_shares(_trips(spark, root, settings), settings)


def trip_distance_bands(
    spark: SparkSession,
    root: str,
    *,
    max_km: int = LONGEST_BAND_KM,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compute the trip length distribution in one-kilometre bands for each mode group."""
    return demand.count_trips_by_distance_band(
        _trips(spark, root, settings), max_km, settings
    )


def trip_percentiles(
    spark: SparkSession,
    root: str,
    *,
    percentiles: Sequence[int] = (50, 85, 95),
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compute median and upper percentiles of trip duration and distance to show the long tail that means hide."""
    return demand.compute_trip_percentiles(
        _trips(spark, root, settings), percentiles, settings
    )


def distinct_travellers(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct travellers arriving in each zone, in each council and overall."""
    return demand.estimate_distinct_travellers(_trips(spark, root, settings), settings)


def trips_under_way(
    spark: SparkSession,
    root: str,
    *,
    step_seconds: int = 900,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Count the trips in progress at each time step of the simulated day (every 15 minutes by default)."""
    return demand.count_trips_in_progress(
        _trips(spark, root, settings), step_seconds, settings
    )


def per_capita_travel(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute daily car kilometres and trips per resident from each region's network, trip and demographic data."""
    outputs = ModelOutputs(spark, root, settings=settings)
    return demand.compute_per_capita_travel(
        outputs.links(),
        outputs.volumes(["pv"]),
        outputs.trips(),
        outputs.persons(),
        area_names(outputs),
        settings,
    )


def od_matrix(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Build zone-level OD matrices with trip counts, mean distance and mean time by mode group and period."""
    return demand.od_matrix(_trips(spark, root, settings), settings)


def heavy_od_pairs(
    spark: SparkSession, root: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the OD pairs that account for at least ``min_share`` of each scenario's interzonal trips."""
    return demand.find_heavy_od_pairs(ModelOutputs(spark, root).trips(), min_share)


def od_growth_balancing(
    spark: SparkSession,
    root: str,
    *,
    base: str = BASE,
    future: str = FUTURE,
    iterations: int = 20,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Scale the base OD matrix to the future zone totals to separate growth from changes in travel patterns."""
    trips = ModelOutputs(spark, root, [base, future]).trips()
    return demand.balance_od_growth(trips, base, future, iterations, settings)


def home_based_tours(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Group each resident's trips into tours that end at home and assign each tour its main purpose."""
    return chains.build_home_based_tours(_trips(spark, root, settings), settings)


def trip_chain_breaks(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Find travellers with a trip that starts outside the previous trip's destination zone or before its arrival."""
    return chains.find_trip_chain_breaks(_trips(spark, root, settings), settings)


def commute_self_containment(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count each region's internal, outbound and inbound work trips alongside its employed residents."""
    outputs = ModelOutputs(spark, root, settings=settings)
    return commuting.self_containment(
        outputs.trips(), outputs.persons(), area_names(outputs), settings
    )


def commuting_catchments(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Assign each zone to an employment centre by following the dominant commuter flows."""
    return commuting.catchments(_trips(spark, root, settings), settings)


def labour_market_areas(
    spark: SparkSession,
    root: str,
    *,
    min_containment: float = 0.667,
    min_commutes: int = 50,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Cluster adjacent zones into self-contained commuting areas, a geographic level between zones and councils."""
    outputs = ModelOutputs(spark, root)
    trips = outputs.trips()
    zones = outputs.zone_areas()
    return labour_markets.build_labour_market_areas(
        trips, zones, min_containment, min_commutes, settings
    )
