"""Jobs that compute a single report topic or indicator, for use in a chart or map.

Each job returns exactly the corresponding rows of the full report, but reads only the columns it needs.
"""

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.assignment import (
    ROAD_SUPPLY,
    VEHICLE_CONGESTION,
    VEHICLE_TRAVEL,
    congestion_indicators,
    compute_regional_totals,
    build_supply_indicators,
    build_transit_indicators,
    travel_indicators,
)
from milepost.operators.demographics import build_demographics_report
from milepost.operators.report import Indicator, report_rows
from milepost.operators.trips import trip_report
from milepost.plans.reports import area_names
from milepost.settings import DEFAULTS, ReportSettings
from milepost.sources.outputs import ModelOutputs

_IndicatorBuilder = Callable[[ReportSettings, Iterable[str]], list[Indicator]]


def vehicle_travel(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute private vehicle kilometres and hours travelled per region and period."""
    return _build_private_mode_report(
        spark, root, settings, "pv", travel_indicators, *VEHICLE_TRAVEL
    )


def vehicle_km(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute private vehicle kilometres travelled per region and period."""
    return _build_private_mode_report(
        spark, root, settings, "pv", travel_indicators, "vehicle_km"
    )


def vehicle_hours(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute private vehicle hours travelled per region and period."""
    return _build_private_mode_report(
        spark, root, settings, "pv", travel_indicators, "vehicle_hours"
    )


def freight_travel(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute freight kilometres and hours travelled per region and period."""
    return _build_private_mode_report(
        spark, root, settings, "freight", travel_indicators, *VEHICLE_TRAVEL
    )


def freight_km(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute freight kilometres travelled per region and period."""
    return _build_private_mode_report(
        spark, root, settings, "freight", travel_indicators, "vehicle_km"
    )


def freight_hours(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute freight hours travelled per region and period."""
    return _build_private_mode_report(
        spark, root, settings, "freight", travel_indicators, "vehicle_hours"
    )


def congestion_shares(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute shares of road length, vehicle kilometres and vehicle hours on links above each congestion threshold."""
    return _build_private_mode_report(
        spark, root, settings, "pv", congestion_indicators, *VEHICLE_CONGESTION
    )


def congested_km_share(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute the share of private vehicle kilometres travelled on congested links."""
    return _build_private_mode_report(
        spark, root, settings, "pv", congestion_indicators, "vehicle_km"
    )


def congested_hours_share(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute the share of private vehicle hours travelled on congested links."""
    return _build_private_mode_report(
        spark, root, settings, "pv", congestion_indicators, "vehicle_hours"
    )


def congested_road_share(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute the share of loaded road length congested by private vehicles, regardless of lane count."""
    return _build_private_mode_report(
        spark, root, settings, "pv", congestion_indicators, "road_km"
    )


def freight_congestion_shares(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute shares of road length, freight kilometres and freight hours on links congested by freight alone."""
    return _build_private_mode_report(
        spark, root, settings, "freight", congestion_indicators, *VEHICLE_CONGESTION
    )


def freight_congested_km_share(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute the share of freight kilometres on links congested by freight alone."""
    return _build_private_mode_report(
        spark, root, settings, "freight", congestion_indicators, "vehicle_km"
    )


def freight_congested_hours_share(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute the share of freight hours on links congested by freight alone."""
    return _build_private_mode_report(
        spark, root, settings, "freight", congestion_indicators, "vehicle_hours"
    )


def _build_private_mode_report(
    spark: SparkSession,
    root: str,
    settings: ReportSettings,
    mode: str,
    builder: _IndicatorBuilder,
    *measures: str
) -> DataFrame:
    settings = replace(settings, private_modes=(mode,), transit_modes=())
    outputs = ModelOutputs(spark, root, settings=settings)
    totals = compute_regional_totals(
        outputs.links(),
        outputs.volumes([mode]),
        outputs.times([mode]),
        settings=settings,
    )
    return report_rows(totals, builder(settings, measures))


def road_supply(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute road and lane kilometres per region for links with volume records."""
    return _build_supply_report(spark, root, settings, *ROAD_SUPPLY)


def road_km(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute road kilometres per region for links with volume records."""
    return _build_supply_report(spark, root, settings, "supply_road_km")


def lane_km(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute lane kilometres per region for links with volume records."""
    return _build_supply_report(spark, root, settings, "supply_lane_km")


def _build_supply_report(
    spark: SparkSession, root: str, settings: ReportSettings, *measures: str
) -> DataFrame:
    # Only the presence of a volume row matters, so use an empty period to avoid reading the hourly columns.
    settings = replace(
        settings,
        private_modes=settings.private_modes[:1],
        transit_modes=(),
        link_periods={"any": ()},
    )
    outputs = ModelOutputs(spark, root, settings=settings)
    totals = compute_regional_totals(
        outputs.links(), outputs.volumes(settings.private_modes), settings=settings
    )
    return report_rows(totals, build_supply_indicators(settings, measures))


def service_km(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute transit service kilometres per region, mode and period."""
    return _build_transit_report(spark, root, settings, "vehicle_km")


def service_hours(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute transit service hours per region, mode and period."""
    return _build_transit_report(spark, root, settings, "vehicle_hours")


def passenger_km(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute transit passenger kilometres per region, mode and period."""
    return _build_transit_report(spark, root, settings, "passenger_km")


def passenger_hours(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute in-vehicle transit passenger hours per region, mode and period."""
    return _build_transit_report(spark, root, settings, "passenger_hours")


def _build_transit_report(
    spark: SparkSession, root: str, settings: ReportSettings, measure: str
) -> DataFrame:
    settings, modes = replace(settings, private_modes=()), settings.transit_modes
    outputs = ModelOutputs(spark, root, settings=settings)
    profiles = outputs.volumes(modes), outputs.times(modes), outputs.passengers(modes)
    return report_rows(
        compute_regional_totals(outputs.links(), *profiles, settings),
        build_transit_indicators(settings, [measure]),
    )


def trip_mean_distance(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute mean trip distance in kilometres by mode group, purpose and period, per origin and per destination."""
    return _trips(spark, root, settings, "mean_km")


def trip_mean_time(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute mean trip duration in hours by mode group, purpose and period, per origin and per destination."""
    return _trips(spark, root, settings, "mean_hours")


def trip_mode_counts(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count trips with a non-null ID by mode group, purpose and period, per origin and per destination."""
    return _trips(spark, root, settings, "trips")


def _trips(
    spark: SparkSession, root: str, settings: ReportSettings, measure: str
) -> DataFrame:
    return trip_report(
        ModelOutputs(spark, root, settings=settings).trips(), settings, [measure]
    )


def population(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count residents per region."""
    return _build_resident_report(spark, root, settings, "population")


def households(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count households with a non-null ID per region."""
    return _build_resident_report(spark, root, settings, "households")


def school_enrolments(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count full-time school students per region of residence."""
    return _build_resident_report(spark, root, settings, "at_school")


def university_enrolments(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count full-time and part-time tertiary students per region of residence."""
    return _build_resident_report(spark, root, settings, "at_university")


def employment(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count full-time and part-time workers per region of residence."""
    return _build_resident_report(spark, root, settings, "employed")


def _build_resident_report(
    spark: SparkSession, root: str, settings: ReportSettings, measure: str
) -> DataFrame:
    outputs = ModelOutputs(spark, root, settings=settings)
    return build_demographics_report(
        outputs.persons(),
        outputs.households(),
        area_names(outputs),
        settings,
        [measure],
    )
