"""Jobs that expose intermediate results, for tracing an unexpected report value back to its source rows.

Each job runs the report's operators up to a given step and returns that step's inputs alongside its outputs.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.hourly import hourly_array
from milepost.functions.sql import inline_rows, literal
from milepost.functions.trips import distance_band_upper_bound, effective_mode
from milepost.operators import (
    assignment,
    audits,
    congestion,
    demographics,
    report,
    traffic,
    trips,
)
from milepost.operators.links import (
    NULLABLE_CELL,
    clean_links,
    loaded_links,
    select_profiles,
)
from milepost.operators.numbering import number_rows
from milepost.operators.report import REGION_KEY
from milepost.plans.reports import area_names
from milepost.settings import DEFAULTS, LONGEST_BAND_KM, ReportSettings
from milepost.sources.outputs import ModelOutputs

_LINK_HOUR = ["scenario", "mode", "id", "hour"]
_TRIP = ["scenario", "trip_id"]


def links_with_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Inner join links to their volume profiles. Unmatched links and profiles are excluded from the report."""
    outputs = ModelOutputs(spark, root)
    return _with_profile_hour_counts(outputs.links(), volume=outputs.volumes())


def links_with_times(spark: SparkSession, root: str) -> DataFrame:
    """Left join loaded links to their travel times. A link without times contributes kilometres but no hours."""
    outputs = ModelOutputs(spark, root)
    return _with_profile_hour_counts(
        outputs.links(), volume=outputs.volumes(), seconds=outputs.times()
    )


def links_with_passengers(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Left join loaded transit links to their travel times and passenger loads."""
    outputs = ModelOutputs(spark, root)
    modes = settings.transit_modes
    volumes = outputs.volumes(modes)
    times = outputs.times(modes)
    passengers = outputs.passengers(modes)
    return _with_profile_hour_counts(
        outputs.links(), volume=volumes, seconds=times, passengers=passengers
    )


def _with_profile_hour_counts(links: DataFrame, **profiles: DataFrame) -> DataFrame:
    """Join links to the profile tables and count each profile's non-null hours per row."""
    hour_counts = (
        F.size(F.array_compact(hourly_array(f"{name}_{{h}}"))).alias(
            f"hours_with_{name}"
        )
        for name in profiles
    )
    return loaded_links(links, *profiles.values()).select(
        "scenario", "mode", "id", "length", "capacity", *hour_counts
    )


def link_vehicle_km(spark: SparkSession, root: str) -> DataFrame:
    """Return vehicle kilometres per loaded link and hour, repeated per time and passenger row as in the report."""
    return _load_link_hourly_measures(ModelOutputs(spark, root)).select(
        *_LINK_HOUR, "vehicle_km"
    )


def link_vc_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Return the volume-to-capacity ratio per mode, loaded link and hour."""
    return _load_link_hourly_measures(ModelOutputs(spark, root)).select(
        *_LINK_HOUR, "vc_ratio"
    )


def link_vehicle_hours(spark: SparkSession, root: str) -> DataFrame:
    """Return vehicle hours per loaded link and hour."""
    return _load_link_hourly_measures(ModelOutputs(spark, root)).select(
        *_LINK_HOUR, "vehicle_hours"
    )


def link_passenger_km(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return passenger kilometres per loaded transit link and hour."""
    return _load_link_hourly_measures(
        ModelOutputs(spark, root), settings.transit_modes
    ).select(*_LINK_HOUR, "passenger_km")


def link_passenger_hours(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return passenger hours per loaded transit link and hour."""
    return _load_link_hourly_measures(
        ModelOutputs(spark, root), settings.transit_modes
    ).select(*_LINK_HOUR, "passenger_hours")


def _load_link_hourly_measures(
    outputs: ModelOutputs, modes: Sequence[str] | None = None
) -> DataFrame:
    return traffic.compute_link_hourly_measures(
        outputs.links(),
        outputs.volumes(modes),
        outputs.times(modes),
        outputs.passengers(modes),
    )


def link_lane_length(spark: SparkSession, root: str) -> DataFrame:
    """Return each link's length, lane count and lane metres."""
    links = clean_links(ModelOutputs(spark, root).links())
    return links.selectExpr(
        "scenario", "id", "length", "lanes", "length * lanes AS lane_metres"
    )


def hour_periods(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Unpivot hourly volumes by period and hour. Each hour appears in both its own period and the daily period."""
    unpivot_sql = inline_rows(
        {"period": literal(period), "hour": str(hour), "volume": f"volume_{hour}"}
        for period, hours in settings.link_periods.items()
        for hour in hours
    )
    volumes = select_profiles(
        ModelOutputs(spark, root).volumes(), "volume", NULLABLE_CELL
    )
    return volumes.selectExpr("scenario", "mode", "id", unpivot_sql)


def link_period_vc(
    spark: SparkSession,
    root: str,
    *,
    mode: str = "pv",
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return the mean volume-to-capacity ratio per loaded link and period, used to flag congestion."""
    outputs = ModelOutputs(spark, root, settings=settings)
    return congestion.compute_link_period_loads(
        outputs.links(), outputs.volumes([mode]), settings
    )


def congested_totals(
    spark: SparkSession,
    root: str,
    *,
    mode: str = "pv",
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return the numerator (congested) and denominator (total) of each congestion share per loaded region."""
    settings = replace(settings, private_modes=(mode,), transit_modes=())
    outputs = ModelOutputs(spark, root, settings=settings)
    totals = assignment.compute_regional_totals(
        outputs.links(), outputs.volumes([mode]), outputs.times([mode]), None, settings
    )
    unpivot_sql = inline_rows(
        {
            "threshold": f"{float(threshold)!r}D",
            "measure": literal(measure),
            "total": measure,
            "congested": assignment.congested_total_column(measure, level),
        }
        for level, threshold in enumerate(settings.congestion_thresholds)
        for measure in assignment.VEHICLE_CONGESTION
    )
    return totals.filter("road_km IS NOT NULL").selectExpr(
        *REGION_KEY, "period", unpivot_sql
    )


def network_regions(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return the regions that get network indicators: those referenced by any link, loaded or not."""
    links = ModelOutputs(spark, root, settings=settings).links()
    return report.get_distinct_regions(links, settings.boundaries)


def network_size(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return the link row count and total length per boundary and region, including unloaded links."""
    links = ModelOutputs(spark, root, settings=settings).links()
    return audits.compute_network_size(links, settings.boundaries)


def network_coverage(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count the loaded links per region and mode. A count of 0 means the indicators are only fill values."""
    outputs = ModelOutputs(spark, root, settings=settings)
    return audits.compute_network_coverage(
        outputs.links(), outputs.volumes(settings.network_modes), settings
    )


def network_coverage_report(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return network coverage as report rows, so a dashboard can show it alongside the indicators."""
    indicator = report.Indicator(
        literal("Coverage"), literal("Loaded Links"), "loaded_links", mode="mode"
    )
    return report.report_rows(
        network_coverage(spark, root, settings=settings), [indicator]
    )


def trip_clock_hours(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return each valid trip's departure time and duration, as logged and in decimal hours."""
    hour_exprs = [
        "dep_seconds / 3600 AS dep_hours",
        "trav_seconds / 3600 AS trav_hours",
    ]
    return _load_valid_trips(spark, root, settings).selectExpr(
        *_TRIP, "dep_time", "trav_time", *hour_exprs
    )


def trip_period(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return each valid trip's departure period, which is null for departures from 24:00 onwards."""
    return _load_valid_trips(spark, root, settings).select(*_TRIP, "dep_time", "period")


def trip_distance_km(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return each valid trip's distance, as logged and in kilometres after truncating to whole metres."""
    return _load_valid_trips(spark, root, settings).selectExpr(
        *_TRIP, "traveled_distance", "metres / 1000 AS distance_km"
    )


def trips_in_distance_bands(
    spark: SparkSession,
    root: str,
    *,
    longest_km: int = LONGEST_BAND_KM,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Assign each valid trip to a one-kilometre distance band."""
    upper_km = distance_band_upper_bound(F.col("distance_km"), longest_km)
    return trip_distance_km(spark, root, settings=settings).withColumns(
        {"lower_km": upper_km - 1, "upper_km": upper_km}
    )


def freight_override(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return each valid trip's logged and effective modes. The effective mode is freight for all goods vehicles."""
    mode = effective_mode(settings).alias("mode")
    return _load_valid_trips(spark, root, settings).select(
        *_TRIP, "person", "longest_distance_mode", mode
    )


def trip_mode_group(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count valid trips by logged mode and mode group. A null group indicates an unmapped mode."""
    by_mode = _load_valid_trips(spark, root, settings).groupBy(
        "scenario", "longest_distance_mode", "mode_group"
    )
    return by_mode.agg(F.count("*").alias("trips"))


def reported_trips(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return the trips used in the trip indicators: those with a reported mode group, period and purpose."""
    raw_trips = ModelOutputs(spark, root, settings=settings).trips()
    return trips.prepare_trips(raw_trips, settings).filter(trips.is_reported(settings))


def trip_regions(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count valid and reported trip ends in each region that gets trip indicators."""
    return audits.count_trip_ends_by_region(
        ModelOutputs(spark, root, settings=settings).trips(), settings
    )


def regions_without_trips(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return the regions whose trip indicators are all zero-filled: the null region and any without reported trips."""
    return trip_regions(spark, root, settings=settings).filter(
        "reported_ends = 0 OR region IS NULL"
    )


def _load_valid_trips(
    spark: SparkSession, root: str, settings: ReportSettings
) -> DataFrame:
    return trips.get_valid_trips(
        ModelOutputs(spark, root, settings=settings).trips(), settings
    )


def zone_names(spark: SparkSession, root: str) -> DataFrame:
    """Return each zone code with its reported name and its resident count across all scenarios."""
    outputs = ModelOutputs(spark, root)
    resident_counts = (
        outputs.persons()
        .groupBy(F.col("sa2").alias("code"))
        .agg(F.count("*").alias("residents"))
    )
    return (
        demographics.build_zone_name_lookup(outputs.zone_lookup())
        .join(resident_counts, "code", "left")
        .fillna({"residents": 0})
    )


def persons_with_councils(spark: SparkSession, root: str) -> DataFrame:
    """Return each resident's council code and council name."""
    outputs = ModelOutputs(spark, root)
    return _with_region_names(
        outputs.persons(), "person_id", "regional_council", area_names(outputs)
    )


def households_with_zones(spark: SparkSession, root: str) -> DataFrame:
    """Return each household's zone code and zone name."""
    outputs = ModelOutputs(spark, root)
    return _with_region_names(
        outputs.households(), "household_id", "sa2", area_names(outputs)
    )


def _with_region_names(
    residents: DataFrame, id_column: str, boundary: str, lookups: demographics.AreaNames
) -> DataFrame:
    with_codes = residents.withColumn(
        "area_code", F.col(demographics.CODE_COLUMNS[boundary])
    )
    with_names = demographics.decode_areas(with_codes, {boundary: lookups[boundary]})
    return with_names.select("scenario", id_column, "area_code", boundary)


def person_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Assign each resident a sequential row number, which distinguishes those with missing or duplicate ids."""
    return number_rows(
        ModelOutputs(spark, root).persons().select("scenario", "person_id"),
        ["scenario"],
        "person_no",
    )
