"""Transform the raw trip log into analysis-ready rows and trip indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.hourly import hour_to_period
from milepost.functions.sql import inline_rows, literal, is_in_sql
from milepost.functions.trips import (
    time_to_seconds,
    effective_mode,
    is_goods_vehicle,
    is_valid_trip,
    mode_group,
    rejection_reason,
    truncate_metres,
)
from milepost.operators.report import (
    Indicator,
    explode_boundaries,
    densify_regions,
    report_rows,
)
from milepost.settings import BOUNDARIES, DEFAULTS, ReportSettings
from milepost.sources.schemas import TRIP_ENDS

# Published metric group label templates, keyed by measure.
TRIP_GROUPS = {
    "mean_km": "Average trips distance ({end}) in {boundary}",
    "mean_hours": "Average trips time ({end}) in {boundary}",
    "trips": "Mode by trips counts for trip ({end}) in {boundary}",
}

# Integer metres and seconds sum exactly, so these means do not depend on row order.
MEAN_KM = "avg(metres) / 1000 AS mean_km"
MEAN_HOURS = "avg(trav_seconds) / 3600 AS mean_hours"


def get_valid_trips(trips: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Return valid trips with ``dep_seconds``, ``trav_seconds``, truncated ``metres``, ``mode_group`` and ``period``.

    Invalid trips are filtered out, or fail the job in strict mode. Departures after the last period get a null
    period because times do not wrap at midnight. Also supports streaming DataFrames.
    """
    predicate = is_valid_trip()
    if settings.strict:
        error_message = F.format_string(
            "Invalid trip %s in %s: %s", "trip_id", "scenario", rejection_reason()
        )
        predicate = F.assert_true(predicate, error_message).isNull()
    derived_cols = {
        "dep_seconds": time_to_seconds("dep_time"),
        "trav_seconds": time_to_seconds("trav_time"),
        "metres": truncate_metres("traveled_distance"),
        "mode_group": mode_group(effective_mode(settings), settings),
    }
    period = hour_to_period("dep_seconds DIV 3600", settings.trip_periods)
    return (
        trips.filter(predicate).withColumns(derived_cols).withColumn("period", period)
    )


def commutes(trips: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Return valid trips to work, excluding goods vehicles."""
    return get_valid_trips(trips, settings).filter(
        (F.col("end_activity_type") == "work") & ~is_goods_vehicle(settings)
    )


def split_trips_by_validity(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into valid and invalid rows, unchanged except for a rejection ``reason`` on the invalid ones."""
    return trips.filter(is_valid_trip()), trips.filter(~is_valid_trip()).withColumn(
        "reason", rejection_reason()
    )


def area_columns(boundaries: Sequence[str] = BOUNDARIES) -> list[str]:
    return [f"{end}_{boundary}" for boundary in boundaries for end in TRIP_ENDS]


def prepare_trips(trips: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Return valid trips converted to the reporting units, hours and kilometres."""
    return get_valid_trips(trips, settings).selectExpr(
        "scenario",
        "trip_id",
        "person",
        "dep_seconds / 3600 AS dep_hours",
        "trav_seconds / 3600 AS trav_hours",
        "period",
        "metres / 1000 AS distance_km",
        "mode_group",
        "end_activity_type",
        *area_columns(settings.boundaries),
    )


def explode_trip_ends(
    trips: DataFrame, boundaries: Sequence[str] = BOUNDARIES
) -> DataFrame:
    """Explode each trip into one row per ``trip_end``, with that end's areas in columns named after the boundaries."""
    end_rows = (
        {"trip_end": literal(end), **{name: f"`{end}_{name}`" for name in boundaries}}
        for end in TRIP_ENDS
    )
    return trips.selectExpr("*", inline_rows(end_rows))


def explode_trip_end_regions(
    trips: DataFrame, boundaries: Sequence[str] = BOUNDARIES
) -> DataFrame:
    """Explode each trip into one row per end and boundary, adding ``trip_end``, ``boundary`` and ``region``."""
    return explode_boundaries(explode_trip_ends(trips, boundaries), boundaries)


def get_reported_segments(
    settings: ReportSettings = DEFAULTS,
) -> dict[str, Sequence[str]]:
    """Return the dimension values included in the report, keyed by ``get_valid_trips`` column name."""
    return {
        "mode_group": settings.trip_modes,
        "period": list(settings.trip_periods),
        "end_activity_type": settings.trip_purposes,
    }


def is_reported(settings: ReportSettings = DEFAULTS) -> Column:
    """Return a predicate matching the ``get_valid_trips`` rows that fall within ``get_reported_segments``."""
    return F.expr(
        " AND ".join(
            is_in_sql(name, values)
            for name, values in get_reported_segments(settings).items()
        )
    )


def trip_report(
    trips: DataFrame,
    settings: ReportSettings = DEFAULTS,
    measures: Sequence[str] = tuple(TRIP_GROUPS),
) -> DataFrame:
    """Compute mean distance, mean time and trip count by mode group, period and purpose, for both trip ends.

    The purpose is the destination activity, even when grouping by origin. Every region where a valid trip starts or
    ends gets all combinations, with 0 for those without trips and for the null region. Trips outside the reported
    segments go through the same aggregation under null keys, so the log is scanned only once.
    """
    segments = get_reported_segments(settings)
    segmented_trips = (
        get_valid_trips(trips, settings)
        .withColumn("reported", is_reported(settings))
        .withColumns({name: F.expr(f"if(reported, {name}, NULL)") for name in segments})
    )
    area_totals = (
        explode_trip_ends(segmented_trips, settings.boundaries)
        .groupBy("scenario", *settings.boundaries, "trip_end", *segments)
        .agg(
            F.expr("count(*) AS trip_rows"),
            F.expr("count(trip_id) AS trips"),
            F.expr("sum(metres) AS metres"),
            F.expr("sum(trav_seconds) AS seconds"),
        )
    )
    region_totals = densify_regions(
        explode_boundaries(area_totals, settings.boundaries),
        {"trip_end": TRIP_ENDS, **segments},
    )
    indicators = [
        Indicator(
            metric_group=_group_label_sql(measure, settings.boundaries),
            metric="end_activity_type",
            value=f"if(region IS NULL, 0, coalesce({measure}, 0))",
            time_period="period",
            mode="mode_group",
        )
        for measure in measures
    ]
    mean_exprs = [
        "metres / trip_rows / 1000 AS mean_km",
        "seconds / trip_rows / 3600 AS mean_hours",
    ]
    return report_rows(region_totals.selectExpr("*", *mean_exprs), indicators)


def _group_label_sql(measure: str, boundaries: Sequence[str]) -> str:
    when_clauses = (
        f"WHEN trip_end = {literal(end)} AND boundary = {literal(boundary)} "
        f"THEN {literal(TRIP_GROUPS[measure].format(end=end, boundary=boundary))}"
        for boundary in boundaries
        for end in TRIP_ENDS
    )
    return f"CASE {' '.join(when_clauses)} END"
