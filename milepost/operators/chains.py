"""Daily trip chains per traveller: tours, journeys and chain breaks.

A shared person id can be a hot key in the trip log, so rows are pre-aggregated to one per departure time before
windowing. This bounds each window partition by the number of possible departure times, regardless of data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.trips import is_goods_vehicle
from milepost.operators.skew import detect_hot_keys
from milepost.operators.trips import get_valid_trips
from milepost.settings import DEFAULTS, ReportSettings

TRAVELLER_KEY = ["person", "scenario"]


def build_home_based_tours(
    trips: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Group each resident's trips into tours, starting a new tour after every trip home.

    Trips with the same departure time share a tour. A tour's ``purpose`` is the first entry in
    ``settings.trip_purposes`` that matches any of its trips, or ``other``. It is ``closed`` if it ends at home.
    """
    purposes = F.lit([*settings.trip_purposes, "other"])
    priority = F.coalesce(
        F.nullifzero(F.array_position(purposes, F.col("end_activity_type"))),
        F.size(purposes),
    )
    preceding_window = (
        Window.partitionBy(*TRAVELLER_KEY)
        .orderBy("dep_seconds")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    departures = (
        get_valid_trips(trips, settings)
        .filter(~is_goods_vehicle(settings))
        .groupBy(*TRAVELLER_KEY, "dep_seconds")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("sum(metres) AS metres"),
            F.expr("max(trav_seconds) AS longest"),
            F.expr("bool_or(end_activity_type <=> 'home') AS goes_home"),
            F.min(priority.cast("int")).alias("priority"),
        )
    )
    return (
        departures.withColumn(
            "tour_no", (F.count_if("goes_home").over(preceding_window) + 1).cast("int")
        )
        .groupBy("scenario", "person", "tour_no")
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr("sum(metres) / 1000 AS km"),
            F.expr("min(dep_seconds) AS start_seconds"),
            F.expr("max(dep_seconds + longest) AS end_seconds"),
            F.expr("bool_or(goes_home) AS closed"),
            F.element_at(purposes, F.min("priority")).alias("purpose"),
        )
    )


def build_trip_spans(
    trips: DataFrame, transfer_seconds: int, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Pre-aggregate valid trips into time spans for ``merge_journeys``.

    Trips departing in the same ``transfer_seconds`` time bucket are always less than that far apart,
    so each bucket (``slot``) can safely be merged into one span.
    """
    legs = get_valid_trips(trips, settings).selectExpr(
        *TRAVELLER_KEY,
        "dep_seconds AS start_seconds",
        "dep_seconds + trav_seconds AS end_seconds",
        "1L AS trips",
        "trav_seconds AS travel_seconds",
        f"dep_seconds DIV {transfer_seconds} AS slot",
    )
    return legs.groupBy("scenario", "person", "slot").agg(
        F.min("start_seconds").alias("start_seconds"),
        F.max("end_seconds").alias("end_seconds"),
        F.sum("trips").alias("trips"),
        F.sum("travel_seconds").alias("travel_seconds"),
    )


def merge_journeys(spans: DataFrame, transfer_seconds: int) -> DataFrame:
    """Merge each traveller's spans that overlap or are less than ``transfer_seconds`` apart.

    There are nearly as many journeys as spans, so this avoids a ``groupBy``. Instead, it keeps the last span of each
    journey and subtracts the previous journey's running totals from its own.
    """
    ordered_window = Window.partitionBy(*TRAVELLER_KEY).orderBy("start_seconds")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sum_columns = ["trips", "travel_seconds"]
    running_totals = spans.select(
        *TRAVELLER_KEY,
        "start_seconds",
        F.min("start_seconds").over(cumulative_window).alias("first_start"),
        F.lead("start_seconds").over(ordered_window).alias("next_start"),
        F.max("end_seconds").over(cumulative_window).alias("end_seconds"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in sum_columns),
    )
    return running_totals.filter(
        f"next_start IS NULL OR next_start - end_seconds >= {transfer_seconds}"
    ).select(
        "scenario",
        "person",
        F.coalesce(F.lag("next_start").over(ordered_window), "first_start").alias(
            "start_seconds"
        ),
        "end_seconds",
        *(
            (F.col(name) - F.lag(name, default=0).over(ordered_window)).alias(name)
            for name in sum_columns
        ),
    )


def find_trip_chain_breaks(
    trips: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Find travellers with a trip that starts outside the previous trip's destination zone or before its arrival.

    Duplicate trips count once. Hot keys are aggregated in stages, first by departure time and duration, then by
    departure time, so that no single task has to sort a hot key's entire chain.
    """
    legs = get_valid_trips(trips, settings).select(
        *TRAVELLER_KEY,
        F.struct("dep_seconds", "trav_seconds", "start_sa2", "end_sa2").alias("leg"),
    )
    runs = legs.selectExpr(
        *TRAVELLER_KEY,
        "leg AS first",
        "leg AS last",
        "1L AS trips",
        "0L AS place_breaks",
        "0L AS time_overlaps",
    )
    if hot_keys := detect_hot_keys(trips.filter("person IS NOT NULL"), TRAVELLER_KEY):
        tagged_runs = hot_keys.with_pieces(runs, "pieces")
        runs_by_duration = _merge_consecutive_runs(
            tagged_runs.filter("pieces > 1").distinct(),
            "first.dep_seconds",
            "first.trav_seconds",
        )
        runs = (
            tagged_runs.filter("pieces = 1")
            .drop("pieces")
            .unionByName(_merge_consecutive_runs(runs_by_duration, "first.dep_seconds"))
        )
    chains = _merge_consecutive_runs(runs).select(
        "scenario", "person", "trips", "place_breaks", "time_overlaps"
    )
    return chains.filter("place_breaks + time_overlaps > 0")


def _merge_consecutive_runs(runs: DataFrame, *group_fields: str) -> DataFrame:
    """Merge runs of legs into one per traveller and ``group_fields``, counting chain breaks between adjacent runs."""
    break_conditions = {
        "place_breaks": "previous.end_sa2 != first.start_sa2",
        "time_overlaps": "first.dep_seconds < previous.dep_seconds + previous.trav_seconds",
    }
    group_columns = {
        f"slice_{index}": F.col(field) for index, field in enumerate(group_fields)
    }
    return (
        runs.withColumns(group_columns)
        .withColumn(
            "previous",
            F.lag("last").over(
                Window.partitionBy(*TRAVELLER_KEY, *group_columns).orderBy("first")
            ),
        )
        .filter("NOT (previous <=> first)")
        .groupBy(*TRAVELLER_KEY, *group_columns)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("trips").alias("trips"),
            *(
                F.expr(f"sum({name}) + count_if({condition}) AS {name}")
                for name, condition in break_conditions.items()
            ),
        )
        .drop(*group_columns)
    )
