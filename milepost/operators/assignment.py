"""Network use per region: vehicle and passenger travel, road supply and congestion.

All modes, periods, boundaries and thresholds share the same joins and aggregation.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.hourly import (
    zero_if_missing,
    period_columns,
    volume_over_capacity,
)
from milepost.functions.sql import literal, is_in_sql
from milepost.operators.links import (
    LINK_KEY,
    PROFILE_KEY,
    by_period,
    aggregate_link_variants,
    select_profiles,
    sum_profiles,
)
from milepost.operators.report import (
    REGION_KEY,
    Indicator,
    explode_boundaries,
    densify_regions,
    report_rows,
)
from milepost.operators.skew import HotKeys, plan_join_salting, salted_join
from milepost.settings import DEFAULTS, ReportSettings

# Published labels, keyed by total column. Dashboards depend on these exact strings.
PRIVATE_GROUP = "Assignment (Private Vehicle)"
TRANSIT_GROUP = "Assignment (%s)"
VEHICLE_TRAVEL = {
    "vehicle_km": "Vehicle Kilometers Travelled",
    "vehicle_hours": "Vehicle Hours Travelled",
}
FREIGHT_TRAVEL = {
    "vehicle_km": "Freight Kilometers Travelled",
    "vehicle_hours": "Freight Hours Travelled",
}
ROAD_SUPPLY = {"supply_road_km": "Road Kilometers", "supply_lane_km": "Lane Kilometers"}
VEHICLE_CONGESTION = {
    "road_km": "% of Road Km. (> {percent}% cap).",
    "vehicle_km": "% of Vehicles Kilometers Travelled (> {percent}% cap).",
    "vehicle_hours": "% of Vehicles Hours Travelled (> {percent}% cap).",
}
FREIGHT_CONGESTION = {
    "road_km": "% of Road Km. (> {percent}% cap).",
    "vehicle_km": "% of congested Freight Kilometers Travelled (> {percent}% cap).",
    "vehicle_hours": "% of congested Freight Hours Travelled (> {percent}% cap).",
}
TRANSIT_TRAVEL = {
    "vehicle_km": "Service Kilometers Travelled",
    "vehicle_hours": "Service Hours Travelled",
    "passenger_km": "Passengers Kilometers Travelled",
    "passenger_hours": "Passengers Hours Travelled",
}

_PERIOD_SUMS = ("volume", "vehicle_seconds", "passengers", "passenger_seconds")
_ROW_COUNTS = ("seconds_rows", "passengers_rows")

# Contribution of a link_periods row to each total. To reproduce join fan-out, it is weighted by the row counts of
# the tables that supply no value to that total. Road supply depends only on links and their volume rows.
_TOTALS = {
    "vehicle_km": "volume * metres * seconds_rows * passengers_rows",
    "vehicle_hours": "vehicle_seconds * link_rows * passengers_rows",
    "passenger_km": "passengers * metres * seconds_rows",
    "passenger_hours": "passenger_seconds * link_rows",
    "road_km": "metres * seconds_rows",
    "supply_road_km": "metres",
    "supply_lane_km": "lane_metres",
}

# Totals are summed in metres or seconds, then converted once to the unit in their column name suffix.
_PER_UNIT = {"km": 1000, "hours": 3600}


def link_periods(
    links: DataFrame,
    volumes: DataFrame,
    times: DataFrame | None = None,
    passengers: DataFrame | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Join each link variant to the period sums of each of its volume rows and compute ``mean_vc``.

    A variant with no volumes for a mode is kept with a null ``loaded`` flag. Volumes with no matching link are dropped,
    and missing times or passengers contribute nothing. Volume rows are not pre-aggregated because congestion is
    evaluated per row. All joins use the same join key, so each table is shuffled only once for them.
    """
    volumes = select_profiles(
        volumes.filter(is_in_sql("mode", settings.network_modes)), "volume"
    )
    [salting_plan] = plan_join_salting(
        [(links, LINK_KEY), (volumes, PROFILE_KEY)], fan_out=len(settings.link_periods)
    )
    variants = aggregate_link_variants(links, "capacity", *settings.boundaries)
    links_by_mode = variants.withColumn(
        "mode", F.explode(F.lit(list(settings.network_modes)))
    )
    period_sums = _compute_period_sums(
        volumes, times, passengers, salting_plan.right, settings
    ).withColumn("loaded", F.lit(True))
    link_loads = by_period(
        salted_join(links_by_mode, period_sums, PROFILE_KEY, "left", *salting_plan),
        settings.link_periods,
        *_PERIOD_SUMS,
    )
    return link_loads.withColumn(
        "mean_vc", volume_over_capacity("volume", "capacity * period_hours")
    )


def _compute_period_sums(
    volumes: DataFrame,
    times: DataFrame | None,
    passengers: DataFrame | None,
    hot_keys: HotKeys | None,
    settings: ReportSettings,
) -> DataFrame:
    """Compute the period sums for each volume row, with counts of the matching time and passenger rows."""
    hourly_exprs = dict.fromkeys(_PERIOD_SUMS, "0D") | {"volume": "volume_{h}"}
    row_counts = dict.fromkeys(_ROW_COUNTS, "1")
    if times is not None:
        volumes = salted_join(
            volumes,
            sum_profiles(times, "seconds"),
            PROFILE_KEY,
            "left",
            hot_left=hot_keys,
        )
        hourly_exprs["vehicle_seconds"] = "volume_{h} * seconds_{h}"
        row_counts["seconds_rows"] = "coalesce(seconds_rows, 1)"
    if passengers is not None:
        passenger_profiles = sum_profiles(
            passengers.filter(is_in_sql("mode", settings.transit_modes)), "passengers"
        )
        volumes = salted_join(
            volumes, passenger_profiles, PROFILE_KEY, "left", hot_left=hot_keys
        )
        hourly_exprs["passengers"] = "passengers_{h}"
        row_counts["passengers_rows"] = "coalesce(passengers_rows, 1)"
        if times is not None:
            hourly_exprs["passenger_seconds"] = "passengers_{h} * seconds_{h}"
    count_exprs = (f"{sql} AS {name}" for name, sql in row_counts.items())
    return volumes.selectExpr(
        *PROFILE_KEY,
        *count_exprs,
        *period_columns(settings.link_periods, **hourly_exprs),
    )


def compute_regional_totals(
    links: DataFrame,
    volumes: DataFrame,
    times: DataFrame | None = None,
    passengers: DataFrame | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compute totals and congested subtotals by mode and period for every region in ``links``.

    Values are null where no link is loaded, and for the null region, whose links are excluded. A congested
    subtotal is also null where no link exceeds its threshold.
    """
    agg_exprs = {total: _conditional_sum_sql(total, "loaded") for total in _TOTALS} | {
        congested_total_column(total, level): _conditional_sum_sql(
            total, f"mean_vc > {float(threshold)!r}D"
        )
        for level, threshold in enumerate(settings.congestion_thresholds)
        for total in VEHICLE_CONGESTION
    }
    area_totals = (
        link_periods(links, volumes, times, passengers, settings)
        .withColumns({total: zero_if_missing(sql) for total, sql in _TOTALS.items()})
        .groupBy("scenario", *settings.boundaries, "mode", "period")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
    )
    dimensions = {"mode": settings.network_modes, "period": list(settings.link_periods)}
    masked_totals = (
        f"if(region IS NULL, NULL, {name}) AS {name}" for name in agg_exprs
    )
    return densify_regions(
        explode_boundaries(area_totals, settings.boundaries).selectExpr(
            *REGION_KEY, *dimensions, *masked_totals
        ),
        dimensions,
    )


def _conditional_sum_sql(total: str, condition: str) -> str:
    return (
        f"sum(if({condition}, {total}, NULL)) / {_PER_UNIT[total.rpartition('_')[2]]}"
    )


def congested_total_column(total: str, level: int) -> str:
    """Return the ``compute_regional_totals`` column name for the congested subtotal at threshold index ``level``."""
    return f"congested_{total}_{level}"


def travel_indicators(
    settings: ReportSettings, totals: Iterable[str] = tuple(VEHICLE_TRAVEL)
) -> list[Indicator]:
    """Build indicators for the kilometres and hours travelled by each private mode."""
    return [
        _build_private_mode_indicator(
            VEHICLE_TRAVEL[total],
            FREIGHT_TRAVEL[total],
            f"coalesce({total}, 0)",
            settings,
        )
        for total in totals
    ]


def build_supply_indicators(
    settings: ReportSettings, totals: Iterable[str] = tuple(ROAD_SUPPLY)
) -> list[Indicator]:
    """Build road and lane kilometre indicators. These have no mode or period, so use the first private mode and period."""
    is_first_mode_and_period = f"{is_in_sql('mode', settings.private_modes[:1])} AND period = {literal(next(iter(settings.link_periods)))}"
    return [
        Indicator(
            literal(PRIVATE_GROUP),
            literal(ROAD_SUPPLY[total]),
            f"coalesce({total}, 0)",
            applies=is_first_mode_and_period,
        )
        for total in totals
    ]


def congestion_indicators(
    settings: ReportSettings, totals: Iterable[str] = tuple(VEHICLE_CONGESTION)
) -> list[Indicator]:
    """Build congested-fraction indicators: 0 if no link is loaded, null if links are loaded but none is congested."""
    return [
        _build_private_mode_indicator(
            VEHICLE_CONGESTION[total].format(percent=_to_percent(threshold)),
            FREIGHT_CONGESTION[total].format(percent=_to_percent(threshold)),
            f"if({total} IS NULL, 0D, nanvl(try_divide({congested_total_column(total, level)}, {total}), NULL))",
            settings,
        )
        for total in totals
        for level, threshold in enumerate(settings.congestion_thresholds)
    ]


def _to_percent(fraction: float) -> float:
    return round(fraction * 100.0, 10)


def build_transit_indicators(
    settings: ReportSettings, totals: Iterable[str] = tuple(TRANSIT_TRAVEL)
) -> list[Indicator]:
    """Build indicators for the service and passenger kilometres and hours of each transit mode."""
    group = f"format_string({literal(TRANSIT_GROUP)}, mode)"
    is_transit = is_in_sql("mode", settings.transit_modes)
    return [
        Indicator(
            group,
            literal(TRANSIT_TRAVEL[total]),
            f"coalesce({total}, 0)",
            "period",
            "mode",
            is_transit,
        )
        for total in totals
    ]


def _build_private_mode_indicator(
    label: str, freight_label: str, value: str, settings: ReportSettings
) -> Indicator:
    metric = f"if(mode = 'freight', {literal(freight_label)}, {literal(label)})"
    return Indicator(
        literal(PRIVATE_GROUP),
        metric,
        value,
        "period",
        "mode",
        is_in_sql("mode", settings.private_modes),
    )


def assignment_report(
    links: DataFrame,
    volumes: DataFrame,
    times: DataFrame,
    passengers: DataFrame | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Build a long-format report of all network indicators for the configured private and transit modes."""
    indicators = []
    if settings.private_modes:
        indicators += (
            travel_indicators(settings)
            + build_supply_indicators(settings)
            + congestion_indicators(settings)
        )
    if settings.transit_modes:
        indicators += build_transit_indicators(settings)
    return report_rows(
        compute_regional_totals(links, volumes, times, passengers, settings), indicators
    )
