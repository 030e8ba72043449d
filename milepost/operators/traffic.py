"""Hourly network usage metrics: link measures, speeds, occupancy and peak hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.hourly import (
    free_flow_seconds,
    greatest_sql,
    hourly_columns,
    hourly_array,
    per_period,
    period_columns,
    hour_to_period,
    sum_over_hours,
    volume_over_capacity,
)
from milepost.operators.links import (
    HAS_LENGTH,
    NULLABLE_CELL,
    LINK_KEY,
    NON_NEGATIVE_CELL,
    PROFILE_KEY,
    by_period,
    group_by_profile,
    aggregate_link_variants,
    loaded_links,
    select_profiles,
    sum_profiles,
)
from milepost.operators.skew import join_many_to_one
from milepost.settings import LINK_PERIODS, Periods


def compute_link_hourly_measures(
    links: DataFrame,
    volumes: DataFrame,
    times: DataFrame | None = None,
    passengers: DataFrame | None = None,
    periods: Periods = LINK_PERIODS,
) -> DataFrame:
    """Compute kilometres, hours and volume/capacity ratio per loaded link and hour; null where an input is missing.

    The tables are joined at link grain before being exploded into hourly rows.
    """
    joined = loaded_links(
        links.select(*LINK_KEY, "length", "capacity", "lanes"),
        volumes,
        times,
        passengers,
    )
    hourly_arrays = {
        name: (
            F.lit(None).cast("array<double>")
            if df is None
            else hourly_array(f"{name}_{{h}}")
        )
        for name, df in {
            "volume": volumes,
            "seconds": times,
            "passengers": passengers,
        }.items()
    }
    return (
        joined.withColumns(hourly_arrays)
        .withColumn("hour", F.explode(hourly_array("{h}")))
        .withColumns({name: F.get(name, "hour") for name in hourly_arrays})
        .select(
            "scenario",
            "mode",
            "id",
            "hour",
            hour_to_period("hour", periods).alias("period"),
            F.expr("nanvl(volume * length / 1000, NULL) AS vehicle_km"),
            F.expr("nanvl(volume * seconds / 3600, NULL) AS vehicle_hours"),
            F.expr("nanvl(passengers * length / 1000, NULL) AS passenger_km"),
            F.expr("nanvl(passengers * seconds / 3600, NULL) AS passenger_hours"),
            volume_over_capacity("volume", "capacity").alias("vc_ratio"),
        )
    )


def compute_speeds_and_delay(
    links: DataFrame,
    volumes: DataFrame,
    times: DataFrame,
    periods: Periods = LINK_PERIODS,
) -> DataFrame:
    """Compute mean speed, and delay relative to each link's fastest hour, per zone, mode and period.

    Includes only hours with traffic and a travel time, on links that have a length.
    """
    travel_times = select_profiles(times, "seconds", NON_NEGATIVE_CELL).withColumn(
        "free_seconds", free_flow_seconds("seconds_{h}")
    )
    hourly_volumes = group_by_profile(volumes).agg(
        *hourly_columns(f"sum({NON_NEGATIVE_CELL}) AS volume_{{h}}")
    )
    sum_exprs = period_columns(
        periods,
        vehicles="if(seconds_{h} > 0, volume_{h}, 0D)",
        vehicle_seconds="volume_{h} * seconds_{h}",
        delay_seconds="volume_{h} * greatest(seconds_{h} - free_seconds, 0D)",
    )
    period_metrics = join_many_to_one(
        travel_times, hourly_volumes, PROFILE_KEY
    ).selectExpr(*PROFILE_KEY, *sum_exprs)
    link_variants = aggregate_link_variants(links.filter(HAS_LENGTH), "sa2")
    return (
        _aggregate_by_link_period(
            period_metrics,
            link_variants,
            periods,
            vehicles="sum",
            vehicle_seconds="sum",
            delay_seconds="sum",
        )
        .filter("vehicles > 0")
        .groupBy("scenario", "mode", "sa2", "period")
        .agg(
            F.expr("sum(vehicles * metres) / 1000 AS vehicle_km"),
            F.expr("sum(vehicle_seconds * link_rows) / 3600 AS vehicle_hours"),
            F.expr("sum(delay_seconds * link_rows) / 3600 AS delay_hours"),
        )
        .withColumn("speed_kmh", F.try_divide("vehicle_km", "vehicle_hours"))
    )


def compute_transit_occupancy(
    links: DataFrame,
    volumes: DataFrame,
    passengers: DataFrame,
    periods: Periods = LINK_PERIODS,
) -> DataFrame:
    """Compute distance-weighted mean and peak link-hour passengers per vehicle by council, mode and period.

    Includes only hours with a service and a passenger count, on links that have a length.
    """
    passenger_stats = group_by_profile(passengers).agg(
        *hourly_columns(f"count({NULLABLE_CELL}) AS counts_{{h}}"),
        *hourly_columns(f"sum({NULLABLE_CELL}) AS riders_{{h}}"),
        *hourly_columns(f"max({NULLABLE_CELL}) AS most_{{h}}"),
    )
    sum_exprs = period_columns(
        periods,
        vehicles="volume_{h} * counts_{h}",
        riders="if(volume_{h} > 0, riders_{h}, 0D)",
    )
    peak_exprs = period_columns(
        periods, greatest_sql, fullest="try_divide(most_{h}, volume_{h})"
    )
    service_volumes = select_profiles(volumes, "volume", NON_NEGATIVE_CELL)
    period_metrics = join_many_to_one(
        service_volumes, passenger_stats, PROFILE_KEY
    ).selectExpr(*PROFILE_KEY, *sum_exprs, *peak_exprs)
    link_variants = aggregate_link_variants(
        links.filter(HAS_LENGTH), "regional_council"
    )
    return (
        _aggregate_by_link_period(
            period_metrics,
            link_variants,
            periods,
            vehicles="sum",
            riders="sum",
            fullest="max",
        )
        .filter("vehicles > 0")
        .groupBy("scenario", "mode", "regional_council", "period")
        .agg(
            F.expr("sum(vehicles * metres) / 1000 AS service_km"),
            F.expr("sum(riders * metres) / 1000 AS passenger_km"),
            # Cap the mean at the peak: floating-point error could push it higher when all occupancies are equal.
            F.expr(
                "least(try_divide(sum(riders * metres), sum(vehicles * metres)), max(fullest)) AS mean_occupancy"
            ),
            F.expr("max(fullest) AS peak_occupancy"),
        )
    )


def _aggregate_by_link_period(
    df: DataFrame, link_variants: DataFrame, periods: Periods, **aggregates: str
) -> DataFrame:
    """Aggregate the named ``period_columns`` by link and mode, then unpivot to rows per link variant and period."""
    templates = (
        f"{agg_func}({name}_{{p}}) AS {name}_{{p}}"
        for name, agg_func in aggregates.items()
    )
    link_metrics = df.groupBy(*PROFILE_KEY).agg(
        *(column for template in templates for column in per_period(template, periods))
    )
    return by_period(link_metrics.join(link_variants, LINK_KEY), periods, *aggregates)


def find_peak_hours(
    links: DataFrame, volumes: DataFrame, periods: Periods = LINK_PERIODS
) -> DataFrame:
    """Find the peak hour and its share of daily traffic per zone and mode. Ties resolve to the earliest hour."""
    link_volumes = aggregate_link_variants(links.filter("sa2 IS NOT NULL"), "sa2").join(
        sum_profiles(volumes, "volume"), LINK_KEY
    )
    return (
        link_volumes.groupBy("scenario", "mode", "sa2")
        .agg(*hourly_columns("sum(volume_{h} * link_rows) AS volume_{h}"))
        .withColumns(
            {
                "day": hourly_array("volume_{h}"),
                "daily_volume": sum_over_hours("volume_{h}"),
            }
        )
        .filter("daily_volume > 0")
        .withColumn("peak_hour", F.expr("int(array_position(day, array_max(day))) - 1"))
        .select(
            "scenario",
            "mode",
            "sa2",
            "peak_hour",
            hour_to_period("peak_hour", periods).alias("period"),
            F.expr("array_max(day) AS peak_volume"),
            "daily_volume",
            F.expr("array_max(day) / daily_volume AS peak_share"),
        )
    )
