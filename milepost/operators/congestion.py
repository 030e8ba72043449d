"""Link-level congestion metrics: where and when traffic approaches capacity.

``volumes`` should contain only the mode of interest, except for mixed traffic, which compares several modes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.hourly import (
    greatest_sql,
    hourly_array,
    per_period,
    period_columns,
    sum_over_hours,
    volume_over_capacity,
)
from milepost.operators.links import (
    ZERO_FILLED_CELL,
    HAS_CAPACITY,
    LINK_KEY,
    by_period,
    group_by_profile,
    compute_max_period_volumes,
    aggregate_link_variants,
    loaded_links,
    select_profiles,
)
from milepost.operators.skew import join_many_to_one
from milepost.settings import DEFAULTS, ReportSettings


def compute_link_period_loads(
    links: DataFrame, volumes: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute ``volume`` and ``mean_vc`` per loaded link and period. Missing hourly values are treated as zero."""
    links = links.select(*LINK_KEY, "length", "capacity", "lanes", *settings.boundaries)
    period_volumes = loaded_links(links, volumes).selectExpr(
        "*", *period_columns(settings.link_periods, volume="volume_{h}")
    )
    return (
        by_period(period_volumes, settings.link_periods, "volume")
        .withColumn(
            "mean_vc", volume_over_capacity("volume", "capacity * period_hours")
        )
        .select("scenario", "id", *settings.boundaries, "period", "volume", "mean_vc")
    )


def congested_links(
    links: DataFrame, volumes: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return one row per loaded link, period and threshold that its mean volume/capacity ratio strictly exceeds."""
    return (
        _explode_thresholds(
            compute_link_period_loads(links, volumes, settings), settings
        )
        .filter("mean_vc > threshold")
        .select(
            "scenario",
            "id",
            *settings.boundaries,
            "period",
            "threshold",
            "volume",
            "mean_vc",
        )
    )


def find_congestion_intervals(
    links: DataFrame, volumes: DataFrame, threshold: float
) -> DataFrame:
    """Find intervals of consecutive hours in which a link exceeds the threshold. Intervals do not wrap past midnight.

    Duplicate rows resolve to the worst case: maximum volume and minimum capacity.
    """
    min_capacities = (
        links.filter(HAS_CAPACITY)
        .groupBy(*LINK_KEY)
        .agg(F.min("capacity").alias("capacity"))
    )
    max_volumes = group_by_profile(volumes, LINK_KEY).agg(
        hourly_array(f"max({ZERO_FILLED_CELL})").alias("day")
    )
    return (
        min_capacities.join(max_volumes, LINK_KEY)
        .filter(f"array_max(day) / capacity > {threshold}D")
        .withColumn(
            "busy",
            F.expr(f"filter(sequence(0, 23), h -> day[h] / capacity > {threshold}D)"),
        )
        .withColumn(
            "first_hour", F.expr("filter(busy, h -> NOT array_contains(busy, h - 1))")
        )
        .withColumn(
            "last_hour", F.expr("filter(busy, h -> NOT array_contains(busy, h + 1))")
        )
        .select(
            *LINK_KEY,
            "day",
            "capacity",
            F.inline(F.arrays_zip("first_hour", "last_hour")),
        )
        .selectExpr(
            "scenario",
            "id",
            "first_hour",
            "last_hour",
            "last_hour - first_hour + 1 AS hours",
            "array_max(slice(day, first_hour + 1, last_hour - first_hour + 1)) / capacity AS peak_vc",
        )
    )


def top_bottlenecks(links: DataFrame, volumes: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` links per council, ranked by the daily number of vehicles in excess of capacity."""
    min_capacities = (
        links.filter(f"{HAS_CAPACITY} AND regional_council IS NOT NULL")
        .groupBy(*LINK_KEY, "regional_council")
        .agg(F.min("capacity").alias("capacity"))
    )
    # Filtering on row_number lets Spark keep only each task's top rows before the shuffle (window group limit).
    rank_window = Window.partitionBy("scenario", "regional_council").orderBy(
        F.desc("excess_vehicles"), "id"
    )
    return (
        join_many_to_one(
            select_profiles(volumes, "volume", ZERO_FILLED_CELL),
            min_capacities,
            LINK_KEY,
        )
        .filter(f"{greatest_sql('volume_{h}')} > capacity")
        .groupBy(*LINK_KEY, "regional_council")
        .agg(
            F.max(sum_over_hours("greatest(volume_{h} - capacity, 0D)")).alias(
                "excess_vehicles"
            )
        )
        .select(
            "scenario",
            "regional_council",
            F.row_number().over(rank_window).alias("rank"),
            "id",
            "excess_vehicles",
        )
        .filter(F.col("rank") <= top_n)
    )


def compute_mixed_traffic_congestion(
    links: DataFrame,
    volumes: DataFrame,
    road_modes: Sequence[str],
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compute congested road length per council, for all ``road_modes`` sharing capacity and for cars only."""
    periods = settings.link_periods
    by_mode = compute_max_period_volumes(
        volumes.filter(F.col("mode").isin(*road_modes)), periods
    )
    traffic = by_mode.groupBy(*LINK_KEY).agg(
        *per_period("sum(volume_{p}) AS mixed_{p}", periods),
        *per_period("sum(volume_{p}) FILTER (WHERE mode = 'pv') AS pv_{p}", periods),
    )
    roads = aggregate_link_variants(
        links.filter(HAS_CAPACITY), "regional_council", "capacity"
    ).join(traffic, LINK_KEY, "left")
    congested_km = "sum(if(coalesce({0}, 0) / (capacity * period_hours) > threshold, metres, 0)) / 1000"
    return (
        _explode_thresholds(by_period(roads, periods, "mixed", "pv"), settings)
        .groupBy("scenario", "regional_council", "period", "threshold")
        .agg(
            F.expr("sum(metres) / 1000 AS road_km"),
            *(
                F.expr(congested_km.format(name)).alias(f"{name}_congested_km")
                for name in ("mixed", "pv")
            ),
        )
    )


def _explode_thresholds(df: DataFrame, settings: ReportSettings) -> DataFrame:
    return df.withColumn(
        "threshold",
        F.explode(F.lit([float(value) for value in settings.congestion_thresholds])),
    )
