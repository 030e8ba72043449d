"""Differences between a base and a future scenario, by link, zone, trip and person.

Both scenarios are stored in one table, so each comparison is a single-scan conditional aggregation, not a self-join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.hourly import per_period
from milepost.operators.links import by_period, clean_links, compute_period_volumes
from milepost.operators.report import share_of_total
from milepost.operators.skew import join_many_to_one
from milepost.operators.trips import get_valid_trips
from milepost.settings import DEFAULTS, LINK_PERIODS, Periods, ReportSettings

_SIDES = ("base", "future")

# Differences in mean travel time below this tolerance are treated as floating-point error.
_NEGLIGIBLE_HOURS = 1e-9


def _filter_scenario_pair(df: DataFrame, base: str, future: str) -> DataFrame:
    """Filter to the two scenarios and add boolean ``base`` and ``future`` flag columns."""
    scenario = F.col("scenario")
    flags = {"base": scenario == base, "future": scenario == future}
    return df.filter(scenario.isin(base, future)).withColumns(flags)


def compute_network_changes(links: DataFrame, base: str, future: str) -> DataFrame:
    """Return the links that were added, removed, or altered in length, capacity or lanes."""
    attributes = ("length", "capacity", "lanes")
    agg_exprs = {
        f"{side}_{name}": f"max({name}) FILTER (WHERE {side})"
        for name in attributes
        for side in _SIDES
    }
    unchanged = F.expr(
        " AND ".join(f"base_{name} <=> future_{name}" for name in attributes)
    )
    change_type = (
        F.when(~F.col("in_base"), "added")
        .when(~F.col("in_future"), "removed")
        .when(~unchanged, "altered")
    )
    return (
        _filter_scenario_pair(clean_links(links), base, future)
        .groupBy("id")
        .agg(
            F.expr("bool_or(base) AS in_base"),
            F.expr("bool_or(future) AS in_future"),
            *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()),
        )
        .select("id", change_type.alias("change"), *agg_exprs)
        .filter("change IS NOT NULL")
    )


def compute_link_volume_changes(
    volumes: DataFrame, base: str, future: str, periods: Periods = LINK_PERIODS
) -> DataFrame:
    """Compute the mean hourly flow per link, mode and period in both scenarios, with the GEH statistic.

    GEH scales a difference by the size of the flows; in model calibration, a value under 5 is considered a good match.
    """
    by_link = _filter_scenario_pair(
        compute_period_volumes(volumes, periods), base, future
    ).groupBy(F.col("id").alias("link_id"), "mode")
    max_volumes = by_link.agg(
        *per_period("max(volume_{p}) FILTER (WHERE base) AS base_{p}", periods),
        *per_period("max(volume_{p}) FILTER (WHERE future) AS future_{p}", periods),
    )
    return (
        by_period(max_volumes, periods, *_SIDES)
        .withColumns(
            {
                f"{side}_flow": F.expr(f"coalesce({side} / period_hours, 0D)")
                for side in _SIDES
            }
        )
        .drop("period_hours", *_SIDES)
        .withColumn("change", F.expr("future_flow - base_flow"))
        .withColumn(
            "geh",
            F.expr(
                "sqrt(try_divide(2 * change * change, greatest(base_flow + future_flow, 0D)))"
            ),
        )
    )


def find_top_regional_changes(
    trips: DataFrame,
    base: str,
    future: str,
    top_n: int,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return the ``top_n`` zones by increase in arrivals and the ``top_n`` by decrease, per mode group."""
    rank_window = Window.partitionBy("mode_group", "direction").orderBy(
        F.abs("change").desc(), "sa2"
    )
    return (
        get_valid_trips(_filter_scenario_pair(trips, base, future), settings)
        .groupBy("mode_group", F.col("end_sa2").alias("sa2"))
        .agg(
            F.count_if("base").alias("base_trips"),
            F.count_if("future").alias("future_trips"),
        )
        .withColumn("change", F.expr("future_trips - base_trips"))
        .filter("mode_group IS NOT NULL AND sa2 IS NOT NULL AND change != 0")
        .withColumn("direction", F.expr("if(change > 0, 'rise', 'fall')"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(
            "mode_group",
            "direction",
            "rank",
            "sa2",
            "base_trips",
            "future_trips",
            "change",
        )
    )


def compute_mode_shift_matrix(
    trips: DataFrame, base: str, future: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count trips by base and future mode group. Only trip ids that occur exactly once in each scenario are included."""
    # Encode mode groups as integers so Spark can use hash aggregation instead of sorting the whole trip log.
    mode_groups = F.lit(list(settings.mode_groups))
    trip_pairs = (
        get_valid_trips(
            _filter_scenario_pair(trips, base, future).filter("trip_id IS NOT NULL"),
            settings,
        )
        .withColumn(
            "group_no", F.array_position(mode_groups, F.col("mode_group")).cast("int")
        )
        .groupBy("trip_id")
        .agg(
            F.expr("count_if(base) = 1 AND count_if(future) = 1 AS paired"),
            F.expr("max(group_no) FILTER (WHERE base) AS base_group"),
            F.expr("max(group_no) FILTER (WHERE future) AS future_group"),
            F.expr("sum(trav_seconds * (int(future) - int(base))) AS change"),
        )
    )
    return (
        trip_pairs.filter("paired")
        .groupBy(
            *(
                F.try_element_at(mode_groups, F.col(name)).alias(name)
                for name in ("base_group", "future_group")
            )
        )
        .agg(F.count("*").alias("trips"), F.avg("change").alias("mean_change_seconds"))
        .withColumn("share", share_of_total("trips", "base_group"))
        .select("base_group", "future_group", "trips", "share", "mean_change_seconds")
    )


def compute_travel_time_winners(
    trips: DataFrame,
    persons: DataFrame,
    households: DataFrame,
    base: str,
    future: str,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Count residents whose daily travel time decreases or increases, by base-scenario household income band.

    A person with multiple income bands is assigned the first in code-point order.
    """
    is_base = F.col("scenario") == base
    time_changes = (
        get_valid_trips(_filter_scenario_pair(trips, base, future), settings)
        .groupBy(F.col("person").alias("person_id"))
        .agg(
            F.expr(
                "sum(trav_seconds) FILTER (WHERE future) - sum(trav_seconds) FILTER (WHERE base) AS change"
            )
        )
    )
    min_band = F.min("income_band").alias("income_band")
    household_bands = households.filter(is_base).groupBy("household_id").agg(min_band)
    residents = persons.filter(is_base).select("person_id", "household_id")
    person_bands = (
        join_many_to_one(residents, household_bands, ["household_id"], "left")
        .groupBy("person_id")
        .agg(min_band)
    )
    return (
        time_changes.filter("change IS NOT NULL")
        .join(person_bands, "person_id")
        .groupBy("income_band")
        .agg(
            F.expr("count(*) AS persons"),
            F.expr("count_if(change < 0) AS winners"),
            F.expr("count_if(change > 0) AS losers"),
            F.expr("avg(change) AS mean_change_seconds"),
        )
    )


def compute_travel_time_benefits(
    trips: DataFrame, base: str, future: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute traveller hours gained and lost per origin zone and mode group, using the rule of half.

    For each (origin, destination, mode group, period) cell, the change in mean travel time is weighted by the mean trip
    count of the two scenarios: trips made in both get full weight, and new or discontinued trips get half. A cell is
    compared only if it exists in both scenarios and its zones and mode group are non-null.
    """
    count_exprs = (f"count_if({side}) AS {side}_trips" for side in _SIDES)
    mean_hours_exprs = (
        f"avg(trav_seconds) FILTER (WHERE {side}) / 3600 AS {side}_hours"
        for side in _SIDES
    )
    keys_not_null = (
        "start_sa2 IS NOT NULL AND end_sa2 IS NOT NULL AND mode_group IS NOT NULL"
    )
    benefit_sql = "abs(saving) * (base_trips + future_trips) / 2"
    return (
        _filter_scenario_pair(get_valid_trips(trips, settings), base, future)
        .groupBy("start_sa2", "end_sa2", "mode_group", "period")
        .agg(*map(F.expr, [*count_exprs, *mean_hours_exprs]))
        .withColumn(
            "saving", F.expr(f"if({keys_not_null}, base_hours - future_hours, NULL)")
        )
        .groupBy("start_sa2", "mode_group")
        .agg(
            *(F.sum(f"{side}_trips").alias(f"{side}_trips") for side in _SIDES),
            F.expr(
                "sum(if(saving IS NULL, 0, base_trips + future_trips)) AS compared_trips"
            ),
            F.expr(
                f"sum(if(saving >= {_NEGLIGIBLE_HOURS}, {benefit_sql}, 0)) AS gained_hours"
            ),
            F.expr(
                f"sum(if(saving <= -{_NEGLIGIBLE_HOURS}, {benefit_sql}, 0)) AS lost_hours"
            ),
        )
    )
