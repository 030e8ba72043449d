"""Prepare links and their hourly profiles for joining.

A link id may be duplicated in any table, and the indicators count every combination of its rows. Materialising
those combinations would take quadratic time or worse, so sums use the distributive law instead: all tables but
one are pre-aggregated to counts and sums per link before the join, and the counts are used as weights.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from milepost.functions.hourly import (
    hourly_exprs,
    hourly_columns,
    zero_if_missing,
    per_period,
    period_columns,
    sum_over_hours,
)
from milepost.functions.sql import inline_rows, literal
from milepost.operators.report import REGION_KEY, explode_boundaries
from milepost.operators.skew import plan_join_salting, salted_join
from milepost.settings import BOUNDARIES, HOURS, Periods

# The id comes first so that a sort-merge join can resolve most comparisons from the sort prefix.
LINK_KEY = ["id", "scenario"]
PROFILE_KEY = [*LINK_KEY, "mode"]

# SQL templates for an hourly value: unchanged, NaN as null, NaN and null as 0, and also with negatives clamped to 0.
RAW_CELL = "h{h}"
NULLABLE_CELL = "nanvl(h{h}, NULL)"
ZERO_FILLED_CELL = "coalesce(nanvl(h{h}, 0D), 0D)"
NON_NEGATIVE_CELL = "greatest(nanvl(h{h}, 0D), 0D)"

HAS_CAPACITY = "nanvl(capacity, 0) > 0"
HAS_LENGTH = "nanvl(length, 0) > 0"


def clean_links(links: DataFrame) -> DataFrame:
    """Replace NaN link attributes with null, because Spark orders NaN above every number."""
    return links.withColumns(
        {
            name: F.expr(f"nanvl({name}, NULL)")
            for name in ("length", "capacity", "lanes")
        }
    )


def aggregate_link_variants(links: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate ``link_rows``, ``metres`` and ``lane_metres`` per link and distinct ``attributes``."""
    return (
        clean_links(links)
        .groupBy(*LINK_KEY, *attributes)
        .agg(
            F.count("*").alias("link_rows"),
            F.sum(zero_if_missing("length")).alias("metres"),
            F.sum(zero_if_missing("length * lanes")).alias("lane_metres"),
        )
    )


def select_profiles(
    table: DataFrame, name: str, cell_expr: str = RAW_CELL
) -> DataFrame:
    """Select an hourly table's link key and mode, with each hour's ``cell_expr`` as ``{name}_0`` to ``{name}_23``."""
    return table.selectExpr(
        "scenario",
        "link_id AS id",
        "mode",
        *hourly_exprs(f"{cell_expr} AS {name}_{{h}}"),
    )


def group_by_profile(
    table: DataFrame, key: Sequence[str] = tuple(PROFILE_KEY)
) -> GroupedData:
    """Group an hourly table by link and mode, for aggregating expressions such as ``ZERO_FILLED_CELL``.

    Spark compiles each aggregate function separately. Cleaning the 24 hourly values inside the aggregates, rather
    than in a preceding projection, keeps the generated code small enough for the JVM to optimise.
    """
    return table.withColumnRenamed("link_id", "id").groupBy(*key)


def sum_profiles(table: DataFrame, name: str) -> DataFrame:
    """Sum the hourly values per link and mode, with the row count in ``{name}_rows``."""
    return group_by_profile(table).agg(
        F.count("*").alias(f"{name}_rows"),
        *hourly_columns(f"sum({ZERO_FILLED_CELL}) AS {name}_{{h}}"),
    )


def compute_period_volumes(volumes: DataFrame, periods: Periods) -> DataFrame:
    """Replace each row's hourly volumes with the ``period_columns`` for ``volume``."""
    return select_profiles(volumes, "volume").selectExpr(
        *PROFILE_KEY, *period_columns(periods, volume="volume_{h}")
    )


def compute_max_period_volumes(volumes: DataFrame, periods: Periods) -> DataFrame:
    """Return one row per link and mode, with each period's maximum from ``compute_period_volumes``."""
    max_exprs = per_period("max(volume_{p}) AS volume_{p}", periods)
    return (
        compute_period_volumes(volumes, periods).groupBy(*PROFILE_KEY).agg(*max_exprs)
    )


def by_period(rows: DataFrame, periods: Periods, *names: str) -> DataFrame:
    """Unpivot the named ``period_columns`` into one row per ``period``, with its ``period_hours``."""
    period_rows_sql = inline_rows(
        {
            "period": literal(period),
            "period_hours": str(len(hours)),
            "_position": str(position),
        }
        for position, (period, hours) in enumerate(periods.items())
    )
    positions = range(len(periods))
    cases = {
        name: " ".join(
            f"WHEN {position} THEN {name}_p{position}" for position in positions
        )
        for name in names
    }
    return (
        rows.selectExpr("*", period_rows_sql)
        .selectExpr(
            "*", *(f"CASE _position {sql} END AS {name}" for name, sql in cases.items())
        )
        .drop(
            "_position",
            *(f"{name}_p{position}" for name in names for position in positions),
        )
    )


def loaded_links(
    links: DataFrame,
    volumes: DataFrame,
    times: DataFrame | None = None,
    passengers: DataFrame | None = None,
) -> DataFrame:
    """Inner join links to their volumes, then left join times and passengers if provided.

    Use this for results that list every row combination by hour. Skewed link ids are salted across tasks.
    """
    inputs = {"volume": volumes, "seconds": times, "passengers": passengers}
    tables = {
        name: select_profiles(table, name, NULLABLE_CELL)
        for name, table in inputs.items()
        if table is not None
    }
    joins = [
        (table, LINK_KEY if name == "volume" else PROFILE_KEY)
        for name, table in tables.items()
    ]
    joined = clean_links(links)
    for (table, keys), salting in zip(
        joins, plan_join_salting([(links, LINK_KEY), *joins], fan_out=len(HOURS))
    ):
        joined = salted_join(
            joined, table, keys, "inner" if keys == LINK_KEY else "left", *salting
        )
    return joined


def compute_daily_vehicle_km(
    links: DataFrame, volumes: DataFrame, boundaries: Sequence[str] = BOUNDARIES
) -> DataFrame:
    """Compute daily ``vehicle_km`` per region, including the null region. ``loaded`` flags regions with volume data."""
    daily_volumes = group_by_profile(volumes, LINK_KEY).agg(
        F.sum(sum_over_hours(RAW_CELL)).alias("volume")
    )
    joined = aggregate_link_variants(links, *boundaries).join(
        daily_volumes, LINK_KEY, "left"
    )
    return (
        explode_boundaries(joined, boundaries)
        .groupBy(*REGION_KEY)
        .agg(
            (F.sum(zero_if_missing("volume * metres")) / 1000).alias("vehicle_km"),
            (F.count("volume") > 0).alias("loaded"),
        )
    )
