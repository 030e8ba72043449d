"""Data quality audits that explain which records the reports drop, double-count or cannot assign to a region."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.hourly import zero_if_missing, hour_to_period
from milepost.functions.trips import (
    time_to_seconds,
    effective_mode,
    is_valid_trip,
    mode_group,
)
from milepost.operators.demographics import CODE_COLUMNS, AreaNames, count_by_region
from milepost.operators.links import (
    LINK_KEY,
    group_by_profile,
    compute_daily_vehicle_km,
    aggregate_link_variants,
)
from milepost.operators.report import (
    REGION_KEY,
    explode_boundaries,
    densify_regions,
    share_of_total,
    union_by_name,
)
from milepost.operators.trips import (
    area_columns,
    explode_trip_end_regions,
    is_reported,
    get_valid_trips,
)
from milepost.settings import BOUNDARIES, DEFAULTS, ReportSettings


def audit_link_joins(
    links: DataFrame,
    volumes: DataFrame,
    times: DataFrame,
    passengers: DataFrame,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Count the link ids that the network joins drop or duplicate, per scenario and mode.

    Join cardinality is derived from row counts per id, without running the full join.
    """
    tables = {"volumes": volumes, "times": times, "passengers": passengers}
    counts = (
        union_by_name(
            *(
                df.selectExpr("link_id", "scenario", "mode", f"true AS {name}")
                for name, df in tables.items()
            )
        )
        .groupBy(F.col("link_id").alias("id"), "scenario", "mode")
        .agg(*(F.count(name).alias(name) for name in tables))
        .withColumn(
            "combinations",
            F.expr("volumes * greatest(times, 1) * greatest(passengers, 1)"),
        )
    )
    known_links = aggregate_link_variants(links)
    audit = (
        counts.where("volumes > 0")
        .join(known_links, LINK_KEY, "left")
        .groupBy("scenario", "mode")
        .agg(
            F.expr("sum(volumes) AS volume_rows"),
            F.expr("count_if(link_rows IS NULL) AS stray_ids"),
            F.expr("count(link_rows) AS loaded_ids"),
            F.expr("count_if(link_rows > 0 AND times = 0) AS ids_without_times"),
            F.expr(
                "count_if(link_rows > 0 AND passengers = 0) AS ids_without_passengers"
            ),
            F.expr(
                "count_if(link_rows > 0 AND greatest(link_rows, volumes, times, passengers) > 1) AS repeated_ids"
            ),
            F.expr("sum(coalesce(link_rows, 0) * combinations) AS joined_rows"),
        )
    )
    network_sizes = known_links.groupBy("scenario").agg(
        F.expr("count_if(link_rows > 0) AS link_ids")
    )
    is_transit = F.col("mode").isin(list(settings.transit_modes))
    return audit.join(network_sizes, "scenario", "left").select(
        "scenario",
        "mode",
        "volume_rows",
        "stray_ids",
        F.expr("coalesce(link_ids, 0) - loaded_ids AS unloaded_ids"),
        "ids_without_times",
        F.when(is_transit, F.col("ids_without_passengers")).alias(
            "ids_without_passengers"
        ),
        "repeated_ids",
        "joined_rows",
    )


def find_regions_without_data(
    links: DataFrame,
    volumes: DataFrame,
    modes: Sequence[str],
    boundaries: Sequence[str] = BOUNDARIES,
) -> DataFrame:
    """Return the regions where no link has a volume row for a mode, with their number of ``links``."""
    flag_columns = {mode: f"loaded_{index}" for index, mode in enumerate(modes)}
    loaded_flags = group_by_profile(volumes, LINK_KEY).agg(
        *(
            F.bool_or(F.col("mode") == mode).alias(flag)
            for mode, flag in flag_columns.items()
        )
    )
    mode_structs = [
        F.struct(F.lit(mode).alias("mode"), F.col(flag).alias("loaded"))
        for mode, flag in flag_columns.items()
    ]
    return (
        explode_boundaries(
            links.select(*LINK_KEY, *boundaries)
            .distinct()
            .join(loaded_flags, LINK_KEY, "left"),
            boundaries,
        )
        .where("region IS NOT NULL")
        .distinct()
        .groupBy(*REGION_KEY)
        .agg(
            F.count("*").alias("links"),
            *(F.count_if(flag).alias(flag) for flag in flag_columns.values()),
        )
        .select("*", F.inline(F.array(*mode_structs)))
        .where("loaded = 0")
        .select("scenario", "mode", "boundary", "region", "links")
    )


def compute_network_size(
    links: DataFrame, boundaries: Sequence[str] = BOUNDARIES
) -> DataFrame:
    """Compute the link row count and total length in kilometres for each region."""
    by_region = (
        explode_boundaries(links, boundaries)
        .where("region IS NOT NULL")
        .groupBy(*REGION_KEY)
    )
    return by_region.agg(
        F.count("*").alias("links"),
        (F.sum(zero_if_missing("length")) / 1000).alias("km"),
    )


def compute_network_coverage(
    links: DataFrame, volumes: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count matching pairs of link and volume rows as ``loaded_links``, per mode for every region in ``links``."""
    volume_counts = group_by_profile(volumes).count()
    joined = aggregate_link_variants(links, *settings.boundaries).join(
        volume_counts, LINK_KEY, "left"
    )
    coverage = (
        explode_boundaries(joined, settings.boundaries)
        .groupBy(*REGION_KEY, "mode")
        .agg(
            F.expr(
                "sum(link_rows * count) FILTER (WHERE region IS NOT NULL) AS loaded_links"
            )
        )
    )
    return densify_regions(coverage, {"mode": settings.network_modes}).fillna(
        {"loaded_links": 0}
    )


def count_trip_ends_by_region(
    trips: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count total and reported trip ends for every region where a valid trip starts or ends."""
    by_region = explode_trip_end_regions(
        get_valid_trips(trips, settings), settings.boundaries
    ).groupBy(*REGION_KEY)
    return by_region.agg(
        F.count("*").alias("trip_ends"),
        F.count_if(is_reported(settings)).alias("reported_ends"),
    )


def audit_area_codes(
    persons: DataFrame, households: DataFrame, area_names: AreaNames
) -> DataFrame:
    """Return the area codes that resolve to no name, with the ``reason`` and the number of rows the report drops."""
    code_exprs = [
        f"{column} AS {boundary}" for boundary, column in CODE_COLUMNS.items()
    ]
    residents = union_by_name(
        persons.selectExpr("scenario", "'persons' AS source", *code_exprs),
        households.selectExpr("scenario", "'households' AS source", *code_exprs),
    )
    lookup = union_by_name(
        *(
            df.withColumn("boundary", F.lit(boundary))
            for boundary, df in area_names.items()
        )
    )
    return (
        explode_boundaries(
            residents.groupBy(*residents.columns).count(), list(CODE_COLUMNS)
        )
        .groupBy("scenario", "source", "boundary", F.col("region").alias("code"))
        .agg(F.sum("count").alias("row_count"))
        .transform(_with_share_of_source)
        .join(lookup.withColumn("listed", F.lit(True)), ["boundary", "code"], "left")
        .where("name IS NULL")
        .selectExpr(
            "scenario",
            "source",
            "boundary",
            "code",
            "CASE WHEN code IS NULL THEN 'null_code' WHEN listed THEN 'null_name' ELSE 'unknown_code' END AS reason",
            "row_count",
            "share",
        )
    )


def _with_share_of_source(counts: DataFrame) -> DataFrame:
    # Use a join instead of a window because the number of distinct invalid codes per source is unbounded.
    group_keys = ["scenario", "source", "boundary"]
    totals = counts.groupBy(*group_keys).agg(F.sum("row_count").alias("total"))
    return counts.join(totals, group_keys).withColumn(
        "share", F.expr("row_count / total")
    )


def audit_region_names(
    links: DataFrame, trips: DataFrame, layers: DataFrame
) -> DataFrame:
    """Find region names in links and trips that match no map feature, and suggest corrections.

    A ``suggestion`` differs only in case, surrounding spaces or Unicode form. Names are aggregated first, so the
    normalisation UDF only processes the distinct unmatched ones.
    """
    group_keys = ["scenario", "source", "boundary", "region"]
    referenced_regions = union_by_name(
        explode_boundaries(links)
        .withColumn("source", F.lit("link"))
        .select(*group_keys),
        explode_trip_end_regions(trips)
        .withColumn("source", F.expr("'trip_' || trip_end"))
        .select(*group_keys),
    )
    map_regions = layers.selectExpr("layer AS boundary", "region").where(
        "region IS NOT NULL"
    )
    suggestions = map_regions.groupBy(
        "boundary", _normalize_name("region").alias("folded")
    ).agg(F.expr("min(region) AS suggestion"))
    return (
        referenced_regions.where("region IS NOT NULL")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("row_count"))
        .join(map_regions, ["boundary", "region"], "left_anti")
        .withColumn("folded", _normalize_name("region"))
        .join(suggestions, ["boundary", "folded"], "left")
        .select(*group_keys, "row_count", "suggestion")
    )


def _normalize_name(column: str) -> Column:
    @F.pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text.strip(" ")).lower(),
            na_action="ignore",
        )

    return normalize_udf(column)


def compute_trip_report_coverage(
    trips: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count trips by outcome: ``reported``, or the first reason they are excluded from the trip report."""
    group = mode_group(effective_mode(settings), settings)
    period = hour_to_period("dep_seconds DIV 3600", settings.trip_periods)
    purpose = F.col("end_activity_type")
    is_missing_region = F.expr(
        " OR ".join(
            f"`{column}` IS NULL" for column in area_columns(settings.boundaries)
        )
    )
    outcome = (
        F.when(F.isnull("dep_seconds"), "invalid")
        .when(~group.isin(*settings.trip_modes), group)
        .when(group.isNull(), "unknown_mode")
        .when(period.isNull(), "after_midnight")
        .when(
            purpose.isNull() | ~purpose.isin(*settings.trip_purposes), "other_purpose"
        )
        .when(F.isnull("trip_id"), "no_trip_id")
        .when(is_missing_region, "missing_region")
        .otherwise("reported")
    )
    return (
        trips.withColumn(
            "dep_seconds", F.when(is_valid_trip(), time_to_seconds("dep_time"))
        )
        .groupBy("scenario", outcome.alias("outcome"))
        .agg(F.count("*").alias("trips"))
        .withColumn("share", share_of_total("trips", "scenario"))
    )


def reconcile_boundary_totals(
    links: DataFrame, volumes: DataFrame, persons: DataFrame, area_names: AreaNames
) -> DataFrame:
    """Split vehicle kilometres and population into subtotals with and without an assigned region, per boundary."""
    vehicle_km = compute_daily_vehicle_km(links, volumes).where("loaded")
    population = count_by_region(persons, area_names, population=F.lit(True))
    measures = union_by_name(
        vehicle_km.selectExpr(
            *REGION_KEY, "'vehicle_km' AS measure", "vehicle_km AS amount"
        ),
        population.selectExpr(
            *REGION_KEY, "'population' AS measure", "double(population) AS amount"
        ),
    )
    return measures.groupBy("scenario", "measure", "boundary").agg(
        F.expr("sum(amount) AS total"),
        F.expr("sum(if(region IS NULL, 0, amount)) AS assigned"),
        F.expr("sum(if(region IS NULL, amount, 0)) AS unassigned"),
        F.expr("count(region) AS regions"),
    )
