"""Area name lookups, regional counts and household sampling for the synthetic population."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.residents import at_school, at_university, is_employed
from milepost.functions.sql import literal
from milepost.operators.numbering import number_rows, assign_random_ranks
from milepost.operators.report import (
    REGION_KEY,
    Indicator,
    explode_boundaries,
    report_rows,
    union_by_name,
)
from milepost.operators.skew import join_lookup, join_many_to_one
from milepost.settings import BOUNDARIES, DEFAULTS, ReportSettings

# Published metric labels, keyed by count column.
DEMOGRAPHICS_GROUP = "Demographics"
DEMOGRAPHIC_METRICS = {
    "population": "Population",
    "households": "Households",
    "at_school": "School Enrolments",
    "at_university": "University Enrolments",
    "employed": "Employments",
}
INCOME_METRICS = {
    "high": "Income (High)",
    "medium": "Income (Medium)",
    "low": "Income (Low)",
}

# The area code column for each boundary in the persons and households tables.
CODE_COLUMNS = {"regional_council": "regional_council_simplified", "sa2": "sa2"}

HOUSEHOLD_KEY = ["household_id", "scenario"]

AreaNames = Mapping[str, DataFrame]


def build_zone_name_lookup(zones: DataFrame) -> DataFrame:
    """Return each zone's ``code`` and ``name``, keeping the last map feature for duplicate codes."""
    return zones.groupBy(F.col("sa22018_v1").alias("code")).agg(
        F.max_by("sa22018__1", "ord").alias("name")
    )


def area_names(zones: DataFrame, council_codes: DataFrame) -> AreaNames:
    """Return a ``code`` to ``name`` lookup table for each boundary."""
    councils = council_codes.selectExpr("council_code AS code", "council_name AS name")
    return {"regional_council": councils, "sa2": build_zone_name_lookup(zones)}


def decode_areas(
    df: DataFrame, name_lookups: AreaNames, *, aggregated: bool = False
) -> DataFrame:
    """Replace area codes with names, in columns named after the boundaries. Unknown codes become null.

    Input that is already ``aggregated`` by code has no hot keys, so it skips the skew-aware lookup join.
    """
    for boundary, lookup in name_lookups.items():
        coded = df.withColumnRenamed(CODE_COLUMNS[boundary], "code")
        joined = (
            coded.join(lookup, "code", "left")
            if aggregated
            else join_lookup(coded, lookup, ["code"])
        )
        df = joined.drop("code").withColumnRenamed("name", boundary)
    return df


def count_by_region(
    residents: DataFrame,
    name_lookups: AreaNames,
    boundaries: Sequence[str] = BOUNDARIES,
    **conditions: Column,
) -> DataFrame:
    """Count the persons or households that meet each condition per region, including the null region.

    Rows are aggregated by code before names are looked up, so the full population is never joined.
    """
    by_code = residents.groupBy(
        "scenario", *(CODE_COLUMNS.get(boundary, boundary) for boundary in boundaries)
    ).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    required_lookups = {
        boundary: name_lookups[boundary]
        for boundary in boundaries
        if boundary in CODE_COLUMNS
    }
    decoded = explode_boundaries(
        decode_areas(by_code, required_lookups, aggregated=True), boundaries
    )
    return decoded.groupBy(*REGION_KEY).agg(
        *(F.sum(name).alias(name) for name in conditions)
    )


def build_demographics_report(
    persons: DataFrame,
    households: DataFrame,
    name_lookups: AreaNames,
    settings: ReportSettings = DEFAULTS,
    measures: Sequence[str] = tuple(DEMOGRAPHIC_METRICS),
) -> DataFrame:
    """Report population, households, enrolments and employment for every region with residents.

    The null region is reported as 0. A region with households but no residents reports only its household count.
    """
    residents = union_by_name(
        persons.drop("household_id").withColumn("is_person", F.lit(True)),
        households.withColumn("is_person", F.lit(False)),
    )
    if settings.strict:
        has_area_codes = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in CODE_COLUMNS.values())
        )
        error_msg = F.expr(
            "'Null area code for a ' || if(is_person, 'person', 'household') || ' in ' || scenario"
        )
        residents = residents.filter(F.assert_true(has_area_codes, error_msg).isNull())
    counts = count_by_region(
        residents,
        name_lookups,
        settings.boundaries,
        population=F.col("is_person"),
        households=F.col("household_id").isNotNull(),
        at_school=at_school(),
        at_university=at_university(),
        employed=is_employed(),
    )
    indicators = [
        Indicator(
            literal(DEMOGRAPHICS_GROUP),
            literal(DEMOGRAPHIC_METRICS[measure]),
            f"if(region IS NULL, 0, {measure})",
            applies=(
                "population > 0 OR region IS NOT NULL"
                if measure == "households"
                else "population > 0"
            ),
        )
        for measure in measures
    ]
    return report_rows(counts, indicators)


def count_households_by_income_band(
    households: DataFrame, name_lookups: AreaNames, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count households with a non-null id per region and income band. Missing bands are not zero-filled."""
    conditions = {}
    for band in INCOME_METRICS:
        conditions[f"{band}_rows"] = F.col("income_band") == band
        conditions[band] = (
            conditions[f"{band}_rows"] & F.col("household_id").isNotNull()
        )
    counts = count_by_region(
        households, name_lookups, settings.boundaries, **conditions
    ).filter("region IS NOT NULL")
    indicators = [
        Indicator(
            literal(DEMOGRAPHICS_GROUP),
            literal(label),
            band,
            applies=f"{band}_rows > 0",
        )
        for band, label in INCOME_METRICS.items()
    ]
    return report_rows(counts, indicators)


def decode_persons(persons: DataFrame, name_lookups: AreaNames) -> DataFrame:
    """Return residents with area names and a sequential ``person_no`` that starts at 1 in each scenario."""
    columns = ["person_id", *BOUNDARIES, "student_status", "labour_force_status"]
    decoded = decode_areas(persons, name_lookups).select("scenario", *columns)
    return number_rows(decoded, ["scenario"], "person_no").select(
        "scenario", "person_no", *columns
    )


def draw_household_sample(
    households: DataFrame, persons: DataFrame, one_in_n: int, seed: int
) -> DataFrame:
    """Sample exactly one in every ``one_in_n`` households per zone, rounded up, with ``weight`` and ``members``.

    Sampling uses a hash of the household id, so it is reproducible and largely consistent across scenarios.
    """
    candidates = (
        households.filter("household_id IS NOT NULL")
        .select("scenario", "sa2", "household_id")
        .distinct()
    )
    sample = (
        assign_random_ranks(candidates, ["scenario", "sa2"], "household_id", seed)
        .withColumn("quota", F.ceil(F.col("group_size") / one_in_n))
        .filter("rank <= quota")
    )
    household_sizes = persons.groupBy(*HOUSEHOLD_KEY).agg(F.count("*").alias("members"))
    return sample.join(household_sizes, HOUSEHOLD_KEY, "left").selectExpr(
        "scenario",
        "sa2",
        "household_id",
        "group_size / quota AS weight",
        "coalesce(members, 0) AS members",
    )


def get_sampled_households(households: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the household rows in a sample, with their ``weight``."""
    weights = sample.selectExpr(*HOUSEHOLD_KEY, "sa2 AS drawn_in", "weight")
    return (
        join_many_to_one(households, weights, HOUSEHOLD_KEY)
        .filter("sa2 <=> drawn_in")
        .drop("drawn_in")
    )


def get_sampled_persons(persons: DataFrame, sample: DataFrame) -> DataFrame:
    """Return all members of the sampled households, summing weights for households sampled in several zones."""
    weights = sample.groupBy(*HOUSEHOLD_KEY).agg(F.sum("weight").alias("weight"))
    return join_many_to_one(persons, weights, HOUSEHOLD_KEY)
