"""Jobs that compare a base scenario with a future one."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import changes, comparison
from milepost.plans.reports import all_indicators
from milepost.settings import BASE, DEFAULTS, FUTURE, ReportSettings
from milepost.sources.outputs import ModelOutputs


def scenario_deltas(
    spark: SparkSession,
    root: str,
    *,
    base: str = BASE,
    future: str = FUTURE,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compute the absolute and relative change of each indicator present in both scenarios."""
    indicators = all_indicators(
        spark, root, scenarios=[base, future], settings=settings
    )
    report = comparison.pivot_scenarios(indicators, [base, future])
    return comparison.sanitize_column_names(
        comparison.with_changes(report, base, future)
    )


def dropped_report_keys(
    spark: SparkSession,
    root: str,
    *,
    base: str = BASE,
    future: str = FUTURE,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Find indicator rows dropped from the pivoted report because they exist in only one scenario."""
    indicators = all_indicators(
        spark, root, scenarios=[base, future], settings=settings
    )
    return comparison.find_dropped_keys(indicators, base, future)


def network_changes(
    spark: SparkSession, root: str, *, base: str = BASE, future: str = FUTURE
) -> DataFrame:
    """Find links that are added, removed or modified in the future network."""
    return changes.compute_network_changes(
        ModelOutputs(spark, root, [base, future]).links(), base, future
    )


def link_volume_changes(
    spark: SparkSession,
    root: str,
    *,
    base: str = BASE,
    future: str = FUTURE,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compare volumes per link, including the GEH statistic used in model calibration."""
    volumes = ModelOutputs(spark, root, [base, future]).volumes()
    return changes.compute_link_volume_changes(
        volumes, base, future, settings.link_periods
    )


def top_regional_changes(
    spark: SparkSession,
    root: str,
    *,
    base: str = BASE,
    future: str = FUTURE,
    top: int = 10,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Find the zones with the largest increases and decreases in arriving trips, per mode group."""
    return changes.find_top_regional_changes(
        ModelOutputs(spark, root, [base, future]).trips(), base, future, top, settings
    )


def mode_shift_matrix(
    spark: SparkSession,
    root: str,
    *,
    base: str = BASE,
    future: str = FUTURE,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compute mode group transitions and duration changes for trips matched across the scenarios."""
    return changes.compute_mode_shift_matrix(
        ModelOutputs(spark, root, [base, future]).trips(), base, future, settings
    )


def travel_time_winners_by_income(
    spark: SparkSession,
    root: str,
    *,
    base: str = BASE,
    future: str = FUTURE,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Summarise per-person daily travel time savings and losses by household income band."""
    outputs = ModelOutputs(spark, root, [base, future])
    base_outputs = ModelOutputs(spark, root, [base])
    return changes.compute_travel_time_winners(
        outputs.trips(),
        base_outputs.persons(),
        base_outputs.households(),
        base,
        future,
        settings,
    )


def travel_time_benefits(
    spark: SparkSession,
    root: str,
    *,
    base: str = BASE,
    future: str = FUTURE,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compute traveller hours saved and lost in the future scenario versus the base, adjusted for demand changes."""
    return changes.compute_travel_time_benefits(
        ModelOutputs(spark, root, [base, future]).trips(), base, future, settings
    )
