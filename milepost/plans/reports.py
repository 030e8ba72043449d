"""Indicator report jobs: long-format reports per family and combined reports pivoted by scenario."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators import assignment, comparison, demographics, trips
from milepost.operators.report import REPORT_KEY, union_by_name
from milepost.session import run_concurrently
from milepost.settings import ALL_SCENARIOS, BASE, DEFAULTS, FUTURE, ReportSettings
from milepost.sources import sinks
from milepost.sources.outputs import ModelOutputs
from milepost.workspace import materialize, new_checkpoint_path


def assignment_rows(outputs: ModelOutputs, settings: ReportSettings) -> DataFrame:
    modes = settings.network_modes
    readers = [
        outputs.links,
        partial(outputs.volumes, modes),
        partial(outputs.times, modes),
    ]
    if settings.transit_modes:
        readers.append(partial(outputs.passengers, settings.transit_modes))
    return assignment.assignment_report(
        *run_concurrently(outputs.spark, *readers), settings=settings
    )


def trip_rows(outputs: ModelOutputs, settings: ReportSettings) -> DataFrame:
    return trips.trip_report(outputs.trips(), settings)


def demographic_rows(outputs: ModelOutputs, settings: ReportSettings) -> DataFrame:
    return demographics.build_demographics_report(
        outputs.persons(), outputs.households(), area_names(outputs), settings
    )


FAMILIES = {
    "demographics": demographic_rows,
    "trips": trip_rows,
    "assignment": assignment_rows,
}


def area_names(outputs: ModelOutputs) -> demographics.AreaNames:
    return demographics.area_names(outputs.zone_lookup(), outputs.council_codes())


def all_indicators(
    spark: SparkSession,
    root: str,
    *,
    scenarios: Sequence[str] | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return all network, trip and demographic indicators for each scenario in one long-format report."""
    outputs = ModelOutputs(spark, root, scenarios, settings)
    tasks = (
        partial(build_report, outputs, settings) for build_report in FAMILIES.values()
    )
    _, *family_reports = run_concurrently(spark, outputs.require_scenarios, *tasks)
    return union_by_name(*family_reports)


def scenario_indicators(
    spark: SparkSession,
    root: str,
    *,
    scenario: str = BASE,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return all indicators for one scenario, with the value column named after it."""
    return comparison.select_scenario(
        all_indicators(spark, root, scenarios=[scenario], settings=settings), scenario
    )


def indicator_catalogue(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """List each indicator's labels, row count and value range for dashboard menus and colour scales."""
    by_indicator = all_indicators(spark, root, settings=settings).groupBy(
        *(key for key in REPORT_KEY if key != "region")
    )
    return by_indicator.agg(
        *map(
            F.expr,
            (
                "count(*) AS report_rows",
                "min(value) AS lowest",
                "max(value) AS highest",
            ),
        )
    )


def compare_scenarios(
    spark: SparkSession,
    root: str,
    *,
    scenarios: Sequence[str] = (BASE, FUTURE),
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Pivot indicators common to all scenarios, using exact scenario names as column names. Writes no output."""
    return comparison.pivot_scenarios(
        all_indicators(spark, root, scenarios=scenarios, settings=settings), scenarios
    )


def scenario_report(
    spark: SparkSession,
    root: str,
    *,
    scenarios: Sequence[str] = (BASE, FUTURE),
    csv_path: str | None = None,
    parquet_path: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Write the main report as CSV and Parquet: all indicators per region, with one column per scenario.

    Null keys are empty in the CSV, ``nan`` in the Parquet output, and remain null in the returned DataFrame.
    """
    report = materialize(
        compare_scenarios(spark, root, scenarios=scenarios, settings=settings), "report"
    )
    run_concurrently(
        spark,
        partial(
            sinks.write_report_csv,
            report,
            csv_path or new_checkpoint_path(spark, "report-csv"),
        ),
        partial(
            sinks.write_report_parquet,
            report,
            parquet_path or new_checkpoint_path(spark, "report-parquet"),
        ),
    )
    return comparison.sanitize_column_names(report)


def csv_report(
    spark: SparkSession,
    root: str,
    *,
    scenarios: Sequence[str] = (BASE, FUTURE),
    csv_path: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Write the scenario comparison as CSV only, and return the report read back from the output."""
    report = compare_scenarios(spark, root, scenarios=scenarios, settings=settings)
    return comparison.sanitize_column_names(
        sinks.write_report_csv(
            report, csv_path or new_checkpoint_path(spark, "report-csv")
        )
    )


def parquet_report(
    spark: SparkSession,
    root: str,
    *,
    scenarios: Sequence[str] = (BASE, FUTURE),
    parquet_path: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Write the scenario comparison as Parquet only, and return the report read back from the output."""
    report = compare_scenarios(spark, root, scenarios=scenarios, settings=settings)
    published_report = sinks.write_report_parquet(
        report, parquet_path or new_checkpoint_path(spark, "report-parquet")
    )
    return comparison.sanitize_column_names(published_report)


def all_scenarios_parquet_report(
    spark: SparkSession,
    root: str,
    *,
    scenarios: Sequence[str] = ALL_SCENARIOS,
    parquet_path: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Write the Parquet report including trial scenarios. Only regions present in every scenario are included."""
    return parquet_report(
        spark, root, scenarios=scenarios, parquet_path=parquet_path, settings=settings
    )


def trip_scenario_report(
    spark: SparkSession,
    root: str,
    *,
    scenarios: Sequence[str] = (BASE, FUTURE),
    csv_path: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Write the trip indicators as CSV, with one column per scenario and ``nan`` for null regions."""
    indicators = trip_rows(
        ModelOutputs(spark, root, scenarios, settings).require_scenarios(), settings
    )
    report = materialize(
        comparison.pivot_scenarios(indicators, scenarios), "trip-report"
    )
    sinks.write_report_csv(
        sinks.fill_null_keys(report),
        csv_path or new_checkpoint_path(spark, "trip-report-csv"),
    )
    return comparison.sanitize_column_names(report)


def assignment_report(
    spark: SparkSession,
    root: str,
    *,
    scenario: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return all private vehicle and transit indicators.

    If ``scenario`` is given, filter to that scenario and name the value column after it.
    """
    return _build_family_report(assignment_rows, spark, root, scenario, settings)


def trip_report(
    spark: SparkSession,
    root: str,
    *,
    scenario: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return mean trip distance, mean travel time and trip counts.

    If ``scenario`` is given, filter to that scenario and name the value column after it.
    """
    return _build_family_report(trip_rows, spark, root, scenario, settings)


def demographics_report(
    spark: SparkSession,
    root: str,
    *,
    scenario: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return population, household, enrolment and employment indicators.

    If ``scenario`` is given, filter to that scenario and name the value column after it.
    """
    return _build_family_report(demographic_rows, spark, root, scenario, settings)


def _build_family_report(
    build_report: Callable[[ModelOutputs, ReportSettings], DataFrame],
    spark: SparkSession,
    root: str,
    scenario: str | None,
    settings: ReportSettings,
) -> DataFrame:
    outputs = ModelOutputs(
        spark, root, None if scenario is None else [scenario], settings
    ).require_scenarios()
    report = build_report(outputs, settings)
    return report if scenario is None else comparison.select_scenario(report, scenario)


def private_vehicle_report(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return travel, road supply and congestion indicators for private vehicle modes, per region."""
    return assignment_report(spark, root, settings=replace(settings, transit_modes=()))


def public_transport_report(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return service and passenger kilometres and hours for transit modes, per region and period."""
    return assignment_report(spark, root, settings=replace(settings, private_modes=()))


def household_income_bands(
    spark: SparkSession, root: str, *, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count high-, medium- and low-income households per region, using the report schema."""
    outputs = ModelOutputs(spark, root, settings=settings)
    return demographics.count_households_by_income_band(
        outputs.households(), area_names(outputs), settings
    )
