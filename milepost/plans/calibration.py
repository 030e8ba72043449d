"""Jobs that build reports from the raw files of thousands of calibration runs and quarantine invalid input.

These jobs support line breaks inside quoted fields.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators import assignment, comparison, deliveries, demographics, trips
from milepost.operators.deliveries import filter_by_file_name
from milepost.operators.report import union_by_name
from milepost.operators.skew import join_lookup, get_rows_per_task, size_tasks_for_rows
from milepost.plans.reports import area_names
from milepost.session import run_concurrently
from milepost.settings import DEFAULTS, HOURS, ReportSettings
from milepost.sources import schemas
from milepost.sources.csv_files import raise_on_invalid_rows
from milepost.sources.outputs import ModelOutputs, require_scenarios
from milepost.sources.sinks import write_table
from milepost.workspace import materialize, materialize_result, new_checkpoint_path


def calibration_run_report(
    spark: SparkSession,
    root: str,
    *,
    scenarios: Sequence[str] = (),
    report_path: str | None = None,
    incomplete_path: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Publish all indicators for complete calibration runs, and list the missing or invalid files of incomplete runs.

    A run is complete if it has all required files and columns, and no file has an unclosed quote. All runs are
    reported unless ``scenarios`` is given. Nothing is written if a requested scenario has no files, or if strict mode
    finds an incomplete run, an unparseable number, an invalid trip or a null area code.
    """
    report, incomplete_files = _build_run_reports(spark, root, scenarios, settings)
    write_table(
        incomplete_files,
        incomplete_path or new_checkpoint_path(spark, "incomplete-runs"),
        replace=True,
    )
    return write_table(
        report, report_path or new_checkpoint_path(spark, "run-report"), replace=True
    )


def calibration_run_spread(
    spark: SparkSession,
    root: str,
    *,
    scenarios: Sequence[str] = (),
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Summarise each indicator's variation across complete calibration runs, as there are too many runs to pivot."""
    report, _ = _build_run_reports(spark, root, scenarios, settings)
    with size_tasks_for_rows(spark, report.count()):
        return materialize(comparison.spread_between_scenarios(report), "run-spread")


def rejected_csv_fields(
    spark: SparkSession,
    root: str,
    *,
    quarantine_path: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Quarantine unparseable numbers and unclosed quotes in the delivered files, which would distort a report.

    Records are numbered from 1; the header is 0. In strict mode, any such field fails the job after the write.
    """
    files = deliveries.get_latest_files(
        ModelOutputs(spark, root).deliveries(), quoted_line_breaks=True
    )
    path = quarantine_path or new_checkpoint_path(spark, "rejected-fields")
    malformed_fields = write_table(
        deliveries.find_malformed_fields(files), path, replace=True
    )
    if settings.strict:
        _raise_on_malformed_fields(malformed_fields)
    return malformed_fields


def _build_run_reports(
    spark: SparkSession, root: str, scenarios: Sequence[str], settings: ReportSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the indicators of complete runs, and the missing or invalid files of incomplete runs."""
    outputs = ModelOutputs(spark, root, scenarios or None, settings)
    if scenarios:
        require_scenarios(scenarios, [outputs.deliveries()])
    latest_files = deliveries.get_latest_files(
        outputs.deliveries(), quoted_line_breaks=True
    )
    files = deliveries.materialize_by_file_name(
        latest_files, list(schemas.required_file_layouts(settings))
    )
    incomplete_files = materialize(
        deliveries.find_incomplete_folders(files, settings), "incomplete"
    )
    if settings.strict:
        raise_on_invalid_rows(
            incomplete_files,
            "Incomplete scenario {scenario}: {file_name} has the status {status}",
        )
        _raise_on_malformed_fields(deliveries.find_malformed_fields(files))
    incomplete_scenarios = incomplete_files.selectExpr(
        "scenario", "true AS incomplete"
    ).distinct()
    complete_run_files = join_lookup(files, incomplete_scenarios, ["scenario"]).filter(
        "incomplete IS NULL"
    )
    build_indicators = partial(
        _compute_indicators, complete_run_files, area_names(outputs), settings
    )
    record_count = files.selectExpr("coalesce(sum(array_size(lines)), 0)").first()[0]
    with size_tasks_for_rows(
        spark, record_count * len(settings.link_periods) * len(settings.boundaries)
    ):
        return (
            materialize_result(
                spark,
                "run-report",
                build_indicators,
                rows_per_file=get_rows_per_task(spark),
            ),
            incomplete_files,
        )


def _compute_indicators(
    files: DataFrame, areas: demographics.AreaNames, settings: ReportSettings
) -> DataFrame:
    layouts = schemas.required_file_layouts(settings)

    def parse_table(file_name: str) -> DataFrame:
        return deliveries.parse_files(
            filter_by_file_name(files, file_name), layouts[file_name]
        )

    # The network report reads the links and matrices more than once, so parse and materialize them first.
    matrices = deliveries.parse_matrices(
        files, [name for name in layouts if layouts[name] == schemas.profile_layout()]
    )
    links, matrices = run_concurrently(
        files.sparkSession,
        partial(materialize, parse_table(schemas.LINK_FILE), "links"),
        partial(
            materialize,
            matrices.withColumnsRenamed({str(hour): f"h{hour}" for hour in HOURS}),
            "matrices",
        ),
    )
    measure_dfs = (
        matrices.filter(F.col("measure") == measure)
        for measure in schemas.PROFILE_MEASURES
    )
    return union_by_name(
        assignment.assignment_report(links, *measure_dfs, settings),
        trips.trip_report(parse_table(schemas.TRIP_FILE), settings),
        demographics.build_demographics_report(
            parse_table(schemas.PERSON_FILE),
            parse_table(schemas.HOUSEHOLD_FILE),
            areas,
            settings,
        ),
    )


def _raise_on_malformed_fields(malformed_fields: DataFrame) -> None:
    raise_on_invalid_rows(
        malformed_fields,
        "Record {row_no} of {file_name} in scenario {scenario}: {reason}",
    )
