"""Tests for the CSV and Parquet output as read by downstream consumers such as spreadsheets and dashboards."""

import csv
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.plans import ingest, reports
from milepost.sources.csv_files import InputError
from milepost.sources.sinks import write_csv, write_table
from milepost.sources.storage import StoragePath
from tests.support import get_file_mtimes, link, profile, trip, write_tables

EXPECTED_HEADERS = ["Group", "Boundaries", "Region", "Metric", "Time Period", "Mode"]
ZONE = ' Bay, "Upper" '


@pytest.fixture(scope="module")
def two_scenarios(tmp_path_factory):
    scenarios = {"base-ref": 1000, "future-ref": 2500}
    return write_tables(
        tmp_path_factory.mktemp("two"),
        link_table=[
            link("1", ZONE, length, scenario=name) for name, length in scenarios.items()
        ],
        link_volumes=[profile("1", scenario=name) for name in scenarios],
        joined_trips=[trip(end=None, scenario=name) for name in scenarios]
        + [trip(person=None)],
    )


def read_csv_records(directory):
    return [
        record
        for part in directory.glob("part-*")
        for record in csv.reader(part.read_text("utf-8").splitlines())
    ]


def test_scenario_report_writes_csv_and_parquet_and_overwrites_on_rerun(
    spark, two_scenarios, tmp_path
):
    paths = {
        "csv_path": str(tmp_path / "csv"),
        "parquet_path": str(tmp_path / "parquet"),
    }
    reports.scenario_report(spark, two_scenarios, scenarios=["future-ref"], **paths)
    row_count = reports.scenario_report(spark, two_scenarios, **paths).count()

    header, *records = read_csv_records(tmp_path / "csv")
    group = "Assignment (Private Vehicle)"
    assert header == [*EXPECTED_HEADERS, "base-ref", "future-ref"]
    assert len(records) == row_count
    assert [group, "sa2", ZONE, "Road Kilometers", "", "", "1.0", "2.5"] in records
    assert [
        group,
        "sa2",
        ZONE,
        "% of Road Km. (> 80.0% cap).",
        "AM",
        "pv",
        "",
        "",
    ] in records

    table = pq.read_table(tmp_path / "parquet")
    assert (table.column_names, table.num_rows) == (header, row_count)
    assert (
        dict(
            zip(header, [group, "sa2", ZONE, "Road Kilometers", "nan", "nan", 1.0, 2.5])
        )
        in table.to_pylist()
    )


def test_trip_scenario_report_writes_null_region_as_nan(spark, two_scenarios, tmp_path):
    result_df = reports.trip_scenario_report(
        spark, two_scenarios, csv_path=str(tmp_path)
    )
    assert {record[2] for record in read_csv_records(tmp_path)} == {
        "Region",
        "North",
        "A",
        "nan",
    }
    assert result_df.filter("region IS NULL").count() == 144


def test_clean_and_quarantined_trips_keep_all_columns(spark, two_scenarios, tmp_path):
    paths = {
        "clean_path": str(tmp_path / "clean"),
        "quarantine_path": str(tmp_path / "quarantine"),
    }
    ingest.rejected_trips(spark, two_scenarios, **paths)
    clean, quarantine = (pq.read_table(path) for path in paths.values())
    columns = pq.read_table(f"{two_scenarios}/joined_trips.parquet").column_names
    assert (clean.column_names, clean.num_rows) == (columns, 2)
    assert (quarantine.column_names, quarantine["reason"].to_pylist()) == (
        [*columns, "reason"],
        ["missing_person"],
    )


@pytest.mark.parametrize(
    "target", ["", "link_table.parquet", "link_table.parquet/part-0.parquet"]
)
def test_overwrite_rejects_paths_that_are_not_previous_output(
    spark, two_scenarios, target
):
    mtimes_before = get_file_mtimes(two_scenarios)
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), f"{two_scenarios}/{target}", replace=True)
    assert get_file_mtimes(two_scenarios) == mtimes_before


def test_write_table_allows_retry_after_failure_but_rejects_existing_table(
    spark, tmp_path
):
    with pytest.raises(Exception, match="lost"):
        write_table(
            spark.range(1).filter(F.raise_error("lost").isNull()), str(tmp_path)
        )
    assert write_table(spark.range(3), str(tmp_path)).count() == 3
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))


@pytest.mark.parametrize("replace", [False, True])
def test_write_interrupted_before_commit_marker_can_be_retried(
    spark, tmp_path, monkeypatch, replace
):
    path = str(tmp_path / "table")
    if replace:
        write_table(spark.range(9), path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "move_to", Mock(side_effect=InterruptedError))
        write_table(spark.range(5), path, replace=replace)
    assert write_table(spark.range(3), path, replace=replace).count() == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


@pytest.mark.parametrize(
    "job", [reports.scenario_report, reports.csv_report, reports.trip_scenario_report]
)
def test_unknown_scenario_leaves_published_report_unchanged(
    spark, two_scenarios, tmp_path, job
):
    write_csv(spark.range(3), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(InputError, match="No input has the scenarios futur-ref"):
        job(
            spark,
            two_scenarios,
            scenarios=["base-ref", "futur-ref"],
            csv_path=str(tmp_path),
        )
    assert get_file_mtimes(tmp_path) == mtimes_before
