"""Tests for reports built from delivered files and for rejected input. The corrupted files are synthetic."""

import csv
import io

import pyarrow.parquet as pq
import pytest

from milepost import ReportSettings
from milepost.plans import calibration, reports_sql
from milepost.sources.csv_files import InputError
from milepost.sources.schemas import required_file_layouts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    read_rows,
    collect_tuples,
    write_tables,
)
from tests.test_deliveries import code, number, records

STRICT = ReportSettings(strict=True)
HEADERS = {
    name: ",".join(layout.required) + "\r\n"
    for name, layout in required_file_layouts().items()
}


def write_deliveries(folder, **runs):
    """Write a scenario_files table with each run's required files as a header plus any given text; None omits a file."""
    files = [
        {"scenario": run, "file_name": name, "content": header + contents.get(name, "")}
        for run, contents in runs.items()
        for name, header in HEADERS.items()
        if contents.get(name, "") is not None
    ]
    return write_tables(
        folder,
        scenario_files=[
            {"file_id": file_id, **file} for file_id, file in enumerate(files)
        ],
    )


def complete_runs_as_tables(root):
    folders = {}
    tables = {name: read_rows(root, name) for name in ("sa2_areas", "council_codes")}
    for row in sorted(
        read_rows(root, "scenario_files"),
        key=lambda row: (row["received_at"], row["file_id"]),
    ):
        lines = csv.reader(io.StringIO(row["content"].removeprefix("﻿"), newline=""))
        folders.setdefault(row["scenario"], {})[row["file_name"]] = list(
            filter(None, lines)
        )
    parsers = {"string": lambda text: text, "double": number, "bigint": code}
    layouts = required_file_layouts()
    for scenario, folder in folders.items():
        if all(
            folder.get(name) and set(layout.required) <= set(folder[name][0])
            for name, layout in layouts.items()
        ):
            for name, layout in layouts.items():
                table = name.removesuffix(".csv")
                table, mode = (
                    f"link_{table}".rsplit("_", 1)
                    if "link_id" in layout.types
                    else (table, None)
                )
                for record in records(folder, name):
                    row = {
                        key: parsers[dtype](record.get(key))
                        for key, dtype in layout.types.items()
                    }
                    row = {
                        f"h{key}" if key.isdigit() else key: value
                        for key, value in row.items()
                    }
                    tables.setdefault(table, []).append(
                        {**row, "scenario": scenario, "mode": mode}
                    )
    return tables


def test_complete_run_report_matches_reference_sql(spark, sample_root, tmp_path):
    tables_root = write_tables(tmp_path, **complete_runs_as_tables(sample_root))
    report = calibration.calibration_run_report(spark, sample_root)
    assert not report.isEmpty()
    assert_matches_sql(report, tables_root, reports_sql.ALL_INDICATORS)


def test_run_spread_matches_reference_sql(spark, sample_root, tmp_path):
    tables_root = write_tables(tmp_path, **complete_runs_as_tables(sample_root))
    assert_matches_sql(
        calibration.calibration_run_spread(spark, sample_root),
        tables_root,
        reports_sql.INDICATOR_SPREAD,
    )


def test_incomplete_runs_are_excluded_and_strict_failures_leave_output_unchanged(
    spark, tmp_path
):
    root = write_deliveries(
        tmp_path / "in",
        whole={
            "link_table.csv": 'a,2000,9,1,North,"Two\r\nlines"\n,5,9,1,North,B',
            "volumes_pv.csv": "a,3\n,7",
        },
        unread={"link_table.csv": "a,#ERR"},
        invalid={"joined_trips.csv": "t,p,07:15"},
        broken={"times_pv.csv": None, "joined_trips.csv": 't,"never closed\n'},
    )
    paths = {
        "report_path": str(tmp_path / "out/report"),
        "incomplete_path": str(tmp_path / "out/incomplete"),
    }
    report = calibration.calibration_run_report(spark, root, **paths)
    vehicle_km = report.filter(
        "metric LIKE 'Vehicle Kilo%' AND time_period = 'Daily' AND boundaries = 'sa2'"
    )
    expected = [
        ("whole", "Two\r\nlines", 6.0),
        ("whole", "B", 0.0),
        ("unread", None, 0.0),
    ]
    assert_same_rows(
        collect_tuples(vehicle_km.select("scenario", "region", "value")), expected
    )
    expected_errors = [
        ("broken", "joined_trips.csv", "unclosed_quote"),
        ("broken", "times_pv.csv", "missing"),
    ]
    assert (
        sorted(collect_tuples(pq.read_table(paths["incomplete_path"])))
        == expected_errors
    )

    mtimes_before = get_file_mtimes(tmp_path / "out")
    error_messages = {
        "absent": "No input has the scenarios absent",
        "broken": "Incomplete scenario broken",
        "unread": "Record 1 of link_table.csv in scenario unread",
        "invalid": "Invalid trip t in invalid",
    }
    for scenario, message in error_messages.items():
        with pytest.raises(Exception, match=message):
            calibration.calibration_run_report(
                spark, root, scenarios=["whole", scenario], settings=STRICT, **paths
            )
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_rejected_fields_are_listed_with_record_numbers(spark, tmp_path):
    contents = {
        "link_table.csv": '"a\n\n""b""",1e3,NA,2.0,x,y\n\nc,"12,5", 1,,5" pipe\nd,#ERR,"open\n1,2',
        "volumes_bus.csv": "a,1,x\r\na,1,x\r\n",
        "synthetic_households.csv": "h,2.0,North",
    }
    root = write_deliveries(tmp_path, run=contents, clean={})
    write_tables(
        root,
        scenario_files=[
            {
                "file_id": -1,
                "file_name": "times_freight.csv",
                "content": '"link_id,0\na,x',
            }
        ],
    )
    unreadable = [
        ("link_table.csv", 2, "length", "12,5"),
        ("link_table.csv", 2, "capacity", " 1"),
    ]
    unreadable += [("volumes_bus.csv", n, "1", "x") for n in (1, 2)] + [
        ("synthetic_households.csv", 1, "sa2", "North")
    ]
    unclosed = [("run", "link_table.csv", 3), ("base-ref", "times_freight.csv", 0)]
    expected = [("run", *field, "unreadable_number") for field in unreadable]
    expected += [(*record, None, None, "unclosed_quote") for record in unclosed]
    assert_same_rows(
        collect_tuples(calibration.rejected_csv_fields(spark, root)), expected
    )
    with pytest.raises(
        InputError,
        match="Record 0 of times_freight.csv in scenario base-ref: unclosed_quote",
    ):
        calibration.rejected_csv_fields(spark, root, settings=STRICT)
