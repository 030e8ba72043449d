"""Tests for parsing delivered files, using Python's CSV reader as the reference."""

import csv
import re
from collections import defaultdict
from decimal import Decimal
from itertools import product

from milepost.plans import ingest
from milepost.sources.schemas import required_file_layouts, trip_layout
from tests.support import assert_same_rows, read_rows, collect_tuples, write_tables

HOURS = [str(hour) for hour in range(24)]


def read_current_files(root):
    """Parse the latest version of each scenario's files into rows, header first."""
    folders = defaultdict(dict)
    for row in sorted(
        read_rows(root, "scenario_files"),
        key=lambda row: (row["received_at"], row["file_id"]),
    ):
        lines = re.split(r"\r?\n", row["content"].removeprefix("\ufeff"))
        folders[row["scenario"]][row["file_name"]] = [
            next(csv.reader([line])) for line in lines if line
        ]
    return folders


def records(folder, file_name):
    """Return each data record as a dict keyed by column name, omitting missing values."""
    header, *lines = folder.get(file_name) or [[]]
    null_values = {"", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"}
    indices = {name: header.index(name) for name in header}
    return [
        {
            name: line[i]
            for name, i in indices.items()
            if line[i:] and line[i] not in null_values
        }
        for line in lines
    ]


def iter_numbered_records(root, *file_names):
    for (scenario, folder), file_name in product(
        read_current_files(root).items(), file_names
    ):
        for row_no, record in enumerate(records(folder, file_name), 1):
            yield scenario, file_name, row_no, record


def number(field):
    return (
        float(field)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", field or "", re.ASCII)
        else None
    )


def code(field):
    return (
        int(Decimal(field))
        if number(field) is not None and -(2**63) <= int(Decimal(field)) < 2**63
        else None
    )


def test_read_network_files_matches_reference(spark, root):
    expected = [
        (scenario, row_no, link.get("id"))
        + tuple(number(link.get(name)) for name in ("length", "capacity", "lanes"))
        + (link.get("regional_council"), link.get("sa2"))
        for scenario, _, row_no, link in iter_numbered_records(root, "link_table.csv")
    ]
    assert_same_rows(collect_tuples(ingest.read_network_files(spark, root)), expected)


def test_read_hourly_files_matches_reference(spark, root):
    measure_modes = product(
        ["volumes", "times", "passengers"], ["pv", "freight", "bus", "rail"]
    )
    hourly_files = {
        f"{measure}_{mode}.csv": (measure, mode) for measure, mode in measure_modes
    }
    expected = [
        (
            scenario,
            *hourly_files[file_name],
            row_no,
            record.get("link_id"),
            int(hour),
            number(record.get(hour)),
        )
        for scenario, file_name, row_no, record in iter_numbered_records(
            root, *hourly_files
        )
        for hour in HOURS
    ]
    assert_same_rows(collect_tuples(ingest.read_hourly_files(spark, root)), expected)


def test_read_trip_files_matches_reference(spark, root):
    expected = []
    for scenario, _, row_no, trip in iter_numbered_records(root, "joined_trips.csv"):
        trip["traveled_distance"] = number(trip.get("traveled_distance"))
        expected.append((scenario, row_no, *map(trip.get, trip_layout().types)))
    assert_same_rows(collect_tuples(ingest.read_trip_files(spark, root)), expected)


def test_read_population_files_matches_reference(spark, root):
    file_specs = {
        "synthetic_persons.csv": (
            "person",
            ["student_status", "labour_force_status", None, None],
        ),
        "synthetic_households.csv": (
            "household",
            [None, None, "household_id", "income_band"],
        ),
    }
    expected = []
    for scenario, file_name, row_no, record in iter_numbered_records(root, *file_specs):
        record_type, columns = file_specs[file_name]
        area_codes = code(record.get("regional_council_simplified")), code(
            record.get("sa2")
        )
        expected.append(
            (scenario, record_type, row_no, *area_codes, *map(record.get, columns))
        )
    assert_same_rows(
        collect_tuples(ingest.read_population_files(spark, root)), expected
    )


def test_folder_audit_matches_reference(spark, root):
    expected = []
    for (scenario, folder), (name, layout) in product(
        read_current_files(root).items(), required_file_layouts().items()
    ):
        if lines := folder.get(name):
            missing_count = len(set(layout.required) - set(lines[0]))
            expected.append(
                (
                    scenario,
                    name,
                    "bad_header" if missing_count else "ok",
                    missing_count,
                    len(lines) - 1,
                )
            )
        else:
            expected.append(
                (scenario, name, "empty" if name in folder else "missing", None, None)
            )
    assert_same_rows(
        collect_tuples(ingest.scenario_folder_audit(spark, root)), expected
    )


def joined_hours(folder, *matrices):
    """Inner-join links to each matrix on link ID and yield the length and values per hour, with nulls as zero."""
    tables = [records(folder, f"{matrix}.csv") for matrix in matrices]
    for link in records(folder, "link_table.csv"):
        if "id" in link:
            matching_rows = (
                [row for row in table if row.get("link_id") == link["id"]]
                for table in tables
            )
            for *profiles, hour in product(*matching_rows, HOURS):
                yield [
                    number(field) or 0.0
                    for field in (
                        link.get("length"),
                        *(row.get(hour) for row in profiles),
                    )
                ]


def test_run_totals_match_reference(spark, root):
    expected = [
        (
            scenario,
            sum(
                length * volume for length, volume in joined_hours(folder, "volumes_pv")
            )
            / 1000,
            sum(
                volume * seconds
                for _, volume, seconds in joined_hours(folder, "volumes_pv", "times_pv")
            )
            / 3600,
            sum(
                length * passengers / 1000
                for mode in ("bus", "rail")
                for length, _, passengers in joined_hours(
                    folder, f"volumes_{mode}", f"passengers_{mode}"
                )
            ),
            len(records(folder, "joined_trips.csv")),
            len(records(folder, "synthetic_persons.csv")),
        )
        for scenario, folder in read_current_files(root).items()
    ]
    assert_same_rows(
        collect_tuples(ingest.calibration_run_totals(spark, root)), expected
    )


def test_row_numbers_are_consecutive_across_chunks(spark, tmp_path):
    content = "id\n" + "\n\n".join(str(row_no) for row_no in range(1, 3002))
    root = write_tables(
        tmp_path,
        scenario_files=[
            {"file_id": 1, "file_name": "link_table.csv", "content": content}
        ],
    )
    parsed = ingest.read_network_files(spark, root).select("row_no", "id")
    assert sorted(collect_tuples(parsed)) == [
        (row_no, str(row_no)) for row_no in range(1, 3002)
    ]
