"""Tests for reading CSV files directly from scenario folders."""

import csv
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from milepost import ReportSettings
from milepost.plans import ingest, reports, reports_sql
from milepost.sources.csv_files import InputError
from milepost.sources.outputs import ModelOutputs
from milepost.sources.schemas import required_file_layouts
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    read_rows,
    collect_tuples,
    trip,
    write_tables,
)

LINK_HEADER = "id,length,capacity,lanes,regional_council,sa2\n"


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")


def write_records(path, columns, rows):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(columns)
        writer.writerows(
            [
                row.get(f"h{name}" if name.isdigit() else name.lower())
                for name in columns
            ]
            for row in rows
        )


def export_folders(tables_dir, root):
    """Export tables as model-run CSV folders, giving each scenario file shuffled columns and one extra column."""
    rng = random.Random(1)
    for file_name, layout in required_file_layouts().items():
        table, mode = file_name.removesuffix(".csv"), None
        if "link_id" in layout.types:
            measure, mode = table.split("_")
            table = f"link_{measure}"
        rows = [row for row in read_rows(tables_dir, table) if row.get("mode") == mode]
        for scenario in ("base-ref", "future-ref"):
            columns = rng.sample([*layout.required, "remark"], len(layout.required) + 1)
            write_records(
                root / scenario / file_name,
                columns,
                [row for row in rows if row["scenario"] == scenario],
            )
    zones = sorted(read_rows(tables_dir, "sa2_areas"), key=lambda row: row["ord"])
    write_records(root / "sa2_areas.csv", ["SA22018_V1", "SA22018__1"], zones)
    write_records(
        root / "council_codes.csv",
        ["council_name", "council_code"],
        read_rows(tables_dir, "council_codes"),
    )


def test_report_from_folders_matches_report_from_tables(spark, sample_root, tmp_path):
    export_folders(sample_root, tmp_path)
    assert_matches_sql(
        reports.scenario_report(spark, str(tmp_path)),
        sample_root,
        reports_sql.SCENARIO_REPORT,
    )


def test_invalid_fields_become_null_and_text_is_preserved(spark, tmp_path):
    # Synthetic test data simulating a corrupted export.
    lines = [
        "\ufeffsa2,,id,length,lanes,capacity,id,regional_council",
        '"Bay, ""Upper""",x,007,1e3,2.0,#ERR,second, North ',
        "",
        'NA,x,b,"12,5",nan,+.5',
    ]
    write_text(tmp_path / "base" / "link_table.csv", "\r\n".join(lines))
    links = (
        ModelOutputs(spark, str(tmp_path))
        .links()
        .drop("from_node", "to_node", "scenario")
    )
    assert collect_tuples(links) == [
        ("007", 1000, None, 2, " North ", 'Bay, "Upper"'),
        ("b", None, 0.5, None, None, None),
    ]


def test_folders_with_same_header_share_scan_and_preserve_scenario_names(
    spark, tmp_path
):
    names = ["plain", "toll +10% [v2]", "Ōtaki {a,b}", "100%25", "_trial", ".draft"]
    for name in names:
        write_text(
            tmp_path / name / "link_table.csv", f'{LINK_HEADER}"{name}",1,1,1,North,A\n'
        )
    write_text(tmp_path / "notes" / "readme.txt", "Not a scenario")
    links = ModelOutputs(spark, str(tmp_path)).links().select("scenario", "id")
    assert get_physical_plan(links).count(") Scan text") == 1
    assert sorted(collect_tuples(links)) == sorted(zip(names, names))


def test_reads_directory_of_part_files_with_different_headers(spark, tmp_path):
    hours = ",".join(map(str, range(24)))
    write_text(
        tmp_path / "base" / "volumes_light_rail.csv" / "part-0.csv",
        f"link_id,{hours}\na,{hours}\n",
    )
    write_text(
        tmp_path / "base" / "volumes_light_rail.csv" / "part-1.csv",
        f"{hours},link_id\n{hours},b\n",
    )
    volumes = (
        ModelOutputs(spark, str(tmp_path))
        .volumes()
        .select("scenario", "mode", "link_id", "h23")
    )
    assert sorted(collect_tuples(volumes)) == [
        ("base", "light_rail", "a", 23),
        ("base", "light_rail", "b", 23),
    ]


def test_quoted_line_breaks_parse_by_default_and_raise_when_disabled(spark, tmp_path):
    write_text(
        tmp_path / "base" / "link_table.csv",
        f'note,{LINK_HEADER}"two\nlines",a,1,1,1,North,5" pipe\n',
    )
    with pytest.raises(Exception, match="ends inside quotes in .*link_table.csv"):
        ModelOutputs(
            spark, str(tmp_path), settings=ReportSettings(quoted_line_breaks=False)
        ).links().collect()
    links = ModelOutputs(spark, str(tmp_path)).links()
    assert collect_tuples(links.select("id", "sa2")) == [("a", '5" pipe')]


def test_strict_mode_rejects_malformed_numbers_but_allows_nulls(spark, tmp_path):
    # Synthetic test data simulating a corrupted export.
    for scenario, length in {"gap": "NA", "comma": '"12,5"'}.items():
        write_text(
            tmp_path / scenario / "link_table.csv",
            f"{LINK_HEADER}a,{length},1,1,North,A\n",
        )
    strict = ReportSettings(strict=True)
    assert (
        ModelOutputs(spark, str(tmp_path), ["gap"], strict).links().first().length
        is None
    )
    with pytest.raises(
        Exception,
        match="Unreadable number 12,5 in column length of .*comma/link_table.csv",
    ):
        ModelOutputs(spark, str(tmp_path), ["comma"], strict).links().collect()


def test_parses_geometries_from_wkt(spark, tmp_path):
    ring = [[0, 0], [4, 0], [0, -3.5], [0, 0]]
    geometries = {
        "POLYGON ((0 0, 4 0, 0 -3.5, 0 0))": [[ring]],
        "MULTIPOLYGON Z (((0 0 1,4 0 1,0 -3.5 1,0 0 1),(1 1 1)),((2e1 2 1)))": [
            [ring, [[1, 1]]],
            [[[20, 2]]],
        ],
        "POLYGON EMPTY": [],
        "": None,
    }
    rows = [{"wkt": wkt, "regc2018_1": "North"} for wkt in geometries]
    write_records(tmp_path / "council_areas.csv", ["WKT", "REGC2018_1"], rows)
    areas = ModelOutputs(spark, str(tmp_path)).council_areas().orderBy("ord")
    assert [row.geometry for row in areas.collect()] == list(geometries.values())


def test_council_lookup_defaults_to_new_zealand_regions(spark, tmp_path):
    names = dict(collect_tuples(ModelOutputs(spark, str(tmp_path)).council_codes()))
    assert (len(names), names[2], names.get(11)) == (14, "Auckland Region", None)


def test_missing_file_or_column_raises_input_error(spark, tmp_path):
    write_text(tmp_path / "base-ref" / "link_table.csv", LINK_HEADER)
    write_text(tmp_path / "base-ref" / "joined_trips.csv", "trip_id,person\n")
    with pytest.raises(InputError, match="Missing file: .*base-ref/volumes_pv.csv"):
        reports.private_vehicle_report(spark, str(tmp_path))
    with pytest.raises(
        InputError,
        match="joined_trips.csv lacks the required columns dep_time, trav_time",
    ):
        reports.trip_report(spark, str(tmp_path))
    with pytest.raises(InputError, match="Missing file: .*future-ref/joined_trips.csv"):
        reports.trip_report(spark, str(tmp_path), scenario="future-ref")


def test_parquet_tables_are_validated_and_cast_like_csv_files(spark, tmp_path):
    outputs = ModelOutputs(spark, str(tmp_path))
    pq.write_table(
        pa.table({"council_code": [2.0], "council_name": ["North"]}),
        tmp_path / "council_codes.parquet",
    )
    pq.write_table(
        pa.table({"id": ["a"], "scenario": ["base-ref"]}),
        tmp_path / "link_table.parquet",
    )
    assert outputs.council_codes().dtypes == [
        ("council_code", "bigint"),
        ("council_name", "string"),
    ]
    with pytest.raises(
        InputError, match="link_table.parquet lacks the required columns length"
    ):
        outputs.links()
    with pytest.raises(InputError, match="Missing table: .*scenario_files.parquet"):
        outputs.deliveries()


@pytest.mark.parametrize(
    ("job", "problem"),
    [
        (ingest.prepare_trips, "Invalid trip broken in base-ref: bad_dep_time"),
        (reports.trip_report, "Invalid trip broken in base-ref: bad_dep_time"),
        (reports.demographics_report, "Null area code for a household in base-ref"),
    ],
)
def test_invalid_records_raise_only_in_strict_mode(spark, tmp_path, job, problem):
    root = write_tables(
        tmp_path,
        joined_trips=[trip(), trip(dep="07:15", trip_id="broken")],
        synthetic_persons=[{"regional_council_simplified": 1, "sa2": 1}],
        synthetic_households=[{"regional_council_simplified": 1}],
    )
    assert job(spark, root).collect()
    with pytest.raises(Exception, match=problem):
        job(spark, root, settings=ReportSettings(strict=True)).collect()


def test_strict_mode_ignores_errors_in_unselected_scenarios(spark, tmp_path):
    root = write_tables(
        tmp_path, joined_trips=[trip(), trip(dep="07:15", scenario="draft")]
    )
    assert reports.trip_report(
        spark, root, scenario="base-ref", settings=ReportSettings(strict=True)
    ).collect()
