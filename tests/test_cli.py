"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from milepost.cli import build_parser, main
from tests.support import trip, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_runs_job_with_options_and_settings_file(tmp_path):
    root = write_tables(
        tmp_path / "in",
        joined_trips=[trip(purpose="shop", scenario=name) for name in ("now", "2050")],
    )
    settings = tmp_path / "settings.toml"
    settings.write_text(
        'boundaries = ["sa2"]\ntrip_purposes = ["shop"]\n[trip_periods]\nMorning = [7, 8]\n'
    )
    options = [
        "--scenarios",
        "now",
        "2050",
        "--settings",
        str(settings),
        "--csv-path",
        str(tmp_path / "csv"),
    ]
    main(["trip_scenario_report", root, *options, "--output", str(tmp_path / "out")])
    result = pq.read_table(tmp_path / "out")
    assert (result.column_names[-2:], result.num_rows) == (["now", "2050"], 2 * 18)
    assert set(result["time_period"].to_pylist()) == {"Morning"} and list(
        (tmp_path / "csv").glob("part-*")
    )


def test_prints_first_rows_when_output_is_omitted(tmp_path, capsys):
    main(
        [
            "trip_distance_bands",
            write_tables(tmp_path, joined_trips=[trip(metres=44500)]),
            "--longest-km",
            "50",
        ]
    )
    assert "|base-ref|pv|44|45|1|1.0|" in capsys.readouterr().out.replace(" ", "")


def test_missing_input_is_reported_in_one_line(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["trip_report", str(tmp_path), "--scenario", "draft"])
    assert exc_info.value.code == 1
    assert (
        capsys.readouterr().err
        == f"milepost: Missing file: {tmp_path}/draft/joined_trips.csv\n"
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["scenario_report", "runs"], "required: --csv-path, --parquet-path"),
        (["trip_report", "runs", "--settings", "absent.toml"], "No such file"),
        (["top_bottlenecks", "runs", "--top", "many"], "invalid int value"),
    ],
)
def test_parser_rejects_invalid_arguments(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments)
    assert complaint in capsys.readouterr().err
