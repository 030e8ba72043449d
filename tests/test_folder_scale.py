"""Tests for distributed discovery, column mapping and reading of many, heterogeneous or large scenario folders."""

import bz2
import csv
import gzip
import io
import random
import re
from itertools import islice, permutations, product

import pytest
from pyspark.sql import functions as F

from milepost.plans import folders
from milepost.session import run_concurrently, session_settings
from milepost.sources.csv_files import CsvFiles, InputError
from milepost.sources.discovery import FileTree
from milepost.sources.folders import ScenarioFolders
from milepost.sources.outputs import ModelOutputs
from milepost.sources.records import CHUNK_BYTES
from milepost.sources.schemas import Layout, required_file_layouts, trip_layout
from milepost.sources.storage import StoragePath
from tests.support import assert_same_rows, get_physical_plan, collect_tuples
from tests.test_folders import LINK_HEADER, write_records, write_text

# Lower the file open cost so Spark packs small files into fewer partitions.
LOW_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "1024"}


def write_runs(root, names):
    for name in names:
        write_text(
            root / name / "link_table.csv", f"{LINK_HEADER}{name},1,1,1,North,A\n"
        )
    return str(root)


def write_headers(folder):
    for name, layout in required_file_layouts().items():
        write_text(folder / name, ",".join(layout.required) + "\n")


def test_jvm_call_count_does_not_grow_with_folder_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    call_counts = []
    send = client.send_command
    # Py4J commands starting with "m" only release objects and depend on Python GC timing, so they are not counted.
    monkeypatch.setattr(
        client,
        "send_command",
        lambda cmd, **kwargs: calls.append(cmd[0]) or send(cmd, **kwargs),
    )
    for folder_count in (1100, 2000):
        names = ["_trial", *(f"run-{i}" for i in range(1, folder_count))]
        root = write_runs(tmp_path, names)
        calls.clear()
        with session_settings(
            spark,
            {
                **LOW_OPEN_COST_CONF,
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            },
        ):
            actual = collect_tuples(
                ModelOutputs(spark, root).links().select("scenario", "id")
            )
        call_counts.append(len(calls) - calls.count("m"))
        assert sorted(actual) == sorted(zip(names, names))
    assert 0 < call_counts[1] <= call_counts[0]


def test_concurrent_table_reads_share_file_listings(spark, tmp_path, monkeypatch):
    write_headers(tmp_path / "base")
    original_load, listings = StoragePath.load, []
    monkeypatch.setattr(
        StoragePath, "load", lambda *args: listings.append(1) or original_load(*args)
    )
    ModelOutputs(spark, str(tmp_path)).links()
    baseline_count = len(listings)
    outputs = ModelOutputs(spark, str(tmp_path))
    listings.clear()
    run_concurrently(
        spark, outputs.links, outputs.volumes, outputs.trips, outputs.persons
    )
    assert 0 < len(listings) == baseline_count


def test_parses_only_decimal_and_scientific_notation_regardless_of_other_fields(
    spark, tmp_path
):
    # Synthetic test data with deliberately malformed numbers.
    short_fields = (
        "".join(chars)
        for size in range(5)
        for chars in product("1.eE+-_d ", repeat=size)
    )
    fields = [
        *short_fields,
        "0x1p3",
        "0X1P3",
        "1f",
        "1F",
        "1D",
        "inf",
        "-Infinity",
        "NAN",
        "1\t",
        "\x011",
        "1\x7f",
        "١",
        "1L",
    ]
    lengths = {
        f"{prefix}{i}": field
        for i, field in enumerate(fields)
        for prefix in ("", "link ")
    }
    write_text(
        tmp_path / "base" / "link_table.csv",
        LINK_HEADER + "".join(f"{key},{lengths[key]},1,1\n" for key in lengths),
    )
    number_pattern = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    actual = collect_tuples(
        ModelOutputs(spark, str(tmp_path)).links().select("id", "length")
    )
    assert dict(actual) == {
        key: float(field) if number_pattern.fullmatch(field) else None
        for key, field in lengths.items()
    }


def test_discovery_lists_scenarios_and_files(spark, tmp_path):
    root = tmp_path / "runs [2050], +1%"
    model_files = [
        "a/link_table.csv",
        "a/times_bus.csv/part-0",
        "a/times_bus.csv/part-1",
        "_b/joined_trips.csv.gz",
    ]
    ignored_files = [
        "a/notes.txt",
        "a/old/deep/link_table.csv",
        "a/times_bus.csv/_SUCCESS",
        "t.parquet/link_table.csv",
    ]
    for name in [
        *model_files,
        *ignored_files,
        "link_table.csv",
        "backup 12:30/notes.txt",
        "a/log 12:30.txt",
    ]:
        write_text(root / name, "12345")
    write_text(root / "c" / "link_table.csv", "")
    discovered = ScenarioFolders(StoragePath(spark, f"file://{root}/"))
    assert sorted(
        collect_tuples(discovered.files.select("scenario", "file_name", "size_bytes"))
    ) == [
        ("_b", "joined_trips.csv", 5),
        ("a", "link_table.csv", 5),
        *[("a", "times_bus.csv", 5)] * 2,
    ]
    assert sorted(collect_tuples(discovered.scenarios())) == [("_b",), ("a",)]


def test_mixed_column_orders_use_one_scan_and_missing_column_error_names_file(
    spark, tmp_path
):
    row = {
        "id": "x",
        "length": 2,
        "capacity": 3,
        "lanes": 4,
        "regional_council": "North",
        "sa2": "A",
    }
    for i, columns in enumerate(islice(permutations(row), 0, 700, 14)):
        write_records(tmp_path / f"run-{i}" / "link_table.csv", columns, [row])
    links = ModelOutputs(spark, str(tmp_path)).links()
    assert collect_tuples(links.select(*row)) == [tuple(row.values())] * 50
    assert get_physical_plan(links).count(
        ") Scan text"
    ) == 1 and "Python" not in get_physical_plan(links)
    write_records(
        tmp_path / "run-37" / "link_table.csv",
        ["sa2", "id", "capacity", "regional_council"],
        [row],
    )
    with pytest.raises(
        InputError,
        match="run-37/link_table.csv lacks the required columns length, lanes$",
    ):
        ModelOutputs(spark, str(tmp_path)).links()


def test_large_multiline_trip_log_is_split_across_partitions(spark, tmp_path):
    rng = random.Random(0)
    columns = trip_layout().required
    zones = [
        "Bay",
        "Upper\nBay",
        'The "Old"\r\n\r\nMill,\n',
        "a,b\n" * 40,
        '"\n"',
        "Ōtaki\rBeach",
    ]
    trips = [
        {**dict.fromkeys(columns, "1"), "trip_id": str(n), "end_sa2": rng.choice(zones)}
        for n in range(30_000)
    ]
    # Make one field span several input splits.
    trips[777]["start_sa2"] = "1,2,3\n" * 20_000
    write_records(path := tmp_path / "base" / "joined_trips.csv", columns, trips)
    write_records(
        tmp_path / "plain" / "joined_trips.csv",
        columns[::-1],
        [trips[0] | {"end_sa2": "Bay"}],
    )
    with path.open(encoding="utf-8", newline="") as file:
        expected = [
            ("base", row["trip_id"], row["start_sa2"], row["end_sa2"])
            for row in csv.DictReader(file)
        ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        trips_df = ModelOutputs(spark, str(tmp_path)).trips()
        actual = collect_tuples(
            trips_df.select(
                "scenario", "trip_id", "start_sa2", "end_sa2", F.spark_partition_id()
            )
        )
    assert sorted(row[:-1] for row in actual) == sorted(
        [*expected, ("plain", "0", "1", "Bay")]
    )
    assert len({row[-1] for row in actual}) > 30


@pytest.mark.parametrize("limits", ["usual", "tiny_tasks"])
def test_fuzzed_quotes_and_line_endings_match_python_csv_reader(
    spark, tmp_path, request, limits
):
    if limits != "usual":
        request.getfixturevalue(limits)
    # Synthetic test data with deliberately corrupted files.
    rng = random.Random(limits)
    expected = {}
    unclosed = set()
    for name in map(str, range(60)):
        body = "".join(
            rng.choices(
                ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "x", "é"], k=250
            )
        )
        text = rng.choice(["a,b,c", '"a",b,c,"two\nlines"', "\na,b,c"]) + f"\n{body}\n"
        write_text(tmp_path / name, rng.choice(["", "﻿"]) + text)
        _, *records, last = filter(
            None, csv.reader(io.StringIO(text + "end", newline=""))
        )
        if last == ["end"]:
            expected[name] = [
                tuple(field or None for field in [*record, "", ""][:3])
                for record in records
            ]
        else:
            unclosed.add(name)
    tree = FileTree(StoragePath(spark, tmp_path))
    files = tree.files().selectExpr(
        "path",
        *(f"names[0] AS {name}" for name in ("scenario", "file_name", "location")),
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.files.maxPartitionNum": "8",
        CHUNK_BYTES: "12",
    }
    with session_settings(
        spark, split_conf if limits == "usual" else {CHUNK_BYTES: "1"}
    ):
        assert {
            row.scenario
            for row in CsvFiles(tree, files).described.filter("unclosed").collect()
        } == unclosed
        valid_files = CsvFiles(tree, files.filter(F.col("scenario").isin(*expected)))
        rows = valid_files.read(Layout(dict.fromkeys("abc", "string")))
    actual = collect_tuples(rows.orderBy("position").select("scenario", *"abc"))
    assert (
        unclosed
        and {name: [row[1:] for row in actual if row[0] == name] for name in expected}
        == expected
    )


def test_reads_compressed_files_and_rejects_ambiguous_copies(spark, tmp_path):
    root = write_runs(tmp_path, ["plain"])
    for suffix, compress in {"gz": gzip.compress, "bz2": bz2.compress}.items():
        (tmp_path / suffix).mkdir()
        (tmp_path / suffix / f"link_table.csv.{suffix}").write_bytes(
            compress(f'{LINK_HEADER}"in\n{suffix}"'.encode())
        )
    assert sorted(collect_tuples(ModelOutputs(spark, root).links().select("id"))) == [
        ("in\nbz2",),
        ("in\ngz",),
        ("plain",),
    ]
    with pytest.raises(InputError, match="More than one .*gz/link_table.csv"):
        ModelOutputs(spark, write_runs(tmp_path, ["gz"])).links()


def test_inventory_lists_all_errors_and_conversion_fails_before_writing(
    spark, tmp_path
):
    root = tmp_path / "runs"
    for scenario in ("sound", "broken"):
        write_headers(root / scenario)
    write_runs(root, ["sound"])
    # Synthetic test data with deliberately corrupted files.
    corrupt_files = {
        "link_table.csv": f'{LINK_HEADER}a,"never closed\nb,1\n',
        "times_pv.csv": "",
        "times_bus.csv": " \n",
        "volumes_ferry.csv/part-0": ",".join(map(str, range(24))),
        "volumes_ferry.csv/part-1": ",".join(["link_id", *map(str, range(23))]),
    }
    for name, text in corrupt_files.items():
        write_text(root / "broken" / name, text)
    (root / "broken/joined_trips.csv.gz").write_bytes(
        gzip.compress((root / "broken/joined_trips.csv").read_bytes())
    )
    inventory = {
        (row.scenario, row.file_name): row
        for row in folders.folder_inventory(spark, str(root)).collect()
    }
    assert len(inventory) == 25 and {
        key: row.status for key, row in inventory.items() if row.status != "ok"
    } == {
        ("broken", "link_table.csv"): "unclosed_quote",
        ("broken", "times_pv.csv"): "missing",
        ("broken", "times_bus.csv"): "bad_header",
        ("broken", "volumes_ferry.csv"): "bad_header",
        ("broken", "joined_trips.csv"): "ambiguous",
    }
    ferry = inventory["broken", "volumes_ferry.csv"]
    assert (ferry.parts, ferry.column_orders, ferry.missing_columns) == (
        2,
        2,
        "23, link_id",
    )

    tables_dir = tmp_path / "tables"
    with pytest.raises(InputError, match="broken/link_table.csv ends inside quotes"):
        folders.convert_folders(spark, str(root), table_folder=str(tables_dir))
    assert not tables_dir.exists()
    counts = folders.convert_folders(
        spark, str(root), scenarios=["sound"], table_folder=str(tables_dir)
    )
    assert collect_tuples(counts) == [("sound", "link_table", 1)]
    assert_same_rows(
        collect_tuples(
            ModelOutputs(spark, str(tables_dir)).links().select("id", "lanes")
        ),
        [("sound", 1.0)],
    )


def test_inventory_marks_all_files_missing_for_scenario_without_folder(spark, tmp_path):
    inventory = folders.folder_inventory(
        spark, str(tmp_path), scenarios=["mistyped"]
    ).select("file_name", "status")
    assert dict(collect_tuples(inventory)) == dict.fromkeys(
        required_file_layouts(), "missing"
    )
