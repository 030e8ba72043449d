"""Tests that stored tables stay consistent under replayed, out-of-order and interrupted writes."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.plans import ingest_sql, publishing_sql
from milepost.plans.ingest import FileStore
from milepost.plans.publishing import ScenarioBatch, TripReportStore
from milepost.sources.outputs import ModelOutputs
from milepost.sources.stores import ScenarioTable, UpsertTable
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    collect_tuples,
    trip,
    write_tables,
)

SCHEMA = "key string, version int, value string"


def test_upsert_keeps_row_from_latest_batch_per_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    expected = {}
    assert collect_tuples(table.read()) == []
    for batch, keys in enumerate([["a", "b"], ["b", None], ["c"], [None], ["a"]]):
        table.upsert(spark.createDataFrame([(key, batch, "x") for key in keys], SCHEMA))
        expected |= dict.fromkeys(keys, batch)
        assert sorted(collect_tuples(table.read().drop("value")), key=str) == sorted(
            expected.items(), key=str
        )


def test_upsert_writes_only_batch_rows_as_plain_parquet(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        spark.createDataFrame([(str(key), 1, "old") for key in range(400)], SCHEMA), 9
    )
    mtimes_before = get_file_mtimes(tmp_path / "batch=9")
    table.upsert(spark.createDataFrame([("7", 2, "new")], SCHEMA))
    assert get_file_mtimes(tmp_path / "batch=9") == mtimes_before
    assert Counter(pq.read_table(tmp_path)["batch"].to_pylist()) == {9: 400, 10: 1}
    assert Counter(row.value for row in table.read().collect()) == {
        "old": 399,
        "new": 1,
    }


def test_late_arriving_older_version_does_not_replace_newer_row(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], precedence=["version"])
    table.upsert(spark.createDataFrame([("a", 5, "newest"), ("a", 4, "older")], SCHEMA))
    table.upsert(
        spark.createDataFrame([("a", 3, "late"), ("a", None, "undated")], SCHEMA)
    )
    assert collect_tuples(table.read()) == [("a", 5, "newest")]


def test_batch_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    batch_df = spark.createDataFrame([("a", 1, "x")], SCHEMA)
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            batch_df.withColumn("value", F.raise_error("lost").cast("string")), 7
        )
    assert (table.has_batch(7), collect_tuples(table.read())) == (False, [])
    table.upsert(batch_df, 7)
    mtimes_before = get_file_mtimes(tmp_path)
    table.upsert(batch_df.withColumn("value", F.lit("replayed")), 7)
    assert (get_file_mtimes(tmp_path), collect_tuples(table.read())) == (
        mtimes_before,
        [("a", 1, "x")],
    )


def test_scenarios_with_arbitrary_names_are_replaced_independently(spark, tmp_path):
    names = ["", "a/b", "a_b", "A_B", "007", "x" * 500]
    table = ScenarioTable(spark, str(tmp_path / "table"), "scenario string, value int")
    table.replace(spark.createDataFrame([(name, 1) for name in names], table.schema))
    table.replace(spark.createDataFrame([("a/b", 2)], table.schema))
    assert sorted(collect_tuples(table.read())) == sorted(
        (name, 2 if name == "a/b" else 1) for name in names
    )


def test_publish_rewrites_only_affected_scenarios_and_is_idempotent(spark, tmp_path):
    trip_rows = [
        trip(),
        trip(scenario="future-ref"),
        trip(metres=3000, scenario="future-ref", trip_id="late"),
    ]
    trips_df = ModelOutputs(
        spark, write_tables(tmp_path / "in", joined_trips=trip_rows)
    ).trips()
    store = TripReportStore(spark, str(tmp_path / "store"))
    is_late = F.col("trip_id") == "late"
    store.publish(1, trips_df.filter(~is_late), F.lit(True))
    [base_dir] = (tmp_path / "store").glob("*base-ref*")
    base_mtimes = get_file_mtimes(base_dir)

    store.publish(2, trips_df, is_late)
    store_mtimes = get_file_mtimes(tmp_path / "store")
    store.publish(2, trips_df, is_late)

    assert (get_file_mtimes(base_dir), get_file_mtimes(tmp_path / "store")) == (
        base_mtimes,
        store_mtimes,
    )
    distances_df = store.table.read().filter(
        "metric_group = 'Average trips distance (end) in sa2' AND value > 0"
    )
    assert sorted((row[0], *row[-3:]) for row in collect_tuples(distances_df)) == [
        ("base-ref", 1, None, 1),
        ("future-ref", 2, 1, 2),
    ]


def test_file_store_handles_out_of_order_overlapping_and_repeated_loads(
    spark, awkward_root, tmp_path
):
    deliveries_df = ModelOutputs(spark, awkward_root).deliveries()
    store = FileStore(spark, str(tmp_path))
    store.load(deliveries_df.filter("received_at >= '2024-05-09 12:00:00'"))
    store.load(deliveries_df.filter("received_at <= '2024-05-09 12:00:00'"))
    mtimes_before = get_file_mtimes(tmp_path)
    store.load(deliveries_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(store.inventory(), awkward_root, ingest_sql.SCENARIO_FOLDER_SYNC)


def test_restarted_batch_skips_completed_units_and_overwrites_uncommitted_ones(
    spark, awkward_root, tmp_path
):
    def simulate_crash(_):
        raise InterruptedError

    interrupted = ScenarioBatch(spark, awkward_root, str(tmp_path))
    assert interrupted.run(["demographics"], max_scenarios=2, wave_size=1) == 2
    completed_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if path.suffix == ".parquet"
    }
    interrupted.ledgers["trips"].upsert = simulate_crash
    with pytest.raises(InterruptedError):
        interrupted.run(["trips"])
    assert {row.family for row in interrupted.summary().collect()} == {"demographics"}

    restarted = ScenarioBatch(spark, awkward_root, str(tmp_path))
    assert (restarted.run(), restarted.run()) == (5 * 3 - 2, 0)
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert_matches_sql(
        restarted.summary(), awkward_root, publishing_sql.RESUMABLE_SCENARIO_BATCH
    )
