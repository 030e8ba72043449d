"""Tests for streaming queries, including recovery with new input after a crash between batch write and commit."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.plans import streams, streams_sql
from milepost.plans.catalog import discover_jobs
from milepost.session import session_settings
from milepost.sources.csv_files import InputError
from milepost.sources.schemas import required_file_layouts
from milepost.sources.streams import read_table_stream
from milepost.streaming import links
from milepost.streaming.deliveries import get_readiness_notifications
from milepost.streaming.runner import (
    STATE_PARTITIONS_KEY,
    StreamTarget,
    get_state_partition_count,
)
from milepost.streaming.trips import start_journeys_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    link,
    profile,
    collect_tuples,
    trip,
    write_tables,
)


def remove_last_commit(query_dir):
    """Delete the last checkpoint commit to simulate a crash between write and commit, and return its batch ID."""
    commits_dir = query_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    return last_batch_id


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize(
    "job",
    [job for job in discover_jobs().values() if job.__module__ == streams.__name__],
)
def test_resumed_query_does_not_lose_or_duplicate_rows(spark, tmp_path, job):
    tables = generate_edge_case_tables()
    query_dir = tmp_path / "query"
    static_tables = {"link_table": tables.pop("link_table")}
    root = write_tables(
        tmp_path / "in",
        parts=2,
        **static_tables,
        **{name: rows[::2] for name, rows in tables.items()},
    )
    with session_settings(spark, {STATE_PARTITIONS_KEY: "2"}):
        job(spark, root, folder=str(query_dir))
    assert remove_last_commit(query_dir) > 0

    write_tables(root, **{name: rows[1::2] for name, rows in tables.items()})
    assert_matches_sql(
        job(spark, root, folder=str(query_dir)),
        root,
        getattr(streams_sql, job.__name__.upper()),
    )


def test_late_trip_merges_two_journeys_in_running_query(spark, tmp_path):
    root = write_tables(
        tmp_path / "in", joined_trips=[trip("08:00:00"), trip("08:25:00")]
    )
    trips_df = read_table_stream(spark, f"{root}/joined_trips.parquet", "joined_trips")
    stream = start_journeys_stream(
        trips_df, StreamTarget(str(tmp_path / "query"), every="100 milliseconds"), 900
    )

    def collect_journeys():
        stream.query.processAllAvailable()
        return sorted(row[2:] for row in collect_tuples(stream.result()))

    try:
        assert collect_journeys() == [(28800, 29400, 1, 600), (30300, 30900, 1, 600)]
        write_tables(tmp_path / "late", joined_trips=[trip("08:12:00", "00:01:00")])
        (tmp_path / "late/joined_trips.parquet/part-0.parquet").rename(
            f"{root}/joined_trips.parquet/late.parquet"
        )
        assert collect_journeys() == [(28800, 30900, 3, 1260)]
    finally:
        stream.query.stop()


def test_readiness_notification_is_emitted_once_when_last_required_file_arrives(
    spark, tmp_path
):
    *initial_files, last_file = required_file_layouts()
    query_dir, notifications = tmp_path / "query", []
    for file_names in (initial_files, [last_file], [last_file, "notes.txt"]):
        root = write_tables(
            tmp_path / "in", scenario_files=[{"file_name": name} for name in file_names]
        )
        streams.stream_scenario_readiness(spark, root, folder=str(query_dir))
        notifications.append(
            collect_tuples(
                get_readiness_notifications(spark, StreamTarget(str(query_dir))).read()
            )
        )
        remove_last_commit(query_dir)
    assert notifications == [[], [("base-ref", 1)], [("base-ref", 1)]]


def test_state_partition_count_uses_config_or_falls_back_to_input_size(spark, tmp_path):
    root = write_tables(tmp_path / "in", joined_trips=[trip()])
    with session_settings(spark, {STATE_PARTITIONS_KEY: "3"}):
        streams.stream_trip_indicators(spark, root, folder=str(tmp_path / "query"))
    assert len(list(tmp_path.glob("query/checkpoint/state/0/[0-9]*"))) == 3
    assert (
        get_state_partition_count(spark, 1000),
        get_state_partition_count(spark, 2**40),
    ) == (4, 8192)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_single_file_source_reads_appended_rows_and_rejects_truncation(spark, tmp_path):
    trips = pq.read_table(
        write_tables(tmp_path / "all", joined_trips=[trip()] * 9)
        + "/joined_trips.parquet"
    )

    def stream_and_count_trips(num_rows):
        pq.write_table(trips[:num_rows], tmp_path / "joined_trips.parquet")
        totals_df = streams.stream_trip_indicators(
            spark, str(tmp_path), folder=str(tmp_path / "query")
        )
        return sum(row.trips for row in totals_df.collect())

    assert [stream_and_count_trips(num_rows) for num_rows in (0, 4, 4, 9)] == [
        0,
        4,
        4,
        9,
    ]
    with pytest.raises(InputError, match="lost or changed rows"):
        stream_and_count_trips(8)


def test_hot_key_appearing_after_first_run_is_distributed_across_partitions(
    spark, tmp_path
):
    def append_and_count_output(num_copies):
        rows = [profile("late", "bus", every_hour=60)] * num_copies
        root = write_tables(tmp_path / "in", link_passengers=rows, link_times=rows)
        return streams.stream_passenger_hours(
            spark, root, folder=str(tmp_path / "query")
        ).count()

    with session_settings(spark, {STATE_PARTITIONS_KEY: "8"}):
        assert (append_and_count_output(1), append_and_count_output(59)) == (1, 3600)
    partition_sizes = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "query" / "table").glob("part-*")
    ]
    assert (
        max(partition_sizes) < 3600 * 0.6
        and sum(size > 1 for size in partition_sizes) >= 4
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_large_network_join_distributes_hot_key_across_partitions(
    spark, tmp_path, monkeypatch
):
    root = write_tables(
        tmp_path / "in",
        link_table=[link("hot")],
        link_volumes=[profile("hot", every_hour=1)] * 800,
    )
    # Replace each joined row's zone with its partition ID so the result shows how the rows were distributed.
    by_period = links.by_period
    partition_id = F.spark_partition_id().cast("string")
    monkeypatch.setattr(
        links,
        "by_period",
        lambda df, *args: by_period(df.withColumn("sa2", partition_id), *args),
    )
    with session_settings(spark, {STATE_PARTITIONS_KEY: "8"}):
        totals = (
            streams.stream_vehicle_km(spark, root)
            .filter("boundary = 'sa2' AND period = 'Daily'")
            .collect()
        )
    assert (
        sum(row.vehicle_km for row in totals) == 24 * 800
        and max(row.link_rows for row in totals) < 400
    )
