"""Tests for the partitioning and query plan that limit task memory in a stream with high-cardinality keys."""

import re

from milepost.plans import streams
from milepost.sources.storage import StoragePath
from tests.support import get_physical_plan, collect_tuples, trip, write_tables


def test_journey_state_is_finely_partitioned_and_read_uses_one_shuffle_and_no_aggregate(
    spark, tmp_path, monkeypatch
):
    trips = [
        trip("08:00:00", "01:00:00"),
        trip("08:20:00"),
        trip("09:14:59"),
        trip("09:39:59"),
        trip("12:00:00"),
    ]
    root = write_tables(tmp_path / "in", joined_trips=[*trips, trip("12:00:00")])
    monkeypatch.setattr(StoragePath, "size", lambda _: 192 << 20)
    journeys = streams.stream_journey_sessions(
        spark, root, folder=str(tmp_path / "query")
    )
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(journeys), re.MULTILINE
    )
    assert plan_nodes.count("Exchange") == 1 and "HashAggregate" not in plan_nodes
    assert len(list(tmp_path.glob("query/checkpoint/state/0/[0-9]*"))) == 6
    expected = [
        (28800, 33899, 3, 4800),
        (34799, 35399, 1, 600),
        (43200, 43800, 2, 1200),
    ]
    assert sorted(row[2:] for row in collect_tuples(journeys)) == expected
