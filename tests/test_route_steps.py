"""Tests that pairwise shortest-path searches converge in few iterations, even when links have the wrong zone."""

import random

from milepost.operators import graphs
from tests.support import assert_same_rows, collect_tuples
from tests.test_routes import shortest_travel_times


def test_long_road_with_mislabelled_links_has_few_boundary_nodes_and_converges_in_one_iteration(
    spark, monkeypatch
):
    rng = random.Random(6)
    stops = [0, 777, 1500, 2000]
    edges = [
        (*pair, rng.uniform(1, 9))
        for node in range(2000)
        for pair in ((node, node + 1), (node + 1, node))
    ]
    zones = [
        f"Zone {(tail // 500 + 2 * (i % 101 == 50)) % 4}"
        for i, (tail, *_) in enumerate(edges)
    ]
    rows = [("base-ref", *edge, zone) for edge, zone in zip(edges, zones)]
    edges_df = spark.createDataFrame(
        rows, "scenario string, tail long, head long, seconds double, zone string"
    )
    partitioned_edges = graphs.partition_edges(edges_df, ["zone"]).collect()
    assert sorted(row[2:] for row in partitioned_edges) == sorted(edges)
    assert (
        2001
        < len({(row.block, node) for row in partitioned_edges for node in row[2:4]})
        < 2010
    )

    original_advance = graphs.IterationState.advance
    calls = []
    monkeypatch.setattr(
        graphs.IterationState,
        "advance",
        lambda *args: calls.append(args) or original_advance(*args),
    )
    stops_df = spark.createDataFrame(
        [("base-ref", stop) for stop in stops], "scenario string, node long"
    )
    expected = [
        ("base-ref", source, stop, shortest_travel_times(edges, [source])[stop])
        for source in stops
        for stop in stops
    ]
    assert_same_rows(
        collect_tuples(graphs.compute_pairwise_times(edges_df, stops_df, ["zone"])),
        expected,
    )
    assert len(calls) == 2


def test_isolated_stop_has_zero_time_to_itself(spark):
    rows = [("base-ref", 1, 2, 5.0), ("base-ref", 3, 4, 50.0), ("base-ref", 5, 5, 1.0)]
    edges_df = spark.createDataFrame(
        rows, "scenario string, tail long, head long, seconds double"
    )
    stops_df = spark.createDataFrame(
        [("base-ref", stop) for stop in (1, 3, 4, 5)], "scenario string, node long"
    )
    expected = [("base-ref", stop, stop, 0.0) for stop in (1, 3, 4, 5)]
    assert_same_rows(
        collect_tuples(graphs.compute_pairwise_times(edges_df, stops_df, limit=10)),
        expected,
    )
