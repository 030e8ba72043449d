"""Tests that compare the graph jobs with single-machine reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pandas as pd
import pyarrow.parquet as pq
import pytest

from milepost.operators import graph_blocks, graphs
from milepost.plans import routes
from tests.support import (
    assert_same_rows,
    link,
    profile,
    query,
    collect_tuples,
    trip,
    write_tables,
)

HAS_NODES = "from_node IS NOT NULL AND to_node IS NOT NULL"


@pytest.fixture(scope="module")
def highway_root(tmp_path_factory):
    """Write a synthetic highway with random node IDs, a few one-way shortcuts, a hub and disconnected components."""
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 90)
    edges = [
        *pairwise(nodes),
        *pairwise(nodes[:20:-1]),
        *(rng.sample(nodes, 2) for _ in range(6)),
    ]
    edges += [(nodes[40], 2000 + spoke) for spoke in range(70)] + [
        (3000, 3001),
        (3002, 3002),
    ]
    zones = {node: f"Zone {position // 9}" for position, node in enumerate(nodes)}
    links = [
        link(str(i), zones.get(tail), from_node=tail, to_node=head)
        for i, (tail, head) in enumerate(edges)
    ]
    return write_tables(
        tmp_path_factory.mktemp("highway"),
        parts=3,
        link_table=links,
        link_times=[profile(str(i), h8=rng.uniform(1, 300)) for i in range(len(edges))],
        link_volumes=[
            profile(str(i), every_hour=rng.choice([80, 81, 150]))
            for i in range(len(edges))
        ],
    )


@pytest.fixture(params=["sample", "awkward", "highway"])
def root(request):
    if request.param != "sample":
        request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(f"{request.param}_root")


def group_by_leading_columns(rows, num_key_cols=1):
    """Group rows by their first ``num_key_cols`` values, collecting the remaining values under each key."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[:num_key_cols]].append(row[num_key_cols:])
    return groups


def shortest_travel_times(edges, origins):
    adjacency = group_by_leading_columns(edges)
    times = {}
    queue = sorted((0.0, node) for node in origins)
    while queue:
        seconds, node = heapq.heappop(queue)
        if node not in times:
            times[node] = seconds
            for head, cost, *_ in adjacency[node,]:
                heapq.heappush(queue, (seconds + cost, head))
    return times


def pieces(edges):
    """Yield the nodes and edges of each connected component. Each edge must start with its two endpoints."""
    undirected_edges = [
        (*endpoints, 0) for edge in edges for endpoints in (edge[:2], edge[1::-1])
    ]
    unvisited = {node for node, *_ in undirected_edges}
    while unvisited:
        nodes = set(shortest_travel_times(undirected_edges, [min(unvisited)]))
        unvisited -= nodes
        yield nodes, [edge for edge in edges if edge[0] in nodes]


def timed_edges(root):
    sql = f"SELECT scenario, from_node, to_node, t[9], sa2 FROM links JOIN times USING (scenario, id) WHERE {HAS_NODES}"
    return group_by_leading_columns(query(root, f"{sql} AND mode = 'pv' AND t[9] > 0"))


def test_connected_components_match_reference(spark, root):
    sql = f"SELECT scenario, from_node, to_node, id, coalesce(length, 0) FROM links WHERE {HAS_NODES}"
    expected = []
    for (scenario,), edges in group_by_leading_columns(query(root, sql)).items():
        ranked_components = sorted(
            pieces(edges), key=lambda component: (-len(component[0]), min(component[0]))
        )
        for rank, (nodes, rows) in enumerate(ranked_components):
            _, _, ids, lengths = zip(*rows)
            expected.append(
                (
                    scenario,
                    min(nodes),
                    len(nodes),
                    len(set(ids)),
                    sum(lengths) / 1000,
                    rank == 0,
                )
            )
    assert_same_rows(collect_tuples(routes.network_islands(spark, root)), expected)


def test_congested_corridors_match_reference(spark, root):
    sql = f"""SELECT l.scenario, period, from_node, to_node, l.id, coalesce(length, 0), vc FROM links l
    JOIN (SELECT link_no, period, max(mean_vc) AS vc FROM loaded_periods WHERE mode = 'pv' GROUP BY ALL) USING (link_no)
    WHERE {HAS_NODES} AND capacity > 0 AND period IN ('AM', 'PM') AND vc > 0.8"""
    expected = []
    for graph_key, edges in group_by_leading_columns(query(root, sql), 2).items():
        for nodes, rows in pieces(edges):
            _, _, ids, lengths, vc_ratios = zip(*rows)
            expected.append(
                (
                    *graph_key,
                    min(nodes),
                    len(set(ids)),
                    sum(lengths) / 1000,
                    max(vc_ratios),
                )
            )
    assert_same_rows(collect_tuples(routes.congested_corridors(spark, root)), expected)


def test_drive_time_to_centre_matches_reference(spark, root):
    zones = group_by_leading_columns(
        query(root, "SELECT scenario, sa2 FROM links WHERE sa2 IS NOT NULL")
    )
    expected = []
    for (scenario,), edges in timed_edges(root).items():
        [((centre,), _)] = Counter(sorted(zones[scenario,])).most_common(1)
        targets = {
            node
            for *endpoints, _, zone in edges
            if zone == centre
            for node in endpoints
        }
        times = shortest_travel_times(
            [(head, tail, cost) for tail, head, cost, _ in edges], targets
        )
        expected += [
            (scenario, node, centre, seconds) for node, seconds in times.items()
        ]
    assert_same_rows(collect_tuples(routes.drive_time_to_centre(spark, root)), expected)


def test_block_search_with_batched_sources_matches_reference(monkeypatch):
    rng = random.Random(4)
    edges = [
        (rng.randrange(30), rng.randrange(30), float(rng.randrange(1, 9)))
        for _ in range(70)
    ]
    monkeypatch.setattr(graph_blocks, "_CELLS_AT_ONCE", 70)
    result = graph_blocks.search_block(
        ("base-ref",),
        pd.DataFrame(edges, columns=["tail", "head", "seconds"]),
        pd.DataFrame({"source": range(30), "node": range(30), "seconds": 0.0}),
    )
    heads = {head for _, head, _ in edges}
    expected = [
        (source, *entry)
        for source in range(30)
        for entry in shortest_travel_times(edges, [source]).items()
    ]
    assert_same_rows(
        [row[2:] for row in result.itertuples()],
        [row for row in expected if row[1] in heads],
    )


def test_grid_is_partitioned_into_small_blocks_and_times_match_reference(spark):
    rng, side = random.Random(5), 48
    candidate_pairs = [
        (node, node + step) for node in range(side**2) for step in (1, side)
    ]
    adjacent_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if b < side**2 and (b - a == side or b % side)
    ]
    edges = [
        (*endpoints, rng.uniform(10, 60))
        for pair in adjacent_pairs
        for endpoints in (pair, pair[::-1])
    ]
    rows = [
        ("base-ref", *edge, f"{edge[0] // side // 12}-{edge[0] % side // 12}")
        for edge in edges
    ]
    edges_df = spark.createDataFrame(
        rows, "scenario string, tail long, head long, seconds double, zone string"
    )
    block_sizes = [
        size
        for _, size in graphs.partition_edges(edges_df, ["zone"])
        .groupBy("block")
        .count()
        .collect()
    ]
    assert max(block_sizes) < len(edges) / 4

    stops = rng.sample(range(side**2), 70)
    stops_df = spark.createDataFrame(
        [("base-ref", stop) for stop in stops], "scenario string, node long"
    )
    times = {source: shortest_travel_times(edges, [source]) for source in stops}
    expected = [
        ("base-ref", source, stop, times[source][stop])
        for source in stops
        for stop in stops
    ]
    assert_same_rows(
        collect_tuples(graphs.compute_pairwise_times(edges_df, stops_df, ["zone"])),
        expected,
    )


def reference_skims(root):
    expected = []
    for (scenario,), edges in timed_edges(root).items():
        zone_nodes = {
            zone: tail
            for tail, _, _, zone in sorted(edges, key=lambda edge: -edge[0])
            if zone is not None
        }
        for origin, origin_node in zone_nodes.items():
            times = shortest_travel_times(edges, [origin_node])
            expected += [
                (scenario, origin, zone, times[node])
                for zone, node in zone_nodes.items()
                if node in times
            ]
    return expected


def test_zone_skims_match_reference_without_stale_times_in_iteration_state(
    spark, root, monkeypatch
):
    original_advance = graphs.IterationState.advance
    duplicate_counts = []

    def spy_advance(state, df):
        state_df = original_advance(state, df)
        rows = [
            row
            for file in state_df.inputFiles()
            for row in collect_tuples(pq.read_table(file))
            if row[3] != "offer"
        ]
        keys = [(*row[:2], *pair) for row in rows for pair in zip(*row[4:6])]
        duplicate_counts.append(len(keys) - len(set(keys)))
        return state_df

    monkeypatch.setattr(graphs.IterationState, "advance", spy_advance)
    assert_same_rows(
        collect_tuples(routes.zone_drive_time_skims(spark, root)), reference_skims(root)
    )
    assert len(duplicate_counts) > 1 and not any(duplicate_counts)


def test_job_accessibility_matches_reference(spark, sample_root):
    sql = """SELECT scenario, end_sa2 FROM trips
    WHERE end_activity_type = 'work' AND NOT contains(person, 'hgv') AND start_sa2 IS NOT NULL"""
    jobs = Counter(query(sample_root, sql))
    sql = """SELECT scenario, (SELECT sa22018__1 FROM sa2_areas WHERE sa22018_v1 = sa2 ORDER BY ord DESC LIMIT 1)
    FROM synthetic_persons WHERE labour_force_status IN ('full_time', 'part_time')"""
    workers = Counter(query(sample_root, sql))
    competitors = Counter()
    expected = []
    reachable_pairs = [
        row[:3] for row in reference_skims(sample_root) if round(row[3], 3) <= 1800
    ]
    for scenario, origin, destination in reachable_pairs:
        competitors[scenario, destination] += workers[scenario, origin]
    for home, destinations in group_by_leading_columns(reachable_pairs, 2).items():
        dest_keys = [(home[0], *destination) for destination in destinations]
        shares = (jobs[key] / competitors[key] for key in dest_keys if competitors[key])
        expected.append(
            (
                *home,
                jobs[home],
                workers[home],
                sum(jobs[key] for key in dest_keys),
                sum(shares, 0.0),
            )
        )
    assert_same_rows(
        collect_tuples(routes.job_accessibility(spark, sample_root)), expected
    )


def test_accessibility_uses_inclusive_30_minute_cutoff_and_respects_link_direction(
    spark, tmp_path
):
    seconds = {"A": 1800.0004, "B": 0.001, "C": 5000}
    root = write_tables(
        tmp_path,
        link_table=[
            link(name, name, from_node=node, to_node=node + 1)
            for node, name in enumerate(seconds)
        ],
        link_times=[profile(name, h8=time) for name, time in seconds.items()],
        joined_trips=[
            *[trip(end="B")] * 6,
            trip(end="C"),
            trip(start=None, end="C"),
            trip(end="No road"),
        ],
        synthetic_persons=[{"sa2": 1, "labour_force_status": "part_time"}] * 4,
        sa2_areas=[{"ord": 1, "sa22018_v1": 1, "sa22018__1": "A"}],
    )
    expected = [("A", 0, 4, 6, 1.5), ("B", 6, 0, 7, 1.5), ("C", 1, 0, 1, 0.0)]
    assert_same_rows(
        collect_tuples(routes.job_accessibility(spark, root).drop("scenario")), expected
    )
