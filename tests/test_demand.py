"""Tests for the iterative and approximate demand jobs."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise, product

from milepost.operators.demand import estimate_distinct_travellers
from milepost.plans import demand
from milepost.sources.outputs import ModelOutputs
from tests.support import (
    assert_same_rows,
    query,
    read_rows,
    collect_tuples,
    square,
    trip,
    write_tables,
    zone,
)


def test_growth_balancing_matches_iterative_proportional_fitting(spark, root):
    sql = """SELECT start_sa2, end_sa2, count(*) FILTER (scenario = 'base-ref'),
    count(*) FILTER (scenario = 'future-ref') FROM trips WHERE (start_sa2 || end_sa2) IS NOT NULL GROUP BY ALL"""
    counts = query(root, sql)
    base, future = ({row[:2]: row[column] for row in counts} for column in (2, 3))

    def compute_marginals(matrix, axis):
        totals = Counter()
        for pair, trips in matrix.items():
            totals[pair[axis]] += trips
        return totals

    cells = {pair: trips for pair, trips in base.items() if trips}
    for axis in [0, 1] * 20:
        current, target = compute_marginals(cells, axis), compute_marginals(
            future, axis
        )
        cells = {
            pair: trips and trips * target[pair[axis]] / current[pair[axis]]
            for pair, trips in cells.items()
        }
    expected = [
        (*pair, base[pair], future[pair], trips) for pair, trips in cells.items()
    ]
    assert_same_rows(collect_tuples(demand.od_growth_balancing(spark, root)), expected)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, root):
    sql = """SELECT scenario, start_regional_council, mode_group, list_sort(list(duration)), list_sort(list(km))
    FROM trips GROUP BY ALL"""
    groups = {row[:3]: row[3:] for row in query(root, sql)}
    rows = demand.trip_percentiles(spark, root).collect()
    assert Counter((row[:3], row.percentile) for row in rows) == Counter(
        product(groups, [50, 85, 95])
    )
    for row in rows:
        rank = row.percentile * row.trips / 100
        tolerance = 0.005 * row.trips + 1
        for value, observed in zip((row.seconds, row.km), groups[row[:3]]):
            assert row.trips == len(observed) and value in observed
            assert (
                bisect_left(observed, value) + 1 - tolerance
                <= rank
                <= bisect_right(observed, value) + tolerance
            )


def test_distinct_travellers_is_exact_at_low_cardinality(spark, root):
    sql = """SELECT scenario, boundary, region, count(*), count(DISTINCT person) FROM trip_ends
    WHERE trip_end = 'end' AND region IS NOT NULL GROUP BY ALL
    UNION ALL SELECT scenario, 'all', 'all', count(*), count(DISTINCT person) FROM trips GROUP BY ALL"""
    assert_same_rows(
        collect_tuples(demand.distinct_travellers(spark, root)), query(root, sql)
    )


def test_distinct_travellers_is_within_tolerance_at_high_cardinality(spark, tmp_path):
    seed = (
        ModelOutputs(
            spark, write_tables(tmp_path, joined_trips=[trip(), trip(end="C")])
        )
        .trips()
        .drop("person")
    )
    trips = seed.selectExpr(
        "*", "explode(transform(sequence(1, 200000), n -> 'p' || n)) AS person"
    )
    assert all(
        abs(row.travellers / 200_000 - 1) < 0.03
        for row in estimate_distinct_travellers(trips).collect()
    )


def test_catchments_resolve_long_chain_to_its_root(spark, tmp_path):
    flows = [
        trip(start=f"Z{step}", end=f"Z{step + 1}")
        for step in range(20)
        for _ in range(step + 1)
    ]
    catchments = demand.commuting_catchments(
        spark, write_tables(tmp_path, joined_trips=flows)
    )
    expected = [(f"Z{step}", "Z20", 20 - step) for step in range(21)]
    assert_same_rows(
        collect_tuples(catchments.select("sa2", "centre", "depth")), expected
    )


def test_two_towns_and_an_island_form_two_labour_markets(spark, tmp_path):
    contiguous = [
        "West End",
        "West",
        "West Fields",
        "East Fields",
        "East",
        "Forest",
        "Not modelled",
    ]
    zones = [
        zone(i, name, [[square(1000 * i, 0)]]) for i, name in enumerate(contiguous)
    ]
    zones += [
        zone(8, "Island", [[square(0, 9000)]]),
        zone(9, "Rock", [[square(0, -9000)]]),
    ]
    flows = {(name, name[:4]): 30 for name in contiguous[:5]} | {
        ("West Fields", "East"): 3,
        ("Island", "East"): 5,
    }
    commutes = [
        trip(start=start, end=end)
        for (start, end), count in flows.items()
        for _ in range(count)
    ]
    leisure = trip(start="Forest", end="Rock", purpose="leisure")
    areas = demand.labour_market_areas(
        spark,
        write_tables(tmp_path, joined_trips=[*commutes, leisure], sa2_areas=zones),
    )
    assert {row.sa2: (row.area, row.self_contained) for row in areas.collect()} == {
        **dict.fromkeys(["West End", "West", "West Fields"], ("West", True)),
        **dict.fromkeys(["East Fields", "East", "Forest", "Island"], ("East", True)),
        "Rock": ("Rock", False),
    }


def test_middle_two_of_four_zones_sharing_an_edge_can_merge(spark, tmp_path):
    zones = [zone(i, name, [[square(0, 0)]]) for i, name in enumerate("ABCD")]
    flows = {("A", "A"): 60, ("D", "D"): 60, ("B", "C"): 40, ("C", "B"): 20}
    commutes = [
        trip(start=start, end=end)
        for (start, end), count in flows.items()
        for _ in range(count)
    ]
    areas = demand.labour_market_areas(
        spark, write_tables(tmp_path, joined_trips=commutes, sa2_areas=zones)
    )
    assert {row.sa2: row.area for row in areas.collect()} == {
        "A": "A",
        "B": "C",
        "C": "C",
        "D": "D",
    }


def test_labour_markets_cover_every_zone_and_are_self_contained_or_isolated(
    spark, root
):
    rows = demand.labour_market_areas(spark, root).collect()
    area_map = {(row.scenario, row.sa2): row.area for row in rows}
    sql = """SELECT scenario, start_sa2, end_sa2 FROM trips
    WHERE end_activity_type = 'work' AND NOT contains(person, 'hgv') AND (start_sa2 || end_sa2) IS NOT NULL"""
    flows = [
        (run, area_map[run, start], area_map[run, end])
        for run, start, end in query(root, sql)
    ]
    departures = Counter(flow[:2] for flow in flows)
    arrivals = Counter(flow[::2] for flow in flows)
    od_counts = Counter(flows)
    zones_by_edge = defaultdict(set)
    for feature in read_rows(root, "sa2_areas"):
        for ring in (ring for polygon in feature["geometry"] or [] for ring in polygon):
            for start, end in pairwise(map(tuple, ring)):
                if start != end and feature["sa22018__1"] is not None:
                    zones_by_edge[frozenset((start, end))].add(feature["sa22018__1"])
    borders = set(map(frozenset, zones_by_edge.values()))
    trip_ends_sql = "SELECT DISTINCT scenario, unnest([start_sa2, end_sa2]) AS sa2 FROM joined_trips"
    assert_same_rows(
        [row[:2] for row in rows],
        query(root, f"FROM ({trip_ends_sql}) WHERE sa2 IS NOT NULL"),
    )
    for row in rows:
        area = (row.scenario, row.area)
        assert row[4:7] == (
            departures[area],
            arrivals[area],
            od_counts[*area, row.area],
        )
        assert row.self_contained == (
            row.resident_commutes >= 50 and row.self_containment >= 0.667
        )
        neighbours = {
            area_map.get((row.scenario, name))
            for border in borders
            if row.sa2 in border
            for name in border
        }
        assert row.self_contained or neighbours <= {row.area, None}
